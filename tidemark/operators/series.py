"""Resampling of irregular rows into regular weekly time series.

A series is stored as one row whose ``values`` array has an element per week. Rows are averaged per week before they
are collected, so the array size is bounded by the date range however many rows a term has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.arrays import array_mean, array_sum, let
from tidemark.functions.columns import named_columns, named_struct
from tidemark.functions.dates import add_weeks, week_start, weeks_between
from tidemark.plans.layout import group_by_hash, partial_aggregate

SEASON_WEEKS = 52


def weekly_means(features: DataFrame, keys: Sequence[str] = ("term",)) -> DataFrame:
    """Compute row count and mean score per series and week (starting Sunday). Without keys, all rows form one series."""
    by_week = features.groupBy(*keys, *named_columns(week=week_start("week")))
    return by_week.agg(*named_columns(row_count="count(*)", avg_score="avg(score)"))


def pack_series(weekly: DataFrame, keys: Sequence[str] = ("term",)) -> DataFrame:
    """Pack ``weekly_means`` into one row per series, from its first to last scored week, interpolating gaps linearly.

    ``filled`` flags the interpolated elements of ``values``. A series without scores is kept, with empty arrays.
    """
    points = "sort_array(collect_list(struct(week, avg_score AS score)) FILTER (WHERE avg_score IS NOT NULL))"
    gap = f"coalesce({weeks_between('point.week', 'get(points, i + 1).week')}, 1)"
    interpolated = f"IF(step = 0, point.score, point.score + (points[i + 1].score - point.score) * step / {gap})"

    def build_weekly_array(value_expr: str) -> str:
        return f"flatten(transform(points, (point, i) -> transform(sequence(0, {gap} - 1), step -> {value_expr})))"

    first_week = "get(points, 0).week"
    last_week = "get(points, size(points) - 1).week"
    n_obs = f"coalesce({weeks_between(first_week, last_week)} + 1, 0)"
    return (
        (group_by_hash(weekly, *keys) if keys else weekly)
        .agg(*named_columns(row_count="coalesce(sum(row_count), 0)", points=points))
        .selectExpr(
            *keys,
            "row_count",
            "size(points) AS scored_weeks",
            f"bigint({n_obs}) AS n_obs",
            f"{first_week} AS first_week",
            f"{last_week} AS last_week",
            f"IF(size(points) = {n_obs}, points.score, {build_weekly_array(interpolated)}) AS values",
            f"{build_weekly_array('step > 0')} AS filled",
        )
    )


def term_series(features: DataFrame) -> DataFrame:
    """Build one series per term. Partial weekly sums are partitioned by term, so they are shuffled only once."""
    scores = features.selectExpr("term", f"{week_start('week')} AS week", "score")
    by_week = (
        partial_aggregate(scores, ["term", "week"], "score")
        .repartition("term")
        .groupBy("term", "week")
    )
    aggregates = named_columns(
        row_count="sum(row_count)",
        avg_score="try_divide(sum(value_sum), sum(value_count))",
    )
    return pack_series(by_week.agg(*aggregates))


def single_series(features: DataFrame) -> DataFrame:
    """Build one series from all rows, with a null ``term`` so that its model has the same schema as any other."""
    return pack_series(weekly_means(features, ()), ()).selectExpr(
        "CAST(NULL AS STRING) AS term", "*"
    )


def pair_series(features: DataFrame, min_weeks: int = 52) -> DataFrame:
    """Build one series per term and non-null market, keeping those with more than ``min_weeks`` scored weeks."""
    keys = ("term", "dma_name")
    weekly = weekly_means(features.filter("dma_name IS NOT NULL"), keys)
    return pack_series(weekly, keys).filter(f"scored_weeks > {min_weeks}")


def unpack_series(series: DataFrame, keys: Sequence[str] = ("term",)) -> DataFrame:
    """Explode packed series into one row per week."""
    return series.selectExpr(
        *keys, "first_week", "posexplode(arrays_zip(values, filled)) AS (i, entry)"
    ).selectExpr(
        *keys,
        f"{add_weeks('first_week', 'i')} AS week",
        "entry.values AS score",
        "entry.filled AS is_filled",
    )


def with_components(series: DataFrame, period: int = SEASON_WEEKS) -> DataFrame:
    """Add ``components``: each week's score, trend, seasonal and remainder, or null for series under two periods.

    Uses classical additive decomposition: the trend is a centred moving average over one period, and the seasonal
    component is the mean detrended value at each position in the period, shifted to sum to zero.
    """
    half_period = period // 2
    endpoint_correction = (
        f"(values[i - {half_period}] + values[i + {half_period}]) / 2"
        if period % 2 == 0
        else "0"
    )
    moving_avg = f"({array_sum(f'slice(values, i - {half_period} + 1, {2 * half_period + 1})')} - {endpoint_correction}) / {period}"
    trend = f"transform(values, (score, i) -> IF(i >= {half_period} AND i < size(values) - {half_period}, {moving_avg}, NULL))"
    detrended = f"array_compact(transform(sequence(slot, size(values) - 1, {period}), i -> values[i] - trend[i]))"
    seasonal_means = (
        f"transform(sequence(0, {period - 1}), slot -> {array_mean(detrended)})"
    )
    seasonal = f"(means[i % {period}] - overall)"
    component_struct = named_struct(
        score="score",
        trend="trend[i]",
        seasonal=seasonal,
        remainder=f"score - trend[i] - {seasonal}",
    )
    weekly_components = f"transform(values, (score, i) -> {component_struct})"
    components = let(
        "trend",
        trend,
        let(
            "means",
            seasonal_means,
            let("overall", array_mean("means"), weekly_components),
        ),
    )
    return series.selectExpr(
        "*", f"IF(n_obs >= {2 * period}, {components}, NULL) AS components"
    )


def decompose_series(
    series: DataFrame, keys: Sequence[str] = ("term",), period: int = SEASON_WEEKS
) -> DataFrame:
    """Decompose every series of at least two periods, returning one row of components per week."""
    return (
        with_components(series.filter(f"n_obs >= {2 * period}"), period)
        .selectExpr(*keys, "first_week", "posexplode_outer(components) AS (i, parts)")
        .selectExpr(*keys, f"{add_weeks('first_week', 'i')} AS week", "parts.*")
    )
