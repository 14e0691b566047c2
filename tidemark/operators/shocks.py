"""Detection and removal of outliers (spikes and dips) and level shifts before forecasting.

Without adjustment, a spike inflates the prediction intervals, or carries into the forecast if it is recent, and a
level shift is mistaken for drift. All windows are over one term's weekly means, so each holds at most a row per week.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_struct
from tidemark.operators.forecasts import FORECAST_VALUE_COLUMNS, FORECAST_WEEK, forecast
from tidemark.operators.models import ModelConfig, fit_series
from tidemark.operators.series import pack_series
from tidemark.plans.lineage import checkpoint
from tidemark.plans.rows import union_by_name

# Median absolute deviation of a Gaussian, and median absolute difference of two draws, in standard deviations.
_MEDIAN_ABS_DEVIATION_FACTOR = 0.6745
_MEDIAN_ABS_DIFF_FACTOR = 0.954

_TERM_WINDOW = "OVER (PARTITION BY term)"
_CUMULATIVE_WINDOW = "OVER (PARTITION BY term ORDER BY week)"


@dataclass(frozen=True)
class ShockRule:
    """Thresholds for shock detection. Only scored weeks are counted, and ``min_points`` is the minimum shock size.

    A spike or dip is more than ``spike_deviations`` times the term's weekly noise from the rolling median over
    ``near_weeks`` on either side. A level shift is a change in the mean over ``lasting_weeks`` that passes three tests:
    it exceeds ``shift_deviations`` times the noise; it exceeds ``wander_deviations`` standard deviations of the term's
    level changes, since interest also drifts naturally; and the fraction ``abruptness`` of it occurs within
    ``near_weeks``, which rules out trend and seasonality.

    At the end of a series, a shift needs only ``near_weeks`` at its new level, provided that the last week is still
    at that level. A shorter final run is not adjusted, unless it is a single week.
    """

    spike_deviations: float = 5
    shift_deviations: float = 3
    wander_deviations: float = 4
    near_weeks: int = 3
    lasting_weeks: int = 8
    abruptness: float = 0.75
    min_points: float = 5


def _window_clause(start_offset: int, end_offset: int) -> str:
    """Build a window clause over a term's scored weeks, framed by row offsets from the current week."""
    start, end = (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        for offset in (start_offset, end_offset)
    )
    return f"OVER (PARTITION BY term ORDER BY week ROWS BETWEEN {start} AND {end})"


def _level_change_expr(weeks: int, level: str | None = None) -> str:
    """Build SQL for ``level`` minus the mean of the preceding ``weeks`` weeks.

    ``level`` defaults to the mean of up to ``weeks`` weeks starting at the current one.
    """
    level = level or f"avg(steady) {_window_clause(0, weeks - 1)}"
    return f"IF(count(*) {_window_clause(-weeks, -1)} = {weeks}, {level} - avg(steady) {_window_clause(-weeks, -1)}, NULL)"


def _with_spikes(weekly: DataFrame, rule: ShockRule) -> DataFrame:
    """Add the term's ``noise``, each week's ``spike``, and ``steady``, the score with the spike removed.

    Near the end of a series, the median window shrinks symmetrically. It then tracks a step change immediately, so a
    final run of weeks is never flagged as outliers. The last week is flagged only if it also jumps from the one before.
    """
    radius = rule.near_weeks
    threshold = f"greatest({rule.spike_deviations} * noise, {rule.min_points})"
    window_size = (
        "IF(weeks_after = 0, size(nearby), least(size(nearby), 2 * weeks_after + 1))"
    )
    residual = (
        "(score - (around[(size(around) - 1) DIV 2] + around[size(around) DIV 2]) / 2)"
    )
    is_spike = f"size(nearby) > {radius} AND abs({residual}) > {threshold} AND (weeks_after > 0 OR change > abs({residual}) / 2)"
    return (
        weekly.selectExpr(
            "*",
            f"collect_list(score) {_window_clause(-radius, radius)} AS nearby",
            f"int(count(*) {_TERM_WINDOW} - row_number() {_CUMULATIVE_WINDOW}) AS weeks_after",
            f"abs(score - lag(score) {_CUMULATIVE_WINDOW}) AS change",
        )
        .selectExpr(
            "*",
            f"sort_array(slice(nearby, -{window_size}, {window_size})) AS around",
            f"median(change) {_TERM_WINDOW} / {_MEDIAN_ABS_DIFF_FACTOR} AS noise",
        )
        .selectExpr("*", f"IF({is_spike}, {residual}, 0D) AS spike")
        .selectExpr("*", "score - spike AS steady")
    )


def _with_shifts(weekly: DataFrame, rule: ShockRule) -> DataFrame:
    """Add each week's level ``shift``. When neighbouring weeks detect the same shift, only the largest step is kept."""
    threshold = f"greatest({rule.shift_deviations} * noise, {rule.wander_deviations} * wander, {rule.min_points})"
    is_sustained = (
        f"weeks_after + 1 >= {rule.lasting_weeks} "
        f"OR weeks_after + 1 >= {rule.near_weeks} AND least(try_divide(opening, lasting), try_divide(final, lasting)) "
        f"> {rule.abruptness}"
    )
    is_shift = f"abs(lasting) > {threshold} AND try_divide(sudden, lasting) > {rule.abruptness} AND ({is_sustained})"
    is_local_max = (
        f"abs(step) > coalesce(max(abs(step)) {_window_clause(-rule.lasting_weeks, -1)}, 0) "
        f"AND abs(step) >= max(abs(step)) {_window_clause(0, rule.lasting_weeks)}"
    )
    return (
        weekly.selectExpr(
            "*",
            f"{_level_change_expr(rule.near_weeks)} AS sudden",
            f"{_level_change_expr(rule.lasting_weeks)} AS lasting",
            f"{_level_change_expr(rule.lasting_weeks, 'steady')} AS opening",
            f"{_level_change_expr(rule.lasting_weeks, f'max_by(steady, week) {_TERM_WINDOW}')} AS final",
        )
        .selectExpr(
            "*",
            f"median(abs(lasting)) {_TERM_WINDOW} / {_MEDIAN_ABS_DEVIATION_FACTOR} AS wander",
        )
        .selectExpr("*", f"IF({is_shift}, (sudden + lasting) / 2, NULL) AS step")
        .selectExpr("*", f"IF({is_local_max}, step, 0D) AS shift")
    )


def detect_shocks(weekly: DataFrame, rule: ShockRule = ShockRule()) -> DataFrame:
    """Return each scored week with its ``spike`` and ``shift`` (zero if none) and its ``adjusted`` score.

    The adjusted history has spikes removed, and the weeks before a shift are aligned to the level after it.
    """
    scored = weekly.filter("avg_score IS NOT NULL").selectExpr(
        "term", "week", "row_count", "avg_score AS score"
    )
    later_shifts = f"(sum(shift) {_TERM_WINDOW} - sum(shift) {_CUMULATIVE_WINDOW})"
    return _with_shifts(_with_spikes(scored, rule), rule).selectExpr(
        *scored.columns, "spike", "shift", f"steady + {later_shifts} AS adjusted"
    )


def forecast_shock_adjusted(
    weekly: DataFrame,
    config: ModelConfig = ModelConfig(),
    rule: ShockRule = ShockRule(),
) -> DataFrame:
    """Return each term's shocks and the forecast of its adjusted history in one table, distinguished by ``kind``.

    A SPIKE, DIP or LEVEL_SHIFT row has the week's ``observed_score`` and the signed ``shock_size`` in points.
    A FORECAST row has the predicted value and bounds, assuming no new shock occurs.
    """
    adjusted = checkpoint(detect_shocks(weekly, rule))
    spike_struct = named_struct(
        kind="IF(spike > 0, 'SPIKE', 'DIP')", shock_size="spike"
    )
    shift_struct = named_struct(kind="'LEVEL_SHIFT'", shock_size="shift")
    shocks = (
        adjusted.selectExpr(
            "term", "week", "score", f"inline(array({spike_struct}, {shift_struct}))"
        )
        .filter("shock_size != 0")
        .selectExpr("term", "week", "kind", "score AS observed_score", "shock_size")
    )
    model = fit_series(
        pack_series(adjusted.withColumnRenamed("adjusted", "avg_score")), config
    )
    forecasts = forecast(model).selectExpr(
        "term",
        f"{FORECAST_WEEK} AS week",
        "'FORECAST' AS kind",
        *FORECAST_VALUE_COLUMNS,
    )
    return union_by_name([shocks, forecasts])
