"""Point-in-time backtest of the trending rule, using only the data delivered by each past Sunday.

All Sundays are evaluated in one query plan. A row is available from its delivery date and leaves the window after
eight weeks, so it contributes to at most nine Sundays; its weekly total is follow-up data for the four preceding ones.
Scores are shuffled once, by term-market pair. Only the signals are shuffled again, by term, to derive eligibility
from running totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.functions.dates import (
    add_weeks,
    date_literal,
    next_sunday,
    week_start,
    weeks_between,
)
from tidemark.operators import growth
from tidemark.operators.features import (
    ANALYSIS_START,
    DEFAULT_ELIGIBILITY,
    EligibilityRule,
    filter_since_week,
)
from tidemark.plans.layout import (
    INPUT_BYTES_PER_TASK,
    SMALL_PARTITION_CONF,
    partial_aggregate,
    tasks_for,
    partial_deduplicate,
)
from tidemark.plans.lineage import checkpoint
from tidemark.plans.rows import union_by_name
from tidemark.session import sizes_at_most

FOLLOW_UP_WEEKS = 4

# Rows are exploded to one per signal date before sorting, so each task needs a smaller input than usual.
_REPLAY_BYTES_PER_TASK = INPUT_BYTES_PER_TASK // 16

# Follow-up totals sort after the signal date's window, so they do not affect its trailing means.
_AFTER_SIGNAL_FILTER = "FILTER (WHERE week > signal_date)"
_SIGNAL_AGGREGATES = {
    **{
        name: f"{peak} FILTER (WHERE week <= signal_date)"
        for name, peak in growth.PEAKS.items()
    },
    "later_avg_score": f"sum(score_sum) {_AFTER_SIGNAL_FILTER} / sum(row_count) {_AFTER_SIGNAL_FILTER}",
}


def trend_signal_backtest(
    deliveries: DataFrame,
    end_date: date,
    start_date: date = ANALYSIS_START,
    rule: EligibilityRule = DEFAULT_ELIGIBILITY,
) -> DataFrame:
    """Return the term-market pairs that would have been trending on each Sunday from ``start_date`` to ``end_date``.

    ``is_new`` is false if the pair was also trending the previous Sunday. ``later_avg_score`` is its mean over the next
    four weeks, regardless of delivery date, and ``held_up`` is whether that mean still exceeds the growth threshold.
    Rows without a delivery date are treated as always available. The result is computed eagerly, in partitions small
    enough to fit in memory.
    """
    first_sunday = next_sunday(date_literal(start_date))
    last_sunday = week_start(date_literal(end_date))
    df = deliveries.filter("term IS NOT NULL").selectExpr(
        "*", f"greatest({next_sunday('refresh_date')}, {first_sunday}) AS known_from"
    )
    observations = _point_in_time_observations(
        filter_since_week(df, start_date), last_sunday
    )
    signals = (
        growth.pair_growth(
            observations,
            keys=("key_hash", *growth.PAIR, "signal_date"),
            figures=_SIGNAL_AGGREGATES,
        )
        .filter(growth.is_trending())
        .select(
            *growth.PAIR,
            "signal_date",
            "previous_avg_score",
            "growth_rate",
            "later_avg_score",
        )
    )
    with sizes_at_most(deliveries.sparkSession, SMALL_PARTITION_CONF):
        return checkpoint(
            _with_follow_up(_filter_eligible_signals(signals, df, last_sunday, rule))
        )


def _explode_signal_dates(
    df: DataFrame, first_sunday: str, last_sunday: str
) -> DataFrame:
    """Explode each row into one per weekly ``signal_date`` from ``first_sunday`` to ``last_sunday``."""
    exploded = df.selectExpr(
        "*", f"explode(sequence(0, {weeks_between(first_sunday, last_sunday)})) AS step"
    )
    return exploded.selectExpr(
        "* EXCEPT (step)", f"{add_weeks(first_sunday, 'step')} AS signal_date"
    )


def _point_in_time_observations(df: DataFrame, last_sunday: str) -> DataFrame:
    """Return the in-window observations available on each Sunday, with their counts, plus follow-up weekly totals.

    The result is partitioned by pair. ``enters`` is null for a row delivered too late for any window.
    Sorting by ``key_hash`` avoids most string comparisons and keeps a pair's signal dates adjacent.
    """
    sunday = next_sunday("week")
    entry_date = f"greatest(known_from, {sunday})"
    end_date = f"least({week_start(add_weeks('week', str(growth.GROWTH_WEEKS)))}, {last_sunday})"
    follow_up_start = add_weeks(sunday, str(-FOLLOW_UP_WEEKS))
    follow_up_end = f"least(date_sub({sunday}, 7), {last_sunday})"
    relevant = df.selectExpr(
        "*", f"IF({entry_date} <= {end_date}, {entry_date}, NULL) AS enters"
    ).filter(
        f"enters IS NOT NULL OR (score IS NOT NULL AND {follow_up_start} <= {last_sunday})"
    )
    observation_counts = partial_deduplicate(
        relevant, (*growth.PAIR, "week", "enters", "score")
    )
    date_ranges = _with_weekly_totals(
        observation_counts.repartition(
            tasks_for(df, _REPLAY_BYTES_PER_TASK), *growth.PAIR
        )
    ).selectExpr(
        "*",
        f"IF(is_total, {follow_up_start}, enters) AS starts",
        f"IF(is_total, {follow_up_end}, {end_date}) AS ends",
        "shiftright(xxhash64(term, dma_name), 1) AS pair_hash",
    )
    return _explode_signal_dates(date_ranges, "starts", "ends").selectExpr(
        "*", "pair_hash + unix_date(signal_date) AS key_hash"
    )


def _with_weekly_totals(observation_counts: DataFrame) -> DataFrame:
    """Keep observations that can affect a trailing mean, and add an ``is_total`` row of all scores per pair and week.

    Once an observation has more duplicates than a trailing mean spans, later arrivals have no effect. A pair's row
    count is therefore bounded by its distinct weeks and scores, however often it is redelivered.
    """
    detail_keys = named_columns(
        enters="IF(is_total, NULL, enters)", score="IF(is_total, NULL, score)"
    )
    earlier_copies = "sum(row_count) OVER (PARTITION BY term, dma_name, week, is_total, score ORDER BY enters) - row_count"
    return (
        observation_counts.selectExpr("*", "explode(array(false, true)) AS is_total")
        .filter("IF(is_total, score IS NOT NULL, enters IS NOT NULL)")
        .groupBy(*growth.PAIR, "week", "is_total", *detail_keys)
        .agg(
            *named_columns(
                row_count="sum(copies)", score_sum="sum(double(score) * copies)"
            )
        )
        .selectExpr(
            "*",
            "IF(is_total, 1L, row_count) AS copies",
            f"{earlier_copies} AS earlier_copies",
        )
        .filter(f"earlier_copies <= {growth.TRAILING_ROWS}")
    )


def _filter_eligible_signals(
    signals: DataFrame, deliveries: DataFrame, last_sunday: str, rule: EligibilityRule
) -> DataFrame:
    """Keep signals whose term was eligible on the signal date, based on running totals of the rows delivered by then."""
    delivered_totals = partial_aggregate(
        deliveries.filter(f"known_from <= {last_sunday}"),
        ("term", "known_from"),
        "score",
    )
    window = "OVER (PARTITION BY term ORDER BY signal_date)"
    is_eligible = rule.test(
        f"sum(row_count) {window}",
        f"try_divide(sum(value_sum) {window}, sum(value_count) {window})",
    )
    return (
        union_by_name(
            [signals, delivered_totals.withColumnRenamed("known_from", "signal_date")]
        )
        .repartition(tasks_for(deliveries), "term")
        .selectExpr(*signals.columns, f"{is_eligible} AS is_eligible")
        .filter("is_eligible AND growth_rate IS NOT NULL")
    )


def _with_follow_up(signals: DataFrame) -> DataFrame:
    """Flag whether each signal is new (``is_new``) and whether its growth was sustained (``held_up``)."""
    previous_signal_date = (
        "lag(signal_date) OVER (PARTITION BY term, dma_name ORDER BY signal_date)"
    )
    follow_up_growth = "(later_avg_score - previous_avg_score) / previous_avg_score"
    return signals.selectExpr(
        "signal_date",
        *growth.PAIR,
        "previous_avg_score",
        "growth_rate",
        f"{previous_signal_date} IS DISTINCT FROM date_sub(signal_date, 7) AS is_new",
        "later_avg_score",
        f"{follow_up_growth} > {growth.MIN_GROWTH} AS held_up",
    )
