"""Detect anomalies by z-score, using each term's all-time mean and sample standard deviation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions import labels
from tidemark.functions.arrays import array_sum, let
from tidemark.functions.columns import named_columns, named_struct
from tidemark.functions.dates import add_weeks, week_start
from tidemark.functions.statistics import stddev_from_sums, z_score
from tidemark.operators import features as feature_ops
from tidemark.operators.features import (
    ANALYSIS_START,
    DEFAULT_ELIGIBILITY,
    OUTLIER_DEVIATIONS,
    EligibilityRule,
)
from tidemark.operators.rankings import top_k
from tidemark.operators.totals import POOLED_MEAN, POOLED_ROWS, totals
from tidemark.plans.joins import Lookup

Z_SCORE = z_score("score", "avg_score", "score_stddev")
SEVERITY = labels.SEVERITY.grade(f"abs({Z_SCORE})")
ANOMALY_COLUMNS = (
    "term",
    "week",
    "dma_name",
    "score",
    "avg_score",
    "score_stddev",
    "z_score",
    "severity",
)


def with_anomaly_scores(df: DataFrame) -> DataFrame:
    """Add ``z_score`` and ``severity`` to rows that already include their term's statistics."""
    return df.selectExpr("*", f"{Z_SCORE} AS z_score", f"{SEVERITY} AS severity")


def filter_anomalies(
    df: DataFrame, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return scored rows whose absolute z-score exceeds ``deviations``. Zero-variance terms have no anomalies."""
    return with_anomaly_scores(df).filter(f"abs(z_score) > {deviations}")


def detect_anomalies(
    features: DataFrame, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Build the anomaly table from the feature rows."""
    return filter_anomalies(features, deviations).selectExpr(
        *ANOMALY_COLUMNS, "'STATISTICAL' AS anomaly_type"
    )


def top_anomalies(anomalies: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` anomalies with the largest absolute z-score."""
    return top_k(
        anomalies.select(*ANOMALY_COLUMNS),
        k,
        "abs(z_score)",
        "term",
        "week",
        "dma_name",
        "score",
    )


def anomaly_actions(anomalies: DataFrame) -> DataFrame:
    """Return the moderate and severe anomalies, each with a recommended action."""
    recommendation = f"{labels.advice_for_label('severity', labels.ANOMALY_ADVICE)} AS recommendation"
    return anomalies.filter("severity IN ('SEVERE', 'MODERATE')").selectExpr(
        "term", "week", "dma_name", "score", "anomaly_type", "severity", recommendation
    )


def severity_counts(anomalies: DataFrame, k: int = 20) -> DataFrame:
    """Count anomalies per severity, both among the ``k`` most extreme and overall."""
    distance_counts = anomalies.groupBy(
        "severity", *named_columns(distance="abs(z_score)")
    ).agg(*named_columns(copies="count(*)"))
    # Both union branches reuse the shuffle for distance_counts, so the anomalies are computed only once.
    top_candidates = top_k(distance_counts, k, "distance").selectExpr(
        "*", f"explode(sequence(1L, least(copies, {k})))"
    )
    return (
        top_k(top_candidates, k, "distance")
        .selectExpr("severity", "1L AS on_top", "0L AS copies")
        .unionByName(distance_counts.selectExpr("severity", "0L AS on_top", "copies"))
        .groupBy("severity")
        .agg(*named_columns(top_count="sum(on_top)", total_count="sum(copies)"))
    )


def anomaly_weekly_stats(
    features: DataFrame, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return weekly counts of rows, spikes, drops, severe anomalies and affected terms, plus the anomaly rate."""
    count_exprs = {
        "row_count": "count(*)",
        "spikes": f"count_if(z_score > {deviations})",
        "drops": f"count_if(z_score < -{deviations})",
        "severe_anomalies": "count_if(severity = 'SEVERE')",
        "affected_terms": f"count(DISTINCT IF(abs(z_score) > {deviations}, term, NULL))",
    }
    weekly_counts = (
        with_anomaly_scores(features).groupBy("week").agg(*named_columns(**count_exprs))
    )
    return weekly_counts.selectExpr("*", "(spikes + drops) / row_count AS anomaly_rate")


def anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Merge consecutive anomalous weeks per term, market and direction into one row, so each event alerts once."""
    keys = ("term", "dma_name", "direction")
    weekly_anomalies = anomalies.groupBy(
        "term",
        "dma_name",
        *named_columns(
            direction="IF(z_score > 0, 'SPIKE', 'DROP')", week=week_start("week")
        ),
    ).agg(*named_columns(copies="count(*)", distance="max(abs(z_score))"))
    # Gaps and islands: subtracting row_number() weeks gives the same date for every week in a consecutive run.
    episode_key = add_weeks(
        "week", f"-row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY week)"
    )
    return (
        weekly_anomalies.selectExpr("*", f"{episode_key} AS episode")
        .groupBy(*keys, "episode")
        .agg(
            *named_columns(
                first_week="min(week)",
                last_week="max(week)",
                weeks="count(*)",
                anomalies="sum(copies)",
                peak_distance="max(distance)",
                severity=labels.SEVERITY.grade("max(distance)"),
            )
        )
        .drop("episode")
    )


def anomaly_changes(
    panel: DataFrame,
    updates: DataFrame,
    min_week: date = ANALYSIS_START,
    rule: EligibilityRule = DEFAULT_ELIGIBILITY,
) -> DataFrame:
    """Return distinct ``panel`` observations whose severity changes when ``updates`` are merged into the statistics."""
    sums_before = feature_ops.term_sums(panel)
    sums_after = feature_ops.merge_term_sums(
        sums_before, feature_ops.term_sums(updates)
    )

    def compute_baselines(
        sums: DataFrame, suffix: str, *extra_columns: str
    ) -> DataFrame:
        return feature_ops.describe_terms(sums, rule).selectExpr(
            "term",
            f"avg_score AS avg_{suffix}",
            f"IF(is_eligible, score_stddev, NULL) AS stddev_{suffix}",
            *extra_columns,
        )

    def severity_expr(suffix: str) -> str:
        abs_z_score = f"abs({z_score('score', f'avg_{suffix}', f'stddev_{suffix}')})"
        return f"{labels.LabelScale(labels.SEVERITY.steps, 'NONE').grade(abs_z_score)} AS severity_{suffix}"

    changed_baselines = (
        compute_baselines(sums_before, "before", "frequency")
        .join(compute_baselines(sums_after, "after"), "term")
        .filter("NOT (avg_before <=> avg_after AND stddev_before <=> stddev_after)")
    )
    return (
        Lookup(changed_baselines, ["term"], weight="frequency")
        .join(feature_ops.filter_since_week(panel, min_week))
        .selectExpr(
            "term",
            "dma_name",
            "week",
            "score",
            severity_expr("before"),
            severity_expr("after"),
        )
        .filter("severity_before != severity_after")
        .distinct()
    )


def _clipping_state_expr(bins: str, passes: str) -> str:
    """Return a SQL struct of the histogram ``bins``, ``passes``, and the scores' count, mean and standard deviation."""
    moments = {
        "n": "bin.copies",
        "total": "bin.copies * bin.score",
        "squares": "bin.copies * bin.score * bin.score",
    }
    sums = named_struct(
        **{
            name: array_sum(f"transform({bins}, bin -> {expr})")
            for name, expr in moments.items()
        }
    )
    mean = "try_divide(sums.total, sums.n)"
    stddev = stddev_from_sums("sums.n", "sums.total", "sums.squares")
    return let(
        "sums",
        sums,
        named_struct(bins=bins, passes=passes, n="sums.n", mean=mean, stddev=stddev),
    )


def clipped_term_baselines(
    panel: DataFrame, deviations: float = 3, rule: EligibilityRule = DEFAULT_ELIGIBILITY
) -> DataFrame:
    """Compute each eligible term's mean and standard deviation, sigma clipping until no outliers remain.

    Each term is first aggregated into a score histogram, and all passes run on it within a single expression. A pass
    that changes anything drops at least one whole bin, so one pass per bin guarantees convergence.
    """
    histograms = (
        totals(panel.filter("term IS NOT NULL"), "score")
        .selectExpr("*", "struct(double(score) AS score, row_count AS copies) AS bin")
        .groupBy("term")
        .agg(
            *named_columns(
                n_scores="sum(scored_rows)",
                is_eligible=rule.test(POOLED_ROWS, POOLED_MEAN),
                bins="sort_array(collect_list(bin) FILTER (WHERE scored_rows > 0))",
            )
        )
        .filter("is_eligible")
    )
    is_outlier = f"coalesce(abs({z_score('bin.score', 'state.mean', 'state.stddev')}) > {deviations}, false)"
    next_state = f"IF(size(near) = size(state.bins), state, {_clipping_state_expr('near', 'state.passes + 1')})"
    clip_expr = let("near", f"filter(state.bins, bin -> NOT {is_outlier})", next_state)
    # Once a pass drops nothing, state.passes lags the iteration index and the remaining iterations are skipped.
    merge_lambda = f"(state, turn) -> IF(state.passes < turn, state, {clip_expr})"
    final_state = f"aggregate(sequence(0, size(bins)), {_clipping_state_expr('bins', '0L')}, {merge_lambda})"
    return histograms.selectExpr(
        "term", "n_scores", f"{final_state} AS kept"
    ).selectExpr(
        "term",
        "n_scores",
        "bigint(kept.n) AS n_kept",
        "kept.passes AS rounds",
        "kept.mean AS avg_score",
        "kept.stddev AS score_stddev",
    )
