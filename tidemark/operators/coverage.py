"""Low-cost coverage and distribution summaries: HyperLogLog distinct counts and histogram-based quantiles."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.functions.dates import add_weeks, date_literal

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
SKETCH_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _hll_sketch_expr(value: str) -> str:
    return f"hll_sketch_agg({value}, {SKETCH_BITS})"


def _hll_estimate_expr(sketch: str) -> str:
    """Return SQL for a sketch's cardinality estimate. The self-union makes it independent of insertion order."""
    return f"coalesce(hll_sketch_estimate(hll_union({sketch}, {sketch})), 0)"


def approx_market_coverage(panel: DataFrame) -> DataFrame:
    """Return each market's exact row count and approximate distinct counts of terms and term-weeks."""
    term_week_hash = "IF(term IS NULL OR week IS NULL, NULL, xxhash64(term, week))"
    return panel.groupBy("dma_name").agg(
        *named_columns(
            row_count="count(*)",
            unique_terms=_hll_estimate_expr(
                _hll_sketch_expr("IF(term IS NULL, NULL, xxhash64(term))")
            ),
            unique_term_weeks=_hll_estimate_expr(_hll_sketch_expr(term_week_hash)),
        )
    )


def approx_rolling_coverage(
    features: DataFrame, start_date: date, end_date: date, window_days: int = 90
) -> DataFrame:
    """Count rows, distinct terms and distinct pairs in a trailing window, weekly from ``start_date`` to ``end_date``.

    Each week is sketched once, and only the sketches are replicated to the windows that contain that week.
    """
    num_reports = max((end_date - start_date).days // 7 + 1, 0)
    weekly_sketches = features.groupBy(
        *named_columns(day=f"datediff(week, {date_literal(start_date)})")
    ).agg(
        *named_columns(
            week_rows="count(*)",
            terms=_hll_sketch_expr("xxhash64(term)"),
            pairs=_hll_sketch_expr("xxhash64(term, dma_name)"),
        )
    )
    report_indices = f"filter(sequence(ceil(day / 7), ceil((day + {window_days}) / 7)), n -> 7 * n <= day + {window_days})"
    return (
        weekly_sketches.selectExpr(
            f"explode({report_indices}) AS report_no", "week_rows", "terms", "pairs"
        )
        .filter(f"report_no >= 0 AND report_no < {num_reports}")
        .unionByName(
            features.sparkSession.range(0, num_reports, 1, 1).toDF("report_no"),
            allowMissingColumns=True,
        )
        .groupBy(
            *named_columns(report_date=add_weeks(date_literal(start_date), "report_no"))
        )
        .agg(
            *named_columns(
                row_count="coalesce(sum(week_rows), 0)",
                unique_terms=_hll_estimate_expr("hll_union_agg(terms)"),
                unique_pairs=_hll_estimate_expr("hll_union_agg(pairs)"),
            )
        )
    )


def score_quantiles(
    histograms: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute each term's score quantiles from totals per term and ``score``.

    There are only about a hundred distinct scores, so the histogram is exact and smaller than a quantile sketch.
    """
    quantile_exprs = {
        name: f"min(score) FILTER (WHERE reached >= {probability} * n_scores)"
        for name, probability in quantiles.items()
    }
    return (
        histograms.filter("score IS NOT NULL")
        .selectExpr(
            "term",
            "score",
            "sum(row_count) OVER (PARTITION BY term) AS n_scores",
            "sum(row_count) OVER (PARTITION BY term ORDER BY score) AS reached",
        )
        .groupBy("term", "n_scores")
        .agg(*named_columns(**quantile_exprs))
    )
