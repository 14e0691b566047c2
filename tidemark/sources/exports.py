"""Strict parsing of the source's CSV exports, one record per line.

Spark's CSV reader parses malformed lines leniently. These lines must be rejected with a reason instead, so this
module splits lines into fields with a regex that runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns, named_struct

FIELDS = ("dma_name", "term", "week", "rank", "score")
HEADER = ",".join(FIELDS)
MAX_SCORE = 100

# Matches one field and its comma, anchored to the end of the previous match. Possessive quantifiers avoid backtracking.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_DATE_PATTERN = r"r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
_NUMBER_PATTERN = r"r'\A[0-9]{1,18}\z'"

# Maps each rejection reason to its SQL condition. The first matching rule determines the reason.
_REJECTION_RULES = {
    "BLANK_LINE": "coalesce(raw_line, '') = ''",
    "BAD_QUOTING": "size(fields) = 0 OR array_join(fields, ',') != raw_line",
    "WRONG_FIELD_COUNT": f"size(fields) != {len(FIELDS)}",
    "MISSING_TERM": "term IS NULL",
    "BAD_WEEK": f"try_cast(week AS DATE) IS NULL OR week NOT RLIKE {_DATE_PATTERN}",
    "BAD_RANK": f"rank NOT RLIKE {_NUMBER_PATTERN}",
    "BAD_SCORE": f"score NOT RLIKE {_NUMBER_PATTERN}",
    "SCORE_TOO_HIGH": f"try_cast(score AS BIGINT) > {MAX_SCORE}",
}


def _unquote_field(field: str) -> str:
    unquoted_expr = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""nullif(IF(startswith({field}, '"'), {unquoted_expr}, {field}), '')"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and parse the rest into five string columns and a rejection ``reason`` (null if valid)."""
    regex_split_expr = (
        f"regexp_extract_all(concat(raw_line, ','), r'{_FIELD_PATTERN}', 1)"
    )
    fields_expr = (
        f"""IF(contains(raw_line, '"'), {regex_split_expr}, split(raw_line, ','))"""
    )
    unquoted_struct = named_struct(
        **{name: _unquote_field(f"get(fields, {i})") for i, name in enumerate(FIELDS)}
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _REJECTION_RULES.items()
    )
    # Generators block predicate pushdown, so each line is split and unquoted once rather than once per rule.
    return (
        lines_df.filter(f"raw_line IS DISTINCT FROM '{HEADER}'")
        .selectExpr("*", f"explode(array({fields_expr})) AS fields")
        .selectExpr("*", f"inline(array({unquoted_struct}))")
        .selectExpr("* EXCEPT (fields)", f"CASE {when_clauses} END AS reason")
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with fields cast to their target types."""
    return parsed_df.filter("reason IS NULL").selectExpr(
        "line_id",
        "dma_name",
        "term",
        "try_cast(week AS DATE) AS week",
        "try_cast(rank AS BIGINT) AS rank",
        "try_cast(score AS BIGINT) AS score",
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their source file, line ID and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_id", "raw_line", "reason"
    )


def summarize_export_quality(parsed_df: DataFrame) -> DataFrame:
    """Return the line count and first line ID per file and outcome (GOOD or a rejection reason)."""
    grouped = parsed_df.groupBy(
        "file_name", *named_columns(outcome="coalesce(reason, 'GOOD')")
    )
    return grouped.agg(
        *named_columns(line_count="count(*)", first_line_id="min(line_id)")
    )
