"""Judging each capture by the block list as it stood when the page was fetched, with built-in functions only.

A list is a log of dated *entries*: ``pattern``, ``action``, ``category``, ``effective_at`` and ``expires_at``. A
pattern is a domain, which covers its subdomains, and optionally a path, which covers all beneath it. The action is
``block``, ``allow`` for an exception, or ``remove`` to take the pattern off the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.llm.urls import extract_host, extract_path_segments
from tidemark.plans.joins import Lookup

# From weakest to strongest, among entries for one pattern with the same date.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("blocked", "matched_pattern", "category", "listed_since")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``; those of one pattern never overlap.

    An entry holds from its date, inclusive, until it expires or the pattern's next entry takes effect. A null bound
    is open. Of entries with the same date the strongest action wins, and then the latest expiry. An entry without
    a host or with an unknown action is ignored.
    """
    strength = f"array_position(array{ACTIONS}, lower(trim(action)))"
    dated = entries.selectExpr(
        rf"regexp_replace({extract_host('pattern')}, r'^\*\.', '') AS host",
        f"{extract_path_segments('pattern')} AS segments",
        "CAST(effective_at AS timestamp) AS valid_from",
        f"""struct({strength} AS strength, expires_at IS NULL AS lasting, CAST(expires_at AS timestamp) AS expires_at,
                   lower(trim(action)) AS action, CAST(category AS string) AS category) AS entry""",
    )
    superseded_at = (
        "lead(valid_from) OVER (PARTITION BY pattern ORDER BY valid_from NULLS FIRST)"
    )
    return (
        dated.filter("host != '' AND entry.strength > 0")
        .groupBy(*named_columns(pattern="concat_ws('/', host, segments)"), "valid_from")
        .agg(*named_columns(entry="max(entry)"))
        .selectExpr(
            "pattern",
            "entry.action",
            "entry.category",
            "valid_from",
            f"least(entry.expires_at, {superseded_at}) AS valid_to",
        )
        .filter("action != 'remove' AND (valid_from < valid_to) IS NOT FALSE")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture, with all its columns and the ``VERDICT_COLUMNS``, which replace any of the same name.

    Captures need ``url`` and ``fetched_at``. Of the entries in force at that instant the most specific decides: the
    longest domain, then the longest path. A capture without a time is judged by the entries that have no end. One
    with a null or hostless URL matches nothing. Repeated rows stay, and an empty list blocks nothing.
    """
    kept = [
        name.replace("`", "``")
        for name in captures.columns
        if name.lower() not in VERDICT_COLUMNS
    ]
    return _join_entries_as_of(captures, entries).selectExpr(
        *(f"capture.`{name}`" for name in kept),
        "entry.action <=> 'block' AS blocked",
        "entry.pattern AS matched_pattern",
        "entry.category",
        "entry.valid_from AS listed_since",
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures that ``judge_captures`` does not block, with just their own columns."""
    return (
        _join_entries_as_of(captures, entries)
        .filter("NOT entry.action <=> 'block'")
        .select("capture.*")
    )


def _join_entries_as_of(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The as-of join: an equi-join on the patterns that could cover a URL, narrowed to the interval of its fetch."""
    intervals = Lookup(build_validity_intervals(entries), ["pattern"])
    # No pattern is deeper than this, so a long URL yields no more candidates than the list could match.
    labels, segments = intervals.table.selectExpr(
        "coalesce(max(size(split(substring_index(pattern, '/', 1), '[.]'))), 1)",
        "coalesce(max(size(split(pattern, '/'))) - 1, 0)",
    ).first()
    keyed = captures.selectExpr(
        "struct(*) AS capture",
        "struct(url, CAST(fetched_at AS timestamp) AS at) AS fetch",
    )
    deciding = (
        intervals.join(
            keyed.selectExpr(
                "fetch",
                f"split({extract_host('fetch.url')}, '[.]') AS labels",
                f"{extract_path_segments('fetch.url')} AS segments",
            )
            .selectExpr(
                "*", f"explode(sequence(1, least(size(labels), {labels}))) AS n_labels"
            )
            .selectExpr(
                "*", "array_join(slice(labels, -n_labels, n_labels), '.') AS domain"
            )
            .selectExpr(
                "*",
                f"explode(sequence(0, least(size(segments), {segments}))) AS n_segments",
            )
            .selectExpr(
                "*", "concat_ws('/', domain, slice(segments, 1, n_segments)) AS pattern"
            )
        )
        .filter(
            "(valid_from <= fetch.at) IS NOT FALSE AND (valid_to IS NULL OR fetch.at < valid_to)"
        )
        .groupBy("fetch")
        .agg(
            *named_columns(
                entry="max(struct(n_labels, n_segments, pattern, action, category, valid_from))"
            )
        )
    )
    return Lookup(deciding, ["fetch"]).join(keyed, "left")
