"""Extract the main text of web pages using a wrapper (page template) inferred per host from all its pages.

Each task aligns its pages into one partial wrapper per host. Only the partial wrappers are shuffled, and they are
merged in two stages, so even a host with a third of all pages causes no skew. The final wrappers are joined to the
pages in a second scan.

Classes and ids that vary between pages, such as heading anchors, would make a wrapper grow with the host's page count.
For such hosts, element names are counted across all pages, which are then realigned with rare names reduced to tags.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.llm.corpus import map_texts, split_batches
from tidemark.llm.kernels.articles import (
    ExtractionRule,
    matches_wrapper,
    read_article,
    derive_rules,
)
from tidemark.llm.kernels.markup import names_in, parse_html
from tidemark.llm.kernels.wrappers import WrapperNode
from tidemark.llm.urls import extract_host
from tidemark.plans.joins import Lookup
from tidemark.plans.lineage import checkpoint, checkpoint_and_measure
from tidemark.plans.rows import union_by_name

MAX_TERMS = 5000
MAX_BUFFERED_TERMS = 100_000
MERGE_SALTS = 256
# Names on at least this fraction of a host's pages are part of its template and are never reduced to bare tags.
TEMPLATE_SHARE = 0.1

_HTML = "make_valid_utf8(coalesce(CAST(html AS string), ''))"
_PARTIAL_WRAPPERS_SCHEMA = "host string, wrapper string"
_WRAPPERS_SCHEMA = "host string, pages bigint, pattern string, rules string"


def infer_wrappers(pages: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Return one row per ``host`` with its ``pages`` count, wrapper ``pattern`` and extraction ``rules``.

    Each wrapper is inferred from all of the host's pages. One that exceeds ``max_terms`` is generalised by keeping
    progressively fewer of each tag's most frequent names. It can still exceed the limit if the template's names and
    tag nesting require it. Pages without a host are skipped. The result can be stored and reused for later crawls.
    """
    host_pages = pages.selectExpr(
        f"{extract_host('url')} AS host", f"{_HTML} AS text"
    ).filter("host != '' AND text != ''")
    pending_pages = host_pages.selectExpr("*", "'null' AS names")
    name_counts = None
    names_lookup = None
    results = []
    for max_per_tag in (max_terms // 10, max_terms // 100, 0):
        wrappers, metrics = checkpoint_and_measure(
            _align_pages(pending_pages, max_terms), crowded="count_if(rules IS NULL)"
        )
        results.append(
            _attach_template_names(wrappers.filter("rules IS NOT NULL"), names_lookup)
        )
        if not metrics["crowded"]:
            return union_by_name(results)
        oversized_hosts = Lookup(
            wrappers.filter("rules IS NULL").select("host"), ["host"]
        )
        name_counts = (
            _count_names(oversized_hosts.join(host_pages, "left_semi"))
            if name_counts is None
            else oversized_hosts.join(name_counts, "left_semi")
        )
        names_lookup = Lookup(
            _frequent_names(name_counts, max_per_tag), ["host"], weight="pages"
        )
        pending_pages = names_lookup.join(host_pages).drop("pages")
    return union_by_name(
        [
            *results,
            _attach_template_names(_align_pages(pending_pages, math.inf), names_lookup),
        ]
    )


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text`` and ``n_chars`` for every input row, including duplicates.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines. Null or empty pages, and pages without an article, produce an empty string.

    By default, ``wrappers`` are inferred from ``pages``. A page that has no wrapper (e.g. a null URL) or does not
    match its host's wrapper falls back to one inferred from that page alone. Extra columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    host_pages = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "url",
        f"{extract_host('url')} AS host",
        f"{_HTML} AS text",
    )

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoded_rules = batch["rules"].fill_null("null").dictionary_encode()
            parsed_rules = [
                json.loads(rules_json)
                for rules_json in encoded_rules.dictionary.to_pylist()
            ]
            name_sets = [
                frozenset(rule["names"]) if rule and "names" in rule else None
                for rule in parsed_rules
            ]
            page_rule_pairs = zip(
                batch["text"].to_pylist(), encoded_rules.indices.to_pylist()
            )
            texts = [
                _extract_article_text(page, parsed_rules[i], name_sets[i])
                for page, i in page_rule_pairs
            ]
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )

    return (
        Lookup(wrappers.select("host", "pages", "rules"), ["host"], weight="pages")
        .join(host_pages, "left")
        .select("page_id", "url", "text", "rules")
        .mapInArrow(extract_partition, "page_id bigint, url string, text string")
        .selectExpr("*", "CAST(char_length(text) AS bigint) AS n_chars")
    )


def _extract_article_text(
    html: str, rules: ExtractionRule | None, names: frozenset[str] | None
) -> str:
    page = parse_html(html, names)
    if not rules or not matches_wrapper(page, rules):
        page = page if names is None else parse_html(html)
        rules = derive_rules(WrapperNode.of([page]))
    return "\n".join(read_article(page, rules))


def _align_pages(host_pages: DataFrame, max_terms: float) -> DataFrame:
    """Parse pages with their ``names`` and align them into one wrapper per host, null if it exceeds ``max_terms``."""

    def build_page_wrappers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, WrapperNode]]:
        for batch in split_batches(batches):
            encoded_names = batch["names"].dictionary_encode()
            name_sets = [
                names and frozenset(names)
                for names in map(json.loads, encoded_names.dictionary.to_pylist())
            ]
            for (host, page), i in zip(
                _iter_rows([batch], "host", "text"), encoded_names.indices.to_pylist()
            ):
                yield host, WrapperNode.of([parse_html(page, name_sets[i])])

    def merge_partials(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[dict[str, WrapperNode | None]]:
        partials = (
            (host, wrapper_json and WrapperNode.from_json(wrapper_json))
            for host, wrapper_json in _iter_rows(batches, "host", "wrapper")
        )
        return _merge_by_host(partials, max_terms)

    return (
        host_pages.mapInArrow(
            lambda batches: map(
                _to_partial_wrapper_batch,
                _merge_by_host(build_page_wrappers(batches), max_terms),
            ),
            _PARTIAL_WRAPPERS_SCHEMA,
        )
        .selectExpr("*", f"spark_partition_id() % {MERGE_SALTS} AS salt")
        .repartition("host", "salt")
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(
            lambda batches: map(_to_partial_wrapper_batch, merge_partials(batches)),
            _PARTIAL_WRAPPERS_SCHEMA,
        )
        .repartition("host")
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(
            lambda batches: map(_to_wrapper_batch, merge_partials(batches)),
            _WRAPPERS_SCHEMA,
        )
    )


def _count_names(host_pages: DataFrame) -> DataFrame:
    """Count the ``pages`` containing each ``name`` per ``host``. Every page counts towards ``body``."""

    def extract_names(batch: pa.Array) -> dict:
        return {
            "names": [
                ["body", *names_in(parse_html(page))] for page in batch.to_pylist()
            ]
        }

    page_names = map_texts(host_pages, extract_names, "names array<string>").selectExpr(
        "host", "explode(names) AS name"
    )
    return checkpoint(
        page_names.groupBy("host", "name").agg(*named_columns(pages="count(*)"))
    )


def _frequent_names(name_counts: DataFrame, max_per_tag: int) -> DataFrame:
    """Return each host's ``pages`` count and JSON ``names``: its template names plus the top ``max_per_tag`` per tag.

    Names of the same tag that tie on frequency are kept or dropped together.
    """
    tag_window = "PARTITION BY host, tag"
    top_names = (
        name_counts.selectExpr("*", "regexp_extract(name, '^[^.#]*', 0) AS tag")
        .selectExpr(
            "*", f"row_number() OVER ({tag_window} ORDER BY pages DESC, name) AS place"
        )
        .filter(f"place <= {max_per_tag + 1}")
        .selectExpr(
            "*",
            f"max(IF(place > {max_per_tag}, pages, 0)) OVER ({tag_window}) AS too_few",
        )
        .filter("pages > too_few")
    )
    host_totals = Lookup(
        name_counts.filter("name = 'body'").selectExpr("host", "pages AS all_pages"),
        ["host"],
    )
    template_names = host_totals.join(name_counts).filter(
        f"pages >= {TEMPLATE_SHARE} * all_pages"
    )
    return (
        union_by_name(
            df.select("host", "name", "pages") for df in (top_names, template_names)
        )
        .groupBy("host")
        .agg(
            *named_columns(
                pages="max(pages)", names="to_json(sort_array(collect_set(name)))"
            )
        )
    )


def _attach_template_names(
    wrappers: DataFrame, names_lookup: Lookup | None
) -> DataFrame:
    """Add the retained names to the root rule so that extraction parses pages the same way as alignment."""
    if names_lookup is None:
        return wrappers
    rules_expr = """concat('{"names": ', names, ', ', substr(rules, 2)) AS rules"""
    return wrappers.join(names_lookup.table.drop("pages"), "host").selectExpr(
        "host", "pages", "pattern", rules_expr
    )


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[column].to_pylist() for column in columns))


def _merge_by_host(
    partials: Iterable[tuple[str, WrapperNode | None]], max_terms: float
) -> Iterator[dict[str, WrapperNode | None]]:
    """Merge partial wrappers by host, mapping a host to None if its wrapper exceeds ``max_terms``.

    The buffer is flushed when full, but only at host boundaries, so sorted input yields each host once.
    """
    wrappers = {}
    term_counts = {}
    buffered_terms = 0
    previous_host = None
    for host, incoming in partials:
        if buffered_terms > MAX_BUFFERED_TERMS and host != previous_host:
            yield wrappers
            wrappers, term_counts, buffered_terms = {}, {}, 0
        wrapper = wrappers.setdefault(host, incoming)
        previous_host = host
        if wrapper and incoming:
            added_terms = (
                incoming.size() if wrapper is incoming else wrapper.absorb(incoming)
            )
            term_counts[host], buffered_terms = (
                term_counts.get(host, 0) + added_terms,
                buffered_terms + added_terms,
            )
        if not incoming or term_counts.get(host, 0) > max_terms:
            wrappers[host] = None
    if wrappers:
        yield wrappers


def _to_partial_wrapper_batch(
    wrappers: dict[str, WrapperNode | None],
) -> pa.RecordBatch:
    serialised = pa.array(
        [wrapper and wrapper.to_json() for wrapper in wrappers.values()], pa.string()
    )
    return pa.record_batch({"host": list(wrappers), "wrapper": serialised})


def _to_wrapper_batch(wrappers: dict[str, WrapperNode | None]) -> pa.RecordBatch:
    rows = [
        (
            {
                "host": host,
                "pages": wrapper.pages,
                "pattern": wrapper.pattern(),
                "rules": json.dumps(derive_rules(wrapper)),
            }
            if wrapper
            else {"host": host}
        )
        for host, wrapper in wrappers.items()
    ]
    columns = {
        "host": pa.string(),
        "pages": pa.int64(),
        "pattern": pa.string(),
        "rules": pa.string(),
    }
    return pa.RecordBatch.from_pylist(rows, pa.schema(columns))
