"""Near-duplicate detection using an exact Jaccard self-join on word shingles with prefix filtering.

1. Count shingles across the corpus and order them by ascending frequency. Two sets that meet the threshold must share
   a shingle in their *prefixes* (the rarest 20% at an 80% threshold), so documents with no shared prefix shingle are pruned.
2. Reduce each remaining document to a *profile*: its set size and its non-unique shingles. Documents with the same
   profile, such as exact duplicates or copies edited in the same place, have the same matches and form an equivalence *class*.
3. Group classes by their most frequent prefix shingle (``clan``) and split each group into bounded buckets, or *cells*.
   Joining cells on prefix shingles produces cell pairs, or *tiles*. Each candidate class pair belongs to exactly one tile.
4. Within each tile, apply the length, positional and suffix filters, then verify each remaining pair once.

Shingles are compared by 56-bit hash, and tasks only emit matching pairs (*links*) on request. The number of links grows
quadratically with the number of distinct near-duplicates of a text, but connected components need only a subset. Each
cell of a skewed group is therefore joined with one other first, and tiles within the resulting components are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData

from tidemark.functions.columns import named_columns
from tidemark.llm.corpus import with_row_key, drop_by_row_keys
from tidemark.llm.frequencies import BLOCK_BYTES, DocumentBlocks, SharedKeys
from tidemark.llm.kernels.arrays import (
    distinct_per_list,
    flatten_list_array,
    lengths_to_offsets,
    reduce_lists,
    to_list_array,
)
from tidemark.llm.kernels.set_join import PrefixIndex, prefix_length
from tidemark.llm.kernels.words import shingles, split_words
from tidemark.plans.components import connected_components
from tidemark.plans.joins import Lookup
from tidemark.plans.layout import repartition_across_cores
from tidemark.plans.lineage import checkpoint
from tidemark.plans.rows import union_by_name
from tidemark.session import default_settings

CELL_SHINGLES = 1 << 18
# Short documents count as this many shingles when sizing cells, which bounds the number of pairs per tile.
MIN_SHINGLE_COST = 512

# Delete full-corpus shuffle files once the result is checkpointed instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PROFILES_SCHEMA = "doc_id bigint, text_hash bigint, repeats bigint, n_shingles bigint, profile string, tokens array<bigint>"
_TOTAL_SHINGLE_COST = f"sum(greatest(n_shingles, {MIN_SHINGLE_COST}))"
_ROW_KEY = "struct(doc_id, text_hash) AS row_key"
_ROW_ORDER = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"


class JaccardJoin:
    """Link documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than ``shingle_words``
    forms a single shingle; a null text or one with no words has no shingles and matches nothing. Rows with the same ID
    and text are treated as one document and get the same result. Different texts with the same ID are separate
    documents, and null IDs sort last. Other columns are ignored. ``block_bytes`` and ``cell_shingles`` control task
    size and do not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = 80,
        shingle_words: int = 5,
        block_bytes: int = BLOCK_BYTES,
        cell_shingles: int = CELL_SHINGLES,
    ) -> None:
        if percent not in range(1, 101) or shingle_words < 1:
            raise ValueError(
                "percent must be a whole number from 1 to 100, and a shingle needs a word"
            )
        self._docs = docs
        self._percent = percent
        self._cell_shingles = cell_shingles
        self._blocks = DocumentBlocks(docs, block_bytes)
        profiles = self._blocks.visit_with_shared_keys(
            lambda block: _shingle_sets(block, shingle_words)[0],
            lambda block, shared_keys: _profiles(
                block, shared_keys, shingle_words, percent
            ),
            _PROFILES_SCHEMA,
        )
        with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            self._profiles = checkpoint(profiles)
            classes = self._profiles.filter("profile IS NOT NULL").groupBy(
                "profile", "n_shingles"
            )
            self._classes = self._keep(
                classes.agg(
                    *named_columns(
                        tokens="first(tokens)",
                        members="count(*)",
                        first_row=f"min({_ROW_ORDER})",
                    )
                )
            )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each input row.

        ``component_id`` is the minimum ID in the connected component. For a linked document, ``class_id`` is the
        minimum ID in its class.
        """
        columns = [
            "doc_id",
            "n_shingles",
            "leader.doc_id AS component_id",
            "class_id",
            "repeats",
        ]
        return self._blocks.repeat(self._verdicts.selectExpr(*columns))

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other matching documents, for each input row."""
        inter_class = self._forests(self._all_tiles(self._cells)).select(
            "profile", "links"
        )
        intra_class = self._classes.filter(self._linked_within).selectExpr(
            "profile", "members - 1"
        )
        counts = Lookup(
            inter_class.union(intra_class)
            .groupBy("profile")
            .agg(*named_columns(links="sum(links)")),
            ["profile"],
        )
        with_counts = counts.join(self._profiles.drop("tokens"), "left")
        return self._blocks.repeat(
            with_counts.selectExpr("doc_id", "coalesce(links, 0) AS n_links", "repeats")
        )

    def class_links(self) -> DataFrame:
        """Return matching class pairs as ``class_id``, ``other_class_id`` and ``similarity``.

        The similarity applies to every pair of their members. A class whose members match each other is paired with itself.
        """
        percent = self._percent
        inter_class = self._all_tiles(self._cells).applyInArrow(
            lambda tile: _list_links(tile, percent),
            "class_id bigint, other_class_id bigint, similarity double",
        )
        intra_class = self._classes.filter(self._linked_within).selectExpr(
            "first_row.doc_id",
            "first_row.doc_id",
            "size(tokens) / (2 * n_shingles - size(tokens))",
        )
        return inter_class.union(intra_class)

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the minimum ID per component and preserving all columns."""
        is_canonical = f"leader = {_ROW_ORDER}"
        unique_docs = drop_by_row_keys(
            self._docs,
            self._verdicts.filter(f"repeats > 1 OR NOT {is_canonical}").selectExpr(
                _ROW_KEY
            ),
        )
        if not self._blocks.has_repeats:
            return unique_docs
        duplicate_keys = Lookup(
            self._verdicts.filter(f"repeats > 1 AND {is_canonical}").selectExpr(
                _ROW_KEY
            ),
            ["row_key"],
        )
        duplicates = duplicate_keys.join(with_row_key(self._docs), "left_semi").groupBy(
            "row_key"
        )
        return unique_docs.union(
            duplicates.agg(
                *named_columns(document="min_by(document, to_json(document))")
            ).select("document.*")
        )

    def _keep(self, df: DataFrame) -> DataFrame:
        """Coalesce and checkpoint a corpus aggregate, which never needs more partitions than the corpus itself."""
        return checkpoint(df.coalesce(self._blocks.tasks))

    def _lookup(self, df: DataFrame, key: str, weight_col: str) -> Lookup:
        """Build a lookup table. Shingle tables are never broadcast, as they are about as large as the postings they join."""
        return Lookup(
            df.coalesce(self._blocks.tasks), [key], weight_col, broadcast=key != "token"
        )

    @property
    def _linked_within(self) -> str:
        """SQL predicate for classes whose members match each other. Any two members share exactly the class's ``tokens``."""
        return f"members > 1 AND 100L * size(tokens) >= {self._percent} * (2 * n_shingles - size(tokens))"

    @cached_property
    def _cells(self) -> DataFrame:
        """Cell assignments for classes with a shared prefix shingle, grouped by their most frequent one."""
        prefix_length_expr = f"CAST(size(tokens) - (n_shingles * {self._percent} + 99) DIV 100 + 1 AS int)"
        postings = self._classes.selectExpr(
            "profile",
            "n_shingles",
            f"explode(slice(tokens, 1, {prefix_length_expr})) AS token",
        )
        shared_tokens = (
            postings.groupBy("token")
            .agg(*named_columns(holders="count(*)"))
            .filter("holders > 1")
        )
        return self._in_cells(
            self._lookup(shared_tokens, "token", "holders")
            .join(postings)
            .groupBy("profile", "n_shingles")
            .agg(
                *named_columns(
                    prefix="collect_list(token)",
                    clan="max(struct(holders, token)).token",
                    connected="false",
                )
            )
        )

    def _in_cells(self, classes: DataFrame) -> DataFrame:
        """Salt each group key (``clan``) across enough buckets (``pieces``) to bound the size of each ``cell``."""
        classes = self._keep(classes)
        bucket_counts = classes.groupBy("clan").agg(
            *named_columns(
                pieces=f"ceil({_TOTAL_SHINGLE_COST} / {self._cell_shingles})"
            )
        )
        with_bucket_counts = self._lookup(bucket_counts, "clan", "pieces").join(classes)
        return with_bucket_counts.selectExpr(
            "*", "xxhash64(clan, pmod(xxhash64(profile), pieces)) AS cell"
        )

    def _with_fringes(self, cells: DataFrame) -> DataFrame:
        """Reassign classes that share a prefix shingle with a skewed group to that group, to avoid extra tiles."""
        postings = cells.selectExpr(
            "profile", "pieces", "clan", "explode(prefix) AS token"
        )
        token_stats = postings.groupBy("token").agg(
            *named_columns(crowd="max(struct(pieces, clan))", holders="count(*)")
        )
        skewed_postings = self._lookup(
            token_stats.filter("crowd.pieces > 1"), "token", "holders"
        ).join(postings)
        target_groups = skewed_postings.groupBy("profile").agg(
            *named_columns(crowd="max(crowd).clan")
        )
        return cells.join(target_groups, "profile", "left").selectExpr(
            "profile",
            "n_shingles",
            "prefix",
            "coalesce(crowd, clan) AS clan",
            "connected",
        )

    def _all_tiles(self, cells: DataFrame) -> GroupedData:
        """Build tiles for cell pairs that share a prefix shingle and pass the length filter.

        Pairs within an already connected group are excluded. Cells are joined to groups first and then to those
        groups' cells, so the excluded pairs are never generated.
        """
        cell_postings = self._keep(
            cells.selectExpr(
                "explode(prefix) AS token", "clan", "connected", "cell", "n_shingles"
            )
            .groupBy("token", "clan", "connected", "cell")
            .agg(*named_columns(shortest="min(n_shingles)", longest="max(n_shingles)"))
        )
        other_postings = cell_postings.drop("connected").toDF(
            "token", "other_clan", "other", "other_shortest", "other_longest"
        )
        cell_pairs = (
            cell_postings.join(
                other_postings.select("token", "other_clan").distinct(), "token"
            )
            .filter("clan != other_clan OR NOT connected")
            .join(other_postings, ["token", "other_clan"])
            .filter("cell <= other")
            .filter(
                f"100 * least(longest, other_longest) >= {self._percent} * greatest(shortest, other_shortest)"
            )
        )
        return self._tiles(cells, cell_pairs.selectExpr("cell AS low", "other AS high"))

    def _tiles(self, cells: DataFrame, cell_pairs: DataFrame) -> GroupedData:
        """Group the classes of both cells for each ``(low, high)`` pair. A cell may be paired with itself."""
        tile_cells = cell_pairs.distinct().selectExpr(
            "low", "high", "explode(array_distinct(array(low, high))) AS cell"
        )
        tile_classes = self._classes.join(
            cells.select("profile", "cell"), "profile"
        ).join(tile_cells, "cell")
        return repartition_across_cores(tile_classes, "low", "high").groupBy(
            "low", "high"
        )

    def _forests(self, tiles: GroupedData) -> DataFrame:
        percent = self._percent
        schema = "profile string, root string, links bigint"
        return self._keep(
            tiles.applyInArrow(
                lambda tile: _build_spanning_forest(tile, percent), schema
            )
        )

    def _spanning_links(self) -> DataFrame:
        """Return a reduced set of edges between classes that preserves the connected components."""
        cells, initial_edges = self._cells, []
        if not cells.filter("pieces > 1").isEmpty():
            cells = self._in_cells(self._with_fringes(cells))
            skewed_cells = cells.filter("pieces > 1")
            first_cell_pairs = skewed_cells.selectExpr(
                "xxhash64(clan, 0L) AS low", "cell AS high"
            )
            initial_edges = [
                _find_component_roots(
                    self._forests(self._tiles(skewed_cells, first_cell_pairs))
                )
            ]
            with_roots = cells.join(initial_edges[0], "profile", "left")
            component_sizes = (
                with_roots.filter("root IS NOT NULL")
                .groupBy("root")
                .agg(*named_columns(volume=_TOTAL_SHINGLE_COST))
            )
            large_components = self._lookup(
                component_sizes.filter(f"volume > {self._cell_shingles}"),
                "root",
                "volume",
            )
            group_cols = named_columns(
                clan="IF(volume IS NULL, clan, xxhash64(root))",
                connected="volume IS NOT NULL",
            )
            cells = self._in_cells(
                large_components.join(with_roots, "left").select(
                    "profile", "n_shingles", "prefix", *group_cols
                )
            )
        return union_by_name([*initial_edges, self._forests(self._all_tiles(cells))])

    @cached_property
    def _verdicts(self) -> DataFrame:
        """One row per distinct document, with its class ID and its component's canonical (minimum) row as ``leader``."""
        linked_classes = self._keep(
            self._classes.selectExpr(
                "profile",
                "first_row",
                "members",
                f"{self._linked_within} AS linked_within",
            )
            .join(_find_component_roots(self._spanning_links()), "profile", "left")
            .filter("linked_within OR root IS NOT NULL")
            .selectExpr(
                "profile", "first_row", "members", "coalesce(root, profile) AS root"
            )
        )
        canonical_rows = linked_classes.groupBy("root").agg(
            *named_columns(leader="min(first_row)", classes="count(*)")
        )
        class_assignments = (
            self._lookup(canonical_rows, "root", "classes")
            .join(linked_classes)
            .drop("root", "classes")
        )
        return (
            self._lookup(class_assignments, "profile", "members")
            .join(self._profiles.drop("tokens"), "left")
            .selectExpr(
                "doc_id",
                "text_hash",
                "repeats",
                "n_shingles",
                f"coalesce(leader, {_ROW_ORDER}) AS leader",
                "coalesce(first_row.doc_id, doc_id) AS class_id",
            )
        )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("profile", "root")).toDF("profile", "root")


def _shingle_sets(block: pa.Table, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(block["text"]))
    return distinct_per_list(*shingles(words.hashes(), words.offsets, shingle_words))


def _profiles(
    block: pa.Table, shared_keys: SharedKeys, shingle_words: int, percent: int
) -> pa.Table:
    """Compute each document's shingle count and, for match candidates, its shared shingles as tokens sorted rarest first."""
    keys, offsets = _shingle_sets(block, shingle_words)
    sizes = np.diff(offsets)
    frequencies = shared_keys.look_up(keys)
    token_counts = reduce_lists(np.add, frequencies > 0, offsets)
    token_counts[prefix_length(sizes, token_counts, percent) < 1] = 0
    token_mask = (frequencies > 0) & np.repeat(token_counts > 0, sizes)
    # The high byte stores the log-scaled frequency, with four steps per doubling.
    tokens = (4 * np.log2(frequencies[token_mask])).astype(np.int64) << 56 | (
        keys[token_mask] >> 8
    ).view(np.int64)
    token_offsets = lengths_to_offsets(token_counts)
    profiles = [None] * len(block)
    for row in np.flatnonzero(token_counts):
        doc_tokens = tokens[token_offsets[row] : token_offsets[row + 1]]
        doc_tokens.sort()
        profiles[row] = xxhash.xxh3_128_hexdigest(doc_tokens, seed=int(sizes[row]))
    passthrough = {name: block[name] for name in ("doc_id", "text_hash", "repeats")}
    return pa.table(
        passthrough
        | {
            "n_shingles": sizes,
            "profile": pa.array(profiles, pa.string()),
            "tokens": to_list_array(tokens, token_offsets),
        }
    )


def _iter_tile_matches(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Probe the low cell with the high cell, yielding ``(row, matching rows, overlaps)``. ``tile`` must be sorted by cell."""
    cells = tile["cell"].to_numpy()
    build_rows = np.flatnonzero(cells == cells[0])
    probe_rows = np.flatnonzero(cells == cells[-1])
    index = PrefixIndex(
        tile["n_shingles"].to_numpy(),
        *flatten_list_array(tile["tokens"]),
        build_rows,
        percent,
    )
    for probe in probe_rows[probe_rows > 0]:
        matches, overlaps = index.matches(probe)
        if len(matches):
            yield probe, matches, overlaps


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Return one row per linked class, with its component root and matching document count within the tile."""
    tile = tile.sort_by([("cell", "ascending"), ("profile", "ascending")])
    member_counts = tile["members"].to_numpy()
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for probe, matches, _ in _iter_tile_matches(tile, percent):
        link_counts[probe] += member_counts[matches].sum()
        link_counts[matches] += member_counts[probe]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[matches]] = merge_mask[roots[probe]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    profiles = tile["profile"]
    return pa.table(
        {"profile": profiles, "root": profiles.take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def _list_links(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("cell")
    match_arrays = [
        np.stack(np.broadcast_arrays(*match))
        for match in _iter_tile_matches(tile, percent)
    ]
    probes, matches, overlaps = np.hstack([np.zeros((3, 0), np.int64), *match_arrays])
    class_ids = pc.struct_field(tile["first_row"], "doc_id")
    sizes = tile["n_shingles"].to_numpy()
    endpoints = class_ids.take(probes), class_ids.take(matches)
    return pa.table(
        {
            "class_id": pc.min_element_wise(*endpoints),
            "other_class_id": pc.max_element_wise(*endpoints, skip_nulls=False),
            "similarity": overlaps / (sizes[probes] + sizes[matches] - overlaps),
        }
    )
