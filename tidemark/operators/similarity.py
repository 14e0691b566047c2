"""Approximate nearest-neighbour search for similar terms, avoiding an all-pairs comparison.

The correlation of two profiles is the cosine similarity of their centred, normalised vectors. The n vectors are
clustered into O(sqrt(n)) cells, and each term is compared exactly with only the members of its nearest cells (an
inverted file, or IVF, index; Sivic and Zisserman, 2003). The number of cells to probe is calibrated on the data.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tidemark.functions.arrays import array_mean, array_sum, let
from tidemark.functions.columns import named_columns
from tidemark.functions.dates import date_literal, week_start, weeks_between
from tidemark.kernels.products import (
    to_matrix,
    assign_cells,
    find_nearest_neighbours,
    fit_centroids,
    probes_needed,
)
from tidemark.plans.joins import Lookup
from tidemark.plans.layout import repartition_across_cores
from tidemark.plans.lineage import checkpoint, checkpoint_and_measure

BLOCK_ROWS = 1024
CELLS_PER_ROOT = 4

# Centroids are fitted on a bounded sample. A smaller one is searched against all profiles to calibrate the probe count.
SAMPLE_PER_CELL, MAX_SAMPLE = 32, 200_000
CALIBRATION_SAMPLE_SIZE = 400
MIN_PROBES = 3


def term_profiles(series: DataFrame, as_of: date, weeks: int) -> DataFrame:
    """Convert the last ``weeks`` weeks of each series to a unit ``vector``, dropping incomplete or constant profiles.

    ``shape`` is a hash of the vector, shared by profiles that differ only in level and scale.
    """
    start_week, end_week = (
        week_start(date_literal(day))
        for day in (as_of - timedelta(weeks=weeks - 1), as_of)
    )
    centred = let(
        "mean", array_mean("profile"), "transform(profile, score -> score - mean)"
    )
    norm = f"sqrt({array_sum('transform(centred, score -> score * score)')})"
    vector = let(
        "centred",
        centred,
        let("length", norm, "transform(centred, score -> score / length)"),
    )
    return (
        series.filter(f"first_week <= {start_week} AND last_week >= {end_week}")
        .selectExpr(
            "term",
            f"explode(array(slice(values, {weeks_between('first_week', start_week)} + 1, {weeks}))) profile",
        )
        .filter("array_min(profile) < array_max(profile)")
        .selectExpr("term", f"{vector} AS vector")
        .selectExpr(
            "*",
            "md5(string(transform(vector, part -> bigint(rint(part * 1e12))))) AS shape",
        )
    )


def _top_k_per_key(df: DataFrame, key: str, k: int, order_by: str) -> DataFrame:
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", row_number).filter(f"place <= {k}")


def assign_probe_cells(
    shapes: DataFrame, num_shapes: int, k: int, min_correlation: float, miss_rate: float
) -> DataFrame:
    """Add the ``cells`` to probe for each shape, starting with the cell that it belongs to.

    A brute-force search of a sample against all shapes determines how many probes are needed for a recall of
    ``1 - miss_rate``. If the sample has no matches, a quarter of the cells are probed.
    """
    num_cells = min(math.ceil(CELLS_PER_ROOT * math.sqrt(num_shapes)), num_shapes)
    # Shapes are hashes, so the first rows in sort order are a random sample. Its last rows do not seed a centroid.
    sample = to_matrix(
        shapes.orderBy("shape")
        .limit(min(SAMPLE_PER_CELL * num_cells, MAX_SAMPLE))
        .toArrow()["vector"]
    )
    centroids = fit_centroids(sample, num_cells)
    calibrate = partial(
        probes_needed,
        trials=sample[-CALIBRATION_SAMPLE_SIZE:],
        centres=centroids,
        k=k,
        above=min_correlation,
    )
    matches = shapes.select("vector").mapInArrow(
        calibrate, "trial bigint, correlation double, probes bigint"
    )
    probe_counts = (
        _top_k_per_key(matches, "trial", k, "correlation DESC, probes")
        .toArrow()["probes"]
        .to_numpy()
    )
    num_probes = (
        int(np.quantile(probe_counts, 1 - miss_rate, method="higher"))
        if len(probe_counts)
        else num_cells // 4
    )
    assign = partial(
        assign_cells,
        centres=centroids,
        probes=min(max(num_probes, MIN_PROBES), num_cells),
    )
    return checkpoint(
        shapes.mapInArrow(assign, f"{shapes.schema.toDDL()}, cells array<bigint>")
    )


def _tiles(assigned_shapes: DataFrame, block_rows: int) -> DataFrame:
    """Assign rows to tiles so that each query-member pair of a cell appears in exactly one tile.

    A large cell's queries and members are split into blocks, with one tile per query block and member block.
    This spreads a skewed cell across tasks without dropping any comparisons.
    """
    cell_rows = assigned_shapes.selectExpr(
        "* EXCEPT (cells)",
        "posexplode(array_prepend(cells, cells[0])) AS (visit, cell)",
    )
    cell_rows = cell_rows.selectExpr("*", "visit = 0 AS is_member")
    cell_sizes = cell_rows.groupBy("cell").agg(
        *named_columns(
            visitors="count(*)",
            member_blocks=f"ceil(count_if(is_member) / {block_rows})",
            seeker_blocks=f"ceil(count_if(NOT is_member) / {block_rows})",
        )
    )
    own_blocks = "IF(is_member, member_blocks, seeker_blocks)"
    other_blocks = "IF(is_member, seeker_blocks, member_blocks)"
    return (
        Lookup(cell_sizes.filter("member_blocks > 0"), ["cell"], weight="visitors")
        .join(cell_rows)
        .selectExpr(
            "*",
            f"pmod(xxhash64(shape), {own_blocks}) AS block",
            f"explode(sequence(0, {other_blocks} - 1)) AS other",
        )
        .selectExpr(
            "*",
            "IF(is_member, block * seeker_blocks + other, other * seeker_blocks + block) AS tile",
        )
        .select("cell", "tile", "is_member", "shape", "terms", "vector")
    )


def related_terms(
    series: DataFrame,
    as_of: date,
    weeks: int = 52,
    k: int = 5,
    min_correlation: float = 0.7,
    miss_rate: float = 0.03,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` of each term's most correlated other terms, with correlation above ``min_correlation``.

    Correlations are exact. Recall is about ``1 - miss_rate``, or 100% if all profiles fit in one block. Terms with the
    same shape are searched once; ties are broken by name, so only the first ``k + 1`` of them can be a match.
    """
    profiles = checkpoint(term_profiles(series, as_of, weeks))
    shapes = _top_k_per_key(profiles, "shape", k + 1, "term").groupBy("shape")
    shapes, metrics = checkpoint_and_measure(
        shapes.agg(
            *named_columns(terms="collect_list(term)", vector="min_by(vector, term)")
        ),
        rows="count(*)",
    )
    if metrics["rows"] > block_rows:
        assigned_shapes = assign_probe_cells(
            shapes, metrics["rows"], k, min_correlation, miss_rate
        )
    else:
        assigned_shapes = shapes.selectExpr("*", "array(0L) AS cells")
    candidates = (
        repartition_across_cores(_tiles(assigned_shapes, block_rows), "cell", "tile")
        .groupBy("cell", "tile")
        .applyInArrow(
            lambda tile: find_nearest_neighbours(tile, k + 1, min_correlation),
            "shape string, terms array<string>, correlation double",
        )
        .selectExpr("shape", "explode(terms) AS related_term", "correlation")
        .groupBy("shape", "related_term")
        .agg(*named_columns(distance="-max(correlation)"))
    )
    neighbours = _top_k_per_key(
        candidates, "shape", k + 1, "distance, related_term"
    ).groupBy("shape")
    neighbours = neighbours.agg(
        *named_columns(
            matches="sort_array(collect_list(struct(distance, related_term)))"
        )
    )
    return (
        Lookup(neighbours, ["shape"])
        .join(profiles.select("term", "shape"))
        .selectExpr(
            "term",
            f"inline(slice(filter(matches, match -> match.related_term != term), 1, {k}))",
        )
        .selectExpr("term", "related_term", "-distance AS correlation")
    )
