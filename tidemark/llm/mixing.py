"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), with built-in functions only.

Each document gets a *rate*, its expected number of copies. Of all rates that give every source its target number
of words, entropy balancing picks those closest to one copy each. They have the form
``min(max_copies, exp(tilt * relative size))``, where a source's ``tilt`` is the multiplier of its constraint.
Newton's method finds the tilts on the convex dual, whose Hessian is diagonal because sources do not overlap, so
every step is one aggregation and nothing is collected. The rates are then rounded into whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import named_columns
from tidemark.llm.corpus import DOC_ID, RAW_TEXT, WORD_COUNT
from tidemark.plans.joins import Lookup
from tidemark.plans.lineage import checkpoint, checkpoint_and_measure

TOLERANCE = 1e-4
MAX_STEPS = 200
NUM_PRIORITY_BUCKETS = 128
MAX_TOP_UP_CANDIDATES = 200
ROWS_PER_TASK = 100_000

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class MixConfig:
    """What the mix should hold.

    ``weights`` maps sources to weights, with 0 for those not named. A sequence is instead dealt out again and again
    over the sources in code-point order, the null source last. The sources share ``volume`` times all words by
    weight. None gets more than ``max_copies`` times its own words; the excess is shared among the others.

    With ``length_power`` 1 every document weighs alike in the entropy, so rates stray furthest from 1 for long
    documents. With 0 every word does, and a source's documents all get one rate. ``seed`` varies the rounding.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_copies: int = 2
    length_power: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "a recipe needs weights and a volume that are not negative, and at least one copy"
            )


def compute_copy_counts(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """How often the mix takes each input row.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the words ``taken``, and
    ``source``, ``rate`` and ``copies``. The copies are the rate rounded up or down, and a source misses its target
    by at most half a document. Reruns agree.

    The null source is a source like any other. A null text or one without words has size 0 and no copy. Repeated
    rows all count and are rounded alike, as one document. Other columns are ignored.
    """
    sizes = checkpoint(_sizes(docs, recipe, f"{DOC_ID} AS doc_id"))
    return _with_copy_counts(
        sizes, _build_sampling_plan(sizes, recipe), recipe
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "stratum.source",
        "rate",
        "copies",
    )


def mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Each row with all its columns, as often as ``plan_copies`` says. Texts are read twice and never shuffled."""
    plan = _build_sampling_plan(checkpoint(_sizes(docs, recipe)), recipe)
    copies = _with_copy_counts(
        _sizes(docs, recipe, "struct(*) AS document"), plan, recipe
    )
    return copies.selectExpr("document", "explode(array_repeat(0, copies))").select(
        "document.*"
    )


def compute_source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add the ``target`` to a table with one row per ``stratum`` and its ``source_size``.

    Sources reach their limit in the order of limit over weight. Supposing that the first so many do gives a number
    of words per unit of weight for the rest, and the true one is the greatest of these.
    """
    if isinstance(recipe.weights, Mapping):
        listed = [
            F.lit(part)
            for name, weight in recipe.weights.items()
            if name is not None
            for part in (name, weight)
        ]
        by_name = F.try_element_at(
            F.create_map(*listed).cast("map<string, double>"), F.col("stratum.source")
        )
        weight = F.when(F.isnull("stratum.source"), recipe.weights.get(None)).otherwise(
            by_name
        )
    else:
        rank = F.expr("row_number() OVER (ORDER BY stratum.source NULLS LAST) - 1")
        weight = F.lit([float(weight) for weight in recipe.weights])[
            rank % len(recipe.weights)
        ]
    earlier = f"OVER (ORDER BY most / nullif(weight, 0), stratum {_CUMULATIVE_FRAME})"
    words_left = f"{float(recipe.volume)}D * sum(source_size) OVER () - (sum(most) {earlier} - most)"
    weight_left = f"sum(weight) OVER () - (sum(weight) {earlier} - weight)"
    return (
        sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
        .selectExpr(
            "*", f"IF(weight > 0, {recipe.max_copies} * source_size, 0) AS most"
        )
        .selectExpr("*", f"try_divide({words_left}, {weight_left}) AS level")
        .selectExpr(
            *sources.columns, "least(most, weight * max(level) OVER ()) AS target"
        )
    )


def _sizes(docs: DataFrame, recipe: MixConfig, *carried: str) -> DataFrame:
    """The source as a struct, which joins even when null, the size, and a repeatable uniform ``draw``."""
    draw = f"(shiftrightunsigned(xxhash64({recipe.seed}L, {DOC_ID}, {RAW_TEXT}), 12) + 0.5D) / {1 << 52}"
    stratum = "named_struct('source', CAST(source AS string))"
    return docs.selectExpr(
        *carried, f"{stratum} AS stratum", f"{WORD_COUNT} AS size", f"{draw} AS draw"
    )


def _build_sampling_plan(sizes: DataFrame, recipe: MixConfig) -> Lookup:
    """One row per source with all that decides the copies of its documents."""
    histogram = sizes.groupBy("stratum", "size").agg(
        *named_columns(documents="count(*)")
    )
    histogram, measured = checkpoint_and_measure(histogram, rows="count(*)")
    # Every step below gives a few rows per source, and so needs no more tasks than the histogram does.
    tasks = measured["rows"] // ROWS_PER_TASK + 1
    histogram = histogram.coalesce(tasks)
    sources = histogram.groupBy("stratum").agg(
        *named_columns(source_size="sum(size * documents)", members="sum(documents)")
    )
    tilts = Lookup(
        _calibrate_rates(
            histogram, compute_source_targets(sources, recipe), recipe, tasks
        ),
        ["stratum"],
        weight="members",
    )
    rated = _with_sampling_rates(sizes, tilts, recipe).filter("turn IS NOT NULL")
    rounding = _with_top_up_priorities(rated, _find_priority_cutoffs(rated, tasks))
    return Lookup(
        tilts.table.join(rounding, "stratum", "left").coalesce(tasks),
        ["stratum"],
        weight="members",
    )


def _relative_size_expr(recipe: MixConfig) -> str:
    return (
        f"pow(try_divide(size, source_size) * members, {float(recipe.length_power)}D)"
    )


def _sampling_rate_expr(recipe: MixConfig) -> str:
    exponent = f"tilt * {_relative_size_expr(recipe)}"
    most = recipe.max_copies
    return f"CASE WHEN size = 0 THEN 0D WHEN {exponent} >= {math.log(most)}D THEN {most}D ELSE exp({exponent}) END"


def _calibrate_rates(
    histogram: DataFrame, targets: DataFrame, recipe: MixConfig, tasks: int
) -> DataFrame:
    """Add each source's ``tilt``, and the words still ``missing`` from its target if all rates are rounded down.

    Newton steps run over the numbers of documents of each size. The dual's gradient is the expected words less the
    target. Its sign narrows a bracket around the solution, and a step that would leave the bracket, as the limit on
    copies can cause, bisects it instead.
    """
    constants = targets.columns
    start = f"""CASE WHEN target >= {recipe.max_copies} * source_size THEN double('inf')
                     WHEN target = 0 THEN double('-inf') ELSE 0D END AS tilt"""
    state = targets.selectExpr(
        "*", start, "double('-inf') AS low", "double('inf') AS high"
    )
    free = f"size > 0 AND tilt * {_relative_size_expr(recipe)} <= {math.log(recipe.max_copies)}D"
    sums = named_columns(
        words="sum(documents * size * rate)",
        curvature=f"sum(IF({free}, documents * size * rate * {_relative_size_expr(recipe)}, 0))",
        rounded_down="sum(documents * size * floor(rate))",
    )
    for _ in range(MAX_STEPS):
        step = (
            histogram.join(state, "stratum")
            .selectExpr("*", f"{_sampling_rate_expr(recipe)} AS rate")
            .groupBy(*state.columns)
            .agg(*sums)
            .selectExpr(
                *constants,
                "tilt",
                "greatest(target - rounded_down, 0) AS missing",
                f"abs(words - target) <= {TOLERANCE}D * target AS settled",
                "tilt - try_divide(words - target, curvature) AS newton",
                "IF(words < target, tilt, low) AS low",
                "IF(words > target, tilt, high) AS high",
            )
        )
        # Single precision hides the last bits of the sums, which vary with the order in which tasks finish.
        moved = "double(float(IF(newton > low AND newton < high, newton, (low + high) / 2)))"
        step = step.selectExpr("* EXCEPT (tilt)", f"IF(settled, tilt, {moved}) AS tilt")
        state, progress = checkpoint_and_measure(
            step.coalesce(tasks), unsettled="count_if(NOT settled)"
        )
        if not progress["unsettled"]:
            return state.select(*constants, "tilt", "missing")
        state = state.drop("settled", "missing")
    raise ArithmeticError(
        f"entropy balancing has not converged after {MAX_STEPS} steps"
    )


def _with_sampling_rates(
    sizes: DataFrame, plan: Lookup, recipe: MixConfig
) -> DataFrame:
    """Add ``rate``, and the ``turn`` at which a document is rounded up: early for a large fraction (Rosén, 1997)."""
    return (
        plan.join(sizes)
        .selectExpr("*", f"{_sampling_rate_expr(recipe)} AS rate")
        .selectExpr("*", "nullif(rate - floor(rate), 0) AS fraction")
        .selectExpr(
            "*",
            "draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw)) AS turn",
        )
    )


def _find_priority_cutoffs(rated: DataFrame, tasks: int) -> Lookup:
    """For each source, the first turn, ``low``, that would overshoot the target, and the words ``missing`` before it.

    Nothing is sorted. Words are summed over a few bands of turns, and the band in which the target is met is cut into
    bands again until it holds a single turn.
    """
    candidates = rated.selectExpr(
        "stratum", "turn", "size", "missing", "0D AS low", "1D AS high"
    )
    band = named_columns(
        band=f"floor({NUM_PRIORITY_BUCKETS} * try_divide(turn - low, high - low))"
    )
    before = f"sum(words) OVER (PARTITION BY stratum ORDER BY low {_CUMULATIVE_FRAME}) - words"
    while True:
        edges = Lookup(
            candidates.groupBy("stratum", "missing", *band)
            .agg(
                *named_columns(
                    documents="count(*)",
                    words="sum(size)",
                    low="min(turn)",
                    high="max(turn)",
                )
            )
            .selectExpr(
                "stratum",
                f"struct(low, high, documents, missing - ({before}) AS missing) AS band",
            )
            .filter("band.missing >= 0")
            .groupBy("stratum")
            .agg(*named_columns(edge="max(band)"))
            .select("stratum", "edge.*")
            .coalesce(tasks),
            ["stratum"],
            weight="documents",
        )
        if edges.table.filter("low < high").isEmpty():
            return edges
        candidates = edges.join(candidates.select("stratum", "turn", "size")).filter(
            "turn >= low AND turn <= high"
        )


def _with_top_up_priorities(rated: DataFrame, cutoffs: Lookup) -> DataFrame:
    """Each source's ``cutoff``, and the one turn soon after it, if any, that best fills what is still missing."""
    best = "min_by(turn, struct(abs(words - missing), turn)) FILTER (WHERE words <= 2 * missing)"
    return (
        cutoffs.join(rated.drop("missing"))
        .filter(f"turn >= low AND turn <= low + {MAX_TOP_UP_CANDIDATES} / members")
        .groupBy("stratum", "low", "missing", "turn")
        .agg(*named_columns(words="sum(size)"))
        .groupBy("stratum")
        .agg(*named_columns(cutoff="min(low)", closing_turn=best))
    )


def _with_copy_counts(sizes: DataFrame, plan: Lookup, recipe: MixConfig) -> DataFrame:
    rounded_up = "turn < cutoff OR turn = closing_turn"
    return _with_sampling_rates(sizes, plan, recipe).selectExpr(
        "*", f"int(floor(rate)) + IF({rounded_up}, 1, 0) AS copies"
    )
