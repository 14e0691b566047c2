"""Training examples for the classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions.columns import named_columns
from tidemark.llm.corpus import DOC_ID, texts
from tidemark.plans.joins import Lookup

MAX_TEXT_FRACTION = 0.1


def join_labels(docs_df: DataFrame, labels_df: DataFrame, label_col: str) -> DataFrame:
    """Join documents to their binary labels in ``label_col`` and return ``text`` and ``label``.

    Multiple labels for one id are resolved by majority vote. Ties, null ids and values other than 0 or 1 are dropped.
    """
    majority_df = (
        labels_df.selectExpr(
            f"{DOC_ID} AS doc_id", f"CAST(`{label_col}` AS int) AS vote"
        )
        .filter("vote IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(share="avg(vote)"))
        .filter("share != 0.5")
        .selectExpr("doc_id", "CAST(share > 0.5 AS int) AS label")
    )
    return Lookup(majority_df, ["doc_id"]).join(texts(docs_df)).select("text", "label")


def bounded_sample(examples_df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect distinct examples in hash order, up to ``max_rows`` and ``max_bytes``, for single-process training.

    Texts larger than a tenth of ``max_bytes`` are skipped. The sample is deterministic for a given dataset.
    """
    hashed_df = examples_df.filter(
        f"octet_length(text) <= {int(max_bytes * MAX_TEXT_FRACTION)}"
    ).selectExpr("xxhash64(text, label) AS draw", "text", "label")
    candidates = (
        hashed_df.selectExpr("draw", "octet_length(text) AS size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    num_rows = int(
        np.searchsorted(np.cumsum([row.size for row in candidates]), max_bytes, "right")
    )
    sample_df = (
        hashed_df.filter(hashed_df["draw"] <= candidates[num_rows - 1].draw)
        if num_rows
        else hashed_df.limit(0)
    )
    return sample_df.distinct().toArrow().sort_by("draw").select(["text", "label"])
