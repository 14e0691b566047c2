"""Reliable checkpointing to the shared folder, so results are computed once and survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from tidemark.functions.columns import named_columns
from tidemark.session import get_shared_folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return a DataFrame with truncated lineage."""
    get_shared_folder(rows.sparkSession)
    # Aliasing gives the columns new expression IDs, so the result can be joined back to its source without ambiguity.
    return _with_bounded_size_estimate(rows.toDF(*rows.columns).checkpoint())


def _with_bounded_size_estimate(df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate if it exceeds the signed 64-bit range.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its inputs. Over a chain of
    joins and checkpoints, the number of digits keeps doubling until query planning runs out of time or memory.
    """
    plan = df._jdf.logicalPlan()
    spark = df.sparkSession
    if int(str(plan.stats().sizeInBytes())) < 2**63:
        return df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            plan.rdd(), df._jdf.schema(), False
        ),
        spark,
    )


def checkpoint_and_measure(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute the named aggregates over them in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *named_columns(**aggregates))
    )
    return checkpointed_df, observation.get
