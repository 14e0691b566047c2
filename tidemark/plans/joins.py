"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tidemark.functions.columns import named_columns
from tidemark.plans.lineage import checkpoint_and_measure
from tidemark.plans.rows import union_by_name

BROADCAST_BYTES_CONF_KEY = "spark.tidemark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Bounds on the number of salts for a key that holds every row.
FEWEST_SALTS, MOST_SALTS = 64, 65_536


class Lookup:
    """A checkpointed lookup table with one or a few rows per key, whose measured size selects the join strategy.

    Within the broadcast threshold, it is broadcast and the other side is not shuffled. Above it, both sides are
    shuffled and skewed keys are salted. Either way, the join scans the other side once.

    ``weight`` names a column that holds each key's row count. Without it, a shuffle join needs an extra pass over the
    other side to count its keys. Disable ``broadcast`` when the table is nearly as large as the other side.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        broadcast: bool = True,
    ) -> None:
        self._keys = list(keys)
        self._weight = weight
        self._broadcast = broadcast
        self._budget = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        row_bytes = " + ".join(
            [
                "64L",
                *[
                    _estimated_bytes_expr(f"`{field.name}`", field.dataType)
                    for field in table.schema
                ],
            ]
        )
        self.table, self._size = checkpoint_and_measure(
            table,
            total=f"coalesce(sum({row_bytes}), 0)",
            widest=f"max({row_bytes})",
            weight=f"sum({weight or 0})",
        )

    @property
    def is_empty(self) -> bool:
        return self._size["total"] == 0

    @property
    def is_broadcast(self) -> bool:
        return self._size["total"] <= (self._budget if self._broadcast else 0)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table on its keys; ``how`` is inner, left, left_semi or left_anti."""
        keys = self._keys
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), keys, how)
        skewed_keys = F.broadcast(self._heavy_keys(df))
        salted_table = self.table.join(skewed_keys, keys, "left").selectExpr(
            "* EXCEPT (key_salts)",
            "explode(sequence(0L, coalesce(key_salts, 1) - 1)) AS key_salt",
        )
        # Salt by input partition ID, which spreads even identical rows and is deterministic across task retries.
        num_salts = f"coalesce(key_salts, IF({' OR '.join(f'`{key}` IS NULL' for key in keys)}, {MOST_SALTS}, 1))"
        salted_df = df.join(skewed_keys, keys, "left").selectExpr(
            "*", f"spark_partition_id() % {num_salts} AS key_salt"
        )
        return salted_df.join(
            salted_table.hint("merge"), [*keys, "key_salt"], how
        ).drop("key_salts", "key_salt")

    def join_arranged(
        self,
        df: DataFrame,
        repartition: Callable[[DataFrame], DataFrame],
        prepartitioned: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Inner join the union of ``df`` and ``prepartitioned`` to the table, partitioned by ``repartition``.

        A broadcast join preserves partitioning, so in that case only ``df`` is repartitioned, before the join.
        """
        if self.is_broadcast:
            return self.join(union_by_name([repartition(df), *prepartitioned]))
        return repartition(self.join(union_by_name([df, *prepartitioned])))

    def _heavy_keys(self, df: DataFrame) -> DataFrame:
        """Return the skewed keys and their salt counts.

        Each holds more than ``1 / max_salts`` of all rows, so there are fewer than ``max_salts`` of them.
        """
        if self._weight:
            weights = self.table.selectExpr(*self._keys, f"{self._weight} AS key_rows")
            total_rows = self._size["weight"]
        else:
            counts = df.groupBy(*self._keys).agg(*named_columns(key_rows="count(*)"))
            weights, metrics = checkpoint_and_measure(counts, rows="sum(key_rows)")
            total_rows = metrics["rows"]
        max_salts = min(
            max(self._budget // self._size["widest"], FEWEST_SALTS), MOST_SALTS
        )
        rows_per_salt = (total_rows or 0) // max_salts + 1
        return weights.filter(f"key_rows > {rows_per_salt}").selectExpr(
            *self._keys, f"ceil(key_rows / {rows_per_salt}) AS key_salts"
        )


def _estimated_bytes_expr(value: str, data_type: DataType) -> str:
    """Build SQL for an upper estimate of a value's in-memory size in a row, in bytes."""
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *[
                    _estimated_bytes_expr(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ],
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value}, 24L, (used, item) -> used + {_estimated_bytes_expr('item', data_type.elementType)}), 8)"
    if isinstance(data_type, (MapType, BinaryType)):
        raise TypeError(f"cannot measure {value} of type {data_type.simpleString()}")
    return "16"
