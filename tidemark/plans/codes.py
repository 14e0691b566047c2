"""Dictionary encoding of repeated strings to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.lineage import checkpoint_and_measure

MAX_DICTIONARY_BYTES = 1024 * 1024


class DictionaryEncoder:
    """Encodes a low-cardinality string column, such as the market, as integer codes. Nulls are preserved.

    The dictionary is built from one scan of the column. If it is too large for a small broadcast, encoding is a no-op,
    so between ``encode`` and ``decode`` the column must only be used for equality comparisons.
    """

    def __init__(self, rows: DataFrame, column: str) -> None:
        self._column = column
        distinct_values = rows.selectExpr(f"{column} AS coded_text").dropna().distinct()
        self._entries, metrics = checkpoint_and_measure(
            distinct_values.selectExpr(
                "*", "monotonically_increasing_id() AS text_code"
            ),
            total="coalesce(sum(64 + octet_length(coded_text)), 0)",
        )
        self._is_small = metrics["total"] <= MAX_DICTIONARY_BYTES

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the column's strings with their integer codes."""
        return self._swap(rows, "coded_text", "text_code")

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace the column's integer codes with the original strings."""
        return self._swap(rows, "text_code", "coded_text")

    def _swap(
        self, rows: DataFrame, source_column: str, target_column: str
    ) -> DataFrame:
        if not self._is_small:
            return rows
        column = self._column
        unknown_value_error = f"raise_error('{column} got a new value while it was being read; run the job again')"
        return (
            rows.join(
                F.broadcast(self._entries),
                F.expr(f"{column} = {source_column}"),
                "left",
            )
            .withColumn(
                column,
                F.expr(
                    f"IF({column} IS NULL, NULL, coalesce({target_column}, {unknown_value_error}))"
                ),
            )
            .select(*rows.columns)
        )
