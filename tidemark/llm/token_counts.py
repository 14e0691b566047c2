"""Incrementally maintained token totals by source, language and tokenizer version.

``count_tokens`` returns one row per document. ``insert_deltas``, ``delete_deltas`` and ``update_deltas`` convert
these rows to signed deltas, and a ``TokenLedger`` applies each batch of deltas to its totals exactly once.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.columns import named_columns
from tidemark.llm.corpus import DOC_ID, TEXT, WORD_COUNT, map_texts
from tidemark.llm.tokenizer import BATCH_BYTES, Tokenizer
from tidemark.plans.rows import create_literal_df
from tidemark.sources.folders import Folder

KEY_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in KEY_COLUMNS),
        *(f"{measure} bigint" for measure in MEASURE_COLUMNS),
    ]
)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, the ``tokenizer`` version, ``n_bytes`` and ``n_tokens`` for each row.

    A null text is treated as empty. Duplicate rows are all counted. Other columns are ignored.
    """
    df = docs.selectExpr(f"{DOC_ID} AS doc_id", "source", "lang", f"{TEXT} AS text")
    return map_texts(
        df.selectExpr("*", "CAST(octet_length(text) AS bigint) AS n_bytes"),
        lambda batch: {
            "tokenizer": [tokenizer.version] * len(batch),
            "n_tokens": tokenizer.encode(batch)[1],
        },
        "tokenizer string, n_tokens bigint",
        BATCH_BYTES,
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Count tokens like ``count_tokens``, but split on ASCII whitespace and use ``words`` as the tokenizer version."""
    return docs.selectExpr(
        f"{DOC_ID} AS doc_id",
        "source",
        "lang",
        f"CAST(octet_length({TEXT}) AS bigint) AS n_bytes",
        "'words' AS tokenizer",
        f"{WORD_COUNT} AS n_tokens",
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones. A document's source or language may also change."""
    return delete_deltas(old_counts).union(insert_deltas(new_counts))


class _Commit(NamedTuple):
    number: int
    kind: str
    batch_id: str

    @property
    def marker(self) -> str:
        return f"{self.number:010}.{self.kind}.{quote(self.batch_id, safe='')}"


class TokenLedger:
    """Additive totals stored in a directory. Supports only one writer at a time.

    Each commit writes its batch aggregated by key, then a commit marker naming the batch; readers ignore data without
    a marker. Commits are therefore idempotent: a partially written batch can be retried, and a committed one is
    skipped. Every ``compact_every``-th commit writes a full snapshot, so readers never sum more batches than that.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = 32
    ) -> None:
        self._spark = spark
        self._compact_every = compact_every
        self._markers = Folder(spark, folder) / "commits"
        self._data = Folder(spark, folder) / "data"

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [commit.batch_id for commit in self._commits()]

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply signed deltas, or return False without reading them if the batch is already committed.

        Batches may arrive out of order; a delete that arrives before its insert temporarily shows as a negative total.
        """
        commits = self._commits()
        if any(commit.batch_id == str(batch_id) for commit in commits):
            return False
        number = len(commits) + 1
        deltas = deltas.select(*KEY_COLUMNS, *MEASURE_COLUMNS)
        kind = "delta" if number % self._compact_every else "totals"
        attempt_id = f"{number:010}-{uuid.uuid4().hex}"
        _aggregate_deltas(
            deltas if kind == "delta" else deltas.union(self.totals())
        ).write.parquet(str(self._data / attempt_id))
        self._markers.write_text(
            _Commit(number, kind, str(batch_id)).marker, attempt_id
        )
        return True

    def totals(self) -> DataFrame:
        """Sum ``MEASURE_COLUMNS`` by ``KEY_COLUMNS``, keeping null keys and omitting keys whose deltas cancel out."""
        commits = self._commits()
        snapshot_index = max(
            (i for i, commit in enumerate(commits) if commit.kind == "totals"),
            default=0,
        )
        paths = [
            str(self._data / self._markers.read_text(commit.marker))
            for commit in commits[snapshot_index:]
        ]
        if not paths:
            return create_literal_df(self._spark, [], _TOTALS_SCHEMA)
        return _aggregate_deltas(
            self._spark.read.schema(_TOTALS_SCHEMA).parquet(*paths)
        )

    def _commits(self) -> list[_Commit]:
        marker_parts = (
            name.split(".", 2) for name in self._markers.names() if name[0].isdigit()
        )
        return [
            _Commit(int(number), kind, unquote(batch_id))
            for number, kind, batch_id in marker_parts
        ]


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        *(f"CAST({key} AS string) AS {key}" for key in KEY_COLUMNS),
        f"{sign}L AS n_documents",
        *(
            f"{sign}L * coalesce({measure}, 0) AS {measure}"
            for measure in ("n_tokens", "n_bytes")
        ),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*KEY_COLUMNS).agg(
        *named_columns(**{measure: f"sum({measure})" for measure in MEASURE_COLUMNS})
    )
    return totals.filter(" OR ".join(f"{measure} != 0" for measure in MEASURE_COLUMNS))
