"""Predefined corpus jobs that run each operator with its default settings on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import flag_contaminated
from tidemark.llm.extraction import extract_articles
from tidemark.llm.jaccard_join import JaccardJoin
from tidemark.llm.mixing import compute_copy_counts
from tidemark.llm.quality import score_quality, train_quality_model
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.tables import read_table
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizer import load_word_bpe
from tidemark.llm.toxicity import score_toxicity, train_toxicity_model
from tidemark.session import create_scratch_folder

END_ID = 2
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 4 <=> 2"


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using the wrapper inferred for its host."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability, and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


TEXT_STATISTICS_SQL = r"""
WITH cut AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut)
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
         range(3) AS steps (step)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM cut LEFT JOIN repeats USING (row_no)"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute copy counts for a mix of 150% of the corpus size, with source weights 5, 2 and 1 assigned round-robin."""
    return compute_copy_counts(read_table(spark, data_dir, "documents"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    return export_and_verify(
        read_table(spark, data_dir, "documents"), str(create_scratch_folder(spark))
    )


def export_and_verify(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``output_dir`` and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    write_token_files(
        docs, load_word_bpe(docs.sparkSession, tokenizer_dir), output_dir, END_ID
    )
    stored_tokens = read_token_files(docs.sparkSession, output_dir)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing substrings of 50 or more bytes found in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each document's most similar item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(f"NOT {HOLDOUT_PREDICATE}"))
    )
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )
