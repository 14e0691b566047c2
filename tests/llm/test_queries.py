"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from tidemark.llm import queries
from tidemark.llm.tables import SCHEMAS, read_table
from tidemark.llm.token_files import read_token_files
from tidemark.llm.tokenizer import WORD_BPE_FILENAME
from tidemark.plans.lineage import checkpoint
from tidemark.sources.inputs import table_path


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(values(read_table(spark, small_dir, "documents"), "doc_id", "text"))


@pytest.fixture(scope="module")
def leaking(spark, small_dir, texts):
    def normalize(text):
        return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.lower())))

    benchmark_texts = [
        normalize(item)
        for item in values(read_table(spark, small_dir, "benchmark"), "text")
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, benchmark_texts))
    }


def token_digests(rows):
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_path(WORD_BPE_FILENAME)))
    start = 0
    for doc_id, text in sorted(rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, start, len(ids), zlib.crc32(ids)
        start += len(ids)


def test_article_texts(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in blocks
                ),
            )
        )

    pages = values(read_table(spark, medium_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.article_texts(spark, medium_dir), expected)


def test_quality_verdicts(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(medium_dir, 'documents')}'"
        )
        expected = connection.sql(queries.TEXT_STATISTICS_SQL).to_arrow_table()
    result = checkpoint(queries.quality_verdicts(spark, medium_dir))
    assert_same_rows(result.select(*expected.column_names), expected)
    assert set(values(result, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_source_mix(spark, small_dir, texts):
    result = queries.source_mix(spark, small_dir)
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    assert dict(values(result, "doc_id", "size")) == word_counts
    assert sum(values(result, "taken")) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.02
    )


def test_packed_tokens(spark, small_dir, texts):
    assert_same_rows(
        queries.packed_tokens(spark, small_dir), list(token_digests(texts.items()))
    )


def test_repeated_passages(spark, small_dir, texts):
    expected = [
        (
            i,
            len(texts[i].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for i, (spans, deduped_bytes) in brute_force.remove_duplicate_substrings(
            texts
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)


def test_benchmark_leaks(spark, small_dir, texts, leaking):
    actual = dict(
        values(queries.benchmark_leaks(spark, small_dir), "doc_id", "contaminated")
    )
    assert leaking and actual == {doc_id: doc_id in leaking for doc_id in texts}


def test_near_duplicates(spark, small_dir, texts):
    expected = [row[:3] for row in brute_force.jaccard_components(texts)]
    assert_same_rows(
        queries.near_duplicates(spark, small_dir).drop("class_id"), expected
    )


def test_toxicity_scores_classify_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_table(spark, medium_dir, "labels")
    predictions = values(queries.toxicity_scores(spark, medium_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in predictions
    )
    label_by_id = dict(values(labels, "doc_id", "toxic"))
    confusion_matrix = Counter(
        (label_by_id[i], predicted)
        for i, held_out, _, predicted in predictions
        if held_out and i in label_by_id
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 19 * confusion_matrix[0, 1]
    )

    read_table(spark, medium_dir, "documents").write.parquet(
        table_path(tmp_path, "documents")
    )
    flipped_labels = labels.selectExpr(
        "doc_id",
        "quality",
        f"IF({queries.HOLDOUT_PREDICATE}, 1 - toxic, toxic) AS toxic",
    )
    flipped_labels.write.parquet(table_path(tmp_path, "labels"))
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), predictions)


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, small_dir, texts, leaking, tmp_path
):
    docs = read_table(spark, small_dir, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, small_dir))
        assert ", ".join(map(" ".join, docs.dtypes)) == SCHEMAS["documents"]
        ids_by_stage.append(values(docs, "doc_id"))
    quality_ids, deduped_ids, decontaminated_ids, mixed_ids = ids_by_stage
    assert sorted(quality_ids) == sorted(
        values(queries.quality_verdicts(spark, small_dir).filter("kept"), "doc_id")
    )
    assert sorted(deduped_ids) == sorted(
        {
            row[2]
            for row in brute_force.jaccard_components(
                {i: texts[i] for i in quality_ids}
            )
        }
    )
    assert sorted(decontaminated_ids) == sorted(set(deduped_ids) - leaking)
    assert set(mixed_ids) < set(decontaminated_ids) and set(
        Counter(mixed_ids).values()
    ) == {1, 2}
    assert len(texts) > len(quality_ids) > len(deduped_ids) > len(decontaminated_ids)

    result = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert_same_rows(result, list(token_digests((i, texts[i]) for i in mixed_ids)))
    assert read_token_files(spark, str(tmp_path)).count() == len(mixed_ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=10**6),
        *[(None, random_text(1, 80))] * 2,
        *[(-1, random_text(2, 80))] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows, source=None))
    result = stage(spark, docs, small_dir)
    if name == "token_files":
        assert result.count() == len(rows)
    else:
        assert result.dtypes == docs.dtypes and set() < set(values(result)) <= set(
            values(docs)
        )
    assert values(stage(spark, docs.limit(0), small_dir)) == []
