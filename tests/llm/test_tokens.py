from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from tidemark.llm import tokenizer as tokenizing
from tidemark.llm.kernels.arrays import lengths_to_offsets
from tidemark.llm.kernels.packing import BLOCK_SIZE, HEADER_DTYPE, pack, unpack
from tidemark.llm.token_counts import (
    TokenLedger,
    count_tokens,
    count_words,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tidemark.llm.token_files import TokenFile, read_token_files, write_token_files
from tidemark.llm.tokenizer import WORD_BPE_FILENAME, Tokenizer, load_word_bpe


def reference_encoder(name):
    hf_tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return reference_encoder(WORD_BPE_FILENAME)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_word_bpe(spark)


TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "e",
    "42",
    ".",
    "<|endoftext|>",
    "ᄀ",
    "ᅡ",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encode, texts):
    ids, counts = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == list(
        map(encode, texts)
    )


def test_encoding_is_correct_after_word_cache_reset(spark, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_TOKENS", 50)
    small_cache_tokenizer = load_word_bpe(spark)
    for text in (random_text(1, 40), random_text(1, 60), random_text(2, 5)):
        assert small_cache_tokenizer.encode(pa.array([text]))[0].tolist() == encode(
            text
        )


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(1, 700), st.integers(0, 32), st.floats(0, 100), st.integers(0, 999))
def test_pack_unpack_round_trip(count, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    numbers = (
        rng.integers(0, 2**bits, count) >> rng.integers(0, seed % 33 + 1, count)
    ).astype(np.uint32)
    data, sizes = pack(numbers, percentile)
    assert np.array_equal(unpack(data, lengths_to_offsets(sizes)[:-1])[:count], numbers)


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    numbers = (50_000 + np.arange(BLOCK_SIZE) % 8).astype(np.uint32)
    numbers[[3, 90]] = 2**32 - 1
    data, sizes = pack(numbers, 90)
    assert data[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE).tolist() == [
        (50_000, 3, 2, 4)
    ]
    assert sizes.tolist() == [HEADER_DTYPE.itemsize + BLOCK_SIZE * 3 // 8 + 2 * (1 + 4)]


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE_FILENAME, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_contain_all_rows_in_id_order(
    spark, tmp_path, setting, name, by_word
):
    setting("spark.sql.adaptive.enabled", "false")
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(i, i) for i in range(90))], start=-7
        ),
        (500, random_text(1, 100_000)),
    ]
    rows += [(600, "twice")] * 2 + [(None, "without an id")]
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    output_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        docs,
        Tokenizer(spark, tokenizer_path(name), by_word),
        output_dir,
        2,
        file_tokens=1000,
    )
    stored = values(read_token_files(spark, output_dir).orderBy("start"))

    expected = [
        [*ids, 2] for ids in map(reference_encoder(name), (text for _, text in rows))
    ]
    offsets = lengths_to_offsets([len(ids) for ids in expected]).tolist()
    assert [row[:3] for row in stored] == [
        (row[0], offset, len(ids)) for row, offset, ids in zip(rows, offsets, expected)
    ]
    assert [np.frombuffer(row[3], "<u4").tolist() for row in stored] == expected
    sizes = {
        file.name: file.stat().st_size
        for file in (tmp_path / "token files").glob("tokens-*")
    }
    assert dict(values(manifest, "file", "n_bytes")) == sizes and len(sizes) > 8


def test_token_file_supports_range_reads_and_rejects_truncated_data(
    spark, tmp_path, tokenizer, encode
):
    write_token_files(
        documents(spark, {1: random_text(1, 500)}), tokenizer, str(tmp_path), 2
    )
    [file], ids = tmp_path.glob("*.pfor"), encode(random_text(1, 500))
    token_file = TokenFile(pa.BufferReader(file.read_bytes()))
    for start, end in ((0, 1), (127, 129), (128, 256), (300, 901)):
        assert token_file.ids(start, end).tolist() == ids[start:end]
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(file.read_bytes()[:-1]))


def test_empty_input_writes_no_token_files_and_reused_directory_is_rejected(
    spark, tmp_path, tokenizer
):
    assert (
        values(write_token_files(documents(spark, {}), tokenizer, str(tmp_path), 2))
        == []
    )
    assert values(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, {1: "text"}), tokenizer, str(tmp_path), 2)


def reference_token_counts(rows, encode):
    totals = {}
    for _, text, lang, source, _ in rows:
        for version, tokens in (
            ("word_bpe_49k", encode(text)),
            ("words", (text or "").split()),
        ):
            counts = {
                "documents": 1,
                "tokens": len(tokens),
                "bytes": len((text or "").encode()),
            }
            totals.setdefault((source, lang, version), Counter()).update(counts)
    return [(*key, *total.values()) for key, total in totals.items()]


@pytest.mark.parametrize("compact_every", [32, 2])
def test_ledger_matches_full_recount_after_each_batch_and_replay(
    spark, tmp_path, tokenizer, encode, compact_every
):
    def compute_counts(rows):
        docs = with_conflicting_columns(table(spark, "documents", rows))
        return count_tokens(docs, tokenizer).unionByName(count_words(docs))

    unchanged = [(1, random_text(1, 9), "en", "web", 0)] * 2 + [
        (None, None, None, None, None),
        (2, "", "en", None, 0),
    ]
    deleted = [(3, random_text(3, 7), "fr", "news", 0)]
    before = [(4, "a b", "de", "web", 0)]
    after = [(4, "ab c d", "en", "web", 0)]
    batches = [
        (
            "load/1",
            insert_deltas(compute_counts(unchanged + deleted + before)),
            unchanged + deleted + before,
        ),
        (2, delete_deltas(compute_counts(deleted)), unchanged + before),
        (
            "fix.3",
            update_deltas(compute_counts(before), compute_counts(after)),
            unchanged + after,
        ),
        ("nothing", insert_deltas(compute_counts([])), unchanged + after),
    ]
    assert values(TokenLedger(spark, str(tmp_path)).totals()) == []
    for batch_id, deltas, corpus in batches:
        ledger = TokenLedger(spark, str(tmp_path), compact_every)
        assert ledger.commit(batch_id, deltas) and not ledger.commit(batch_id, deltas)
        assert not ledger.commit(*batches[0][:2])
        assert_same_rows(ledger.totals(), reference_token_counts(corpus, encode))
    assert ledger.batch_ids() == ["load/1", "2", "fix.3", "nothing"]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    deltas = insert_deltas(count_words(documents(spark, {1: "a b"})))
    with pytest.raises(Exception, match="broken"):
        ledger.commit(
            "first", deltas.filter("raise_error(concat('broken', n_tokens)) IS NULL")
        )
    assert ledger.batch_ids() == [] and ledger.commit("first", deltas)
    assert values(ledger.totals()) == [("web", "en", "words", 1, 2, 3)]
