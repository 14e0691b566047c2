from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import documents
from tests.support import values
from tidemark.llm import frequencies
from tidemark.llm.kernels.words import hash_strings


@pytest.mark.parametrize("fan_out", [1024, 20, 6])
def test_counts_keys_across_blocks_regardless_of_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(frequencies, "FAN_OUT", fan_out)
    texts = [
        "everywhere" if i % 3 == 0 else f"key {i * i % 1500 if i % 2 else -i}"
        for i in range(3000)
    ]
    blocks = frequencies.DocumentBlocks(
        documents(spark, enumerate(texts)), block_bytes=4000
    )

    def extract_keys(block):
        return hash_strings(block["text"].combine_chunks())

    def attach_key_counts(block, shared_keys):
        return pa.table(
            {
                "text": block["text"],
                "holders": shared_keys.look_up(extract_keys(block)),
                "block": block["block"],
            }
        )

    actual = values(
        blocks.visit_with_shared_keys(
            extract_keys, attach_key_counts, "text string, holders bigint, block bigint"
        )
    )
    assert {row[:2] for row in actual} == {
        (text, count * (count > 1)) for text, count in Counter(texts).items()
    }
    assert (
        max(Counter(row[2] for row in actual).values()) < 2 * len(texts) / blocks.count
    )
