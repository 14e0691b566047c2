"""Synthetic text and DataFrame helpers for the corpus tests."""

import os
import random
from itertools import product
from pathlib import Path

import pytest

from tidemark.llm.tables import SCHEMAS
from tidemark.plans.rows import create_literal_df

SYLLABLES = "ka lo mi ne su ta ré vo shi pü den gar il om bre".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE",
    "Two  Words\n",
    "two words",
    "a b c d\x1ce",
    "É é İ ß 🙂🙂 漢字 \x00 é",
    "x" * 70_000,
    "la " * 3000,
    "#*$%&|<> same\nsame\n\n\nsame\n \n \n#*$%&|<> same",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key document block size target rate copies score kept profile tokens repeats stratum draw host rules "
    "n_words text_hash key_salt capture fetch entry pattern label count"
).split()


def random_text(seed, n_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def replace_words(text, *positions, word="changed"):
    words = text.split()
    for position in positions:
        words[position] = word
    return " ".join(words)


def documents(spark, texts, source="web"):
    """Create a three-partition documents DataFrame from a ``{doc_id: text}`` dict or ``(doc_id, text)`` pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return table(
        spark,
        "documents",
        [(doc_id, text, "en", source, len(text or "")) for doc_id, text in pairs],
    )


def table(spark, name, rows):
    return create_literal_df(spark, rows, SCHEMAS[name]).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"]) / name
