"""Synthetic texts and tables for the text operator tests."""

from __future__ import annotations

import os
import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dinertrail.operators.reshape import constant_table
from tests.support import to_tuples

# Null, empty and blank texts, a duplicate row, an id with two texts, and rows with a null id.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "one row that comes twice"),
    (9004, "one row that comes twice"),
    (9005, "the first text of an id"),
    (9005, "quite another wording under it"),
    (None, "a text without any id"),
    (None, None),
    (9006, "Ünïcödé 😀 İstanbul\u00a0ß\x00nul\x85 \u2028 end"),
]

# Names that the operators use for output or intermediate columns.
_CLASHING_COLUMNS = "row key no digest document_key words lines spans kept n_words length node failed_bits matches _salt"

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def make_random_text(seed: object, n_words: int) -> str:
    """Generate random words, so that texts with different seeds are unrelated."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new random words."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = make_random_text((seed, index), 1)
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in (*_CLASHING_COLUMNS.split(), "dotted.name")
        }
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    return with_clashing_columns(
        constant_table(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_texts(
    texts: Iterable[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    """Return the token ids of each full text by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        node in get_executed_plan(df)
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
