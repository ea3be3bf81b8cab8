from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from dinertrail.llm import decontamination, queries
from dinertrail.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from dinertrail.llm.words import split_words
from dinertrail.operators.reshape import constant_table
from tests.llm.brute_force import find_benchmark_overlaps
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, records, to_tuples

BENCHMARK_ITEM = make_random_text("item", 20)


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        constant_table(spark, rows, "item_id bigint, text string")
    )


def slice_words(text: str, start: int, end: int) -> str:
    return " ".join(text.split()[start:end])


def test_contamination_requires_full_ngram_match_and_five_percent_overlap(spark):
    rows = [
        (
            1,
            f"{make_random_text(1, 5)} {slice_words(BENCHMARK_ITEM, 2, 15).upper().replace(' ', ', ')}! {make_random_text(2, 242)}",
        ),
        (
            2,
            f"{make_random_text(1, 5)} {slice_words(BENCHMARK_ITEM, 2, 15)} {make_random_text(2, 243)}",
        ),
        (3, slice_words(BENCHMARK_ITEM, 0, 12)),
        (4, "say: Two Words, two words"),
        (4, "two other words"),
        (None, BENCHMARK_ITEM),
        (None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(7, BENCHMARK_ITEM), (8, "two words")])
    overlaps = records(
        compute_benchmark_overlap(docs_df, benchmark_df)
        .filter("n_hit > 0")
        .orderBy("doc_id")
    )
    assert [
        (row["doc_id"], row["item_ids"], row["spans"], row["contaminated"])
        for row in overlaps
    ] == [
        (None, [7], [{"start": 0, "end": 20}], True),
        (1, [7], [{"start": 5, "end": 18}], True),
        (2, [7], [{"start": 5, "end": 18}], False),
        (4, [8], [{"start": 1, "end": 5}], True),
    ]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_rows(
        decontaminated_df,
        [
            row
            for row in to_tuples(docs_df)
            if row[:2] in (rows[1], rows[2], rows[4], rows[6])
        ],
    )


def test_repetitive_texts_and_varied_item_lengths_match_brute_force(
    spark, split_small_groups, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 256)
    rng = random.Random(0)

    def sample_text(n_words: int, vocabulary: str) -> str:
        return " ".join(rng.choices(vocabulary.split(), k=n_words))

    items = [
        (length, sample_text(length, "a b" if length > 6 else "x y z w"))
        for length in [*range(1, 16), 40, 40]
    ]
    items += [
        (None, BENCHMARK_ITEM),
        (50, None),
        (51, "?!"),
        (52, "a " * 30),
        (52, "a " * 30),
    ]
    rows = [
        (doc_id, sample_text(rng.randint(0, 300), "a b" if doc_id % 3 else "x y z w v"))
        for doc_id in range(90)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (100, f"{make_random_text(0, 100_000)} {BENCHMARK_ITEM}"),
        (101, "a " * 500),
    ]
    overlaps_df = compute_benchmark_overlap(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows(
        overlaps_df.drop("spans", "document_key"), find_benchmark_overlaps(rows, items)
    )


def test_winnowing_selects_expected_fraction_of_ngrams():
    positions, _ = winnow(
        split_words(pa.array([make_random_text(0, 10_000)]), b" "), 13
    )
    assert 0.25 < len(positions) / 10_000 < 0.32


def test_empty_tables(spark):
    assert compute_benchmark_overlap(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_DOCUMENTS)


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in find_benchmark_overlaps(
            rows, read_table_rows(corpus_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_contamination(spark, corpus_dir).drop("word_spans"), expected
    )
