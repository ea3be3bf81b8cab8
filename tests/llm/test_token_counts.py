from __future__ import annotations

import math
from fractions import Fraction

import pytest

from dinertrail.llm import queries
from dinertrail.llm.token_counts import (
    compute_truncation_stats,
    compute_length_histogram,
    compute_length_quantiles,
)
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
    encode_texts,
)
from tests.support import assert_rows

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *[(doc_id, make_random_text(doc_id % 30, doc_id % 30)) for doc_id in range(89)],
    (100, make_random_text(0, 50_000)),
]


@pytest.fixture(scope="module")
def lengths() -> list[int]:
    return sorted(map(len, encode_texts(text for _, text in ROWS)))


def expected_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            length,
            lengths.count(length),
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            sum(min(other, length) for other in lengths),
            sum(other <= length for other in lengths) / len(lengths),
            max((other for other in lengths if other < length), default=None),
            len(lengths),
            sum(lengths),
        )
        for length in set(lengths)
    ]


def test_histogram_truncation_stats_and_quantiles_match_brute_force(
    spark, lengths, split_small_groups
):
    histogram_df = compute_length_histogram(make_documents_df(spark, ROWS))
    assert_rows(histogram_df, expected_histogram(lengths))

    limits = [0, 1, 17, lengths[50], 2048, lengths[-1], 10**9]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert_rows(
        compute_truncation_stats(histogram_df, limits),
        [
            (
                limit,
                sum(length > limit for length in lengths),
                retained_tokens[limit],
                sum(lengths) - retained_tokens[limit],
            )
            for limit in retained_tokens
        ],
    )
    quantiles = [0.0, 0.07, 0.5, 0.99, 1.0]
    ranks = [
        max(math.ceil(Fraction(str(quantile)) * len(lengths)), 1)
        for quantile in quantiles
    ]
    assert_rows(
        compute_length_quantiles(histogram_df, quantiles),
        [(quantile, lengths[rank - 1]) for quantile, rank in zip(quantiles, ranks)],
    )


def test_empty_input_returns_no_statistics(spark):
    histogram_df = compute_length_histogram(make_documents_df(spark, []))
    assert (
        histogram_df.isEmpty()
        and compute_truncation_stats(histogram_df, [8]).isEmpty()
        and compute_length_quantiles(histogram_df, [0.5]).isEmpty()
    )


def test_query_counts_every_stored_document(spark, corpus_dir):
    lengths = list(
        map(
            len,
            encode_texts(
                text for (text,) in read_table_rows(corpus_dir, "documents", "text")
            ),
        )
    )
    assert_rows(queries.token_lengths(spark, corpus_dir), expected_histogram(lengths))
