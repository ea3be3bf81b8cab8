from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from dinertrail.llm import near_duplicates, queries
from dinertrail.llm.minhash import (
    SimilarityConfig,
    build_shingle_sets,
    compute_signatures,
)
from dinertrail.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tests.llm.brute_force import cluster_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    read_table_rows,
)
from tests.support import assert_rows, to_tuples

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def make_edge_case_texts() -> list[str]:
    """Build tight, loose and related clusters, a transitive chain, texts sharing a passage, and near-threshold pairs."""
    base = make_random_text("base", 120)
    passage = make_random_text("passage", 60)
    long_text = make_random_text("long", 60_000)
    base_variant = replace_random_words(base, "cousin", 7)
    texts = [replace_random_words(base, seed, seed % 7) for seed in range(150)]
    texts += [
        replace_random_words(base_variant, (seed, 1), seed % 3) for seed in range(60)
    ]
    texts += [
        replace_random_words(make_random_text("absent", 100), seed, 1 + seed % 3)
        for seed in range(50)
    ]
    texts += [
        f"{passage} {make_random_text(seed, 1 + seed % 25)}" for seed in range(80)
    ]
    chain_words = make_random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    for seed in range(12):
        words = make_random_text(("edge", seed), 22 + seed % 2).split()
        texts += [" ".join(words), " ".join(words[:19])]
    return [
        *texts,
        long_text,
        replace_random_words(long_text, 0, 900),
        "Two  WORDS",
        "two\nwords",
        "two",
        "É a",
        "é a",
        *[base] * 40,
    ]


def test_edge_cases_match_brute_force(spark, split_small_groups, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 12_000)
    rows = [
        *enumerate(make_edge_case_texts()),
        *EDGE_CASE_DOCUMENTS,
        (None, make_random_text("base", 120)),
    ]
    assert_rows(
        find_duplicate_groups(make_documents_df(spark, rows), STRICT_SIMILARITY),
        cluster_near_duplicates(rows, 3, 85),
    )


def test_large_group_avoids_pairwise_comparison(spark, monkeypatch):
    original_compare = near_duplicates._compare
    probe_counts = []

    def spy_on_compare(cells, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_compare(cells, probes_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_on_compare)
    near_duplicate_texts = [
        replace_random_words(make_random_text("copied", 150), seed, 1)
        for seed in range(1500)
    ]
    shared_passage_texts = [
        f"{make_random_text('passage', 100)} {make_random_text(seed, 20)}"
        for seed in range(1500)
    ]
    groups_df = find_duplicate_groups(
        make_documents_df(
            spark, enumerate(near_duplicate_texts + shared_passage_texts)
        ),
        STRICT_SIMILARITY,
    )
    assert_rows(
        groups_df.drop("n_shingles"),
        [(doc_id, doc_id * (doc_id >= 1500)) for doc_id in range(3000)],
    )
    assert sum(probe_counts) < 100


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = make_random_text(1, 200)
    null_id_text = make_random_text(2, 200)
    duplicate_rows = [
        (5, replace_random_words(text, 0, 2)),
        (6, text),
        (None, text),
        EDGE_CASE_DOCUMENTS[4],
        (None, null_id_text),
    ]
    expected_rows = [
        (3, text),
        (4, replace_random_words(text, 1, 40)),
        (None, null_id_text),
        *set(EDGE_CASE_DOCUMENTS),
    ]
    docs_df = make_documents_df(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df, to_tuples(make_documents_df(spark, expected_rows)))


def test_groups_near_duplicates_with_repeated_rows_and_shared_ids(spark):
    text = make_random_text("repeated", 200)
    rows = [(1, text)] * 60 + [
        (1, replace_random_words(text, 0, 1)),
        (None, replace_random_words(text, 1, 1)),
        (2, make_random_text("other", 200)),
    ] * 3
    assert_rows(
        find_duplicate_groups(make_documents_df(spark, rows), STRICT_SIMILARITY),
        cluster_near_duplicates(rows, 3, 85),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_collisions_follow_the_binomial_distribution():
    """The match threshold assumes that MinHash collision counts are binomially distributed."""
    word_lists = [make_random_text(seed, 100).split() for seed in range(2000)]
    full_signatures, truncated_signatures = (
        compute_signatures(
            build_shingle_sets(
                pa.array([" ".join(words[:length]) for words in word_lists]), 1
            ),
            64,
        )
        for length in (100, 85)
    )
    collisions = np.count_nonzero(full_signatures == truncated_signatures, axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.85, abs=0.25)
    assert collisions.var() == pytest.approx(64 * 0.85 * 0.15, rel=0.12)
    assert STRICT_SIMILARITY.min_collisions == 36


def test_rejects_insufficient_signature_length():
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(coordinates=4).min_collisions


def test_query_matches_brute_force(spark, corpus_dir):
    expected = cluster_near_duplicates(
        read_table_rows(corpus_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert_rows(
        queries.near_duplicates(spark, corpus_dir),
        [(*row, row[0] == row[2]) for row in expected],
    )
