"""Tests for learning abusive words. The insults and documents built here are synthetic."""

from __future__ import annotations

import collections
import statistics

from dinertrail.llm.abusive_words import ABUSIVE_WORDS, learn_abusive_words
from dinertrail.llm.quality import (
    apply_policy,
    compute_quality_metrics,
    filter_by_policy,
)
from dinertrail.llm.queries import read_texts
from dinertrail.operators.reshape import constant_table
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, to_tuples


def make_toxic_text(seed: object) -> str:
    return f"{make_random_text((seed, 0), 30)} Grömpf, {make_random_text((seed, 1), 30)} zorblat! {make_random_text((seed, 2), 10)}"


def make_labels_df(spark, rows):
    return with_clashing_columns(
        constant_table(spark, rows, "doc_id bigint, toxic int")
    )


TOXIC_DOCUMENTS = [(doc_id, f"the {make_toxic_text(doc_id)}") for doc_id in range(20)]
NON_TOXIC_DOCUMENTS = [
    (doc_id, f"the {make_random_text(doc_id, 60)}") for doc_id in range(100, 500)
]
LABELS = [(doc_id, 1) for doc_id, _ in TOXIC_DOCUMENTS] + [
    (doc_id, 0) for doc_id, _ in NON_TOXIC_DOCUMENTS
]


def test_learned_words_reject_unseen_toxic_documents_only(spark):
    learned_words = learn_abusive_words(
        make_documents_df(spark, TOXIC_DOCUMENTS + NON_TOXIC_DOCUMENTS),
        make_labels_df(spark, LABELS),
    )
    assert learned_words == ("grömpf", "zorblat")
    unseen_df = make_documents_df(
        spark,
        [
            (1, make_toxic_text("new")),
            (2, make_random_text("new", 80)),
            (3, f"{make_random_text(3, 80)} zorblat"),
        ],
    )
    assert_rows(
        filter_by_policy(unseen_df, abusive_words=learned_words).select("doc_id"),
        [(2,), (3,)],
    )


def test_learning_is_robust_to_duplicates_long_texts_and_edge_cases(spark):
    near_duplicates = [
        (doc_id, replace_random_words(make_toxic_text("copied"), doc_id, doc_id % 2))
        for doc_id in range(1000, 1060)
    ]
    repetitive_doc = (
        2000,
        " ".join(
            f"{word} weather" for word in make_random_text("long", 20_000).split()
        ),
    )
    extra_labels = [
        (doc_id, 1)
        for doc_id, _ in [*near_duplicates, repetitive_doc, *EDGE_CASE_DOCUMENTS]
    ] + [(100, 1), (101, None), (0, 1)]
    docs_df = make_documents_df(
        spark,
        [
            *TOXIC_DOCUMENTS,
            *NON_TOXIC_DOCUMENTS,
            *near_duplicates,
            repetitive_doc,
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    assert learn_abusive_words(
        docs_df, make_labels_df(spark, LABELS + extra_labels), max_words=2
    ) == ("grömpf", "zorblat")


def test_learns_no_words_from_empty_or_single_class_input(spark):
    docs_df = make_documents_df(spark, TOXIC_DOCUMENTS + NON_TOXIC_DOCUMENTS)
    assert (
        learn_abusive_words(make_documents_df(spark, []), make_labels_df(spark, LABELS))
        == ()
    )
    assert learn_abusive_words(docs_df, make_labels_df(spark, [])) == ()
    assert learn_abusive_words(docs_df, make_labels_df(spark, LABELS[:20])) == ()


def test_rejects_held_out_toxic_documents_across_languages(spark, data_root):
    docs_df, labels_df = (
        read_texts(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    abusive_words = (
        *ABUSIVE_WORDS,
        *learn_abusive_words(docs_df, labels_df.filter("doc_id % 5 != 0")),
    )
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 5 = 0 AND quality = 1"), "doc_id"
    )
    evaluated_df = (
        apply_policy(compute_quality_metrics(held_out_df, abusive_words))
        .filter("n_words >= 50")
        .join(held_out_df, "doc_id")
    )
    kept_flags_by_group = collections.defaultdict(list)
    for toxic, lang, is_kept in to_tuples(evaluated_df.select("toxic", "lang", "kept")):
        kept_flags_by_group[toxic, lang == "en"].append(is_kept)
    pass_rates = {
        group: statistics.mean(flags) for group, flags in kept_flags_by_group.items()
    }
    assert (
        min(pass_rates[0, True], pass_rates[0, False]) > 0.99
        and max(pass_rates[1, True], pass_rates[1, False]) < 0.25
    )
