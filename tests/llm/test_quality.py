"""The low-quality and abusive texts in this module are synthetic test data."""

from __future__ import annotations

import collections
import re

from dinertrail.llm import queries
from dinertrail.llm.quality import (
    MINIMAL_POLICY,
    POLICIES,
    RULES,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    filter_by_policy,
)
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    make_documents_df,
    get_executed_plan,
    make_random_text,
    read_table_rows,
)
from tests.support import assert_rows, records, to_tuples

CLEAN_TEXT = make_random_text(0, 100)
TEXT_BY_FAILED_RULE = {
    "": CLEAN_TEXT,
    "too_short": make_random_text(0, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# ", 11),
    "letterless_words": f"{CLEAN_TEXT} " + " ".join(map(str, range(1000, 1030))),
    "shouting": CLEAN_TEXT.upper(),
    "duplicate_lines": CLEAN_TEXT + "\nsubscribe newsletter" * 12,
    "trailing_ellipses": CLEAN_TEXT.replace(" ", "...\n", 2),
    "abuse": f"{CLEAN_TEXT} Stupid, pathetic clown!",
    "too_short,symbols": "buy$ now$",
}
ROWS = list(enumerate(TEXT_BY_FAILED_RULE.values()))


def compute_basic_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = collections.Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_each_rule_rejects_its_low_quality_example(spark):
    verdicts_df = apply_policy(
        compute_quality_metrics(make_documents_df(spark, ROWS))
    ).select("doc_id", "policy", "kept", "reasons")
    assert_rows(
        verdicts_df,
        [
            (doc_id, "v3", not reasons, reasons)
            for doc_id, reasons in enumerate(TEXT_BY_FAILED_RULE)
        ],
    )


def test_metrics_cover_full_text_of_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a a a a"),
        (2, "a b c x a b c\n \n \nx\nx\nx\r\n"),
        (3, "ab c d a bc d"),
        (4, "a b"),
    ]
    rows += [(5, f"{make_random_text(0, 100_000)} {CLEAN_TEXT}"), (6, "spam " * 50_000)]
    metrics_table = compute_quality_metrics(make_documents_df(spark, rows)).toArrow()
    assert_rows(
        metrics_table.select(range(6)), [compute_basic_metrics(*row) for row in rows]
    )
    assert {
        row["failed_bits"] for row in records(metrics_table) if row["n_words"] == 0
    } == {1}


def test_filter_preserves_schema_and_adds_no_shuffle(spark):
    docs_df = make_documents_df(
        spark, [*ROWS, *EDGE_CASE_DOCUMENTS, (None, CLEAN_TEXT), (0, CLEAN_TEXT)]
    )
    filtered_df = filter_by_policy(docs_df)
    assert_native_plan(filtered_df)
    assert filtered_df.dtypes == docs_df.dtypes and get_executed_plan(
        filtered_df
    ).count("Exchange") == get_executed_plan(docs_df).count("Exchange")
    assert_rows(
        filtered_df, [row for row in to_tuples(docs_df) if row[1] == CLEAN_TEXT]
    )
    assert filter_by_policy(docs_df, MINIMAL_POLICY).count() == 10


def test_ablations_match_toggling_each_rule(spark):
    failures = [
        (set(filter(None, reasons.split(","))), len(text.split()))
        for reasons, text in TEXT_BY_FAILED_RULE.items()
    ]

    def count_retained(rules: set[str]) -> tuple[int, int]:
        word_counts = [
            n_words for failed_rules, n_words in failures if not failed_rules & rules
        ]
        return len(word_counts), sum(word_counts)

    failure_counts = {
        rule: sum(rule in failed_rules for failed_rules, _ in failures)
        for rule in RULES
    }
    expected = [
        (
            version,
            rule,
            rule in rules,
            failure_counts[rule],
            *count_retained({*rules}),
            *count_retained({*rules} ^ {rule}),
        )
        for version, rules in POLICIES
        for rule in RULES
    ]
    assert_rows(
        compute_rule_ablations(compute_quality_metrics(make_documents_df(spark, ROWS))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        filter_by_policy(docs_df).isEmpty()
        and compute_rule_ablations(compute_quality_metrics(docs_df)).isEmpty()
    )


def test_query_matches_brute_force_and_labels(spark, corpus_dir):
    verdicts_table = queries.quality_verdicts(spark, corpus_dir).toArrow()
    expected = [
        compute_basic_metrics(*row)
        for row in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_rows(
        verdicts_table.select(range(7)),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected],
    )
    assert not any(
        row["kept"] and row["base_failed"] for row in records(verdicts_table)
    )

    kept_by_doc_id = {
        row["doc_id"]: row["kept"]
        for row in records(verdicts_table)
        if row["n_words"] >= 50
    }
    kept_by_labels = collections.defaultdict(list)
    for doc_id, *labels in read_table_rows(
        corpus_dir, "labels", "doc_id", "quality", "toxic"
    ):
        kept_by_labels[tuple(labels)] += (
            [kept_by_doc_id[doc_id]] if doc_id in kept_by_doc_id else []
        )
    assert sum(kept_by_labels[1, 0]) > 0.98 * len(kept_by_labels[1, 0]) and sum(
        kept_by_labels[0, 0]
    ) < 0.05 * len(kept_by_labels[0, 0])
