from __future__ import annotations

import pytest

from dinertrail.llm import sieve
from dinertrail.llm.decontamination import drop_contaminated
from dinertrail.llm.near_duplicates import drop_near_duplicates
from dinertrail.operators.reshape import constant_table
from tests.llm.texts import (
    make_documents_df,
    replace_random_words,
    get_executed_plan,
    make_random_text,
)
from tests.support import assert_rows, to_tuples

ROWS = [(key,) for key in [None, None, 7, *range(-2000, 2000)]]


@pytest.mark.parametrize("wanted", [[], [None, 7, 7, *range(-2000, 2000, 40), 10**12]])
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    shuffling_session, wanted
):
    input_df, keys_df = (
        constant_table(shuffling_session, rows, "key bigint")
        for rows in (ROWS, zip(wanted))
    )
    candidates_df, unmatched_df = sieve.prefilter_by_key(input_df, keys_df, "key")
    assert_rows(candidates_df.union(unmatched_df), ROWS)
    assert {key for (key,) in to_tuples(unmatched_df)}.isdisjoint(
        wanted
    ) and unmatched_df.count() > 0.9 * len(ROWS)
    assert "hashpartitioning(key" not in get_executed_plan(
        unmatched_df
    ) and "SortMergeJoin" not in get_executed_plan(unmatched_df)


def test_saturated_bitmap_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BITS", 64)
    originals = [(doc_id, make_random_text(doc_id, 200)) for doc_id in range(300)]
    duplicates = [
        (1000 + doc_id, replace_random_words(text, doc_id, doc_id % 2))
        for doc_id, text in originals[:200]
    ]
    docs_df = make_documents_df(spark, originals + duplicates)
    assert_rows(drop_near_duplicates(docs_df).select("doc_id", "text"), originals)
    benchmark_df = constant_table(spark, originals[:200], "item_id bigint, text string")
    assert_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id", "text"),
        originals[200:],
    )
