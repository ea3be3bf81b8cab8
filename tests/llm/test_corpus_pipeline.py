"""Tests for the corpus pipeline. The documents and the credential here are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from dinertrail.operators.reshape import constant_table
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    encode_texts,
)
from tests.support import assert_rows, records, to_tuples

ITEM = make_random_text("item", 30)
TEXT = make_random_text(1, 120)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, replace_random_words(TEXT, 0, 1)),
    (3, f"{make_random_text(3, 100)} {ITEM}"),
    (4, f"{make_random_text(4, 60)} password=madeup-0123"),
    (5, make_random_text(5, 80).upper()),
    (6, make_random_text(6, 30_000)),
    (None, make_random_text(7, 60)),
    *EDGE_CASE_DOCUMENTS,
]


def write_tables(spark, data_dir, rows) -> str:
    make_documents_df(spark, rows).withColumn("n_chars", length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    constant_table(spark, [(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, data_dir):
            stage_inputs[name] = docs_df
            return stage(spark, docs_df, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    sequences = records(corpus_pipeline.run(spark, write_tables(spark, tmp_path, ROWS)))

    assert all(
        docs_df.dtypes == stage_inputs["quality_rules"].dtypes
        for docs_df in stage_inputs.values()
    )
    input_rows = {
        name: records(docs_df.orderBy("doc_id"))
        for name, docs_df in stage_inputs.items()
        if name != "quality_rules"
    }
    assert {
        name: [row["doc_id"] for row in rows] for name, rows in input_rows.items()
    } == {
        "near_duplicates": [None, 1, 1, 2, 3, 4, 6],
        "decontamination": [None, 1, 3, 4, 6],
        "secret_redaction": [None, 1, 4, 6],
        "packing": [None, 1, 4, 6],
    }
    expected_texts = [
        make_random_text(7, 60),
        TEXT,
        f"{make_random_text(4, 60)} password=[REDACTED]",
        make_random_text(6, 30_000),
    ]
    assert [(row["text"], row["n_chars"]) for row in input_rows["packing"]] == [
        (text, len(text)) for text in expected_texts
    ]

    assert {doc_id for row in sequences for doc_id in row["doc_ids"]} == {None, 1, 4, 6}
    assert max(row["n_tokens"] for row in sequences) == 1024
    packed_tokens = np.frombuffer(
        b"".join(row["ids"] for row in sequences), "<u4"
    ).tolist()
    assert sorted(packed_tokens) == sorted(
        token for ids in encode_texts(expected_texts) for token in [*ids, 2]
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", []),
        ("near_duplicates", list(dict.fromkeys(EDGE_CASE_DOCUMENTS))),
        ("decontamination", EDGE_CASE_DOCUMENTS),
        ("secret_redaction", EDGE_CASE_DOCUMENTS),
    ],
)
def test_stage_preserves_columns_for_edge_case_rows(spark, tmp_path, name, staying):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        make_documents_df(spark, EDGE_CASE_DOCUMENTS),
        write_tables(spark, tmp_path, []),
    )
    assert_rows(result_df, to_tuples(make_documents_df(spark, staying)))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [write_tables(spark, tmp_path, []), str(tmp_path / "sequences")]
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).isEmpty()
