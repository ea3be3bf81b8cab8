"""All keys, passwords, accounts and hosts in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql.functions import lit

from dinertrail.llm import queries
from dinertrail.llm.credentials import find_credentials, redact_credentials
from tests.llm.brute_force import find_basic_credentials
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    make_documents_df,
    make_random_text,
    read_table_rows,
)
from tests.support import assert_rows, records, to_tuples

ACCESS = "AKIA" + "MADEUP0" * 2
KEY = "Made0Up/For1Tests+" * 2
HEX = "0123456789abcdef" * 2

# Maps each input text to its expected findings as (kind, matched text) pairs.
CASES = {
    f"😀 {ACCESS} goes with {KEY}.": [("access", ACCESS), ("random_key", KEY)],
    f"alone, {KEY} means nothing": [],
    f"{ACCESS}\n \n{KEY}": [("access", ACCESS)],
    f"{ACCESS}{' ' * 200}{KEY}": [("access", ACCESS), ("random_key", KEY)],
    f"{ACCESS}{' ' * 201}{KEY}": [("access", ACCESS)],
    "host=db.invalid\nuser: alice\npwd='abc!'": [
        ("host", "db.invalid"),
        ("account", "alice"),
        ("password", "abc!"),
    ],
    "[one]\nuser=alice\n[two]\npwd=abc!": [],
    "host=db.invalid user=alice": [],
    f"{KEY} and {KEY}": [],
    "postgres://bob:pw!@db.invalid/shop": [
        ("url_password", "pw!"),
        ("service_url", "db.invalid/shop"),
    ],
    f'login=bob API_KEY = "{KEY}"': [("account", "bob"), ("assign", KEY)],
    f"token={HEX}": [("assign", HEX), ("hex", HEX)],
    "token=secret: longenough": [],
}
ROWS = list(enumerate(CASES))


def test_weak_matches_require_nearby_complementary_match(spark):
    findings_df = find_credentials(make_documents_df(spark, ROWS))
    assert_native_plan(findings_df)
    spans_by_text = {
        ROWS[row["doc_id"]][1]: row["spans"] for row in records(findings_df)
    }
    matches = {
        text: [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in spans_by_text.items()
    }
    assert matches == CASES
    assert [
        span["linked"] for _, text in (ROWS[0], ROWS[2]) for span in spans_by_text[text]
    ] == [True, True, False]


def test_detects_and_redacts_arbitrarily_long_random_keys(spark):
    # The keys are synthetic. The last one has uppercase and digit characters only at the very end.
    keys = [
        *[(KEY * 3000)[:length] for length in (128, 129, 300, 100_000)],
        "x" * 298 + "Y7",
    ]
    unpaired_row = (len(keys), f"alone, {keys[2]} means nothing")
    docs_df = make_documents_df(
        spark, [*enumerate(f"{ACCESS} {key} end" for key in keys), unpaired_row]
    )
    findings_df = find_credentials(docs_df).select("doc_id", "spans.kind", "spans.end")
    expected_ends = [[len(ACCESS), len(f"{ACCESS} {key}")] for key in keys]
    assert_rows(
        findings_df,
        [
            *[
                (doc_id, ["access", "random_key"], ends)
                for doc_id, ends in enumerate(expected_ends)
            ],
            (unpaired_row[0], [], []),
        ],
    )
    redacted_df = redact_credentials(docs_df).select("doc_id", "text")
    assert_rows(
        redacted_df,
        [
            *[(doc_id, "[REDACTED] [REDACTED] end") for doc_id in range(len(keys))],
            unpaired_row,
        ],
    )


def test_basic_spans_and_redaction_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\n\n",
        "😀é",
    ]
    fragments += ["abcdef12", HEX, ACCESS, "AKIA", KEY]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(150)]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        rows[0],
        (200, f"{make_random_text(0, 100_000)} token={HEX} end"),
        (201, f"é secret={HEX} " * 5000),
    ]
    docs_df = make_documents_df(spark, rows)
    findings = records(find_credentials(docs_df))
    assert len(findings) == len(rows)
    spans_by_doc_id = {
        row["doc_id"]: [tuple(span.values())[:3] for span in row["spans"]]
        for row in findings
    }

    def redact_text(doc_id: int | None, text: str | None) -> str | None:
        redacted_positions = {
            pos
            for _, start, end in spans_by_doc_id[doc_id]
            for pos in range(start, end)
        }
        output_parts = (
            (
                "[REDACTED]" * (pos - 1 not in redacted_positions)
                if pos in redacted_positions
                else char
            )
            for pos, char in enumerate(text or "")
        )
        return text and "".join(output_parts)

    for doc_id, text in rows:
        assert [
            span
            for span in spans_by_doc_id[doc_id]
            if span[0] in ("assign", "access", "hex")
        ] == find_basic_credentials(text)
    assert_rows(
        redact_credentials(docs_df),
        [(row[0], redact_text(*row[:2]), *row[2:]) for row in to_tuples(docs_df)],
    )


def test_length_column_is_updated_only_for_redacted_rows(spark):
    docs_df = make_documents_df(
        spark, [(None, f"see {ACCESS}"), (2, "nothing")]
    ).withColumn("n_chars", lit(99))
    redacted_df = redact_credentials(docs_df, "…", length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        [(None, "see …", 5), (2, "nothing", 99)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_credentials(make_documents_df(spark, [])).isEmpty()
        and redact_credentials(make_documents_df(spark, [])).isEmpty()
    )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = find_basic_credentials(text, whole_matches=True)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.credential_findings(spark, corpus_dir).drop("n_linked"), expected
    )


def test_query_lists_full_matches_ordered_by_start_offset(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "APIKEY",
        "secret",
        "ſecret",
        "toKen",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\t",
        "\r\n",
    ]
    fragments += [
        "\n\n",
        "\0",
        " ",
        "é",
        "😀",
        "abcdef1",
        HEX,
        HEX[1:],
        ACCESS,
        "AKIA",
        KEY,
        "user=",
        "s3://",
        "@",
    ]
    texts = [f"😀 token={HEX}", f"user=bob secret: {ACCESS}", None, ""]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = records(
        queries.credential_findings(spark, str(tmp_path)).orderBy("doc_id")
    )
    assert [row["spans"] for row in findings[:2]] == [
        "assign:2:40,hex:8:40",
        "account:5:8,assign:9:35,access:17:35",
    ]
    for text, row in zip(texts, findings, strict=True):
        serialized_spans = [
            ":".join(map(str, span))
            for span in find_basic_credentials(text, whole_matches=True)
        ]
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in serialized_spans
            )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
