from __future__ import annotations

import gzip
import hashlib
import io
import re
from pathlib import Path

import pytest

from dinertrail.llm import queries, warc, warc_records
from dinertrail.llm.capture_index import CaptureIndex, build_url_key
from dinertrail.operators.reshape import constant_table
from tests.llm.texts import make_random_text, read_table_rows, with_clashing_columns
from tests.support import assert_rows, records

COPIED, SMALL = "é" * 50, "x" * 99

# Synthetic payload that mimics a WARC record boundary.
EMBEDDED_WARC_HEADER = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"

PAGES = [
    *[
        (
            page_id,
            f"https://h{page_id % 7}.example.com/{page_id}",
            make_random_text(page_id, 30),
        )
        for page_id in range(60)
    ],
    *[
        (page_id, "http://www.often.example.org/", COPIED)
        for page_id in range(140, 100, -1)
    ],
    (None, "http://example.org/unnamed", COPIED),
    (200, "http://example.org:80/small", SMALL),
    (201, "http://example.organic/small", SMALL),
    (202, None, None),
    (203, "no scheme\r\nPage-ID: 7\t\u2028", ""),
    (204, "http://long.net/" + "p" * 5000 + "1", make_random_text(0, 300_000)),
    (205, "http://long.net/" + "p" * 5000 + "2", EMBEDDED_WARC_HEADER * 9),
    (205, "http://long.net/" + "p" * 5000 + "2", EMBEDDED_WARC_HEADER * 9),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        constant_table(spark, rows, "page_id bigint, url string, html string")
    )


def expected_captures(rows) -> list[tuple]:
    """Return each page's ID, record type, payload and, for revisit records, the original page's ID."""
    captures = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id != original_id
        captures.append(
            (
                page_id,
                "revisit" if is_revisit else "response",
                payload,
                original_id if is_revisit else None,
            )
        )
    return captures


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("web archives"))


@pytest.fixture(scope="module")
def index(spark, folder) -> CaptureIndex:
    archives = warc.write_archives(
        make_pages_df(spark, PAGES), folder, archive_bytes=3000
    )
    return CaptureIndex.build(
        warc.list_captures(archives, folder), f"{folder}/index", block_lines=4
    )


def test_all_pages_round_trip_through_index(spark, folder, index):
    captures_df = warc.read_captures(index.look_up(make_pages_df(spark, PAGES)), folder)
    assert_rows(captures_df.drop("url"), expected_captures(PAGES))


def test_url_and_domain_lookups_return_only_matching_captures(spark, folder, index):
    def read_page_ids(captures_df) -> set:
        return {
            row["page_id"] for row in records(warc.read_captures(captures_df, folder))
        }

    urls = [
        "HTTP://user@H3.example.com:8080/10#top",
        "https://often.example.org",
        PAGES[-3][1],
        "http://zz.zz/",
        "!",
    ]
    reopened_index = CaptureIndex(spark, f"{folder}/index")
    assert read_page_ids(
        reopened_index.look_up(constant_table(spark, zip(urls), "url string"))
    ) == {10, 204, *range(101, 141)}
    assert read_page_ids(reopened_index.of_domain("Example.org")) == {
        None,
        200,
        *range(101, 141),
    }


def test_archives_are_plain_gzip_files_of_standard_records(folder, index):
    archive_contents = [
        gzip.decompress(path.read_bytes()) for path in Path(folder).glob("*.warc.gz")
    ]
    assert len(archive_contents) > 8 and all(
        data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in archive_contents
    )
    record_ids = re.findall(
        rb"WARC-Record-ID: <urn:uuid:(.{36})>", b"".join(archive_contents)
    )
    assert len(set(record_ids)) == len(PAGES) + len(archive_contents)
    assert b"".join(archive_contents).count(COPIED.encode()) == 1


def test_url_key_reverses_host_labels(spark):
    cases = {
        "https://www.Blog.Example.org/A?b#c": "org,example,blog)/A?b",
        "ftp://[::1]:21": "[::1])/",
        None: "about:blank",
    }
    assert_rows(
        constant_table(spark, zip(cases), "url string").select(
            "url", build_url_key("url")
        ),
        cases.items(),
    )


def test_rejects_corrupt_archives():
    member = warc_records.encode_record("response", {}, b"block")
    with pytest.raises(ValueError, match="ends inside"):
        list(warc_records.iter_gzip_members(io.BytesIO(member + member[:-3])))
    with pytest.raises(ValueError, match="exactly one"):
        warc_records.parse_record(gzip.decompress(member + member))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_query_round_trips_all_stored_pages(spark, corpus_dir):
    captures = expected_captures(
        read_table_rows(corpus_dir, "pages", "page_id", "url", "html")
    )
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )
        for page_id, record_type, payload, original_id in captures
    ]
    assert_rows(queries.archived_pages(spark, corpus_dir).drop("url"), expected)
