"""Write pages to WARC archives, index the captures in archives, and read selected captures back.

Tasks open the files directly, so ``folder`` must be accessible from every executor.
"""

from __future__ import annotations

import datetime
import itertools
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    nullif,
    replace,
    sha2,
    struct,
    when,
)

from dinertrail.llm.columns import null_to_empty
from dinertrail.llm.file_tasks import map_rows, make_gzip_member_reader, get_task_count
from dinertrail.llm.warc_records import (
    RESPONSE,
    REVISIT,
    REVISIT_PROFILE,
    encode_record,
    iter_gzip_members,
    parse_record,
)
from dinertrail.operators.skew import GROUP_ROWS, look_up, salted_join, summarise
from dinertrail.sources.large_files import open_task_file_system
from dinertrail.storage.files import Folder
from dinertrail.storage.scratch import materialize

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 28

# A record's location: its archive file and byte range.
LOCATION_SCHEMA = "struct<archive: string, offset: bigint, length: bigint>"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WRITE_BUFFER = 1 << 22
_RANGE_BYTES = 1 << 16


def target_uri(url: Column | str) -> Column:
    """Return the WARC target URI: the URL with whitespace percent-encoded, or ``about:blank`` if null or empty."""
    uri = coalesce(nullif(url, lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files of bounded size.

    The payload is the full HTML in UTF-8, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest id is written as a response and the rest as
    revisits. Null ids sort last, ties are broken by URL, and rows that still tie are all written as responses. Empty
    input produces no archive.

    Returns:
        The manifest, which is also written to the folder: each ``archive`` with its ``n_captures``. Any archive not
        listed in it is an orphan from a failed task.
    """
    root = Folder(pages.sparkSession, folder)
    root.create()
    path = root.qualified()
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = null_to_empty("html").cast("binary")
    page_key = struct(
        isnull("page_id").alias("unnamed"), "page_id", target_uri("url").alias("uri")
    )
    captures = pages.select(
        page_key.alias("page"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    payload_stats = summarise(
        captures, ["digest"], first=F.min("page"), size=F.min(F.length("payload"))
    )
    duplicates = materialize(payload_stats.filter(col(GROUP_ROWS) > 1))
    original_uri = when(
        (col("size") >= min_revisit_bytes) & (col("first") != col("page")),
        col("first.uri"),
    )
    records = salted_join(captures, duplicates, ["digest"], ["page"]).select(
        "page.page_id",
        "page.uri",
        "digest",
        "payload",
        original_uri.alias("original_uri"),
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        fs, base = open_task_file_system(path)
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.warc.gz"
            n_captures = 0
            # The underscore prefix keeps the file hidden until it is complete.
            with fs.open_output_stream(
                f"{base}/_{name}", compression=None, buffer_size=_WRITE_BUFFER
            ) as stream:
                n_bytes = stream.write(_encode_info_record(name, date))
                for row in itertools.chain([first_row], rows):
                    n_bytes, n_captures = (
                        n_bytes + stream.write(_encode_capture_record(row, date)),
                        n_captures + 1,
                    )
                    if n_bytes >= archive_bytes:
                        break
            fs.move(f"{base}/_{name}", f"{base}/{name}")
            yield {"archive": name, "n_captures": n_captures}

    map_rows(
        records, write_partition, "archive string, n_captures bigint"
    ).write.parquet(root.child("manifest"))
    return pages.sparkSession.read.parquet(root.child("manifest"))


def _encode_info_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        "warcinfo", headers, b"software: dinertrail\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_capture_record(row: dict, date: str) -> bytes:
    http_head = _HTTP_HEAD % len(row["payload"])
    headers = {
        "WARC-Date": date,
        "WARC-Target-URI": row["uri"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if row["original_uri"] is None:
        return encode_record(RESPONSE, headers, http_head + row["payload"])
    refers_to_headers = {
        "WARC-Refers-To-Target-URI": row["original_uri"],
        "WARC-Refers-To-Date": date,
    }
    return encode_record(
        REVISIT,
        {"WARC-Profile": REVISIT_PROFILE, **refers_to_headers, **headers},
        http_head,
    )


def list_captures(archives: DataFrame, folder: str) -> DataFrame:
    """Index each ``archive`` in the folder, including those written by other tools. A corrupt file raises an error.

    Returns:
        One row per response or revisit: its ``url``, its location ``place`` (archive, offset and length), and
        ``payload_place``, the location of the response containing its payload. The latter is null for a revisit whose
        original response is not in these archives.
    """
    path = Folder(archives.sparkSession, folder).qualified()

    def scan_partition(rows: Iterator[dict]) -> Iterator[dict]:
        fs, base = open_task_file_system(path)
        for row in rows:
            with fs.open_input_stream(
                f"{base}/{row['archive']}", compression=None
            ) as stream:
                for offset, length, data in iter_gzip_members(stream):
                    headers = parse_record(data).headers
                    yield {
                        "url": headers.get("warc-target-uri"),
                        "record_type": headers.get("warc-type"),
                        "digest": headers.get("warc-payload-digest"),
                        "place": {
                            "archive": row["archive"],
                            "offset": offset,
                            "length": length,
                        },
                    }

    schema = f"url string, record_type string, digest string, place {LOCATION_SCHEMA}"
    records = materialize(
        map_rows(
            archives.select("archive").repartition(max(archives.count(), 1)),
            scan_partition,
            schema,
        )
    )
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    payload_index = responses.groupBy("digest").agg(
        F.min("place").alias("payload_place")
    )
    resolved = look_up(revisits, payload_index, ["digest"], spread_by=["place"]).select(
        "url", "place", "payload_place"
    )
    return resolved.union(responses.select("url", "place", "place"))


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch the captures using range reads, sorted by archive and offset within each partition.

    Returns:
        ``page_id``, ``url``, ``record_type``, the full ``payload`` (also resolved for revisits), and ``refers_to``,
        the ``page_id`` of a revisit's original response.
    """
    path = Folder(captures.sparkSession, folder).qualified()

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        read_member = make_gzip_member_reader(path)
        for row in rows:
            record = parse_record(read_member(*row["place"].values()))
            response = record if row["payload_place"] == row["place"] else None
            if response is None and row["payload_place"]:
                response = parse_record(read_member(*row["payload_place"].values()))
            yield {
                "page_id": record.headers.get("page-id"),
                "url": record.headers.get("warc-target-uri"),
                "record_type": record.headers["warc-type"],
                "payload": response and response.payload,
                "refers_to": (
                    response.headers.get("page-id")
                    if response and response is not record
                    else None
                ),
            }

    range_id = floor(col("place.offset") / _RANGE_BYTES)
    partitioned = captures.select("place", "payload_place").repartition(
        get_task_count(captures), "place.archive", range_id
    )
    schema = "page_id string, url string, record_type string, payload binary, refers_to string"
    fetched = map_rows(
        partitioned.sortWithinPartitions("place"), fetch_partition, schema
    )
    return fetched.withColumns(
        {name: col(name).try_cast("bigint") for name in ("page_id", "refers_to")}
    )
