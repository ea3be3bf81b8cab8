from __future__ import annotations

import hashlib
import json
import random
from pathlib import Path

import pytest

from dinertrail.config import Site
from dinertrail.operators.reshape import constant_table
from dinertrail.plans.studies import export_clean_events
from dinertrail.schemas import WAREHOUSE_EVENTS
from dinertrail.sources import csv_records, json_pieces, large_files
from dinertrail.sources.bucket import INBOX, ORDER_FOLDER, SESSION_FOLDER, Bucket
from dinertrail.sources.exports import Exports
from dinertrail.sources.extracts import EXTRACT_FOLDERS, Extracts
from dinertrail.sources.inferred import EvolvingTable
from dinertrail.sources.tables import read_table
from dinertrail.sources.typed_csv import (
    ANALYST_HEADERS,
    export_csv,
    import_enriched_csv,
    read_csv,
)
from dinertrail.storage.files import Folder
from tests import brute_force
from tests.bucket_files import (
    ALL_FILES,
    CSV_EXTRACTS,
    VALID_EXPORTS,
    MALFORMED_EXPORTS,
    make_export_json,
    write_files,
)
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_raw_event,
    make_warehouse_event,
    make_warehouse_events_df,
)
from tests.support import assert_rows, to_tuples


@pytest.fixture(scope="module")
def bucket(spark, tmp_path_factory):
    return Bucket(
        spark,
        write_files(tmp_path_factory.mktemp("sources") / "a bucket [1]", ALL_FILES),
    )


@pytest.fixture(params=["whole", "in pieces"])
def either_way(request, monkeypatch):
    """Run a test with whole-file reads, then with the chunked reads used for large files."""
    if request.param == "in pieces":
        monkeypatch.setattr(large_files, "PIECE_BYTES", 17)


@pytest.mark.usefixtures("either_way")
def test_manifest_lists_all_files_including_empty_and_hidden(bucket):
    prefixes = [INBOX, ORDER_FOLDER, SESSION_FOLDER, "absent/"]
    expected = [
        (
            path,
            prefix,
            path.rpartition("/")[2],
            len(body.encode()),
            hashlib.sha256(body.encode()).hexdigest(),
        )
        for path, body in ALL_FILES.items()
        for prefix in prefixes
        if path.startswith(prefix)
    ]
    assert_rows(bucket.manifest(prefixes), expected)
    assert bucket.manifest(["absent/"]).isEmpty()


@pytest.mark.usefixtures("either_way")
def test_exports_parse_typed_events_and_report_malformed_files(bucket):
    exports = Exports(bucket.files([INBOX]))
    expected = [
        event
        for path, body in VALID_EXPORTS.items()
        for event in brute_force.parse_export_events(path, body)
    ]
    assert_rows(
        exports.events, to_tuples(make_arrow_table(expected, exports.events.schema))
    )
    assert sorted(path for path, _ in to_tuples(exports.unreadable())) == sorted(
        MALFORMED_EXPORTS
    )
    assert_rows(exports.readable().select("object_path"), zip(VALID_EXPORTS))


def test_large_export_is_split_only_at_row_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "PIECE_BYTES", 101)
    rng = random.Random(0)
    # Synthetic string fragments that resemble the surrounding JSON syntax.
    fragments = ["],[", '"', "\\", '\\"', "]]}", "[[", '"data":[', "메"]
    events = [
        make_raw_event("".join(rng.choices(fragments, k=rng.randrange(90))))
        for _ in range(150)
    ]
    document = {
        "before": [[n] for n in range(99)],
        **json.loads(make_export_json(*events)),
        "after": {"data": [[0]] * 99},
    }
    bodies = [
        json.dumps(document, indent=indent, ensure_ascii=False) for indent in (None, 1)
    ]
    valid_files = {f"json_data/{index}.json": body for index, body in enumerate(bodies)}
    malformed_files = {
        "json_data/no comma.json": bodies[0].replace("}], [", "}] [", 70),
        "json_data/no rows.json": "x" * 30_000,
    }
    files_df = Bucket(
        spark, write_files(tmp_path, valid_files | malformed_files)
    ).files([INBOX])

    exports = Exports(files_df)
    expected = [
        event
        for path, body in valid_files.items()
        for event in brute_force.parse_export_events(path, body)
    ]
    assert_rows(
        exports.events, to_tuples(make_arrow_table(expected, exports.events.schema))
    )
    assert_rows(
        exports.files.select("object_path", "rows_read"),
        [(path, 150 * (path in valid_files)) for path in valid_files | malformed_files],
    )
    assert (
        json_pieces.find_pieces(files_df.filter("object_path LIKE '%0.json'")).count()
        > 140
    )


def test_chunked_read_matches_whole_file_read_with_large_metadata(
    spark, tmp_path, monkeypatch
):
    document = {
        "index": list(range(9000)),
        **json.loads(
            make_export_json(*[make_raw_event(second=second) for second in range(60)])
        ),
    }
    body = json.dumps(document).replace('"data":', '"d\\u0061ta"' + " " * 1100 + ":")
    files_df = Bucket(spark, write_files(tmp_path, {"json_data/a.json": body})).files(
        [INBOX]
    )
    whole_file_exports = Exports(files_df)
    monkeypatch.setattr(large_files, "PIECE_BYTES", 500)
    chunked_exports = Exports(files_df)

    assert (
        json_pieces.find_pieces(files_df).selectExpr("max(end - start)").first()[0]
        < 2500
    )
    assert_rows(chunked_exports.events, to_tuples(whole_file_exports.events))
    for exports in (whole_file_exports, chunked_exports):
        assert_rows(
            exports.files.select("sha256", "rows_read"),
            [(hashlib.sha256(body.encode()).hexdigest(), 60)],
        )


@pytest.mark.usefixtures("either_way")
def test_timestamp_allows_decimal_point_in_numbers_but_not_strings(spark, tmp_path):
    expected_timestamps = {"5000000.0": 5_000_000, "1.7040672E15": 1704067200 * 10**6}
    expected_timestamps |= dict.fromkeys(['"1.7040672E15"', '"5.0"', "0.5"])
    body = '{"columns": ["event_timestamp"], "data": [[%s]]}' % "], [".join(
        expected_timestamps
    )
    exports = Exports(
        Bucket(spark, write_files(tmp_path, {"json_data/a.json": body})).files([INBOX])
    )
    assert_rows(
        exports.events.select("event_seq", "event_timestamp"),
        enumerate(expected_timestamps.values()),
    )


def test_listing_excludes_only_hadoop_checksum_files(spark, tmp_path):
    paths = ["json_data/.notes.crc", "json_data/b.json", "json_data/.b.json.crc"]
    Folder(spark, write_files(tmp_path, dict.fromkeys(paths, "text"))).write_text(
        "json_data/a.json", "by Hadoop"
    )
    assert (tmp_path / "json_data/.a.json.crc").exists()
    assert_rows(
        Bucket(spark, str(tmp_path)).files([INBOX]).select("object_path"),
        zip([*paths, "json_data/a.json"]),
    )


def test_exports_accept_float_timestamp_and_byte_order_mark(spark, tmp_path):
    body = '\N{ZERO WIDTH NO-BREAK SPACE}{"columns": ["event_timestamp"], "data": [[1704067207179575.0]]}'
    exports = Exports(
        Bucket(spark, write_files(tmp_path, {"json_data/a.json": body})).files([INBOX])
    )
    assert_rows(exports.events.select("event_timestamp"), [(1704067207179575,)])


@pytest.mark.usefixtures("either_way")
def test_extracts_are_unioned_by_column_name(bucket):
    expected = [
        tuple(row.values())
        for path, body in CSV_EXTRACTS.items()
        for row in brute_force.parse_extract_rows(path, body)
    ]
    assert len(expected) == 15
    assert_rows(Extracts(bucket.files(EXTRACT_FOLDERS)).rows, expected)


def test_large_extracts_are_read_in_small_chunks_despite_unclosed_quote(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    # Synthetic field values covering quoting, newline and encoding edge cases.
    values = ['"a,\n""b"""', '5" wide', '"\n\n"', "plain", '""', '"x\r\n1,"', "메"]
    lines = [f"{order_id},{rng.choice(values)}" for order_id in range(300)]
    orders = [
        {"orderId": order_id, "Status": rng.choice(values)} for order_id in range(300)
    ]
    bodies = {
        "quoted.csv": "\n" * 99 + "\r\n".join(["orderId,Status", *lines]),
        "unclosed.csv": 'orderId,Status\n0,"never closed\n' + "1,plain\n" * 300,
        "records.json": json.dumps(orders),
        "columns.json": json.dumps(
            {name: dict(enumerate(row[name] for row in orders)) for name in orders[0]}
        ),
        "last comma.json": json.dumps(orders)[:-1] + ",]",
        "late fault.json": json.dumps([*orders, 7]),
    }
    bucket_dir = write_files(
        tmp_path, {f"{ORDER_FOLDER}/{name}": body for name, body in bodies.items()}
    )
    files_df = Bucket(spark, bucket_dir).files(EXTRACT_FOLDERS)
    whole_file_rows = to_tuples(Extracts(files_df).rows)
    assert len(whole_file_rows) == 4 * 300 + 1

    monkeypatch.setattr(large_files, "PIECE_BYTES", 53)
    assert_rows(Extracts(files_df).rows, whole_file_rows)
    for extension, module in ((".csv", csv_records), (".json", json_pieces)):
        chunks_df = module.find_pieces(
            files_df.filter(f"endswith(object_path, '{extension}')")
        )
        assert chunks_df.selectExpr("max(end - start)").first()[0] < 4 * 53


def test_chunked_read_matches_whole_file_read_with_random_corruption(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)

    def make_fuzzed_json(value) -> str:
        """Serialize a synthetic value to JSON, deliberately corrupting it about half the time."""
        text = json.dumps(value, indent=rng.choice([None, 0]))
        offset = rng.randrange(len(text))
        return rng.choice(
            [
                text,
                text[:offset]
                + rng.choice(["", *',"[]{}\\'])
                + text[offset + rng.randrange(2) :],
            ]
        )

    bodies = {}
    for index in range(150):
        names = rng.choices(["a", "],[", '"', "\\", "},", None], k=rng.randrange(7))
        members = [
            ("columns", ["x", "event_name"]),
            ("data", [[[], name] for name in names]),
            ("i", {"a": 1, "b": 2}),
        ]
        layouts = [
            [{"login": name, "x": [1, 2]} for name in names],
            {"login": dict(enumerate(names)), "x": {"9": 1}},
        ]
        bodies[f"{INBOX}{index}.json"] = make_fuzzed_json(dict(rng.sample(members, 3)))
        bodies[f"{ORDER_FOLDER}/{index}.json"] = make_fuzzed_json(rng.choice(layouts))
        bodies[f"{ORDER_FOLDER}/{index}.csv"] = "login,Status\n" + "".join(
            rng.choices('ab",,\n\n\r', k=60)
        )
    files_df = Bucket(spark, write_files(tmp_path, bodies)).files([""])

    def read_all_sources() -> list[list[tuple]]:
        exports = Exports(files_df.filter(f"startswith(object_path, '{INBOX}')"))
        return [
            to_tuples(df)
            for df in (exports.events, exports.readable(), Extracts(files_df).rows)
        ]

    whole_file_results = read_all_sources()
    monkeypatch.setattr(large_files, "PIECE_BYTES", 7)
    for chunked_rows, expected in zip(read_all_sources(), whole_file_results):
        assert expected and sorted(chunked_rows, key=repr) == sorted(expected, key=repr)


def test_extracts_are_read_and_validated_with_site_header_mapping(spark, tmp_path):
    bodies = {
        f"{ORDER_FOLDER}/a.csv": "storeId,login,Guest,Status,customerId,Ticket\n7,,Diner,,,1\n",
        f"{ORDER_FOLDER}/b.json": '[{"Ticket": 2, "login": null}, {"customerId": "c", "Status": "", "storeId": 7}]',
        f"{SESSION_FOLDER}/c.csv": "orderId,sessionStatus,unique_customerId_count\n",
        f"{SESSION_FOLDER}/d.json": '{"Ticket": {"0": 1}, "sessionStatus": {"0": "Failed"}}',
    }
    files_df = Bucket(spark, write_files(tmp_path, bodies)).files(EXTRACT_FOLDERS)
    site = Site.from_json(
        '{"extract_headers": {"order_id": "Ticket", "member_type": "Guest"}}'
    )
    extracts = Extracts(files_df, site=site)
    extracts.require_essential_headers()
    assert_rows(
        extracts.orders.select("order_id", "member_type"),
        [(1, "Diner"), (2, None), (None, None)],
    )
    assert_rows(
        extracts.missing_headers(),
        zip(list(bodies)[1:], ["Guest", "Ticket", "unique_customerId_count"]),
    )
    with pytest.raises(ValueError, match="no extract has .*'Diner or member'"):
        Extracts(files_df).require_essential_headers()
    with pytest.raises(ValueError, match="unknown column"):
        Site.from_json('{"extract_headers": {"orderId": "Ticket"}}')


def test_cached_extract_is_reparsed_only_when_changed(spark, tmp_path):
    def write_and_read_order_ids(*names: str, **order_id_by_file: int) -> list[tuple]:
        bodies = {
            f"{ORDER_FOLDER}/{name}.csv": f"orderId\n{order_id}\n"
            for name, order_id in order_id_by_file.items()
        }
        files_df = Bucket(spark, write_files(tmp_path, bodies)).files(
            [f"{ORDER_FOLDER}/{name}" for name in names]
        )
        return sorted(
            to_tuples(
                Extracts(files_df, [".csv"], store=str(tmp_path / "store")).rows.select(
                    "order_id"
                )
            )
        )

    assert write_and_read_order_ids(
        "kept", "changed", "gone", kept=1, changed=2, gone=3
    ) == [(1,), (2,), (3,)]
    assert write_and_read_order_ids(
        "kept", "changed", "added", changed=20, added=4
    ) == [(1,), (4,), (20,)]
    second_load_df = spark.read.parquet(str(max(tmp_path.glob("store/*/load_id=*"))))
    assert_rows(second_load_df.filter("is_record").select("order_id"), [(4,), (20,)])


def test_analyst_csv_is_read_by_header_name(spark, tmp_path):
    def make_csv(columns: list[str], *rows: dict) -> str:
        return "\n".join(
            ",".join(row.get(name, "") for name in columns)
            for row in (ANALYST_HEADERS, *rows)
        )

    paid_order = {
        "order_status": "PAID",
        "session_status": "Failed",
        "order_id": "7.0",
        "datetime": "2024-01-01",
    }
    bodies = {
        "b.csv": make_csv(
            ["", *reversed(ANALYST_HEADERS)],
            paid_order,
            {"datetime": "2024-01-01T08:00:01.5+08:00"},
        ),
        "a.csv": make_csv([*ANALYST_HEADERS], paid_order),
    }
    imported_df = import_enriched_csv(spark, write_files(tmp_path, bodies))
    assert_rows(
        imported_df.select("row_id", "source_file", "row_no", *paid_order),
        [
            (0, "a.csv", 0, "PAID", "Failed", 7, timestamp_at(0)),
            (1, "b.csv", 0, "PAID", "Failed", 7, timestamp_at(0)),
            (2, "b.csv", 1, None, None, None, timestamp_at(1.5)),
        ],
    )
    with pytest.raises(ValueError, match=r"a.csv lacks the header\(s\) Page; 2 file"):
        import_enriched_csv(spark, str(tmp_path), headers={"uri": "Page"})


def test_csv_round_trip_preserves_strings_and_timestamps(spark, tmp_path):
    rng = random.Random(0)
    # Synthetic fragments covering CSV escaping and Unicode edge cases.
    fragments = [
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "NA",
        "é",
        "😀",
        " ",
        "﻿",
        "\x00",
        "a",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [
        make_warehouse_event(
            text, text, rng.uniform(-6e10, 2e11), label=text, order_id=2**63 - 1
        )
        for text in texts
    ]
    events_df = make_warehouse_events_df(spark, *rows)
    assert_rows(
        read_csv(spark, export_csv(events_df, str(tmp_path)), WAREHOUSE_EVENTS),
        to_tuples(events_df),
    )


@pytest.mark.parametrize(
    "columns", ["b string, a string", "a string", "a string, b string, c string"]
)
def test_read_csv_rejects_mismatched_header(spark, tmp_path, columns):
    path = export_csv(
        constant_table(spark, [["x"] * columns.count("string")], columns), str(tmp_path)
    )
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(
            spark, path, constant_table(spark, [], "a string, b string").schema
        ).collect()


def test_cleaned_csv_is_in_timeline_order_and_never_overwritten(
    spark, messy_dir, tmp_path
):
    cleaned_df = export_clean_events(
        read_table(spark, messy_dir, "warehouse_events"), str(tmp_path)
    )
    part_files = sorted(tmp_path.glob("*/*.csv"))
    actual_order = [
        (row.user_pseudo_id, row.event_no)
        for part_file in part_files
        for row in read_csv(spark, str(part_file), cleaned_df.schema).collect()
    ]
    assert actual_order == [
        (visitor or None, event_no)
        for visitor, event_no in sorted(
            to_tuples(cleaned_df.select("user_pseudo_id", "event_no"))
        )
    ]
    assert (
        Path(export_csv(cleaned_df, str(tmp_path))) > part_files[0].parent
        and part_files[0].exists()
    )


def test_schema_evolution_adds_columns_and_widens_types(spark, tmp_path):
    first_export = {
        "columns": ["time", "visitor", "price", "geo", "later", "tag"],
        "data": [
            [1, "12.10", 5, {"zone": "east", "gap": None}, None, {"a": 1}],
            ["2", "7", None, None],
        ],
    }
    second_export = {
        "columns": ["geo", "price", "later", "Time", "tag", "a.b"],
        "data": [[{"cell": [3, 14]}, 0.5, True, "noon", "plain", [{"k": 1}]]],
    }
    files = {
        "one/a.json": json.dumps(first_export),
        "one/broken.json": "{",
        "two/b.json": json.dumps(second_export),
    }
    bucket = Bucket(spark, write_files(tmp_path / "bucket", files))
    table = EvolvingTable(spark, str(tmp_path / "table"))
    table.load(bucket.files(["one/"]))
    assert "later" not in table.schema().names
    for _ in range(2):
        table.load(bucket.files(["one/", "two/"]))

    stored_df = table.read().drop("load_id", "source_file", "row_no")
    assert stored_df.dtypes == [
        ("geo", "struct<zone:string,cell:array<bigint>>"),
        ("price", "double"),
        ("tag", "string"),
        ("time", "bigint"),
        ("visitor", "string"),
        ("Time_1", "string"),
        ("a.b", "array<struct<k:bigint>>"),
        ("later", "boolean"),
    ]
    assert_rows(
        stored_df,
        [
            (
                {"zone": "east", "cell": None},
                5.0,
                '{"a":1}',
                1,
                "12.10",
                None,
                None,
                None,
            ),
            (None, None, None, 2, "7", None, None, None),
            (
                {"zone": None, "cell": [3, 14]},
                0.5,
                "plain",
                None,
                None,
                "noon",
                [{"k": 1}],
                True,
            ),
        ],
    )
    assert_rows(
        table.files().filter("error IS NOT NULL").select("object_path"),
        [("one/broken.json",)],
    )
    assert_rows(
        table.describe().filter("column_name = 'later'"),
        [(10, "later", "boolean", 1, 1, 1)],
    )


@pytest.mark.usefixtures("either_way")
def test_infers_numeric_types_regardless_of_notation(spark, tmp_path):
    first_export = {
        "columns": ["count", "huge", "nested"],
        "data": [[5, 10**25, {"x": 12.0}], [7.0, 1, {"x": 3.0}]],
    }
    second_export = {"columns": ["huge", "nested"], "data": [[2, {"x": 0.5}]]}
    files = {
        "one/a.json": json.dumps(first_export),
        "two/b.json": json.dumps(second_export),
    }
    bucket = Bucket(spark, write_files(tmp_path / "bucket", files))
    table = EvolvingTable(spark, str(tmp_path / "table"))
    for prefix in ("one/", "two/"):
        table.load(bucket.files([prefix]))
    stored_df = table.read().select("count", "huge", "nested.x")
    assert [dtype for _, dtype in stored_df.dtypes] == [
        "bigint",
        "decimal(38,0)",
        "double",
    ]
    assert_rows(stored_df, [(5, 10**25, 12.0), (7, 1, 3.0), (None, 2, 0.5)])
