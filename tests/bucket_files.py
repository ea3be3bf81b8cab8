"""Synthetic bucket contents for tests. Many of the files are intentionally malformed."""

from __future__ import annotations

import json
from pathlib import Path

from dinertrail.schemas import EVENT
from tests.builders import make_raw_event


def make_export_json(
    *events: dict, columns: tuple[str, ...] = tuple(EVENT.names)
) -> str:
    return json.dumps(
        {
            "data": [[event.get(name) for name in columns] for event in events],
            "columns": columns,
        }
    )


_VALID_EXPORT = make_export_json(
    make_raw_event(order=1, msec=10, selector="div#promo_1"),
    make_raw_event("page_view", second=1, msec=5),
)

VALID_EXPORTS = {
    "json_data/site events 1.json": _VALID_EXPORT,
    "json_data/resent/site events 1.json": _VALID_EXPORT,
    "json_data/site events [2] 100%.json.gz": make_export_json(
        make_raw_event(visitor="12.10", order=2, page="메뉴", geo={"cell": [1]}),
        columns=("geo", *reversed(EVENT.names)),
    ),
    "json_data/_hidden/.site events.json": make_export_json(make_raw_event(order=9)),
    "json_data/site events no rows.json": make_export_json(),
    "json_data/times 10:30.json": json.dumps(
        {
            "columns": ["event_timestamp", "event_name"],
            "data": [
                ["1704067207179575", "a", "surplus"],
                [-1],
                ["n/a"],
                [1.5],
                ["12.0"],
                [10**18],
                [10**30],
                [True],
                [],
            ],
        },
        indent=1,
    ),
}

MALFORMED_EXPORTS = {
    "json_data/site events empty.json": "",
    "json_data/site events cut off.json": _VALID_EXPORT[:-20],
    "json_data/twice.json": _VALID_EXPORT + _VALID_EXPORT,
    "json_data/in a list.json": f"[{_VALID_EXPORT}]",
    "json_data/no lists.json": "{}",
    "json_data/null row.json": '{"columns": ["event_name"], "data": [["a"], null]}',
    "json_data/odd row.json": '{"columns": ["event_name"], "data": [["a"], {"event_name": "b"}]}',
    "json_data/single quotes.json": "{'columns': [], 'data': []}",
}

CSV_EXTRACTS = {
    "csv_data/query_order/a.csv": (
        "orderId,Diner or member,storeId\n1.0,Diner,7.0\n\n3, padded ,NA\n4\nx,N/A,7.00,surplus"
    ),
    "csv_data/query_order/b.csv": (
        '\r\nnote,"Status",orderId\r\n"a,\r\n""b""","say ""hi"",\nok",5\r\nback\\,5" wide,-6\r\n,"",\r\n'
    ),
    "csv_data/query_order/long.csv": 'login,orderId\n"' + 'x,""\n' * 20_000 + '",8\n',
    "csv_data/query_order/empty.csv": "",
    "csv_data/query_order/records.json": (
        '[{"orderId": 2.0, "storeId": 30020000.0, "login": "NA", "x": [1]}, {"Status": ""}, {}]'
    ),
    "csv_data/query_order/broken.json": '[{"orderId": 1}',
    "csv_data/query_order/mixed.json": '[{"orderId": 1}, 2]',
    "csv_data/session_user/a.csv": "sessionStatus,orderId,unique_customerId_count\nSuccess,1,2.0\n",
    "csv_data/session_user/header only.csv": "orderId,sessionStatus\n",
    "csv_data/session_user/columns.json": (
        ' {"orderId": {"0": 3002000062.0, "1": "2"}, "sessionStatus": {"1": "Failed", "0": null}, "x": {"7": 1}}'
    ),
    "csv_data/session_user/one record.json": '{"orderId": 1}',
}

OTHER_FILES = {
    "csv_data/query_order/old/c.csv": "orderId,Diner or member\n1,Member\n",
    "csv_data/query_order/a.csv.bak": "orderId\n1\n",
    "csv_data/query_order_notes.txt": "not checked",
    "past/site events 1.json": make_export_json(make_raw_event(order=4)),
}

ALL_FILES = VALID_EXPORTS | MALFORMED_EXPORTS | CSV_EXTRACTS | OTHER_FILES


def write_files(root_dir: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(content.encode())
    return str(root_dir)


def read_files(root_dir: Path, prefix: str) -> dict[str, str]:
    file_paths = (path for path in (root_dir / prefix).rglob("*") if path.is_file())
    return {
        str(path.relative_to(root_dir)): path.read_bytes().decode()
        for path in file_paths
    }
