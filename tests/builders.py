"""Builders for test input rows. All IDs, URLs and auth tokens are synthetic."""

from __future__ import annotations

import datetime
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from dinertrail.operators.labelling import ClickRule
from dinertrail.schemas import (
    ORDER_SESSIONS,
    ORDER_STATUS,
    RAW_EVENTS,
    TABLES,
    WAREHOUSE_EVENTS,
)

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
START_MICROS = 1_704_067_200_000_000
DAY = START.date()
SITE = "https://order.example.com/"

CLICK_RULES = [
    ClickRule(
        10,
        "starts",
        "menus",
        "id",
        "contains",
        "promo_",
        "diner-menu-horizontal_scroll_menus",
    ),
    ClickRule(
        20, "contains", "menus", "tail", "starts", "a.dock", "diner-menus-btn_to_tab"
    ),
    ClickRule(
        30, "regex", r"^t.b\|", "path", "regex", r"shade-\[#[0-9a-f]+\]", "footer"
    ),
    ClickRule(40, "starts", "menus", "path", "contains", "", "menus-other"),
    ClickRule(50, "starts", "menus", "path", "contains", "grip", "never-wins"),
    ClickRule(60, "contains", "it's \\ ${x}", "path", "contains", "", "never-matches"),
]

_VALUE_FIELD_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return ``START`` plus ``seconds`` as a naive datetime, matching the comparison helpers' output."""
    return (START + datetime.timedelta(seconds=seconds)).replace(tzinfo=None)


def param(key: str | None, value) -> dict:
    """Build an event parameter. A scalar goes in the value field for its type; a dict sets the fields explicitly."""
    return {
        "key": key,
        "value": (
            value
            if value is None or isinstance(value, dict)
            else {_VALUE_FIELD_BY_TYPE[type(value)]: value}
        ),
    }


def make_raw_event(
    name="Click",
    visitor="v",
    second=0,
    page="menus",
    session=1,
    order=None,
    msec=None,
    **fields,
) -> dict:
    params = {
        "page_location": page if page is None or "://" in page else SITE + page,
        "ga_session_id": session,
        "myCurrentOrderId": order,
        "engagement_time_msec": msec,
        "Click_1": fields.pop("selector", None),
    }
    return {
        "source_file": "export 1",
        "export_date": DAY,
        "event_timestamp": None if second is None else START_MICROS + int(second * 1e6),
        "event_name": name,
        "event_params": [
            param(key, value) for key, value in params.items() if value is not None
        ],
        "user_id": None,
        "user_pseudo_id": visitor,
        "device": {"category": "mobile"},
        **fields,
    }


def make_warehouse_event(
    name="Click",
    visitor="v",
    second=0,
    uri="menus",
    label=None,
    status=None,
    msec=None,
    **fields,
) -> dict:
    return {
        "datetime": (
            None if second is None else START + datetime.timedelta(seconds=second)
        ),
        "event_name": name,
        "user_pseudo_id": visitor,
        "uri": uri,
        "css_path_labeled": label,
        "session_status": status,
        "engagement_time_msec": msec,
        "member_type": "Diner",
        **fields,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema. In event tables, the position column defaults to the row index."""
    position_column = next(
        (name for name in ("event_seq", "row_id") if name in schema.names), ""
    )
    rows_with_defaults = [
        {position_column: index, "snapshot_date": DAY, **row}
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def raw_events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, RAW_EVENTS)


def make_warehouse_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, WAREHOUSE_EVENTS)


def make_order_status_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, ORDER_STATUS)


def make_order_sessions_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, ORDER_SESSIONS)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_dirty_tables(seed: int = 0, num_events: int = 900) -> dict[str, list[dict]]:
    """Generate dirty tables with frequent nulls, tied timestamps, edge-case strings and a few heavily skewed keys."""
    rng = random.Random(seed)

    def one_of(*values):
        return rng.choice(values)

    def random_visitor_id():
        return one_of(
            "shared",
            "shared",
            None,
            one_of("", "12.1", "12.10", "￿", "😀"),
            *[f"v{rng.randrange(90)}"] * 3,
        )

    def random_order_id():
        return one_of(7, None, one_of(2**53 + 1, -1), *[rng.randrange(120)] * 9)

    def random_offset_seconds():
        return one_of(
            None,
            60,
            60,
            rng.randrange(8) * 1800,
            *[rng.randrange(40 * 86_400) + 0.5] * 4,
        )

    def random_page():
        rare_page = one_of(
            "",
            "?r=1",
            "payments/receipt?id=1",
            "auth",
            "auth/callback",
            "stores/7",
            "Menus",
            "success",
            "session_start",
        )
        return one_of(
            "menus",
            "menus",
            "tab",
            "payments",
            rare_page,
            one_of(None, "menus?token=1", "x.example.com/tab", "메뉴"),
        )

    def random_selector():
        return one_of(
            "div#promo_1",
            "div#promo_1>div#x",
            "b>a.dock",
            "a.dock>b",
            "p.shade-[#0af]",
            "div.grip",
            "",
            None,
        )

    def random_event_name():
        return one_of(
            "Click",
            "Click",
            "Click",
            "session_start",
            "page_view",
            one_of("click", None, ""),
        )

    def random_status():
        return one_of(
            "Success",
            "Success",
            "Failed",
            "Failed",
            one_of("failed", "Failed ", "MENUS", "", None),
        )

    def random_label():
        transition = one_of("a-btn_to_tab", "B-BTN_TO_X", "c-btn-from_y\nz")
        rare_label = one_of(
            "x||token", "callback token", "", f"rare{rng.randrange(20)}"
        )
        return one_of(
            None,
            transition,
            transition,
            "diner-menu-horizontal_scroll_menus",
            "dish",
            rare_label,
        )

    def fuzz_number(value):
        invalid_value = one_of(
            "undefined",
            f"{value}\n",
            0.5,
            float("nan"),
            1e19,
            "9223372036854775808",
            "١٢",
            None,
        )
        return one_of(
            value, value, value, str(value), f"{value}.0", float(value), invalid_value
        )

    def random_raw_event():
        page_path = random_page()
        params = [
            param(
                "page_location",
                page_path
                and one_of(
                    SITE, SITE, "https://sg.example.com/", "https://admin.example.com/"
                )
                + page_path,
            ),
            param("ga_session_id", fuzz_number(rng.randrange(3))),
            param("ga_session_number", fuzz_number(1)),
            param("engagement_time_msec", fuzz_number(rng.randrange(-50, 5000))),
            param("Click_1", random_selector()),
            one_of(
                param("Click_2", one_of("body>", 5)),
                param("page_referrer", ""),
                param(None, 1),
                None,
                param("Click_1", None),
            ),
        ]
        if rng.random() < 0.25 and (order_id := random_order_id()) is not None:
            params.append(param("myCurrentOrderId", fuzz_number(order_id)))
        rng.shuffle(params)
        return make_raw_event(
            random_event_name(),
            random_visitor_id(),
            random_offset_seconds(),
            event_params=params if rng.random() < 0.95 else one_of(None, []),
            user_id=one_of("u9", "u10", "") if rng.random() < 0.05 else None,
            device=one_of(
                None,
                {"category": one_of("desktop", "Mobile", None)},
                *[{"category": "mobile"}] * 6,
            ),
        )

    def random_segment_fields():
        return {
            "customer_id": one_of(None, "", *[f"c{rng.randrange(900)}"] * 4),
            "order_status": one_of("PAID", "OPEN", None),
            "member_type": one_of("Diner", "Diner", "Member, 단골", "", None),
            "store_id": one_of("7", "7.0", "7.00", "-7.0", "7.0\n", None),
        }

    def random_warehouse_event():
        return make_warehouse_event(
            random_event_name(),
            random_visitor_id(),
            random_offset_seconds(),
            random_page(),
            random_label(),
            random_status(),
            one_of(None, 0, 100, *[rng.randrange(-50, 5000)] * 3),
            order_id=random_order_id(),
            page_location=one_of(
                ' a "b", \\ ', "x\r\ny", "\r", "\n", "NA", "#", "\\", '"', "", None
            ),
            login_status="guest",
            customer_count=one_of(1, 2, 3, None),
            css_path=one_of(None, *[f"{random_page()}||{random_selector()}"] * 5),
            ga_session_number=one_of("1", "2.0", None),
            **random_segment_fields(),
        )

    def add_duplicates(rows):
        rows += [rows[0]] * (len(rows) // 20) + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def random_snapshot_key():
        return {
            "order_id": one_of(None, 2**53 + 1, *[rng.randrange(130)] * 40),
            "snapshot_date": one_of(DAY, DAY.replace(day=8)),
        }

    return {
        "raw_events": [
            {**row, "source_file": one_of("big one", f"export {rng.randrange(4)}")}
            for row in add_duplicates([random_raw_event() for _ in range(num_events)])
        ],
        "warehouse_events": add_duplicates(
            [random_warehouse_event() for _ in range(num_events)]
        ),
        "order_status": add_duplicates(
            [
                {
                    **random_snapshot_key(),
                    **random_segment_fields(),
                    "login": one_of("guest", "mail", None),
                }
                for _ in range(150)
            ]
        ),
        "order_sessions": add_duplicates(
            [
                {
                    **random_snapshot_key(),
                    "session_status": random_status(),
                    "customer_count": one_of(1, 2, None),
                }
                for _ in range(150)
            ]
        ),
        "click_rules": [rule._asdict() for rule in reversed(CLICK_RULES)],
    }
