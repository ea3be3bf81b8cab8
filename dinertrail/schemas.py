"""Schemas of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARAM_VALUE = _struct(
    string_value=_TEXT, int_value=_LONG, float_value=_DOUBLE, double_value=_DOUBLE
)
SLOTS = tuple(PARAM_VALUE.names)

# The event payload recorded by the tracker, excluding ingestion metadata.
EVENT = _struct(
    event_timestamp=_LONG,
    event_name=_TEXT,
    event_params=ArrayType(_struct(key=_TEXT, value=PARAM_VALUE)),
    user_id=_TEXT,
    user_pseudo_id=_TEXT,
    device=_struct(category=_TEXT),
)

RAW_EVENTS = StructType(
    [*_struct(event_seq=_LONG, source_file=_TEXT, export_date=_DATE), *EVENT]
)

ORDER_LISTING = _struct(
    order_id=_LONG,
    customer_id=_TEXT,
    order_status=_TEXT,
    login=_TEXT,
    member_type=_TEXT,
    store_id=_TEXT,
)
SESSION_LISTING = _struct(order_id=_LONG, session_status=_TEXT, customer_count=_LONG)
ORDER_STATUS = StructType([*ORDER_LISTING, *_struct(snapshot_date=_DATE)])
ORDER_SESSIONS = StructType([*SESSION_LISTING, *_struct(snapshot_date=_DATE)])

CLICK_RULES = _struct(
    rule_id=_LONG,
    page_test=_TEXT,
    page_text=_TEXT,
    element_scope=_TEXT,
    element_test=_TEXT,
    element_text=_TEXT,
    click_label=_TEXT,
)

ENRICHED_EVENT = _struct(
    datetime=TimestampType(),
    event_name=_TEXT,
    user_pseudo_id=_TEXT,
    page_location=_TEXT,
    page_referrer=_TEXT,
    engagement_time_msec=_LONG,
    order_id=_LONG,
    customer_id=_TEXT,
    order_status=_TEXT,
    login_status=_TEXT,
    session_status=_TEXT,
    customer_count=_LONG,
    css_path=_TEXT,
    ga_session_number=_TEXT,
    uri=_TEXT,
    member_type=_TEXT,
    store_id=_TEXT,
    engagement_msec_total=_LONG,
    css_path_labeled=_TEXT,
)

WAREHOUSE_EVENTS = StructType([*_struct(row_id=_LONG), *ENRICHED_EVENT])

TABLES = {
    "raw_events": RAW_EVENTS,
    "order_status": ORDER_STATUS,
    "order_sessions": ORDER_SESSIONS,
    "click_rules": CLICK_RULES,
    "warehouse_events": WAREHOUSE_EVENTS,
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Fail fast if ``df`` is missing a required column. ``dataset_name`` identifies it in the error message."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks the required column(s): {', '.join(missing_columns)}"
        )
