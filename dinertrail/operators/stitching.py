"""Stage one of the load: propagate user ids across each visitor's events and order ids across each session.

The tracker records a diner's account only after sign-in and sets the order id on only some events. All fills share
one shuffle by visitor and one sort. A skewed visitor id, shared by many phones, is split into time slices; see
``ordering``. Every public function takes a ``scope``: extra grouping columns, such as ``source_file``, whose groups
are stitched independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.ids import has_non_null_keys
from dinertrail.functions.times import timeline_sort_keys
from dinertrail.operators.audience import is_diner_click, is_diner_device
from dinertrail.operators.flatten import (
    DECLARED_PARAMS,
    Param,
    classify_pages,
    get_declared_params,
    flatten_params,
    with_datetime,
)
from dinertrail.operators.ordering import (
    PRECEDING_FRAME,
    SLICE,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    SortedGroups,
    slice_summary_window,
    group_max,
)
from dinertrail.operators.reshape import union_by_name
from dinertrail.schemas import EVENT, require_columns
from dinertrail.storage.scratch import materialize

PER_EXPORT = ("source_file",)

STITCHING_PARAMS = get_declared_params(
    "page_location", "ga_session_id", "current_order_id"
)

PREPARED_COLUMNS = (
    "event_seq",
    "source_file",
    "datetime",
    "event_name",
    VISITOR_ID_COLUMN,
    "user_id",
    "visit_login_page",
    "device_category",
    "page_location",
    "page_referrer",
    "uri",
    "ga_session_id",
    "ga_session_number",
    "engagement_time_msec",
    "current_order_id",
    "order_id_filled",
    *(f"click_{position}" for position in range(1, 6)),
)

# State carried over between the slices of a skewed visitor. These columns are null on event rows.
_CARRYOVER_TYPES = {
    "opening_order": "bigint",
    "ever_signed_in": "boolean",
    "ever_qualified": "boolean",
}


def prepare_events(
    raw: DataFrame, site: Site = DEFAULT_SITE, scope: Sequence[str] = ()
) -> DataFrame:
    """Flatten raw events, stitch user ids across all of them, then keep on-site events and fill their order ids."""
    return _select_prepared_columns(
        stitch_raw_events(raw, site, scope).filter("on_site")
    )


def prepare_audience(
    raw: DataFrame,
    site: Site = DEFAULT_SITE,
    scope: Sequence[str] = (),
    params: Sequence[Param] = DECLARED_PARAMS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the same rows as ``select_audience(prepare_events(raw))``, avoiding the stage two shuffle.

    Args:
        also: Additional columns of ``raw`` to keep.
    """
    return _select_prepared_columns(
        stitch_raw_events(raw, site, scope, params).filter("in_audience"), *also
    )


def stitch_raw_events(
    raw: DataFrame,
    site: Site = DEFAULT_SITE,
    scope: Sequence[str] = (),
    params: Sequence[Param] = DECLARED_PARAMS,
) -> DataFrame:
    """Flatten ``params``, which must include ``STITCHING_PARAMS``, and add the columns of ``stitch_flat_events``."""
    require_columns(
        raw, ["event_seq", "source_file", *EVENT.names], "the raw event table"
    )
    visitors = _build_timelines(with_datetime(raw), [VISITOR_ID_COLUMN, *scope])
    carryovers = (
        _build_carryover_rows(
            flatten_params(raw, STITCHING_PARAMS, site), visitors, site
        )
        if visitors.has_large
        else []
    )
    return _stitch(flatten_params(raw, params, site), visitors, site, carryovers)


def stitch_flat_events(
    flat: DataFrame, site: Site = DEFAULT_SITE, scope: Sequence[str] = ()
) -> DataFrame:
    """Add visitor- and session-level columns to materialized flat events, preserving all rows and existing values.

    The new columns are ``on_site``, ``uri``, ``order_id_filled``, the visitor's ``account`` and ``signed_in``, and
    ``in_audience``, which flags the rows that stage two keeps.
    """
    visitors = _build_timelines(flat, [VISITOR_ID_COLUMN, *scope])
    return _stitch(
        flat,
        visitors,
        site,
        _build_carryover_rows(flat, visitors, site) if visitors.has_large else [],
    )


def stitch_user_id(
    raw: DataFrame, site: Site = DEFAULT_SITE, scope: Sequence[str] = ()
) -> DataFrame:
    """Fill a null ``user_id`` with the visitor's maximum user id, and add ``was_filled`` and ``visit_login_page``."""
    identity_exprs = {"account": col("user_id"), "signed_in": _is_login_page(site)}
    flat = flatten_params(raw, get_declared_params("page_location"), site)
    visitors = SortedGroups(raw, [VISITOR_ID_COLUMN, *scope], [col("event_seq")])
    with_visitor_max = visitors.with_folds(
        flat, **{name: group_max(expr) for name, expr in identity_exprs.items()}
    )
    stitched = with_visitor_max.withColumns(
        {
            name: when(isnull(VISITOR_ID_COLUMN), expr).otherwise(col(name))
            for name, expr in identity_exprs.items()
        }
    )
    flagged = stitched.withColumn(
        "was_filled", isnull("user_id") & isnotnull("account")
    )
    return _with_identity(flagged).drop(*identity_exprs)


def fill_order_ids(flat: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``order_id_filled`` by forward-filling order ids within each session and back-filling leading nulls.

    Unlike stage one, this uses order ids from events on any host. ``flat`` should be materialized.
    """
    visitor_keys = [VISITOR_ID_COLUMN, *scope]
    order_id = col("current_order_id")
    sessions = _build_timelines(flat, [*visitor_keys, "ga_session_id"])
    rows = _assign_slices(flat, sessions).withColumn(
        "opening_order", lit(None).cast("bigint")
    )
    if sessions.has_large:
        rows = union_by_name(
            [
                rows,
                _summarise_session_slices(
                    rows.filter(sessions.is_large), visitor_keys, order_id
                ).dropna(),
            ]
        )
    filled = rows.withColumn(
        "order_id_filled", _filled_order_id(visitor_keys, order_id)
    )
    return filled.filter(isnull("opening_order")).drop(SLICE, "opening_order")


def _is_login_page(site: Site) -> Column:
    return col("page_location").contains(site.login_marker)


def _with_identity(stitched: DataFrame) -> DataFrame:
    return stitched.withColumns(
        {
            "user_id": coalesce("user_id", "account"),
            "visit_login_page": when(col("signed_in"), True),
        }
    )


def _select_prepared_columns(stitched: DataFrame, *extra_columns: str) -> DataFrame:
    """Project stitched events to the stage one columns, skipping parameters that were not flattened."""
    events = _with_identity(stitched)
    return events.select(
        *[name for name in PREPARED_COLUMNS if name in events.columns], *extra_columns
    )


def _build_timelines(events: DataFrame, keys: Sequence[str]) -> SortedGroups:
    return SortedGroups(
        events.filter(has_non_null_keys(keys)), keys, timeline_sort_keys("event_seq")
    )


def _assign_slices(events: DataFrame, groups: SortedGroups) -> DataFrame:
    """Assign slice ids. An event with a null key gets its own slice, so it keeps its values and can go to any task."""
    slice_id = when(has_non_null_keys(groups.keys), col(SLICE)).otherwise(
        col("event_seq")
    )
    return groups.sliced(events).withColumn(SLICE, slice_id)


def _on_site_order_id() -> Column:
    return when(col("on_site"), col("current_order_id"))


def _filled_order_id(visitor_keys: Sequence[str], order_id: Column) -> Column:
    """Fill order ids within a session slice. A carryover row with an ``opening_order`` sorts before the events."""
    known_order_id = coalesce("opening_order", order_id)
    session_window = Window.partitionBy(*visitor_keys, SLICE, "ga_session_id").orderBy(
        isnull("opening_order"), *timeline_sort_keys("event_seq")
    )
    latest_id = last(known_order_id, ignorenulls=True).over(
        session_window.rowsBetween(*CUMULATIVE_FRAME)
    )
    first_id = first(known_order_id, ignorenulls=True).over(
        session_window.rowsBetween(*UNBOUNDED_FRAME)
    )
    return when(isnull("ga_session_id"), order_id).otherwise(
        coalesce(latest_id, first_id)
    )


def _stitch(
    flat: DataFrame, visitors: SortedGroups, site: Site, carryovers: Sequence[DataFrame]
) -> DataFrame:
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in _CARRYOVER_TYPES.items()
    }
    events = _assign_slices(flat, visitors).withColumns(
        {"is_event": lit(True), **null_columns}
    )
    # The session and visitor windows share this single shuffle.
    rows = classify_pages(
        union_by_name([events, *carryovers]).repartition(*visitors.keys, SLICE), site
    )
    slice_window = Window.partitionBy(*visitors.keys, SLICE)
    clicked = col("on_site") & is_diner_click(site)
    visitor_exprs = {
        "account": col("user_id"),
        "signed_in": _is_login_page(site) | col("ever_signed_in"),
        "clicked": clicked,
        "qualified": (clicked & isnotnull("order_id_filled")) | col("ever_qualified"),
    }
    return (
        rows.withColumn(
            "order_id_filled", _filled_order_id(visitors.keys, _on_site_order_id())
        )
        .withColumns(
            {
                name: F.max(expr).over(slice_window)
                for name, expr in visitor_exprs.items()
            }
        )
        .withColumn(
            "in_audience",
            (col("on_site") & is_diner_device(site) & _is_diner()).eqNullSafe(True),
        )
        .filter("is_event")
        .drop(SLICE, "is_event", "clicked", "qualified", *_CARRYOVER_TYPES)
    )


def _is_diner() -> Column:
    """Check whether the visitor is a diner. An account propagates to all their clicks, so with one, any click qualifies."""
    return isnotnull(VISITOR_ID_COLUMN) & (
        col("qualified") | (col("clicked") & isnotnull("account"))
    )


def _summarise_session_slices(
    sliced: DataFrame,
    visitor_keys: Sequence[str],
    order_id: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each session slice's ``opening_order``: the last order id in earlier slices, else the session's first."""
    session_keys = [*visitor_keys, "ga_session_id"]
    sort_key = when(
        isnotnull("ga_session_id") & order_id.isNotNull(),
        struct(*timeline_sort_keys("event_seq")),
    )
    order_aggs = [
        min_by(order_id, sort_key).alias("first_order"),
        max_by(order_id, sort_key).alias("last_order"),
    ]
    opening_order = coalesce(
        last("last_order", ignorenulls=True).over(
            slice_summary_window(session_keys).rowsBetween(*PRECEDING_FRAME)
        ),
        first("first_order", ignorenulls=True).over(
            slice_summary_window(session_keys).rowsBetween(*UNBOUNDED_FRAME)
        ),
    )
    return (
        sliced.groupBy(*session_keys, SLICE)
        .agg(*order_aggs, *extra_aggs)
        .withColumn("opening_order", opening_order)
        .drop("first_order", "last_order")
    )


def _build_carryover_rows(
    flat: DataFrame, visitors: SortedGroups, site: Site
) -> list[DataFrame]:
    """Build synthetic rows that carry session and visitor state between the slices of a skewed visitor."""
    clicked = col("on_site") & is_diner_click(site)
    session_slices = materialize(
        _summarise_session_slices(
            visitors.sliced(
                classify_pages(
                    flat.filter(has_non_null_keys(visitors.keys) & visitors.is_large),
                    site,
                )
            ),
            visitors.keys,
            _on_site_order_id(),
            F.max("user_id").alias("account"),
            F.max(_is_login_page(site)).alias("signed_in"),
            F.max(clicked).alias("clicked"),
            F.max(clicked & isnotnull("current_order_id")).alias("qualified"),
        )
    )
    state_columns = ("account", "signed_in", "clicked", "qualified")
    visitor_state = (
        session_slices.withColumn(
            "qualified",
            col("qualified") | (col("clicked") & isnotnull("opening_order")),
        )
        .groupBy(*visitors.keys, SLICE)
        .agg(*[F.max(name).alias(name) for name in state_columns])
        .withColumns(
            {
                name: F.max(name).over(Window.partitionBy(*visitors.keys))
                for name in state_columns
            }
        )
        .select(
            *visitors.keys,
            SLICE,
            col("account").alias("user_id"),
            col("signed_in").alias("ever_signed_in"),
            _is_diner().alias("ever_qualified"),
        )
    )
    return [
        session_slices.drop(*state_columns).filter(isnotnull("opening_order")),
        visitor_state,
    ]
