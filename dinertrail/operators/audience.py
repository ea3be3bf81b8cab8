"""Stage two of the load: filter to events from real diners on the devices that diners use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.clicks import is_click
from dinertrail.operators.skew import filter_groups_by_condition


def is_diner_click(site: Site) -> Column:
    """Return whether the row is a click outside the restaurant staff pages."""
    return is_click() & ~coalesce(
        col("uri").startswith(site.staff_page_prefix), lit(False)
    )


def is_diner_device(site: Site) -> Column:
    """Return whether the event's device category is one that diners order from."""
    return col("device_category").isin(*site.devices)


def select_audience(
    events: DataFrame, site: Site = DEFAULT_SITE, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the mobile events of visitors who, on any device, clicked while they had an order or an account.

    Args:
        events: The output of ``prepare_events``.
        scope: Additional grouping columns, such as ``source_file``. Each group is evaluated independently.
    """
    qualifies = is_diner_click(site) & (
        isnotnull("order_id_filled") | isnotnull("user_id")
    )
    return filter_groups_by_condition(
        events, [*scope, VISITOR_ID_COLUMN], qualifies, ["event_seq"]
    ).filter(is_diner_device(site))
