"""Column expressions that map URLs to page names and page names to funnel steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    substring_index,
    when,
    zeroifnull,
)

from dinertrail.config import PAYMENT_PAGE, SCAN_EVENT, Site


def is_on_site(url: Column, site: Site) -> Column:
    """Return whether the URL belongs to the ordering site. A null URL returns false."""
    return coalesce(url.rlike(site.host_pattern), lit(False))


def strip_domain(url: Column, site: Site) -> Column:
    """Return everything after the domain, including the query string, or the full URL if the domain is absent."""
    return substring_index(url, site.domain_marker, -1)


def resolve_page_name(path: Column, site: Site) -> Column:
    """Map a path from ``strip_domain`` to the first matching page alias, falling back to the path itself."""
    return coalesce(
        *[
            when(path.contains(substring), alias)
            for substring, alias in site.page_aliases
        ],
        path,
    )


def normalize_funnel_page(uri: Column) -> Column:
    """Map all payment pages to one name. The payment provider redirects to the root page with only a query string."""
    return when(
        uri.startswith("?") | uri.startswith("payment"), PAYMENT_PAGE
    ).otherwise(uri)


def is_scan() -> Column:
    """Return whether the row is a QR scan event. Never null."""
    return col("event_name").eqNullSafe(SCAN_EVENT)


def funnel_step() -> Column:
    """Return the row's funnel step: the scan event for QR scans, otherwise the normalized page name."""
    return when(is_scan(), SCAN_EVENT).otherwise(normalize_funnel_page(col("uri")))


def step_number(step_names: Sequence[str]) -> Column:
    """Return the 1-based position of the row's funnel step in ``step_names``, or 0 if it is not listed."""
    return zeroifnull(array_position(lit(list(step_names)), funnel_step())).cast("int")
