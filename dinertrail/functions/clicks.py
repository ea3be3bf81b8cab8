"""Column expressions for click CSS paths and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_substr,
    when,
)

from dinertrail.config import CLICK_EVENT, TRANSITION_MARKERS

# The tracker limits parameter length, so a selector is split into five parts, outermost element first.
SELECTOR_PART_COLUMNS = ("click_5", "click_4", "click_3", "click_2", "click_1")

# Unlabelled clicks on sign-in pages contain one-time codes, so each is normalized to the first matching keyword.
_SIGN_IN_WORDS = ("callback", "token")


def is_click() -> Column:
    """Return whether the row is one of the site's custom click events. Never null."""
    return col("event_name").eqNullSafe(CLICK_EVENT)


def build_css_path() -> Column:
    """Concatenate the CSS selector parts. For clicks, return ``page||selector``, or null if the page is unknown."""
    selector = concat_ws("", *SELECTOR_PART_COLUMNS)
    return when(is_click(), concat("uri", lit("||"), selector)).otherwise(selector)


def normalize_label(label: Column) -> Column:
    """Replace high-cardinality sign-in labels with their matching keyword."""
    return coalesce(
        *[when(label.contains(keyword), keyword) for keyword in _SIGN_IN_WORDS], label
    )


def is_transition(label: Column) -> Column:
    """Return whether the label identifies a page-transition button (case-insensitive)."""
    return label.rlike("(?iu)" + "|".join(TRANSITION_MARKERS))


def shorten_label(label: Column) -> Column:
    """Extract a chart caption from a transition button's label, starting at the first ``from`` or ``to``."""
    return regexp_substr(label, lit("(?s)(?:from|to).*"))
