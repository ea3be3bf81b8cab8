"""Configuration and event constants for an ordering site."""

from __future__ import annotations

import json
from dataclasses import dataclass

VISITOR_ID_COLUMN = "user_pseudo_id"

# Event names. A QR scan opens the site, which the tracker reports as the start of a session.
CLICK_EVENT = "Click"
SCAN_EVENT = "session_start"

# Order outcomes, as stored in the order database.
FAILED = "Failed"
SUCCESS = "Success"

# The order funnel: its steps in sequence, then the two payment outcomes.
MENU_PAGE = "menus"
PAYMENT_PAGE = "payment/approval"
FUNNEL_STEPS = (SCAN_EVENT, MENU_PAGE, "tab", PAYMENT_PAGE)
FUNNEL_OUTCOMES = ("success", "failed")

# Click labels: the horizontal scroll menu, and the substrings that identify page-transition buttons.
SCROLLING_LABEL = "diner-menu-horizontal_scroll_menus"
TRANSITION_MARKERS = ("btn_to", "btn-from", "btn_back_from")

# Maps column names to the tracker's event parameter keys.
PARAM_KEYS = {
    "page_location": "page_location",
    "page_referrer": "page_referrer",
    "ga_session_id": "ga_session_id",
    "ga_session_number": "ga_session_number",
    "engagement_time_msec": "engagement_time_msec",
    "current_order_id": "myCurrentOrderId",
    **{f"click_{part}": f"Click_{part}" for part in range(1, 6)},
}

# Maps column names to the headers in the order database extracts.
EXTRACT_HEADERS = {
    "order_id": "orderId",
    "customer_id": "customerId",
    "order_status": "Status",
    "login": "login",
    "member_type": "Diner or member",
    "store_id": "storeId",
    "session_status": "sessionStatus",
    "customer_count": "unique_customerId_count",
}


@dataclass(frozen=True)
class Site:
    """Site-specific settings for identifying pages and diners.

    Attributes:
        domain_marker: The page name is the part of the URL after the last occurrence of this substring.
        host_pattern: Regular expression that matches only the ordering site's URLs.
        page_aliases: (substring, alias) pairs. A page takes the alias of the first matching substring.
        login_marker: Substring that identifies a sign-in provider's callback URL.
        staff_page_prefix: Clicks on pages with this prefix do not qualify a visitor as a diner.
        devices: The device categories that diners order from.
        param_keys: (column, parameter key) overrides. Omitted columns keep their default key.
        extract_headers: (column, order extract header) overrides. Omitted columns keep their default header.
    """

    domain_marker: str = "example.com/"
    host_pattern: str = "sg.example|order.example"
    page_aliases: tuple[tuple[str, str], ...] = (
        ("callback", "callback_from_sns"),
        ("auth", "auth"),
        ("token", "token"),
        ("customer-receipt?resultCode=0000&status=approvement", "customer-receipt"),
        ("payments/receipt?", "payments/receipt"),
    )
    login_marker: str = "callback"
    staff_page_prefix: str = "stores"
    devices: tuple[str, ...] = ("mobile",)
    param_keys: tuple[tuple[str, str], ...] = ()
    extract_headers: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        for setting, defaults in (
            ("param_keys", PARAM_KEYS),
            ("extract_headers", EXTRACT_HEADERS),
        ):
            overrides = dict(getattr(self, setting))
            if unknown_cols := sorted(overrides.keys() - defaults.keys()):
                raise ValueError(
                    f"{setting} names the unknown column(s): {', '.join(unknown_cols)}"
                )
            object.__setattr__(self, setting, tuple((defaults | overrides).items()))

    @classmethod
    def from_json(cls, text: str) -> Site:
        """Build settings from a JSON object that overrides any of the defaults."""
        return cls(
            **{
                name: _lists_to_tuples(value)
                for name, value in json.loads(text).items()
            }
        )


def _lists_to_tuples(value):
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULT_SITE = Site()
