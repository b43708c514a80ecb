"""Business codes of each shop model, as frozen parameters.

Values are the ones the dashboards use; every metric takes its rules object
so a market with other codes needs no code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Segment labels of the dashboards.
WOMEN, MEN, MIXED = "women", "men", "mixed"


@dataclass(frozen=True)
class ProfileRules:
    """US profile model and US web shop."""

    offset_hours: int = 5  # US reporting day starts 5 hours after midnight of the stored clock
    verticals: dict = field(default_factory=lambda: {1: WOMEN, 2: MEN})
    # subscription types and their ranking priority within a profile (lower wins)
    recurring_type: int = 3
    gift_type: int = 4
    other_type: int = 1
    priorities: dict = field(default_factory=lambda: {3: 1, 4: 2, 1: 3})
    billing_live: tuple = (1,)  # rebilling subtype status meaning "billing"
    gift_live: tuple = (2, 5)  # gift subtype statuses meaning live
    dead_status: int = 0
    live_status: int = 1
    # web shop orders counted for the store-mix tiles
    order_statuses: tuple = ("complete", "processing")
    product_types: tuple = ("simple", "configurable")
    stores: dict = field(default_factory=lambda: {"1": WOMEN, "4": MEN, "1,4": MIXED})
    women_store: int = 1
    men_store: int = 4
    market: str = "us"
    not_cancelled_reason: int = 209  # reason code that is not a real cancellation
    waitlists: dict = field(default_factory=lambda: {11: WOMEN, 16: MEN})


@dataclass(frozen=True)
class LedgerRules:
    """ES and UK subscription ledger and web shop."""

    markets: tuple = ("es", "uk")
    current_sku: str | None = "BOX-2701"  # None matches no box
    next_sku: str | None = "BOX-2702"
    settled_payments: tuple = ("paid_at", "paid_at_time_of_order")
    paid_prefix: str = "paid"
    shipped_statuses: tuple = ("shipping", "shipped")
    order_statuses: tuple = ("processing", "pending", "complete", "closed")
    box_sku_suffix: str = "-JBX"  # a market's box SKUs start with '<MARKET>-JBX'
    giftcard_prefix: str = "GIFTCARD"
    action_signs: dict = field(default_factory=lambda: {"SUSPEND": -1, "reactivate": 1})
    segment: str = WOMEN

    @classmethod
    def for_cycle(cls, as_of: dt.datetime | dt.date, **overrides) -> LedgerRules:
        """Rules whose current and next box SKUs are the cycles of ``as_of``'s month and the next."""
        day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
        nxt = dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
        return cls(current_sku=f"BOX-{day:%y%m}", next_sku=f"BOX-{nxt:%y%m}", **overrides)


@dataclass(frozen=True)
class LineRules:
    """FR order-line shop."""

    market: str = "fr"
    valid_statuses: tuple = (1, 3)
    current_box: int | None = 25  # monthly cycle number: 1 = January 2025; None matches no box
    failed_payment: int = 7
    shipped_statuses: tuple = (4, 5)
    unsent_statuses: tuple = (1, 2)
    test_user: int = 1
    subscription_type: str = "SUB"
    product_type: str = "PROD"
    active_flag: str = "YES"
    gift_terms: tuple = (1, 3, 6, 12)
    self_terms: tuple = (1, 3, 6, 12, -1, -12)
    segment: str = WOMEN

    @classmethod
    def for_cycle(cls, as_of: dt.datetime | dt.date, **overrides) -> LineRules:
        """Rules whose current box is the cycle of ``as_of``'s month (1 = January 2025)."""
        day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
        return cls(current_box=(day.year - 2025) * 12 + day.month, **overrides)
