"""Declared schemas of the source tables.

Times are zone-less wall-clock ``timestamp_ntz`` in the market's own time.
A table read with another column type, or missing a column, is an error.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

SOURCE_DDL: dict[str, str] = {
    # profile model (us)
    "subscriptions": (
        "id bigint, profile_id bigint, vertical_id int, subscription_type int, status int, "
        "is_active int, boxes_remaining int, billing_status int, gift_status int, created_at timestamp_ntz"
    ),
    "sub_cancellations": "cancellation_id bigint, subscription_id bigint, reason int, created_at timestamp_ntz",
    "invitations": "invitation_id bigint, email string, waitlist_id int, created_at timestamp_ntz",
    # web shop (us, es, uk)
    "shop_orders": "order_id bigint, market string, status string, created_at timestamp_ntz",
    "shop_items": (
        "item_id bigint, market string, order_id bigint, store_id int, product_type string, "
        "price decimal(12,4), sku string"
    ),
    "giftcards": "giftcard_id bigint, market string, order_id bigint",
    # subscription ledger (es, uk)
    "ledger_subs": (
        "subscription_id bigint, market string, order_id bigint, duration int, profile_id bigint, "
        "created_at timestamp_ntz"
    ),
    "ledger_boxes": (
        "detail_id bigint, market string, subscription_id bigint, box_sku string, payment_status string, "
        "shipping_status string"
    ),
    "ledger_history": "history_id bigint, market string, profile_id bigint, action string, created_at timestamp_ntz",
    # order-line shop (fr)
    "fr_lines": (
        "line_id bigint, order_id bigint, user_id bigint, order_status_id int, ordered_at timestamp_ntz, "
        "type string, quantity int, sub_active string, gift_card_id bigint"
    ),
    "fr_line_boxes": "id bigint, line_id bigint, box_id int, shipping_status_id int, payment_status_id int",
    "fr_history": "id bigint, line_id bigint, action int, created_at timestamp_ntz",
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

# Logs and settings beside the shop's own tables.
ADMIN_DDL: dict[str, str] = {
    "event_arrivals": (
        "arrival_id bigint, cancellation_id bigint, invitation_id bigint, history_id bigint, fr_history_id bigint, "
        "arrived_at timestamp_ntz"
    ),
    "refresh_runs": (
        "run_id bigint, snapshot_id bigint, market string, tier string, as_of timestamp_ntz, status string"
    ),
    "settings_log": "change_id bigint, market string, path string, value string, changed_at timestamp_ntz",
    "fr_box_stock": "lot_id bigint, box_id int, stock int, shipping_status_id int",
}

ALL_TABLES: tuple[str, ...] = SOURCE_TABLES + tuple(ADMIN_DDL)

# Tables that carry a market column, with the id numbered within each market.
MARKET_TABLE_IDS: dict[str, str] = {
    "shop_orders": "order_id",
    "shop_items": "item_id",
    "giftcards": "giftcard_id",
    "ledger_subs": "subscription_id",
    "ledger_boxes": "detail_id",
    "ledger_history": "history_id",
}

# Event time column of each timed table and the hours it is moved back before
# it is bucketed into days (the US profile model reports on a 5-hour shift).
TIME_COLUMNS: dict[str, tuple[str, int]] = {
    "subscriptions": ("created_at", 5),
    "sub_cancellations": ("created_at", 5),
    "invitations": ("created_at", 5),
    "shop_orders": ("created_at", 0),
    "ledger_subs": ("created_at", 0),
    "ledger_history": ("created_at", 0),
    "fr_lines": ("ordered_at", 0),
    "fr_history": ("created_at", 0),
}

KPI_DDL = (
    "market string, segment string, metric string, period string, measure string, value bigint, "
    "as_of timestamp_ntz"
)
KPI_KEY = ("market", "segment", "metric", "period", "measure")


_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
    "boolean": BooleanType(), "binary": BinaryType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
    "decimal(12,4)": DecimalType(12, 4),
}


def struct_of(ddl: str) -> StructType:
    """StructType of a ``name type, ...`` list using the few types the tables use."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _SIMPLE_TYPES[type_name], True))
    return StructType(fields)


def schema_of(table: str) -> StructType:
    return struct_of((SOURCE_DDL | ADMIN_DDL)[table])


def kpi_schema() -> StructType:
    return struct_of(KPI_DDL)
