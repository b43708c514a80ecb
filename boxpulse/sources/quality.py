"""Data quality of the source tables: row counts, validation with a quarantine, de-duplication.

Rules on a row's own columns are predicates (true for a row that fails), all
evaluated on one read of the table.  Key and reference rules count the keys
alone and then look up the rows of those that fail, so sound rows stay where
they are read and no rule gathers a whole table or group in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.schemas import SOURCE_TABLES, TIME_COLUMNS
from boxpulse.sources.files import CheckedFiles
from boxpulse.sources.tables import SourceSet

# Tables that may hold exact repeated rows, with the key that names a row.
DUPLICATE_PRONE = {
    "invitations": ["invitation_id"],
    "shop_orders": ["market", "order_id"],
    "giftcards": ["market", "giftcard_id"],
    "ledger_history": ["history_id"],
}

# Key columns that must be filled, and whether the key is unique per row.
KEYS = {
    "subscriptions": (["id"], True), "sub_cancellations": (["cancellation_id"], True),
    "invitations": (["invitation_id"], False), "shop_orders": (["market", "order_id"], False),
    "shop_items": (["market", "item_id"], True), "giftcards": (["market", "giftcard_id"], False),
    "ledger_subs": (["market", "subscription_id"], True), "ledger_boxes": (["detail_id"], True),
    "ledger_history": (["history_id"], False), "fr_lines": (["line_id"], True),
    "fr_line_boxes": (["id"], True), "fr_history": (["id"], True),
}

# References: (table, its columns) -> (referenced table, its key columns).
REFERENCES = [
    ("sub_cancellations", ["subscription_id"], "subscriptions", ["id"]),
    ("shop_items", ["market", "order_id"], "shop_orders", ["market", "order_id"]),
    ("giftcards", ["market", "order_id"], "shop_orders", ["market", "order_id"]),
    ("ledger_boxes", ["market", "subscription_id"], "ledger_subs", ["market", "subscription_id"]),
    ("fr_line_boxes", ["line_id"], "fr_lines", ["line_id"]),
    ("fr_history", ["line_id"], "fr_lines", ["line_id"]),
]

# A set of keys is looked up by marks at their hashes: 64 in each of 2 ** MARK_BITS rows at most, which fit in every task.
MARK_BITS = 18


def _lower_in(col: str, values) -> Column:
    return F.lower(F.col(col)).isin(*values)


def code_rules() -> dict[str, list[tuple[str, Column]]]:
    """Per table, (rule name, predicate of a failing row) for codes outside their known domain."""
    return {
        "subscriptions": [
            ("unknown_subscription_type", F.col("subscription_type").isNull() | ~F.col("subscription_type").isin(1, 3, 4)),
            ("unknown_status", F.col("status").isNull() | ~F.col("status").isin(0, 1, 2)),
            ("unknown_vertical", F.col("vertical_id").isNull() | ~F.col("vertical_id").isin(1, 2)),
            ("missing_profile", F.col("profile_id").isNull()),
        ],
        "sub_cancellations": [("missing_reason", F.col("reason").isNull()),
                              ("reason_out_of_range", ~F.col("reason").between(201, 215))],
        "invitations": [("missing_email", F.col("email").isNull()),
                        ("email_not_normalised", F.col("email") != F.lower(F.trim(F.col("email")))),
                        ("unknown_waitlist", F.col("waitlist_id").isNull() | ~F.col("waitlist_id").isin(3, 7, 11, 16, 20))],
        "shop_orders": [("unknown_status", F.col("status").isNull() | ~_lower_in(
            "status", ["complete", "processing", "pending", "closed", "canceled", "holded", "payment_review"]))],
        "shop_items": [("missing_store", F.col("store_id").isNull()),
                       ("unknown_product_type", F.col("product_type").isNull()
                        | ~_lower_in("product_type", ["simple", "configurable", "virtual", "bundle"])),
                       ("missing_price", F.col("price").isNull()), ("missing_sku", F.col("sku").isNull()),
                       ("foreign_box_sku", F.upper(F.col("sku")).rlike("^(ES|UK)-JBX-")
                        & ~F.upper(F.col("sku")).startswith(F.concat(F.upper(F.col("market")), F.lit("-JBX-"))))],
        "giftcards": [("missing_order", F.col("order_id").isNull())],
        "ledger_subs": [("missing_order", F.col("order_id").isNull()),
                        ("no_term", F.col("duration").isNull() | (F.col("duration") == 0))],
        "ledger_boxes": [("missing_sku", F.col("box_sku").isNull()),
                         ("unknown_payment", F.col("payment_status").isNull() | ~_lower_in(
                             "payment_status", ["paid_at", "paid_at_time_of_order", "paid_late", "pending",
                                                "unpaid", "refunded"])),
                         ("unknown_shipping", F.col("shipping_status").isNull() | ~_lower_in(
                             "shipping_status", ["shipping", "shipped", "pending", "processing", "returned"]))],
        "ledger_history": [("missing_profile", F.col("profile_id").isNull()),
                           ("missing_action", F.col("action").isNull())],
        "fr_lines": [("missing_header", F.col("user_id").isNull() | F.col("order_status_id").isNull()
                      | F.col("ordered_at").isNull()),
                     ("unknown_type", F.col("type").isNull() | ~_lower_in("type", ["sub", "prod", "ship", "gift"])),
                     ("no_quantity", F.col("quantity").isNull() | (F.col("quantity") == 0)),
                     ("unknown_active_flag", F.col("sub_active").isNull() | ~_lower_in("sub_active", ["yes", "no"]))],
        "fr_line_boxes": [("missing_status", F.col("shipping_status_id").isNull()
                           | F.col("payment_status_id").isNull())],
        "fr_history": [("missing_line", F.col("line_id").isNull()),
                       ("unknown_action", F.col("action").isNull() | ~F.col("action").isin(-1, 0, 1))],
    }


@dataclass(frozen=True)
class Validation:
    quarantine: DataFrame           # table, rule, row (JSON of the failing row)
    rules: list[tuple[str, str]]    # every (table, rule) checked

    def summary(self, quarantine: DataFrame | None = None) -> DataFrame:
        """``table, rule, failed`` with 0 for rules nobody broke, from the quarantine or a stored copy of it."""
        failing = self.quarantine if quarantine is None else quarantine
        spine = failing.sparkSession.range(1).select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table"), F.lit(r).alias("rule")) for t, r in self.rules])), F.lit(0).alias("n"))
        return (failing.select("table", "rule", F.lit(1).alias("n")).unionByName(spine)
                .groupBy("table", "rule").agg(F.sum("n").alias("failed")))


def _failures(table: str, rows: DataFrame, columns: list[str], rule: Column) -> DataFrame:
    return rows.select(F.lit(table).alias("table"), rule.alias("rule"), F.to_json(F.struct(*columns)).alias("row"))


def _times_stored(src: SourceSet, table: str, tables) -> DataFrame:
    """How often ``table`` stores each key found in it or in the rows of ``tables`` that refer to it: 0 if it lacks it."""
    keys, _ = KEYS[table]
    found = [src.table(table).select(*keys, F.lit(1).alias("_stored"))]
    found += [src.table(user).select(*[F.col(c).alias(k) for c, k in zip(columns, other_keys)], F.lit(0).alias("_stored"))
              for user, columns, other, other_keys in REFERENCES if other == table and user in tables]
    return (reduce(DataFrame.unionByName, found).where(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]))
            .groupBy(*keys).agg(F.sum("_stored").alias("_stored")))


def _rows_with(rows: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``columns`` hold one of ``keys``, which are distinct and have the same names and types.

    Each key sets a mark at its hash.  Rows without a mark at theirs are dropped where they are read, so the join
    shuffles little more than the rows it returns.  Many millions of keys fill the marks; then it shuffles more rows.
    """
    def hashed(df: DataFrame) -> DataFrame:
        code = F.xxhash64(*columns)
        return df.withColumns({"_at": F.shiftright(code, 64 - MARK_BITS), "_mark": F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), code.bitwiseAND(F.lit(63)).cast("int"))})
    marks = hashed(keys).groupBy("_at").agg(F.bit_or("_mark").alias("_marks"))
    marked = hashed(rows).join(F.broadcast(marks), "_at").where(F.col("_marks").bitwiseAND(F.col("_mark")) != 0)
    # an inner join: Spark would move a semi join below the one with the marks
    return marked.join(keys, columns).select(*rows.columns)


def validate(src: SourceSet, as_of: dt.datetime, tables=SOURCE_TABLES, future_grace_days: int = 1) -> Validation:
    """Check every row against key, code, time and reference rules.

    A row stands in the quarantine once for each rule that it breaks.  Rows that share a unique key are all set aside, as
    none is known to be right; of exact copies, all but one are.
    """
    limit = as_of + dt.timedelta(days=future_grace_days)
    references = {table: reference for table, *reference in REFERENCES}
    referred = {references[table][1] for table in tables if table in references}
    stored = {table: _times_stored(src, table, tables) for table, (_, unique) in KEYS.items()
              if table in referred or unique and table in tables}
    parts, seen = [], []
    for table in tables:
        df = src.table(table)
        keys, unique = KEYS[table]
        checks = [("missing_key", reduce(Column.__or__, [F.col(k).isNull() for k in keys])), *code_rules().get(table, [])]
        if table in TIME_COLUMNS:
            time = F.col(TIME_COLUMNS[table][0])
            checks += [("missing_time", time.isNull()), ("future_time", time > F.lit(limit))]
        broken = F.array_compact(F.array(*[F.when(failing, F.lit(rule)) for rule, failing in checks]))
        parts.append(_failures(table, df, df.columns, F.explode(broken)))
        seen += [(table, rule) for rule, _ in checks]
        if unique:
            repeated = stored[table].where("_stored > 1").select(*keys)
            parts.append(_failures(table, _rows_with(df, keys, repeated), df.columns, F.lit("repeated_key")))
            seen.append((table, "repeated_key"))
        else:
            copies = df.groupBy(*df.columns).agg(F.count("*").alias("_copies")).where("_copies > 1")
            parts.append(_failures(table, copies.withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies")))),
                                   df.columns, F.lit("repeated_row")))
            seen.append((table, "repeated_row"))
        if table in references:
            columns, other, other_keys = references[table]
            unknown = stored[other].where("_stored = 0").select(*[F.col(k).alias(c) for k, c in zip(other_keys, columns)])
            parts.append(_failures(table, _rows_with(df, columns, unknown), df.columns, F.lit(f"unknown_{other}")))
            seen.append((table, f"unknown_{other}"))
    return Validation(reduce(DataFrame.unionByName, parts), seen)


def source_scan(src: SourceSet, checked: CheckedFiles, tables=SOURCE_TABLES) -> DataFrame:
    """One row per table: rows stored (repeated rows included).

    Fails if any file lacks a declared column or stores one with another type, so jobs can build on the tables after it.
    Files that an earlier scan has ``checked`` are neither opened nor counted again.
    """
    def rows(table: str) -> DataFrame:
        if table in src.locations:
            return checked.check(table, src.locations[table]).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
        return src.table(table).agg(F.count("*").alias("rows"))
    return reduce(DataFrame.unionByName, [rows(t).select(F.lit(t).alias("table"), "rows") for t in tables])


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one of each set of exact repeated rows (all columns equal, NULLs equal to NULLs)."""
    return df.dropDuplicates()
