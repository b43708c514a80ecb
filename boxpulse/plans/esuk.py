"""ES and UK subscription ledger and web shop metrics.

Ledger tables number their ids per market, so every join and grouping here
carries ``market``.  Live subscribers come from one conditional aggregate of
each subscription's box rows (payment, shipping, cycle SKU) and the all-time
suspension balance of its recurring profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.codes import code_in, code_starts, lowered
from boxpulse.operators import count_negative, key_spine, net_balance, signed, tally
from boxpulse.rules import LedgerRules

LIVE_STATES = ("current", "next", "in_progress", "not_started")


def _markets(df: DataFrame, rules: LedgerRules) -> DataFrame:
    return df.where(F.col("market").isin(*rules.markets))


def box_flags(ledger_boxes: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Per subscription: settled rows for the current and next cycle SKU, and box counts.

    ``sent`` counts rows both paid and shipped, ``shipped_rows`` rows shipped,
    ``paid_rows`` rows paid (payment status starting with ``paid``).
    """
    sku = lowered("box_sku")
    settled = code_in("payment_status", rules.settled_payments)
    paid = code_starts("payment_status", rules.paid_prefix)
    shipped = code_in("shipping_status", rules.shipped_statuses)
    is_current = sku == F.lower(F.lit(rules.current_sku))
    is_next = sku == F.lower(F.lit(rules.next_sku))
    return (_markets(ledger_boxes, rules)
            .groupBy("market", "subscription_id")
            .agg(F.coalesce(F.max(settled & is_current), F.lit(False)).alias("settled_current"),
                 F.coalesce(F.max(settled & is_next), F.lit(False)).alias("settled_next"),
                 F.coalesce(F.max(is_current), F.lit(False)).alias("has_current"),
                 F.coalesce(F.max(is_next), F.lit(False)).alias("has_next"),
                 F.count_if(paid & shipped).alias("sent"),
                 F.count_if(shipped).alias("shipped_rows"),
                 F.count_if(paid).alias("paid_rows")))


def signed_history(ledger_history: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Suspension (-1) and reactivation (+1) rows, each exact repeated row once."""
    rows = _markets(ledger_history, rules).withColumn("sign", signed("action", rules.action_signs))
    return rows.where(F.col("sign").isNotNull()).dropDuplicates(
        ["history_id", "market", "profile_id", "action", "created_at"])


def profile_balance(ledger_history: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """All-time suspensions, reactivations and balance per (market, profile_id); NULL profiles dropped.

    Repeated rows are removed on the full row first (a shuffle on every
    column, which spreads a hot profile by history id), then each profile is
    summed with map-side partial aggregation.
    """
    rows = signed_history(ledger_history, rules).where(F.col("profile_id").isNotNull())
    return (rows.groupBy("market", "profile_id")
            .agg(F.count_if(F.col("sign") < 0).alias("suspends"),
                 F.count_if(F.col("sign") > 0).alias("reactivations"),
                 F.sum("sign").cast("bigint").alias("balance")))


def profile_suspension_balance(ledger_history: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    bal = profile_balance(ledger_history, rules)
    return bal.select("market", "profile_id", "suspends", "reactivations", "balance",
                      (F.col("balance") < 0).alias("suspended"))


def subscription_states(ledger_subs: DataFrame, ledger_boxes: DataFrame, ledger_history: DataFrame,
                        rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Every subscription with box rows, with its live state (NULL when not live).

    States: ``current`` (recurring, balance not negative, settled for the
    current SKU), ``next`` (same for the next SKU, none settled for the
    current), ``in_progress`` (fixed term, 0 < paid and shipped rows < term),
    ``not_started`` (fixed term, nothing shipped, 0 < paid rows < term).
    One pass over the box rows replaces a union of per-state queries.

    Only recurring subscriptions with a profile are joined to the balances:
    fixed terms have no profile, and sending their NULL keys through the join
    would pile them into one task.
    """
    subs = _markets(ledger_subs, rules).select("market", "subscription_id", "duration", "profile_id")
    flagged = subs.join(box_flags(ledger_boxes, rules), ["market", "subscription_id"])
    balance = profile_balance(ledger_history, rules).select("market", "profile_id", "balance")
    recurring = flagged.where(F.col("duration") < 0)
    with_balance = (recurring.where(F.col("profile_id").isNotNull())
                    .join(balance, ["market", "profile_id"], "left")
                    .unionByName(recurring.where(F.col("profile_id").isNull())
                                 .withColumn("balance", F.lit(None).cast("bigint")))
                    .unionByName(flagged.where(F.col("duration") > 0)
                                 .withColumn("balance", F.lit(None).cast("bigint"))))
    d = F.col("duration")
    balance_ok = F.col("balance").isNull() | (F.col("balance") >= 0)
    state = (F.when((d < 0) & balance_ok & F.col("settled_current"), F.lit("current"))
             .when((d < 0) & balance_ok & F.col("settled_next") & ~F.col("settled_current"), F.lit("next"))
             .when((d > 0) & (F.col("sent") > 0) & (F.col("sent") < d), F.lit("in_progress"))
             .when((d > 0) & (F.col("shipped_rows") == 0) & (F.col("paid_rows") > 0) & (F.col("paid_rows") < d),
                   F.lit("not_started")))
    boxes = (F.when(state == "in_progress", F.col("sent"))
             .when(state == "not_started", F.col("paid_rows")).otherwise(F.lit(0)))
    return with_balance.select("market", "subscription_id", "duration", state.alias("state"),
                               boxes.cast("bigint").alias("boxes"))


def live_cohort(ledger_subs: DataFrame, ledger_boxes: DataFrame, ledger_history: DataFrame,
                rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Live subscriptions with the state that makes each live."""
    return subscription_states(ledger_subs, ledger_boxes, ledger_history, rules).where(F.col("state").isNotNull())


def live_subs_ledger(ledger_subs: DataFrame, ledger_boxes: DataFrame, ledger_history: DataFrame,
                     rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Live subscriptions per market and state, zero-filled."""
    cohort = live_cohort(ledger_subs, ledger_boxes, ledger_history, rules)
    spine = key_spine(cohort.sparkSession, {"market": rules.markets, "state": LIVE_STATES})
    return tally(cohort, ["market", "state"], spine)


def never_shipped(ledger_subs: DataFrame, ledger_boxes: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Fixed terms with a paid box row and no shipped one."""
    subs = _markets(ledger_subs, rules).where(F.col("duration") > 0).select("market", "subscription_id", "duration")
    flags = box_flags(ledger_boxes, rules).where((F.col("paid_rows") > 0) & (F.col("shipped_rows") == 0))
    return subs.join(flags, ["market", "subscription_id"]).select(
        "market", "subscription_id", "duration", F.col("paid_rows").cast("bigint").alias("paid_boxes"))


def boxes_remaining(ledger_subs: DataFrame, ledger_boxes: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Fixed terms with boxes sent (paid and shipped) and boxes still to send."""
    subs = _markets(ledger_subs, rules).where(F.col("duration") > 0).select("market", "subscription_id", "duration")
    flags = box_flags(ledger_boxes, rules).where(F.col("sent") > 0)
    left = (F.col("duration") - F.col("sent")).cast("bigint")
    return (subs.join(flags, ["market", "subscription_id"]).where(left > 0)
            .select("market", "subscription_id", "duration", F.col("sent").cast("bigint").alias("sent"),
                    left.alias("remaining")))


def cards_per_order(giftcards: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Distinct gift cards bought by each (market, order_id); repeated card rows once."""
    return (_markets(giftcards, rules).where(F.col("order_id").isNotNull())
            .groupBy("market", "order_id").agg(F.count_distinct("giftcard_id").alias("cards")))


def new_subs_by_giftcard(ledger_subs: DataFrame, giftcards: DataFrame, buckets,
                         rules: LedgerRules = LedgerRules(), dedupe: bool = False) -> DataFrame:
    """New subscriptions per bucket, gift when the selling order bought a gift card.

    Cards are counted per order before the join, so an order with many cards
    joins one row.  By default a gift subscription counts once per card, as
    the dashboard has always counted it; ``dedupe`` counts it once.
    """
    subs = (_markets(ledger_subs, rules).where(buckets.within("created_at"))
            .select("market", "order_id", "created_at"))
    joined = subs.join(cards_per_order(giftcards, rules), ["market", "order_id"], "left")
    gift_weight: Column = F.lit(1) if dedupe else F.col("cards")
    rows = buckets.tag(joined, "created_at").select(
        buckets.column, "market",
        F.when(F.col("cards").isNotNull(), F.lit("gift")).otherwise(F.lit("self")).alias("measure"),
        F.when(F.col("cards").isNotNull(), gift_weight).otherwise(F.lit(1)).alias("n"))
    spine = key_spine(rows.sparkSession, {"market": rules.markets, "measure": ("self", "gift")}, buckets)
    return tally(rows, [buckets.column, "market", "measure"], spine, weight="n")


def giftcard_fanout_audit(ledger_subs: DataFrame, giftcards: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Orders with several gift cards and a subscription: how much the per-card count overstates."""
    cards = cards_per_order(giftcards, rules).where(F.col("cards") >= 2)
    subs = (_markets(ledger_subs, rules).where(F.col("order_id").isNotNull())
            .groupBy("market", "order_id").agg(F.count(F.lit(1)).alias("subscriptions")))
    return cards.join(subs, ["market", "order_id"]).select(
        "market", "order_id", F.col("cards").cast("bigint"), F.col("subscriptions").cast("bigint"),
        (F.col("subscriptions") * (F.col("cards") - 1)).cast("bigint").alias("extra"))


def order_head(rules: LedgerRules) -> Column:
    """An ES or UK order with a status that counts."""
    return F.col("market").isin(*rules.markets) & code_in("status", rules.order_statuses)


def product_item(rules: LedgerRules) -> Column:
    """An ES or UK order line that is neither the market's own subscription box nor a gift card."""
    own_box = F.concat(F.col("market"), F.lit(rules.box_sku_suffix))
    return (F.col("market").isin(*rules.markets) & F.col("sku").isNotNull() & ~code_starts("sku", own_box)
            & ~code_starts("sku", rules.giftcard_prefix))


def orders_excluding_skus(shop_orders: DataFrame, shop_items: DataFrame, buckets,
                          rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Orders per bucket holding an item that is neither the market's own box nor a gift card.

    The market's own box prefix is built from the item's market column, so
    the item filter runs before the join and only qualifying (market,
    order_id) keys are shuffled into a semi join.
    """
    orders = (shop_orders.where(order_head(rules) & buckets.within("created_at"))
              .select("market", "order_id", "created_at"))
    items = shop_items.where(product_item(rules)).select("market", "order_id")
    per_order = (orders.join(items, ["market", "order_id"], "left_semi")
                 .groupBy("market", "order_id").agg(F.max("created_at").alias("created_at")))
    rows = buckets.tag(per_order, "created_at")
    spine = key_spine(rows.sparkSession, {"market": rules.markets}, buckets)
    return tally(rows, [buckets.column, "market"], spine)


def ledger_net_balance(ledger_history: DataFrame, buckets, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Net of suspension signs per bucket, market and profile (NULL profiles form one entity)."""
    rows = signed_history(ledger_history.where(buckets.within("created_at")), rules)
    rows = buckets.tag(rows, "created_at")
    return net_balance(rows, [buckets.column, "market"], "profile_id", "sign").withColumnRenamed(
        "profile_id", "entity_id")


def net_suspensions(ledger_history: DataFrame, buckets, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Profiles per bucket and market whose suspensions outnumber reactivations within the bucket."""
    per = ledger_net_balance(ledger_history, buckets, rules)
    spine = key_spine(per.sparkSession, {"market": rules.markets}, buckets)
    return count_negative(per, [buckets.column, "market"], spine)


def current_cycle_boxes(ledger_boxes: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Per market and cycle: subscriptions with a row for the cycle's box, and those settled for it."""
    flags = box_flags(ledger_boxes, rules)
    rows = flags.select("market", F.inline(F.array(
        F.struct(F.lit("current").alias("cycle"), F.lit(rules.current_sku).alias("box"),
                 F.col("has_current").alias("has"), F.col("settled_current").alias("settled")),
        F.struct(F.lit("next").alias("cycle"), F.lit(rules.next_sku).alias("box"),
                 F.col("has_next").alias("has"), F.col("settled_next").alias("settled")))))
    spine = key_spine(flags.sparkSession, combos=[
        {"market": m, "cycle": c, "box": b} for m in rules.markets
        for c, b in (("current", rules.current_sku), ("next", rules.next_sku))])
    filler = spine.select("market", "cycle", "box", F.lit(False).alias("has"), F.lit(False).alias("settled"))
    return (rows.unionByName(filler).groupBy("market", "cycle", "box")
            .agg(F.count_if("has").cast("bigint").alias("subscriptions"),
                 F.count_if("settled").cast("bigint").alias("settled")))
