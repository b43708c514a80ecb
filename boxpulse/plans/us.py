"""US profile model and US web shop metrics.

Live subscribers (ranked per profile), new recurring and gift subscriptions,
orders by the mix of stores bought from, cancellations and waitlist joins.
Period metrics take a bucketing (``Periods`` or ``Grain``) and return one row
per bucket and key, zero-filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.codes import code_in, label
from boxpulse.operators import first_per_group, key_spine, rank_key, set_signature, tally
from boxpulse.rules import MEN, MIXED, WOMEN, ProfileRules

MEASURES = ("self", "gift")


def _segments(rules: ProfileRules) -> list[str]:
    return list(dict.fromkeys(rules.verticals.values()))


def _priority(rules: ProfileRules) -> Column:
    return label("subscription_type", rules.priorities)


def _status_not_dead(rules: ProfileRules) -> Column:
    """Status other than dead; an unknown (NULL) status passes."""
    return F.coalesce(F.col("status") != F.lit(rules.dead_status), F.lit(True))


def _ranking(rules: ProfileRules, carry: list[str]) -> Column:
    """Priority, then fewest boxes left (unknown first), then lowest id."""
    return rank_key((_priority(rules), "asc_nulls_first"), ("boxes_remaining", "asc_nulls_first"),
                    ("id", "asc_nulls_first"), carry=carry)


def _measure(type_col: Column, gift_type: int) -> Column:
    return F.when(type_col == F.lit(gift_type), F.lit("gift")).otherwise(F.lit("self"))


def _leaders(subscriptions: DataFrame, rules: ProfileRules, carry: list[str]) -> DataFrame:
    """``profile_id, r, g, a``: who leads a profile's billing recurring subscriptions, its live gifts, and all candidates."""
    key = _ranking(rules, carry)
    t = F.col("subscription_type")
    cand = subscriptions.where(F.col("profile_id").isNotNull() & F.col("vertical_id").isNotNull()
                               & _priority(rules).isNotNull())
    recurring_pool = (t == rules.recurring_type) & F.col("billing_status").isin(*rules.billing_live)
    gift_pool = (t == rules.gift_type) & F.col("gift_status").isin(*rules.gift_live)
    return cand.groupBy("profile_id").agg(
        F.min(F.when(recurring_pool, key)).alias("r"),
        F.min(F.when(gift_pool, key)).alias("g"),
        F.min(key).alias("a"),
    )


def leading_subscriptions(subscriptions: DataFrame, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """The subscriptions that lead a ranking of their profile, three at most; ``live_subs_ranked`` depends on no others.

    The leaders of several tables together are the leaders of their leaders.
    """
    columns = subscriptions.columns
    found = _leaders(subscriptions, rules, columns)
    leaders = F.array(*[F.when(F.col(name).isNotNull(), F.struct(*[F.col(f"{name}.{c}").alias(c) for c in columns]))
                        for name in ("r", "g", "a")])
    return found.select(F.inline(F.array_distinct(F.array_compact(leaders))))


def live_subs_ranked(subscriptions: DataFrame, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """Live subscriptions counted the way the ranked profile query counts them.

    Within each profile three rankings run side by side: billing recurring
    subscriptions, live gifts, and all candidates.  A recurring or gift
    subscription counts when it tops its own ranking and is not dead; an other
    subscription counts when it tops the ranking of all candidates and is live.
    So a profile can count up to three subscriptions.  All three rankings are
    conditional ``min`` aggregates in one grouping by profile.

    Returns ``segment, measure, value`` (measure gift for gift subscriptions).
    """
    return _by_segment_measure(live_leaders(subscriptions, rules), rules)


def live_leaders(subscriptions: DataFrame, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """``profile_id, vertical_id, subscription_type`` of the subscriptions that ``live_subs_ranked`` counts."""
    per_profile = _leaders(subscriptions, rules, ["id", "subscription_type", "status", "vertical_id"])

    def pick(name: str, counts: Column) -> Column:
        return F.struct(F.col(f"{name}.vertical_id").alias("vertical_id"),
                        F.col(f"{name}.subscription_type").alias("subscription_type"),
                        F.coalesce(counts, F.lit(False)).alias("counts"))

    def not_dead(name: str) -> Column:
        return F.col(name).isNotNull() & F.coalesce(F.col(f"{name}.status") != F.lit(rules.dead_status),
                                                    F.lit(True))

    other_live = ((F.col("a.subscription_type") == F.lit(rules.other_type))
                  & (F.col("a.status") == F.lit(rules.live_status)))
    return (per_profile
            .select("profile_id", F.inline(F.array(pick("r", not_dead("r")), pick("g", not_dead("g")), pick("a", other_live))))
            .where("counts").drop("counts"))


def _by_segment_measure(rows: DataFrame, rules: ProfileRules) -> DataFrame:
    return sum_by_segment_measure(segment_and_measure(rows, rules), rules)


def segment_and_measure(rows: DataFrame, rules: ProfileRules, *columns: Column) -> DataFrame:
    """``segment, measure`` of subscriptions, and further ``columns``, without those that no segment counts."""
    return rows.select(*columns, label("vertical_id", rules.verticals).alias("segment"), _measure(
        F.col("subscription_type"), rules.gift_type).alias("measure")).where(F.col("segment").isNotNull())


def sum_by_segment_measure(rows: DataFrame, rules: ProfileRules, weight: str | None = None) -> DataFrame:
    """``segment, measure, value``: rows, or the sum of ``weight``, for every segment and measure."""
    spine = key_spine(rows.sparkSession, {"segment": _segments(rules), "measure": MEASURES})
    return tally(rows, ["segment", "measure"], spine, weight=weight)


def live_condition(rules: ProfileRules = ProfileRules()) -> Column:
    """A subscription live on its own fields: billing recurring or live gift not dead, or live other."""
    t = F.col("subscription_type")
    return (((t == rules.recurring_type) & _status_not_dead(rules)
             & F.col("billing_status").isin(*rules.billing_live))
            | ((t == rules.gift_type) & _status_not_dead(rules) & F.col("gift_status").isin(*rules.gift_live))
            | ((t == rules.other_type) & (F.col("status") == F.lit(rules.live_status))))


def live_subs_one_per_profile(subscriptions: DataFrame, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """At most one live subscription per profile: test each row, then keep the profile's best."""
    cand = subscriptions.where(F.col("profile_id").isNotNull() & F.col("vertical_id").isNotNull()
                               & _priority(rules).isNotNull())
    order = [(_priority(rules), "asc_nulls_first"), ("boxes_remaining", "asc_nulls_first"), ("id", "asc_nulls_first")]
    best = first_per_group(cand, ["profile_id"], order, carry=["subscription_type", "vertical_id"],
                           where=live_condition(rules))
    return _by_segment_measure(best, rules)


def top_subscription_per_profile(subscriptions: DataFrame, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """Each profile's best-ranked subscription and its number of candidates (no liveness test)."""
    cand = subscriptions.where(F.col("profile_id").isNotNull() & _priority(rules).isNotNull())
    key = _ranking(rules, ["id", "subscription_type"])
    per = cand.groupBy("profile_id").agg(F.min(key).alias("best"), F.count(F.lit(1)).alias("candidates"))
    return per.select("profile_id", F.col("best.id").alias("subscription_id"),
                      F.col("best.subscription_type").alias("subscription_type"),
                      F.col("candidates").cast("bigint"))


def new_subs_by_type(subscriptions: DataFrame, buckets, rules: ProfileRules = ProfileRules(),
                     gift_type: int | None = None) -> DataFrame:
    """Recurring and gift subscriptions created per bucket that are still active.

    The active flag is current state, so past buckets shrink as people leave.
    ``gift_type`` picks which type is reported as gift (default the gift type).
    """
    gift_type = rules.gift_type if gift_type is None else gift_type
    rows = subscriptions.where(F.col("subscription_type").isin(rules.recurring_type, rules.gift_type)
                               & (F.col("is_active") == 1))
    rows = buckets.tag(rows.select("subscription_type", "vertical_id", "created_at"), "created_at",
                       rules.offset_hours)
    rows = rows.select(buckets.column, label("vertical_id", rules.verticals).alias("segment"),
                       _measure(F.col("subscription_type"), gift_type).alias("measure"))
    keys = [buckets.column, "segment", "measure"]
    spine = key_spine(rows.sparkSession, {"segment": _segments(rules), "measure": MEASURES}, buckets)
    return tally(rows.where(F.col("segment").isNotNull()), keys, spine)


def us_order_head(rules: ProfileRules) -> Column:
    """A US order with a status that counts."""
    return (F.col("market") == rules.market) & code_in("status", rules.order_statuses)


def _us_orders(shop_orders: DataFrame, rules: ProfileRules) -> DataFrame:
    return shop_orders.where(us_order_head(rules)).select("market", "order_id", "created_at")


def us_item(rules: ProfileRules) -> Column:
    """A US order line that counts for the store mix: a paid simple or configurable product with a store."""
    return ((F.col("market") == rules.market) & code_in("product_type", rules.product_types)
            & (F.col("price") > 0) & F.col("store_id").isNotNull())


def _us_items(shop_items: DataFrame, rules: ProfileRules) -> DataFrame:
    return shop_items.where(us_item(rules)).select("market", "order_id", "store_id")


def _named_stores(rules: ProfileRules) -> list[int]:
    return sorted(set().union(*[{int(s) for s in sig.split(",")} for sig in rules.stores]))


def store_flags(rules: ProfileRules) -> list[Column]:
    """Per-order aggregates: one "has store" flag per store named in the rules, and one for any other store."""
    named = _named_stores(rules)
    store = F.col("store_id")
    return [*[F.max(store == F.lit(s)).alias(f"has_{s}") for s in named],
            F.max(~store.isin(*named)).alias("has_other")]


def store_mix_segment(rules: ProfileRules) -> Column:
    """The segment whose store signature is exactly the order's flagged stores (NULL when none is)."""
    named = _named_stores(rules)
    segment = None
    for sig, name in rules.stores.items():
        stores = {int(s) for s in sig.split(",")}
        match = ~F.col("has_other")
        for s in named:
            match = match & (F.col(f"has_{s}") if s in stores else ~F.col(f"has_{s}"))
        segment = F.when(match, F.lit(name)) if segment is None else segment.when(match, F.lit(name))
    return segment


def order_store_signature(shop_orders: DataFrame, shop_items: DataFrame,
                          rules: ProfileRules = ProfileRules()) -> DataFrame:
    """Each qualifying US order with its sorted distinct store ids joined by commas."""
    joined = _us_orders(shop_orders, rules).join(_us_items(shop_items, rules), ["market", "order_id"])
    sig = set_signature(joined, ["market", "order_id", "created_at"], "store_id")
    return sig.select("order_id", "created_at", "signature", "stores")


def orders_by_store_mix(shop_orders: DataFrame, shop_items: DataFrame, buckets,
                        rules: ProfileRules = ProfileRules()) -> DataFrame:
    """US orders per bucket whose exact store set is women's only, men's only or both.

    Orders are cut to the bucket range before the join, so only their items
    are shuffled.  Instead of building each order's signature text, one
    grouping by order keeps a flag per store id named in the rules plus an
    "other store" flag; an order matches a signature when exactly its stores
    are flagged.  Repeated order rows collapse in the same grouping.
    """
    orders = _us_orders(shop_orders, rules).where(buckets.within("created_at", rules.offset_hours))
    items = _us_items(shop_items, rules)
    per_order = (orders.join(items, ["market", "order_id"])
                 .groupBy("market", "order_id")
                 .agg(F.max("created_at").alias("created_at"), *store_flags(rules)))
    segment = store_mix_segment(rules)
    rows = buckets.tag(per_order.select("created_at", segment.alias("segment")), "created_at", rules.offset_hours)
    segments = list(dict.fromkeys(rules.stores.values()))
    spine = key_spine(rows.sparkSession, {"segment": segments}, buckets)
    return tally(rows.where(F.col("segment").isNotNull()), [buckets.column, "segment"], spine)


def cancellations_by_reason(sub_cancellations: DataFrame, subscriptions: DataFrame, buckets,
                            rules: ProfileRules = ProfileRules(), approx_rsd: float | None = None) -> DataFrame:
    """Distinct subscriptions cancelled per bucket and segment, without the non-cancellation reason.

    The segment is the cancelled subscription's vertical.  Cancellations are
    cut to the bucket range before the join to subscriptions.
    """
    canc = (sub_cancellations
            .where(F.col("reason").isNotNull() & (F.col("reason") != F.lit(rules.not_cancelled_reason))
                   & buckets.within("created_at", rules.offset_hours))
            .select("subscription_id", "created_at"))
    subs = (subscriptions.select(F.col("id").alias("subscription_id"),
                                 label("vertical_id", rules.verticals).alias("segment"))
            .where(F.col("segment").isNotNull()))
    rows = buckets.tag(canc.join(subs, "subscription_id"), "created_at", rules.offset_hours)
    spine = key_spine(rows.sparkSession, {"segment": _segments(rules)}, buckets)
    return tally(rows, [buckets.column, "segment"], spine, distinct="subscription_id", approx_rsd=approx_rsd)


def waitlist_joins(invitations: DataFrame, buckets, rules: ProfileRules = ProfileRules(),
                   approx_rsd: float | None = None) -> DataFrame:
    """Distinct lower-cased emails joining the women's or men's waitlist per bucket."""
    rows = (invitations.where(F.col("waitlist_id").isin(*rules.waitlists) & F.col("email").isNotNull())
            .select(label("waitlist_id", rules.waitlists).alias("segment"), F.lower("email").alias("email"),
                    "created_at"))
    rows = buckets.tag(rows, "created_at", rules.offset_hours)
    segments = list(dict.fromkeys(rules.waitlists.values()))
    spine = key_spine(rows.sparkSession, {"segment": segments}, buckets)
    return tally(rows, [buckets.column, "segment"], spine, distinct="email", approx_rsd=approx_rsd)


__all__ = [
    "MEN", "MIXED", "WOMEN", "cancellations_by_reason", "live_condition", "live_subs_one_per_profile",
    "live_subs_ranked", "new_subs_by_type", "order_store_signature", "orders_by_store_mix",
    "top_subscription_per_profile", "waitlist_joins",
]
