"""How subscribers behave over time: gifts that lead to subscriptions, retention, movement, lifetime and pauses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxpulse.functions.codes import code_in, code_is, label
from boxpulse.functions.periods import shifted_date
from boxpulse.operators import key_spine
from boxpulse.plans.esuk import signed_history
from boxpulse.rules import LedgerRules, LineRules, ProfileRules

FIRST_BOX_YEAR = 2025  # box 1 of the order-line shop is this year's January
SECONDS_A_DAY = 86_400


def gift_conversion(subscriptions: DataFrame, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """``segment, month, profiles, converted, share`` of the profiles that began with a gift.

    A profile belongs to the month and segment of its first gift and has converted if a recurring subscription
    followed.  Profiles with a recurring subscription by then didn't begin with a gift.
    """
    kind, at = F.col("subscription_type"), F.col("created_at")
    profiles = (subscriptions.where(F.col("profile_id").isNotNull() & at.isNotNull()
                                    & kind.isin(rules.gift_type, rules.recurring_type))
                .groupBy("profile_id").agg(
                    F.min(F.when(kind == rules.gift_type, F.struct("created_at", "id", "vertical_id"))).alias("gift"),
                    F.min(F.when(kind == rules.recurring_type, at)).alias("recurring")))
    began = profiles.where(F.col("gift").isNotNull()
                           & (F.col("recurring").isNull() | (F.col("recurring") > F.col("gift.created_at"))))
    return (began.select(label("gift.vertical_id", rules.verticals).alias("segment"),
                         F.trunc(shifted_date("gift.created_at", rules.offset_hours), "month").alias("month"), "recurring")
            .where(F.col("segment").isNotNull()).groupBy("segment", "month")
            .agg(F.count("*").alias("profiles"), F.count("recurring").alias("converted"))
            .withColumn("share", F.col("converted") / F.col("profiles")))


def _month_number(year: Column, month: Column) -> Column:
    return (year * 12 + month - 1).cast("int")


def paid_months(ledger_boxes: DataFrame, fr_line_boxes: DataFrame, ledger: LedgerRules = LedgerRules(),
                lines: LineRules = LineRules()) -> DataFrame:
    """``market, subscription_id, month_number`` of every paid box; order lines stand for the subscriptions of their shop."""
    cycle = F.regexp_extract(F.lower("box_sku"), r"^box-(\d\d(?:0[1-9]|1[0-2]))$", 1)
    paid = (ledger_boxes.where(F.col("market").isin(*ledger.markets) & code_in("payment_status", ledger.settled_payments)
                               & (cycle != ""))
            .select("market", "subscription_id", _month_number(F.substring(cycle, 1, 2).cast("int") + 2000,
                                                               F.substring(cycle, 3, 2).cast("int")).alias("month_number")))
    return paid.unionByName(
        fr_line_boxes.where(F.col("payment_status_id") != lines.failed_payment)
        .select(F.lit(lines.market).alias("market"), F.col("line_id").alias("subscription_id"),
                _month_number(F.lit(FIRST_BOX_YEAR), F.col("box_id")).alias("month_number")))


def subscription_retention(ledger_subs: DataFrame, ledger_boxes: DataFrame, fr_lines: DataFrame, fr_line_boxes: DataFrame,
                           last_month: dt.date, ledger: LedgerRules = LedgerRules(),
                           lines: LineRules = LineRules()) -> DataFrame:
    """``market, cohort, month_no, subscribers, retained, share`` of recurring subscriptions by signup month.

    ``retained`` counts the cohort's subscriptions with a paid box for the month ``month_no`` months after signup.
    Every month from signup to ``last_month`` has a row.
    """
    subs = (ledger_subs.where(F.col("market").isin(*ledger.markets) & (F.col("duration") < 0))
            .select("market", "subscription_id", F.col("created_at").alias("at"))
            .dropDuplicates(["market", "subscription_id"]))
    subs = subs.unionByName(
        fr_lines.where(code_is("type", lines.subscription_type) & (F.col("quantity") < 0)
                       & F.col("order_status_id").isin(*lines.valid_statuses) & (F.col("user_id") != lines.test_user))
        .select(F.lit(lines.market).alias("market"), F.col("line_id").alias("subscription_id"),
                F.col("ordered_at").alias("at")))
    last = last_month.year * 12 + last_month.month - 1
    subs = subs.select("market", "subscription_id", F.trunc("at", "month").alias("cohort"),
                       _month_number(F.year("at"), F.month("at")).alias("signup")).where(F.col("signup") <= last)

    paid = paid_months(ledger_boxes, fr_line_boxes, ledger, lines).withColumnRenamed("month_number", "paid_for")
    retained = (subs.join(paid.distinct(), ["market", "subscription_id"])
                .select("market", "cohort", (F.col("paid_for") - F.col("signup")).alias("month_no"))
                .groupBy("market", "cohort", "month_no").agg(F.count("*").alias("retained")))
    grid = (subs.groupBy("market", "cohort", "signup").agg(F.count("*").alias("subscribers"))
            .select("market", "cohort", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("signup"))).alias("month_no"),
                    "subscribers"))
    return (grid.join(retained, ["market", "cohort", "month_no"], "left")
            .select("market", "cohort", "month_no", "subscribers", F.coalesce("retained", F.lit(0)).alias("retained"))
            .withColumn("share", F.col("retained") / F.col("subscribers")))


def pauses(ledger_history: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """``market, profile_id, began, ended`` of every pause; ``ended`` is NULL while it lasts.

    A pause begins at a suspension that is the profile's first event or follows a reactivation, and ends at the next
    reactivation.  A profile's events are ordered within each month, and the months, one row each, among themselves, so a
    profile that a tool toggles all day is not one task's work.
    """
    events = (signed_history(ledger_history, rules).where(F.col("profile_id").isNotNull() & F.col("created_at").isNotNull())
              .dropDuplicates(["market", "history_id"])
              .select("market", "profile_id", F.trunc("created_at", "month").alias("month"), "created_at", "history_id",
                      "sign"))
    profile, back = ["market", "profile_id"], F.when(F.col("sign") > 0, F.col("created_at"))
    months = events.groupBy(*profile, "month").agg(
        F.max_by("sign", F.struct("created_at", "history_id")).alias("last_sign"), F.min(back).alias("first_back"))
    by_month = Window.partitionBy(*profile).orderBy("month")
    months = months.select(*profile, "month", F.lag("last_sign").over(by_month).alias("sign_before"),
                           F.min("first_back").over(by_month.rowsBetween(1, Window.unboundedFollowing)).alias("back_after"))
    within = Window.partitionBy(*profile, "month").orderBy("created_at", "history_id")
    latest_first = Window.partitionBy(*profile, "month").orderBy(F.desc("created_at"), F.desc("history_id"))
    placed = (events.withColumn("before", F.lag("sign").over(within))
              .withColumn("next_back", F.last(back, ignorenulls=True).over(
                  latest_first.rowsBetween(Window.unboundedPreceding, -1)))
              .join(months, [*profile, "month"]))
    return (placed.where((F.col("sign") < 0) & (F.coalesce("before", "sign_before", F.lit(1)) > 0))
            .select(*profile, F.col("created_at").alias("began"), F.coalesce("next_back", "back_after").alias("ended")))


def suspension_recovery(ledger_history: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """``market, month, pauses, returned, median_days`` by the month in which pauses began."""
    length = (F.col("ended") - F.col("began")).cast("interval second").cast("bigint") / SECONDS_A_DAY
    return (pauses(ledger_history, rules).select("market", F.trunc("began", "month").alias("month"), length.alias("days"))
            .groupBy("market", "month").agg(F.count("*").alias("pauses"), F.count("days").alias("returned"),
                                            F.median("days").alias("median_days")))


def subscriber_movement(ledger_subs: DataFrame, ledger_boxes: DataFrame, fr_lines: DataFrame, fr_line_boxes: DataFrame,
                        first_month: dt.date, last_month: dt.date, ledger: LedgerRules = LedgerRules(),
                        lines: LineRules = LineRules()) -> DataFrame:
    """``market, kind, month, opening, new, returned, lost, closing``: how the number of paying subscriptions moves.

    A subscription is active in the months that a paid box is for.  ``opening`` were active the month before; then come
    those active for the first time, those active again after a gap, and those no longer active; ``closing`` are active now.
    Months before ``first_month`` are not looked at, so it opens with nobody.  Every month of the range has a row.

    Subscriptions and their boxes meet in one aggregate, which leaves a subscription at most one value per month.
    """
    first, last = (m.year * 12 + m.month - 1 for m in (first_month, last_month))
    kind = lambda term: F.when(F.col(term) < 0, "recurring").when(F.col(term) > 0, "fixed")
    subs = ledger_subs.where(F.col("market").isin(*ledger.markets)).select(
        "market", "subscription_id", kind("duration").alias("kind"))
    subs = subs.unionByName(fr_lines.where(F.col("order_status_id").isin(*lines.valid_statuses)).select(
        F.lit(lines.market).alias("market"), F.col("line_id").alias("subscription_id"), kind("quantity").alias("kind")))
    paid = paid_months(ledger_boxes, fr_line_boxes, ledger, lines).where(F.col("month_number").between(first, last))
    active = (subs.unionByName(paid, allowMissingColumns=True).groupBy("market", "subscription_id")
              .agg(F.max("kind").alias("kind"), F.array_sort(F.collect_set("month_number")).alias("months"))
              .where(F.col("kind").isNotNull()))

    def moves(month: Column, place: Column) -> Column:
        """What a month of activity means for itself and for the month after it."""
        before, after = F.get("months", place - 1), F.get("months", place + 1)
        stayed, stays = F.coalesce(before == month - 1, F.lit(False)), F.coalesce(after == month + 1, F.lit(False))
        return F.array(
            F.struct(month.alias("number"), F.lit(0).alias("opening"), before.isNull().cast("int").alias("new"),
                     (before.isNotNull() & ~stayed).cast("int").alias("returned"), F.lit(0).alias("lost"),
                     F.lit(1).alias("closing")),
            F.struct((month + 1).alias("number"), F.lit(1).alias("opening"), F.lit(0).alias("new"),
                     F.lit(0).alias("returned"), (~stays).cast("int").alias("lost"), F.lit(0).alias("closing")))
    counts = ("opening", "new", "returned", "lost", "closing")
    moved = active.select("market", "kind", F.inline(F.flatten(F.transform("months", moves)))).where(F.col("number") <= last)
    spine = key_spine(subs.sparkSession, {"market": (*ledger.markets, lines.market), "kind": ("recurring", "fixed"),
                                          "number": range(first, last + 1)})
    return (moved.unionByName(spine, allowMissingColumns=True).groupBy("market", "kind", "number")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
            .select("market", "kind", F.make_date(F.expr("number div 12"), F.col("number") % 12 + 1, F.lit(1)).alias("month"),
                    *counts))


def subscription_lifetime(subscriptions: DataFrame, sub_cancellations: DataFrame, as_of: dt.datetime,
                          rules: ProfileRules = ProfileRules()) -> DataFrame:
    """``segment, age, reason, at_risk, cancelled, share``: when and why recurring subscriptions end.

    ``age`` is in days.  ``share`` is the part of all subscriptions expected to have ended for that reason by that age.
    Those still running count among the ``at_risk`` up to the age they have reached, so young ones don't look loyal.
    A subscription ends with its first real cancellation after it began; what happens after ``as_of`` doesn't count.
    """
    began, at = F.col("began"), F.col("at")
    stored_as_of = F.lit(as_of + dt.timedelta(hours=rules.offset_hours))  # as_of on the clock of the stored times
    subs = subscriptions.where((F.col("subscription_type") == rules.recurring_type) & (F.col("created_at") <= stored_as_of)) \
        .select("id", label("vertical_id", rules.verticals).alias("segment"), F.col("created_at").alias("began")) \
        .where(F.col("segment").isNotNull())
    ends = sub_cancellations.where((F.col("reason") != rules.not_cancelled_reason) & (F.col("created_at") <= stored_as_of)) \
        .select(F.col("subscription_id").alias("id"), F.col("created_at").alias("at"), "cancellation_id", "reason")
    lives = (subs.join(ends, "id", "left").groupBy("id", "segment", "began")
             .agg(F.min(F.when(at >= began, F.struct("at", "cancellation_id", "reason"))).alias("end")))
    seconds = (F.coalesce("end.at", stored_as_of.cast("timestamp_ntz")) - began).cast("interval second").cast("bigint")
    ages = (lives.select("segment", F.floor(seconds / SECONDS_A_DAY).cast("int").alias("age"), F.col("end.reason").alias("reason"))
            .groupBy("segment", "age", "reason").agg(F.count("*").alias("cancelled")))

    # From here on there is a row for each age and reason: few, however many subscriptions there are.
    older = Window.partitionBy("segment").orderBy(F.desc("age"))
    by_age = ages.groupBy("segment", "age").agg(
        F.sum("cancelled").alias("reached"), F.sum(F.when(F.col("reason").isNotNull(), F.col("cancelled")).otherwise(0)).alias("ended"))
    by_age = by_age.withColumn("at_risk", F.sum("reached").over(older))
    younger = Window.partitionBy("segment").orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    by_age = by_age.withColumn("left", F.coalesce(F.product(1 - F.col("ended") / F.col("at_risk")).over(younger), F.lit(1.0)))
    so_far = Window.partitionBy("segment", "reason").orderBy("age")
    return (ages.where(F.col("reason").isNotNull()).join(by_age, ["segment", "age"])
            .select("segment", "age", "reason", "at_risk", "cancelled",
                    F.sum(F.col("left") * F.col("cancelled") / F.col("at_risk")).over(so_far).alias("share")))
