"""FR order-line shop metrics.

Each line repeats its order header (user, status, time).  A subscription
line's boxes say whether the current cycle is paid and how many boxes went
out; its history holds signed stop (-1) and restart (+1) events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.codes import code_is
from boxpulse.operators import count_negative, key_spine, net_balance, tally
from boxpulse.rules import LineRules

LIVE_STATES = ("current", "in_progress", "not_started")


def _valid(fr_lines: DataFrame, rules: LineRules) -> DataFrame:
    return fr_lines.where(F.col("order_status_id").isin(*rules.valid_statuses))


def line_box_flags(fr_line_boxes: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Per line: a settled row for the current box, and counts of sent and unsent box rows."""
    pay = F.col("payment_status_id")
    ship = F.col("shipping_status_id")
    is_current = F.col("box_id") == F.lit(rules.current_box)
    settled = pay.isNotNull() & (pay != F.lit(rules.failed_payment))
    return (fr_line_boxes.groupBy("line_id")
            .agg(F.coalesce(F.max(is_current & settled), F.lit(False)).alias("current_settled"),
                 F.coalesce(F.max(is_current), F.lit(False)).alias("has_current"),
                 F.count_if(ship.isin(*rules.shipped_statuses)).alias("sent"),
                 F.count_if(ship.isin(*rules.unsent_statuses)).alias("unsent")))


def line_states(fr_lines: DataFrame, fr_line_boxes: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Lines of valid orders that have box rows, with their live state (NULL when not live).

    ``current``: recurring (quantity < 0), active, current box settled;
    ``in_progress``: fixed term, 0 < sent boxes < term, whatever the flag;
    ``not_started``: fixed term, active, nothing sent, 0 < unsent rows < term.
    """
    lines = _valid(fr_lines, rules).select("line_id", "order_id", "quantity", "sub_active")
    j = lines.join(line_box_flags(fr_line_boxes, rules), "line_id")
    q = F.col("quantity")
    active = F.coalesce(code_is("sub_active", rules.active_flag), F.lit(False))
    state = (F.when((q < 0) & active & F.col("current_settled"), F.lit("current"))
             .when((q > 0) & (F.col("sent") > 0) & (F.col("sent") < q), F.lit("in_progress"))
             .when((q > 0) & active & (F.col("sent") == 0) & (F.col("unsent") > 0) & (F.col("unsent") < q),
                   F.lit("not_started")))
    boxes = F.when(state == "in_progress", F.col("sent")).when(state == "not_started", F.col("unsent")).otherwise(0)
    return j.select("line_id", "order_id", "quantity", state.alias("state"), boxes.cast("bigint").alias("boxes"))


def live_cohort(fr_lines: DataFrame, fr_line_boxes: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    return line_states(fr_lines, fr_line_boxes, rules).where(F.col("state").isNotNull())


def live_subs_order_lines(fr_lines: DataFrame, fr_line_boxes: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Live lines per state, zero-filled."""
    cohort = live_cohort(fr_lines, fr_line_boxes, rules)
    spine = key_spine(cohort.sparkSession, {"state": LIVE_STATES})
    return tally(cohort, ["state"], spine)


def term_buckets(rules: LineRules = LineRules()) -> list[dict]:
    """The ten (measure, quantity) tiles: gift fixed terms and self fixed or recurring terms."""
    return ([{"measure": "gift", "quantity": q} for q in rules.gift_terms]
            + [{"measure": "self", "quantity": q} for q in rules.self_terms])


def new_subs_by_term(fr_lines: DataFrame, buckets, rules: LineRules = LineRules()) -> DataFrame:
    """New subscription lines per bucket in the ten term by gift tiles.

    Lines of valid orders, type SUB, a known user other than the internal
    test account and a known gift card id; gift when the card id is not 0.
    """
    lines = (_valid(fr_lines, rules)
             .where(code_is("type", rules.subscription_type) & F.col("user_id").isNotNull()
                    & (F.col("user_id") != F.lit(rules.test_user)) & F.col("gift_card_id").isNotNull()
                    & buckets.within("ordered_at")))
    gift = F.col("gift_card_id") != 0
    q = F.col("quantity")
    kept = (gift & q.isin(*rules.gift_terms)) | (~gift & q.isin(*rules.self_terms))
    rows = buckets.tag(lines.where(kept), "ordered_at").select(
        buckets.column, F.when(gift, F.lit("gift")).otherwise(F.lit("self")).alias("measure"),
        q.alias("quantity"))
    spine = key_spine(rows.sparkSession, buckets=buckets, combos=term_buckets(rules))
    return tally(rows, [buckets.column, "measure", "quantity"], spine)


def orders_with_product(fr_lines: DataFrame, buckets, rules: LineRules = LineRules()) -> DataFrame:
    """Distinct valid orders per bucket with a product line (the test account included)."""
    lines = (_valid(fr_lines, rules).where(code_is("type", rules.product_type) & buckets.within("ordered_at"))
             .select("order_id", "ordered_at"))
    rows = buckets.tag(lines, "ordered_at")
    spine = buckets.spine(rows.sparkSession)
    return tally(rows, [buckets.column], spine, distinct="order_id")


def line_net_balance(fr_history: DataFrame, fr_lines: DataFrame, buckets) -> DataFrame:
    """Net of signed history actions per bucket and *order* (lines of one order add up)."""
    hist = fr_history.where(F.col("action").isNotNull() & buckets.within("created_at")).select(
        "line_id", "action", "created_at")
    joined = hist.join(fr_lines.select("line_id", "order_id"), "line_id")
    rows = buckets.tag(joined, "created_at")
    return net_balance(rows, [buckets.column], "order_id", "action").withColumnRenamed("order_id", "entity_id")


def net_cancellations(fr_history: DataFrame, fr_lines: DataFrame, buckets) -> DataFrame:
    """Orders per bucket whose history nets negative within the bucket."""
    per = line_net_balance(fr_history, fr_lines, buckets)
    return count_negative(per, [buckets.column], buckets.spine(per.sparkSession))


def current_cycle_boxes(fr_line_boxes: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Lines with a row for the current box, and those whose payment for it is settled."""
    flags = line_box_flags(fr_line_boxes, rules)
    return (flags.agg(F.count_if("has_current").cast("bigint").alias("subscriptions"),
                 F.count_if("current_settled").cast("bigint").alias("settled"))
            .select(F.lit(rules.market).alias("market"), F.lit("current").alias("cycle"),
                    F.lit(str(rules.current_box)).alias("box"), "subscriptions", "settled"))
