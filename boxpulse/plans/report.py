"""Dashboard views of the KPI table: boards, live overview, targets, period change, tile events.

All of them read KPI rows (``market, segment, metric, period, measure,
value``) - a fresh ``kpi_rows`` plan or a stored snapshot - and reshape them
with pivots and small literal lookups; none of them touches source tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.functions.change import direction, percent_change
from boxpulse.functions.periods import PERIODS

BOARD_PERIODS = ("now",) + PERIODS

# Monthly order targets shown on the ES and UK order gauges.
ORDER_TARGETS = {"es": 245, "uk": 55}

# Tile ids: metric prefix, market-and-segment code, period code.
TILE_METRICS = {"live_subscribers": "sub", "new_subscriptions": "sub_delta", "orders": "orders",
                "cancellations": "cancel", "waitlist_joins": "list_joins"}
TILE_SEGMENTS = {("us", "women"): "us_w", ("us", "men"): "us_m", ("us", "mixed"): "us_mixed",
                 ("es", "women"): "es_w", ("uk", "women"): "uk_w", ("fr", "women"): "fr"}
TILE_PERIODS = {"today": "today", "yesterday": "yday", "this_month": "month", "last_month": "lmonth"}
NEW_SUB_TILE_PERIODS = {"today": "tday", "yesterday": "yday", "this_month": "month", "last_month": "lmonth"}


def market_board(kpi: DataFrame, markets: tuple[str, ...] | None = None) -> DataFrame:
    """One row per market, segment, metric and measure with a column per period.

    Live counts fill only ``now``; period metrics leave ``now`` NULL.
    """
    rows = kpi if not markets else kpi.where(F.col("market").isin(*markets))
    return (rows.groupBy("market", "segment", "metric", "measure")
            .pivot("period", list(BOARD_PERIODS)).agg(F.max("value"))
            .select("market", "segment", "metric", "measure",
                    *[F.col(p).cast("bigint").alias(p) for p in BOARD_PERIODS]))


def us_summary_board(kpi: DataFrame, market: str = "us") -> DataFrame:
    """The US summary page: each metric, measure and period with women's, men's and mixed tiles side by side.

    ``total`` adds the segments shown (mixed orders are their own tile, so the
    orders total is every order with a known store mix).
    """
    segments = ["women", "men", "mixed"]
    wide = (kpi.where(F.col("market") == market)
            .groupBy("metric", "measure", "period").pivot("segment", segments).agg(F.max("value")))
    total = F.coalesce(F.col("women"), F.lit(0)) + F.coalesce(F.col("men"), F.lit(0)) \
        + F.coalesce(F.col("mixed"), F.lit(0))
    return wide.select("metric", "measure", "period", *[F.col(s).cast("bigint").alias(s) for s in segments],
                       total.cast("bigint").alias("total"))


def all_markets_live(kpi: DataFrame) -> DataFrame:
    """Live subscribers now per market and segment tile."""
    return (kpi.where((F.col("metric") == "live_subscribers") & (F.col("period") == "now"))
            .groupBy("market", "segment").agg(F.sum("value").cast("bigint").alias("value")))


def targets_frame(spark: SparkSession, targets: Mapping[str, int] = ORDER_TARGETS) -> DataFrame:
    """Month order targets as a small literal table ``market, target``."""
    structs = [F.struct(F.lit(m).alias("market"), F.lit(int(t)).cast("bigint").alias("target"))
               for m, t in targets.items()]
    return spark.range(1).select(F.inline(F.array(*structs)))


def target_attainment(kpi: DataFrame, targets: DataFrame) -> DataFrame:
    """Month-to-date orders per orders tile against its market's target, clamped to the gauge range.

    ``targets`` (``market, target``) is a literal lookup of one row per market,
    so it is broadcast; markets without a target get NULL target, shown and ratio.
    """
    orders = kpi.where((F.col("metric") == "orders") & (F.col("period") == "this_month")
                       & (F.col("measure") == "total"))
    joined = orders.join(F.broadcast(targets), "market", "left")
    t = F.col("target")
    v = F.col("value")
    shown = F.when(t.isNotNull(), F.least(F.greatest(v, F.lit(0)), t))
    ratio = F.when(t.isNotNull() & (t != 0), v.cast("double") / t.cast("double"))
    return joined.select("market", "segment", v.cast("bigint").alias("value"), t.alias("target"),
                         shown.cast("bigint").alias("shown"), ratio.alias("ratio"))


def period_change(kpi: DataFrame) -> DataFrame:
    """Day (today vs yesterday) and month (this vs last month) change of every period KPI."""
    wide = (kpi.where(F.col("period").isin(*PERIODS))
            .groupBy("market", "segment", "metric", "measure")
            .pivot("period", list(PERIODS)).agg(F.max("value")))
    pairs = F.array(
        F.struct(F.lit("day").alias("comparison"), F.col("today").alias("current"), F.col("yesterday").alias("last")),
        F.struct(F.lit("month").alias("comparison"), F.col("this_month").alias("current"),
                 F.col("last_month").alias("last")))
    long = wide.select("market", "segment", "metric", "measure", F.inline(pairs))
    cur, last = F.col("current"), F.col("last")
    return long.select("market", "segment", "metric", "measure", "comparison",
                       cur.cast("bigint").alias("current"), last.cast("bigint").alias("last"),
                       percent_change(cur, last).alias("change_pct"), direction(cur, last).alias("direction"))


def _tile_id(market: Column, segment: Column, metric: Column, period: Column) -> Column:
    seg = None
    for (m, s), code in TILE_SEGMENTS.items():
        cond = (market == m) & (segment == s)
        seg = F.when(cond, F.lit(code)) if seg is None else seg.when(cond, F.lit(code))
    met = F.create_map(*[F.lit(x) for kv in TILE_METRICS.items() for x in kv])[metric]
    per = F.when(metric == "new_subscriptions",
                 F.create_map(*[F.lit(x) for kv in NEW_SUB_TILE_PERIODS.items() for x in kv])[period]) \
        .otherwise(F.create_map(*[F.lit(x) for kv in TILE_PERIODS.items() for x in kv])[period])
    return F.when(period == "now", F.concat_ws("_", met, seg)).otherwise(F.concat_ws("_", met, seg, per))


def tile_payloads(kpi: DataFrame, targets: DataFrame) -> DataFrame:
    """One event per dashboard tile: ``tile_id`` and its JSON payload.

    Counts send ``{"current": n}``; new subscriptions send ``{"num1": self,
    "num2": gift}``; month orders of a market with a target send
    ``{"current": n, "max": target}`` for the gauge.
    """
    keys = ["market", "segment", "metric", "period"]
    wide = kpi.groupBy(*keys).pivot("measure", ["total", "self", "gift"]).agg(F.max("value"))
    wide = wide.join(F.broadcast(targets), "market", "left")
    is_gauge = (F.col("metric") == "orders") & (F.col("period") == "this_month") & F.col("target").isNotNull()
    payload = (F.when(F.col("metric") == "new_subscriptions",
                      F.to_json(F.struct(F.col("self").alias("num1"), F.col("gift").alias("num2"))))
               .when(is_gauge, F.to_json(F.struct(F.col("total").alias("current"), F.col("target").alias("max"))))
               .otherwise(F.to_json(F.struct(F.col("total").alias("current")))))
    return wide.select(_tile_id(F.col("market"), F.col("segment"), F.col("metric"), F.col("period")).alias("tile_id"),
                       *keys, payload.alias("payload"))
