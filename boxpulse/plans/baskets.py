"""Products that are bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.codes import code_starts
from boxpulse.plans import esuk, us
from boxpulse.rules import LedgerRules, ProfileRules
from boxpulse.session import checkpoint_root


def is_product(rules: LedgerRules) -> Column:
    """A line with a SKU that is neither a gift card nor any market's subscription box."""
    others = [rules.giftcard_prefix, *[market + rules.box_sku_suffix for market in rules.markets]]
    return F.col("sku").isNotNull() & ~reduce(Column.__or__, [code_starts("sku", prefix) for prefix in others])


def products_bought_together(shop_orders: DataFrame, shop_items: DataFrame, profile: ProfileRules = ProfileRules(),
                             ledger: LedgerRules = LedgerRules()) -> DataFrame:
    """``market, product_a, product_b, orders_a, orders_b, together, lift`` of products that some order holds both of.

    ``lift`` is how many times more orders hold both than if customers chose them independently.  Orders and lines count
    as they do for the order metrics.  Products are lower-case SKUs, ``product_a`` the smaller one.

    An order's lines meet once; pairs are counted where they arise, before they are shuffled.
    """
    spark = shop_orders.sparkSession
    heads = shop_orders.where(us.us_order_head(profile) | esuk.order_head(ledger)).select("market", "order_id")
    lines = shop_items.where((us.us_item(profile) | esuk.product_item(ledger)) & is_product(ledger)).select(
        "market", "order_id", F.lower("sku").alias("sku"))
    baskets = (lines.join(heads, ["market", "order_id"], "left_semi").groupBy("market", "order_id")
               .agg(F.array_sort(F.collect_set("sku")).alias("skus")))
    # Each product is paired with itself and the later ones: the pair with itself counts the product's orders, and the
    # first product of each order counts the orders.
    pairs = (baskets.select("market", "skus", F.posexplode("skus").alias("place", "product_a"))
             .select("market", "place", "product_a",
                     F.explode(F.slice("skus", F.col("place") + 1, F.size("skus"))).alias("product_b")))
    same = F.col("product_a") == F.col("product_b")
    checkpoint_root(spark)
    counts = pairs.groupBy("market", "product_a", "product_b").agg(
        F.count("*").alias("together"), F.count_if(same & (F.col("place") == 0)).alias("orders")).checkpoint()

    def orders_of(product: str, name: str) -> DataFrame:
        return counts.where(same).select("market", F.col("product_a").alias(product), F.col("together").alias(name))
    total = counts.groupBy("market").agg(F.sum("orders").alias("orders"))
    return (counts.where(~same).drop("orders")
            .join(orders_of("product_a", "orders_a"), ["market", "product_a"])
            .join(orders_of("product_b", "orders_b"), ["market", "product_b"])
            .join(total, "market")
            .select("market", "product_a", "product_b", "orders_a", "orders_b", "together",
                    (F.col("together") / F.col("orders_a") * (F.col("orders") / F.col("orders_b"))).alias("lift")))
