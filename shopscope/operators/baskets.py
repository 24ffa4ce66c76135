"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_sell_pairs(purchases: DataFrame) -> DataFrame:
    """Every pair of items that a customer has bought, with its customers and lift.

    ``purchases`` holds ``customer_id`` and ``item_purchased``; rows without an
    item or a customer, and those of the anonymous customer 0, are left out.  A
    customer's basket is the set of their items.  Equal baskets are counted
    first, so pairs are listed once per distinct basket, however many customers
    share it, and no table is joined with itself by customer.
    """
    bought = purchases.where(F.col("item_purchased").isNotNull() & (F.col("customer_id") != 0))
    baskets = bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("item_purchased")).alias("items")).groupBy("items").agg(
        F.count(F.lit(1)).alias("customers"))
    everyone = baskets.agg(F.sum("customers")).first()[0]
    each = baskets.select("customers", F.explode("items").alias("item")).groupBy("item").agg(F.sum("customers").alias("customers"))
    first = baskets.select("customers", "items", F.posexplode("items").alias("at", "item_a"))
    pairs = first.select("customers", "item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
    both = pairs.groupBy("item_a", "item_b").agg(F.sum("customers").alias("customers_both"))
    for side in ("a", "b"):
        both = both.join(each.select(F.col("item").alias(f"item_{side}"), F.col("customers").alias(f"customers_{side}")), f"item_{side}")
    lift = F.col("customers_both") * F.lit(float(everyone or 0)) / (F.col("customers_a") * F.col("customers_b"))
    return both.select("item_a", "item_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
