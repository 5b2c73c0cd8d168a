"""Market-basket analysis over product categories bought in the same order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.facts import ORDERS_CONSOLIDATED_SQL
from ordermart.operators.marts import category_column

MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.05


def order_baskets(fact: DataFrame) -> DataFrame:
    """One row per order with the set of its categories (repeats once). The
    set is built map-side and is bounded by the number of categories."""
    return fact.select("order_id", category_column().alias("category")).groupBy("order_id").agg(
        F.array_sort(F.collect_set("category")).alias("items")
    )


def category_pairs_in_orders(fact: DataFrame) -> DataFrame:
    """Orders holding each unordered pair of different categories, and their
    share of all orders. Pairs come from each order's own (small, bounded)
    category set, never from joining orders to each other."""
    baskets = order_baskets(fact)
    total = baskets.agg(F.count(F.lit(1))).scalar()
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "items",
                    lambda a: F.transform(F.filter("items", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("orders")
    ).withColumn("share", F.col("orders") / total)


def _fp_model(baskets: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)


def frequent_category_sets(fact: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every category set in at least ``min_support`` of orders, found with
    Spark's parallel FP-growth."""
    baskets = order_baskets(fact)
    total = baskets.agg(F.count(F.lit(1))).scalar()
    sets = _fp_model(baskets, min_support, MIN_CONFIDENCE).freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").alias("orders"),
        (F.col("freq") / total).alias("support"),
    )


def category_association_rules(
    fact: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules 'orders with these categories also hold that one' from the
    frequent sets, with support, confidence and lift."""
    rules = _fp_model(order_baskets(fact), min_support, min_confidence).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support",
        "confidence",
        "lift",
    )


# DuckDB reference: pairs of categories in the same order.
CATEGORY_PAIRS_IN_ORDERS_SQL = f"""
WITH oc AS (SELECT DISTINCT order_id, coalesce(product_category_name, 'uncategorized') AS c FROM ({ORDERS_CONSOLIDATED_SQL}))
SELECT a.c AS category_a, b.c AS category_b, count(*) AS orders,
  count(*) / (SELECT count(DISTINCT order_id) FROM oc) AS share
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c
GROUP BY 1, 2
"""
