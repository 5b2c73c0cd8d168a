"""Approximate answers in bounded memory: distinct counts, quantiles, samples
and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import line_revenue
from ordermart.operators.marts import category_column

def approx_distinct_buyers_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per customer state with HyperLogLog++ sketches
    (relative standard deviation ``rsd``), merged across tasks."""
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_buyers")
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of (order, category) values per
    category, from mergeable quantile sketches with rank error 1/``accuracy``."""
    values = (
        fact.select(category_column().alias("category"), "order_id", line_revenue().alias("revenue"))
        .groupBy("category", "order_id")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("value"))
    )
    return values.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    ).select("category", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``. A seeded hash of
    the row and the number of its copy decides, so the same seed gives the same
    sample of the same rows, however they are partitioned."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *df.columns), F.lit(1 << 30)) / (1 << 30)
    return numbered.where(draw < fraction).select(*df.columns)


SAMPLE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "customer_unique_id", "price", "freight_value")


def sample_order_lines(fact: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A uniform random sample of fact rows for quick exploration."""
    return sample_rows(fact.select(*SAMPLE_COLUMNS), fraction, seed)


def approx_heavy_sellers(items: DataFrame, threshold: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Sellers with at least ``threshold`` of all lines, from Spark's mergeable
    sketch of frequent values with ``tracked`` counters. Estimates exceed the exact
    count by at most 3.5 / ``tracked`` of all lines, so every seller at or above the
    threshold is found."""
    # No more sellers than this can reach the threshold, estimation error included.
    most = int(1 / (threshold - 3.5 / tracked)) + 1
    found = items.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(seller_id, {most}, {tracked})").alias("top"))
    lines = F.col("seller.count")
    return found.select("n", F.explode("top").alias("seller")).where(lines >= threshold * F.col("n")).select(
        F.col("seller.item").alias("seller_id"), lines.cast("double").alias("est_lines"), (lines / F.col("n")).alias("est_share")
    )
