"""Headline reports over the gold marts.

Top-k reports use ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition (no full sort, no single task
holding the mart). Ties are broken by the label ascending, NULL last, so the
answer is repeatable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.marts import CUSTOMER_SUMMARY_SQL, PRODUCT_SUMMARY_SQL, SELLER_SUMMARY_SQL

MIN_SELLER_ORDERS = 10
TOP_CATEGORIES = 3


def filter_min_orders(df: DataFrame, n: int = MIN_SELLER_ORDERS, column: str = "total_orders") -> DataFrame:
    """Keep mart rows with at least ``n`` orders, like ``HAVING count >= n``."""
    return df.where(F.col(column) >= n)


def total_customers(customers_mart: DataFrame) -> DataFrame:
    """Rows of the customer mart: a buyer seen in two cities counts twice."""
    return customers_mart.agg(F.count(F.lit(1)).alias("total_customers"))


def total_revenue(customers_mart: DataFrame) -> DataFrame:
    """Sum of customer revenue; it carries review fan-out, so it exceeds the
    category total whenever an order has several reviews."""
    return customers_mart.agg(F.sum("total_revenue").cast("double").alias("total_revenue"))


def top_categories(products_mart: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` categories with the highest revenue, NULL revenue last."""
    return (
        products_mart.select("product_category_name", "total_revenue")
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_category_name"))
        .limit(k)
    )


def state_orders(customers_mart: DataFrame) -> DataFrame:
    """Orders per customer state, summed over the customer mart."""
    return customers_mart.groupBy("customer_state").agg(F.sum("total_orders").alias("total_orders"))


def top_state(customers_mart: DataFrame) -> DataFrame:
    """The customer state (NULL is a state) with the most orders, and that sum."""
    return (
        state_orders(customers_mart)
        .orderBy(F.desc_nulls_last("total_orders"), F.asc_nulls_last("customer_state"))
        .limit(1)
    )


def best_seller(sellers_mart: DataFrame, min_orders: int = MIN_SELLER_ORDERS) -> DataFrame:
    """The seller with the best mean score among those with enough orders."""
    return (
        filter_min_orders(sellers_mart, min_orders)
        .select("seller_id", "avg_review_score", "total_orders")
        .orderBy(F.desc_nulls_last("avg_review_score"), F.asc_nulls_last("seller_id"))
        .limit(1)
    )


def _ranked(df: DataFrame, order) -> DataFrame:
    # Ranks a frame already cut to a few rows by limit(), so the global window is tiny.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def executive_summary(
    customers_mart: DataFrame,
    products_mart: DataFrame,
    sellers_mart: DataFrame,
    min_orders: int = MIN_SELLER_ORDERS,
    k: int = TOP_CATEGORIES,
) -> DataFrame:
    """All headline figures as rows of ``(metric, rank, label, value)``; a figure
    with no candidate (empty mart, no qualifying seller) has no row."""
    label_null = F.lit(None).cast("string")
    customers = total_customers(customers_mart).select(
        F.lit("total_customers").alias("metric"), F.lit(1).alias("rank"), label_null.alias("label"),
        F.col("total_customers").cast("double").alias("value"),
    )
    revenue = total_revenue(customers_mart).select(
        F.lit("total_revenue").alias("metric"), F.lit(1).alias("rank"), label_null.alias("label"),
        F.col("total_revenue").alias("value"),
    )
    cats = _ranked(
        top_categories(products_mart, k),
        [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_category_name")],
    ).select(
        F.lit("top_category_revenue").alias("metric"), "rank",
        F.col("product_category_name").alias("label"), F.col("total_revenue").cast("double").alias("value"),
    )
    state = top_state(customers_mart).select(
        F.lit("top_state_orders").alias("metric"), F.lit(1).alias("rank"),
        F.col("customer_state").alias("label"), F.col("total_orders").cast("double").alias("value"),
    )
    best = best_seller(sellers_mart, min_orders)
    best_score = best.select(
        F.lit("best_seller_score").alias("metric"), F.lit(1).alias("rank"),
        F.col("seller_id").alias("label"), F.col("avg_review_score").cast("double").alias("value"),
    )
    best_orders = best.select(
        F.lit("best_seller_orders").alias("metric"), F.lit(1).alias("rank"),
        F.col("seller_id").alias("label"), F.col("total_orders").cast("double").alias("value"),
    )
    out = customers
    for part in (revenue, cats, state, best_score, best_orders):
        out = out.unionByName(part)
    return out.select("metric", F.col("rank").cast("int").alias("rank"), "label", "value")


# ---------------------------------------------------------------- DuckDB references

# DuckDB reference: number of customer mart rows.
TOTAL_CUSTOMERS_SQL = f"SELECT count(*) AS total_customers FROM ({CUSTOMER_SUMMARY_SQL})"

# DuckDB reference: revenue summed over the customer mart.
TOTAL_REVENUE_SQL = f"SELECT sum(total_revenue) AS total_revenue FROM ({CUSTOMER_SUMMARY_SQL})"

# DuckDB reference: three highest-revenue categories.
TOP_CATEGORIES_SQL = f"""
SELECT product_category_name, total_revenue FROM ({PRODUCT_SUMMARY_SQL})
ORDER BY total_revenue DESC NULLS LAST, product_category_name NULLS LAST LIMIT 3
"""

# DuckDB reference: state with the most orders.
TOP_STATE_SQL = f"""
SELECT customer_state, CAST(sum(total_orders) AS BIGINT) AS total_orders FROM ({CUSTOMER_SUMMARY_SQL})
GROUP BY customer_state ORDER BY total_orders DESC NULLS LAST, customer_state NULLS LAST LIMIT 1
"""

# DuckDB reference: best-rated seller with at least ten orders.
BEST_SELLER_SQL = f"""
SELECT seller_id, avg_review_score, total_orders FROM ({SELLER_SUMMARY_SQL})
WHERE total_orders >= 10
ORDER BY avg_review_score DESC NULLS LAST, seller_id NULLS LAST LIMIT 1
"""

# DuckDB reference: the executive summary rows.
EXECUTIVE_SUMMARY_SQL = f"""
WITH c AS ({CUSTOMER_SUMMARY_SQL}), p AS ({PRODUCT_SUMMARY_SQL}), s AS ({SELLER_SUMMARY_SQL}),
cats AS (SELECT product_category_name, total_revenue FROM p
         ORDER BY total_revenue DESC NULLS LAST, product_category_name NULLS LAST LIMIT 3),
st AS (SELECT customer_state, sum(total_orders) AS n FROM c GROUP BY 1
       ORDER BY n DESC NULLS LAST, customer_state NULLS LAST LIMIT 1),
b AS (SELECT seller_id, avg_review_score, total_orders FROM s WHERE total_orders >= 10
      ORDER BY avg_review_score DESC NULLS LAST, seller_id NULLS LAST LIMIT 1)
SELECT 'total_customers' AS metric, 1 AS rank, CAST(NULL AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS value FROM c
UNION ALL SELECT 'total_revenue', 1, NULL, sum(total_revenue) FROM c
UNION ALL SELECT 'top_category_revenue',
  CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_category_name NULLS LAST) AS INTEGER),
  product_category_name, total_revenue FROM cats
UNION ALL SELECT 'top_state_orders', 1, customer_state, CAST(n AS DOUBLE) FROM st
UNION ALL SELECT 'best_seller_score', 1, seller_id, avg_review_score FROM b
UNION ALL SELECT 'best_seller_orders', 1, seller_id, CAST(total_orders AS DOUBLE) FROM b
"""
