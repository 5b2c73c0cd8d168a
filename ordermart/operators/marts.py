"""Gold marts over the fact table: customers, categories and sellers.

The customer and seller marts see every fact line once per raw review of its
order ("review fan-out"): an order with two reviews counts its revenue twice and
its scores weigh per line. The result is defined by that fan-out, but it is not
computed by materialising it: reviews are first reduced to one row per order
(row count, score sum, score count), and each fact line carries those three
numbers. Sums then weigh by the review count, so the marts scan the fact table
once and never multiply its rows. The ``*_order_reviews`` variants average each
order's reviews first and count every line once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import line_revenue, review_score_value
from ordermart.operators.facts import ORDERS_CONSOLIDATED_SQL

UNCATEGORIZED = "uncategorized"

# Columns of the fact table that the marts read.
MART_COLUMNS = (
    "order_id", "order_item_id", "price", "freight_value", "product_category_name",
    "customer_unique_id", "customer_city", "customer_state", "seller_id", "seller_city", "seller_state",
)


def order_review_stats(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: review rows (repeats included), sum and count
    of the scores that read as numbers. Combined map-side before the shuffle."""
    score = review_score_value("review_score")
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.sum(score).alias("score_sum"),
            F.count(score).alias("score_count"),
        )
    )


def order_scores(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: the mean of its numeric scores (NULL if none)."""
    return order_review_stats(reviews).select(
        "order_id", F.try_divide("score_sum", "score_count").alias("order_score")
    )


# Columns of the fact-review pairs, in order.
REVIEW_LINE_COLUMNS = (
    "order_id", "seller_id", "product_id", "customer_id", "order_item_id", "price",
    "freight_value", "customer_unique_id", "customer_city", "customer_state",
    "product_category_name", "seller_city", "seller_state",
)
REVIEW_COLUMNS = (
    "review_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
)


def order_review_lines(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fact lines paired with every raw review of their order; unreviewed lines
    appear once with NULL review columns. Reviews are not deduplicated."""
    return fact.select(*REVIEW_LINE_COLUMNS).join(
        reviews.select("order_id", *REVIEW_COLUMNS), "order_id", "left"
    )


def _with_review_weights(fact: DataFrame, reviews: DataFrame, keys: list[str]) -> DataFrame:
    lines = fact.select("order_id", *keys, line_revenue().alias("revenue"))
    return lines.join(order_review_stats(reviews), "order_id", "left")


def _fanout_measures():
    weight = F.coalesce(F.col("review_rows"), F.lit(1))
    return [
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(F.col("revenue") * weight).alias("total_revenue"),
        F.sum("score_sum").alias("_score_sum"),
        F.sum("score_count").alias("_score_count"),
    ]


def customer_summary(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (buyer, city, state) as exact text: distinct orders, revenue with
    review fan-out, revenue per order and mean score over line-review pairs.
    Column ``customer_id`` holds the buyer (``customer_unique_id``)."""
    keys = ["customer_unique_id", "customer_city", "customer_state"]
    grouped = _with_review_weights(fact, reviews, keys).groupBy(*keys).agg(*_fanout_measures())
    return grouped.select(
        F.col("customer_unique_id").alias("customer_id"),
        "customer_city",
        "customer_state",
        "total_orders",
        "total_revenue",
        F.try_divide("total_revenue", "total_orders").alias("avg_order_value"),
        F.try_divide("_score_sum", "_score_count").alias("avg_review_score"),
    )


def seller_summary(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (seller, city, state) as exact text: distinct orders, revenue with
    review fan-out and mean score over line-review pairs. A seller missing
    from the seller table keeps its id with NULL location."""
    keys = ["seller_id", "seller_city", "seller_state"]
    grouped = _with_review_weights(fact, reviews, keys).groupBy(*keys).agg(*_fanout_measures())
    return grouped.select(
        *keys,
        "total_orders",
        "total_revenue",
        F.try_divide("_score_sum", "_score_count").alias("avg_review_score"),
    )


def category_column(default: str = UNCATEGORIZED):
    """Product category, or ``default`` where it is NULL (unknown products too)."""
    return F.coalesce(F.col("product_category_name"), F.lit(default))


def product_summary(fact: DataFrame, default_category: str = UNCATEGORIZED) -> DataFrame:
    """Per category: units (lines with an item id), revenue, distinct orders and
    mean freight. No reviews are joined, so every line counts once."""
    return (
        fact.select(
            category_column(default_category).alias("product_category_name"),
            "order_id",
            "order_item_id",
            "freight_value",
            line_revenue().alias("revenue"),
        )
        .groupBy("product_category_name")
        .agg(
            F.count("order_item_id").alias("total_units_sold"),
            F.sum("revenue").alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
            F.avg("freight_value").alias("avg_freight_value"),
        )
    )


def _with_order_scores(fact: DataFrame, reviews: DataFrame, keys: list[str]) -> DataFrame:
    lines = fact.select("order_id", *keys, line_revenue().alias("revenue"))
    return lines.join(order_scores(reviews), "order_id", "left")


def customer_summary_order_reviews(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Customer mart without fan-out: each order's reviews are averaged first,
    so revenue counts every line once."""
    keys = ["customer_unique_id", "customer_city", "customer_state"]
    grouped = _with_order_scores(fact, reviews, keys).groupBy(*keys).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("order_score").alias("avg_review_score"),
    )
    return grouped.select(
        F.col("customer_unique_id").alias("customer_id"),
        "customer_city",
        "customer_state",
        "total_orders",
        "total_revenue",
        F.try_divide("total_revenue", "total_orders").alias("avg_order_value"),
        "avg_review_score",
    )


def seller_summary_order_reviews(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Seller mart without fan-out: each order's reviews are averaged first."""
    keys = ["seller_id", "seller_city", "seller_state"]
    return _with_order_scores(fact, reviews, keys).groupBy(*keys).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("order_score").alias("avg_review_score"),
    )


def translated_product_summary(products_mart: DataFrame, translation: DataFrame) -> DataFrame:
    """Category mart with the English name: the translation whose key equals the
    category as exact text, else the category itself. Repeated translation rows
    collapse to one per key first, so they never duplicate a category."""
    names = translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english")
    )
    joined = products_mart.join(names, "product_category_name", "left")
    return joined.select(
        "product_category_name",
        F.coalesce("product_category_name_english", "product_category_name").alias(
            "product_category_name_english"
        ),
        "total_units_sold",
        "total_revenue",
        "total_orders",
        "avg_freight_value",
    )


def mart_reconciliation(
    fact: DataFrame, customers_mart: DataFrame, products_mart: DataFrame, sellers_mart: DataFrame
) -> DataFrame:
    """Line counts, units and revenue totals of the fact table and the marts, one
    row per metric; ``fanout_revenue`` is what review fan-out adds to revenue."""

    def totals(df: DataFrame, **values) -> DataFrame:
        return df.agg(*[value.cast("double").alias(name) for name, value in values.items()])

    revenue = F.sum("total_revenue")
    parts = (
        totals(fact, fact_rows=F.count(F.lit(1)), fact_revenue=F.sum(line_revenue())),
        totals(products_mart, units_sold=F.sum("total_units_sold"), category_revenue=revenue),
        totals(customers_mart, customer_revenue=revenue),
        totals(sellers_mart, seller_revenue=revenue),
    )
    # One row per table: the maximum of a column is its only value.
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    row = rows.agg(*[F.max(name).alias(name) for name in rows.columns])
    row = row.withColumn("fanout_revenue", F.col("customer_revenue") - F.col("category_revenue"))
    return row.unpivot([], row.columns, "metric", "value")


# ---------------------------------------------------------------- DuckDB references

_SCORE_SQL = "TRY_CAST(regexp_replace(review_score, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"

# DuckDB reference: fact lines paired with their reviews.
ORDER_REVIEW_LINES_SQL = f"""
SELECT f.order_id, f.seller_id, f.product_id, f.customer_id, f.order_item_id, f.price,
  f.freight_value, f.customer_unique_id, f.customer_city, f.customer_state,
  f.product_category_name, f.seller_city, f.seller_state, r.review_id, r.review_score,
  r.review_comment_title, r.review_comment_message, r.review_creation_date, r.review_answer_timestamp
FROM ({ORDERS_CONSOLIDATED_SQL}) f LEFT JOIN reviews r ON r.order_id = f.order_id
"""

# DuckDB reference: customer mart with review fan-out, computed the direct way.
CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_unique_id AS customer_id, customer_city, customer_state,
  count(DISTINCT order_id) AS total_orders,
  sum(price + freight_value) AS total_revenue,
  sum(price + freight_value) / count(DISTINCT order_id) AS avg_order_value,
  avg({_SCORE_SQL}) AS avg_review_score
FROM ({ORDER_REVIEW_LINES_SQL})
GROUP BY customer_unique_id, customer_city, customer_state
"""

# DuckDB reference: seller mart with review fan-out.
SELLER_SUMMARY_SQL = f"""
SELECT seller_id, seller_city, seller_state,
  count(DISTINCT order_id) AS total_orders,
  sum(price + freight_value) AS total_revenue,
  avg({_SCORE_SQL}) AS avg_review_score
FROM ({ORDER_REVIEW_LINES_SQL})
GROUP BY seller_id, seller_city, seller_state
"""

# DuckDB reference: category mart.
PRODUCT_SUMMARY_SQL = f"""
SELECT coalesce(product_category_name, 'uncategorized') AS product_category_name,
  count(order_item_id) AS total_units_sold,
  sum(price + freight_value) AS total_revenue,
  count(DISTINCT order_id) AS total_orders,
  avg(freight_value) AS avg_freight_value
FROM ({ORDERS_CONSOLIDATED_SQL})
GROUP BY 1
"""

_ORDER_SCORE_SQL = f"SELECT order_id, avg({_SCORE_SQL}) AS order_score FROM reviews GROUP BY order_id"

# DuckDB reference: customer mart over per-order mean scores.
CUSTOMER_SUMMARY_ORDER_REVIEWS_SQL = f"""
SELECT customer_unique_id AS customer_id, customer_city, customer_state,
  count(DISTINCT f.order_id) AS total_orders,
  sum(price + freight_value) AS total_revenue,
  sum(price + freight_value) / count(DISTINCT f.order_id) AS avg_order_value,
  avg(s.order_score) AS avg_review_score
FROM ({ORDERS_CONSOLIDATED_SQL}) f LEFT JOIN ({_ORDER_SCORE_SQL}) s ON s.order_id = f.order_id
GROUP BY customer_unique_id, customer_city, customer_state
"""

# DuckDB reference: seller mart over per-order mean scores.
SELLER_SUMMARY_ORDER_REVIEWS_SQL = f"""
SELECT seller_id, seller_city, seller_state,
  count(DISTINCT f.order_id) AS total_orders,
  sum(price + freight_value) AS total_revenue,
  avg(s.order_score) AS avg_review_score
FROM ({ORDERS_CONSOLIDATED_SQL}) f LEFT JOIN ({_ORDER_SCORE_SQL}) s ON s.order_id = f.order_id
GROUP BY seller_id, seller_city, seller_state
"""

# DuckDB reference: category mart with English names.
TRANSLATED_PRODUCT_SUMMARY_SQL = f"""
SELECT p.product_category_name,
  coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name_english,
  p.total_units_sold, p.total_revenue, p.total_orders, p.avg_freight_value
FROM ({PRODUCT_SUMMARY_SQL}) p
LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
           FROM category_translation GROUP BY 1) t
  ON t.product_category_name = p.product_category_name
"""

# DuckDB reference: reconciliation of the marts against the fact table.
MART_RECONCILIATION_SQL = f"""
WITH f AS ({ORDERS_CONSOLIDATED_SQL}),
p AS ({PRODUCT_SUMMARY_SQL}),
c AS ({CUSTOMER_SUMMARY_SQL}),
s AS ({SELLER_SUMMARY_SQL})
SELECT 'fact_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM f
UNION ALL SELECT 'units_sold', CAST(sum(total_units_sold) AS DOUBLE) FROM p
UNION ALL SELECT 'fact_revenue', sum(price + freight_value) FROM f
UNION ALL SELECT 'category_revenue', sum(total_revenue) FROM p
UNION ALL SELECT 'customer_revenue', sum(total_revenue) FROM c
UNION ALL SELECT 'seller_revenue', sum(total_revenue) FROM s
UNION ALL SELECT 'fanout_revenue', (SELECT sum(total_revenue) FROM c) - (SELECT sum(total_revenue) FROM p)
"""
