"""Sales analyses over the order-line fact table and raw payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.columns import line_revenue, month_text
from ordermart.operators.clean import CLEAN_ORDERS_SQL
from ordermart.operators.facts import ORDERS_CONSOLIDATED_SQL, with_seller_rows
from ordermart.operators.marts import category_column
from ordermart.operators.ranks import value_levels


def _fact_lines(fact: DataFrame, *extra) -> DataFrame:
    return fact.select(
        "order_id", *extra, month_text("order_purchase_timestamp").alias("purchase_month"),
        line_revenue().alias("revenue"),
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per purchase month (``YYYY-MM``; NULL timestamps form the NULL month):
    distinct orders, lines, revenue and distinct buyers; every line once."""
    return (
        _fact_lines(fact, "customer_unique_id")
        .groupBy("purchase_month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("customer_unique_id").alias("buyers"),
        )
    )


def state_month_rollup(fact: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (customer state, month), per state and in
    total. ``level`` tells a subtotal from a NULL state or month."""
    grouped = (
        _fact_lines(fact, "customer_state")
        .rollup("customer_state", "purchase_month")
        .agg(
            F.grouping_id().alias("_g"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    level = F.when(F.col("_g") == 0, "state_month").when(F.col("_g") == 1, "state").otherwise("all")
    return grouped.select(level.alias("level"), "customer_state", "purchase_month", "orders", "revenue")


def category_state_cube(fact: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders for every (category, state), every
    category over all states, every state over all categories, and in total."""
    lines = fact.select(
        category_column().alias("category"), "customer_state", "order_id", "order_item_id",
        line_revenue().alias("revenue"),
    )
    grouped = lines.cube("category", "customer_state").agg(
        (F.grouping("category") == 1).alias("all_categories"),
        (F.grouping("customer_state") == 1).alias("all_states"),
        F.count("order_item_id").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    return grouped.select("category", "customer_state", "all_categories", "all_states", "units", "revenue", "orders")


def _month_index(month: str):
    # Months since year 0 of a YYYY-MM text, so consecutive months differ by 1.
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def category_monthly_growth(fact: DataFrame) -> DataFrame:
    """Revenue per (category, month) and its growth over the same category's
    calendar month just before (not merely the previous month with sales)."""
    monthly = (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .select(
            category_column().alias("category"),
            month_text("order_purchase_timestamp").alias("purchase_month"),
            line_revenue().alias("revenue"),
        )
        .groupBy("category", "purchase_month")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
        .withColumn("_m", _month_index("purchase_month"))
    )
    # At most one row per (category, month): the window sees a category's months only.
    just_before = Window.partitionBy("category").orderBy("_m").rangeBetween(-1, -1)
    with_prev = monthly.withColumn("prev_revenue", F.max("revenue").over(just_before))
    growth = F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1)
    return with_prev.select("category", "purchase_month", "revenue", "prev_revenue", growth.alias("growth"))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type (NULL a type): rows, distinct orders, value, share of all
    value, mean installments; every raw row counts."""
    total = payments.agg(F.sum("payment_value")).scalar()
    by_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    return by_type.select(
        "payment_type", "payment_rows", "orders", "total_value",
        F.try_divide(F.col("total_value"), total).alias("value_share"),
        "avg_installments",
    )


def payment_item_reconciliation(orders_clean: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Kept orders whose payments differ from line prices plus freight by more
    than 0.01, or that lack lines or payments. Lines and payments are summed per
    order before the joins, so each side shrinks to one row per order first."""
    item_totals = items.groupBy("order_id").agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("items_total")
    )
    pay_totals = payments.groupBy("order_id").agg(F.sum("payment_value").alias("payments_total"))
    both = (
        orders_clean.select("order_id")
        .join(item_totals, "order_id", "left")
        .join(pay_totals, "order_id", "left")
        .withColumn("difference", F.col("payments_total") - F.col("items_total"))
    )
    return both.where(F.col("difference").isNull() | (F.abs("difference") > 0.01)).select(
        "order_id", "items_total", "payments_total", "difference"
    )


def seller_revenue_share(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Revenue concentration: each seller's revenue, share of the total, rank
    (1 + sellers with strictly more) and cumulative share of sellers with at
    least its revenue, so tied sellers share one value."""
    # Materialised once: ranks join back on the computed revenue, which must not
    # change between evaluations (sums of doubles depend on addition order).
    revenue = lines.groupBy("seller_id").agg(F.sum(line_revenue()).alias("revenue"))
    per_seller = with_seller_rows(revenue.where(F.col("revenue").isNotNull()), sellers).checkpoint()
    total = per_seller.agg(F.sum("revenue")).scalar()
    levels = value_levels(per_seller, "revenue", weight="revenue", descending=True)
    ranked = per_seller.join(levels, "revenue")
    return ranked.select(
        "seller_id",
        "revenue",
        F.try_divide(F.col("revenue"), total).alias("share"),
        (F.col("before_rows") + 1).cast("int").alias("revenue_rank"),
        F.try_divide(F.col("before_weight") + F.col("level_weight"), total).alias("cumulative_share"),
    )


def seller_revenue_share_by_month(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per purchase month (NULL a month): sellers with revenue, their revenue, the
    shares of the largest one and the largest ten, and the sum of squared shares."""
    monthly = lines.groupBy(month_text("order_purchase_timestamp").alias("purchase_month"), "seller_id").agg(F.sum(line_revenue()).alias("revenue"))
    monthly = with_seller_rows(monthly.where(F.col("revenue").isNotNull()), sellers).checkpoint()
    largest = Window.partitionBy("purchase_month").orderBy(F.desc("revenue"))
    ten = monthly.withColumn("place", F.row_number().over(largest)).where("place <= 10")
    ten = ten.groupBy(F.col("purchase_month").alias("month")).agg(F.sum("revenue").alias("ten"))
    months = monthly.groupBy("purchase_month").agg(
        F.count("*").alias("sellers"), F.sum("revenue").alias("revenue"), F.max("revenue").alias("most"),
        F.sum(F.col("revenue") * F.col("revenue")).alias("squares"),
    )
    return months.join(ten, F.col("purchase_month").eqNullSafe(F.col("month"))).select(
        "purchase_month", "sellers", "revenue",
        F.try_divide("most", "revenue").alias("top_seller_share"),
        F.try_divide("ten", "revenue").alias("top_ten_share"),
        F.try_divide(F.col("squares"), F.col("revenue") * F.col("revenue")).alias("concentration"),
    )


def seller_rank_by_state(lines: DataFrame, sellers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue sellers in each seller state, ties kept. Spark
    keeps only each state's top rows per task before the shuffle to the window."""
    per_seller = lines.groupBy("seller_id").agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    by_state = Window.partitionBy("seller_state").orderBy(F.desc("revenue"))
    return (
        with_seller_rows(per_seller, sellers, "seller_state")
        .where(F.col("seller_state").isNotNull())
        .withColumn("state_rank", F.rank().over(by_state).cast("int"))
        .where(F.col("state_rank") <= k)
        .select("seller_state", "seller_id", "revenue", "orders", "state_rank")
    )


def top_products_per_category(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with most units in each category, ties kept."""
    per_product = (
        fact.select(category_column().alias("category"), "product_id", line_revenue().alias("revenue"))
        .groupBy("category", "product_id")
        .agg(F.count(F.lit(1)).alias("units"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )
    by_category = Window.partitionBy("category").orderBy(F.desc("units"))
    return (
        per_product.withColumn("category_rank", F.rank().over(by_category).cast("int"))
        .where(F.col("category_rank") <= k)
        .select("category", "product_id", "units", "revenue", "category_rank")
    )


def state_to_state_flows(fact: DataFrame) -> DataFrame:
    """Orders, lines, revenue and mean freight between each seller state and
    customer state (NULL a state; unknown sellers give a NULL seller state)."""
    return (
        fact.select("seller_state", "customer_state", "order_id", "freight_value", line_revenue().alias("revenue"))
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.avg("freight_value").alias("avg_freight"),
        )
    )


# ---------------------------------------------------------------- DuckDB references

_FACT = f"({ORDERS_CONSOLIDATED_SQL})"
_MONTH = "strftime(order_purchase_timestamp, '%Y-%m')"
_CAT = "coalesce(product_category_name, 'uncategorized')"

# DuckDB reference: revenue per purchase month.
MONTHLY_REVENUE_SQL = f"""
SELECT {_MONTH} AS purchase_month, count(DISTINCT order_id) AS orders, count(*) AS lines,
  sum(price + freight_value) AS revenue, count(DISTINCT customer_unique_id) AS buyers
FROM {_FACT} GROUP BY 1
"""

# DuckDB reference: state and month rollup.
STATE_MONTH_ROLLUP_SQL = f"""
SELECT CASE grouping(customer_state, purchase_month) WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' ELSE 'all' END AS level,
  customer_state, purchase_month, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
FROM (SELECT customer_state, {_MONTH} AS purchase_month, order_id, price + freight_value AS revenue FROM {_FACT})
GROUP BY ROLLUP (customer_state, purchase_month)
"""

# DuckDB reference: category and state cube.
CATEGORY_STATE_CUBE_SQL = f"""
SELECT category, customer_state, grouping(category) = 1 AS all_categories, grouping(customer_state) = 1 AS all_states,
  count(order_item_id) AS units, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders
FROM (SELECT {_CAT} AS category, customer_state, order_id, order_item_id, price + freight_value AS revenue FROM {_FACT})
GROUP BY CUBE (category, customer_state)
"""

# DuckDB reference: month-over-month growth per category.
CATEGORY_MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT {_CAT} AS category, {_MONTH} AS purchase_month,
    coalesce(sum(price + freight_value), 0) AS revenue
  FROM {_FACT} WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.purchase_month, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM m a LEFT JOIN m b ON b.category = a.category
  AND strptime(b.purchase_month || '-01', '%Y-%m-%d') = strptime(a.purchase_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH
"""

# DuckDB reference: payment type mix.
PAYMENT_TYPE_MIX_SQL = """
SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS orders,
  sum(payment_value) AS total_value, sum(payment_value) / (SELECT sum(payment_value) FROM payments) AS value_share,
  avg(payment_installments) AS avg_installments
FROM payments GROUP BY payment_type
"""

# DuckDB reference: kept orders whose payments and lines disagree.
PAYMENT_ITEM_RECONCILIATION_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
i AS (SELECT order_id, coalesce(sum(price + freight_value), 0) AS items_total FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS payments_total FROM payments GROUP BY 1)
SELECT o.order_id, i.items_total, p.payments_total, p.payments_total - i.items_total AS difference
FROM o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
WHERE p.payments_total IS NULL OR i.items_total IS NULL OR abs(p.payments_total - i.items_total) > 0.01
"""

# DuckDB reference: seller revenue concentration.
SELLER_REVENUE_SHARE_SQL = f"""
WITH s AS (SELECT seller_id, sum(price + freight_value) AS revenue FROM {_FACT} GROUP BY 1 HAVING revenue IS NOT NULL)
SELECT seller_id, revenue, revenue / sum(revenue) OVER () AS share,
  CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
  sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(revenue) OVER () AS cumulative_share
FROM s
"""

# DuckDB reference: seller revenue concentration per purchase month.
SELLER_REVENUE_SHARE_BY_MONTH_SQL = f"""
WITH s AS (SELECT {_MONTH} AS purchase_month, seller_id, sum(price + freight_value) AS revenue FROM {_FACT} GROUP BY 1, 2 HAVING revenue IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY purchase_month ORDER BY revenue DESC) AS place,
  revenue / nullif(sum(revenue) OVER (PARTITION BY purchase_month), 0) AS share FROM s)
SELECT purchase_month, count(*) AS sellers, sum(revenue) AS revenue, max(share) AS top_seller_share,
  sum(share) FILTER (WHERE place <= 10) AS top_ten_share, sum(share * share) AS concentration
FROM r GROUP BY 1
"""

# DuckDB reference: top five sellers per state.
SELLER_RANK_BY_STATE_SQL = f"""
SELECT * FROM (
  SELECT seller_state, seller_id, coalesce(sum(price + freight_value), 0) AS revenue, count(DISTINCT order_id) AS orders,
    CAST(rank() OVER (PARTITION BY seller_state ORDER BY coalesce(sum(price + freight_value), 0) DESC) AS INTEGER) AS state_rank
  FROM {_FACT} WHERE seller_state IS NOT NULL GROUP BY 1, 2)
WHERE state_rank <= 5
"""

# DuckDB reference: top three products per category.
TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT * FROM (
  SELECT {_CAT} AS category, product_id, count(*) AS units, coalesce(sum(price + freight_value), 0) AS revenue,
    CAST(rank() OVER (PARTITION BY {_CAT} ORDER BY count(*) DESC) AS INTEGER) AS category_rank
  FROM {_FACT} GROUP BY 1, 2)
WHERE category_rank <= 3
"""

# DuckDB reference: flows between seller and customer states.
STATE_TO_STATE_FLOWS_SQL = f"""
SELECT seller_state, customer_state, count(DISTINCT order_id) AS orders, count(*) AS lines,
  sum(price + freight_value) AS revenue, avg(freight_value) AS avg_freight
FROM {_FACT} GROUP BY 1, 2
"""
