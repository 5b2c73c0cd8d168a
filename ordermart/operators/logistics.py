"""Delivery and fulfilment analyses: punctuality, lead times, shipping SLAs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import days_between, hours_between, line_revenue, month_text, parse_wall_clock, valid_score_text
from ordermart.operators.clean import CLEAN_ORDERS_SQL, wall_clock_sql
from ordermart.operators.facts import ORDERS_CONSOLIDATED_SQL, with_seller_rows
from ordermart.operators.marts import _ORDER_SCORE_SQL, order_scores
from ordermart.operators.ranks import exact_medians


def distinct_accounts(customers: DataFrame) -> DataFrame:
    """One row per account id. Rows repeating an account are copies, so any
    survivor is right; the smallest values are kept for repeatability."""
    others = [c for c in customers.columns if c != "customer_id"]
    return customers.groupBy("customer_id").agg(*[F.min(c).alias(c) for c in others])


def delivered_orders(orders_clean: DataFrame) -> DataFrame:
    """Delivered cleaned orders with both delivery and estimated dates, flagged
    ``late`` when delivered on a later calendar day than estimated, with the
    fractional delay in days (negative when early)."""
    return (
        orders_clean.where(
            (F.col("order_status") == "delivered")
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .withColumn(
            "late", F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
        )
        .withColumn(
            "delay_days", days_between("order_estimated_delivery_date", "order_delivered_customer_date")
        )
    )


def delivery_delay_by_state(orders_clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, late orders and share, mean delay."""
    located = delivered_orders(orders_clean).join(
        distinct_accounts(customers).select("customer_id", "customer_state"), "customer_id"
    )
    return located.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if("late").alias("late_orders"),
        (F.count_if("late") / F.count(F.lit(1))).alias("late_share"),
        F.avg("delay_days").alias("avg_delay_days"),
    )


def fulfilment_lead_times(orders_clean: DataFrame) -> DataFrame:
    """Per purchase month: orders and the exact median hours of purchase to
    approval, approval to carrier, carrier to customer (negative kept)."""
    orders = orders_clean.withColumn("purchase_month", month_text("order_purchase_timestamp"))
    counts = orders.groupBy("purchase_month").agg(F.count("*").alias("orders"))
    medians = exact_medians(orders, "purchase_month", {
        "approve_hours": hours_between("order_purchase_timestamp", "order_approved_at"),
        "handoff_hours": hours_between("order_approved_at", "order_delivered_carrier_date"),
        "transit_hours": hours_between("order_delivered_carrier_date", "order_delivered_customer_date"),
    }).withColumnRenamed("purchase_month", "month")
    return counts.join(medians, F.col("purchase_month").eqNullSafe(F.col("month")), "left").drop("month")


def seller_shipping_sla(orders_clean: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: kept lines, lines with both carrier hand-off and a parsable
    shipping limit, and how many of those reached the carrier after the limit."""
    lines = items.select("order_id", "seller_id", parse_wall_clock("shipping_limit_date").alias("limit_at")).join(
        orders_clean.select("order_id", "order_delivered_carrier_date"), "order_id"
    )
    checked = F.col("order_delivered_carrier_date").isNotNull() & F.col("limit_at").isNotNull()
    late = checked & (F.col("order_delivered_carrier_date") > F.col("limit_at"))
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(checked).alias("checked_lines"),
        F.count_if(late).alias("late_lines"),
        F.try_divide(F.count_if(late), F.count_if(checked)).cast("double").alias("late_share"),
    )


def late_delivery_review_impact(orders_clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review scores (1 to 5 only) of orders delivered late versus on time."""
    scored = reviews.select("order_id", valid_score_text("review_score").alias("score")).where(
        F.col("score").isNotNull()
    )
    pairs = delivered_orders(orders_clean).select("order_id", "late").join(scored, "order_id")
    return pairs.groupBy("late").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.avg((F.col("score") <= 2).cast("double")).alias("low_share"),
    )


def seller_scorecard(lines: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: distinct orders, revenue, mean order score over its distinct
    reviewed orders, and late share over its distinct delivered orders. Lines
    are first reduced to one row per (seller, order)."""
    eligible = (
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.max(F.when(eligible, late.cast("int"))).alias("late"),
    )
    # Dealt by order for the scores, so the orders of a large seller are combined in many tasks.
    scored = per_order.join(order_scores(reviews), "order_id", "left")
    per_seller = scored.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.avg("order_score").alias("mean_order_score"),
        F.avg("late").alias("late_share"),
    )
    return with_seller_rows(per_seller, sellers)


# ---------------------------------------------------------------- DuckDB references

_DELIVERED_SQL = f"""
SELECT *, CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late,
  (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay_days
FROM ({CLEAN_ORDERS_SQL})
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
"""

# DuckDB reference: punctuality per customer state.
DELIVERY_DELAY_BY_STATE_SQL = f"""
SELECT c.customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
  count(*) FILTER (WHERE late) / count(*) AS late_share, avg(delay_days) AS avg_delay_days
FROM ({_DELIVERED_SQL}) d
JOIN (SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY 1) c ON c.customer_id = d.customer_id
GROUP BY 1
"""

_H = "(epoch_us({b}) - epoch_us({a})) / 3600000000.0"

# DuckDB reference: median lead times per purchase month.
FULFILMENT_LEAD_TIMES_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS orders,
  median({_H.format(a='order_purchase_timestamp', b='order_approved_at')}) AS approve_hours,
  median({_H.format(a='order_approved_at', b='order_delivered_carrier_date')}) AS handoff_hours,
  median({_H.format(a='order_delivered_carrier_date', b='order_delivered_customer_date')}) AS transit_hours
FROM ({CLEAN_ORDERS_SQL}) GROUP BY 1
"""

# DuckDB reference: shipping SLA per seller.
SELLER_SHIPPING_SLA_SQL = f"""
SELECT i.seller_id, count(*) AS lines,
  count(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL AND l IS NOT NULL) AS checked_lines,
  count(*) FILTER (WHERE o.order_delivered_carrier_date > l) AS late_lines,
  CASE WHEN count(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL AND l IS NOT NULL) > 0 THEN
    count(*) FILTER (WHERE o.order_delivered_carrier_date > l)
    / count(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL AND l IS NOT NULL) END AS late_share
FROM (SELECT *, {wall_clock_sql('shipping_limit_date')} AS l FROM order_items) i
JOIN ({CLEAN_ORDERS_SQL}) o ON o.order_id = i.order_id
GROUP BY 1
"""

# DuckDB reference: scores of late versus on-time deliveries.
LATE_DELIVERY_REVIEW_IMPACT_SQL = f"""
SELECT d.late, count(DISTINCT d.order_id) AS orders, count(*) AS reviews, avg(r.score) AS avg_score,
  avg(CASE WHEN r.score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM ({_DELIVERED_SQL}) d
JOIN (SELECT order_id, CAST(regexp_replace(review_score, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS score FROM reviews
      WHERE regexp_replace(review_score, '^\\s+|\\s+$', '', 'g') IN ('1', '2', '3', '4', '5')) r ON r.order_id = d.order_id
GROUP BY 1
"""

# DuckDB reference: one line per seller.
SELLER_SCORECARD_SQL = f"""
WITH po AS (
  SELECT seller_id, order_id, sum(price + freight_value) AS revenue,
    max(CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
        THEN CAST(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS INTEGER) END) AS late
  FROM ({ORDERS_CONSOLIDATED_SQL}) GROUP BY 1, 2)
SELECT seller_id, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue, avg(s.order_score) AS mean_order_score,
  avg(late) AS late_share
FROM po LEFT JOIN ({_ORDER_SCORE_SQL}) s ON s.order_id = po.order_id
GROUP BY 1
"""
