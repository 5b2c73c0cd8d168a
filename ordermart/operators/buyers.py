"""Buyer analyses: funnel, repeat purchases, cohorts, RFM, lifetime value and
locations. A buyer is ``customer_unique_id``, which may own several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import days_between, line_revenue, month_text, status_text
from ordermart.functions.text import canonical_city
from ordermart.operators.clean import CLEAN_ORDERS_SQL
from ordermart.operators.facts import ORDERS_CONSOLIDATED_SQL
from ordermart.operators.logistics import distinct_accounts
from ordermart.operators.ranks import value_levels


def order_status_funnel(shop_orders: DataFrame) -> DataFrame:
    """Per normalised status (trimmed, lower case): raw rows, distinct orders,
    and their share of all distinct orders of the snapshot."""
    total = shop_orders.agg(F.count_distinct("order_id")).scalar()
    counts = (
        shop_orders.select(status_text("order_status").alias("status"), "order_id")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_id").alias("orders"))
    )
    return counts.withColumn("share", F.try_divide(F.col("orders"), total).cast("double"))


def buyer_orders(orders_clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Kept orders with their buyer; unknown accounts and NULL buyers drop out."""
    accounts = distinct_accounts(customers).where(F.col("customer_unique_id").isNotNull())
    return orders_clean.join(accounts.select("customer_id", "customer_unique_id"), "customer_id")


def repeat_buyer_rate(orders_clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers with a kept order, those with two or more distinct kept orders
    across their accounts, and the ratio."""
    per_buyer = buyer_orders(orders_clean, customers).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    return per_buyer.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.try_divide(F.col("repeat_buyers"), F.col("buyers")).cast("double"))


def _month_number(ts):
    return F.year(ts) * 12 + F.month(ts) - 1


def monthly_cohort_retention(orders_clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again k calendar months later."""
    active = (
        buyer_orders(orders_clean, customers)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_unique_id", _month_number("order_purchase_timestamp").alias("m"))
        .distinct()
    )
    cohorts = active.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "customer_unique_id")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    cohort_month = F.format_string(
        "%04d-%02d", (F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int")
    )
    return counts.join(sizes, "cohort").select(
        cohort_month.alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        "active_buyers",
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention"),
    )


def buyer_rfm(fact: DataFrame) -> DataFrame:
    """Per buyer: days since last purchase (to the latest purchase overall),
    distinct orders and revenue (lines with a NULL part skipped, 0 if none).

    Stored once per buyer: the latest purchase overall is then the maximum of these
    rows, and sums of doubles stay the same wherever they are read again."""
    rows = fact.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    per_buyer = rows.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("monetary"),
    ).checkpoint()
    return per_buyer.select(
        F.col("customer_unique_id").alias("buyer_id"),
        days_between(F.col("_last"), per_buyer.agg(F.max("_last")).scalar()).alias("recency_days"),
        "frequency",
        "monetary",
    )


def _score(levels: DataFrame, value: str, name: str, n) -> DataFrame:
    return levels.select(value, (1 + F.floor(5 * F.col("before_rows") / n)).cast("int").alias(name))


def rfm_segments(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per buyer, by the share of
    buyers with a strictly worse value; ties get equal scores."""
    buyers = buyer_rfm(fact)
    n = buyers.agg(F.count(F.lit(1))).scalar()
    r = _score(value_levels(buyers, "recency_days", descending=True), "recency_days", "r_score", n)
    f = _score(value_levels(buyers, "frequency"), "frequency", "f_score", n)
    m = _score(value_levels(buyers, "monetary"), "monetary", "m_score", n)
    return (
        buyers.join(r, "recency_days")
        .join(f, "frequency")
        .join(m, "monetary")
        .select("buyer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
    )


def buyer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per buyer across accounts: orders, revenue, first and last purchase and
    the mean gap in days between distinct purchase instants."""
    per_buyer = (
        fact.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("revenue"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count_distinct("order_purchase_timestamp").alias("_instants"),
        )
    )
    gap = F.when(
        F.col("_instants") > 1, days_between("first_purchase", "last_purchase") / (F.col("_instants") - 1)
    )
    return per_buyer.select(
        F.col("customer_unique_id").alias("buyer_id"), "orders", "revenue", "first_purchase", "last_purchase",
        gap.alias("avg_gap_days"),
    )


def canonical_customer_cities(customers: DataFrame) -> DataFrame:
    """Spelling variants of city names folded into one canonical form per state
    (accents, case, padding and inner spacing ignored), with distinct accounts
    and distinct raw spellings."""
    return (
        customers.where(F.col("customer_city").isNotNull())
        .select(canonical_city("customer_city").alias("canonical_city"), "customer_state", "customer_id", "customer_city")
        .groupBy("canonical_city", "customer_state")
        .agg(
            F.count_distinct("customer_id").alias("accounts"),
            F.count_distinct("customer_city").alias("raw_variants"),
        )
    )


def buyer_multi_location(customers: DataFrame) -> DataFrame:
    """Buyers whose accounts show two or more (city, state) locations as raw
    text, with the count after folding city spellings."""
    rows = customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", "customer_id",
        F.struct("customer_city", "customer_state").alias("_loc"),
        F.struct(canonical_city("customer_city").alias("c"), "customer_state").alias("_clean"),
    )
    per_buyer = rows.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("accounts"),
        F.count_distinct("_loc").alias("locations"),
        F.count_distinct("_clean").alias("clean_locations"),
    )
    return per_buyer.where(F.col("locations") >= 2)


# ---------------------------------------------------------------- DuckDB references

_FACT = f"({ORDERS_CONSOLIDATED_SQL})"
_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

# DuckDB reference: status funnel of the raw snapshot.
ORDER_STATUS_FUNNEL_SQL = f"""
SELECT lower({_STRIP.format(c='order_status')}) AS status, count(*) AS row_count, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM shop_orders) AS share
FROM shop_orders GROUP BY 1
"""

_BUYER_ORDERS_SQL = f"""
SELECT o.*, c.customer_unique_id FROM ({CLEAN_ORDERS_SQL}) o
JOIN (SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM customers GROUP BY 1) c
  ON c.customer_id = o.customer_id WHERE c.customer_unique_id IS NOT NULL
"""

# DuckDB reference: share of repeat buyers.
REPEAT_BUYER_RATE_SQL = f"""
SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n >= 2) / count(*) END AS repeat_rate
FROM (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM ({_BUYER_ORDERS_SQL}) GROUP BY 1)
"""

# DuckDB reference: cohort retention.
MONTHLY_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_unique_id, year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
           FROM ({_BUYER_ORDERS_SQL}) WHERE order_purchase_timestamp IS NOT NULL),
c AS (SELECT customer_unique_id, min(m) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT printf('%04d-%02d', c.cohort // 12, c.cohort % 12 + 1) AS cohort_month, CAST(a.m - c.cohort AS INTEGER) AS months_since,
  s.cohort_size, count(*) AS active_buyers, count(*) / s.cohort_size AS retention
FROM a JOIN c USING (customer_unique_id) JOIN s ON s.cohort = c.cohort
GROUP BY c.cohort, a.m - c.cohort, s.cohort_size
"""

# DuckDB reference: RFM scores.
RFM_SEGMENTS_SQL = f"""
WITH r AS (SELECT * FROM {_FACT} WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
b AS (SELECT customer_unique_id AS buyer_id,
        (epoch_us((SELECT max(order_purchase_timestamp) FROM r)) - epoch_us(max(order_purchase_timestamp))) / 86400000000.0 AS recency_days,
        count(DISTINCT order_id) AS frequency, coalesce(sum(price + freight_value), 0) AS monetary
      FROM r GROUP BY 1)
SELECT buyer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM b
"""

# DuckDB reference: buyer lifetime value.
BUYER_LIFETIME_VALUE_SQL = f"""
SELECT customer_unique_id AS buyer_id, count(DISTINCT order_id) AS orders,
  coalesce(sum(price + freight_value), 0) AS revenue,
  min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
  CASE WHEN count(DISTINCT order_purchase_timestamp) > 1 THEN
    (epoch_us(max(order_purchase_timestamp)) - epoch_us(min(order_purchase_timestamp))) / 86400000000.0
    / (count(DISTINCT order_purchase_timestamp) - 1) END AS avg_gap_days
FROM {_FACT} WHERE customer_unique_id IS NOT NULL GROUP BY 1
"""
