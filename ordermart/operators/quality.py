"""Data-quality rules, gates, quarantine and referential checks on raw tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import KNOWN_STATUSES, MILESTONES, VALID_SCORES, parse_wall_clock, strip_ws
from ordermart.operators.clean import CLEAN_ORDERS_SQL, wall_clock_sql


def order_rules() -> dict[str, F.Column]:
    """Orders that break a rule, by the rule's name."""
    milestones = [F.col(m).isNotNull() & parse_wall_clock(m).isNull() for m in MILESTONES]
    return {
        "order_id_not_null": F.col("order_id").isNull(),
        "customer_id_not_null": F.col("customer_id").isNull(),
        "milestones_parse": reduce(or_, milestones),
        "status_known": ~F.coalesce(F.col("order_status").isin(*KNOWN_STATUSES), F.lit(False)),
    }


def payment_rules() -> dict[str, F.Column]:
    """Payments that break a rule, by the rule's name."""
    return {
        "order_id_not_null": F.col("order_id").isNull(),
        "payment_value_non_negative": F.col("payment_value").isNull() | (F.col("payment_value") < 0),
    }


def review_rules() -> dict[str, F.Column]:
    """Reviews that break a rule, by the rule's name."""
    return {"score_in_range": ~F.coalesce(strip_ws("review_score").isin(*VALID_SCORES), F.lit(False))}


def _rules(df: DataFrame, table: str, rules: dict) -> DataFrame:
    """One pass over ``df`` counting the rows that break each rule, unpivoted to
    one row per rule."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_checked"),
        *[F.count_if(broken).alias(name) for name, broken in rules.items()],
    )
    return counts.unpivot("_checked", list(rules), "rule", "failed_rows").select(
        F.lit(table).alias("table_name"), "rule", F.col("_checked").alias("checked_rows"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
    )


def data_quality_report(shop_orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows breaking each rule on raw orders, payments and reviews; each table
    is scanned once for its row-level rules, plus one grouped pass for order id
    uniqueness (combined map-side, so repeated ids never pile up in one task)."""
    orders = _rules(shop_orders, "shop_orders", order_rules())
    repeated = (
        shop_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("failed_rows"))
        .select(
            F.lit("shop_orders").alias("table_name"), F.lit("order_id_unique").alias("rule"),
            shop_orders.agg(F.count(F.lit(1))).scalar().alias("checked_rows"),
            F.col("failed_rows").cast("bigint").alias("failed_rows"),
        )
    )
    pays = _rules(payments, "payments", payment_rules())
    revs = _rules(reviews, "reviews", review_rules())
    return orders.unionByName(repeated).unionByName(pays).unionByName(revs)


def data_quality_gate(report: DataFrame) -> DataFrame:
    """One verdict per rule: passed when no row breaks it."""
    return report.select("table_name", "rule", (F.col("failed_rows") == 0).alias("passed"))


def split_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid payments and a quarantine of rows without order id or with a NULL
    or negative value, each with the first rule it breaks. Every input row lands
    in exactly one of the two."""
    rule = F.when(F.col("order_id").isNull(), "order_id_not_null").when(
        F.col("payment_value").isNull() | (F.col("payment_value") < 0), "payment_value_non_negative"
    )
    tagged = payments.withColumn("failed_rule", rule)
    valid = tagged.where(F.col("failed_rule").isNull()).drop("failed_rule")
    quarantine = tagged.where(F.col("failed_rule").isNotNull())
    return valid, quarantine


def _unmatched(rows: DataFrame, key: str, known: DataFrame, known_key: str, name: str) -> DataFrame:
    keys = known.select(F.col(known_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    orphans = rows.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return orphans.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys")
    ).select(F.lit(name).alias("check_name"), "row_count", "distinct_keys")


def orphan_key_report(
    shop_orders: DataFrame,
    order_updates: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Rows whose foreign key matches nothing, per check, with distinct keys.
    Known orders are ids seen in the snapshot or the change feed. Each check is
    an anti join against the distinct keys of the other side."""
    known = shop_orders.select("order_id").unionByName(order_updates.select("order_id"))
    checks = [
        _unmatched(items, "order_id", known, "order_id", "items_unknown_order"),
        _unmatched(items, "product_id", products, "product_id", "items_unknown_product"),
        _unmatched(items, "seller_id", sellers, "seller_id", "items_unknown_seller"),
        _unmatched(shop_orders, "customer_id", customers, "customer_id", "orders_unknown_customer"),
        _unmatched(payments, "order_id", known, "order_id", "payments_unknown_order"),
        _unmatched(reviews, "order_id", known, "order_id", "reviews_unknown_order"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def reviews_without_kept_orders(reviews: DataFrame, orders_clean: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Reviews no mart can use: their order is NULL or not a cleaned order;
    ``order_known`` tells whether the snapshot has the order at all."""
    unused = reviews.join(orders_clean.select("order_id"), "order_id", "left_anti")
    seen = shop_orders.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("_seen", F.lit(True))
    return unused.join(seen, "order_id", "left").select(
        "review_id", "order_id", "review_score", F.coalesce("_seen", F.lit(False)).alias("order_known")
    )


def orders_without_items(orders_clean: DataFrame, items: DataFrame) -> DataFrame:
    """Cleaned orders with no order line, which vanish from the fact table."""
    return orders_clean.join(items.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )


def duplicate_order_audit(shop_orders: DataFrame) -> DataFrame:
    """Order ids on two or more snapshot rows: copies, distinct versions (all
    columns as exact text, NULL equal to NULL) and their distinct statuses."""
    others = [c for c in shop_orders.columns if c != "order_id"]
    per_order = (
        shop_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*others)).alias("versions"),
            F.array_sort(F.collect_set("order_status")).alias("statuses"),
        )
    )
    return per_order.where(F.col("copies") >= 2)


# ---------------------------------------------------------------- DuckDB references

_KNOWN = ", ".join(f"'{s}'" for s in KNOWN_STATUSES)
_PARSE_BROKEN = " OR ".join(f"({m} IS NOT NULL AND ({wall_clock_sql(m)}) IS NULL)" for m in MILESTONES)
_SCORE_OK = "regexp_replace(review_score, '^\\s+|\\s+$', '', 'g') IN ('1', '2', '3', '4', '5')"

# DuckDB reference: rule violations per table.
DATA_QUALITY_REPORT_SQL = f"""
SELECT 'shop_orders' AS table_name, 'order_id_not_null' AS rule, count(*) AS checked_rows, count(*) FILTER (WHERE order_id IS NULL) AS failed_rows FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customer_id_not_null', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'milestones_parse', count(*), count(*) FILTER (WHERE {_PARSE_BROKEN}) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'status_known', count(*), count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN ({_KNOWN})) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_id_unique', (SELECT count(*) FROM shop_orders),
  coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT order_id, count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'payments', 'order_id_not_null', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM payments
UNION ALL SELECT 'payments', 'payment_value_non_negative', count(*), count(*) FILTER (WHERE payment_value IS NULL OR payment_value < 0) FROM payments
UNION ALL SELECT 'reviews', 'score_in_range', count(*), count(*) FILTER (WHERE review_score IS NULL OR NOT ({_SCORE_OK})) FROM reviews
"""

# DuckDB reference: the verdict per rule.
DATA_QUALITY_GATE_SQL = f"SELECT table_name, rule, failed_rows = 0 AS passed FROM ({DATA_QUALITY_REPORT_SQL})"

# DuckDB reference: quarantined payments.
QUARANTINE_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
  CASE WHEN order_id IS NULL THEN 'order_id_not_null' ELSE 'payment_value_non_negative' END AS failed_rule
FROM payments WHERE order_id IS NULL OR payment_value IS NULL OR payment_value < 0
"""

_KNOWN_ORDERS = "(SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL UNION SELECT order_id FROM order_updates WHERE order_id IS NOT NULL)"


def _orphans_sql(name: str, table: str, key: str, other: str, other_key: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys "
        f"FROM {table} t WHERE {key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {other} k WHERE k.{other_key} = t.{key})"
    )


# DuckDB reference: unmatched foreign keys.
ORPHAN_KEY_REPORT_SQL = " UNION ALL ".join(
    [
        _orphans_sql("items_unknown_order", "order_items", "order_id", _KNOWN_ORDERS, "order_id"),
        _orphans_sql("items_unknown_product", "order_items", "product_id", "products", "product_id"),
        _orphans_sql("items_unknown_seller", "order_items", "seller_id", "sellers", "seller_id"),
        _orphans_sql("orders_unknown_customer", "shop_orders", "customer_id", "customers", "customer_id"),
        _orphans_sql("payments_unknown_order", "payments", "order_id", _KNOWN_ORDERS, "order_id"),
        _orphans_sql("reviews_unknown_order", "reviews", "order_id", _KNOWN_ORDERS, "order_id"),
    ]
)

# DuckDB reference: reviews of orders that cleaning dropped or never saw.
REVIEWS_WITHOUT_KEPT_ORDERS_SQL = f"""
SELECT r.review_id, r.order_id, r.review_score,
  r.order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) IS TRUE AS order_known
FROM reviews r
WHERE r.order_id IS NULL OR r.order_id NOT IN (SELECT order_id FROM ({CLEAN_ORDERS_SQL}))
"""

# DuckDB reference: cleaned orders without lines.
ORDERS_WITHOUT_ITEMS_SQL = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM ({CLEAN_ORDERS_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""

# DuckDB reference: repeated order ids in the snapshot.
DUPLICATE_ORDER_AUDIT_SQL = """
SELECT order_id, count(*) AS copies,
  count(DISTINCT (customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                  order_delivered_customer_date, order_estimated_delivery_date)) AS versions,
  list_sort(list_distinct(list(order_status) FILTER (WHERE order_status IS NOT NULL))) AS statuses
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""
