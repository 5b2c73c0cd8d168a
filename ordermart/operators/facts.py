"""Silver tables: the order-line fact table and the payment summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import packed_id, packed_time, unpacked_id, unpacked_time
from ordermart.operators.clean import CLEAN_ORDERS_SQL, clean_orders


def join_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Expand orders to their lines; orders without lines and lines without a
    kept order drop out."""
    return orders.join(items, "order_id", "inner")


def join_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add buyer and location; lines of unknown customers drop out."""
    return df.join(customers, "customer_id", "inner")


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add product attributes; lines of unknown products stay with NULLs."""
    return df.join(products, "product_id", "left")


def join_sellers(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add seller location; lines of unknown sellers stay with NULLs."""
    return df.join(sellers, "seller_id", "left")


def sold_lines(orders_clean: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned orders with lines, buyer and product: the fact table before the
    seller's location is added."""
    return orders_clean.transform(join_items, items).transform(join_customers, customers).transform(join_products, products)


def with_seller_rows(per_seller: DataFrame, sellers: DataFrame, *columns: str) -> DataFrame:
    """Add seller ``columns`` to sums that are already combined per seller.

    Joining lines to sellers first would gather all lines of a large seller in one
    task. As in the fact table, ``revenue`` counts once for every row of its seller."""
    rows = sellers.groupBy("seller_id", *columns).agg(F.count("*").alias("_rows"))
    revenue = F.col("revenue") * F.coalesce("_rows", F.lit(1))
    return per_seller.join(rows, "seller_id", "left").withColumn("revenue", revenue).drop("_rows")


def orders_consolidated(
    orders_clean: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    lines_first: bool = False,
    few_sellers: bool = False,
) -> DataFrame:
    """Order-line fact table: cleaned orders with lines, buyer, product and seller.

    Two reducing inner joins run first, then two left joins. Keys are never
    deduplicated, so repeated rows in any input multiply lines. Spark chooses
    each join's algorithm: dimension sides that turn out small at run time are
    broadcast by adaptive execution, others are sort-merge joined, with skewed
    key partitions (a seller or product holding a large share of lines) split.

    With ``lines_first``, lines get product and seller, and orders their buyer, before the two meet.
    The rows are the same, as cleaned orders have one row each. That suits a build from all orders:
    lines are then sorted by product and seller while they are narrow, and of an order only its two
    ids are sorted by customer. For a few orders, it would work on many lines that drop out later.
    With ``few_sellers`` too, every task gets all sellers, and lines needn't be sorted by seller at all."""
    if lines_first:
        lines = items.transform(join_products, products)
        if not few_sellers:
            lines = lines.transform(join_sellers, sellers)
        buyers = orders_clean.select("order_id", "customer_id").transform(join_customers, customers).drop("customer_id")
        fact = orders_clean.join(buyers, "order_id").transform(join_items, lines)
        if few_sellers:
            fact = fact.transform(join_sellers, F.broadcast(sellers))
        return fact.select(*FACT_COLUMNS)
    return sold_lines(orders_clean, items, customers, products).transform(join_sellers, sellers)


def fact_from_sources(shop_orders, items, customers, products, sellers) -> DataFrame:
    """The fact table built straight from raw sources."""
    return orders_consolidated(clean_orders(shop_orders), items, customers, products, sellers)


ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id", "customer_unique_id")


def with_ids(df: DataFrame, change) -> DataFrame:
    """The table with ``change`` (:func:`packed_id` or :func:`unpacked_id`) made to each id column it has."""
    return df.withColumns({name: change(name) for name in ID_COLUMNS if name in df.columns})


def rebuilt_fact(shop_orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame, few_sellers: bool = False) -> DataFrame:
    """The fact table of all orders, with ids and shipping limits packed while rows move between tasks, as they are most of a line.

    An order's copies are compared by their customer's text, so that is packed after cleaning."""
    orders = clean_orders(shop_orders.withColumn("order_id", packed_id("order_id"))).withColumn("customer_id", packed_id("customer_id"))
    items = items.withColumn("shipping_limit_date", packed_time("shipping_limit_date"))
    others = [with_ids(df, packed_id) for df in (items, customers, products, sellers)]
    fact = orders_consolidated(orders, *others, lines_first=True, few_sellers=few_sellers)
    return with_ids(fact, unpacked_id).withColumn("shipping_limit_date", unpacked_time("shipping_limit_date"))


def payment_type_partials(payments: DataFrame) -> DataFrame:
    """Payments combined per (order, type): value, parts with a sequence number
    and rows. Partials of disjoint slices of payments can be combined again,
    which is how a stream keeps the summary current batch by batch."""
    return payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("value"),
        F.count("payment_sequential").alias("parts"),
        F.count(F.lit(1)).alias("rows"),
    )


def combine_payment_partials(partials: DataFrame) -> DataFrame:
    """Partials that may repeat an (order, type), as one row for each."""
    return partials.groupBy("order_id", "payment_type").agg(
        F.sum("value").alias("value"), F.sum("parts").alias("parts"), F.sum("rows").alias("rows")
    )


def summarize_payment_partials(partials: DataFrame) -> DataFrame:
    """Per order: total value, parts and the multiset of types as a sorted list,
    from (order, type) partials that may repeat a key across slices."""
    return _summarize(combine_payment_partials(partials))


def _summarize(per_type: DataFrame) -> DataFrame:
    typed = F.when(F.col("payment_type").isNotNull(), F.struct("payment_type", "rows"))
    summary = per_type.groupBy("order_id").agg(
        F.sum("value").alias("total_payment_value"),
        F.sum("parts").alias("payment_count"),
        F.collect_list(typed).alias("_types"),
    )
    types = F.sort_array(
        F.flatten(F.transform("_types", lambda t: F.array_repeat(t["payment_type"], t["rows"].cast("int"))))
    )
    return summary.select(
        "order_id",
        F.col("total_payment_value").cast("double").alias("total_payment_value"),
        F.col("payment_count").cast("bigint").alias("payment_count"),
        types.alias("payment_types"),
    )


def payments_summary(payments: DataFrame) -> DataFrame:
    """Per order id (NULL included): total paid, number of payment parts with a
    sequence number, and every non-NULL payment type, repeats kept, sorted.

    Rows are first combined per (order, type), so the list is built from a
    handful of (type, count) pairs per order; an order with a huge number of
    payment rows never holds them all in one aggregation buffer."""
    packed = payments.withColumn("order_id", packed_id("order_id"))
    return _summarize(payment_type_partials(packed)).withColumn("order_id", unpacked_id("order_id"))


# Columns of the fact table, in order.
FACT_COLUMNS = (
    "seller_id", "product_id", "customer_id", "order_id", "order_status",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
    "order_item_id", "shipping_limit_date", "price", "freight_value",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "product_category_name", "product_photos_qty", "product_weight_g",
    "seller_zip_code_prefix", "seller_city", "seller_state",
)


def fact_sql(orders_sql: str = CLEAN_ORDERS_SQL) -> str:
    """DuckDB reference of the fact table over cleaned orders given as SQL."""
    return f"""
SELECT i.seller_id, i.product_id, o.customer_id, o.order_id, o.order_status,
  o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
  o.order_delivered_customer_date, o.order_estimated_delivery_date,
  i.order_item_id, i.shipping_limit_date, i.price, i.freight_value,
  c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
  p.product_category_name, p.product_photos_qty, p.product_weight_g,
  s.seller_zip_code_prefix, s.seller_city, s.seller_state
FROM ({orders_sql}) o
JOIN order_items i ON i.order_id = o.order_id
JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
"""


# DuckDB reference: the order-line fact table.
ORDERS_CONSOLIDATED_SQL = fact_sql()

# DuckDB reference: the payment summary, types compared sorted.
PAYMENTS_SUMMARY_SQL = """
SELECT order_id,
  sum(payment_value) AS total_payment_value,
  count(payment_sequential) AS payment_count,
  coalesce(list_sort(list(payment_type) FILTER (WHERE payment_type IS NOT NULL)), []::VARCHAR[]) AS payment_types
FROM payments GROUP BY order_id
"""
