"""Order change feed: latest versions and merging into the cleaned orders.

A version is newer when its ``updated_at`` is greater, then its ``landed_at``;
so a version that lands late never displaces a newer one, and merging the same
feed twice, or in parts in any order, gives the same state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.columns import KEPT_STATUSES, MILESTONES, parse_wall_clock, status_text
from ordermart.operators.clean import DEDUPLICATED_ORDERS_SQL, deduplicated_orders, parse_timestamps, wall_clock_sql

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *MILESTONES)
VERSION_COLUMNS = ("updated_at", "landed_at")


def latest_versions(updates: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per non-NULL key: the greatest ``(updated_at, landed_at)``; rows
    tied on both are ordered by their other values, so exact repeats are one row
    and the choice is repeatable. NULL versions rank lowest. A ``max`` over a
    struct is combined map-side, so a key with many versions stays cheap."""
    others = [c for c in updates.columns if c not in (key, *VERSION_COLUMNS)]
    newest = (
        updates.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*VERSION_COLUMNS, *others)).alias("_v"))
    )
    return newest.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in updates.columns])


def latest_order_versions(updates: DataFrame) -> DataFrame:
    """Newest version of every order in the change feed, text unparsed."""
    return latest_versions(updates)


def order_status_history(updates: DataFrame) -> DataFrame:
    """Periods in which an order had one status, from its versions by ``updated_at``.

    Of versions with the same ``updated_at``, the one that landed last counts. A period
    ends where the next begins; the last one is open (``valid_to`` NULL)."""
    versions = updates.where(F.col("order_id").isNotNull()).groupBy("order_id", "updated_at").agg(
        F.max(F.struct("landed_at", status_text().alias("status")))["status"].alias("status")
    )
    in_time = Window.partitionBy("order_id").orderBy("updated_at")
    begins = ~F.col("status").eqNullSafe(F.col("before")) | (F.col("place") == 1)
    periods = versions.select("*", F.lag("status").over(in_time).alias("before"), F.row_number().over(in_time).alias("place")).where(begins)
    return periods.select("order_id", "status", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_time).alias("valid_to"))


#: Status that an order has from each milestone on.
MILESTONE_STATUSES = {
    "order_purchase_timestamp": "created", "order_approved_at": "approved",
    "order_delivered_carrier_date": "shipped", "order_delivered_customer_date": "delivered",
}


def status_changes(shop_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """All known status changes: order_id, ``status``, ``changed_at`` and their ``weight`` among changes at the same time.

    The feed counts more than the snapshot's milestones, and what landed last most."""
    reached = F.array(*[
        F.struct(parse_wall_clock(milestone).alias("changed_at"), F.lit(place).alias("source"), F.lit(None).cast("timestamp").alias("landed_at"), F.lit(status).alias("status"))
        for place, (milestone, status) in enumerate(MILESTONE_STATUSES.items())
    ])
    snapshot = shop_orders.select("order_id", F.inline(reached))
    feed = updates.select("order_id", F.col("updated_at").alias("changed_at"), F.lit(len(MILESTONE_STATUSES)).alias("source"), "landed_at", status_text().alias("status"))
    found = snapshot.unionByName(feed).where("order_id IS NOT NULL AND changed_at IS NOT NULL").distinct()
    return found.select("order_id", "status", "changed_at", F.struct("source", "landed_at", "status").alias("weight"))


def review_order_status(reviews: DataFrame, shop_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """The status that each reviewed order had when the review was written, and since when.

    An as-of join: reviews and status changes of an order are sorted by time together, and
    every review takes the latest change at or before it. Reviews without a time, or
    written before any change, have none."""
    changes = status_changes(shop_orders, updates).select("order_id", F.col("changed_at").alias("at"), "weight", F.struct("status", "changed_at").alias("change"))
    written = reviews.select("order_id", parse_wall_clock("review_creation_date").alias("at"), F.struct("review_id").alias("review"))
    both = changes.unionByName(written, allowMissingColumns=True)
    sofar = Window.partitionBy("order_id").orderBy("at", F.col("review").isNotNull(), "weight").rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("last", F.last("change", ignorenulls=True).over(sofar)).where("review IS NOT NULL")
    return matched.select("review.review_id", "order_id", F.col("at").alias("reviewed_at"), "last.status", "last.changed_at")


def base_state(base: DataFrame) -> DataFrame:
    """Snapshot orders as a state with no feed version (NULL version columns)."""
    return base.select(*ORDER_COLUMNS).withColumns(
        {c: F.lit(None).cast("timestamp") for c in VERSION_COLUMNS}
    )


def order_state(base: DataFrame, updates: DataFrame) -> DataFrame:
    """State of every order: its newest feed version with non-NULL order and
    customer, else its base row (``updated_at`` and ``landed_at`` NULL).
    Statuses are not filtered, so later feeds can still replace any order."""
    candidates = latest_versions(updates.where(F.col("customer_id").isNotNull()))
    base_rows = base.select(*ORDER_COLUMNS).join(candidates.select("order_id"), "order_id", "left_anti")
    return candidates.select(*ORDER_COLUMNS, *VERSION_COLUMNS).unionByName(
        base_rows.withColumn("updated_at", F.lit(None).cast("timestamp")).withColumn(
            "landed_at", F.lit(None).cast("timestamp")
        )
    )


def merge_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply more feed rows to a stored state: per order, the newest of the
    stored version and the new candidates; base rows lose to any candidate."""
    candidates = updates.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        *ORDER_COLUMNS, *VERSION_COLUMNS
    )
    return latest_versions(state.unionByName(candidates))


def kept_orders(state: DataFrame) -> DataFrame:
    """Orders whose current status is kept, milestones parsed, with ``updated_at``."""
    return (
        state.where(F.col("order_status").isin(*KEPT_STATUSES))
        .transform(parse_timestamps)
        .select(*ORDER_COLUMNS, "updated_at")
    )


def upsert_order_updates(shop_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Cleaned orders after merging the change feed by key."""
    return kept_orders(order_state(deduplicated_orders(shop_orders), updates))


# ---------------------------------------------------------------- DuckDB references

_REST = ", ".join(f"{c} DESC NULLS LAST" for c in ("customer_id", "order_status", *MILESTONES))

# DuckDB reference: newest version per order.
LATEST_ORDER_VERSIONS_SQL = f"""
SELECT order_id, customer_id, order_status, {", ".join(MILESTONES)}, updated_at, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, {_REST}) AS rn
  FROM order_updates WHERE order_id IS NOT NULL) WHERE rn = 1
"""

# DuckDB reference: cleaned orders merged with the change feed.
UPSERT_ORDER_UPDATES_SQL = f"""
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, {_REST}) AS rn
    FROM order_updates WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) WHERE rn = 1),
b AS ({DEDUPLICATED_ORDERS_SQL}),
s AS (
  SELECT order_id, customer_id, order_status, {", ".join(MILESTONES)}, updated_at FROM c
  UNION ALL
  SELECT order_id, customer_id, order_status, {", ".join(MILESTONES)}, CAST(NULL AS TIMESTAMPTZ) FROM b
  WHERE order_id NOT IN (SELECT order_id FROM c))
SELECT order_id, customer_id, order_status, {", ".join(f"{wall_clock_sql(m)} AS {m}" for m in MILESTONES)}, updated_at
FROM s WHERE order_status IN ('delivered', 'shipped')
"""

# DuckDB reference: periods of each order's status.
ORDER_STATUS_HISTORY_SQL = """
WITH v AS (
  SELECT order_id, updated_at, max({'landed': landed_at, 'status': lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g'))}).status AS status
  FROM order_updates WHERE order_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at) AS before FROM v)
SELECT order_id, status, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
FROM p WHERE status IS DISTINCT FROM before
"""

# DuckDB reference: status of the order when its review was written.
REVIEW_ORDER_STATUS_SQL = f"""
WITH e AS (
  SELECT order_id, updated_at AS at, {{'source': 4, 'landed': landed_at, 'status': lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g'))}} AS w FROM order_updates
  {" ".join(f"UNION ALL SELECT order_id, {wall_clock_sql(m)}, {{'source': {n}, 'landed': CAST(NULL AS TIMESTAMPTZ), 'status': '{s}'}} FROM shop_orders" for n, (m, s) in enumerate(MILESTONE_STATUSES.items()))}),
r AS (SELECT row_number() OVER () AS n, review_id, order_id, {wall_clock_sql("review_creation_date")} AS at FROM reviews),
b AS (SELECT r.n, max({{'at': e.at, 'w': e.w}}) AS last FROM r JOIN e ON e.order_id = r.order_id AND e.at <= r.at GROUP BY 1)
SELECT r.review_id, r.order_id, r.at AS reviewed_at, b.last.w.status AS status, b.last.at AS changed_at FROM r LEFT JOIN b USING (n)
"""
