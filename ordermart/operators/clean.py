"""Cleaning of the raw order snapshot.

Steps run in a fixed order, because moving the status filter above the
deduplication changes which orders survive: drop rows without order or
customer, keep one row per order, keep delivered and shipped orders, then parse
the milestones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from ordermart.functions.columns import KEPT_STATUSES, MILESTONES, parse_wall_clock


def require_keys(df: DataFrame, keys: Iterable[str] = ("order_id", "customer_id")) -> DataFrame:
    """Keep rows whose every key column is not NULL (pushed down to the scan)."""
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    return df


def dedup_by_key(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Keep one row per ``key``: the smallest by all other columns in table
    order, compared as values with NULL first.

    The choice is repeatable under any partitioning, and, being a ``min``
    aggregate, it is combined map-side before the shuffle, so an order repeated
    on millions of rows costs one row per map task, not one giant group."""
    others = [c for c in df.columns if c != key]
    kept = df.groupBy(key).agg(F.min(F.struct(*others)).alias("_kept"))
    return kept.select(*[F.col(key) if c == key else F.col(f"_kept.{c}").alias(c) for c in df.columns])


def filter_status(df: DataFrame, values: Iterable[str] = KEPT_STATUSES, column: str = "order_status") -> DataFrame:
    """Keep rows whose status is exactly one of ``values``: case and white space
    matter, NULL is dropped."""
    return df.where(F.col(column).isin(*values))


def parse_timestamps(df: DataFrame, columns: Iterable[str] = MILESTONES) -> DataFrame:
    """Turn milestone columns into timestamps in place. Text is parsed with
    :func:`parse_wall_clock` (bad text becomes NULL, the row stays); dates and
    zone-less timestamps are cast; timestamps are left alone."""
    changes = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        t = types[c]
        if isinstance(t, StringType):
            changes[c] = parse_wall_clock(c)
        elif isinstance(t, (DateType, TimestampNTZType)):
            changes[c] = F.col(c).cast("timestamp")
    return df.withColumns(changes) if changes else df


def clean_orders(
    orders: DataFrame,
    keys: Iterable[str] = ("order_id", "customer_id"),
    dedup_key: str = "order_id",
    statuses: Iterable[str] = KEPT_STATUSES,
    milestones: Iterable[str] = MILESTONES,
) -> DataFrame:
    """Cleaned orders: required keys, one row per order, kept statuses, parsed
    milestones, in that order. Other columns pass through unchanged."""
    return (
        orders.transform(require_keys, keys)
        .transform(dedup_by_key, dedup_key)
        .transform(filter_status, statuses)
        .transform(parse_timestamps, milestones)
    )


def deduplicated_orders(orders: DataFrame) -> DataFrame:
    """Orders after the key filter and deduplication, before the status filter,
    with raw milestone text: the base that change-feed merges start from."""
    return orders.transform(require_keys).transform(dedup_by_key)


# DuckDB reference: text -> timestamp as parse_wall_clock does it.
def wall_clock_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d')) END"
    )


_MILESTONES_SQL = ", ".join(f"{wall_clock_sql(m)} AS {m}" for m in MILESTONES)
_SURVIVOR_ORDER_SQL = ", ".join(
    f"{c} NULLS FIRST" for c in ("customer_id", "order_status", *MILESTONES)
)

# DuckDB reference: the deduplicated snapshot before the status filter, raw text.
DEDUPLICATED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, {", ".join(MILESTONES)}
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_SURVIVOR_ORDER_SQL}) AS rn
  FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
) WHERE rn = 1
"""

# DuckDB reference: cleaned orders.
CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, {_MILESTONES_SQL}
FROM ({DEDUPLICATED_ORDERS_SQL})
WHERE order_status IN ('delivered', 'shipped')
"""
