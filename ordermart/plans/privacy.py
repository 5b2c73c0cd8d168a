"""Erasing buyers from all stored tables, and sharing order lines with sellers without telling who bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.columns import line_revenue
from ordermart.plans import refresh
from ordermart.sources.raw import BRONZE_NAMES
from ordermart.sources.tables import Warehouse, is_complete, table_overwrite, table_scan

#: Fact columns that identify a buyer.
BUYER_COLUMNS = ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city")


#: How many marks ids are hashed to. Every task holds the marks of all erased ids, so this bounds its memory.
MARKS = 1 << 24


class ErasureIncomplete(RuntimeError):
    """A stored table still holds an erased buyer, account or order."""


def _marked(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Rows whose ``key`` shares its mark with one of ``ids`` (``left_semi``) or with none (``left_anti``)."""
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS))
    marks = ids.select(mark.alias("_mark")).distinct()
    return rows.withColumn("_mark", mark).join(F.broadcast(marks), "_mark", how).drop("_mark")


def rows_with(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``ids``. Only rows that share a mark with an id move between tasks."""
    return _marked(rows, ids, key, "left_semi").join(ids, key, "left_semi").select(*rows.columns)


def rows_without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` isn't in ``ids``, NULL included. Those that share no mark with an id stay where they are read."""
    doubtful = _marked(rows, ids, key, "left_semi").join(ids, key, "left_anti").select(*rows.columns)
    return _marked(rows, ids, key, "left_anti").unionByName(doubtful)


def _replace_with_rest(spark: SparkSession, warehouse: Warehouse, name: str, **erased: DataFrame) -> None:
    """Remove the rows of a bronze table that hold an erased id in one of the columns named.

    The remaining rows are first stored aside. A table that isn't complete was being
    replaced when an earlier erasure stopped; what that one had stored aside is then the table."""
    path, aside = warehouse.path("bronze", name), f"{warehouse.root}/remaining/{name}"
    if is_complete(spark, path):
        rest = table_scan(spark, path, warehouse.fmt)
        for key, ids in erased.items():
            rest = rows_without(rest, ids, key)
        table_overwrite(rest, aside, warehouse.fmt)
    table_overwrite(table_scan(spark, aside, warehouse.fmt), path, warehouse.fmt)


def _sizes(spark: SparkSession, warehouse: Warehouse) -> dict[tuple[str, str], int]:
    tables = [("bronze", name) for name in BRONZE_NAMES] + [("silver", name) for name in refresh.SILVER_TABLES] + [("gold", name) for name in refresh.GOLD_TABLES]
    return {table: table_scan(spark, warehouse.path(*table), warehouse.fmt).count() if is_complete(spark, warehouse.path(*table)) else 0 for table in tables}


def erase_buyers(spark: SparkSession, warehouse: Warehouse, buyers: DataFrame) -> DataFrame:
    """Erase ``buyers`` (customer_unique_id) with their accounts and orders from all stored tables.

    Lines, payments and reviews go before the orders that lead to them, and accounts go
    last, so an erasure that was stopped finds the rest when it runs again. Silver and
    gold are then rebuilt, and every table is checked. Returns rows before and after for each table."""
    before = _sizes(spark, warehouse)

    def bronze(name: str) -> DataFrame:
        # A stopped erasure may have left a table half replaced; the rows put aside are then whole.
        path = warehouse.path("bronze", name)
        return table_scan(spark, path if is_complete(spark, path) else f"{warehouse.root}/remaining/{name}", warehouse.fmt)

    buyers = buyers.select("customer_unique_id").dropna().distinct().checkpoint()
    accounts = rows_with(bronze("customers"), buyers, "customer_unique_id").select("customer_id").dropna().distinct().checkpoint()
    orders = rows_with(bronze("orders"), accounts, "customer_id").select("order_id").dropna().distinct().checkpoint()
    for name in ("order_items", "payments", "reviews"):
        _replace_with_rest(spark, warehouse, name, order_id=orders)
    # Orders without an id are only known by their account.
    _replace_with_rest(spark, warehouse, "orders", order_id=orders, customer_id=accounts)
    _replace_with_rest(spark, warehouse, "customers", customer_unique_id=buyers)
    refresh.silver_refresh(spark, warehouse)
    refresh.gold_refresh(spark, warehouse)
    after = _sizes(spark, warehouse)
    erased = {"customer_unique_id": buyers, "customer_id": accounts, "order_id": orders}
    for table in after:
        stored = table_scan(spark, warehouse.path(*table), warehouse.fmt)
        keys = {"customer_id": buyers.withColumnRenamed("customer_unique_id", "customer_id")} if table == ("gold", "customer_summary") else erased
        for key in keys.keys() & set(stored.columns):
            if not rows_with(stored, keys[key], key).isEmpty():
                raise ErasureIncomplete(f"{'.'.join(table)} still holds an erased {key}")
    return spark.createDataFrame([(*table, before[table], after[table]) for table in after], "layer string, table_name string, rows_before bigint, rows_after bigint")


def publish_seller_shares(spark: SparkSession, warehouse: Warehouse, path: str) -> DataFrame:
    """Store each seller's lines of the stored fact table in a folder of their own (``share=<seller_id>``) under ``path``.

    Columns that identify buyers are left out. All shares are replaced, so a seller
    without lines has none. A large seller's lines are written by several tasks.
    Returns lines, orders and revenue of each share, counted on the fact table: with many
    sellers, to open every folder again would take longer than to write them."""
    fact = table_scan(spark, warehouse.path("silver", "orders_consolidated"), warehouse.fmt).drop(*BUYER_COLUMNS)
    spread = fact.withColumn("share", F.col("seller_id")).repartitionByRange("share", "order_id")
    table_overwrite(spread, path, warehouse.fmt, partition_by=["share"], allow_schema_change=True)
    return fact.groupBy("seller_id").agg(
        F.count("*").alias("row_count"), F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("revenue"))
