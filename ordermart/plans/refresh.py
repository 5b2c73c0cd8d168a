"""Layer refreshes: bronze landing, silver and gold rebuilds, exports and
rewrites. Every stage replaces its tables in full, so rerunning a stage after a
stop at any point gives the same rows (apart from bronze stamps)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.columns import month_text, packed_id, unpacked_id
from ordermart.operators import facts, marts, quality, reports
from ordermart.sources.export import csv_export_file
from ordermart.sources.raw import BRONZE_NAMES, read_raw
from ordermart.sources.tables import (
    Warehouse,
    drop_audit_column,
    row_counts,
    stamp_ingestion,
    table_overwrite,
    table_overwrite_schema,
    table_scan,
)

SILVER_TABLES = ("orders_consolidated", "payments_summary")
GOLD_TABLES = ("customer_summary", "product_summary", "seller_summary")

# Up to so many sellers (some 50 MB) are given to every task, which saves sorting all order lines by seller.
FEW_SELLERS = 500_000

# File name of each mart's CSV export.
EXPORT_FILES = {
    "customer_summary": "gold_customer_summary_export.csv",
    "product_summary": "gold_product_summary_export.csv",
    "seller_summary": "gold_seller_summary_export.csv",
}


def raw_sources(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The seven raw sources of ``folder`` by bronze name, read with their
    declared column types."""
    return {bronze: read_raw(spark, folder, source, fmt) for bronze, source in BRONZE_NAMES.items()}


def bronze_ingest(sources: Mapping[str, DataFrame], warehouse: Warehouse, at: str | None = None) -> list[tuple[str, int]]:
    """Land each source unchanged as a stamped bronze table, one after another,
    replacing the previous copy; a failing source stops the job with earlier
    tables written. Returns ``(table_name, rows written)`` per table."""
    counts = []
    for name, df in sources.items():
        rows = table_overwrite(stamp_ingestion(df, at), warehouse.path("bronze", name), warehouse.fmt)
        counts.append((name, rows))
    return counts


def control_totals(df: DataFrame) -> DataFrame:
    """One row: rows, NULLs over all columns, and characters over all text columns."""
    texts = [name for name, kind in df.dtypes if kind == "string"]

    def total(values):
        return F.coalesce(F.sum(sum(values, F.lit(0).cast("bigint"))), F.lit(0))

    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        total([F.col(name).isNull().cast("bigint") for name in df.columns]).alias("null_values"),
        total([F.coalesce(F.length(name), F.lit(0)) for name in texts]).alias("text_characters"),
    )


def csv_bronze_ingest(spark: SparkSession, folder: str, warehouse: Warehouse, at: str | None = None) -> DataFrame:
    """Land the seven sources from the headed CSV exports in ``folder`` and return the
    control totals of every stored table, to hold against those of the exporting system."""
    landed = bronze_ingest(raw_sources(spark, folder, "csv"), warehouse, at)
    totals = [control_totals(read_bronze(spark, warehouse, name)).select(F.lit(name).alias("table_name"), "*") for name, _ in landed]
    return reduce(DataFrame.unionByName, totals)


def read_bronze(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """A bronze table without its ingestion stamp."""
    return drop_audit_column(table_scan(spark, warehouse.path("bronze", name), warehouse.fmt))


def silver_refresh(spark: SparkSession, warehouse: Warehouse) -> list[tuple[str, int]]:
    """Rebuild and store the fact table and the payment summary from bronze."""
    def b(name: str) -> DataFrame:
        return read_bronze(spark, warehouse, name)

    few_sellers = b("sellers").count() <= FEW_SELLERS
    fact = facts.rebuilt_fact(b("orders"), b("order_items"), b("customers"), b("products"), b("sellers"), few_sellers)
    counts = [("orders_consolidated", table_overwrite(fact, warehouse.path("silver", "orders_consolidated"), warehouse.fmt))]
    summary = facts.payments_summary(b("payments"))
    counts.append(("payments_summary", table_overwrite(summary, warehouse.path("silver", "payments_summary"), warehouse.fmt)))
    return counts


def gold_refresh(spark: SparkSession, warehouse: Warehouse) -> list[tuple[str, int]]:
    """Rebuild and store the three marts from the stored fact table and the
    bronze reviews. Only the customer mart may change its stored schema.

    Ids are packed while rows move between tasks, as they are most of what the marts read."""
    fact = facts.with_ids(table_scan(spark, warehouse.path("silver", "orders_consolidated"), warehouse.fmt), packed_id)
    reviews = facts.with_ids(read_bronze(spark, warehouse, "reviews"), packed_id)
    customers, sellers = (facts.with_ids(mart(fact, reviews), unpacked_id) for mart in (marts.customer_summary, marts.seller_summary))

    def path(name: str) -> str:
        return warehouse.path("gold", name)

    return [
        ("customer_summary", table_overwrite_schema(customers, path("customer_summary"), warehouse.fmt)),
        ("product_summary", table_overwrite(marts.product_summary(fact), path("product_summary"), warehouse.fmt)),
        ("seller_summary", table_overwrite(sellers, path("seller_summary"), warehouse.fmt)),
    ]


def stored_summary(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The headline figures of the stored marts, without computing them again."""
    return reports.executive_summary(*[table_scan(spark, warehouse.path("gold", name), warehouse.fmt) for name in GOLD_TABLES])


@dataclass
class RefreshRun:
    """Outcome of a full refresh: rows written per layer and table, and the
    stages that failed with their errors."""

    written: list[tuple[str, str, int]] = field(default_factory=list)
    failed: dict[str, BaseException] = field(default_factory=dict)

    @property
    def succeeded(self) -> bool:
        return not self.failed


class RefreshFailed(RuntimeError):
    """A full refresh ran every stage but at least one failed."""

    def __init__(self, run: RefreshRun):
        super().__init__(f"refresh stages failed: {', '.join(run.failed)}")
        self.run = run


def run_full_refresh(
    spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: Warehouse, at: str | None = None
) -> RefreshRun:
    """Run bronze, silver and gold in order. A failed stage is recorded and the
    later stages still run on whatever tables are stored."""
    run = RefreshRun()
    stages = (
        ("bronze", lambda: bronze_ingest(sources, warehouse, at)),
        ("silver", lambda: silver_refresh(spark, warehouse)),
        ("gold", lambda: gold_refresh(spark, warehouse)),
    )
    for layer, stage in stages:
        try:
            run.written.extend((layer, name, rows) for name, rows in stage())
        except Exception as err:  # recorded; the run fails once every stage has run
            run.failed[layer] = err
    return run


def full_refresh(
    spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: Warehouse, at: str | None = None
) -> DataFrame:
    """Full refresh report ``(layer, table_name, row_count)``; raises
    :class:`RefreshFailed` after all stages ran if any stage failed."""
    run = run_full_refresh(spark, sources, warehouse, at)
    if not run.succeeded:
        raise RefreshFailed(run)
    return spark.createDataFrame(run.written, "layer string, table_name string, row_count bigint")


def guarded_refresh(
    spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: Warehouse, at: str | None = None
) -> DataFrame:
    """Land bronze, evaluate every data-quality rule on it, and rebuild silver
    and gold only when all pass; otherwise their stored tables stay as they are.

    Returns one row (stage, item, status, row_count) for each table, written or
    skipped, and for each rule, passed or failed with its number of failed rows."""
    report = [("bronze", name, "written", rows) for name, rows in bronze_ingest(sources, warehouse, at)]
    landed = (read_bronze(spark, warehouse, name) for name in ("orders", "payments", "reviews"))
    rules = quality.data_quality_report(*landed).collect()
    report += [("rule", f"{r.table_name}.{r.rule}", "failed" if r.failed_rows else "passed", r.failed_rows) for r in rules]
    for stage, refresh, tables in (("silver", silver_refresh, SILVER_TABLES), ("gold", gold_refresh, GOLD_TABLES)):
        if any(r.failed_rows for r in rules):
            report += [(stage, name, "skipped", None) for name in tables]
        else:
            report += [(stage, name, "written", rows) for name, rows in refresh(spark, warehouse)]
    return spark.createDataFrame(report, "stage string, item string, status string, row_count bigint")


def export_marts(spark: SparkSession, warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Export each stored mart as one headed CSV file under its own name."""
    rows = []
    for name, file_name in EXPORT_FILES.items():
        mart = table_scan(spark, warehouse.path("gold", name), warehouse.fmt)
        rows.append((name, file_name, csv_export_file(mart, export_dir, file_name)))
    return spark.createDataFrame(rows, "table_name string, file_name string, row_count bigint")


def store_quarantine(payments: DataFrame, warehouse: Warehouse) -> list[tuple[str, int]]:
    """Write valid payments and the quarantine as two silver tables; every input
    row lands in exactly one of them."""
    valid, quarantine = quality.split_payments(payments)
    return [
        ("payments_valid", table_overwrite(valid, warehouse.path("silver", "payments_valid"), warehouse.fmt)),
        ("payments_quarantine", table_overwrite(quarantine, warehouse.path("silver", "payments_quarantine"), warehouse.fmt)),
    ]


# Columns of the clustered fact layout.
CLUSTERED_COLUMNS = (
    "order_id", "order_item_id", "seller_id", "product_id", "customer_id", "customer_state",
    "order_purchase_timestamp", "price", "freight_value",
)


def clustered_fact_rewrite(fact: DataFrame, path: str, files: int | None = None, fmt: str = "parquet") -> int:
    """Rewrite fact rows partitioned by purchase month (``YYYY-MM``) and ordered
    by customer state within each month, in few large files.

    Rows are range-partitioned on (month, state, order): a month or state with
    many rows spreads over several tasks and files while a small one stays in
    one, and each task sorts its slice, so a reader filtering on a month prunes to that month's folder
    and finds states clustered. Replaces the previous layout in full."""
    n = files or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        fact.select(*CLUSTERED_COLUMNS, month_text("order_purchase_timestamp").alias("purchase_month"))
        .repartitionByRange(n, "purchase_month", "customer_state", "order_id")
        .sortWithinPartitions("purchase_month", "customer_state")
    )
    return table_overwrite(laid_out, path, fmt, allow_schema_change=True, partition_by=["purchase_month"])


CLUSTERED_SCHEMA = (
    "order_id string, order_item_id int, seller_id string, product_id string, customer_id string, "
    "customer_state string, order_purchase_timestamp timestamp, price double, freight_value double, "
    "purchase_month string"
)


def read_clustered_fact(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The clustered fact table; the partition column is declared as text so
    month folders are never read as dates."""
    return spark.read.schema(CLUSTERED_SCHEMA).format(fmt).load(path)
