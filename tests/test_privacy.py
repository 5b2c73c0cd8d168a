"""Erased buyers leave no trace, also after a stop; sellers see their own lines and no buyers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_of, same_rows
from ordermart import jobs
from ordermart.operators.facts import ORDERS_CONSOLIDATED_SQL
from ordermart.plans import privacy, refresh
from ordermart.sources.raw import RawTables
from ordermart.sources.tables import Warehouse

# Rows that remain in each source after the buyers whose id ends in 0 are erased.
REMAINING_SQL = """
WITH a AS (SELECT customer_id FROM customers WHERE customer_unique_id LIKE '%0' AND customer_id IS NOT NULL),
o AS (SELECT order_id FROM shop_orders WHERE customer_id IN (FROM a) AND order_id IS NOT NULL)
SELECT 'customers', count(*) FROM customers WHERE customer_unique_id NOT LIKE '%0' OR customer_unique_id IS NULL
UNION ALL SELECT 'orders', count(*) FROM shop_orders WHERE coalesce(customer_id NOT IN (FROM a), true) AND coalesce(order_id NOT IN (FROM o), true)
UNION ALL SELECT 'order_items', count(*) FROM order_items WHERE coalesce(order_id NOT IN (FROM o), true)
UNION ALL SELECT 'payments', count(*) FROM payments WHERE coalesce(order_id NOT IN (FROM o), true)
UNION ALL SELECT 'reviews', count(*) FROM reviews WHERE coalesce(order_id NOT IN (FROM o), true)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erasure_is_completed_after_a_stop(spark, tmp_path, monkeypatch, scale):
    folder, warehouse = data_dir(scale), Warehouse(str(tmp_path))
    refresh.full_refresh(spark, refresh.raw_sources(spark, folder), warehouse)
    buyers = RawTables(spark, folder).customers.where(F.col("customer_unique_id").endswith("0"))
    write = privacy.table_overwrite

    def stop(df, path, *rest, **options):
        if path.endswith("bronze/orders"):
            os.remove(f"{path}/_SUCCESS")  # as if the write had begun to replace the table
            raise InterruptedError
        return write(df, path, *rest, **options)

    monkeypatch.setattr(privacy, "table_overwrite", stop)
    with pytest.raises(InterruptedError):
        privacy.erase_buyers(spark, warehouse, buyers)
    monkeypatch.undo()
    report = {(row.layer, row.table_name): (row.rows_before, row.rows_after) for row in privacy.erase_buyers(spark, warehouse, buyers).collect()}
    assert len(report) == 12
    for name, rows in duck(folder).execute(REMAINING_SQL).fetchall():
        assert report["bronze", name][1] == rows, name
    again = {(row.layer, row.table_name): (row.rows_before, row.rows_after) for row in privacy.erase_buyers(spark, warehouse, buyers).collect()}
    assert again == {table: (after, after) for table, (_, after) in report.items()}


def test_rows_that_stay_are_not_sorted_by_what_is_erased(spark, tmp_path, monkeypatch):
    rows = [(f"{n % 500}" if n % 7 else None, n) for n in range(5000)]
    spark.createDataFrame(rows, "id string, n int").write.parquet(f"{tmp_path}/table")
    table, ids = spark.read.parquet(f"{tmp_path}/table"), spark.createDataFrame([("3",), ("44",), ("none",)], "id string")
    joins = privacy.rows_without(table, ids, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert joins.count("rightHint=(strategy=broadcast)") == 2
    for marks in (privacy.MARKS, 1, 5):  # with few marks, ids that stay share one with an erased id
        monkeypatch.setattr(privacy, "MARKS", marks)
        assert rows_of(privacy.rows_without(table, ids, "id")) == rows_of(table.where("id IS NULL OR id NOT IN ('3', '44')"))
        assert rows_of(privacy.rows_with(table, ids, "id")) == rows_of(table.where("id IN ('3', '44')"))


def test_shares_hold_all_lines_and_no_buyers(spark, small):
    found = rows_of(jobs.seller_shares(spark, small))
    want = duck(small).execute(f"SELECT seller_id, count(*), count(DISTINCT order_id), coalesce(sum(price + freight_value), 0) FROM ({ORDERS_CONSOLIDATED_SQL}) GROUP BY 1 ORDER BY 1").fetchall()
    assert len(found) == len(want) and same_rows(found, want) == []
    seller, lines = want[0][:2]
    share = spark.read.parquet(f"{jobs.workspace(spark, small, 'layers')}/shares/share={seller}")
    assert share.count() == lines and share.where(F.col("seller_id") != seller).isEmpty()
    assert not set(share.columns) & set(privacy.BUYER_COLUMNS) and "customer_state" in share.columns


def test_totals_of_shares_do_not_open_every_share(spark, small):
    files = jobs.seller_shares(spark, small).inputFiles()
    assert files and not any("/shares/" in name for name in files)
