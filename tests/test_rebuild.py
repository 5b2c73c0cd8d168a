"""A rebuild of the stored tables moves and stores little more than it must, and loses nothing by that."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from conftest import data_dir, rows_of
from ordermart.functions.columns import packed_id, packed_time, unpacked_id, unpacked_time
from ordermart.operators import facts
from ordermart.plans import refresh
from ordermart.sources.raw import RawTables
from ordermart.sources.tables import Warehouse

SOURCES = ("shop_orders", "order_items", "customers", "products", "sellers")

# Made up for the test: an id as the shop writes it, and texts that are close to one.
IDS = ["0f" * 16, "0F" * 16, "0f" * 15, "0f" * 17, "zz" * 16, "0123456789abcdef", "f", "", " ", "é" * 16, "\x00" * 16, None]


def test_packed_ids_stay_different_and_read_back(spark):
    ids = spark.createDataFrame([(one,) for one in IDS], "id string").withColumn("packed", packed_id("id"))
    rows = ids.withColumn("text", unpacked_id("packed")).collect()
    assert [row.text for row in rows] == IDS and len({row.packed and bytes(row.packed) for row in rows}) == len(IDS)
    assert len(rows[0].packed) == 16


# Made up for the test: a time as the shop writes it, and texts that are close to one.
TIMES = ["2018-01-22 14:09:53", "2018-01-22 14:09:53\n", "2018-01-22T14:09:53", "2018-01-22", "9999-99-99 99:99:99", "20180122140953", "", "é", "\x00" * 7, None]


def test_packed_times_read_back(spark):
    times = spark.createDataFrame([(one,) for one in TIMES], "time string").withColumn("packed", packed_time("time"))
    rows = times.withColumn("text", unpacked_time("packed")).collect()
    assert [row.text for row in rows] == TIMES and len(rows[0].packed) == 7


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuilt_fact_holds_the_same_lines(spark, scale):
    raw = RawTables(spark, data_dir(scale))
    sources = [raw[name] for name in SOURCES]
    rebuilt, plain = facts.rebuilt_fact(*sources), facts.fact_from_sources(*sources)
    assert rebuilt.dtypes == plain.dtypes and rows_of(rebuilt) == rows_of(plain)
    assert rows_of(facts.rebuilt_fact(*sources, few_sellers=True)) == rows_of(plain)


def test_lines_meet_products_while_they_are_narrow(spark, small, tmp_path, monkeypatch):
    built = {}
    monkeypatch.setattr(refresh, "table_overwrite", lambda df, path, *rest: built.setdefault(path.rsplit("/", 1)[1], df) and 0)
    warehouse = Warehouse(str(tmp_path))
    for name, df in refresh.raw_sources(spark, small).items():
        df.write.parquet(warehouse.path("bronze", name))
    refresh.silver_refresh(spark, warehouse)
    joins = built["orders_consolidated"]._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {key: next(len(line) - len(line.lstrip(" :+-")) for line in joins if "Join" in line and f"({key}#" in line) for key in ("order_id", "product_id")}
    assert depth["product_id"] > depth["order_id"]


def test_stored_tables_are_compressed_well(spark, small, tmp_path):
    refresh.bronze_ingest({"payments": RawTables(spark, small).payments}, Warehouse(str(tmp_path)))
    files = glob.glob(f"{tmp_path}/bronze/payments/*.parquet")
    assert files and {pq.ParquetFile(name).metadata.row_group(0).column(0).compression for name in files} == {"ZSTD"}
