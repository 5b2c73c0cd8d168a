"""Edge cases: survivor choice, bad text, score reading, ties, schema-checked
writes and exports. All rows are invented for the test."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import clean, marts, models, reports
from ordermart.sources.export import csv_export_file
from ordermart.sources.raw import RAW_SCHEMAS, RawTables
from ordermart.sources.tables import SchemaChangeRefused, SelfOverwriteRefused, shared_root, table_overwrite, table_overwrite_schema


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])


def test_disagreeing_copies_pick_the_same_survivor_under_any_partitioning(spark):
    rows = [("o1", "c1", "delivered", "2018-01-01 10:00:00", None, None, None, None),
            ("o1", "c1", "canceled", "2018-01-01 10:00:00", None, None, None, None)]
    for n in (1, 3, 7):
        df = orders(spark, rows).repartition(n)
        assert clean.clean_orders(df).count() == 0  # canceled sorts first and survives


def test_complete_copy_survives_a_copy_without_customer(spark):
    rows = [("o1", None, "delivered", "2018-01-01 10:00:00", None, None, None, None),
            ("o1", "c1", "delivered", "2018-01-01 10:00:00", None, None, None, None)]
    assert [r.customer_id for r in clean.clean_orders(orders(spark, rows)).collect()] == ["c1"]


@pytest.mark.parametrize("text", ["2018-02-30 00:00:00", "31/12/2017 10:00", "", "  ", "not-a-date", "2018-1-5 10:00:00"])
def test_bad_milestone_text_becomes_null_and_row_stays(spark, text):
    rows = [("o1", "c1", "delivered", "2018-01-01 10:00:00", text, None, None, "2018-01-10")]
    got = clean.clean_orders(orders(spark, rows)).collect()
    assert len(got) == 1 and got[0].order_approved_at is None
    assert got[0].order_estimated_delivery_date is not None


def test_status_must_match_exactly(spark):
    rows = [("o1", "c1", " delivered ", "2018-01-01 10:00:00", None, None, None, None),
            ("o2", "c1", "DELIVERED", "2018-01-01 10:00:00", None, None, None, None),
            ("o3", "c1", "shipped", "2018-01-01 10:00:00", None, None, None, None)]
    assert [r.order_id for r in clean.clean_orders(orders(spark, rows)).collect()] == ["o3"]


def test_score_text_is_trimmed_and_junk_skipped(spark):
    reviews = spark.createDataFrame(
        [("r1", "o1", "x", None, None, None, None), ("r2", "o1", " 4", None, None, None, None),
         ("r3", "o1", "N/A", None, None, None, None), ("r4", "o1", "10", None, None, None, None)],
        RAW_SCHEMAS["reviews"],
    )
    got = marts.order_review_stats(reviews).first()
    assert (got.review_rows, got.score_sum, got.score_count) == (4, 14.0, 2)


def test_ties_break_by_smallest_label(spark):
    mart = spark.createDataFrame([("b", 10.0), ("a", 10.0), ("c", 5.0), ("d", None)],
                                 "product_category_name string, total_revenue double")
    assert [r[0] for r in reports.top_categories(mart, 2).collect()] == ["a", "b"]


def test_min_orders_threshold(spark):
    mart = spark.createDataFrame([("s1", None, None, 9, 1.0, 5.0), ("s2", None, None, 10, 1.0, 4.0)],
                                 "seller_id string, seller_city string, seller_state string, total_orders long, total_revenue double, avg_review_score double")
    assert [r.seller_id for r in reports.best_seller(mart).collect()] == ["s2"]


def _target(spark):
    return f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"


def test_schema_change_is_refused_and_table_kept(spark):
    path = _target(spark)
    table_overwrite(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(SchemaChangeRefused):
        table_overwrite(spark.createDataFrame([(1, 2)], "a int, b int"), path)
    assert spark.read.parquet(path).collect()[0].a == 1
    assert table_overwrite_schema(spark.createDataFrame([(1, 2)], "a int, b int"), path) == 1


def test_overwriting_a_table_the_query_reads_is_refused(spark):
    path = _target(spark)
    table_overwrite(spark.createDataFrame([(1,)], "a int"), path)
    df = spark.read.parquet(path).withColumn("a", F.col("a") + 1)
    with pytest.raises(SelfOverwriteRefused):
        table_overwrite(df, path)
    assert spark.read.parquet(path).count() == 1


def test_export_of_empty_mart_is_header_only(spark):
    folder = _target(spark)
    empty = spark.createDataFrame([], "product_category_name string, total_revenue double")
    assert csv_export_file(empty, folder, "empty.csv") == 0
    local = folder.replace("file:", "")
    assert open(os.path.join(local, "empty.csv")).read().strip() == "product_category_name,total_revenue"
    assert sorted(os.listdir(local)) == [".empty.csv.crc", "empty.csv"]


def test_export_quotes_and_keeps_spaces(spark):
    folder = _target(spark)
    df = spark.createDataFrame([(" sao paulo ", 'a "b", c', None)], "x string, y string, z double")
    csv_export_file(df, folder, "t.csv")
    lines = open(os.path.join(folder.replace("file:", ""), "t.csv")).read().splitlines()
    assert lines == ["x,y,z", ' sao paulo ,"a ""b"", c",']


def test_delivery_days_read_the_lines_once(spark, small):
    raw, lines = RawTables(spark, small), jobs.orders_consolidated(spark, small)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    models.delivery_days_model(jobs.clean_orders(spark, small), lines.mapInPandas(counted, lines.schema), raw.customers, raw.shipping_quotes).count()
    assert read.value == lines.count()
