"""Raw sources as files, folders of part files and CSV; writes over a table that is read. All rows are made up."""

from __future__ import annotations

import os

import pytest

from ordermart.operators.approx import sample_rows
from ordermart.sources.raw import RAW_SCHEMAS, read_raw
from ordermart.sources.tables import SelfOverwriteRefused, table_overwrite


def test_csv_sources_keep_headers_out_and_every_value(spark, tmp_path):
    names = [field.name for field in spark.createDataFrame([], RAW_SCHEMAS["reviews"]).schema]
    row = '"r1",o1,"5", title \\ ,"two\r\nlines, ""quoted""","",'
    (tmp_path / "reviews.csv").write_bytes(f"{','.join(names)}\n{row}\n".encode())
    (found,) = read_raw(spark, str(tmp_path), "reviews", "csv").collect()
    assert tuple(found) == ("r1", "o1", "5", " title \\ ", 'two\r\nlines, "quoted"', "", None)


def test_overwriting_a_table_that_is_read_is_refused(spark, tmp_path):
    """However the table's path is written, and also when only a subquery reads it, the table stays as it was."""
    path = f"{tmp_path}/with space/t"
    spark.range(3).write.parquet(path)
    table = spark.read.parquet(path)
    relative = os.path.relpath(path)
    same = [path, f"{path}/", f"file:{path}", f"file://{path}", relative, f"./{relative}", f"{tmp_path}/with space/x/../t", f"{tmp_path}//with space//t", f"{tmp_path}/with space"]
    for name in same:
        with pytest.raises(SelfOverwriteRefused):
            table_overwrite(table, name)
    table.createOrReplaceTempView("read_table")
    with pytest.raises(SelfOverwriteRefused):
        table_overwrite(spark.sql("SELECT 1 AS id WHERE (SELECT max(id) FROM read_table) > 0"), relative)
    with pytest.raises(SelfOverwriteRefused):
        table_overwrite(spark.read.parquet(relative), path)
    assert sorted(row.id for row in spark.read.parquet(path).collect()) == [0, 1, 2]
    assert table_overwrite(table, f"{path}-copy") == 3


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(20_000).selectExpr("id % 15000 AS id")
    one, other = (sorted(row.id for row in sample_rows(rows.repartition(parts), 0.05).collect()) for parts in (2, 7))
    assert one == other and 800 < len(one) < 1200
