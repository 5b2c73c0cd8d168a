"""Distributed ranks and running totals over a numeric column.

A rank over all rows ("how many rows have a strictly larger value") is often
written as a window with ``orderBy`` and no ``partitionBy``, which moves every
row into one task. Here the distinct values are range-partitioned instead: each
task keeps running totals over its own sorted slice, and one row per task
(so as many rows as there are partitions, a fixed bound) carries each slice's
totals to offset the slices after it. Equal values always share a range
partition, so ties get equal answers."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

# Python functions here run on executors; ship them by value so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _local_running_totals(batches):
    carry_rows, carry_weight, pid = 0, 0.0, None
    for pdf in batches:
        if pdf.empty:
            continue
        if pid is None or pdf["_pid"].iloc[0] != pid:
            carry_rows, carry_weight, pid = 0, 0.0, pdf["_pid"].iloc[0]
        rows = pdf["_rows"].astype("int64")
        weight = pdf["_weight"].astype("float64")
        pdf["_before_rows"] = carry_rows + rows.cumsum() - rows
        pdf["_before_weight"] = carry_weight + weight.cumsum() - weight
        carry_rows += int(rows.sum())
        carry_weight += float(weight.sum())
        yield pdf


def value_levels(
    df: DataFrame,
    value: str,
    weight: str | None = None,
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """One row per distinct non-NULL ``value`` with:

    - ``level_rows`` / ``level_weight``: rows with exactly this value, and the sum of ``weight`` over them;
    - ``before_rows`` / ``before_weight``: the same over rows whose value comes
      strictly before it (smaller, or larger when ``descending``).

    ``value`` must be numeric. The result is checkpointed to the session's
    checkpoint folder, so the range sampling and per-slice pass run once."""
    spark = df.sparkSession
    w = F.col(weight).cast("double") if weight else F.lit(0.0)
    levels = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_rows"), F.coalesce(F.sum(w), F.lit(0.0)).alias("_weight"))
    )
    key = -F.col(value).cast("double") if descending else F.col(value).cast("double")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        levels.withColumn("_key", key)
        .repartitionByRange(n, "_key")
        .sortWithinPartitions("_key")
        .withColumn("_pid", F.spark_partition_id())
    )
    schema = StructType(
        ranged.schema.fields
        + [StructField("_before_rows", LongType()), StructField("_before_weight", DoubleType())]
    )
    local = ranged.mapInPandas(_local_running_totals, schema).checkpoint()
    slices = local.groupBy("_pid").agg(F.sum("_rows").alias("_slice_rows"), F.sum("_weight").alias("_slice_weight"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("_pid").cast(IntegerType()).alias("_pid"),
        F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_offset_rows"),
        F.coalesce(F.sum("_slice_weight").over(earlier), F.lit(0.0)).alias("_offset_weight"),
    )
    # One row per partition: its size is bounded by the partition count.
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(
        value,
        F.col("_rows").alias("level_rows"),
        F.col("_weight").alias("level_weight"),
        (F.col("_before_rows") + F.col("_offset_rows")).alias("before_rows"),
        (F.col("_before_weight") + F.col("_offset_weight")).alias("before_weight"),
    )


def exact_medians(rows: DataFrame, group: str, values: dict[str, F.Column]) -> DataFrame:
    """Exact median of each of ``values`` per ``group``, with its name as column; NULLs don't count.

    Equal values are counted before the shuffle and a running total finds the middle
    ones, so a group is never held in memory; it costs one row per distinct value.
    Groups without any value are left out."""
    long = rows.select(group, F.explode(F.create_map(*[part for name, value in values.items() for part in (F.lit(name), value)])).alias("name", "value"))
    counted = long.where("value IS NOT NULL").groupBy(group, "name", "value").agg(F.count("*").alias("rows"))
    each = Window.partitionBy(group, "name")
    upto = counted.select("*", F.sum("rows").over(each.orderBy("value")).alias("upto"), F.sum("rows").over(each).alias("total"))
    lower, upper = (F.min(F.when(2 * F.col("upto") >= F.col("total") + more, F.col("value"))) for more in (0, 1))
    medians = upto.groupBy(group, "name").agg(((lower + upper) / 2).alias("median"))
    return medians.groupBy(group).agg(*[F.max(F.when(F.col("name") == name, F.col("median"))).alias(name) for name in values])
