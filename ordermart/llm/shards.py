"""Dealing rows into contiguous shards of nearly equal size.

Rows are range-partitioned and sorted, each partition sums its sizes row by row, and the
partitions' totals shift these sums to positions in the whole order. The shards are then
cut at equal distances, so no task or window ever sees more than its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import read_table, stored

SHARDS = 40
#: Bytes that a text takes up in a shard besides its own.
ROW_BYTES = 16

_SUMS = "bytes_before long, rows_before long, group_start long"


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one sorted partition with the bytes and rows before each, and before the group it belongs to."""
    total, count, start, last = 0, 0, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes, groups = (batch.column(name).to_numpy() for name in ("size", "group"))
        before = total + np.cumsum(sizes) - sizes
        begins = np.concatenate([[last is None or groups[0] != last], groups[1:] != groups[:-1]])
        starts = np.maximum.accumulate(np.where(begins, before, start))
        places = count + np.arange(len(sizes), dtype=np.int64)
        total, count, start, last = total + int(sizes.sum()), count + len(sizes), int(starts[-1]), groups[-1]
        names = [*batch.schema.names, "bytes_before", "rows_before", "group_start"]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before), pa.array(places), pa.array(starts)], names)


def _offsets(totals: list) -> list[tuple]:
    """What lies before each partition, and where the group that it begins with started."""
    offsets, total, count, start, last = [], 0, 0, 0, None
    for part in totals:
        opened = start if part.first_group == last else total
        offsets.append((part.part, total, count, part.first_group, opened))
        start = opened if part.first_group == part.last_group else total + part.last_start
        total, count, last = total + part.size, count + part.rows, part.last_group
    return offsets


def balanced_shards(rows: DataFrame, size: Column, group: Column, order: Column, shards: int = SHARDS, slack: float = 0.01) -> DataFrame:
    """``rows`` with a ``shard`` from 0 on and a ``slot`` in it, gapless from 0; no row is lost or changed.

    Shards are contiguous in the order of a hash of ``group``, then ``order``, and their
    sums of ``size`` (at least 1 for each row) differ from the mean by about the largest row. Rows of one group stay
    together while the group takes up less than ``slack`` of a shard; a larger one is cut
    like any others. Missing groups are one group, missing orders come first, and repeated
    rows are rows of their own. Columns called ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    keyed = rows.select(
        F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"), F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long").alias("size"),
        F.xxhash64(group).alias("group"), order.alias("order"),
    )
    sliced = keyed.repartitionByRange("group", "order").sortWithinPartitions("group", "order").select("row", "size", "group", F.spark_partition_id().alias("part"))
    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in sliced.schema.fields[1:])
    schema = sliced.select("row").schema
    for field in spark.createDataFrame([], f"{fields}, {_SUMS}").schema:
        schema = schema.add(field)
    summed = stored(sliced.mapInArrow(_running_sums, schema))
    totals = summed.groupBy("part").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("group").alias("first_group"), F.max("group").alias("last_group"),
        F.max("group_start").alias("last_start"),
    ).orderBy("part").collect()
    offsets = spark.createDataFrame(_offsets(totals), "part int, part_bytes long, part_rows long, first_group long, first_start long")
    target = max(1, sum(part.size for part in totals)) / shards
    start = F.when(F.col("group") == F.col("first_group"), F.col("first_start")).otherwise(F.col("part_bytes") + F.col("group_start"))
    reached = F.greatest(start, F.col("part_bytes") + F.col("bytes_before") - int(slack * target)) + F.col("size") / 2
    cut = summed.join(F.broadcast(offsets), "part").select(
        "row", F.least(F.lit(shards - 1), F.floor(reached / target)).cast("int").alias("shard"), (F.col("part_rows") + F.col("rows_before")).alias("number"),
    )
    firsts = cut.groupBy("shard").agg(F.min("number").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select("row.*", "shard", (F.col("number") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store every shard in a folder of its own (``shard=0``, ...), its rows in order of ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in `SHARDS` shards of nearly equal bytes; equal texts lie side by side.

    ``text_crc32`` stands for the text (missing: empty). Shards follow sizes alone, so
    nothing is known of how rows would move with one shard more (``grown_shard`` is NULL).
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("copies"))
    placed = balanced_shards(rows, F.col("size"), F.col("copies"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
