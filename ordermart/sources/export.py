"""CSV export of stored tables for consumers outside Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Writer settings for a plain, RFC 4180 style CSV: quotes doubled, text kept
# with its spaces, NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def csv_export(df: DataFrame, path: str, options: dict[str, str] | None = None) -> int:
    """Write ``df`` as a folder of headed CSV part files, replacing it; the parts
    are written in parallel. Returns the data lines written."""
    obs = Observation("lines_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    for key, value in {**CSV_OPTIONS, **(options or {})}.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return int(obs.get["rows"])


def csv_export_file(df: DataFrame, folder: str, file_name: str, options: dict[str, str] | None = None) -> int:
    """Write ``df`` as the single headed CSV file ``<folder>/<file_name>``,
    replacing a previous file of that name; returns the data lines written.

    One file has one writer, so the rows are gathered into a single task for the
    final write; use :func:`csv_export` where a folder of parts is acceptable.
    The file is written into a staging folder next to it and renamed into place,
    and the staging folder made here is removed, so no temporary output stays."""
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    lines = csv_export(df.coalesce(1), staging, options)
    fs, staging_path = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        fs.delete(staging_path, True)
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    final = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if fs.exists(final):
        fs.delete(final, False)
    if not fs.rename(parts[0], final):
        fs.delete(staging_path, True)
        raise RuntimeError(f"could not move the export into {final}")
    fs.delete(staging_path, True)
    return lines
