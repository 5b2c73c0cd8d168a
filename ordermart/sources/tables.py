"""Layered tables: bronze (raw + stamp), silver (cleaned), gold (marts).

A table is addressed by ``<root>/<layer>/<name>``. Writes replace the table in
full, refuse a schema change unless asked, refuse to overwrite a table that the
written query itself reads, and count the rows written in the same pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

AUDIT_COLUMN = "ingestion_timestamp"


class SchemaChangeRefused(ValueError):
    """A write would change the stored table's column names or types."""


class SelfOverwriteRefused(ValueError):
    """A write would replace a table that the written query reads."""


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and stream progress: the
    session's ``spark.checkpoint.dir``. Executors on every node can reach it,
    unlike a machine-local temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
    return root.rstrip("/")


@dataclass(frozen=True)
class Warehouse:
    """Root folder of the bronze, silver and gold layers."""

    root: str
    fmt: str = "parquet"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"


def stamp_ingestion(df: DataFrame, at: str | None = None) -> DataFrame:
    """Append ``ingestion_timestamp``: one value for every row of one write
    (``current_timestamp`` is fixed once per query), or the fixed instant ``at``."""
    value = F.lit(at).cast("timestamp") if at else F.current_timestamp()
    return df.withColumn(AUDIT_COLUMN, value)


def drop_audit_column(df: DataFrame) -> DataFrame:
    """Remove the ingestion stamp so joined tables do not collide on it."""
    return df.drop(AUDIT_COLUMN)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet"):
    """Schema of the table stored at ``path``, or None when there is none."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write to ``path`` has ended: Spark marks it then."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a stored table."""
    return spark.read.format(fmt).load(path)


def _shape(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _has_method(thing, method: str) -> bool:
    return any(m.getName() == method for m in thing.getClass().getMethods())


def _location(spark: SparkSession, path) -> str:
    """The one full address of a path, however it is written (relative, with ``..``, ``//`` or no scheme)."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path) if isinstance(path, str) else path
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString().rstrip("/") + "/"


def scanned_locations(df: DataFrame) -> set[str]:
    """Addresses of the stored tables that ``df`` reads, subqueries included. No files are listed."""
    plan = df._jdf.queryExecution().analyzed()
    nested = plan.subqueriesAll()
    found = set()
    for part in [plan, *[nested.apply(at) for at in range(nested.size())]]:
        leaves = part.collectLeaves()
        for leaf in [leaves.apply(at) for at in range(leaves.size())]:
            kind = leaf.getClass().getSimpleName()
            if kind == "LogicalRelation" and _has_method(leaf.relation(), "location"):
                roots = leaf.relation().location().rootPaths()
            elif kind == "DataSourceV2Relation" and _has_method(leaf.table(), "fileIndex"):
                roots = leaf.table().fileIndex().rootPaths()
            else:
                continue
            found |= {_location(df.sparkSession, roots.apply(at)) for at in range(roots.size())}
    return found


def _reads_target(df: DataFrame, path: str) -> bool:
    target = _location(df.sparkSession, path)
    return any(found.startswith(target) or target.startswith(found) for found in scanned_locations(df))


def table_overwrite(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    allow_schema_change: bool = False,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> int:
    """Replace the table at ``path`` with the rows of ``df``; return rows written.

    The row count is observed during the write, so the query runs once. A write
    whose column names or types differ from the stored table's is refused before
    anything is removed, unless ``allow_schema_change``; so is a write over a
    table that ``df`` reads, which would otherwise delete its own input."""
    spark = df.sparkSession
    if _reads_target(df, path):
        raise SelfOverwriteRefused(f"the query writing {path} reads that table")
    old = stored_schema(spark, path, fmt)
    if old is not None and not allow_schema_change and _shape(old) != _shape(df.schema):
        raise SchemaChangeRefused(f"{path}: stored {_shape(old)} but writing {_shape(df.schema)}")
    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("overwrite")
    if fmt == "parquet":
        # Ids are most of a row; zstd halves their digits, which the default codec leaves as they are.
        writer = writer.option("compression", "zstd")
    if allow_schema_change and fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def table_overwrite_schema(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace rows and schema of the table at ``path``; return rows written."""
    return table_overwrite(df, path, fmt, allow_schema_change=True)


def row_counts(spark: SparkSession, counts: list[tuple[str, int]], first: str = "table_name") -> DataFrame:
    """Small report of rows written per table, as ``(table_name, row_count)``."""
    return spark.createDataFrame(counts, f"{first} string, row_count bigint")
