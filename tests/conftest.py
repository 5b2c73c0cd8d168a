"""Shared fixtures: a local Spark session and a DuckDB comparison helper.

Tests read the raw tables from ``$TEST_DATA_DIR/sf0.001`` (and sf0.01 where a
larger sample matters). The folder has no default: set TEST_DATA_DIR."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from ordermart.sources.raw import RAW_SCHEMAS

TABLES = tuple(RAW_SCHEMAS)


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ordermart-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ordermart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row: tuple) -> str:
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()), key=_key)


def same_rows(got: list[tuple], want: list[tuple]) -> list[tuple]:
    """Pairs of rows that differ, after both lists are sorted the same way."""
    return [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(map(_close, g, w))]


def assert_same_rows(df, folder: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatched = same_rows(got, want)
    assert not mismatched, f"{len(mismatched)} rows differ, first: {mismatched[:3]}"
