"""Stored tables to which every run of a job adds only what changed.

A run writes its rows to a folder of its own with an ordinary Spark write, and the folder
counts once Spark has marked it as complete. So a run that is repeated after a stop replaces
its own rows, and a small run costs as much as its changes. Readers combine the rows of all
runs; now and then a run also stores the combined table, from which they then go on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Runs after which the combined table is stored again.
WHOLE_EVERY = 50


class RunTable:
    """The table at ``path``; ``combine`` makes its current rows from those that the runs up to one number wrote."""

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame, int], DataFrame] = lambda rows, run: rows):
        self.spark, self.path, self.combine = spark, path, combine

    def _complete(self, kind: str) -> list[int]:
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}/run=*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        return [int(mark.getPath().getParent().getName().split("=")[1]) for mark in found]

    @property
    def last(self) -> int | None:
        """Number of the last complete run; None if there is none."""
        return max(self._complete("changes"), default=None)

    def changes(self, run: int) -> DataFrame:
        """The rows that one run wrote."""
        return self.spark.read.parquet(f"{self.path}/changes/run={run}")

    def rows(self, until: int) -> DataFrame:
        """All rows from which the current ones after run ``until`` are made."""
        whole = max((run for run in self._complete("whole") if run < until), default=-1)
        folders = [f"{self.path}/changes/run={run}" for run in self._complete("changes") if whole < run <= until]
        if whole >= 0:
            folders.append(f"{self.path}/whole/run={whole}")
        return self.spark.read.parquet(*folders)

    def read(self, until: int | None = None) -> DataFrame:
        """Current rows after the last run, or after run ``until``."""
        until = self.last if until is None else until
        return self.combine(self.rows(until), until)

    def write(self, run: int, rows: DataFrame) -> None:
        """Store the rows that ``run`` adds, in place of any it wrote before it was stopped."""
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/run={run}")
        if run % WHOLE_EVERY == WHOLE_EVERY - 1:
            self.read(run).write.mode("overwrite").parquet(f"{self.path}/whole/run={run}")
