"""Reading and storing tables of a collection, and moving texts through Python tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.sources.tables import shared_root

#: Characters of text that a task works on at a time.
SLICE_CHARS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``: one file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did
    it, and Spark knows the table's size when it plans joins.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """Consecutive texts (missing ones empty) in lists of about `SLICE_CHARS` characters."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1]) + 1
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def map_texts(df: DataFrame, column: str, function: Callable[[list[str]], Iterable[tuple]], fields: str) -> DataFrame:
    """``df`` with ``column`` replaced by the values that ``function`` yields for each text.

    ``function`` gets lists of whole texts and yields one tuple per text; ``fields``
    names and types its values in Spark's schema notation. Fields replace columns of
    the same name; other columns pass through unchanged.
    """
    added = StructType.fromDDL(fields)
    kept = [name for name in df.columns if name != column and name not in added.names]
    schema = StructType([df.schema[name] for name in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(added).types
        for batch in batches:
            values = [value for part in text_slices(batch.column(len(kept)).to_pylist()) for value in function(part)]
            new = [pa.array([value[place] for value in values], kind) for place, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *new], schema.names)

    return df.select(*kept, column).mapInArrow(run, schema)
