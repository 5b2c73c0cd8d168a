"""A training corpus from raw documents: filtered, freed of copies and packed into sequences.

Each stage reads what the one before it kept, written as Parquet. All but the last
return documents with the columns they got.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.ngram_join import similar_groups
from ordermart.llm.packing import pack_documents
from ordermart.llm.quality import score_quality, train_quality
from ordermart.llm.repeats import without_repeats
from ordermart.llm.tables import read_table, stored
from ordermart.llm.toxicity import score_toxicity, train_toxicity
from ordermart.sources.tables import shared_root


def _beside_text(docs: DataFrame) -> DataFrame:
    """Texts to score, and whole documents in one column, where no name clashes with those of scores."""
    return docs.select("text", F.struct("*").alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score_quality(_beside_text(docs), "text", model).where("predicted = 1").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = train_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score_toxicity(_beside_text(docs), "text", model).where("predicted = 0").select("document.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row: that with the smallest id, or any if all lack one.

    Ids may repeat or be missing, so rows are told apart by numbers of their own.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    groups = similar_groups(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "row")).alias("first")
    kept = groups.join(rows.select("row", "document.doc_id"), "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of each passage that occurs more than once; documents without any text left go."""
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("document")
    left = without_repeats(docs.select("doc_id", "text", others), keep_first=True).where("n_removed = 0 OR trim(text) != ''")
    return left.select("text", "document.*").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_copies),
    ("suffix-array dedup", cut_repeats),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of ``sf_dir``: the packed pieces of what they keep."""
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
