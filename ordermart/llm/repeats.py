"""Removing long passages that occur more than once in a collection, byte for byte.

Prefix-free parsing (see `phrases`) cuts texts into phrases that overlap by all but one
byte of a repeat. The first 200 bytes of any suffix of the collection thus lie in one
phrase, so two sorted orders give all neighbours in corpus order that share a repeat:

- that of the parse: phrases grouped with their copies. All strings of a phrase that
  occurs again are repeats;
- that of the dictionary: suffix arrays of the distinct phrases. Equal strings lie in
  phrases with the same core, so each core has an array of its own, and only cores that
  occur in several phrases need one.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.phrases import REPEAT_BYTES, parse
from ordermart.llm.tables import read_table, stored

SLICE_BYTES = 1_000_000
#: Phrases counted together before they are shuffled, and strings sorted at a time.
COUNTED_PHRASES = 500_000
SORTED_STRINGS = 50_000
#: A core in more phrases than this is spread over many tasks, string by string.
CROWD = 1_000
#: Phrases of one text to compare: where, under which key, and what is known of them.
COMPARED = "key long, text_id long, first int, repeated boolean, copied boolean, data binary"
#: What the report tells about a document.
REPORT = pa.schema({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()})


def _slices(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows of a batch with their texts' bytes, about `SLICE_BYTES` at a time."""
    parts = [text.encode("utf-8", "surrogatepass") for text in batch["text"]]
    groups = np.cumsum([len(part) for part in parts]) // SLICE_BYTES if parts else np.zeros(0)
    for begin, end in zip(np.flatnonzero(np.diff(groups, prepend=-1)), [*np.flatnonzero(np.diff(groups)) + 1, len(parts)], strict=True):
        yield batch.iloc[begin:end], parts[begin:end]


def _signed(digests: np.ndarray) -> np.ndarray:
    return digests.view(np.int64)


def _phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every phrase of every text."""
    for batch in batches:
        for rows, parts in _slices(batch):
            found = parse(parts)
            yield pd.DataFrame({
                "whole": _signed(found.whole),
                "mark": (found.core & np.uint64(0x7FFFFFFF)).astype(np.int32),
                "text_id": rows["text_id"].to_numpy()[found.text],
                "first": found.first.astype(np.int32),
                "size": (found.last - found.first + 1).astype(np.int16),
            })


def _counted(core: np.ndarray, whole: np.ndarray, text_id: np.ndarray, first: np.ndarray) -> pd.DataFrame:
    order = np.lexsort((first, text_id, whole, core))
    core, whole = core[order], whole[order]
    at = np.flatnonzero(np.r_[True, (core[1:] != core[:-1]) | (whole[1:] != whole[:-1])])
    places = order[at]
    return pd.DataFrame({"core": core[at], "whole": whole[at], "copies": np.diff(at, append=len(order)), "text_id": text_id[places], "first": first[places]})


def _dictionary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct phrases of many texts with their number and first place."""
    waiting, size = [], 0
    for batch in batches:
        for rows, parts in _slices(batch):
            found = parse(parts)
            if len(found.core):
                waiting.append((_signed(found.core), _signed(found.whole), rows["text_id"].to_numpy()[found.text], found.first.astype(np.int32)))
                size += len(found.core)
            if size >= COUNTED_PHRASES:
                yield _counted(*map(np.concatenate, zip(*waiting, strict=True)))
                waiting, size = [], 0
    if waiting:
        yield _counted(*map(np.concatenate, zip(*waiting, strict=True)))


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The phrases to sort, keyed by core; those of crowded cores as single strings, keyed by content.

    Of equal single strings in a batch only the first travels under their key. The others
    are known to be repeats and travel without content, under keys of their texts.
    """
    names = [field.split(" ")[0] for field in COMPARED.split(", ")]
    for batch in batches:
        rows, crowded = [], defaultdict(list)
        for text_id, text, phrases in zip(batch["text_id"], batch["text"], batch["phrases"], strict=True):
            data = text.encode("utf-8", "surrogatepass")
            for row in phrases:
                if row["core"] is None:
                    continue
                first, last = row["first"], row["first"] + row["size"] - 1
                if not row["crowded"]:
                    rows.append((row["core"], text_id, first, row["repeated"], row["copied"], data[first : last + REPEAT_BYTES]))
                    continue
                for start in range(first, last + 1):
                    crowded[data[start : start + REPEAT_BYTES]].append((text_id, start, row["repeated"], row["copied"]))
        for string, places in crowded.items():
            (text_id, start, repeated, copied), *others = sorted(places)
            key = xxhash.xxh3_64_intdigest(string) - 2**63
            rows.append((key, text_id, start, repeated, copied or bool(others), string))
            rows += [(text_id, text_id, start, False, True, b"") for text_id, start, repeated, _ in others if not repeated]
        yield pd.DataFrame(rows, columns=names)


def _whole_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by key in frames of about `SORTED_STRINGS` strings that hold all rows of their keys."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        if rest and batch["key"].iloc[-1] == rest[0]["key"].iloc[0]:
            rest.append(batch)
            continue
        rows = pd.concat([*rest, batch], ignore_index=True)
        key = rows["key"].to_numpy()
        begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        strings = np.cumsum(np.maximum(rows["data"].str.len().to_numpy() - REPEAT_BYTES + 1, 1))
        part = strings[begins] // SORTED_STRINGS
        cuts = [0, *begins[1:][part[1:] != part[:-1]], begins[-1]]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > begin:
                yield rows.iloc[begin:end]
        rest = [rows.iloc[begins[-1] :]]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _repeats_among(rows: pd.DataFrame, keep_first: bool) -> pd.DataFrame:
    """Runs of repeated strings in phrases, from the suffix array of the phrases, which come in order of place."""
    data = rows["data"].tolist()
    sizes = np.array([max(len(one) - REPEAT_BYTES + 1, 0) for one in data])
    lengths = np.array([len(one) for one in data])
    owner = np.repeat(np.arange(len(data)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    again = np.zeros(len(owner), dtype=bool)
    if len(owner):
        begins = np.repeat(np.cumsum(lengths) - lengths, sizes) + within
        suffixes = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(data), dtype=np.uint8), REPEAT_BYTES)[begins]
        suffixes = suffixes.view(f"S{REPEAT_BYTES}").ravel()
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        as_before = ordered[1:] == ordered[:-1]
        again[order[1:]] = as_before
        if not keep_first:
            again[order[:-1]] |= as_before
            again |= rows["copied"].to_numpy()[owner]
        again &= ~rows["repeated"].to_numpy()[owner]
    known = np.flatnonzero(lengths == 0)
    at = np.flatnonzero(again)
    new = np.r_[True, (owner[at][1:] != owner[at][:-1]) | (np.diff(at) > 1)][: len(at)]
    heads = np.flatnonzero(new)
    places = np.r_[owner[at[heads]], known].astype(int)
    return pd.DataFrame({
        "text_id": rows["text_id"].to_numpy()[places],
        "first": (rows["first"].to_numpy()[places] + np.r_[within[at[heads]], np.zeros(len(known), dtype=int)]).astype(np.int32),
        "size": np.r_[np.diff(heads, append=len(at)), np.ones(len(known), dtype=int)].astype(np.int32),
    })


def _cut(data: bytes, phrases: list | None, runs_within: list | None) -> tuple[bytes, int, int]:
    """What is left without the repeated strings, the bytes removed and the runs they formed."""
    repeated = [row for row in phrases or [] if row["repeated"]] + (runs_within or [])
    spans = [(row["first"], row["first"] + row["size"] - 1 + REPEAT_BYTES) for row in repeated]
    kept, removed, runs, done = [], 0, 0, 0
    last_end = -1
    for begin, end in sorted(spans):
        if begin > last_end:
            kept.append(data[done:begin])
            runs += 1
            removed += end - begin
            done = last_end = end
        elif end > last_end:
            removed += end - last_end
            done = last_end = end
    kept.append(data[done:])
    return b"".join(kept), removed, runs


def repeated_passages(documents: DataFrame, keep_first: bool = False) -> DataFrame:
    """Where the texts of ``documents`` (doc_id, text) have strings of 200 bytes that start more than once in them all.

    One row for each document, with its columns (a missing text is empty), ``phrases``,
    of which the ``repeated`` ones repeat as a whole, and ``runs`` of repeated strings in
    others. Both tell where the ``first`` string starts and how many follow byte by byte.

    Rows that repeat an id are documents of their own; equal rows count as repeats of
    each other. With ``keep_first``, each string's first place (in an arbitrary but fixed
    order of texts) is left out, so that one copy stays; equal rows then count as one.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.withColumns({"text": text, "text_id": F.xxhash64("doc_id", text)})
    scanned = texts.where(F.octet_length("text") >= REPEAT_BYTES).select("text_id", "text")
    counted = scanned.mapInPandas(_dictionary, "core long, whole long, copies long, text_id long, first int").repartition("core")
    distinct = counted.groupBy("core", "whole").agg(F.sum("copies").alias("copies"), F.min(F.struct("text_id", "first")).alias("sample"))
    contexts = F.count("*").over(Window.partitionBy("core"))
    shared = stored(
        distinct.withColumn("contexts", contexts)
        .where("contexts > 1 OR copies > 1")
        .select(
            "whole",
            F.col("core").bitwiseAND(0x7FFFFFFF).cast("int").alias("mark"),
            F.when(F.col("contexts") > 1, F.col("core")).alias("core"),
            (F.col("contexts") > CROWD).alias("crowded"),
            (F.col("copies") > 1).alias("copied"),
            "sample",
        )
    )
    places = scanned.mapInPandas(_phrases, "whole long, mark int, text_id long, first int, size short").join(shared, ["whole", "mark"])
    sampled = F.struct("text_id", "first") == F.col("sample")
    places = places.withColumns({"core": F.when(sampled, F.col("core")), "repeated": F.col("copied") & ~sampled if keep_first else F.col("copied")})
    found = F.collect_list(F.struct("first", "size", "repeated", "core", "crowded", "copied")).alias("phrases")
    phrases = stored(places.where("repeated OR core IS NOT NULL").groupBy("text_id").agg(found))
    compared = texts.select("text_id", "text").join(phrases.where(F.exists("phrases", lambda one: one["core"].isNotNull())), "text_id")
    by_key = compared.mapInPandas(_compared, COMPARED).repartition("key").sortWithinPartitions("key", "text_id", "first")

    def sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_keys(batches):
            yield _repeats_among(rows, keep_first)

    runs = by_key.mapInPandas(sort_suffixes, "text_id long, first int, size int").groupBy("text_id").agg(F.collect_list(F.struct("first", "size")).alias("runs"))
    return texts.join(phrases, "text_id", "left").join(runs, "text_id", "left").drop("text_id")


def without_repeats(documents: DataFrame, keep_first: bool = False) -> DataFrame:
    """``documents`` with their repeated passages cut from ``text``, and ``n_removed``: how many bytes went.

    Every copy of a passage goes, or all but one with ``keep_first``. Bytes left over from a character that was cut go too.
    A column ``n_removed`` is replaced; others, whatever their names, stay as they are.
    """
    others = [name for name in documents.columns if name not in ("text", "n_removed")]
    found = repeated_passages(documents.select("doc_id", "text", F.struct(*others).alias("others")), keep_first)
    found = found.select("others", "phrases", "runs", "text")
    schema = found.select("others", "text", F.lit(0).cast("long").alias("n_removed")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for phrases, runs, text in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                kept, size, _ = _cut(text.encode("utf-8", "surrogatepass"), phrases, runs)
                texts.append(kept.decode("utf-8", "ignore") if size else text)
                removed.append(size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], schema.names)

    return found.mapInArrow(cut, schema).select("others.*", "text", "n_removed")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages does to every document of ``folder``, with a digest of the bytes left."""
    found = repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, phrases, runs in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                kept, removed, n_spans = _cut(data, phrases, runs)
                rows.append({"n_bytes": len(data), "n_removed": removed, "n_spans": n_spans, "kept_sha256": hashlib.sha256(kept).hexdigest()})
            counts = pa.RecordBatch.from_pylist(rows, REPORT)
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts.columns], ["doc_id", *REPORT.names])

    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return found.select("doc_id", "text", "phrases", "runs").mapInArrow(report, fields)
