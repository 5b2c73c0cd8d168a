"""Finding all texts whose five-word shingles are at least three quarters the same.

Most texts share few shingles with any other. Counting, for ranges of hashed shingles,
how many of a text's occur in another text leaves only those that can have a partner.
Among them, a partner must share one of the text's rarest shingles, which gives small
groups. Inside a group, each text is looked up in the inverted lists of its shingles: the
short lists are merged and counted, and texts with enough hits are probed in the long
ones by binary search, until the required overlap is reached or out of reach.

A group too large for one task mostly consists of near copies of one text, its hub. Texts
similar to the hub are linked with it first; they needn't be compared with each other then,
only with the few that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.tables import map_texts, read_table, stored
from ordermart.llm.wordhash import shingle_sets

#: Shingles that one task handles at a time, about.
RANGE_SHINGLES = 3_000_000
#: Sets whose counts one task sums up, about.
BUCKET_SETS = 50_000
#: Weight of a long list's length when lists are divided: the longer, the fewer are left for probing.
LIST_WEIGHT = 0.01


def similar(overlap: int, one: int, other: int) -> bool:
    """Whether two sets of the given sizes have a Jaccard similarity of 0.75 or more."""
    return 7 * overlap >= 3 * (one + other)


def _set_id(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _ranges(parts: int):
    """Shingles of every batch, dealt into ranges: what a range needs to tell which of them other sets have too."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for begin in range(0, len(texts), 1_000):
                sets = {_set_id(one): one for one in shingle_sets(texts[begin : begin + 1_000]) if len(one)}
                if not sets:
                    continue
                hashes = np.concatenate(list(sets.values()))
                owner = np.repeat(np.arange(len(sets)), [len(one) for one in sets.values()])
                place = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                order = np.argsort(place, kind="stable")
                place, owner, short = place[order], owner[order], hashes[order].astype("<u4").tobytes()
                runs = np.flatnonzero((np.diff(place, prepend=place[0] + np.uint64(1)) != 0) | (np.diff(owner, prepend=-1) != 0))
                ids = np.array(list(sets), dtype="<i8")[owner[runs]].tobytes()
                counts = np.diff(runs, append=len(place)).astype("<u4").tobytes()
                first = np.flatnonzero(np.diff(place[runs], prepend=place[0] + np.uint64(1)))  # runs with which a range begins
                spans = list(zip(first.tolist(), [*first[1:].tolist(), len(runs)], strict=True))
                starts = [*runs[first].tolist(), len(place)]
                yield pd.DataFrame({
                    "part": place[runs[first]].astype(np.int32), "sets": [ids[8 * low : 8 * high] for low, high in spans],
                    "counts": [counts[4 * low : 4 * high] for low, high in spans], "shingles": [short[4 * low : 4 * high] for low, high in zip(starts[:-1], starts[1:], strict=True)],
                })

    return run


def _alone(buckets: int):
    """For one range: how many of each set's shingles no other set has, packed for each bucket of sets."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = np.frombuffer(b"".join(rows["sets"]), dtype="<i8")
        counts = np.frombuffer(b"".join(rows["counts"]), dtype="<u4")
        shingles = np.frombuffer(b"".join(rows["shingles"]), dtype="<u4")
        ids, place = np.unique(sets, return_inverse=True)
        owner = np.repeat(place, counts)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        first = np.flatnonzero(np.diff(shingles, prepend=shingles[0] ^ np.uint32(1)))
        single = np.minimum.reduceat(owner, first) == np.maximum.reduceat(owner, first)
        alone = np.bincount(owner[first[single]], minlength=len(ids)).astype("<u4")
        ids, alone = ids[alone > 0], alone[alone > 0]
        bucket = (ids.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, first = np.unique(bucket[order], return_index=True)
        spans = [order[low:high] for low, high in zip(first, [*first[1:], len(order)], strict=True)]
        return pd.DataFrame({"bucket": found, "sets": [ids[one].tobytes() for one in spans], "alone": [alone[one].tobytes() for one in spans]})

    return run


def _total(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over all ranges for the sets of one bucket."""
    ids, place = np.unique(np.frombuffer(b"".join(rows["sets"]), dtype="<i8"), return_inverse=True)
    return pd.DataFrame({"set_id": ids, "alone": np.bincount(place, np.frombuffer(b"".join(rows["alone"]), dtype="<u4"), len(ids)).astype(np.int64)})


def similar_pairs(ids: Sequence[int], sets: Sequence[np.ndarray], linked: Sequence[int] | None = None) -> list[tuple[int, int]]:
    """Links between similar sets of sorted hashes, enough to connect all that are connected.

    Sets with equal numbers in ``linked`` are connected already."""
    order = sorted(range(len(sets)), key=lambda place: len(sets[place]))
    sets = [sets[place] for place in order]
    sizes = np.array([len(one) for one in sets])
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    ranked = np.argsort(hashes, kind="stable")  # inverted lists one after another, each from small to large sets
    listed = owner[ranked]
    new = np.diff(hashes[ranked], prepend=~hashes[ranked[0]]) != 0
    list_start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    place = np.empty(len(ranked), dtype=np.int64)
    place[ranked] = np.arange(len(ranked))
    set_start = np.cumsum(sizes) - sizes
    root = np.arange(len(sets)) if linked is None else np.asarray(linked)[order]
    links = []
    for query, (one, size) in enumerate(zip(sets, sizes, strict=True)):
        ends = place[set_start[query] : set_start[query] + size]
        starts = list_start[ends]
        lengths = ends - starts
        needed = -(-3 * size // 4)  # an earlier set is no larger, and at least three quarters as large
        longest = int(lengths.max())
        if not longest:
            continue
        probed = min(needed - 1, int(needed / (LIST_WEIGHT * np.log(longest + 1) + 1)))
        by_length = np.argsort(lengths, kind="stable")
        merged, long = by_length[: size - probed], by_length[size - probed :]
        spans = lengths[merged]
        entries = np.repeat(starts[merged] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        others, hits = np.unique(listed[entries], return_counts=True)
        fit = (hits >= needed - probed) & (4 * sizes[others] >= 3 * size) & (root[others] != root[query])
        others, hits = others[fit], hits[fit]
        probes = np.sort(one[long])
        best = np.argsort(-hits, kind="stable")
        others, hits = others[best], hits[best]
        while len(others):
            other, overlap = int(others[0]), int(hits[0])
            found = np.searchsorted(sets[other], probes)
            found[found == sizes[other]] = 0
            overlap += int((sets[other][found] == probes).sum())
            if similar(overlap, size, sizes[other]):
                links.append((ids[order[query]], ids[order[other]]))
                old, kept = root[query], root[other]
                root[root == old] = kept
                keep = root[others] != kept
                others, hits = others[keep], hits[keep]
            else:
                others, hits = others[1:], hits[1:]
    return links


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one group of candidates."""
    rows = rows.drop_duplicates("doc_id")
    sets = [np.sort(np.asarray(one, dtype=np.int64).view(np.uint64)) for one in rows["shingles"]]
    return pd.DataFrame(similar_pairs(rows["doc_id"].tolist(), sets, rows["hub"].to_numpy()), columns=["a", "b"], dtype="int64")


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all sets sharing one of their rarest shingles, of which similar sets share at least one."""
    shingles = sets.select("doc_id", "n_shingles", F.explode("shingles").alias("shingle"))
    known = shingles.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("doc_id").alias("leader")).where("sets > 1")
    of_set = Window.partitionBy("doc_id")
    shared = shingles.join(known, "shingle").withColumn("shared", F.count("*").over(of_set))
    rank = F.row_number().over(of_set.orderBy("sets", "shingle")) + F.col("n_shingles") - F.col("shared")
    rarest = shared.withColumn("rank", rank).where(F.col("rank") <= F.col("n_shingles") - F.ceil(F.col("n_shingles") * 3 / 4) + 1)
    return rarest.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()


def _hub_links(sets: DataFrame, large: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links (a, b) between texts of large groups and their group's hub, where similar.

    The hub is the text with which most others share a rare shingle. It meets every block
    of its group separately, so that no task gets more than one block. ``large`` holds doc_id,
    group and ``blocks``, the number of tasks that the group fills."""
    followers = candidates.groupBy(F.col("b").alias("doc_id")).agg(F.count("*").alias("followers"))
    best = F.max_by("doc_id", F.struct(F.coalesce("followers", F.lit(0)), "doc_id")).alias("hub")
    hubs = large.join(followers, "doc_id", "left").groupBy("group", "blocks").agg(best)
    hub_sets = hubs.join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
    dealt = hub_sets.select("group", "hub", "of_hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    texts = sets.join(large, "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    overlap = F.size(F.array_intersect("shingles", "of_hub"))
    near = 7 * overlap >= 3 * (F.size("shingles") + F.size("of_hub"))
    return texts.select("doc_id", "shingles", "group", "block").join(dealt, ["group", "block"]).where(near & (F.col("doc_id") != F.col("hub"))).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))


def _numbers(count: str) -> F.Column:
    """The numbers from 0 to one less than the column ``count``; none if that is 0."""
    return F.filter(F.sequence(F.lit(0).cast("long"), F.col(count)), lambda number: number < F.col(count))


def _large_group_tasks(large: DataFrame, near: DataFrame) -> DataFrame:
    """Tasks in which every two texts of a large group meet, other than two that are linked with its hub.

    Texts linked with the hub and open ones lie in blocks of their own; a task holds two blocks, one of them open."""
    hubs = near.select(F.col("a").alias("doc_id"), F.col("b").alias("hub")).unionByName(near.select(F.col("b").alias("doc_id"), F.col("b").alias("hub")).distinct())
    texts = large.join(hubs, "doc_id", "left")
    closed = F.col("hub").isNotNull()

    def blocks(chosen: F.Column) -> F.Column:
        return F.ceil(F.coalesce(F.sum(F.when(chosen, F.col("n_shingles"))), F.lit(0)) / RANGE_SHINGLES)

    texts = texts.join(texts.groupBy("group").agg(blocks(closed).alias("closed_blocks"), blocks(~closed).alias("open_blocks")), "group")
    own = F.pmod(F.xxhash64("doc_id"), F.when(closed, F.col("closed_blocks")).otherwise(F.col("open_blocks")))

    def task(kind: str, one: F.Column, other: F.Column) -> F.Column:
        return -1 - F.abs(F.xxhash64("group", F.lit(kind), one, other) % (1 << 60))

    with_open = F.transform(_numbers("open_blocks"), lambda other: F.when(closed, task("closed", other, own)).otherwise(task("open", F.least(own, other), F.greatest(own, other))))
    with_closed = F.when(closed, F.array().cast("array<bigint>")).otherwise(F.transform(_numbers("closed_blocks"), lambda other: task("closed", own, other)))
    dealt = texts.withColumn("task", F.explode(F.concat(with_open, with_closed)))
    return dealt.select("doc_id", F.coalesce("hub", "doc_id").alias("hub"), "task")


def similar_groups(documents: DataFrame) -> DataFrame:
    """Every document's doc_id, ``n_shingles`` and ``component_id``: the smallest doc_id that links lead to.

    Links join documents of ``documents`` (doc_id, text) whose sets of shingles have a
    Jaccard similarity of 0.75 or more; documents without words link with none. Missing
    texts are empty. Every text is compared as a whole.
    """
    documents = documents.select("doc_id", "text")

    def described(texts: list[str]) -> Iterator[tuple[int, int | None]]:
        return ((len(one), _set_id(one) if len(one) else None) for one in shingle_sets(texts))

    members = stored(map_texts(documents, "text", described, "n_shingles long, set_id long"))
    first = members.where("set_id IS NOT NULL").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    parts = total // RANGE_SHINGLES + 1
    ranges = documents.mapInPandas(_ranges(parts), "part int, sets binary, counts binary, shingles binary")
    alone = ranges.groupBy("part").applyInPandas(_alone(members.count() // BUCKET_SETS + 1), "bucket int, sets binary, alone binary")
    alone = alone.groupBy("bucket").applyInPandas(_total, "set_id long, alone long")
    open_sets = first.join(alone, "set_id", "left").where(F.col("n_shingles") - F.coalesce("alone", F.lit(0)) >= F.col("n_shingles") * 3 / 4)
    chosen = stored(open_sets.select(F.col("first_id").alias("doc_id"), "n_shingles"))

    def listed(texts: list[str]) -> Iterator[tuple[np.ndarray]]:
        return ((one.view(np.int64),) for one in shingle_sets(texts))

    sets = stored(map_texts(documents.join(chosen, "doc_id"), "text", listed, "shingles array<long>"))
    candidates = stored(_candidates(sets))
    groups = connected_components(candidates)
    group = F.coalesce("component", "doc_id")
    sizes = sets.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", group.alias("group"))
    blocks = F.ceil(F.sum("n_shingles") / RANGE_SHINGLES).alias("blocks")
    placed = stored(sizes.join(sizes.groupBy("group").agg(blocks, F.count("*").alias("sets")).where("sets > 1"), "group").drop("sets"))
    large = placed.where("blocks > 1")
    near = stored(_hub_links(sets, large.select("doc_id", "group", "blocks"), candidates))
    small = placed.where("blocks = 1").select("doc_id", F.col("doc_id").alias("hub"), F.pmod(F.xxhash64("group"), F.lit(parts)).alias("task"))
    dealt = small.unionByName(_large_group_tasks(large, near))
    links = sets.select("doc_id", "shingles").join(dealt, "doc_id").groupBy("task").applyInPandas(_linked, "a long, b long")
    components = connected_components(links.unionByName(near))
    classes = first.join(components, F.col("first_id") == F.col("node"), "left").select("set_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    found = members.join(classes, ["set_id", "n_shingles"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents of ``folder``."""
    return similar_groups(read_table(spark, folder, "documents"))
