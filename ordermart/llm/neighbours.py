"""Approximate search for the vectors with the largest inner products.

Vectors lie in balanced posting lists, one for each of many centres; a vector near a
boundary lies in several. A query finds the nearest centres by walking a graph that
links each centre to those around it, and reads their lists. With one more component that
gives vectors equal length, nearest means largest inner product. As that component would
drown out all others of short vectors, vectors of similar length have centres and a graph
of their own.

How many lists a query must read depends on how the vectors lie. So some of the queries are
first compared with all vectors, and as many lists are read as hold nearly all they found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import read_table, stored

#: Vectors that the centres are fitted on, about, and the least from each band of lengths.
MAX_SAMPLE, BAND_SAMPLE = 40_000, 1_000
#: Each band ends where vectors are shorter than its longest one by this factor; the last one takes all shorter vectors.
BAND_RATIO, LAST_BAND = 1.25, 12
#: Vectors of one list, about, while the sample has at least `LEAST_SAMPLED` for each centre; lists of larger tables are longer.
CENTRE_VECTORS, LEAST_SAMPLED = 160, 20
#: Links of each centre in the graph, and the centres from which searches start.
LINKS, ENTRIES = 24, 32
#: A vector also joins lists whose centres are at most this much farther than its nearest one, up to `MAX_COPIES`.
COPY_RATIO, MAX_COPIES = 1.05, 4
#: Queries that are compared with all vectors: one of `PROBED_EVERY`, within these bounds.
LEAST_PROBES, MOST_PROBES, PROBED_EVERY = 16, 256, 10
#: Share of what they find that the lists read must hold.
FOUND_SHARE = 0.99
#: Queries that walk a graph together.
WALKERS = 128
#: Vectors of neighbouring lists, and queries that read them, that a task compares, about; more are split.
LIST_VECTORS = 20_000
#: Tasks that lists are dealt to, at least.
LEAST_TASKS = 16


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1))


def balanced_centres(points: np.ndarray, size: int = CENTRE_VECTORS) -> np.ndarray:
    """Means of groups of about ``size`` points: the points are halved, between two means, until groups are small."""
    random = np.random.default_rng(0)
    waiting, centres = [points], []
    while waiting:
        group = waiting.pop()
        if len(group) <= size:
            centres.append(group.mean(0))
            continue
        means = group[random.choice(len(group), 2, replace=False)]
        for _ in range(8):
            nearer = np.subtract(*_squares(group, means).T)
            order = np.argsort(nearer, kind="stable")
            halves = group[order[: len(group) // 2]], group[order[len(group) // 2 :]]
            means = np.array([half.mean(0) for half in halves])
        waiting += halves
    return np.array(centres)


@dataclass(frozen=True)
class CentreGraph:
    """Centres of vectors that are at most ``longest`` long and, for each, the places of its nearest other centres.

    Each is also linked to the next one, so that a walk can reach them all."""

    centres: np.ndarray
    links: np.ndarray
    longest: float

    @classmethod
    def build(cls, vectors: np.ndarray, longest: float, size: int = CENTRE_VECTORS) -> CentreGraph:
        """A graph of the centres of sampled ``vectors``, with about ``size`` of them each."""
        centres = balanced_centres(lengthened(vectors, longest), size)
        near = np.argsort(_squares(centres, centres), axis=1, kind="stable")[:, 1 : LINKS + 1]
        return cls(centres, np.column_stack([near, np.roll(np.arange(len(centres)), -1)]), longest)

    def lists(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """The lists that each vector belongs to."""
        squares = _squares(lengthened(vectors, self.longest), self.centres)
        order = np.argsort(squares, axis=1, kind="stable")[:, :MAX_COPIES]
        near = np.take_along_axis(squares, order, 1)
        near = near <= COPY_RATIO**2 * near[:, :1]
        return (row[keep] for row, keep in zip(order, near, strict=True))

    def _headed(self, queries: np.ndarray) -> np.ndarray:
        """Queries as long as the longest vector, which changes no order."""
        return np.column_stack([queries * (self.longest / np.sqrt((queries**2).sum(1)))[:, None], np.zeros(len(queries))])

    def width(self, queries: np.ndarray, vectors: np.ndarray) -> int:
        """Lists that each query must read so that `FOUND_SHARE` of them find the vector in the same place of ``vectors``."""
        queries, own = np.unique(queries, axis=0, return_inverse=True)
        places = np.argsort(np.argsort(_squares(self._headed(queries), self.centres), axis=1, kind="stable"), axis=1)
        lists = list(self.lists(vectors))
        width = 1 + int(np.quantile([places[query, held].min() for query, held in zip(own, lists, strict=True)], FOUND_SHARE, method="higher"))
        while width < len(self.centres):
            # The walk may miss some of the nearest centres.
            read = list(self.search(queries, width))
            if np.mean([np.isin(held, read[query]).any() for query, held in zip(own, lists, strict=True)]) >= FOUND_SHARE:
                break
            width = min(len(self.centres), width + 1 + width // 8)
        return width

    def search(self, queries: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """The ``width`` lists to read for each query: a walk over the graph goes on from the nearest centres found until it has passed them and as many more."""
        passed = min(len(self.centres), 2 * width)
        entries = np.unique(np.linspace(0, len(self.centres) - 1, ENTRIES).astype(np.int64))
        lengths = (self.centres**2).sum(1)
        for begin in range(0, len(queries), WALKERS):
            part = self._headed(queries[begin : begin + WALKERS])
            squares = np.full((len(part), len(self.centres)), np.inf)
            squares[:, entries] = _squares(part, self.centres[entries])
            waiting = np.isfinite(squares)
            while True:
                limits = np.partition(squares, passed - 1, axis=1)[:, passed - 1 : passed]
                rows, best = np.nonzero(waiting & (squares <= limits))
                if not len(rows):
                    break
                waiting[rows, best] = False
                reached = np.zeros_like(waiting)
                reached[rows[:, None], self.links[best]] = True
                rows, new = np.nonzero(reached & np.isinf(squares))
                found = (part[rows] ** 2).sum(1) - 2 * np.einsum("nd,nd->n", part[rows], self.centres[new]) + lengths[new]
                squares[rows, new] = np.maximum(0, found)
                waiting[rows, new] = True
            yield from np.argpartition(squares, width - 1, axis=1)[:, :width]


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives them all the length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))])


def nearest(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``count`` best vectors, without its ``own`` id; ties go to smaller ids."""
    for begin in range(0, len(queries), 256):
        part = queries[begin : begin + 256]
        rough = part @ vectors.T
        rough[own[begin : begin + 256, None] == ids] = -np.inf
        least = np.partition(rough, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
        for query, scores, limit in zip(part, rough, least, strict=True):
            # Matrix products round equal vectors differently by their place: measure close ones again, one way.
            close = np.flatnonzero((scores >= limit - 1e-9 * max(1.0, abs(limit) if np.isfinite(limit) else 1.0)) & np.isfinite(scores))
            exact = (vectors[close] * query).sum(1)
            best = np.lexsort((ids[close], -exact))[:count]
            yield ids[close][best], exact[best]


def _samples(banded: DataFrame, rows: int) -> Iterator[tuple[Row, float, np.ndarray]]:
    """For each band of lengths: its number and longest vector, the share of it that was sampled, and the sample."""
    bands = {row["band"]: row for row in banded.groupBy("band").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).collect()}
    rates = {number: min(1.0, max(MAX_SAMPLE / rows, BAND_SAMPLE / row["rows"])) for number, row in bands.items()}
    rate = F.create_map(*[F.lit(part) for pair in rates.items() for part in pair])[F.col("band")]
    chosen = banded.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * rate).orderBy("band", "vec_id").select("band", "embedding").toPandas()
    for number in sorted(bands):
        own = chosen["embedding"][chosen["band"] == number]
        if len(own):
            yield bands[number], rates[number], np.stack(own).astype(np.float64)


def _probed(banded: DataFrame, asked: DataFrame, count: int) -> pd.DataFrame:
    """What some of the queries find among all vectors: ``place`` of the query, its ``query``, and the ``band`` and ``embedding`` found."""
    probes = min(MOST_PROBES, max(LEAST_PROBES, asked.count() // PROBED_EVERY))
    probes = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(probes).toPandas()
    if probes.empty:
        return pd.DataFrame({"query": [], "band": [], "embedding": []})
    own, wanted = probes["vec_id"].to_numpy(), np.stack(probes["embedding"]).astype(np.float64)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), LIST_VECTORS):
                part = batch.iloc[begin : begin + LIST_VECTORS]
                near = nearest(part["vec_id"].to_numpy(), np.stack(part["embedding"]).astype(np.float64), wanted, own, count)
                for place, (found, scores) in enumerate(near):
                    yield pd.DataFrame({"place": place, "vec_id": found, "score": scores})

    first = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    found = banded.select("vec_id", "embedding").mapInPandas(best, "place int, vec_id long, score double").distinct()
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)
    rows = banded.join(F.broadcast(found.select("place", "vec_id")), "vec_id").select("place", "band", "embedding").toPandas()
    return rows.assign(query=[wanted[place] for place in rows["place"]])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner products found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query is never its own neighbour. Rows that
    lack an id or a vector, or whose vector is zero, holds missing or non-finite numbers
    or has an unusual number of components, take no part. Repeated ids count once.
    """
    spark = vectors.sparkSession
    usable = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()
    usable &= F.forall("embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf")) & ~F.isnan(value))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, value: total + value.cast("double") * value.cast("double")))
    sized = vectors.where(usable).select("vec_id", "embedding").withColumn("length", length).where("length > 0")
    sizes = sized.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("rows"), F.max("length").alias("longest"))
    common = sizes.orderBy(F.desc("rows"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], result)
    right = F.size("embedding") == common["size"]
    band = F.least(F.lit(LAST_BAND), F.floor(F.log(F.lit(common["longest"]) / F.col("length")) / math.log(BAND_RATIO))).cast("int")
    banded = sized.where(right).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), "length", band.alias("band"))
    graphs, first_list = {}, 0
    for row, rate, sample in _samples(banded, common["rows"]):
        size = max(LEAST_SAMPLED, int(CENTRE_VECTORS * rate))
        graphs[row["band"]] = first_list, CentreGraph.build(sample, row["longest"], size)
        first_list += len(graphs[row["band"]][1].centres)
    asked = queries.where(usable & right).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.lit(0).alias("band"))
    asked = asked.where(F.exists("embedding", lambda value: value != 0))
    probed = {number: rows for number, rows in _probed(banded, asked, count).groupby("band")}
    widths = {number: graphs[number][1].width(*(np.stack(rows[name]).astype(np.float64) for name in ("query", "embedding"))) for number, rows in probed.items()}

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for batch in batches:
            for begin in range(0, len(batch), 1_000):
                part = batch.iloc[begin : begin + 1_000]
                yield part, np.stack(part["embedding"]).astype(np.float64)

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector once for every list that it lies in."""
        for part, vectors in parts(batches):
            bands = part["band"].to_numpy()
            for number in np.unique(bands):
                first, graph = graphs[number]
                places = np.flatnonzero(bands == number)
                lists = list(graph.lists(vectors[places]))
                yield part[["vec_id", "embedding"]].iloc[np.repeat(places, [len(row) for row in lists])].assign(list=first + np.concatenate(lists))

    def readers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every band of lengths, with the lists that it reads there."""
        for part, vectors in parts(batches):
            for number, (first, graph) in graphs.items():
                yield part[["vec_id", "embedding"]].assign(lists=[first + row for row in graph.search(vectors, widths.get(number, 1))])

    postings = stored(banded.select("vec_id", "embedding", "band").mapInPandas(members, "vec_id long, embedding array<float>, list long"))
    asked = stored(asked.mapInPandas(readers, "vec_id long, embedding array<float>, lists array<long>"))

    # Neighbouring lists share a task, which returns only the best of them all for each query.
    tasks = max(LEAST_TASKS, postings.count() // LIST_VECTORS + 1)

    def task(number: Column) -> Column:
        return F.floor(number * tasks / first_list)

    postings = postings.withColumn("task", task(F.col("list")))
    asked = asked.withColumn("task", F.explode(F.array_distinct(F.transform("lists", task))))
    asked = asked.withColumn("lists", F.filter("lists", lambda number: task(number) == F.col("task")))

    def splits(table: DataFrame) -> dict[int, int]:
        return {row["task"]: -(-row["count"] // LIST_VECTORS) for row in table.groupBy("task").agg(F.count_distinct("vec_id").alias("count")).collect()}  # one for each task

    parts, blocks = splits(postings), splits(asked)
    sizes = [(number, parts[number], blocks[number]) for number in sorted(parts.keys() & blocks.keys())]

    def dealt(table: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        """Each row in one split of its own table, for every split of the other one."""
        counts = F.broadcast(spark.createDataFrame(sizes, "task long, parts long, blocks long"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1))
        return table.join(counts, "task").withColumn(own, F.pmod(F.xxhash64("vec_id"), own_count)).withColumn(other, every)

    parted = dealt(postings, "part", "parts", "block", "blocks")
    asked = dealt(asked, "block", "blocks", "part", "parts")

    def compare(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})]
        readers = queries.drop(columns="embedding").assign(place=np.arange(len(queries))).explode("lists").groupby("lists")["place"]
        readers = {number: places.to_numpy() for number, places in readers}
        for number, members in vectors.groupby("list"):
            if number in readers:
                members, asking = members.drop_duplicates("vec_id"), queries.iloc[readers[number]]
                own = asking["vec_id"].to_numpy()
                matrix, wanted = (np.stack(rows["embedding"]).astype(np.float64) for rows in (members, asking))
                near = list(nearest(members["vec_id"].to_numpy(), matrix, wanted, own, count))
                found.append(pd.DataFrame({
                    "query_id": np.repeat(own, [len(ids) for ids, _ in near]), "vec_id": np.concatenate([ids for ids, _ in near]), "score": np.concatenate([scores for _, scores in near]),
                }))
        ranked = pd.concat(found).drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return ranked.groupby("query_id").head(count)

    found = parted.groupBy("task", "part", "block").cogroup(asked.groupBy("task", "part", "block")).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding of ``folder``, searched among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
