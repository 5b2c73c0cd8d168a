"""Merkle manifests: one digest that commits to every record of a collection.

Records are leaves of one tree for each group (such as a language), and the groups' roots
are leaves of the tree above them. `RUN` consecutive nodes have one parent, whose digest is
that of their digests. Each level finds the members of a run by an equality join on the
places computed for a run's first node, so the work of a level is spread over all its
nodes. A record's proof, the digests beside its way up, shows that the record belongs to a
collection of which only the root is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import stored

#: Nodes that have one parent.
RUN = 8


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, as lower-case hex; each is `-` if missing, else its length in bytes, `:` and itself."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _beside(members: Column, slot: Column) -> Column:
    """The digests before and after place ``slot`` of a run."""
    return F.struct(_joined(F.slice(members, F.lit(1), slot)).alias("left"), _joined(F.slice(members, slot + 2, F.lit(RUN))).alias("right"))


_NO_STEPS = "CAST(array() AS array<struct<left: string, right: string>>)"


def _runs(nodes: DataFrame) -> DataFrame:
    """Runs of siblings: tree, place of their parent, its level's width, and their digests in order."""
    first = nodes.where(F.col("place") % RUN == 0).select("tree", "width", F.expr(f"place DIV {RUN}").alias("parent"), F.explode(F.sequence(F.lit(0), F.lit(RUN - 1))).alias("slot"))
    siblings = first.withColumn("place", F.col("parent") * RUN + F.col("slot"))
    found = siblings.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
    runs = found.groupBy("tree", "parent", "width").agg(F.sort_array(F.collect_list(F.struct("slot", "digest")))["digest"].alias("members"))
    return runs.select("tree", "parent", "members", "width", F.expr(f"(width + {RUN - 1}) DIV {RUN}").alias("parents"))


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build all trees over ``nodes`` (tree, place, digest, width: nodes of the tree).

    Returns the runs of the lowest level with ``above``, the steps from their parent to the
    tree's root, and each ``tree`` with its ``top``. A lone node is a root itself.
    """
    levels, tops = [], None
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while True:
        runs = stored(_runs(nodes))
        levels.append(runs)
        digest = F.when(F.col("width") == 1, F.col("members")[0]).otherwise(F.sha2(_joined(F.col("members")), 256))
        parents = runs.select("tree", F.col("parent").alias("place"), digest.alias("digest"), F.col("parents").alias("width"))
        ended = parents.where("width = 1").select("tree", F.col("digest").alias("top"))
        tops = ended if tops is None else tops.unionByName(ended)
        widest = -(-widest // RUN)
        if widest <= 1:
            break
        nodes = parents.where("width > 1")
    steps = levels.pop().withColumn("above", F.expr(_NO_STEPS))
    while levels:
        upper = steps.select("tree", F.col("parent").alias("upper"), F.col("members").alias("upper_members"), F.col("above").alias("upper_above"))
        lower = levels.pop().withColumn("upper", F.expr(f"parent DIV {RUN}"))
        above = F.concat(F.array(_beside(F.col("upper_members"), (F.col("parent") % RUN).cast("int"))), F.col("upper_above"))
        steps = lower.join(upper, ["tree", "upper"], "left").select("tree", "parent", "members", "width", "parents", F.coalesce(above, F.expr(_NO_STEPS)).alias("above"))
    return steps, tops


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree`` (a number that ascends with the group), ``place`` in it and the tree's ``width``.

    Rows are numbered within range partitions; the counts of each partition's groups then
    shift these numbers, so that a group may span any number of partitions.
    """
    numbered = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("number", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("part", F.shiftright("number", 33))
    counts = numbered.groupBy(F.col(group).alias("own_group"), F.col("part").alias("own_part")).agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("own_group")
    earlier = whole.orderBy("own_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("own_group", "own_part", F.min("first").over(whole).alias("tree"), F.sum("rows").over(whole).alias("width"), (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    same = (numbered["part"] == starts["own_part"]) & numbered[group].eqNullSafe(starts["own_group"])
    return numbered.join(starts, same).withColumn("place", F.col("number") + F.col("shift")).drop("own_group", "own_part", "shift", "number", "part")


def with_proofs(leaves: DataFrame, key: str, group: str) -> DataFrame:
    """``leaves`` with the ``subroot`` of their group's tree, the ``root`` of all, and a ``proof``.

    ``leaves`` needs a column ``leaf`` with digests; they ascend by ``key`` within their
    ``group``, groups by their UTF-8 bytes, missing ones first. Rows with equal keys are
    leaves of their own, ordered by digest. A proof holds, from the leaf up, the joined
    digests to the ``left`` and ``right`` of its way. Other columns pass through; those
    called subroot, root or proof are replaced. No leaves give no rows.
    """
    columns = [name for name in leaves.columns if name not in ("subroot", "root", "proof")]
    row = F.struct(*[F.col(f"`{name}`") for name in columns]).alias("row")
    # Stored first: finding the ranges reads all leaves once more, but not the records behind them.
    digests = stored(leaves.select(row, F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("digest")))
    placed = stored(_placed(digests, "group", ["key", "digest"]))
    runs, tops = _climb(placed.select("tree", "place", "digest", "width"))
    subroots = stored(_placed(tops.select(F.lit(0).alias("all"), F.col("tree").alias("own_tree"), F.col("top").alias("digest")), "all", ["own_tree"]))
    top_runs, root = _climb(subroots.select("tree", "place", "digest", "width"))
    trees = _proven(subroots, top_runs).select(F.col("own_tree").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("top_steps"))
    (digest,) = root.select("top").first() or (None,)
    found = _proven(placed, runs.join(trees, "tree"))
    return found.select("row.*", "subroot", F.lit(digest).cast("string").alias("root"), F.concat("steps", "top_steps").alias("proof"))


def _proven(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """``nodes`` with the columns of their run and their own ``steps`` up to the tree's root."""
    own = F.array(_beside(F.col("members"), (F.col("place") % RUN).cast("int")))
    steps = F.when(F.col("width") == 1, F.expr(_NO_STEPS)).otherwise(F.concat(own, F.col("above")))
    placed = nodes.withColumn("parent", F.expr(f"place DIV {RUN}"))
    return placed.join(runs.drop("width", "parents"), ["tree", "parent"]).withColumn("steps", steps)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by a proof; it equals the collection's if the record is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, from the leaf up and from left to right."""
    return F.sha2(_joined(F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)
