"""Change-feed merges into stored tables.

Orders, fact lines and mart sums are kept in tables to which each run adds only what
changed (:class:`~ordermart.sources.runs.RunTable`). The newest version of an order counts,
so taking in a feed row twice changes nothing."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import changes, facts, mart_sums
from ordermart.operators.clean import deduplicated_orders
from ordermart.sources.runs import RunTable

# Columns of the incrementally maintained fact table.
INCREMENTAL_FACT_COLUMNS = (
    "seller_id", "product_id", "customer_id", "order_id", "order_status",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date", "order_item_id",
    "price", "freight_value", "customer_unique_id", "customer_city", "customer_state",
    "product_category_name", "seller_city", "seller_state",
)


def _newest(updates: DataFrame) -> DataFrame:
    """The newest usable version of each order in feed rows."""
    usable = updates.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    return changes.latest_versions(usable.select(*changes.ORDER_COLUMNS, *changes.VERSION_COLUMNS))


def _state_rows(state: DataFrame, name: str) -> DataFrame:
    others = [c for c in changes.ORDER_COLUMNS if c != "order_id"]
    return state.select("order_id", F.struct(*changes.VERSION_COLUMNS, *others).alias(name))


def _current_states(rows: DataFrame, run: int) -> DataFrame:
    """The last state stored of every order; those whose last state is missing are gone."""
    last = rows.groupBy("order_id").agg(F.max_by("state", "changed_in").alias("state"), F.max("changed_in").alias("changed_in"))
    return last.where("state IS NOT NULL")


def store_upserted_orders(spark: SparkSession, shop_orders: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Merge a snapshot and a feed into the stored order state by key; return its cleaned orders.

    Versions from earlier feeds stay until a newer one comes. Orders known from
    snapshots only follow the snapshot given, and go when it lacks them. Only orders
    whose state changes are written, so applying the same input again adds no rows."""
    base = changes.base_state(deduplicated_orders(shop_orders))
    incoming = _state_rows(changes.latest_versions(base.unionByName(_newest(updates))), "new")
    table = RunTable(spark, root, _current_states)
    run = 0 if table.last is None else table.last + 1
    if run:
        state = F.when(F.col("old.updated_at").isNull(), F.col("new")).otherwise(F.greatest("old", "new"))
        both = table.read().withColumnRenamed("state", "old").join(incoming, "order_id", "full").withColumn("state", state)
        changed = both.where(~F.col("state").eqNullSafe(F.col("old")))
    else:
        changed = incoming.withColumnRenamed("new", "state")
    table.write(run, changed.select("order_id", "state", F.lit(run).alias("changed_in")))
    return changes.kept_orders(table.read().select("order_id", "state.*"))


class CurrentTables:
    """An order-line fact table, and on request the marts over it, kept current from the change feed.

    A run takes in the feed rows landed since the last one. It stores the orders that
    change, their new lines, and what these change in the marts' sums; last, it notes how
    far it has read, which makes the run count. So a stop at any point neither loses nor
    repeats rows, and nothing is rebuilt from all orders.

    ``root`` holds the stored tables. With ``reviews``, the marts are kept too; an order's
    reviews then count as they were when the order last changed."""

    def __init__(
        self, spark: SparkSession, root: str, shop_orders: DataFrame, items: DataFrame, customers: DataFrame,
        products: DataFrame, sellers: DataFrame, reviews: DataFrame | None = None,
    ):
        """Open the tables; those that aren't there yet are built from the snapshot."""
        self.spark, self.sources, self.reviews = spark, (items, customers, products, sellers), reviews
        self.orders = RunTable(spark, f"{root}/orders", lambda rows, run: changes.latest_versions(rows))
        self.lines = RunTable(spark, f"{root}/lines", self._current_lines)
        names = () if reviews is None else ("customer_summary", "product_summary", "seller_summary")
        self.sums = {name: RunTable(spark, f"{root}/{name}", partial(self._current_sums, name)) for name in names}
        self.taken = RunTable(spark, f"{root}/taken")
        if self.taken.last is None:
            self._store(0, changes.base_state(deduplicated_orders(shop_orders)), None)

    def _current_lines(self, rows: DataFrame, run: int) -> DataFrame:
        """Lines written when their order last changed; an order that isn't kept any more wrote none then."""
        # Only newer versions of an order are ever stored, so its last run has the current one.
        last = self.orders.rows(run).groupBy("order_id").agg(F.max("changed_in").alias("changed_in"))
        return rows.join(last, ["order_id", "changed_in"])

    @staticmethod
    def _current_sums(mart: str, rows: DataFrame, run: int) -> DataFrame:
        return mart_sums.combined_sums(rows, mart)

    def _store(self, run: int, orders: DataFrame, landed: int | None) -> None:
        """Store run number ``run``: new versions of orders and all that follows from them."""
        self.orders.write(run, orders.withColumn("changed_in", F.lit(run)))
        changed = self.orders.changes(run)
        lines = facts.orders_consolidated(changes.kept_orders(changed).drop("updated_at"), *self.sources).select(*INCREMENTAL_FACT_COLUMNS)
        if self.reviews is not None:
            lines = mart_sums.with_review_stats(lines, self.reviews)
        self.lines.write(run, lines.withColumn("changed_in", F.lit(run)))
        new = self.lines.changes(run)
        old = new.limit(0)
        if run and self.sums:
            touched = self.lines.rows(run - 1).join(changed, "order_id", "left_semi")
            old = self._current_lines(touched, run - 1).checkpoint()
        for name, table in self.sums.items():
            table.write(run, mart_sums.changed_sums(new, old, name))
        self.taken.write(run, self.spark.createDataFrame([(landed,)], "landed long").coalesce(1))

    def refresh(self, updates: DataFrame, until: datetime.datetime | None = None) -> int:
        """Take in feed rows landed after the last run (and not after ``until``,
        when given). Returns feed rows processed."""
        done = self.taken.last
        mark = self.taken.read(done).agg(F.max("landed")).first()[0]
        new = updates
        if mark is not None:
            new = new.where(F.col("landed_at") > F.timestamp_micros(F.lit(mark)))
        if until is not None:
            new = new.where(F.col("landed_at") <= F.lit(until))
        rows, landed = new.agg(F.count(F.lit(1)), F.max(F.unix_micros("landed_at"))).first()
        if rows:
            newest = _newest(new)
            known = self.orders.rows(done).join(newest.select("order_id"), "order_id", "left_semi")
            stored = _state_rows(self.orders.combine(known, done), "old")
            newer = _state_rows(newest, "new").join(stored, "order_id", "left").where("old IS NULL OR new > old")
            self._store(done + 1, newer.select("order_id", "new.*").select(*newest.columns), landed)
        return rows

    def read(self) -> DataFrame:
        """The fact table after the last complete run."""
        return self.lines.read(self.taken.last).select(*INCREMENTAL_FACT_COLUMNS)

    def read_mart(self, name: str) -> DataFrame:
        """A stored mart after the last complete run."""
        return mart_sums.finished_mart(self.sums[name].read(self.taken.last), name)
