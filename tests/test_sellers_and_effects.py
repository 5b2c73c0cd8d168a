"""Sales changes, seller influence, late-delivery pairs and reviewed deliveries against plain computations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from ordermart import jobs
from ordermart.operators import effects, sellers
from ordermart.operators.clean import wall_clock_sql
from ordermart.sources.raw import RAW_SCHEMAS, RawTables

DAY = dt.timedelta(days=1)
START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def _splits(sold: list[int], first: int = 0) -> list[tuple]:
    size = len(sold)
    mean = sum(sold) / size
    spread = math.sqrt(sum((x - mean) ** 2 for x in sold) / size)
    if spread < 1e-12:
        return []
    sums = [round(abs(sum(sold[:at]) - at * mean), 9) for at in range(1, size + 1)]
    at = sums.index(max(sums)) + 1
    strength = max(sums) / (spread * math.sqrt(size))
    if strength <= 1.63:
        return []
    found = (first + at, sum(sold[:at]) / at, sum(sold[at:]) / (size - at), strength)
    return [found, *_splits(sold[:at], first), *_splits(sold[at:], first + at)]


def test_sales_changes_equal_a_plain_computation(spark, small):
    days = defaultdict(Counter)
    for row in jobs.orders_consolidated(spark, small).where("order_purchase_timestamp IS NOT NULL").select("seller_id", F.to_date("order_purchase_timestamp").alias("day")).collect():
        days[row.seller_id][row.day] += 1
    first, last = (pick(day for own in days.values() for day in own) for pick in (min, max))
    expected = {}
    for seller, own in days.items():
        for at, *values in _splits([own[first + place * DAY] for place in range((last - first).days + 1)]):
            expected[seller, first + at * DAY] = values
    found = {(row.seller_id, row.change_date): list(row)[2:] for row in jobs.seller_sales_changes(spark, small).collect()}
    assert expected and set(found) == set(expected)
    assert all(np.allclose(found[key], expected[key]) for key in expected)


def test_planted_changes_are_found_and_steady_sales_rarely_split():
    random = np.random.default_rng(5)
    found = [sellers.level_changes(np.concatenate([random.poisson(3, 400), random.poisson(5, 300)])) for _ in range(50)]
    assert all(any(abs(at - 400) <= 40 for at, *_ in changes) for changes in found)
    steady = [bool(sellers.level_changes(random.poisson(3, 700))) for _ in range(1000)]
    assert np.mean(steady) <= 0.025
    assert sellers.level_changes(np.full(9, 2)) == sellers.level_changes(np.array([1])) == []


def test_influence_equals_a_dense_solution(spark, small):
    lines = jobs.orders_consolidated(spark, small)
    names = sorted(row.seller_id for row in lines.select("seller_id").distinct().collect())
    visits = defaultdict(lambda: defaultdict(set))
    for row in lines.where("customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL").collect():
        visits[row.customer_unique_id][row.order_purchase_timestamp].add(row.seller_id)
    moves = np.zeros((len(names), len(names)))
    for times in visits.values():
        order = sorted(times)
        for one, other in zip(order, order[1:]):
            for origin in times[one]:
                for seller in times[other] - {origin}:
                    moves[names.index(origin), names.index(seller)] += 1
    assert moves.sum() > 0
    out = moves.sum(axis=1, keepdims=True)
    share = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * share.T, np.full(len(names), 0.15 / len(names)))
    found = {row.seller_id: row for row in jobs.seller_influence(spark, small).collect()}
    assert sorted(found) == names
    assert np.allclose([found[name].influence for name in names], exact, rtol=1e-3)
    assert all(row.position == 1 + sum(other.influence > row.influence for other in found.values()) for row in found.values())
    assert sellers.seller_influence(lines.limit(0)).count() == 0


def test_pairs_are_balanced_and_use_each_order_once(spark):
    folder = data_dir("sf0.01")
    raw = RawTables(spark, folder)
    orders = effects.comparable_orders(jobs.clean_orders(spark, folder), raw.order_items, raw.customers, raw.store_purchases).toPandas().set_index("order_id")
    pairs = effects.late_delivery_pairs(effects.comparable_orders(jobs.clean_orders(spark, folder), raw.order_items, raw.customers, raw.store_purchases)).toPandas()
    used = [*pairs["late_order_id"], *pairs["on_time_order_id"]]
    assert len(set(used)) == len(used) and len(pairs) >= 0.9 * orders["late"].sum()
    late, on_time = orders.loc[pairs["late_order_id"]], orders.loc[pairs["on_time_order_id"]]
    assert late["late"].all() and not on_time["late"].any()
    assert (late["bought_again"].to_numpy() == pairs["late_bought_again"]).all()
    for trait in effects.TRAITS:
        assert abs(late[trait].mean() - on_time[trait].mean()) <= (0.05 + 3 / math.sqrt(len(pairs))) * orders[trait].std(ddof=0)


def test_returning_buyers_are_those_of_the_next_90_days(spark):
    """Made-up orders and store purchases around one delivery."""
    milestones = "order_purchase_timestamp timestamp, order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp"
    schema = f"order_id string, customer_id string, order_status string, {milestones}"
    rows = [("first", "a", "delivered", START, START + 10 * DAY, START + 5 * DAY), ("second", "b", "delivered", START + 100 * DAY, START + 101 * DAY, START + 120 * DAY)]
    store = [("A", "toys", START - DAY), ("A", "toys", START + 10 * DAY), ("A", "toys", START + 191 * DAY + dt.timedelta(seconds=1))]
    found = effects.comparable_orders(
        spark.createDataFrame(rows, schema), spark.createDataFrame([("first", 1, "p", "s", None, 5.0, None)], RAW_SCHEMAS["order_items"]),
        spark.createDataFrame([("a", "A", "1", "x", "SP"), ("b", "A", "1", "x", "SP")], RAW_SCHEMAS["customers"]), spark.createDataFrame(store, RAW_SCHEMAS["store_purchases"]),
        START + 300 * DAY)
    by_order = {row.order_id: row for row in found.collect()}
    assert (by_order["first"].late, by_order["first"].earlier_purchases, by_order["first"].order_value, by_order["first"].bought_again) == (1, 1.0, 5.0, True)
    assert (by_order["second"].late, by_order["second"].earlier_purchases, by_order["second"].order_value, by_order["second"].bought_again) == (0, 3.0, 0.0, False)


def test_pairs_recover_a_planted_effect(spark):
    """Made-up orders: dear ones are late more often and return more; being late itself costs 0.3 of the returns."""
    random = np.random.default_rng(6)
    value = random.uniform(0, 1, 6000)
    late = random.uniform(size=6000) < 0.05 + 0.25 * value
    again = random.uniform(size=6000) < 0.4 + 0.5 * value - 0.3 * late
    rows = [(str(at), int(late[at]), float(at % 97), 9.0, float(value[at]), 0.0, bool(again[at])) for at in range(6000)]
    orders = spark.createDataFrame(rows, "order_id string, late int, purchased double, promised_days double, order_value double, earlier_purchases double, bought_again boolean")
    spark.range(1).observe(Observation(), F.count("*")).collect()  # as every table write does; the session then can't be sent to executors
    pairs = effects.late_delivery_pairs(orders).toPandas()
    assert abs(pairs["late_bought_again"].mean() - pairs["on_time_bought_again"].mean() + 0.3) < 0.07
    assert effects.late_delivery_pairs(orders.where("late = 0")).count() == 0


REVIEWED_DELIVERIES_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, updated_at AS delivered_at FROM order_updates WHERE order_id IS NOT NULL AND lower(trim(order_status)) = 'delivered' AND NOT landed_at - updated_at > INTERVAL 48 HOUR),
r AS (SELECT DISTINCT order_id, review_id, {wall_clock_sql("review_creation_date")} AS reviewed_at FROM reviews)
SELECT order_id, delivered_at, review_id, reviewed_at FROM d JOIN r USING (order_id) WHERE reviewed_at BETWEEN delivered_at AND delivered_at + INTERVAL 720 HOUR
"""


def test_reviewed_deliveries_of_whole_tables(spark, small):
    assert_same_rows(jobs.stream_reviewed_deliveries(spark, small), small, REVIEWED_DELIVERIES_SQL)


def test_influence_reads_the_lines_once(spark, small):
    lines = jobs.orders_consolidated(spark, small).select("customer_unique_id", "order_purchase_timestamp", "seller_id")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    sellers.seller_influence(lines.mapInPandas(counted, lines.schema).repartition(4)).count()
    assert read.value == lines.count()
