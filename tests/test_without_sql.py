"""Queries that SQL cannot state exactly, checked against brute force in plain
Python, exact round trips, stated error bounds or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, rows_of, same_rows, sql_rows
from ordermart import jobs
from ordermart.functions.columns import MILESTONES, valid_score_text
from ordermart.operators import changes, facts, marts, models, reports
from ordermart.operators.marts import category_column
from ordermart.plans import incremental, refresh
from ordermart.sources import runs
from ordermart.sources.raw import RAW_SCHEMAS, RawTables
from ordermart.sources.tables import Warehouse


def _fold(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).lower()


def test_canonical_cities_match_brute_force(spark, small):
    rows = duck(small).execute("SELECT customer_id, customer_city, customer_state FROM customers").fetchall()
    accounts, variants = defaultdict(set), defaultdict(set)
    for cid, city, state in rows:
        if city is None:
            continue
        key = (" ".join(_fold(city).split()), state)
        accounts[key].add(cid)
        variants[key].add(city)
    want = sorted(((k[0], k[1], len(accounts[k]), len(variants[k])) for k in accounts), key=repr)
    got = sorted((tuple(r) for r in jobs.canonical_customer_cities(spark, small).collect()), key=repr)
    assert got == want


def test_keyword_counts_match_brute_force(spark, small):
    rows = duck(small).execute("SELECT review_score, review_comment_message FROM reviews").fetchall()
    counts = Counter()
    for score, msg in rows:
        s = (score or "").strip()
        group = "low" if s in ("1", "2") else "high" if s in ("4", "5") else None
        if group is None or msg is None:
            continue
        words = {w for w in re.findall(r"[^\W_]+", _fold(msg)) if len(w) >= 3}
        for w in words:
            counts[(group, w)] += 1
    got = {(r.score_group, r.word): r.reviews for r in jobs.review_keyword_counts(spark, small).collect()}
    assert got == dict(counts)


def test_approx_distinct_within_five_percent(spark, small):
    exact = dict(duck(small).execute(
        "SELECT customer_state, count(DISTINCT customer_unique_id) FROM customers GROUP BY 1").fetchall())
    for r in jobs.approx_distinct_buyers_by_state(spark, small).collect():
        assert abs(r.approx_buyers - exact[r.customer_state]) <= 0.05 * exact[r.customer_state] + 1e-9


def test_heavy_sellers_bounds(spark):
    folder = data_dir("sf0.01")
    exact = dict(duck(folder).execute("SELECT seller_id, count(*) FROM order_items GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.seller_id: r.est_lines for r in jobs.approx_heavy_sellers(spark, folder).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(est - exact[s]) <= 0.001 * n for s, est in got.items())


def test_order_value_quantiles_within_rank_bounds(spark, small):
    fact = jobs.orders_consolidated(spark, small)
    values = defaultdict(list)
    per = fact.select(category_column().alias("c"), "order_id", (F.col("price") + F.col("freight_value")).alias("v")) \
        .groupBy("c", "order_id").agg(F.coalesce(F.sum("v"), F.lit(0.0)).alias("v")).collect()
    for r in per:
        values[r.c].append(r.v)
    for r in jobs.approx_order_value_quantiles(spark, small).collect():
        vs = sorted(values[r.category])
        assert r.orders == len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert any(abs(k - q * len(vs)) <= 0.01 * len(vs) + 1 for k in ranks)


def test_sample_is_a_subset_of_plausible_size_and_repeatable(spark):
    folder = data_dir("sf0.01")
    fact_rows = Counter(tuple(r) for r in jobs.orders_consolidated(spark, folder).select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_unique_id", "price", "freight_value").collect())
    first = jobs.sample_order_lines(spark, folder).collect()
    n = sum(fact_rows.values())
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert all(c <= fact_rows[k] for k, c in Counter(tuple(r) for r in first).items())
    assert sorted(first) == sorted(jobs.sample_order_lines(spark, folder).collect())


def test_frequent_sets_and_rules_match_brute_force(spark, small):
    fact = jobs.orders_consolidated(spark, small)
    baskets = [frozenset(r.items) for r in fact.select("order_id", category_column().alias("c"))
               .groupBy("order_id").agg(F.collect_set("c").alias("items")).collect()]
    n = len(baskets)
    support = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for s in combinations(sorted(b), k):
                support[s] += 1
    frequent = {s: c for s, c in support.items() if c >= 0.001 * n}
    got = {tuple(r.items): r.orders for r in jobs.frequent_category_sets(spark, small).collect()}
    assert got == frequent
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in jobs.category_association_rules(spark, small).collect()}
    want = {}
    for s, c in frequent.items():
        if len(s) >= 2:
            for y in s:
                a = tuple(x for x in s if x != y)
                conf = c / frequent[a]
                if conf >= 0.05:
                    want[(a, y)] = conf
    assert set(rules) == set(want)
    assert all(abs(rules[k] - want[k]) < 1e-9 for k in want)


def test_streams_equal_their_batch_answers(spark, small):
    assert_same_rows(jobs.stream_payments_summary(spark, small), small, facts.PAYMENTS_SUMMARY_SQL)
    latest = "SELECT order_id, customer_id, order_status, updated_at, landed_at FROM (" + changes.LATEST_ORDER_VERSIONS_SQL + ")"
    assert_same_rows(jobs.stream_latest_order_status(spark, small), small, latest)
    assert_same_rows(jobs.stream_dedup_order_updates(spark, small), small, "SELECT DISTINCT * FROM order_updates")
    assert_same_rows(jobs.stream_seller_line_totals(spark, small), small,
                     "SELECT seller_id, count(*), coalesce(sum(price + freight_value), 0) FROM order_items GROUP BY 1")
    bronze = jobs.stream_bronze_append(spark, small)
    assert bronze.count() == duck(small).execute("SELECT count(*) FROM order_updates").fetchall()[0][0]
    assert bronze.where(F.col("ingestion_timestamp").isNull()).count() == 0


def test_stream_restart_neither_loses_nor_repeats(spark, small):
    """A second run over the same progress processes nothing new."""
    first = rows_of(jobs.stream_seller_line_totals(spark, small))
    assert rows_of(jobs.stream_seller_line_totals(spark, small)) == first


def test_hourly_status_counts_match_brute_force(spark, small):
    sql = """
    SELECT time_bucket(INTERVAL 1 HOUR, updated_at) AS ws, time_bucket(INTERVAL 1 HOUR, updated_at) + INTERVAL 1 HOUR AS we,
      lower(trim(order_status)) AS status, count(*) AS updates
    FROM order_updates WHERE NOT (landed_at - updated_at > INTERVAL 2 DAY) GROUP BY 1, 2, 3"""
    assert_same_rows(jobs.stream_status_counts_hourly(spark, small), small, sql)


FACT_OF_MERGED_ORDERS = f"SELECT {', '.join(incremental.INCREMENTAL_FACT_COLUMNS)} FROM ({facts.fact_sql(changes.UPSERT_ORDER_UPDATES_SQL)})"


def _current_tables(spark, folder, root):
    raw = RawTables(spark, folder)
    return incremental.CurrentTables(spark, root, raw.shop_orders, raw.order_items, raw.customers, raw.products, raw.sellers, raw.reviews), raw.order_updates


def test_current_tables_equal_a_rebuild_after_stops(spark, small, tmp_path, monkeypatch):
    """In parts, with a stop after each of the tables that a run writes, and the whole tables stored anew on the way."""
    monkeypatch.setattr(runs, "WHOLE_EVERY", 3)
    tables, updates = _current_tables(spark, small, str(tmp_path))
    days = sorted(r.landed_at for r in updates.select("landed_at").distinct().collect())
    write = runs.RunTable.write
    assert tables.refresh(updates, until=days[len(days) // 6]) > 0
    for part, name in enumerate(["lines", "customer_summary", "seller_summary", "taken"], 2):

        def stop(table, run, rows, name=name):
            if table.path.endswith(name):
                raise InterruptedError
            write(table, run, rows)

        before = rows_of(tables.read_mart("seller_summary"))
        monkeypatch.setattr(runs.RunTable, "write", stop)
        with pytest.raises(InterruptedError):
            tables.refresh(updates, until=days[part * len(days) // 6])
        monkeypatch.setattr(runs.RunTable, "write", write)
        tables, _ = _current_tables(spark, small, str(tmp_path))
        assert rows_of(tables.read_mart("seller_summary")) == before
        assert 0 < tables.refresh(updates, until=days[part * len(days) // 6]) < updates.count()
    assert tables.refresh(updates) > 0 and tables.refresh(updates) == 0
    assert_same_rows(tables.read(), small, FACT_OF_MERGED_ORDERS)
    reviews = RawTables(spark, small).reviews
    for name, mart in (("customer_summary", marts.customer_summary), ("seller_summary", marts.seller_summary), ("product_summary", lambda fact, _: marts.product_summary(fact))):
        want = mart(tables.read(), reviews)
        got = tables.read_mart(name)
        assert got.columns == want.columns and got.dtypes == want.dtypes
        assert len(rows_of(got)) == want.count() and same_rows(rows_of(got), rows_of(want)) == []


def test_orders_that_move_or_end_change_their_groups(spark, tmp_path):
    """Made-up orders: one changes its buyer, one is canceled, one is new; the price of one line is missing."""
    at = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    milestones = (None,) * 5
    orders = [("o1", "a", "delivered", *milestones), ("o2", "a", "delivered", *milestones), ("o4", "b", "shipped", *milestones)]
    feed = [("o1", "b", "delivered", *milestones, at, at), ("o2", "a", "canceled", *milestones, at, at), ("o3", "b", "shipped", *milestones, at, at)]
    lines = [(f"o{number}", 1, "p", "s", None, None if number == 4 else 10.1 * number, 0.2) for number in range(1, 5)]
    frames = [spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in (
        ("shop_orders", orders), ("order_items", lines), ("customers", [("a", "A", "1", "x", "SP"), ("b", "B", "1", "x", "SP")]),
        ("products", [("p", "toys", 1, 1)]), ("sellers", [("s", "1", "x", "SP")]), ("reviews", [("r", "o1", "4", None, None, None, None)] * 2))]
    tables = incremental.CurrentTables(spark, str(tmp_path), *frames)
    tables.refresh(spark.createDataFrame([], RAW_SCHEMAS["order_updates"]))
    assert {r.customer_id: r.total_orders for r in tables.read_mart("customer_summary").collect()} == {"A": 2, "B": 1}
    assert [r.total_revenue for r in tables.read_mart("customer_summary").where("customer_id = 'B'").collect()] == [None]
    tables.refresh(spark.createDataFrame(feed, RAW_SCHEMAS["order_updates"]))
    (row,) = tables.read_mart("customer_summary").collect()
    assert (row.customer_id, row.total_orders, row.avg_review_score) == ("B", 3, 4.0) and abs(row.total_revenue - (2 * 10.3 + 30.5)) < 1e-9


def test_stored_tables_go_on_from_the_last_run(spark, small):
    assert_same_rows(jobs.incremental_fact_refresh(spark, small), small, FACT_OF_MERGED_ORDERS)
    assert_same_rows(jobs.incremental_fact_refresh(spark, small), small, FACT_OF_MERGED_ORDERS)
    first = rows_of(jobs.incremental_gold_refresh(spark, small))
    assert rows_of(jobs.incremental_gold_refresh(spark, small)) == first


def test_upsert_follows_a_new_snapshot_and_writes_only_changes(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "WHOLE_EVERY", 2)
    raw = RawTables(spark, small)
    half = raw.shop_orders.where(F.xxhash64("order_id") % 2 == 0)
    incremental.store_upserted_orders(spark, half, raw.order_updates, str(tmp_path))
    whole = rows_of(incremental.store_upserted_orders(spark, raw.shop_orders, raw.order_updates, str(tmp_path)))
    assert same_rows(whole, sql_rows(small, changes.UPSERT_ORDER_UPDATES_SQL)) == [] and len(whole) > half.count() / 2
    assert rows_of(incremental.store_upserted_orders(spark, raw.shop_orders, raw.order_updates, str(tmp_path))) == whole
    assert runs.RunTable(spark, str(tmp_path)).changes(2).isEmpty()
    gone = incremental.store_upserted_orders(spark, raw.shop_orders.limit(0), raw.order_updates, str(tmp_path))
    assert gone.where("updated_at IS NULL").count() == 0 and gone.count() > 0


def test_clustered_rewrite_keeps_rows_and_prunes_months(spark, small):
    stored = jobs.clustered_fact_rewrite(spark, small)
    cols = ["order_id", "order_item_id", "seller_id", "product_id", "customer_id", "customer_state",
            "order_purchase_timestamp", "price", "freight_value"]
    fact = jobs.orders_consolidated(spark, small).select(*cols)
    assert sorted(rows_of(stored.drop("purchase_month"))) == sorted(rows_of(fact))
    plan = stored.where(F.col("purchase_month") == "2017-05")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan


def test_refresh_report_counts_match_queries(spark, small):
    report = {(r.layer, r.table_name): r.row_count for r in jobs.full_refresh(spark, small).collect()}
    assert len(report) == 12
    assert report[("silver", "orders_consolidated")] == jobs.orders_consolidated(spark, small).count()
    assert report[("gold", "customer_summary")] == jobs.customer_summary(spark, small).count()
    exports = {r.table_name: r.row_count for r in jobs.export_marts(spark, small).collect()}
    assert exports["seller_summary"] == report[("gold", "seller_summary")]


def test_guarded_refresh_rebuilds_only_from_rows_that_pass(spark, small, tmp_path):
    warehouse, sources = Warehouse(str(tmp_path)), refresh.raw_sources(spark, small)
    known = sources["orders"].where("order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL")
    passing = sources | {
        "orders": known.dropDuplicates(["order_id"]).withColumns({m: F.lit(None).cast("string") for m in MILESTONES}),
        "payments": sources["payments"].where("order_id IS NOT NULL AND payment_value >= 0"),
        "reviews": sources["reviews"].where("review_score IN ('1', '5')"),
    }
    first = refresh.guarded_refresh(spark, passing, warehouse).collect()
    assert len(first) == 20 and {r.status for r in first} == {"written", "passed"}
    stored = {name: rows_of(spark.read.parquet(warehouse.path("gold", name))) for name in refresh.GOLD_TABLES}
    second = refresh.guarded_refresh(spark, sources, warehouse).collect()
    assert len(second) == 20 and {r.status for r in second if r.stage in ("silver", "gold")} == {"skipped"}
    assert {r.item for r in second if r.status == "failed"} >= {"shop_orders.status_known", "reviews.score_in_range"}
    assert {name: rows_of(spark.read.parquet(warehouse.path("gold", name))) for name in refresh.GOLD_TABLES} == stored


def test_segment_centres_are_means_and_nearest(spark, small):
    found = {r.buyer_id: r for r in jobs.buyer_segments_kmeans(spark, small).collect()}
    buyers = jobs.rfm_segments(spark, small).collect()
    assert len(found) == len(buyers)
    raw = np.array([[b.recency_days, b.frequency, math.log1p(b.monetary)] for b in buyers], dtype=float)
    spread = raw.std(axis=0)
    points = (raw - raw.mean(axis=0)) / np.where(spread > 0, spread, 1)
    segment = np.array([found[b.buyer_id].segment for b in buyers])
    assert set(segment) == set(range(5))
    centres = np.array([points[segment == i].mean(axis=0) for i in range(5)])
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    own = distances[np.arange(len(points)), segment]
    assert np.allclose(own, [found[b.buyer_id].distance for b in buyers], atol=1e-6)
    assert (own <= distances.min(axis=1) + 1e-6).all()


def _held_out_error(scored):
    """Squared error of the predictions on held-out orders, as a share of that of the training mean."""
    rows = scored.collect()
    mean = np.mean([r.actual_days for r in rows if not r.holdout])
    held = np.array([(r.actual_days, r.predicted_days) for r in rows if r.holdout])
    return ((held[:, 0] - held[:, 1]) ** 2).sum() / ((held[:, 0] - mean) ** 2).sum()


def test_delivery_days_follow_routes_and_sellers(spark):
    """Service and route explain most of the variance; a second set of times is made to depend on the seller alone."""
    folder = data_dir("sf0.01")
    assert _held_out_error(jobs.delivery_days_model(spark, folder)) < 0.4
    raw = RawTables(spark, folder)
    fact = jobs.orders_consolidated(spark, folder)
    seller = fact.groupBy("order_id").agg(F.min("seller_id").alias("seller"))
    days = F.coalesce(F.xxhash64("seller") % 10, F.lit(0)) + 15
    orders = jobs.clean_orders(spark, folder).join(seller, "order_id", "left").withColumn(
        "order_delivered_customer_date", F.col("order_purchase_timestamp") + F.make_dt_interval(days.cast("int"))).drop("seller")
    assert _held_out_error(models.delivery_days_model(orders, fact, raw.customers, raw.shipping_quotes.limit(0))) < 0.6


def test_forecast_beats_repeating_the_last_week(spark):
    folder = data_dir("sf0.01")
    rows = jobs.category_demand_forecast(spark, folder).collect()
    sold = Counter()
    for r in jobs.orders_consolidated(spark, folder).where("order_purchase_timestamp IS NOT NULL").select(
            category_column().alias("c"), F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("w")).collect():
        sold[r.c, r.w] += 1
    latest, week = max(w for _, w in sold), dt.timedelta(days=7)
    past = [r for r in rows if r.week_start < latest]
    assert {(r.category, r.week_start) for r in rows} == {
        (c, latest + i * week) for c in {c for c, w in sold if w < latest - 8 * week} for i in range(-8, 8)}
    assert all(r.actual_units == sold[r.category, r.week_start] for r in past)
    assert all(r.actual_units is None for r in rows if r.week_start >= latest) and min(r.forecast_units for r in rows) >= 0
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in past)
    assert error <= sum((sold[r.category, latest - 9 * week] - r.actual_units) ** 2 for r in past)


def test_sentiment_model_separates_held_out_reviews(spark):
    folder = data_dir("sf0.01")
    scored = jobs.review_sentiment_model(spark, folder)
    labels = spark.read.parquet(f"{folder}/reviews.parquet").select(
        "review_id", "order_id", valid_score_text("review_score").alias("s")).where(F.col("s").isin(1, 2, 4, 5)).dropDuplicates(["review_id", "order_id"])
    held = scored.where("holdout").join(labels, ["review_id", "order_id"]).withColumn("label", (F.col("s") <= 2).cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="p_negative", labelCol="label").evaluate(held) >= 0.8


def test_low_review_risk_model_beats_chance_on_held_out_orders(spark):
    folder = data_dir("sf0.01")
    scored = jobs.low_review_risk_model(spark, folder)
    means = spark.read.parquet(f"{folder}/reviews.parquet").select(
        "order_id", valid_score_text("review_score").alias("s")).where(F.col("s").isNotNull()).groupBy("order_id").agg(F.avg("s").alias("m"))
    held = scored.where("holdout").join(means, "order_id").withColumn("label", (F.col("m") <= 2).cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(held) >= 0.6


def test_recommendations_beat_popularity_where_tastes_differ(spark):
    """Made-up buyers of two tastes; one category of each buyer is hidden and asked for."""
    draw, lines, hidden = random.Random(3), [], {}
    for buyer in range(600):
        taste = 0 if buyer % 3 else 10
        bought = draw.sample(range(taste, taste + 10), 4)
        hidden[str(buyer)] = f"c{bought.pop()}"
        lines += [(str(buyer), f"c{category}") for category in bought]
    hits, plain = _recommended(spark, lines, hidden)
    assert hits > 1.2 * plain


def _recommended(spark, lines, hidden):
    """Buyers whose hidden category is among their five recommendations, and among the five most popular ones they lack."""
    found = models.category_recommendations(spark.createDataFrame(lines, "buyer string, category string")).collect()
    owned = defaultdict(set)
    for buyer, category in lines:
        owned[buyer].add(category)
    popular = [category for category, _ in Counter(category for _, category in lines).most_common()]
    plain = sum(hidden[b] in [c for c in popular if c not in owned[b]][:5] for b in owned if b in hidden)
    return sum(hidden.get(r.buyer_id) == r.category for r in found), plain


def test_stored_summary_equals_the_computed_one(spark, small):
    assert_same_rows(jobs.stored_executive_summary(spark, small), small, reports.EXECUTIVE_SUMMARY_SQL)


def test_recommendations_are_scored_where_the_buyers_are(spark):
    """Lists of categories are long: they are neither dealt again nor sorted to find the best."""
    bought = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "buyer string, category string")
    found = models.category_recommendations(bought)
    assert "Exchange" not in found._jdf.queryExecution().toString()
    assert [(row.buyer_id, row.category, row.rank) for row in found.collect()] == [("b", "y", 1)]
    assert models.category_recommendations(bought.limit(0)).count() == 0


def test_current_lines_need_two_columns_of_the_orders(spark, small):
    plan = jobs.incremental_fact_refresh(spark, small)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<order_id:string,changed_in:int>" in plan


def test_marts_combine_the_old_lines_of_changed_orders_once(spark, small, tmp_path, monkeypatch):
    raw, combined = RawTables(spark, small), []
    tables = incremental.CurrentTables(spark, str(tmp_path), raw.shop_orders, raw.order_items, raw.customers, raw.products, raw.sellers, raw.reviews)
    combine = tables._current_lines
    monkeypatch.setattr(tables, "_current_lines", lambda rows, run: combined.append(rows.count()) or combine(rows, run))
    tables.refresh(raw.order_updates)
    assert len(combined) == 1 and 0 < combined[0] < tables.lines.changes(0).count()
