"""A hand-checked end-to-end case: cleaning, fact table, marts and reports over
a few made-up rows covering repeated orders, bad timestamps, dropped statuses,
missing keys, unknown customers, products and sellers, and orders with zero,
one or two reviews. All rows are invented for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.operators import clean, facts, marts, reports
from ordermart.sources.raw import RAW_SCHEMAS


ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-01 11:00:00", "2018-01-02 09:00:00", "2018-01-05 15:00:00", "2018-01-10"),
    ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-01 11:00:00", "2018-01-02 09:00:00", "2018-01-05 15:00:00", "2018-01-10"),
    ("o2", "c2", "shipped", "2018-02-01 10:00:00", "not-a-date", "2018-02-02 09:00:00", None, "2018-02-10"),
    ("o3", "c3", "delivered", "2018-03-01 10:00:00", None, None, None, None),
    ("o4", "c4", "canceled", "2018-04-01 10:00:00", None, None, None, None),
    ("o5", None, "delivered", "2018-05-01 10:00:00", None, None, None, None),
    (None, "c1", "delivered", "2018-05-02 10:00:00", None, None, None, None),
    ("o6", "c4", "delivered", "2018-06-01 10:00:00", None, None, None, None),
    ("o7", "c9", "delivered", "2018-07-01 10:00:00", None, None, None, None),
    ("o8", "c4", "Delivered", "2018-08-01 10:00:00", None, None, None, None),
    ("o9", "c4", "delivered", "2018-09-01 10:00:00", None, None, None, None),
]
ITEMS = [
    ("o1", 1, "p1", "s1", "x", 100.0, 10.0),
    ("o1", 2, "p2", "s2", "x", 50.0, 5.0),
    ("o2", 1, "p1", "s1", "x", 200.0, 20.0),
    ("o3", 1, "p3", "s2", "x", 30.0, 3.0),
    ("o3", 2, "p9", "s9", "x", 40.0, None),
    ("o4", 1, "p1", "s1", "x", 999.0, 9.0),
    ("o5", 1, "p1", "s1", "x", 999.0, 9.0),
    ("o7", 1, "p1", "s1", "x", 999.0, 9.0),
    ("o8", 1, "p1", "s1", "x", 999.0, 9.0),
    ("o9", 1, "p2", "s2", "x", 60.0, 6.0),
]
CUSTOMERS = [
    ("c1", "u1", "01000", "santos", "SP"),
    ("c2", "u1", "01000", "santos", "SP"),
    ("c3", "u1", "02000", "niteroi", "RJ"),
    ("c4", "u2", "03000", "campinas", "SP"),
]
PRODUCTS = [("p1", "toys", 1, 100), ("p2", "books", 1, 100), ("p3", None, None, 100)]
SELLERS = [("s1", "80000", "curitiba", "PR"), ("s2", "50000", "recife", "PE")]
PAYMENTS = [
    ("o1", 1, "voucher", 1, 40.0),
    ("o1", 2, "credit_card", 1, 100.0),
    ("o1", 3, "voucher", 1, 25.0),
    ("o2", 1, "boleto", 1, 220.0),
    ("o3", None, None, 1, 73.0),
    ("o4", 1, "boleto", 1, 1008.0),
    (None, 1, "voucher", 1, 5.0),
]
REVIEWS = [
    ("r1", "o1", "5", None, None, "2018-01-06 00:00:00", None),
    ("r2", "o1", "3", None, None, "2018-01-06 00:00:00", None),
    ("r3", "o2", "1", None, None, "2018-02-06 00:00:00", None),
    ("r4", "o3", "2", None, None, "2018-03-06 00:00:00", None),
    ("r5", "o4", "1", None, None, "2018-04-06 00:00:00", None),
]


@pytest.fixture(scope="module")
def tables(spark):
    def df(rows, name):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    t = {
        "orders": df(ORDERS, "shop_orders"),
        "items": df(ITEMS, "order_items"),
        "customers": df(CUSTOMERS, "customers"),
        "products": df(PRODUCTS, "products"),
        "sellers": df(SELLERS, "sellers"),
        "payments": df(PAYMENTS, "payments"),
        "reviews": df(REVIEWS, "reviews"),
    }
    t["fact"] = facts.orders_consolidated(
        clean.clean_orders(t["orders"]), t["items"], t["customers"], t["products"], t["sellers"]
    )
    return t


def as_set(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_clean_orders(tables):
    rows = {r.order_id: r for r in clean.clean_orders(tables["orders"]).collect()}
    assert sorted(rows) == ["o1", "o2", "o3", "o6", "o7", "o9"]
    assert rows["o2"].order_approved_at is None
    assert rows["o1"].order_estimated_delivery_date is not None


def test_fact_rows(tables):
    ids = sorted(r.order_id for r in tables["fact"].collect())
    assert ids == ["o1", "o1", "o2", "o3", "o3", "o9"]
    assert tables["fact"].columns == list(facts.FACT_COLUMNS)


def test_payments_summary(tables):
    got = {r.order_id: (r.total_payment_value, r.payment_count, r.payment_types)
           for r in facts.payments_summary(tables["payments"]).collect()}
    assert got == {
        "o1": (165.0, 3, ["credit_card", "voucher", "voucher"]),
        "o2": (220.0, 1, ["boleto"]),
        "o3": (73.0, 0, []),
        "o4": (1008.0, 1, ["boleto"]),
        None: (5.0, 1, ["voucher"]),
    }


def test_customer_summary_carries_review_fanout(tables):
    got = as_set(marts.customer_summary(tables["fact"], tables["reviews"]))
    assert got == {
        ("u1", "santos", "SP", 2, 550.0, 275.0, 3.4),
        ("u1", "niteroi", "RJ", 1, 33.0, 33.0, 2.0),
        ("u2", "campinas", "SP", 1, 66.0, 66.0, None),
    }


def test_product_summary(tables):
    got = as_set(marts.product_summary(tables["fact"]))
    assert got == {("toys", 2, 330.0, 2, 15.0), ("books", 2, 121.0, 2, 5.5), ("uncategorized", 2, 33.0, 1, 3.0)}


def test_seller_summary(tables):
    got = as_set(marts.seller_summary(tables["fact"], tables["reviews"]))
    assert got == {
        ("s1", "curitiba", "PR", 2, 440.0, 3.0),
        ("s2", "recife", "PE", 3, 209.0, round(10 / 3, 9)),
        ("s9", None, None, 1, None, 2.0),
    }


def test_fanout_marts_equal_the_plain_join(tables):
    """The weighted form equals grouping the materialised line-review pairs."""
    pairs = marts.order_review_lines(tables["fact"], tables["reviews"]).withColumn(
        "revenue", F.col("price") + F.col("freight_value")
    )
    direct = pairs.groupBy("seller_id", "seller_city", "seller_state").agg(
        F.count_distinct("order_id"), F.sum("revenue"), F.avg(F.trim("review_score").cast("double"))
    )
    assert as_set(direct) == as_set(marts.seller_summary(tables["fact"], tables["reviews"]))


def test_executive_summary(tables):
    c = marts.customer_summary(tables["fact"], tables["reviews"])
    p = marts.product_summary(tables["fact"])
    s = marts.seller_summary(tables["fact"], tables["reviews"])
    got = as_set(reports.executive_summary(c, p, s, min_orders=2))
    assert got == {
        ("total_customers", 1, None, 3.0),
        ("total_revenue", 1, None, 649.0),
        ("top_category_revenue", 1, "toys", 330.0),
        ("top_category_revenue", 2, "books", 121.0),
        ("top_category_revenue", 3, "uncategorized", 33.0),
        ("top_state_orders", 1, "SP", 3.0),
        ("best_seller_score", 1, "s2", round(10 / 3, 9)),
        ("best_seller_orders", 1, "s2", 3.0),
    }
    default = {r.metric for r in reports.executive_summary(c, p, s).collect()}
    assert "best_seller_score" not in default


def test_reports_on_empty_marts(tables):
    c = marts.customer_summary(tables["fact"], tables["reviews"]).limit(0)
    p = marts.product_summary(tables["fact"]).limit(0)
    s = marts.seller_summary(tables["fact"], tables["reviews"]).limit(0)
    assert reports.total_customers(c).first()[0] == 0
    assert reports.total_revenue(c).first()[0] is None
    assert reports.top_categories(p).count() == 0
    assert reports.top_state(c).count() == 0
    assert reports.best_seller(s).count() == 0
