"""The effect of late delivery on whether buyers return, from pairs of comparable orders."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.buyers import buyer_orders
from ordermart.operators.logistics import delivered_orders
from ordermart.operators.purchases import purchase_times
from ordermart.operators.ranks import value_levels

# Python functions here run on executors; ship them by value so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What paired orders should have in common.
TRAITS = ("purchased", "promised_days", "order_value", "earlier_purchases")

#: Late orders that look for partners together.
STRATUM_ORDERS = 200

#: Orders delivered from this day on have not been observed for long enough.
DELIVERED_BEFORE = dt.datetime(2018, 5, 1, tzinfo=dt.timezone.utc)

_DAY = 86_400_000_000


def comparable_orders(
    orders_clean: DataFrame, items: DataFrame, customers: DataFrame, store_purchases: DataFrame, before: dt.datetime = DELIVERED_BEFORE, days: int = 90
) -> DataFrame:
    """Delivered orders of known buyers: order_id, ``late``, the `TRAITS`, and whether the buyer ``bought_again``
    within ``days`` days after the delivery, online or in a store."""
    orders = buyer_orders(delivered_orders(orders_clean), customers).where(
        F.col("order_purchase_timestamp").isNotNull() & (F.col("order_delivered_customer_date") < F.lit(before)))
    ordered, delivered, estimated = (F.unix_micros(f"order_{name}") for name in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"))
    moments = orders.select(F.col("customer_unique_id").alias("buyer"), "order_id", F.explode(F.array(ordered, delivered)).alias("at"))
    bought = purchase_times(orders_clean, customers, store_purchases.distinct()).select("buyer", F.unix_micros("at").alias("at"), F.lit(1).alias("bought"))
    in_time = Window.partitionBy("buyer").orderBy("at")
    history = moments.unionByName(bought, allowMissingColumns=True).select(
        "order_id", "at", F.count("bought").over(in_time.rangeBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.count("bought").over(in_time.rangeBetween(1, days * _DAY)).alias("later"),
    ).where("order_id IS NOT NULL")
    around = history.groupBy("order_id").agg(F.min("earlier").alias("earlier_purchases"), F.max_by("later", "at").alias("later"))
    amount = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    values = items.groupBy("order_id").agg(F.sum(amount).alias("order_value"))
    known = orders.select("order_id", F.col("late").cast("int").alias("late"), (ordered / _DAY).alias("purchased"), ((estimated - ordered) / _DAY).alias("promised_days"))
    return known.join(around, "order_id").join(values, "order_id", "left").select(
        "order_id", "late", "purchased", "promised_days", F.coalesce("order_value", F.lit(0.0)).alias("order_value"),
        F.col("earlier_purchases").cast("double").alias("earlier_purchases"), (F.col("later") > 0).alias("bought_again"))


def nearest_pairs(late: np.ndarray, on_time: np.ndarray) -> list[tuple[int, int]]:
    """Each row of ``late`` with the nearest row of ``on_time`` that is still free; rows hold scaled traits."""
    free, pairs = np.ones(len(on_time), dtype=bool), []
    for place, traits in enumerate(late[: len(on_time)]):
        distance = np.where(free, ((on_time - traits) ** 2).sum(axis=1), np.inf)
        chosen = int(distance.argmin())
        free[chosen] = False
        pairs.append((place, chosen))
    return pairs


def _paired(stratum: pd.DataFrame) -> pd.DataFrame:
    stratum = stratum.sort_values("order_id")
    late, on_time = stratum[stratum["late"] == 1], stratum[stratum["late"] == 0]
    traits = [f"scaled_{name}" for name in TRAITS]
    pairs = nearest_pairs(late[traits].to_numpy(), on_time[traits].to_numpy())
    first, second = (frame.iloc[[pair[side] for pair in pairs]].reset_index(drop=True) for side, frame in enumerate((late, on_time)))
    return pd.DataFrame({"late_order_id": first["order_id"], "on_time_order_id": second["order_id"], "late_bought_again": first["bought_again"], "on_time_bought_again": second["bought_again"]})


def late_delivery_pairs(orders: DataFrame) -> DataFrame:
    """Pairs of a late and an on-time order that were about equally likely to be late, from `comparable_orders`.

    The likelihood is fitted to the `TRAITS` and orders are sorted by it into strata with
    `STRATUM_ORDERS` late ones; within these, each late order gets the most similar on-time one
    left. Whether buyers returned plays no part. The effect of late delivery is the difference between
    the shares of late and on-time orders whose buyers bought again."""
    orders = orders.checkpoint()
    spread = orders.agg(*[F.nullif(F.stddev_pop(name), F.lit(0.0)).alias(name) for name in TRAITS]).first()
    scaled = orders.withColumns({f"scaled_{name}": F.col(name) / F.lit(spread[name] or 1.0) for name in TRAITS})
    schema = "late_order_id string, on_time_order_id string, late_bought_again boolean, on_time_bought_again boolean"
    if orders.select("late").distinct().count() < 2:
        return orders.sparkSession.createDataFrame([], schema)
    assembled = VectorAssembler(inputCols=[f"scaled_{name}" for name in TRAITS], outputCol="traits").transform(scaled)
    model = LogisticRegression(featuresCol="traits", labelCol="late").fit(assembled)
    # Only the weights are used to score: the fitted model holds the session, which can't always be sent to executors.
    odds = sum((F.col(f"scaled_{name}") * float(weight) for name, weight in zip(TRAITS, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    # A tiny share that depends on the order alone keeps equal orders from gathering in one stratum.
    likely = odds + F.pmod(F.xxhash64("order_id"), F.lit(1_000_003)) * 1e-12
    scored = scaled.withColumn("likely", likely).checkpoint()
    levels = value_levels(scored, "likely", weight="late").select("likely", F.floor(F.col("before_weight") / STRATUM_ORDERS).alias("stratum"))
    return scored.join(levels, "likely").groupBy("stratum").applyInPandas(_paired, schema)
