"""Seller analyses over time: changes in the level of daily sales, and buyers moving on between sellers."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.ranks import value_levels

# Python functions here run on executors; ship them by value so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: About 1 % of long periods of steady, independent sales exceed this strength.
CHANGE_LIMIT = 1.63

#: Chance that influence follows a buyer's move instead of starting anew at any seller.
FOLLOWED = 0.85
#: Steps of the influence computation between two stored states.
STORED_STEPS = 2


def level_changes(sold: np.ndarray, limit: float = CHANGE_LIMIT) -> list[tuple[int, float, float, float]]:
    """Where a series of whole numbers changes its level: first place of the later part, means of both parts, strength.

    The running sum of the differences from the mean is greatest where the level changes
    most. A period splits there if that is unlikely by chance, and so do its parts. Sums
    are kept as whole numbers, so ties are exact."""
    found, open_parts = [], [(0, len(sold))]
    while open_parts:
        begin, end = open_parts.pop()
        part, size = sold[begin:end].astype(np.int64), end - begin
        spread = part.std() if size > 1 else 0.0
        if not spread:
            continue
        distance = np.abs(size * np.cumsum(part) - np.arange(1, size + 1) * part.sum())
        at = int(distance.argmax()) + 1
        strength = float(distance[at - 1]) / size / (spread * math.sqrt(size))
        if strength > limit:
            found.append((begin + at, float(part[:at].mean()), float(part[at:].mean()), strength))
            open_parts += [(begin, begin + at), (begin + at, end)]
    return found


def seller_sales_changes(lines: DataFrame, limit: float = CHANGE_LIMIT) -> DataFrame:
    """Days on which a seller's order lines per day changed level, see `level_changes`.

    Every seller's series covers all days between the first and last purchase of any.
    Lines are counted per seller and day before they are brought together, so a task
    holds no more than the days of one seller."""
    daily = lines.select("seller_id", F.to_date("order_purchase_timestamp").alias("day")).where("seller_id IS NOT NULL AND day IS NOT NULL").groupBy("seller_id", "day").agg(F.count("*").alias("sold")).checkpoint()
    first, last = lines.agg(F.min(F.to_date("order_purchase_timestamp")), F.max(F.to_date("order_purchase_timestamp"))).first()
    days = (last - first).days + 1 if first else 0

    def changes(seller: pd.DataFrame) -> pd.DataFrame:
        sold = np.zeros(days, dtype=np.int64)
        sold[(pd.to_datetime(seller["day"]) - pd.Timestamp(first)).dt.days] = seller["sold"]
        rows = [(seller["seller_id"].iloc[0], first + pd.Timedelta(days=at), *means) for at, *means in level_changes(sold, limit)]
        return pd.DataFrame(rows, columns=["seller_id", "change_date", "mean_before", "mean_after", "strength"])

    return daily.groupBy("seller_id").applyInPandas(changes, "seller_id string, change_date date, mean_before double, mean_after double, strength double")


def seller_moves(lines: DataFrame) -> DataFrame:
    """How often buyers moved on from seller ``origin`` to another ``seller`` between two consecutive purchase times."""
    bought = lines.where("customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND seller_id IS NOT NULL")
    visits = bought.select("customer_unique_id", "order_purchase_timestamp", "seller_id").distinct()
    place = F.dense_rank().over(Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp"))
    numbered = visits.select("customer_unique_id", "seller_id", place.alias("place"))
    before = numbered.select("customer_unique_id", F.col("seller_id").alias("origin"), (F.col("place") + 1).alias("place"))
    moves = before.join(numbered, ["customer_unique_id", "place"]).where("origin != seller_id")
    return moves.groupBy("origin", "seller_id").agg(F.count("*").alias("moves"))


def seller_influence(lines: DataFrame, precision: float = 1e-3) -> DataFrame:
    """PageRank of all sellers over the moves of buyers, see `seller_moves`, and the position by it.

    Sellers that no buyer moved on from pass their influence to all alike. Steps go on
    until every influence is within ``precision`` of the exact solution: each step
    shrinks the remaining error to `FOLLOWED` of it at most."""
    # Lines are read several times below: their few columns are stored once.
    lines = lines.where("seller_id IS NOT NULL").select("customer_unique_id", "order_purchase_timestamp", "seller_id").checkpoint()
    sellers = lines.select("seller_id").distinct().checkpoint()
    count = sellers.count()
    if not count:
        return lines.sparkSession.createDataFrame([], "seller_id string, influence double, position bigint")
    moves = seller_moves(lines).checkpoint()
    shares = moves.join(moves.groupBy("origin").agg(F.sum("moves").alias("all_moves")), "origin").select("origin", "seller_id", (F.col("moves") / F.col("all_moves")).alias("share")).checkpoint()
    left = shares.select(F.col("origin").alias("seller_id")).distinct().withColumn("left", F.lit(True))
    sellers = sellers.join(left, "seller_id", "left").select("seller_id", F.coalesce("left", F.lit(False)).alias("left")).checkpoint()
    state = sellers.withColumns({"influence": F.lit(1 / count), "before": F.lit(0.0)})
    error = math.inf
    while error > precision * (1 - FOLLOWED) / count:
        for _ in range(STORED_STEPS):
            given = shares.join(state.select(F.col("seller_id").alias("origin"), "influence"), "origin")
            received = given.groupBy("seller_id").agg(F.sum(F.col("influence") * F.col("share")).alias("received"))
            spread = state.where("NOT left").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).scalar()
            influence = (1 - FOLLOWED) / count + FOLLOWED * (F.coalesce("received", F.lit(0.0)) + spread / count)
            state = state.join(received, "seller_id", "left").select("seller_id", "left", influence.alias("influence"), F.col("influence").alias("before"))
        state = state.checkpoint()
        error = state.agg(F.sum(F.abs(F.col("influence") - F.col("before")))).first()[0] * FOLLOWED / (1 - FOLLOWED)
    ranked = value_levels(state, "influence", descending=True).select("influence", (F.col("before_rows") + 1).cast("bigint").alias("position"))
    return state.join(ranked, "influence").select("seller_id", "influence", "position")
