"""Models trained with Spark ML: buyer segments, low-review risk, review
sentiment, delivery time and category recommendations.

Training and scoring are distributed Spark ML stages. Only model parameters
reach the driver (centres, coefficients), never the rows.
Held-out rows are chosen by a rule on the id (last hex digit 0), so the split is
fixed and repeatable."""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import days_between, hours_between, line_revenue, valid_score_text
from ordermart.functions.text import fold_text
from ordermart.operators.buyers import buyer_rfm
from ordermart.operators.logistics import delivered_orders, distinct_accounts
from ordermart.operators.marts import category_column
from ordermart.sources.tables import shared_root


# Python functions here run on executors; ship them by value so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _persisted(model: PipelineModel, spark) -> PipelineModel:
    """Save a fitted pipeline to the shared folder and score with the reloaded
    copy. The reloaded model carries no training summary, which holds the
    session and cannot be shipped to executors with the scoring function."""
    path = f"{shared_root(spark)}/ordermart/models/{uuid.uuid4().hex}"
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def holdout_flag(id_column: str) -> F.Column:
    """Rows whose id ends in hex digit 0 are held out from training."""
    return F.col(id_column).endswith("0")


# ------------------------------------------------------------------ segments

# Centres that move less than this, in standard deviations, have settled.
SETTLED = 1e-7


def _standardised(df: DataFrame, columns: list[str]) -> DataFrame:
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = df
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        out = out.withColumn(f"z_{c}", (F.col(c) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0))
    return out


def _nearest(centres: list[list[float]], features: list[str]) -> tuple[F.Column, F.Column]:
    dists = [
        F.sqrt(sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features))) for c in centres
    ]
    best = F.least(*dists)
    segment = F.lit(None).cast("int")
    for i in reversed(range(len(dists))):
        segment = F.when(dists[i] == best, F.lit(i)).otherwise(segment)
    return segment, best


def buyer_segments_kmeans(fact: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """``k`` buyer segments on standardised recency, frequency and log spend.

    Spark's k-means gives the first centres. Rounds of "buyer to nearest centre"
    and "centre = mean of its buyers" follow until no centre moves; every round
    lowers the total squared distance, so they end. A centre without buyers, or a
    missing one, starts anew at the buyer farthest from all centres. Only the
    centres reach the driver."""
    buyers = buyer_rfm(fact).withColumn("log_spend", F.log1p("monetary"))
    raw = ["recency_days", "frequency", "log_spend"]
    z = [f"z_{c}" for c in raw]
    data = _standardised(buyers, raw).select("buyer_id", *z).checkpoint()
    if data.isEmpty():
        return data.select("buyer_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    vectors = VectorAssembler(inputCols=z, outputCol="features").transform(data)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        segment, distance = _nearest(centres, z)
        placed = data.select("buyer_id", *z, segment.alias("segment"), distance.alias("distance"))
        found = placed.groupBy("segment").agg(
            *[F.avg(c).alias(c) for c in z], F.max("distance").alias("reach"), F.max_by(F.array(*z), "distance").alias("farthest")
        ).orderBy("segment").collect()
        means = [[r[c] for c in z] for r in found]
        outlier = max(found, key=lambda r: r["reach"])
        if len(means) < k and outlier["reach"] > SETTLED:
            means.append(outlier["farthest"])
        elif len(means) == len(centres) and max(map(math.dist, means, centres)) <= SETTLED:
            own = F.element_at(F.array(*[F.array(*map(F.lit, m)) for m in means]), F.col("segment") + 1)
            exact = F.sqrt(sum((F.col(c) - own[i]) ** 2 for i, c in enumerate(z)))
            return placed.select("buyer_id", "segment", exact.alias("distance"))
        centres = means


# ------------------------------------------------------------------ low review risk


def _order_features(orders: DataFrame, fact: DataFrame, customers: DataFrame) -> tuple[DataFrame, list[str]]:
    lines = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.avg("product_weight_g").alias("mean_weight"),
        F.avg("product_photos_qty").alias("mean_photos"),
        F.max(F.col("seller_state") != F.col("customer_state")).cast("int").alias("cross_state"),
        F.min(F.struct("seller_id", "seller_state")).alias("seller"),
    )
    located = orders.join(distinct_accounts(customers).select("customer_id", "customer_state"), "customer_id", "left")
    feats = located.join(lines, "order_id", "left").select(
        "order_id",
        F.coalesce("customer_state", F.lit("unknown")).alias("state"),
        F.col("delay_days"),
        F.col("late").cast("int").alias("late_flag"),
        days_between("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised_days"),
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("actual_days"),
        hours_between("order_purchase_timestamp", "order_approved_at").alias("approve_hours"),
        days_between("order_approved_at", "order_delivered_carrier_date").alias("handoff_days"),
        "n_lines", "n_sellers", "total_price", "total_freight", "mean_weight", "mean_photos", "cross_state", "seller.*",
    )
    numeric = [c for c in feats.columns if c not in ("order_id", "state", "seller_id", "seller_state")]
    return feats.fillna(0.0, subset=numeric).fillna(0, subset=numeric), numeric


def low_review_risk_model(orders_clean: DataFrame, fact: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Probability of a low review (order mean score at most 2) for delivered
    orders, from delivery and order facts known before the review (days late or
    early against the promise, delivery and promised days, lines, sellers,
    freight, cross-state shipping); a standardised logistic regression trained
    on the non-held-out orders."""
    scores = (
        reviews.select("order_id", valid_score_text("review_score").alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("s").alias("mean_score"))
    )
    orders = delivered_orders(orders_clean).join(scores, "order_id")
    feats, numeric = _order_features(orders, fact, customers)
    feats = feats.withColumn("days_late", F.greatest(F.col("delay_days"), F.lit(0.0))).withColumn(
        "days_early", F.greatest(-F.col("delay_days"), F.lit(0.0))
    )
    inputs = ["days_late", "days_early", "late_flag", "actual_days", "promised_days", "n_lines", "n_sellers",
              "total_freight", "cross_state"]
    data = feats.join(scores, "order_id").withColumn("label", (F.col("mean_score") <= 2).cast("double")).withColumn(
        "holdout", holdout_flag("order_id")
    ).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = _persisted(pipeline.fit(data.where(~F.col("holdout"))), data.sparkSession)
    scored = model.transform(data)
    return scored.select("order_id", "holdout", vector_to_array("probability")[1].alias("p_low"))


# ------------------------------------------------------------------ review sentiment


def review_sentiment_model(reviews: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Probability that a review message is negative (score 1-2 versus 4-5)
    from its text alone: folded text, word hashing, IDF weights
    and logistic regression, trained on non-held-out reviews."""
    score = valid_score_text("review_score")
    rows = (
        reviews.where(F.col("review_comment_message").isNotNull())
        .select("review_id", "order_id", score.alias("score"), fold_text("review_comment_message").alias("text"))
        .where(F.col("score").isin(1, 2, 4, 5))
        .withColumn("label", (F.col("score") <= 2).cast("double"))
        .withColumn("holdout", holdout_flag("review_id"))
    )
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        LogisticRegression(featuresCol="tfidf", labelCol="label", regParam=0.02, maxIter=50),
    ])
    model = _persisted(pipeline.fit(rows.where(~F.col("holdout"))), rows.sparkSession)
    return model.transform(rows).select(
        "review_id", "order_id", "holdout", vector_to_array("probability")[1].alias("p_negative")
    )


# ------------------------------------------------------------------ delivery days


def _usual_days(data: DataFrame, keys: list[str], name: str, weight: float = 20.0) -> DataFrame:
    """Add the mean delivery time of the past orders with the same ``keys``, drawn
    towards the mean of all past orders as if ``weight`` more orders had it."""
    past = data.where("past")
    overall = past.agg(F.coalesce(F.avg("actual_days"), F.lit(0.0))).scalar()
    known = past.groupBy(*keys).agg(F.sum("actual_days").alias("_days"), F.count("actual_days").alias("_orders"))
    mean = (F.coalesce("_days", F.lit(0.0)) + weight * overall) / (F.coalesce("_orders", F.lit(0)) + weight)
    return data.join(known, keys, "left").withColumn(name, mean).drop("_days", "_orders")


#: Service levels that carriers offer.
SERVICES = ("express", "standard", "economy")


def _route_inputs(quotes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per order, the length of the carrier's route and its root, for each service level in columns of their own.

    Time grows with the route, faster at first and by the service chosen. A quote without
    a known service or route counts for none."""
    service, km = F.lower(F.trim("service_level")), F.col("route_km")
    one = quotes.groupBy("order_id").agg(F.min(service).alias("service"), F.min(km).alias("route_km"))
    found = {}
    for level in SERVICES:
        chosen = (F.col("service") == level) & F.col("route_km").isNotNull()
        for name, value in (("chosen", F.lit(1.0)), ("km", F.col("route_km")), ("root_km", F.sqrt("route_km"))):
            found[f"{level}_{name}"] = F.when(chosen, value).otherwise(0.0)
    return one.select("order_id", *[value.alias(name) for name, value in found.items()]), list(found)


def delivery_days_model(orders_clean: DataFrame, fact: DataFrame, customers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Predicted days from purchase to delivery for delivered orders, from the
    carrier's service and route, the usual time of the seller and of the route between
    the two states, products, freight and promised date. Returns the actual days beside the prediction so
    error can be measured on held-out orders.

    Half of the training orders give the usual times and the other half fit a
    linear model on them, so no order explains itself. Its L1 penalty lies at the
    level that chance reaches: an input that tells nothing gets no weight, and
    with no telling input at all the prediction is the mean."""
    feats, numeric = _order_features(delivered_orders(orders_clean), fact, customers)
    routes, route_inputs = _route_inputs(quotes)
    data = (
        feats.join(routes, "order_id", "left").fillna(0.0, route_inputs)
        .fillna("unknown", ["seller_id", "seller_state"])
        .withColumn("holdout", holdout_flag("order_id"))
        .withColumn("past", ~F.col("holdout") & (F.xxhash64("order_id") % 2 == 0))
        .checkpoint()
    )
    data = _usual_days(_usual_days(data, ["seller_id"], "seller_days"), ["seller_state", "state"], "route_days")
    inputs = [c for c in numeric if c not in ("actual_days", "delay_days", "late_flag", "handoff_days")]
    inputs += ["seller_days", "route_days", *route_inputs]
    fitted = data.where(~F.col("holdout") & ~F.col("past"))
    spread, orders = fitted.agg(F.coalesce(F.stddev("actual_days"), F.lit(0.0)), F.count(F.lit(1))).first()
    chance = spread * math.sqrt(2 * math.log(len(inputs)) / max(orders, 1))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="actual_days", elasticNetParam=1.0, regParam=chance),
    ])
    model = _persisted(pipeline.fit(fitted), data.sparkSession)
    return model.transform(data).select(
        "order_id", "holdout", "actual_days", F.col("prediction").alias("predicted_days")
    )


# ------------------------------------------------------------------ category recommendations


#: Buyers that a task scores at a time.
SCORED_BUYERS = 1_000


def category_recommendations(purchases: DataFrame, k: int = 5, weight: float = 20.0) -> DataFrame:
    """Up to ``k`` categories per buyer that the buyer has not bought, ranked by
    how likely buyers of the same categories are to buy them, from purchases (buyer, category)
    anywhere; those without a buyer or category don't count.

    The likelihood of one category given another is drawn towards its overall
    share as if ``weight`` more buyers had bought by it, so rare pairs do not win
    by chance. Only these likelihoods, one for each pair of categories, are brought
    together; each task then scores its own buyers with them."""
    buyers = (
        purchases.where("buyer IS NOT NULL AND category IS NOT NULL")
        .groupBy(F.col("buyer").alias("buyer_id"))
        .agg(F.sort_array(F.collect_set("category")).alias("bought"))
        .checkpoint()
    )
    both = (
        buyers.select("bought", F.explode("bought").alias("given"))
        .select("given", F.explode("bought").alias("category"))
        .groupBy("given", "category").agg(F.count(F.lit(1)).alias("both"))
        .toPandas()
    )
    total = buyers.count()
    categories = np.array(sorted(both["category"].unique()), dtype=object)
    pairs = both.assign(given=np.searchsorted(categories, both["given"]), category=np.searchsorted(categories, both["category"])).sort_values(["given", "category"])
    alone = pairs.loc[pairs["given"] == pairs["category"], "both"].to_numpy()
    others = pairs[pairs["given"] != pairs["category"]]
    given, other = others["given"].to_numpy(), others["category"].to_numpy()
    likely = (others["both"].to_numpy() + weight * (alone[other] / max(total, 1))) / (alone[given] + weight)
    begins = np.searchsorted(given, np.arange(len(categories) + 1))

    def recommend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), SCORED_BUYERS):
                part = batch.iloc[begin : begin + SCORED_BUYERS]
                buyer = np.repeat(np.arange(len(part)), part["bought"].map(len))
                bought = np.searchsorted(categories, np.concatenate(part["bought"].to_list()))
                # All pairs of a bought category and another one, then one sum for each buyer and category.
                sizes = begins[bought + 1] - begins[bought]
                places = np.arange(sizes.sum()) + np.repeat(begins[bought] - np.cumsum(sizes) + sizes, sizes)
                keys, own = np.unique(np.repeat(buyer, sizes) * len(categories) + other[places], return_inverse=True)
                scores = np.bincount(own, likely[places], len(keys))
                new = ~np.isin(keys, buyer * len(categories) + bought)
                (rows, found), scores = np.divmod(keys[new], len(categories)), scores[new]
                order = np.lexsort((found, -scores, rows))
                rank = 1 + np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
                order, rank = order[rank <= k], rank[rank <= k]
                yield pd.DataFrame({"buyer_id": part["buyer_id"].to_numpy()[rows[order]], "category": categories[found[order]], "score": scores[order], "rank": rank})

    return buyers.mapInPandas(recommend, "buyer_id string, category string, score double, rank int")
