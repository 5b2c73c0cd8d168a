"""Demand forecasts from past weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.marts import category_column

WEEKS = 8

# Numbers of past weeks whose mean may serve as the forecast.
SPANS = (1, 2, 4, 8, 13, 26)


def category_demand_forecast(fact: DataFrame) -> DataFrame:
    """Units sold per category and week: `WEEKS` weeks of back-test, then as many ahead.

    The latest week with sales is taken as incomplete, so the forecast starts there.
    A forecast is the mean of the last weeks before it. How many weeks is settled on
    history alone: the span that would have forecast the last `WEEKS` weeks before the
    back-test best, over all categories. Undated lines take no part."""
    week = F.date_trunc("week", "order_purchase_timestamp").cast("date")
    weekly = (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(category_column().alias("category"), week.alias("week_start"))
        .agg(F.count(F.lit(1)).alias("units"))
        .checkpoint()
    )
    latest = weekly.agg(F.max("week_start")).scalar()
    sold = weekly.select("category", "units", F.floor(F.datediff(latest, "week_start") / 7).cast("int").alias("ago"))

    def units(first: int, weeks: int, value="units"):
        inside = F.col("ago").between(first, first + weeks - 1)
        return F.coalesce(F.sum(F.when(inside, F.col(value))), F.lit(0)).cast("double")

    tried, tested = WEEKS + 1, 2 * WEEKS + 1
    means = sold.withColumn("squared", F.col("units") * F.col("units")).groupBy("category").agg(
        F.max("ago").alias("first_sold"),
        units(tried, WEEKS).alias("tried"),
        units(tried, WEEKS, "squared").alias("tried_squared"),
        *[(units(tested, span) / span).alias(f"trial_{span}") for span in SPANS],
        *[(units(tried, span) / span).alias(f"back_{span}") for span in SPANS],
        *[(units(1, span) / span).alias(f"next_{span}") for span in SPANS],
    ).where(F.col("first_sold") >= tried)

    def error(span: int):
        trial = F.col(f"trial_{span}")
        return F.sum(F.col("tried_squared") - 2 * trial * F.col("tried") + WEEKS * trial * trial)

    errors = means.agg(*[error(span).alias(str(span)) for span in SPANS]).first().asDict()
    span = min(errors, key=lambda name: errors[name] or 0.0)
    rows = means.select(
        "category", f"back_{span}", f"next_{span}", F.explode(F.sequence(F.lit(WEEKS), F.lit(1 - WEEKS))).alias("ago")
    )
    past = F.col("ago") > 0
    return rows.join(sold, ["category", "ago"], "left").select(
        "category",
        F.date_sub(latest, F.col("ago") * 7).alias("week_start"),
        F.when(past, F.coalesce("units", F.lit(0))).cast("bigint").alias("actual_units"),
        F.when(past, F.col(f"back_{span}")).otherwise(F.col(f"next_{span}")).alias("forecast_units"),
    )
