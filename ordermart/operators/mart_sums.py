"""Marts as sums that orders add to and can be taken out of again.

A group of a mart (a buyer, category or seller) keeps sums and counts only, so the change
that some orders make is the sums of their new lines less those of their old ones. Money is
summed in decimals: what is taken out is exactly what was added, whatever the order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import line_revenue
from ordermart.operators.marts import category_column, order_review_stats

_MONEY = "decimal(38,10)"


def _money(amount: Column) -> Column:
    return amount.try_cast(_MONEY)


#: Sums of money and scores; all others are counts.
_AMOUNTS = ("revenue", "score_sum", "freight")


def _one(found: Column) -> Column:
    return F.when(found.isNotNull(), F.lit(1))


def _mart(name: str) -> tuple[dict[str, Column], dict[str, Column]]:
    """Columns that name a group of a mart, and the values that a line adds to its sums."""
    revenue = line_revenue()
    if name == "product_summary":
        freight = F.col("freight_value")
        return {"product_category_name": category_column()}, {
            "revenue": _money(revenue), "priced": _one(revenue), "units": _one(F.col("order_item_id")), "freight": _money(freight), "freights": _one(freight),
        }
    groups = {
        "customer_summary": {"customer_id": "customer_unique_id", "customer_city": "customer_city", "customer_state": "customer_state"},
        "seller_summary": {"seller_id": "seller_id", "seller_city": "seller_city", "seller_state": "seller_state"},
    }[name]
    return {group: F.col(column) for group, column in groups.items()}, {
        "revenue": _money(revenue * F.coalesce("review_rows", F.lit(1))), "priced": _one(revenue),
        "score_sum": _money(F.col("score_sum")), "score_count": F.col("score_count"),
    }


def with_review_stats(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Lines with the number of reviews of their order and the sum and count of its scores."""
    return lines.join(order_review_stats(reviews), "order_id", "left")


def line_sums(lines: DataFrame, mart: str) -> DataFrame:
    """Sums of a mart over ``lines``; each order counts once in every group it has lines in."""
    groups, values = _mart(mart)
    per_order = lines.groupBy("order_id", *[column.alias(name) for name, column in groups.items()]).agg(
        *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in values.items()]
    )
    return combined_sums(per_order.withColumn("orders", F.lit(1)).drop("order_id"), mart)


def combined_sums(sums: DataFrame, mart: str) -> DataFrame:
    """One row for each group of a mart, from sums that may repeat a group."""
    groups, values = _mart(mart)
    return sums.groupBy(*groups).agg(*[F.sum(name).cast(_MONEY if name in _AMOUNTS else "bigint").alias(name) for name in ("orders", *values)])


def changed_sums(new: DataFrame, old: DataFrame, mart: str) -> DataFrame:
    """What replacing the ``old`` lines of some orders by ``new`` ones adds to a mart's sums."""
    groups, values = _mart(mart)
    taken = line_sums(old, mart).select(*groups, *[(-F.col(name)).alias(name) for name in ("orders", *values)])
    return combined_sums(line_sums(new, mart).unionByName(taken), mart)


def finished_mart(sums: DataFrame, mart: str) -> DataFrame:
    """The mart itself, with the columns of the operator of the same name; groups without orders are gone."""
    groups, _ = _mart(mart)
    revenue = F.when(F.col("priced") > 0, F.col("revenue").cast("double"))
    orders = F.col("orders").alias("total_orders")
    kept = sums.where("orders > 0")
    if mart == "product_summary":
        freight = F.try_divide(F.col("freight").cast("double"), "freights")
        return kept.select(*groups, F.col("units").alias("total_units_sold"), revenue.alias("total_revenue"), orders, freight.alias("avg_freight_value"))
    per_order = [F.try_divide(revenue, "orders").alias("avg_order_value")] if mart == "customer_summary" else []
    score = F.try_divide(F.col("score_sum").cast("double"), "score_count")
    return kept.select(*groups, orders, revenue.alias("total_revenue"), *per_order, score.alias("avg_review_score"))
