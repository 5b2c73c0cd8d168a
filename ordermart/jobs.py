"""Jobs bound to a folder of raw marketplace tables.

Each function takes a Spark session and the folder holding the raw tables
(``<folder>/<name>.parquet``) and returns the job's result as a DataFrame.
Most read-only jobs are lazy; models and ranks over all rows run work at once. Jobs
that store tables (refreshes, exports, change-feed merges, streams) write under
the session's shared ``spark.checkpoint.dir`` and return their report.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import approx, baskets, buyers, changes, clean, effects, facts, forecast, logistics, marts, models, purchases, quality, reports, sales, sellers
from ordermart.operators import reviews as reviews_ops
from ordermart.plans import incremental, privacy, refresh
from ordermart.sources.raw import RawTables
from ordermart.sources.tables import Warehouse, row_counts, shared_root, table_overwrite, table_scan
from ordermart.streaming import feeds


def _fact(raw: RawTables) -> DataFrame:
    return facts.fact_from_sources(raw.shop_orders, raw.order_items, raw.customers, raw.products, raw.sellers)


def _sold_lines(raw: RawTables) -> DataFrame:
    return facts.sold_lines(clean.clean_orders(raw.shop_orders), raw.order_items, raw.customers, raw.products)


# ------------------------------------------------------------------ silver


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders of the raw snapshot."""
    return clean.clean_orders(RawTables(spark, folder).shop_orders)


def orders_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line fact table."""
    return _fact(RawTables(spark, folder))


def payments_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order payment totals, part counts and types."""
    return facts.payments_summary(RawTables(spark, folder).payments)


def order_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines paired with every raw review of their order."""
    raw = RawTables(spark, folder)
    return marts.order_review_lines(_fact(raw), raw.reviews)


# ------------------------------------------------------------------ gold


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer mart with review fan-out."""
    raw = RawTables(spark, folder)
    return marts.customer_summary(_fact(raw), raw.reviews)


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Category mart."""
    return marts.product_summary(_fact(RawTables(spark, folder)))


def seller_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Seller mart with review fan-out."""
    raw = RawTables(spark, folder)
    return marts.seller_summary(_fact(raw), raw.reviews)


def customer_summary_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer mart with each order's reviews averaged first."""
    raw = RawTables(spark, folder)
    return marts.customer_summary_order_reviews(_fact(raw), raw.reviews)


def seller_summary_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Seller mart with each order's reviews averaged first."""
    raw = RawTables(spark, folder)
    return marts.seller_summary_order_reviews(_fact(raw), raw.reviews)


def translated_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Category mart with English category names."""
    raw = RawTables(spark, folder)
    return marts.translated_product_summary(marts.product_summary(_fact(raw)), raw.category_translation)


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the fact table and the three marts, side by side, from one pass over the lines."""
    raw = RawTables(spark, folder)
    fact = _fact(raw).select(*marts.MART_COLUMNS).checkpoint()
    return marts.mart_reconciliation(
        fact,
        marts.customer_summary(fact, raw.reviews),
        marts.product_summary(fact),
        marts.seller_summary(fact, raw.reviews),
    )


# ------------------------------------------------------------------ reports


def total_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the customer mart."""
    return reports.total_customers(customer_summary(spark, folder))


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue summed over the customer mart."""
    return reports.total_revenue(customer_summary(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Three highest-revenue categories."""
    return reports.top_categories(product_summary(spark, folder))


def top_state(spark: SparkSession, folder: str) -> DataFrame:
    """Customer state with the most orders."""
    return reports.top_state(customer_summary(spark, folder))


def best_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated seller with at least ten orders."""
    return reports.best_seller(seller_summary(spark, folder))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All headline figures as metric rows."""
    raw = RawTables(spark, folder)
    fact = _fact(raw)
    return reports.executive_summary(
        marts.customer_summary(fact, raw.reviews),
        marts.product_summary(fact),
        marts.seller_summary(fact, raw.reviews),
    )


# ------------------------------------------------------------------ sales

def _clean(raw: RawTables) -> DataFrame:
    return clean.clean_orders(raw.shop_orders)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders, lines and buyers per purchase month."""
    return sales.monthly_revenue(_fact(RawTables(spark, folder)))


def state_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders by state and month with subtotals."""
    return sales.state_month_rollup(_fact(RawTables(spark, folder)))


def category_state_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue over every category and state combination."""
    return sales.category_state_cube(_fact(RawTables(spark, folder)))


def category_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month revenue growth per category."""
    return sales.category_monthly_growth(_fact(RawTables(spark, folder)))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How customers pay, per payment type."""
    return sales.payment_type_mix(RawTables(spark, folder).payments)


def payment_item_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Kept orders whose payments and lines disagree."""
    raw = RawTables(spark, folder)
    return sales.payment_item_reconciliation(_clean(raw), raw.order_items, raw.payments)


def seller_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share, rank and cumulative share per seller."""
    raw = RawTables(spark, folder)
    return sales.seller_revenue_share(_sold_lines(raw), raw.sellers)


def seller_revenue_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Seller revenue concentration per purchase month."""
    raw = RawTables(spark, folder)
    return sales.seller_revenue_share_by_month(_sold_lines(raw), raw.sellers)


def seller_rank_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Top five sellers by revenue within each seller state."""
    raw = RawTables(spark, folder)
    return sales.seller_rank_by_state(_sold_lines(raw), raw.sellers)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Top three products by units within each category."""
    return sales.top_products_per_category(_fact(RawTables(spark, folder)))


def state_to_state_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue between seller and customer states."""
    return sales.state_to_state_flows(_fact(RawTables(spark, folder)))


# ------------------------------------------------------------------ logistics

def delivery_delay_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery punctuality per customer state."""
    raw = RawTables(spark, folder)
    return logistics.delivery_delay_by_state(_clean(raw), raw.customers)


def fulfilment_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Median fulfilment lead times per purchase month."""
    return logistics.fulfilment_lead_times(_clean(RawTables(spark, folder)))


def seller_shipping_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, lines handed to the carrier after the shipping limit."""
    raw = RawTables(spark, folder)
    return logistics.seller_shipping_sla(_clean(raw), raw.order_items)


def late_delivery_review_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores of late versus on-time deliveries."""
    raw = RawTables(spark, folder)
    return logistics.late_delivery_review_impact(_clean(raw), raw.reviews)


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue, order score and late share per seller."""
    raw = RawTables(spark, folder)
    return logistics.seller_scorecard(_sold_lines(raw), raw.sellers, raw.reviews)


# ------------------------------------------------------------------ buyers

def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts per normalised status of the raw snapshot."""
    return buyers.order_status_funnel(RawTables(spark, folder).shop_orders)


def repeat_buyer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buyers with more than one kept order."""
    raw = RawTables(spark, folder)
    return buyers.repeat_buyer_rate(_clean(raw), raw.customers)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of first-purchase cohorts by months since."""
    raw = RawTables(spark, folder)
    return buyers.monthly_cohort_retention(_clean(raw), raw.customers)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores per buyer."""
    return buyers.rfm_segments(_fact(RawTables(spark, folder)))


def buyer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and purchase span per buyer."""
    return buyers.buyer_lifetime_value(_fact(RawTables(spark, folder)))


def canonical_customer_cities(spark: SparkSession, folder: str) -> DataFrame:
    """City spellings folded into canonical names per state."""
    return buyers.canonical_customer_cities(RawTables(spark, folder).customers)


def buyer_multi_location(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers whose accounts show several locations."""
    return buyers.buyer_multi_location(RawTables(spark, folder).customers)


# ------------------------------------------------------------------ quality

def _quality_report(raw: RawTables) -> DataFrame:
    return quality.data_quality_report(raw.shop_orders, raw.payments, raw.reviews)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each data-quality rule."""
    return _quality_report(RawTables(spark, folder))


def data_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail verdict of each data-quality rule."""
    return quality.data_quality_gate(_quality_report(RawTables(spark, folder)))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose foreign keys match nothing."""
    raw = RawTables(spark, folder)
    return quality.orphan_key_report(
        raw.shop_orders, raw.order_updates, raw.order_items, raw.customers, raw.products, raw.sellers,
        raw.payments, raw.reviews,
    )


def reviews_without_kept_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose order is not among the cleaned orders."""
    raw = RawTables(spark, folder)
    return quality.reviews_without_kept_orders(raw.reviews, _clean(raw), raw.shop_orders)


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders that have no lines."""
    raw = RawTables(spark, folder)
    return quality.orders_without_items(_clean(raw), raw.order_items)


def duplicate_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids repeated in the raw snapshot."""
    return quality.duplicate_order_audit(RawTables(spark, folder).shop_orders)


# ------------------------------------------------------------------ reviews

def review_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words of low- and high-score review messages."""
    return reviews_ops.review_keyword_counts(RawTables(spark, folder).reviews)


def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Answered reviews and median answer hours per score."""
    return reviews_ops.review_response_times(RawTables(spark, folder).reviews)


# ------------------------------------------------------------------ change feed

def latest_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every order in the change feed."""
    return changes.latest_order_versions(RawTables(spark, folder).order_updates)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """The period that each status of every order held."""
    return changes.order_status_history(RawTables(spark, folder).order_updates)


def review_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status each order had when its review was written."""
    raw = RawTables(spark, folder)
    return changes.review_order_status(raw.reviews, raw.shop_orders, raw.order_updates)


def upsert_order_updates_view(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders merged with the change feed, computed without storing."""
    raw = RawTables(spark, folder)
    return changes.upsert_order_updates(raw.shop_orders, raw.order_updates)


# ------------------------------------------------------------------ stored tables and streams

def workspace(spark: SparkSession, folder: str, job: str) -> str:
    """Stable folder for a job's stored tables and progress over one set of raw
    tables, under the session's shared checkpoint folder. Rerunning a job in the
    same workspace resumes it: every stage is idempotent."""
    address = folder.rstrip("/") if "://" in folder else os.path.abspath(folder)
    tag = hashlib.sha1(address.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/ordermart/{job}/{tag}"


def _warehouse(spark: SparkSession, folder: str, job: str) -> Warehouse:
    return Warehouse(workspace(spark, folder, job))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the seven raw sources as stamped bronze tables; rows per table."""
    wh = _warehouse(spark, folder, "layers")
    return row_counts(spark, refresh.bronze_ingest(refresh.raw_sources(spark, folder), wh))


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land bronze, then rebuild and store the silver tables; rows per table."""
    wh = _warehouse(spark, folder, "layers")
    refresh.bronze_ingest(refresh.raw_sources(spark, folder), wh)
    return row_counts(spark, refresh.silver_refresh(spark, wh))


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land bronze, rebuild silver, then rebuild and store the marts; rows per mart."""
    wh = _warehouse(spark, folder, "layers")
    refresh.bronze_ingest(refresh.raw_sources(spark, folder), wh)
    refresh.silver_refresh(spark, wh)
    return row_counts(spark, refresh.gold_refresh(spark, wh))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and gold in order; rows per layer and table."""
    return refresh.full_refresh(spark, refresh.raw_sources(spark, folder), _warehouse(spark, folder, "layers"))


def stored_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the layers and report the headline figures of the stored marts."""
    wh = _warehouse(spark, folder, "layers")
    refresh.full_refresh(spark, refresh.raw_sources(spark, folder), wh)
    return refresh.stored_summary(spark, wh)


def export_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the layers and export each mart as one headed CSV file."""
    wh = _warehouse(spark, folder, "layers")
    refresh.full_refresh(spark, refresh.raw_sources(spark, folder), wh)
    return refresh.export_marts(spark, wh, f"{wh.root}/exports")


def buyer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the layers, then erase the buyers whose id ends in 0 from all of them; rows per table before and after."""
    wh = _warehouse(spark, folder, "erasure")
    refresh.full_refresh(spark, refresh.raw_sources(spark, folder), wh)
    return privacy.erase_buyers(spark, wh, RawTables(spark, folder).customers.where(F.col("customer_unique_id").endswith("0")))


def seller_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored fact table and publish each seller's lines as a share of its own."""
    wh = _warehouse(spark, folder, "layers")
    refresh.bronze_ingest(refresh.raw_sources(spark, folder), wh)
    refresh.silver_refresh(spark, wh)
    return privacy.publish_seller_shares(spark, wh, f"{wh.root}/shares")


def quarantine_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid and quarantined payments; returns the stored quarantine."""
    wh = _warehouse(spark, folder, "quarantine")
    refresh.store_quarantine(RawTables(spark, folder).payments, wh)
    return table_scan(spark, wh.path("silver", "payments_quarantine"))


def clustered_fact_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact table by purchase month, clustered by state; read it back."""
    path = f"{workspace(spark, folder, 'clustered')}/orders_consolidated"
    refresh.clustered_fact_rewrite(_fact(RawTables(spark, folder)), path)
    return refresh.read_clustered_fact(spark, path)


def upsert_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the snapshot and the change feed into the stored order state; the kept orders."""
    raw = RawTables(spark, folder)
    return incremental.store_upserted_orders(spark, raw.shop_orders, raw.order_updates, workspace(spark, folder, "order_state"))


def _current_tables(spark: SparkSession, folder: str, job: str, with_marts: bool = False) -> incremental.CurrentTables:
    """Tables kept current from the change feed, after a run over the rows that have landed since the last one."""
    raw = RawTables(spark, folder)
    tables = incremental.CurrentTables(
        spark, workspace(spark, folder, job), raw.shop_orders, raw.order_items, raw.customers, raw.products, raw.sellers, raw.reviews if with_marts else None
    )
    tables.refresh(raw.order_updates)
    return tables


def incremental_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored fact table up to date with feed rows landed since the last
    run; the first run builds it from the snapshot."""
    return _current_tables(spark, folder, "current_fact").read()


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored marts up to date with feed rows landed since the last run; the customer mart."""
    return _current_tables(spark, folder, "current_marts", with_marts=True).read_mart("customer_summary")


def _stream_root(spark: SparkSession, folder: str, job: str) -> str:
    return workspace(spark, folder, job)


def stream_bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed into a stamped bronze table, exactly once."""
    root = _stream_root(spark, folder, "stream_bronze_append")
    feeds.bronze_append(feeds.feed_stream(spark, folder, "order_updates"), root)
    return feeds.read_bronze_append(spark, root)


def stream_latest_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed into a current-state table per order."""
    root = _stream_root(spark, folder, "stream_latest_order_status")
    feeds.latest_order_status(feeds.feed_stream(spark, folder, "order_updates"), root)
    return feeds.read_latest_order_status(spark, root)


def stream_status_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Stream hourly status-change counts, setting late rows aside."""
    root = _stream_root(spark, folder, "stream_status_counts_hourly")
    feeds.status_counts_hourly(feeds.feed_stream(spark, folder, "order_updates"), root)
    return feeds.read_status_counts_hourly(spark, root)


def stream_payments_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream payments into an incrementally kept payment summary."""
    root = _stream_root(spark, folder, "stream_payments_summary")
    feeds.payments_summary_stream(feeds.feed_stream(spark, folder, "payments"), root)
    return feeds.read_payments_summary_stream(spark, root)


def stream_dedup_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed, passing each distinct row once."""
    root = _stream_root(spark, folder, "stream_dedup_order_updates")
    feeds.dedup_updates(feeds.feed_stream(spark, folder, "order_updates"), root)
    return feeds.read_dedup_updates(spark, root)


def stream_seller_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order lines into running per-seller totals."""
    root = _stream_root(spark, folder, "stream_seller_line_totals")
    feeds.seller_line_totals(feeds.feed_stream(spark, folder, "order_items"), root)
    return feeds.read_seller_line_totals(spark, root)


def stream_reviewed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Match streamed deliveries with the streamed reviews of the 30 days after them."""
    root = _stream_root(spark, folder, "stream_reviewed_deliveries")
    feeds.reviewed_deliveries(feeds.feed_stream(spark, folder, "order_updates"), feeds.feed_stream(spark, folder, "reviews"), root)
    return feeds.read_reviewed_deliveries(spark, root)


# ------------------------------------------------------------------ approximate answers

def approx_distinct_buyers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per customer state."""
    return approx.approx_distinct_buyers_by_state(RawTables(spark, folder).customers)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of order value per category."""
    return approx.approx_order_value_quantiles(_fact(RawTables(spark, folder)))


def sample_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One-percent random sample of fact rows."""
    return approx.sample_order_lines(_fact(RawTables(spark, folder)))


def approx_heavy_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers holding at least one percent of all lines, in bounded memory."""
    return approx.approx_heavy_sellers(RawTables(spark, folder).order_items)


# ------------------------------------------------------------------ baskets

def category_pairs_in_orders(spark: SparkSession, folder: str) -> DataFrame:
    """How often two categories are bought in the same order."""
    return baskets.category_pairs_in_orders(_fact(RawTables(spark, folder)))


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Category sets bought together in at least 0.1% of orders."""
    return baskets.frequent_category_sets(_fact(RawTables(spark, folder)))


def category_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules between categories with confidence and lift."""
    return baskets.category_association_rules(_fact(RawTables(spark, folder)))


# ------------------------------------------------------------------ purchases online and in stores

def _purchase_times(raw: RawTables) -> DataFrame:
    return purchases.purchase_times(_clean(raw), raw.customers, raw.store_purchases)


def next_purchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long buyers take to return after their first purchase."""
    return purchases.next_purchase_survival(_purchase_times(RawTables(spark, folder)))


def store_shopping_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's shopping sessions in stores."""
    return purchases.store_shopping_sessions(RawTables(spark, folder).store_purchases)


def omnichannel_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly summaries of the buyers of each channel; estimate buyers per period from them alone."""
    path = f"{workspace(spark, folder, 'buyer_summaries')}/months"
    table_overwrite(purchases.buyer_summaries(_purchase_times(RawTables(spark, folder))), path)
    return purchases.omnichannel_buyers(table_scan(spark, path))


def _category_purchases(raw: RawTables) -> DataFrame:
    return purchases.category_purchases(_sold_lines(raw), raw.store_purchases)


def category_purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of categories that buyers follow over time."""
    return purchases.category_purchase_sequences(_category_purchases(RawTables(spark, folder)))


def seller_sales_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a seller's daily sales changed level."""
    return sellers.seller_sales_changes(_fact(RawTables(spark, folder)))


def seller_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers ranked by how strongly buyers move on to them."""
    return sellers.seller_influence(_fact(RawTables(spark, folder)))


def late_delivery_repeat_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Late orders paired with comparable ones delivered on time, and whether their buyers returned."""
    raw = RawTables(spark, folder)
    return effects.late_delivery_pairs(effects.comparable_orders(_clean(raw), raw.order_items, raw.customers, raw.store_purchases))


# ------------------------------------------------------------------ models

def buyer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Five buyer segments by recency, frequency and spend."""
    return models.buyer_segments_kmeans(_fact(RawTables(spark, folder)))


def low_review_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of a low review for delivered orders."""
    raw = RawTables(spark, folder)
    return models.low_review_risk_model(_clean(raw), _fact(raw), raw.customers, raw.reviews)


def review_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-review probability from message text."""
    return models.review_sentiment_model(RawTables(spark, folder).reviews)


def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted days from purchase to delivery."""
    raw = RawTables(spark, folder)
    return models.delivery_days_model(_clean(raw), _fact(raw), raw.customers, raw.shipping_quotes)


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly units per category, with a back-test and eight weeks ahead."""
    return forecast.category_demand_forecast(_fact(RawTables(spark, folder)))


def category_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Categories each buyer has not bought, recommended from similar buyers."""
    return models.category_recommendations(_category_purchases(RawTables(spark, folder)))
