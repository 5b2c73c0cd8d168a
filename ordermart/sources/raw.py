"""Raw marketplace exports: declared schemas and readers.

Every source is read with its declared column types, never inferred, so that
zip prefixes keep their leading zeros, dirty text stays text and a scan never
pays an extra inference pass over the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Declared schema of every raw source, by source name.
RAW_SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"
    ),
    "order_updates": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, updated_at timestamp, landed_at timestamp"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "products": (
        "product_id string, product_category_name string, product_photos_qty int, "
        "product_weight_g int"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double"
    ),
    "reviews": (
        "review_id string, order_id string, review_score string, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "shipping_quotes": "order_id string, service_level string, route_km double",
    "store_purchases": "customer_unique_id string, product_category_name string, purchased_at timestamp",
    "category_translation": "product_category_name string, product_category_name_english string",
}

# Bronze table name of each landed source: the snapshot of orders lands as ``orders``.
BRONZE_NAMES: dict[str, str] = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "customers": "customers",
    "products": "products",
    "sellers": "sellers",
    "payments": "payments",
    "reviews": "reviews",
}


# How CSV exports are read. Spark takes text equal to nullValue as NULL, quoted or not,
# so that is set to a control character that no export holds.
EXPORT_OPTIONS = {"multiLine": "true", "escape": '"', "nullValue": "\x00", "emptyValue": ""}


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw source ``name`` (``<folder>/<name>.<fmt>``) with its declared schema.

    CSV files have a header and may hold quoted line breaks; an empty field is NULL
    and a quoted empty one is empty text."""
    if fmt == "csv":
        return csv_scan(spark, f"{folder}/{name}.csv", RAW_SCHEMAS[name], EXPORT_OPTIONS)
    return spark.read.schema(RAW_SCHEMAS[name]).format(fmt).load(f"{folder}/{name}.{fmt}")


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a headed CSV file or folder.

    With ``schema`` the columns get the declared types and no inference pass runs;
    without it types are inferred, as a landing job does for unknown files.
    Quoted line breaks need ``multiLine=true`` and ``escape='"'`` in ``options``;
    such files are then read whole by one task each, as they cannot be split."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)


class RawTables:
    """Lazily read raw sources of one folder; each table is read once per instance."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.folder, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]
