"""Declared schemas of the raw and derived tables, and the raw-table reader.

Every raw table is read with its declared schema so that a drifting file
fails loudly instead of changing types downstream.  Columns are selected
lazily, so Catalyst prunes the Parquet scan to what each job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINE_ITEMS = T.StructType(
    [
        T.StructField("line_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("sku_variant_title", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("net_qty", T.LongType()),
        T.StructField("unit_price", T.DecimalType(38, 9)),
        T.StructField("cancel_at", T.TimestampType()),
        T.StructField("last_updated_at", T.TimestampType()),
    ]
)

PRODUCT_CATEGORIES = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category_formatted", T.StringType()),
    ]
)

STOCK_METRICS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("sku", T.StringType()),
        T.StructField("sku_status", T.StringType()),
        T.StructField("inventory_qty", T.LongType()),
        T.StructField("avg_daily_sales_14d", T.DoubleType()),
        T.StructField("stock_in_days", T.DoubleType()),
    ]
)

VARIANT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("inventory_item_id", T.LongType()),
        T.StructField("inventory_quantity", T.LongType()),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("variants", T.ArrayType(VARIANT)),
    ]
)

PRODUCT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetch_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("products", T.ArrayType(PRODUCT)),
    ]
)

INVENTORY_LEVEL = T.StructType(
    [
        T.StructField("inventory_item_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("available", T.LongType()),
    ]
)

LEVEL_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetch_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("inventory_levels", T.ArrayType(INVENTORY_LEVEL)),
    ]
)

STOCK_LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("forecast_week_start", T.DateType()),
        T.StructField("forecast_value", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("confidence_level", T.DoubleType()),
        T.StructField("forecast_run_date", T.DateType()),
        T.StructField("train_end_week", T.DateType()),
    ]
)

RAW_TABLES: dict[str, T.StructType] = {
    "order_line_items": ORDER_LINE_ITEMS,
    "product_categories": PRODUCT_CATEGORIES,
    "stock_metrics": STOCK_METRICS,
    "product_pages": PRODUCT_PAGES,
    "level_pages": LEVEL_PAGES,
    "stock_log_lines": STOCK_LOG_LINES,
    "forecast_vintages": FORECASTS,
}

FORECAST_COLUMNS = [f.name for f in FORECASTS.fields]
ORDER_LINE_COLUMNS = [
    "line_item_id",
    "order_date",
    "sku",
    "product_title",
    "sku_variant_title",
    "customer_name",
    "net_qty",
    "unit_price",
    "cancel_at",
    "last_updated_at",
]
LABEL_COLUMNS = [
    "sku",
    "sku_description",
    "_extracted_unit_conversion",
    "brand_category_key",
    "last_updated_at",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))
