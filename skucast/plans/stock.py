"""Stock jobs: legacy-log parsing and backfill, store-page snapshots, trailing
sales rates, stock cover and the daily stock job that maintains
``stock_metrics`` (a table partitioned by ``snapshot_date``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skucast.config import BusinessRules, ForecastSettings
from skucast.operators import inventory as I
from skucast.operators.orders import latest_line_versions
from skucast.session import materialize
from skucast.sources import stock_logs as SL
from skucast.sources.tables import STOCK_METRICS, read_source
from skucast.sources.writers import EmptyWriteError, is_empty, read_dated, write_dated, write_table

METRIC_COLUMNS = [f.name for f in STOCK_METRICS.fields]


# -- composable pieces ---------------------------------------------------------

def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.parse_stock_logs(read_source(spark, data_dir, "stock_log_lines")).drop("layout")


def merged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SL.merge_stock_logs(SL.parse_stock_logs(read_source(spark, data_dir, "stock_log_lines")))


def variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.flatten_variants(read_source(spark, data_dir, "product_pages"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.inventory_snapshot(variants(spark, data_dir),
                                I.level_elements(read_source(spark, data_dir, "level_pages")))


def rates(spark: SparkSession, data_dir: str, rules: BusinessRules | None = None,
          settings: ForecastSettings | None = None) -> DataFrame:
    """Trailing sales rates for every fetch date of the landed pages.

    Only lines with some version dated inside a window can count, and the
    version normalization picks for such a line is dated inside it too, so the
    re-delivery collapse runs only on those line ids.  The date bounds are two
    scalars (pushed down to the scan as literals); the id filter is a semi
    join that Spark can broadcast or pre-filter with a runtime bloom filter
    before the shuffle on ``line_item_id``.
    """
    rules = rules or BusinessRules()
    days = (settings or ForecastSettings()).stock_rate_days
    raw = read_source(spark, data_dir, "order_line_items")
    dates = read_source(spark, data_dir, "product_pages").select(F.col("fetch_date").alias("snapshot_date"))
    lo, hi = dates.agg(F.min("snapshot_date"), F.max("snapshot_date")).collect()[0]
    if lo is None:
        return I.trailing_sales_rate(latest_line_versions(raw.limit(0), 0), dates, rules, days)
    in_window = raw.filter(
        (F.col("order_date") >= F.lit(lo - dt.timedelta(days=days))) & (F.col("order_date") < F.lit(hi))
    ).select("line_item_id").distinct()
    lines = latest_line_versions(raw.join(in_window, on="line_item_id", how="left_semi"), raw.count())
    return I.trailing_sales_rate(lines, dates, rules, days)


# -- table jobs ------------------------------------------------------------------

def backfill_stock_metrics(spark: SparkSession, merged: DataFrame, metrics_path: str) -> int:
    """Append merged log rows for dates the stock-metrics table does not hold yet.

    Existing dates are one value per day, so collecting them to build a
    literal filter is bounded by the calendar.  Only new date partitions are
    written, so a rerun writes nothing.  Returns the number of dates written.
    """
    existing = [r[0] for r in read_dated(spark, metrics_path, STOCK_METRICS)
                .select("snapshot_date").distinct().collect()]
    new_rows = merged.filter(~F.col("snapshot_date").isin(existing)) if existing else merged
    new_rows = new_rows.select(
        "snapshot_date", "sku", "sku_status", "inventory_qty",
        F.lit(None).cast("double").alias("avg_daily_sales_14d"), "stock_in_days",
    )
    if is_empty(new_rows):
        return 0
    write_dated(new_rows, metrics_path, "snapshot_date")
    return new_rows.select("snapshot_date").distinct().count()


def run_daily_stock(
    spark: SparkSession,
    snapshot_of_day: DataFrame,
    rates_of_day: DataFrame,
    metrics_path: str,
    snapshot_path: str,
) -> None:
    """One day's stock job: replace the one-day snapshot table, then that day's
    stock-metrics rows.  An empty snapshot aborts before any write."""
    if is_empty(snapshot_of_day):
        raise EmptyWriteError("empty inventory snapshot; nothing written")
    write_table(snapshot_of_day, snapshot_path, ["sku"])
    snap = spark.read.parquet(snapshot_path)
    cover = I.stock_cover(snap, rates_of_day).select(*METRIC_COLUMNS)
    write_dated(cover, metrics_path, "snapshot_date")


def run_daily_stock_days(spark: SparkSession, data_dir: str, metrics_path: str, snapshot_path: str,
                         days: list[dt.date] | None = None) -> DataFrame:
    """Run the daily stock job for each fetch date in order and return the metrics table.

    Snapshots and trailing rates of all requested dates are computed once and
    checkpointed, so each day's run is a filter on them rather than a new pass
    over every order line.
    """
    snaps = materialize(snapshots(spark, data_dir))
    day_rates = materialize(rates(spark, data_dir))
    if days is None:
        days = sorted(r[0] for r in read_source(spark, data_dir, "product_pages")
                      .select("fetch_date").distinct().collect())
    for d in days:
        run_daily_stock(
            spark,
            snaps.filter(F.col("snapshot_date") == F.lit(d)),
            day_rates.filter(F.col("snapshot_date") == F.lit(d)),
            metrics_path,
            snapshot_path,
        )
    return read_dated(spark, metrics_path, STOCK_METRICS)


# -- jobs of (spark, data_dir) ----------------------------------------------------

def parse_stock_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three legacy log layouts parsed into one stock-log schema."""
    return parsed_logs(spark, data_dir)


def merge_stock_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One worst-case log row per SKU and day."""
    return merged_logs(spark, data_dir)


def flatten_product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed product variant with arrival positions."""
    return variants(spark, data_dir)


def inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch date and SKU inventory from product and level pages."""
    return snapshots(spark, data_dir)


def trailing_sales_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per day over the 14 days before each fetch date, per raw SKU."""
    return rates(spark, data_dir)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of cover per SKU and snapshot date."""
    return I.stock_cover(snapshots(spark, data_dir), rates(spark, data_dir))
