"""Report jobs of ``(spark, data_dir)`` for buyers and planners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skucast.functions.columns import alias_sku
from skucast.operators import audits as A
from skucast.operators import reports as R
from skucast.plans.facts import SalesFacts
from skucast.plans.forecasts import StoredForecastRuns, StoredSweep
from skucast.plans.tables import HISTORY_SCHEMA, LABELS_SCHEMA
from skucast.session import materialize
from skucast.sources.tables import table_path

LABEL_VERSIONS_SCHEMA = T.StructType([T.StructField("version_date", T.DateType()), *LABELS_SCHEMA.fields])


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs whose brand-category key or pack size changed between label versions."""
    return R.label_drift(spark.read.schema(LABEL_VERSIONS_SCHEMA).parquet(table_path(data_dir, "label_versions")))


def scope_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand-category key with its SKUs, recent demand and whether it is in scope."""
    f = SalesFacts(spark, data_dir)
    since = f.settings.as_of - dt.timedelta(days=f.settings.bootstrap_recent_days)
    return R.scope_preview(f.labels, f.demand_lines, f.rules, since)


def stockout_censoring_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU and week, the share of reconstructed units that stock-outs hid."""
    return R.censoring_share(SalesFacts(spark, data_dir).daily)


def lost_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and brand-category, units and revenue lost to stock-outs."""
    f = SalesFacts(spark, data_dir)
    return R.lost_sales(f.daily_table, f.demand_lines, f.labels_table)


def order_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs whose base demand a buyer should check before ordering."""
    production = StoredForecastRuns(SalesFacts(spark, data_dir)).production
    return R.order_review(materialize(production.demand), production.stored_winners)


def winner_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each SKU's selected model over run dates and over sweep holdouts."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(table_path(data_dir, "winner_history"))
    return R.winner_stability(history, StoredSweep(SalesFacts(spark, data_dir)).winners)


def demand_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every raw order line went, by rule."""
    f = SalesFacts(spark, data_dir)
    return R.demand_reconciliation(f.source("order_line_items"), f.normalized_lines, f.labels, f.rules)


def unrecorded_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely stock-outs on days without a stock record, and the demand they hide."""
    f = SalesFacts(spark, data_dir)
    recorded = f.source("stock_metrics").select(alias_sku(F.col("sku"), f.rules).alias("sku"), F.col("snapshot_date").alias("sales_date"))
    return A.unrecorded_stockouts(f.daily_table, recorded)


def imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the stock-out reconstruction on hidden weeks whose sales are known."""
    f = SalesFacts(spark, data_dir)
    return A.imputation_accuracy(f.daily_table, f.labels_table)


def spike_ceiling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ceilings on the median, p75 or largest week remove, and the forecast error under each."""
    f = SalesFacts(spark, data_dir)
    s = f.settings
    return A.spike_ceiling_comparison(
        f.complete_weeks, s.holdout_weeks, s.min_history_weeks, s.winsor_ref_exclude_weeks, s.scoring_max_low_stock_days,
        s.input_winsor_multiple, s.naive_window_weeks)
