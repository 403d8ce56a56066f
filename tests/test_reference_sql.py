"""Every deterministic job equals its reference SQL on the small tables."""

import pytest

from skucast.plans import facts as facts_jobs
from skucast.plans import facts_sql
from skucast.plans import forecasts as forecast_jobs
from skucast.plans import forecasts_sql
from tests.sqlcheck import diff

FACTS = [
    "normalize_order_lines", "clean_order_lines", "demand_order_lines", "scope_order_lines",
    "dedup_product_categories", "brand_category_keys", "pack_sizes", "sku_labels", "stockout_days",
    "daily_sku_sales", "daily_calendar", "flag_sales_days", "impute_censored_demand", "weekly_rollup",
    "winsor_reference", "winsorize_weeks", "weekly_facts", "cap_units_removed", "check_unique_grain",
    "check_series_gaps", "check_non_negative_demand", "facts_quality_report",
]
FORECASTS = [
    "training_rows", "naive_forecast", "union_forecasts", "capped_forecasts", "latest_forecast_vintage",
    "score_forecast_weeks", "model_evaluation", "sku_context", "naive_production_demand", "sweep_evaluation",
]


@pytest.mark.parametrize("name", FACTS)
def test_facts_job_matches_sql(spark, small_dir, name):
    only_spark, only_sql = diff(getattr(facts_jobs, name)(spark, small_dir),
                                getattr(facts_sql, name.upper() + "_SQL"), small_dir)
    assert only_spark == [] and only_sql == []


@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_job_matches_sql(spark, small_dir, name):
    only_spark, only_sql = diff(getattr(forecast_jobs, name)(spark, small_dir),
                                getattr(forecasts_sql, name.upper() + "_SQL"), small_dir)
    assert only_spark == [] and only_sql == []


def test_odd_tables_daily_facts(spark, data_root):
    odd = f"{data_root}/odd"
    only_spark, only_sql = diff(facts_jobs.weekly_facts(spark, odd), facts_sql.WEEKLY_FACTS_SQL, odd)
    assert only_spark == [] and only_sql == []


STOCK = ["flatten_product_variants", "inventory_snapshot", "trailing_sales_rate", "stock_cover"]


@pytest.mark.parametrize("name", STOCK)
def test_stock_job_matches_sql(spark, small_dir, name):
    from skucast.plans import stock as stock_jobs
    from skucast.plans import stock_sql

    only_spark, only_sql = diff(getattr(stock_jobs, name)(spark, small_dir),
                                getattr(stock_sql, name.upper() + "_SQL"), small_dir)
    assert only_spark == [] and only_sql == []


@pytest.mark.parametrize("module,sql_module,name", [
    ("facts", "facts_sql", "check_not_null_keys"),
    ("forecasts", "forecasts_sql", "check_monday_weeks"),
])
def test_check_matches_sql(spark, small_dir, module, sql_module, name):
    import importlib

    job = getattr(importlib.import_module(f"skucast.plans.{module}"), name)
    sql = getattr(importlib.import_module(f"skucast.plans.{sql_module}"), name.upper() + "_SQL")
    only_spark, only_sql = diff(job(spark, small_dir), sql, small_dir)
    assert only_spark == [] and only_sql == []


def test_approx_reference_is_within_rank_tolerance(spark, small_dir):
    """The sketch p75 is a reference-week value whose rank is within max(1, ceil(n/100)) of ceil(0.75 n)."""
    import math

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    f = facts_jobs.SalesFacts(spark, small_dir)
    approx = {r.sku: r for r in f.approx_winsor_refs.collect()}
    weeks = f.complete_weeks.withColumn(
        "_n", F.row_number().over(Window.partitionBy("sku").orderBy("week_start")))
    ref = weeks.filter((F.col("_n") > 2) & (F.col("low_stock_days") <= 3)).groupBy("sku").agg(
        F.sort_array(F.collect_list("net_qty_unconstrained")).alias("v"))
    refs = {r.sku: r.v for r in ref.collect()}
    assert set(approx) == {r.sku for r in f.complete_weeks.select("sku").distinct().collect()}
    for sku, row in approx.items():
        values = refs.get(sku, [])
        if not values:
            assert row.ref_p75 is None
            continue
        n = len(values)
        target = math.ceil(0.75 * n)
        tol = max(1, math.ceil(0.01 * n))
        allowed = {values[r - 1] for r in range(max(1, target - tol), min(n, target + tol) + 1)}
        if row.ref_p75 is None:
            assert 0.0 in allowed
        else:
            assert row.ref_p75 in allowed and row.cap_qty == 3 * row.ref_p75
