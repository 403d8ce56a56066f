"""Demand outputs: model choice, window totals, bootstrap totals, context,
model divergence, base demand, variant merge and the chart table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skucast.config import BOOTSTRAP_MODEL
from skucast.functions.columns import round_half_up, week_start

TOTAL_COLUMNS = [
    "sku",
    "selected_model",
    "is_fallback_model",
    "forecast_run_date",
    "window_start_week",
    "window_end_week",
    "n_forecast_weeks",
    "forecast_total_qty",
]

DEMAND_COLUMNS = [
    "sku",
    "sku_raw",
    "n_merged_skus",
    "forecast_total_qty",
    "forecast_total_unit",
    "sku_description",
    "brand_category_key",
    "selected_model",
    "is_fallback_model",
    "forecast_run_date",
    "window_start_week",
    "window_end_week",
    "n_forecast_weeks",
    "_extracted_unit_conversion",
    "first_sale_date",
    "sku_age_weeks",
    "n_oos_days_total",
    "n_models_comparable",
    "model_divergence_ratio",
    "model_divergence",
]


def _in_window(horizon_weeks: int):
    return F.datediff("forecast_week_start", "train_end_week") <= 7 * horizon_weeks


def choose_model(latest: DataFrame, winners: DataFrame, fallback_model: str) -> DataFrame:
    """Each forecast SKU's stored winner, else the fallback model."""
    skus = latest.select("sku").distinct()
    w = winners.select("sku", "selected_model")
    j = skus.join(w, on="sku", how="left")
    return j.select(
        "sku",
        F.coalesce(F.col("selected_model"), F.lit(fallback_model)).alias("chosen_model"),
        F.col("selected_model").isNull().alias("is_fallback_model"),
    )


def window_totals(latest: DataFrame, choice: DataFrame, horizon_weeks: int = 10) -> DataFrame:
    """Sum of the chosen model's forecast over the order window, per SKU.

    A SKU whose chosen model has no latest forecast gets no row.
    """
    c = choice.withColumnRenamed("chosen_model", "model_name")
    j = latest.filter(_in_window(horizon_weeks)).join(c, on=["sku", "model_name"], how="inner")
    g = j.groupBy("sku", "model_name", "is_fallback_model", "forecast_run_date").agg(
        F.min("forecast_week_start").alias("window_start_week"),
        F.max("forecast_week_start").alias("window_end_week"),
        F.count(F.lit(1)).cast("long").alias("n_forecast_weeks"),
        round_half_up(F.sum("forecast_value"), 1).alias("forecast_total_qty"),
    )
    return g.withColumnRenamed("model_name", "selected_model").select(*TOTAL_COLUMNS)


def bootstrap_totals(
    daily: DataFrame,
    latest: DataFrame,
    as_of: dt.date,
    horizon_weeks: int = 10,
    recent_days: int = 63,
) -> DataFrame:
    """Average-week demand x horizon for recently selling SKUs that no model forecasts."""
    forecasted = latest.select("sku").distinct()
    d = daily.join(forecasted, on="sku", how="left_anti")
    per = d.groupBy("sku").agg(
        F.max(F.when(F.col("net_qty_raw") > 0, F.col("sales_date"))).alias("_last_sale"),
        F.sum("net_qty_unconstrained").alias("_units"),
        F.count_distinct(week_start(F.col("sales_date"))).alias("_weeks"),
    )
    recent = per.filter(F.col("_last_sale") > F.date_sub(F.lit(as_of), recent_days))
    return recent.select(
        "sku",
        F.lit(BOOTSTRAP_MODEL).alias("selected_model"),
        F.lit(True).alias("is_fallback_model"),
        F.lit(as_of).alias("forecast_run_date"),
        F.lit(None).cast("date").alias("window_start_week"),
        F.lit(None).cast("date").alias("window_end_week"),
        F.lit(horizon_weeks).cast("long").alias("n_forecast_weeks"),
        round_half_up(F.col("_units") / F.col("_weeks") * F.lit(float(horizon_weeks)), 1).alias(
            "forecast_total_qty"),
    )


def sku_context(daily: DataFrame) -> DataFrame:
    """First sale date and total out-of-stock days per SKU."""
    return daily.groupBy("sku").agg(
        F.min("sales_date").alias("first_sale_date"),
        F.count_if("is_low_stock").cast("long").alias("n_oos_days_total"),
    )


def model_divergence(latest: DataFrame, horizon_weeks: int = 10, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Spread / mean of the models' window totals (each floored at 0), with a bucket."""
    per_model = latest.filter(_in_window(horizon_weeks)).groupBy("sku", "model_name").agg(
        F.sum("forecast_value").alias("_s")
    )
    per_model = per_model.select(
        "sku", F.when(F.col("_s").isNotNull(), F.greatest(F.col("_s"), F.lit(0.0))).alias("_t")
    )
    per = per_model.groupBy("sku").agg(
        F.count(F.lit(1)).cast("long").alias("n_models_comparable"),
        F.min("_t").alias("_min"),
        F.max("_t").alias("_max"),
        F.avg("_t").alias("_mean"),
    )
    ratio = F.when(F.col("_mean") != 0, (F.col("_max") - F.col("_min")) / F.col("_mean"))
    per = per.withColumn("_ratio", F.when(F.col("n_models_comparable") > 1, ratio)).withColumn("_shown", ratio)
    limits_passed = sum(((F.col("_ratio") > limit).cast("int") for limit in (low, high)), F.lit(0))
    names = F.array(*[F.lit(n) for n in ("1 - models agree", "2 - medium", "3 - models disagree")])
    bucket = F.when(F.col("_ratio").isNull(), F.lit("n/a (single model)")).otherwise(F.element_at(names, limits_passed + 1))
    return per.select(
        "sku",
        "n_models_comparable",
        round_half_up(F.col("_min"), 1).alias("min_model_total"),
        round_half_up(F.col("_max"), 1).alias("max_model_total"),
        round_half_up(F.col("_shown"), 2).alias("model_divergence_ratio"),
        bucket.alias("model_divergence"),
    )


def base_demand(
    totals: DataFrame,
    labels: DataFrame,
    context: DataFrame,
    divergence: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Model and bootstrap totals enriched with labels, units, age, stock-outs and divergence."""
    lab = labels.select("sku", "sku_description", "brand_category_key", "_extracted_unit_conversion")
    div = divergence.select("sku", "n_models_comparable", "model_divergence_ratio",
                            F.col("model_divergence").alias("_div"))
    j = totals.join(lab, on="sku", how="left").join(context, on="sku", how="left").join(div, on="sku", how="left")
    age_from = F.coalesce(F.col("window_start_week"), F.lit(as_of))
    return j.select(
        *TOTAL_COLUMNS,
        "sku_description",
        "brand_category_key",
        "_extracted_unit_conversion",
        round_half_up(F.col("forecast_total_qty") * F.col("_extracted_unit_conversion"), 1).alias(
            "forecast_total_unit"),
        "first_sale_date",
        round_half_up(F.datediff(age_from, F.col("first_sale_date")) / F.lit(7.0), 1).alias("sku_age_weeks"),
        "n_oos_days_total",
        "n_models_comparable",
        "model_divergence_ratio",
        F.coalesce(F.col("_div"), F.lit("n/a (single model)")).alias("model_divergence"),
    )


def merge_variants(demand: DataFrame, suffix: str = "-LK") -> DataFrame:
    """Merge separately listed variants into their base SKU.

    Quantities add; attributes come from the largest row (ties: smaller raw
    SKU); fallback is OR; first sale is the minimum; age and stock-out days the
    maximum.  A merged group is the handful of listings of one product.
    """
    d = demand.withColumnRenamed("sku", "_raw").withColumn(
        "sku", F.regexp_replace(F.col("_raw"), _quote(suffix) + r"\z", "")
    )
    attrs = [
        "sku_description", "brand_category_key", "selected_model", "forecast_run_date", "window_start_week",
        "window_end_week", "n_forecast_weeks", "_extracted_unit_conversion", "n_models_comparable",
        "model_divergence_ratio", "model_divergence",
    ]
    top = F.min(
        F.struct(
            F.col("forecast_total_qty").isNull().alias("_null_qty"),
            F.negative(F.col("forecast_total_qty")).alias("_neg_qty"),
            F.col("_raw").alias("_raw"),
            *[F.col(a).alias(a) for a in attrs],
        )
    )
    g = d.groupBy("sku").agg(
        F.array_join(F.sort_array(F.collect_list("_raw")), " + ").alias("sku_raw"),
        F.count(F.lit(1)).cast("long").alias("n_merged_skus"),
        round_half_up(F.sum("forecast_total_qty"), 1).alias("forecast_total_qty"),
        round_half_up(F.sum("forecast_total_unit"), 1).alias("forecast_total_unit"),
        F.bool_or("is_fallback_model").alias("is_fallback_model"),
        F.min("first_sale_date").alias("first_sale_date"),
        F.max("sku_age_weeks").alias("sku_age_weeks"),
        F.max("n_oos_days_total").alias("n_oos_days_total"),
        top.alias("_top"),
    )
    return g.select(
        *[F.col(c) if c not in attrs else F.col(f"_top.{c}").alias(c) for c in DEMAND_COLUMNS]
    )


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def forecast_display(weekly: DataFrame, latest: DataFrame, labels: DataFrame, demand: DataFrame) -> DataFrame:
    """Weekly actuals repeated per model, full-outer-joined to the latest forecasts, in units.

    The model list is one row per model name, so broadcasting it for the
    repeat is bounded by the number of models, not by the data.
    """
    models = latest.select("model_name").distinct()
    actuals = weekly.crossJoin(F.broadcast(models)).select(
        "model_name", "sku", F.col("week_start").alias("ds"), "net_qty_raw", "net_qty_unconstrained",
        "low_stock_days", "winsor_cap_qty", F.lit(True).alias("_has_actual"),
    )
    fc = latest.select(
        "model_name", "sku", F.col("forecast_week_start").alias("ds"), "forecast_value", "lower_bound",
        "upper_bound", "confidence_level", "forecast_run_date", "train_end_week", F.lit(True).alias("_has_fc"),
    )
    j = actuals.join(fc, on=["model_name", "sku", "ds"], how="full_outer")
    j = j.join(labels.select("sku", "sku_description", "_extracted_unit_conversion"), on="sku", how="left")
    j = j.join(demand.select("sku", "selected_model"), on="sku", how="left")
    k = F.coalesce(F.col("_extracted_unit_conversion"), F.lit(1)).cast("double")
    has_a, has_f = F.col("_has_actual").isNotNull(), F.col("_has_fc").isNotNull()
    period = (
        F.when(has_a & has_f, F.lit("test (holdout)"))
        .when(has_f, F.lit("forecast only"))
        .otherwise(F.lit("train (history)"))
    )
    return j.select(
        "model_name",
        "sku",
        "ds",
        "sku_description",
        "selected_model",
        (F.col("net_qty_raw") * k).alias("actual"),
        (F.col("net_qty_unconstrained") * k).alias("actual_unconstrained"),
        "low_stock_days",
        (F.col("winsor_cap_qty") * k).alias("winsor_cap_qty"),
        (F.col("forecast_value") * k).alias("forecast_value"),
        (F.col("lower_bound") * k).alias("lower_bound"),
        (F.col("upper_bound") * k).alias("upper_bound"),
        "_extracted_unit_conversion",
        "confidence_level",
        "forecast_run_date",
        "train_end_week",
        period.alias("period"),
    )


def stockout_outlook(stock: DataFrame, latest: DataFrame, winners: DataFrame, fallback_model: str) -> DataFrame:
    """The week in which each SKU's stock runs out under its forecast, and the units missing by the end.

    ``stock`` holds ``sku`` and ``inventory_qty``.  A SKU follows its selected model if
    that has a forecast for it, else the fallback; SKUs with neither are left out.
    Stock runs out in the first week whose demand so far is more than the stock.
    """
    known = latest.join(winners.select("sku", "selected_model"), "sku", "left")
    wanted = F.coalesce(F.col("model_name") == F.col("selected_model"), F.lit(False))
    by_sku = Window.partitionBy("sku")
    followed = known.filter(wanted | (F.col("model_name") == fallback_model)).withColumn("_has", F.max(wanted).over(by_sku)).filter(
        F.when(F.col("_has"), wanted).otherwise(F.col("model_name") == fallback_model))
    so_far = F.round(F.sum("forecast_value").over(by_sku.orderBy("forecast_week_start")), 3)
    weeks = followed.select("sku", "model_name", "forecast_week_start", "forecast_value", so_far.alias("_so_far"))
    short = F.col("_so_far") > F.col("inventory_qty")
    total = F.sum("forecast_value")
    return weeks.join(stock.select("sku", "inventory_qty"), "sku").groupBy("sku", "inventory_qty").agg(
        F.first("model_name").alias("selected_model"),
        total.alias("demand_total"),
        F.min(F.when(short, F.col("forecast_week_start"))).alias("stockout_week"),
        # Demand so far never falls, as forecasts are not negative, so the other weeks all come before.
        F.count_if(~short).alias("weeks_covered"),
        F.greatest(total - F.greatest(F.col("inventory_qty"), F.lit(0)), F.lit(0.0)).alias("shortfall"),
    )
