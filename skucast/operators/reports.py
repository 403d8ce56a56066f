"""Reports for buyers and planners over labels, facts, winners and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skucast.config import BusinessRules
from skucast.functions.columns import in_scope, week_start
from skucast.operators.orders import demand_exclusion_reasons, global_exclusion_reasons


def label_drift(versions: DataFrame) -> DataFrame:
    """SKUs whose key or pack size differs from the label version just before.

    Keys compare as the scope does: case does not matter and null is 'unknown'.
    """
    rows = versions.select("sku", "version_date", F.col("brand_category_key").alias("key"),
                           F.col("_extracted_unit_conversion").alias("pack")).dropDuplicates(["sku", "version_date"])
    # One row for each version, so this window stays small.
    dates = versions.select("version_date").distinct().withColumn(
        "previous_version_date", F.lag("version_date").over(Window.orderBy("version_date")))
    before = F.lag(F.struct("version_date", "key", "pack")).over(Window.partitionBy("sku").orderBy("version_date"))

    def compared(key: str):
        return F.lower(F.coalesce(F.col(key), F.lit("unknown")))

    pairs = rows.withColumn("before", before).join(dates, "version_date").filter(
        F.col("before.version_date") == F.col("previous_version_date"))
    return pairs.select(
        "version_date", "sku", "previous_version_date", F.col("before.key").alias("old_key"),
        F.col("key").alias("new_key"), F.col("before.pack").alias("old_pack"), F.col("pack").alias("new_pack"),
        (compared("before.key") != compared("key")).alias("key_changed"),
        (~F.col("before.pack").eqNullSafe(F.col("pack"))).alias("pack_changed"),
    ).filter("key_changed or pack_changed")


def scope_preview(labels: DataFrame, demand_lines: DataFrame, rules: BusinessRules, since: dt.date) -> DataFrame:
    """Every brand-category key with its SKUs and its demand after ``since``."""
    recent = demand_lines.filter(F.col("order_date") > F.lit(since)).groupBy("sku").agg(F.sum("net_qty").alias("units"))
    return (
        labels.join(recent.withColumn("sells", F.lit(1)), "sku", "left")
        .groupBy("brand_category_key")
        .agg(F.count(F.lit(1)).alias("n_skus"), F.count("sells").alias("n_selling_skus"),
             F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("recent_units"))
        .select("brand_category_key", F.coalesce(in_scope(F.col("brand_category_key"), rules), F.lit(False)).alias("in_scope"),
                "n_skus", "n_selling_skus", "recent_units")
    )


def censoring_share(daily: DataFrame) -> DataFrame:
    """Per SKU and complete week, the part of reconstructed units that stock-outs hid."""
    added = F.col("net_qty_unconstrained") - F.col("net_qty_raw")
    total = F.col("reconstructed_units")
    return (
        daily.groupBy("sku", week_start(F.col("sales_date")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("days"), F.count_if("is_low_stock").alias("low_stock_days"),
             F.sum("net_qty_unconstrained").cast("double").alias("reconstructed_units"),
             F.sum(added).cast("double").alias("imputed_units"))
        .filter("days = 7").drop("days")
        .withColumn("imputed_share", F.when(total > 0, F.col("imputed_units") / total))
    )


def lost_sales(daily: DataFrame, lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Units and revenue lost to stock-outs by month and brand-category.

    A lost unit is worth the SKU's mean price over its sold lines, or nothing
    without one.  Days and lines are summed by SKU before they are joined.
    """
    sold = lines.filter("net_qty > 0 and unit_price > 0").groupBy("sku").agg(
        (F.sum(F.col("net_qty") * F.col("unit_price")) / F.sum("net_qty")).cast("double").alias("price"))
    months = daily.groupBy("sku", F.trunc("sales_date", "month").alias("month")).agg(
        F.count_if("is_low_stock").alias("oos"), F.sum("net_qty_raw").alias("sold"),
        F.sum(F.col("net_qty_unconstrained") - F.col("net_qty_raw")).cast("double").alias("lost"))
    total = F.col("sold_units") + F.col("lost_units")
    return (
        months.join(labels.select("sku", "brand_category_key"), "sku").join(sold, "sku", "left")
        .groupBy("month", "brand_category_key")
        .agg(F.sum("oos").alias("n_oos_days"), F.sum("sold").cast("long").alias("sold_units"),
             F.sum("lost").alias("lost_units"),
             F.sum(F.col("lost") * F.coalesce("price", F.lit(0.0))).alias("lost_value"))
        .withColumn("lost_share", F.when(total > 0, F.col("lost_units") / total))
    )


def order_review(demand: DataFrame, winners: DataFrame, hard_rate: float = 0.5) -> DataFrame:
    """Demand rows to check before ordering: often far off in the past, or models disagree now."""
    rates = winners.select(F.col("sku").alias("raw"), (F.col("winner_extreme_weeks") / F.col("n_weeks_scored")).alias("rate"))
    listed = demand.select("sku", F.explode(F.split("sku_raw", r" \+ ")).alias("raw"))
    worst = listed.join(rates, "raw").groupBy("sku").agg(F.max("rate").alias("winner_extreme_rate"))
    return demand.join(worst, "sku", "left").select(
        "sku", "sku_description", "selected_model", "forecast_total_qty", "winner_extreme_rate", "model_divergence_ratio",
        F.coalesce(F.col("winner_extreme_rate") >= hard_rate, F.lit(False)).alias("hard_to_forecast"),
        F.col("model_divergence").eqNullSafe("3 - models disagree").alias("models_disagree"),
    ).filter("hard_to_forecast or models_disagree")


def _model_changes(winners: DataFrame, order: str) -> DataFrame:
    """Per SKU: rows, changes of the selected model from row to row, and the last model."""
    before = F.lag("selected_model").over(Window.partitionBy("sku").orderBy(order))
    return (
        winners.select("sku", order, "selected_model").dropDuplicates(["sku", order]).withColumn("before", before)
        .groupBy("sku").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("before") != F.col("selected_model")).alias("changes"),
                            F.max_by("selected_model", order).alias("last_model"))
    )


def winner_stability(history: DataFrame, sweep_winners: DataFrame) -> DataFrame:
    """How often each SKU's selected model changes over run dates and over holdouts."""
    dated = _model_changes(history, "evaluation_run_date").withColumnsRenamed(
        {"n": "n_evaluations", "changes": "n_history_changes"})
    swept = _model_changes(sweep_winners, "holdout_weeks").drop("last_model").withColumnsRenamed(
        {"n": "n_sweep_holdouts", "changes": "n_sweep_changes"})
    return dated.join(swept, "sku", "full").select(
        "sku", "n_evaluations", "n_history_changes", "last_model", "n_sweep_holdouts", "n_sweep_changes",
    ).fillna(0, ["n_evaluations", "n_history_changes", "n_sweep_holdouts", "n_sweep_changes"])


def demand_reconciliation(raw: DataFrame, normalized: DataFrame, labels: DataFrame, rules: BusinessRules) -> DataFrame:
    """Lines and units by the first rule that removed them, or that they reached the demand.

    Lines are summed by SKU and outcome before they meet the labels.
    """
    reasons = global_exclusion_reasons(rules) | demand_exclusion_reasons(rules)
    names = ["repeated delivery", *reasons, "out of scope", "forecast demand"]
    first = F.coalesce(*[F.when(hit, F.lit(name)) for name, hit in reasons.items()])
    sums = F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("net_qty"), F.lit(0)).alias("units")
    scoped = labels.filter(in_scope(F.col("brand_category_key"), rules)).select("sku", F.lit("forecast demand").alias("reached"))
    lines = normalized.withColumn("dropped", first).groupBy("sku", "dropped").agg(*sums).join(scoped, "sku", "left").select(
        F.coalesce("dropped", "reached", F.lit("out of scope")).alias("outcome"), "n", "units")
    # What normalizing collapsed is the raw total less that of the lines left.
    kept = normalized.agg(*sums).select(F.lit(names[0]).alias("outcome"), (-F.col("n")).alias("n"), (-F.col("units")).alias("units"))
    every = raw.agg(*sums).select(F.lit(names[0]).alias("outcome"), "n", "units")
    steps = raw.sparkSession.createDataFrame([(i, name) for i, name in enumerate(names, 1)], "step long, outcome string")
    found = lines.unionByName(kept).unionByName(every).groupBy("outcome").agg(F.sum("n").alias("n_lines"), F.sum("units").alias("net_units"))
    return steps.join(found, "outcome", "left").select(
        "step", "outcome", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("net_units", F.lit(0)).cast("long").alias("net_units"))
