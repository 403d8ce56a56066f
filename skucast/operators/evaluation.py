"""Holdout scoring, accuracy metrics, winner selection and sweep summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.config import NAIVE_MODEL
from skucast.functions.ordering import ntile_column, ordered_positions

SALES_CATEGORIES = {
    1: "1 - first_quarter_selling_sku",
    2: "2 - second_quarter_selling_sku",
    3: "3 - third_quarter_selling_sku",
    4: "4 - fourth_quarter_selling_sku",
}


def score_weeks(
    latest: DataFrame,
    weekly: DataFrame,
    horizon_weeks: int = 10,
    max_low_stock_days: int = 3,
    extreme_ape: float = 0.5,
    extreme_zero_units: float = 5.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pair forecasts with winsorized actuals of mostly in-stock weeks and score each pair."""
    actuals = weekly.filter(F.col("low_stock_days") <= max_low_stock_days).select(
        "sku",
        "week_start",
        F.col("net_qty_unconstrained").alias("actual"),
        F.col("net_qty_raw").alias("actual_raw"),
        "low_stock_days",
    )
    f = latest.withColumnRenamed("forecast_week_start", "week_start")
    j = f.join(actuals, on=["sku", "week_start"], how="inner")
    actual, pred = F.col("actual"), F.col("forecast_value")
    err = pred - actual
    abs_err = F.abs(err)
    ape = F.when(actual != 0, abs_err / actual)
    return j.select(
        *by,
        "model_name",
        "sku",
        "week_start",
        "actual",
        "actual_raw",
        "low_stock_days",
        pred.alias("predicted"),
        "lower_bound",
        "upper_bound",
        "train_end_week",
        (F.datediff("week_start", "train_end_week") <= 7 * horizon_weeks).alias("in_order_window"),
        err.alias("err"),
        abs_err.alias("abs_err"),
        ape.alias("ape"),
        ((F.col("lower_bound") <= actual) & (actual <= F.col("upper_bound"))).alias("in_interval"),
        F.when(pred != 0, (F.col("upper_bound") - F.col("lower_bound")) / pred).alias("rel_interval_width"),
        F.when(actual > 0, ape > extreme_ape).otherwise(pred >= extreme_zero_units).alias("is_extreme_week"),
    )


def evaluate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per model and SKU: counts, window totals, accuracy and interval diagnostics.

    The median interval width is the ceil(n/2)-th smallest non-null width; a
    (model, SKU) group holds at most one row per scored week, so sorting its
    widths is bounded by the horizon.
    """
    win = F.col("in_order_window")
    n = F.count(F.lit(1))
    g = scored.groupBy(*by, "model_name", "sku").agg(
        n.cast("long").alias("n_weeks_scored"),
        F.count_if("is_extreme_week").cast("long").alias("n_extreme_weeks"),
        F.coalesce(F.sum(F.when(win, F.col("actual"))), F.lit(0.0)).alias("total_actual"),
        F.coalesce(F.sum(F.when(win, F.col("predicted"))), F.lit(0.0)).alias("total_forecast"),
        (F.count_if("in_interval") / n).alias("coverage_rate"),
        F.sort_array(F.collect_list("rel_interval_width")).alias("_widths"),
        F.sum("abs_err").alias("_sum_abs"),
        F.sum("actual").alias("_sum_actual"),
        F.avg("abs_err").alias("mae"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg(F.when(F.col("actual") > 0, F.col("abs_err") / F.col("actual"))).alias("mape"),
    )
    size = F.size("_widths")
    return g.select(
        *by,
        "model_name",
        "sku",
        "n_weeks_scored",
        "n_extreme_weeks",
        (F.col("n_extreme_weeks") / F.col("n_weeks_scored")).alias("extreme_week_rate"),
        "total_actual",
        "total_forecast",
        F.when(F.col("total_actual") != 0,
               F.abs(F.col("total_forecast") - F.col("total_actual")) / F.col("total_actual")).alias(
            "total_abs_pct_err"),
        "coverage_rate",
        F.when(size > 0, F.element_at("_widths", F.ceil(size / 2).cast("int"))).alias("median_rel_interval_width"),
        F.when(F.col("_sum_actual") != 0, F.col("_sum_abs") / F.col("_sum_actual")).alias("wape"),
        "mae",
        "rmse",
        "mape",
    )


def accuracy_by_lead(scored: DataFrame) -> DataFrame:
    """Per model and weeks of lead, how near the forecasts of all run dates came to what was sold."""
    lead = (F.datediff("week_start", "train_end_week") / 7).cast("long")
    rows = F.count(F.lit(1))
    return scored.groupBy("model_name", lead.alias("lead_weeks")).agg(
        F.count_distinct("forecast_run_date").alias("n_vintages"),
        rows.alias("n_scored"),
        F.try_divide(F.sum("abs_err"), F.sum("actual")).alias("wape"),
        F.try_divide(F.sum("err"), F.sum("actual")).alias("bias"),
        (F.count_if("is_extreme_week") / rows).alias("extreme_week_rate"),
        (F.count_if("in_interval") / rows).alias("coverage_rate"),
    )


def rank_leaders(evaluation: DataFrame, min_scored_weeks: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """Per SKU, the first candidate by extremes, total error, WAPE (nulls first), then model."""
    cand = evaluation.filter((F.col("n_weeks_scored") >= min_scored_weeks) & (F.col("total_actual") > 0))
    best = cand.groupBy(*by, "sku").agg(
        F.min(F.struct("n_extreme_weeks", "total_abs_pct_err", "wape", "model_name",
                       "total_actual", "n_weeks_scored")).alias("_l")
    )
    return best.select(*by, "sku", "_l.*")


def volume_quartiles(leaders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Quarter of scored volume per SKU (descending total, ties by SKU)."""
    placed = ordered_positions(
        leaders.select(*by, "sku", "total_actual"),
        [F.col("total_actual").desc_nulls_last(), F.col("sku").asc_nulls_first()],
        by,
    )
    tile = ntile_column(F.col("_pos"), F.col("_n"), 4)
    cat = F.element_at(F.create_map(*[x for k, v in SALES_CATEGORIES.items() for x in (F.lit(k), F.lit(v))]), tile)
    return placed.select(*by, "sku", "total_actual", tile.alias("sales_quartile"), cat.alias("sales_category"))


def select_winner(
    evaluation: DataFrame,
    labels: DataFrame,
    min_scored_weeks: int = 6,
    by: Sequence[str] = (),
) -> DataFrame:
    """Each SKU's model: the leader when it strictly beats naive on (extremes, total error)."""
    leaders = rank_leaders(evaluation, min_scored_weeks, by)
    naive = evaluation.filter(F.col("model_name") == NAIVE_MODEL).select(
        *by, "sku",
        F.col("n_extreme_weeks").alias("naive_extreme_weeks"),
        F.col("total_abs_pct_err").alias("naive_total_err"),
    )
    quart = volume_quartiles(leaders, by).select(*by, "sku", "sales_category")
    j = leaders.join(naive, on=[*by, "sku"], how="left").join(quart, on=[*by, "sku"], how="left")
    j = j.join(labels.select("sku", "sku_description"), on="sku", how="left")
    lead_ext, lead_err = F.col("n_extreme_weeks"), F.col("total_abs_pct_err")
    naive_ext, naive_err = F.col("naive_extreme_weeks"), F.col("naive_total_err")
    beats = (lead_ext < naive_ext) | ((lead_ext == naive_ext) & (lead_err < naive_err))
    selected = (
        F.when((F.col("model_name") == NAIVE_MODEL) | naive_ext.isNull(), F.lit(NAIVE_MODEL))
        .when(beats, F.col("model_name"))
        .otherwise(F.lit(NAIVE_MODEL))
    )
    return j.select(
        *by,
        "sku",
        "sku_description",
        selected.alias("selected_model"),
        "total_actual",
        "sales_category",
        lead_ext.alias("winner_extreme_weeks"),
        "naive_extreme_weeks",
        "n_weeks_scored",
        lead_err.alias("winner_total_err"),
        "naive_total_err",
    )


def model_shares(winners: DataFrame, by: Sequence[str] = ("holdout_weeks",)) -> DataFrame:
    """Per group and selected model: SKU count and percent of scored volume (1 place)."""
    per = winners.groupBy(*by, "selected_model").agg(
        F.count(F.lit(1)).cast("long").alias("n_skus"), F.sum("total_actual").alias("_vol")
    )
    totals = winners.groupBy(*by).agg(F.sum("total_actual").alias("_all"))
    j = per.join(totals, on=list(by))
    return j.select(
        *by, "selected_model", "n_skus",
        F.round(F.lit(100.0) * F.col("_vol") / F.col("_all"), 1).alias("pct_volume"),
    ).orderBy(*by, F.col("n_skus").desc())


def forecastability(winners: DataFrame, threshold: float = 0.5, by: str = "holdout_weeks") -> DataFrame:
    """Per holdout: mean winner extreme rate, share of hard SKUs, and SKUs hard at every holdout."""
    rated = winners.select(
        by, "sku", (F.col("winner_extreme_weeks") / F.col("n_weeks_scored")).alias("_rate")
    ).withColumn("_hard", F.col("_rate") >= threshold)
    per = rated.groupBy(by).agg(
        F.count(F.lit(1)).cast("long").alias("n_skus"),
        F.avg("_rate").alias("mean_winner_extreme_rate"),
        (F.count_if("_hard") / F.count(F.lit(1))).alias("hard_sku_share"),
    )
    n_groups = rated.agg(F.count_distinct(by).alias("_g"))
    per_sku = rated.groupBy("sku").agg(
        F.count_distinct(by).alias("_seen"), F.bool_and("_hard").alias("_all_hard")
    ).crossJoin(F.broadcast(n_groups))
    always = per_sku.agg(
        F.count_if((F.col("_seen") == F.col("_g")) & F.col("_all_hard")).cast("long").alias("n_always_hard")
    )
    return per.crossJoin(F.broadcast(always))
