"""Forecast bands set right by the errors of past forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.functions.ordering import ordered_positions

_KEYS = ["model_name", "lead_weeks"]


def with_lead(forecasts: DataFrame) -> DataFrame:
    """``forecasts`` with ``lead_weeks``, the weeks from the last training week on."""
    return forecasts.withColumn("lead_weeks", (F.datediff("forecast_week_start", "train_end_week") / 7).cast("long"))


def width_factors(past: DataFrame, weekly: DataFrame, max_low_stock_days: int = 3, tenths: int = 9) -> DataFrame:
    """Per model and weeks of lead, the factor by which bands must widen to hold ``tenths`` tenths of the past weeks.

    A past row's miss is its error in half band widths; the factor is the miss that this share of
    the ``n_errors`` rows does not exceed.  Bands without a width and weeks mostly out of stock say nothing.
    Misses are ranked over many tasks, so a lead may have any number of rows.
    """
    actuals = weekly.filter(F.col("low_stock_days") <= max_low_stock_days).select(
        "sku", F.col("week_start").alias("forecast_week_start"), "net_qty_unconstrained")
    half = F.col("upper_bound") - F.col("forecast_value")
    misses = with_lead(past).filter(half > 0.001).join(actuals, ["sku", "forecast_week_start"]).select(
        *_KEYS, (F.abs(F.col("net_qty_unconstrained") - F.col("forecast_value")) / half).alias("miss"))
    placed = ordered_positions(misses, [F.col("miss").asc()], _KEYS)
    return placed.filter(F.col("_pos") + 1 == F.ceil(F.col("_n") * tenths / 10)).select(
        *_KEYS, F.col("miss").alias("width_factor"), F.col("_n").cast("long").alias("n_errors"))


def calibrate_bands(forecasts: DataFrame, factors: DataFrame) -> DataFrame:
    """``forecasts`` with bands widened or narrowed by their lead's factor; 1 where no past forecast tells."""
    joined = with_lead(forecasts).join(factors, _KEYS, "left").withColumn("width_factor", F.coalesce("width_factor", F.lit(1.0)))
    value, width = F.col("forecast_value"), F.col("width_factor") * (F.col("upper_bound") - F.col("forecast_value"))
    return joined.select(
        "model_name", "sku", "forecast_week_start", "lead_weeks", "forecast_value",
        F.greatest(value - width, F.lit(0.0)).alias("lower_bound"), (value + width).alias("upper_bound"), "confidence_level",
        "forecast_run_date", "train_end_week", "width_factor", F.coalesce("n_errors", F.lit(0)).alias("n_errors"))
