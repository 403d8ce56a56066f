"""Training split, naive baseline and the forecast set (union, cap, latest vintage).

Every operator accepts ``by``: extra key columns (``holdout_weeks`` in a
sweep) carried through every group and join, so one job evaluates many
settings at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skucast.config import NAIVE_MODEL

# Two-sided 90% normal quantile used by the naive band.
NAIVE_Z = 1.645


def training_split(weekly: DataFrame, holdout_weeks: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Eligible weekly rows up to ``max_week - 7 * holdout`` with ``train_end_week``.

    ``max_week`` is the latest week of the whole weekly table; ``train_end_week``
    the latest kept week (per ``by`` group).  With ``holdout_weeks=None`` the
    holdout is read from a ``holdout_weeks`` column.
    """
    max_week = weekly.agg(F.max("week_start").alias("_max_week"))
    hold = F.lit(holdout_weeks) if holdout_weeks is not None else F.col("holdout_weeks").cast("int")
    kept = (
        weekly.crossJoin(F.broadcast(max_week))
        .filter(
            F.col("has_min_history")
            & F.col("is_active")
            & (F.col("week_start") <= F.date_sub(F.col("_max_week"), hold * 7))
        )
        .drop("_max_week")
    )
    ends = kept.groupBy(*by).agg(F.max("week_start").alias("train_end_week"))
    if by:
        return kept.join(F.broadcast(ends), on=list(by))
    return kept.crossJoin(F.broadcast(ends))


def forecast_naive(
    train: DataFrame,
    horizon_weeks: int,
    run_date: dt.date,
    window_weeks: int = 4,
    confidence: float = 0.9,
    by: Sequence[str] = (),
) -> DataFrame:
    """Flat mean of the last ``window_weeks`` training weeks with a +/- 1.645 sd band."""
    recent = F.col("week_start") > F.date_sub(F.col("train_end_week"), 7 * window_weeks)
    x = F.when(recent, F.col("net_qty_unconstrained"))
    stats = train.groupBy(*by, "sku", "train_end_week").agg(
        F.coalesce(F.avg(x), F.lit(0.0)).alias("_m"),
        F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("_s"),
    )
    steps = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("_k"))
    m, s = F.col("_m"), F.col("_s")
    return steps.select(
        *by,
        F.lit(NAIVE_MODEL).alias("model_name"),
        "sku",
        F.date_add(F.col("train_end_week"), (F.col("_k") * 7).cast("int")).alias("forecast_week_start"),
        m.alias("forecast_value"),
        F.greatest(m - F.lit(NAIVE_Z) * s, F.lit(0.0)).alias("lower_bound"),
        (m + F.lit(NAIVE_Z) * s).alias("upper_bound"),
        F.lit(float(confidence)).alias("confidence_level"),
        F.lit(run_date).alias("forecast_run_date"),
        "train_end_week",
    )


def production_vintages(forecasts: DataFrame) -> DataFrame:
    """Rows forecast from all weeks complete on their run date, exact repeats once.

    Vintages trained up to an earlier week are backtests; they drop out.
    """
    last_week = F.date_sub(F.trunc("forecast_run_date", "week"), 7)
    return forecasts.filter(F.col("train_end_week") == last_week).distinct()


def judged_forecasts(landed: DataFrame, horizon_weeks: int = 10, confidence: float = 0.9) -> DataFrame:
    """Every different row of ``landed`` with ``n_copies`` and the ``reason`` to set its forecast aside, null if it is sound.

    A forecast is all rows of one model, run date and SKU, and is judged as a whole.
    Reasons, the first that holds: ``train_end_week`` (missing, several or no Monday),
    ``weeks`` (not exactly one row for each week of the horizon), ``confidence_level``,
    ``not_finite`` (a missing, infinite or undefined number) and ``bounds`` (negative, or
    the value lies outside them).
    """
    keys = ["model_name", "forecast_run_date", "sku"]
    rows = landed.groupBy(*landed.columns).agg(F.count("*").alias("n_copies"))
    end, week = F.col("train_end_week"), F.col("forecast_week_start")
    lower, value, upper = (F.col(c) for c in ("lower_bound", "forecast_value", "upper_bound"))
    ahead = F.datediff(week, end)

    def all_rows(holds):
        return F.bool_and(F.coalesce(holds, F.lit(False)))

    finite = [c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in (lower, value, upper)]
    judged = rows.groupBy(*keys).agg(
        (all_rows(F.dayofweek(end) == 2) & (F.min(end) == F.max(end))).alias("_one_end"),
        (all_rows((ahead % 7 == 0) & ahead.between(7, 7 * horizon_weeks)) & (F.count("*") == horizon_weeks)
         & (F.count_distinct(week) == horizon_weeks)).alias("_weeks"),
        all_rows(F.col("confidence_level") == confidence).alias("_confidence"),
        all_rows(finite[0] & finite[1] & finite[2]).alias("_finite"),
        all_rows((lower >= 0) & (lower <= value) & (value <= upper)).alias("_bounds"),
    )
    reason = (F.when(~F.coalesce("_one_end", F.lit(False)), "train_end_week").when(~F.col("_weeks"), "weeks")
              .when(~F.col("_confidence"), "confidence_level").when(~F.col("_finite"), "not_finite").when(~F.col("_bounds"), "bounds"))
    judged = judged.select(*[F.col(k).alias(f"_{k}") for k in keys], reason.alias("reason"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(judged, same[0] & same[1] & same[2]).select(*landed.columns, "n_copies", "reason")


def forecast_revisions(vintages: DataFrame) -> DataFrame:
    """Why each SKU's forecast total moved since the same model's run before.

    Weeks that only the newer run covers entered, weeks that only the older one
    covers left, and in the weeks of both the forecast was revised.  Every row
    counts twice, for its own run and as the past of the next one, so runs are
    compared in one aggregation.  A model's first run has nothing to compare.
    """
    runs = vintages.select("model_name", "forecast_run_date").distinct()
    by_model = Window.partitionBy("model_name").orderBy("forecast_run_date")
    runs = runs.select(F.col("model_name").alias("_model"), F.col("forecast_run_date").alias("_run"),
                       F.lag("forecast_run_date").over(by_model).alias("_before"), F.lead("forecast_run_date").over(by_model).alias("_next"))
    own = F.struct(F.col("_run").alias("forecast_run_date"), F.col("_before").alias("previous_run_date"), F.lit(True).alias("now"))
    past = F.struct(F.col("_next").alias("forecast_run_date"), F.col("_run").alias("previous_run_date"), F.lit(False).alias("now"))
    sides = vintages.join(runs, F.col("model_name").eqNullSafe(F.col("_model")) & (F.col("forecast_run_date") == F.col("_run"))).select(
        "model_name", "sku", "forecast_week_start", F.coalesce("forecast_value", F.lit(0.0)).alias("units"), F.explode(F.array(own, past)).alias("side"),
    ).select("*", "side.*").filter("forecast_run_date is not null and previous_run_date is not null")
    keys = ["model_name", "forecast_run_date", "sku", "previous_run_date"]
    weeks = sides.groupBy(*keys, "forecast_week_start").agg(
        F.sum(F.when(F.col("now"), F.col("units"))).alias("new"), F.sum(F.when(~F.col("now"), F.col("units"))).alias("old"))
    new, old = F.col("new"), F.col("old")

    def total(units: Column) -> Column:
        return F.round(F.coalesce(F.sum(units), F.lit(0.0)), 6)

    return weeks.groupBy(*keys).agg(
        total(old).alias("total_before"), total(new).alias("total_now"),
        total(F.when(old.isNull(), new)).alias("entered_units"), total(F.when(new.isNull(), old)).alias("left_units"),
        total(new - old).alias("revised_units"),
        F.when(F.count(old) == 0, "added").when(F.count(new) == 0, "dropped").otherwise("kept").alias("status"))


def union_forecasts(*forecasts: DataFrame) -> DataFrame:
    """Stack forecast sets by column name, keeping repeats."""
    parts = [f for f in forecasts if f is not None]
    out = parts[0]
    for f in parts[1:]:
        out = out.unionByName(f)
    return out


def cap_forecasts(forecasts: DataFrame, weekly: DataFrame, multiple: float = 3.0) -> DataFrame:
    """Clamp values to ``[0, multiple * rounded p75]``; bounds stay as they are.

    A null p75 means no upper cap; a null value stays null.
    """
    caps = weekly.groupBy("sku").agg((F.max("winsor_ref_p75") * F.lit(float(multiple))).alias("_cap"))
    v, cap = F.col("forecast_value"), F.col("_cap")
    capped = (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(cap.isNotNull(), F.greatest(F.least(v, cap), F.lit(0.0)))
        .otherwise(F.greatest(v, F.lit(0.0)))
    )
    j = forecasts.join(caps, on="sku", how="left")
    return j.withColumn("forecast_value", capped).select(*forecasts.columns)


def latest_vintage(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of each model's newest run date (newest per model, not per SKU).

    The per-model maxima are one row per model (and ``by`` group), so the
    semi join broadcasts them instead of windowing all history by model.
    """
    keys = [*by, "model_name"]
    newest = forecasts.groupBy(*keys).agg(F.max("forecast_run_date").alias("forecast_run_date"))
    latest = forecasts.join(F.broadcast(newest), on=[*keys, "forecast_run_date"], how="left_semi")
    return latest.select(*forecasts.columns)
