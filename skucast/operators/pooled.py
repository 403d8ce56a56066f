"""One demand model for all SKUs: weights of recent averages, fitted from sums that Spark adds up."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POOLED_MODEL = "pooled_weekly"
#: A forecast weighs the means of a SKU's last weeks over these spans, and the mean of all its weeks.
SPANS = (1, 4, 13)
MODEL_SCHEMA = "lead_weeks int, weights array<double>, spread double, n_rows long"
_BAND = 1.645  # two-sided 90% quantile of the normal distribution


def _averages(week: str = "week_start") -> tuple[list[Column], Window]:
    """Means of demand up to a row's week, the one over all weeks last."""
    by_week = Window.partitionBy("sku").orderBy(week)
    frames = [by_week.rowsBetween(1 - span, 0) for span in SPANS] + [by_week.rowsBetween(Window.unboundedPreceding, 0)]
    return [F.avg("net_qty_unconstrained").over(frame) for frame in frames], by_week


def fit_pooled(train: DataFrame, horizon_weeks: int = 10, ridge: float = 1.0) -> DataFrame:
    """The model: for each week of lead its weights, its spread and the rows that it was fitted on.

    Every week of every series, as far as a later week is known, is one example for each lead.
    Squared errors count in proportion to one over the SKU's mean demand, as large sellers vary
    more.  Spark adds up the products of the averages; only those few sums per lead reach the
    driver, however many SKUs there are.  A lead without examples takes the weights of the lead before.
    """
    averages, by_week = _averages()
    later = F.array(*[F.lead("net_qty_unconstrained", k).over(by_week) for k in range(1, horizon_weeks + 1)])
    known = train.select(F.array(*averages).alias("x"), later.alias("later"))
    rows = known.select("x", F.posexplode("later").alias("lead", "y")).filter("y is not null")
    size = len(SPANS) + 1
    x, y = [F.col("x")[i] for i in range(size)], F.col("y")
    weight = 1 / (F.greatest(x[-1], F.lit(0.0)) + 1)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy("lead").agg(
        F.count("*").alias("n"), F.sum(y * y * weight).alias("yy"), F.array(*[F.sum(a * y * weight) for a in x]).alias("xy"),
        F.array(*[F.sum(x[i] * x[j] * weight) for i, j in pairs]).alias("xx"))
    found = {r["lead"] + 1: r for r in sums.collect()}
    # Without any example every lead repeats the four-week mean.
    model, weights, spread = [], np.eye(size)[SPANS.index(4)], 1.0
    for lead in range(1, horizon_weeks + 1):
        row = found.get(lead)
        if row:
            products = np.zeros((size, size))
            for (i, j), value in zip(pairs, row["xx"]):
                products[i, j] = products[j, i] = value
            # The ridge draws weights to an equal share, which keeps them apart when averages are alike.
            equal = np.full(size, 1 / size)
            pull = ridge * (np.trace(products) / size / row["n"] + 1e-9)
            weights = np.linalg.solve(products + pull * np.eye(size), np.array(row["xy"]) + pull * equal)
            left = row["yy"] - 2 * weights @ np.array(row["xy"]) + weights @ products @ weights
            spread = float(np.sqrt(max(left, 0) / row["n"]))
        model.append((lead, [float(w) for w in weights], spread, row["n"] if row else 0))
    return train.sparkSession.createDataFrame(model, MODEL_SCHEMA)


def forecast_pooled(train: DataFrame, model: DataFrame, run_date: dt.date) -> DataFrame:
    """Forecasts of every SKU in ``train``, short histories included, from its own averages and the shared weights.

    ``model`` has one row for each week of lead, as ``fit_pooled`` returns it or as read from storage.
    """
    averages, _ = _averages()
    now = train.select("sku", "week_start", "train_end_week", F.array(*averages).alias("x"))
    last = now.groupBy("sku", "train_end_week").agg(F.max_by("x", "week_start").alias("x"))
    each = last.crossJoin(F.broadcast(model))
    products = F.zip_with("x", "weights", lambda a, b: a * b)
    value = F.greatest(F.aggregate(products, F.lit(0.0), lambda total, p: total + p), F.lit(0.0))
    width = _BAND * F.col("spread") * F.sqrt(F.greatest(F.col("x")[len(SPANS)], F.lit(0.0)) + 1)
    return each.withColumn("forecast_value", value).select(
        F.lit(POOLED_MODEL).alias("model_name"), "sku",
        F.date_add("train_end_week", F.col("lead_weeks") * 7).alias("forecast_week_start"), "forecast_value",
        F.greatest(F.col("forecast_value") - width, F.lit(0.0)).alias("lower_bound"), (F.col("forecast_value") + width).alias("upper_bound"),
        F.lit(0.9).alias("confidence_level"), F.lit(run_date).alias("forecast_run_date"), "train_end_week")
