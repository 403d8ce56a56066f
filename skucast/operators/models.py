"""Forecasting models that run in pandas tasks over whole histories.

Spark shuffles the weekly training rows by SKU and makes one row with its
history of each SKU; NumPy then fits a batch of histories at a time.  A history
is one SKU's complete weeks, so its size is bounded by the calendar whatever the
raw skew.  The input is repartitioned explicitly by the group keys so adaptive
execution does not merge these CPU-heavy tasks into a few partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.config import ARIMA_MODEL, KALMAN_MODEL, PRETRAINED_MODEL
from skucast.session import ship_package

_FORECAST_DDL = (
    "model_name string, sku string, forecast_week_start date, forecast_value double, lower_bound double, "
    "upper_bound double, confidence_level double, forecast_run_date date, train_end_week date"
)


def _schema(by: Sequence[str]) -> str:
    prefix = "".join(f"{b} long, " for b in by)
    return prefix + _FORECAST_DDL


def _frame(skus: pd.DataFrame, results: list[tuple | None], by: Sequence[str], model: str, run_date: dt.date,
           confidence: float, floor: bool) -> pd.DataFrame:
    """One row per forecast week of every SKU row that has a result (mean, lower, upper)."""
    fitted = [i for i, result in enumerate(results) if result is not None]
    values = np.array([results[i] for i in fitted], dtype=float)
    horizon = values.shape[2]
    if floor:
        values = np.maximum(values, 0.0)
    rows = skus.iloc[np.repeat(fitted, horizon)]
    ahead = [dt.timedelta(days=7 * (k + 1)) for k in range(horizon)]
    return pd.DataFrame({
        **{b: rows[b].to_numpy() for b in by},
        "model_name": model,
        "sku": rows["sku"].to_numpy(),
        "forecast_week_start": [end + step for end in skus["train_end_week"].iloc[fitted] for step in ahead],
        "forecast_value": values[:, 0].ravel(),
        "lower_bound": values[:, 1].ravel(),
        "upper_bound": values[:, 2].ravel(),
        "confidence_level": float(confidence),
        "forecast_run_date": run_date,
        "train_end_week": rows["train_end_week"].to_numpy(),
    })


def _per_sku(train: DataFrame, make_fit: Callable, model: str, run_date: dt.date, confidence: float, floor: bool,
             by: Sequence[str], partitions: int | None = None, batch_size: int = 512) -> DataFrame:
    """Forecasts of every SKU's history, sorted by week, from ``make_fit()``.

    ``make_fit`` runs once per task; what it returns turns a list of histories
    into a list of (mean, lower, upper), or None where there is no forecast.
    """
    spark = train.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weeks = F.sort_array(F.collect_list(F.struct("week_start", "net_qty_unconstrained")))
    histories = train.select(*by, "sku", "week_start", "net_qty_unconstrained", "train_end_week").repartition(
        n, *by, "sku").groupBy(*by, "sku", "train_end_week").agg(
        F.transform(weeks, lambda week: week["net_qty_unconstrained"].cast("double")).alias("history"))

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fit = make_fit()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                skus = batch.iloc[start: start + batch_size]
                results = fit([np.asarray(h, dtype=float) for h in skus["history"]])
                if any(result is not None for result in results):
                    yield _frame(skus, results, by, model, run_date, confidence, floor)

    return histories.mapInPandas(forecast, _schema(by))


def forecast_kalman(train: DataFrame, horizon_weeks: int, run_date: dt.date, confidence: float = 0.9,
                    min_weeks: int = 8, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """``kalman_llt``: local linear trend by maximum likelihood per SKU.

    Series shorter than ``min_weeks`` and failed fits are skipped; value and
    both bounds are floored at 0.
    """
    from skucast.functions.statespace import fit_local_linear_trends

    def fit(histories: list[np.ndarray]) -> list[tuple | None]:
        # Without its weeks, a short series has no fit.
        return fit_local_linear_trends([h if len(h) >= min_weeks else h[:0] for h in histories], horizon_weeks, confidence)

    return _per_sku(train, lambda: fit, KALMAN_MODEL, run_date, confidence, True, by, partitions)


def forecast_arima(train: DataFrame, horizon_weeks: int, run_date: dt.date, confidence: float = 0.9,
                   max_order: int = 3, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """``auto_arima``: automatic-order ARIMA per SKU (d by KPSS, p + q <= max_order by AIC).

    Every SKU with training rows gets a forecast (short series fall back to the
    mean); value and both bounds are floored at 0.
    """
    from skucast.functions.statespace import fit_auto_arimas

    def fit(histories: list[np.ndarray]) -> list[tuple | None]:
        return fit_auto_arimas(histories, horizon_weeks, confidence, max_order)

    return _per_sku(train, lambda: fit, ARIMA_MODEL, run_date, confidence, True, by, partitions)


def default_predictor():
    from skucast.functions.statespace import ExpSmoothingPredictor

    return ExpSmoothingPredictor()


def forecast_pretrained(
    train: DataFrame,
    horizon_weeks: int,
    run_date: dt.date,
    confidence: float = 0.9,
    predictor_factory: Callable = default_predictor,
    model_name: str = PRETRAINED_MODEL,
    by: Sequence[str] = (),
    batch_size: int = 512,
) -> DataFrame:
    """Distributed batch inference of a pretrained predictor over every SKU's history.

    The predictor is created once per task and called on batches of histories,
    each sorted by week.  No per-series fit and no flooring.
    """
    def load() -> Callable:
        predictor = predictor_factory()
        return lambda histories: list(predictor.predict(histories, horizon_weeks, confidence))

    return _per_sku(train, load, model_name, run_date, confidence, False, by, batch_size=batch_size)
