"""Fitted models: closed-form and simulated series, plus the Spark skip rules."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from skucast.functions.statespace import (ExpSmoothingPredictor, fit_auto_arima, fit_auto_arimas, fit_local_linear_trend,
                                          fit_local_linear_trends)
from skucast.operators import models as M


def test_llt_extends_a_clean_trend():
    y = 10.0 + 2.0 * np.arange(40)
    mean, lower, upper = fit_local_linear_trend(y, 5, 0.9)
    assert np.allclose(mean, 10.0 + 2.0 * np.arange(40, 45), atol=1e-3)
    assert np.all(lower <= mean) and np.all(mean <= upper)


def test_llt_band_covers_random_walks():
    rng = np.random.default_rng(7)
    hits = total = 0
    for _ in range(60):
        y = np.cumsum(rng.normal(0, 1, 90))
        _, lo, hi = fit_local_linear_trend(y[:80], 10, 0.9)
        hits += np.sum((y[80:] >= lo) & (y[80:] <= hi))
        total += 10
    assert 0.75 <= hits / total <= 0.97


def test_arima_recovers_ar1_mean():
    rng = np.random.default_rng(3)
    x = np.zeros(400)
    for i in range(1, 400):
        x[i] = 3.0 + 0.6 * x[i - 1] + rng.normal()
    mean, _, _ = fit_auto_arima(x, 30, 0.9)
    assert abs(mean[-1] - 7.5) < 0.6


def test_arima_short_series_falls_back_to_mean():
    mean, lower, upper = fit_auto_arima(np.array([4.0, 6.0]), 3, 0.9)
    assert np.allclose(mean, 5.0) and np.all(lower < mean) and np.all(upper > mean)


def test_pretrained_predictor_is_flat():
    (mean, lo, hi), = ExpSmoothingPredictor(alpha=0.5).predict([np.array([2.0, 4.0])], 3, 0.9)
    assert np.allclose(mean, 3.0) and np.all(lo <= mean) and np.all(hi >= mean)


def _train(spark, weeks_per_sku):
    rows = []
    for sku, n in weeks_per_sku.items():
        end = dt.date(2025, 1, 6) + dt.timedelta(weeks=n - 1)
        for i in range(n):
            rows.append((sku, dt.date(2025, 1, 6) + dt.timedelta(weeks=i), float(5 + i % 3), end))
    return spark.createDataFrame(rows, "sku string, week_start date, net_qty_unconstrained double, "
                                       "train_end_week date")


def test_kalman_skips_short_series_and_floors(spark):
    train = _train(spark, {"short": 7, "long": 20})
    out = M.forecast_kalman(train, 10, dt.date(2025, 12, 18)).collect()
    assert {r.sku for r in out} == {"long"} and len(out) == 10
    assert all(r.forecast_value >= 0 and r.lower_bound >= 0 for r in out)
    assert out[0].forecast_week_start > out[0].train_end_week


def test_arima_and_pretrained_cover_every_sku(spark):
    train = _train(spark, {"a": 1, "b": 12})
    assert M.forecast_arima(train, 10, dt.date(2025, 12, 18)).count() == 20
    pre = M.forecast_pretrained(train, 10, dt.date(2025, 12, 18))
    assert pre.select("sku").distinct().count() == 2
    assert pre.filter(F.col("confidence_level") != 0.9).count() == 0


def test_fits_do_not_depend_on_the_unit_of_measure():
    rng = np.random.default_rng(12)
    y = 50.0 + np.cumsum(rng.normal(0, 1, 60)) + rng.normal(0, 3, 60)
    for fit in (fit_local_linear_trend, fit_auto_arima):
        base = np.array(fit(y, 10, 0.9))
        for unit in (0.1, 100.0, 1e4, 1e6):
            assert np.allclose(np.array(fit(y * unit, 10, 0.9)) / unit, base, rtol=1e-6, atol=1e-6)


def test_white_noise_mostly_gets_the_mean():
    rng = np.random.default_rng(8)
    flat = [np.ptp(fit_auto_arima(rng.normal(20, 10, 60), 10, 0.9)[0]) < 1e-9 for _ in range(60)]
    assert np.mean(flat) > 0.6


def test_arima_minimum_history_is_a_setting():
    y = np.array([1.0, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12])
    assert np.ptp(fit_auto_arima(y, 3, 0.9, min_weeks=13)[0]) == 0
    assert np.ptp(fit_auto_arima(y, 3, 0.9, min_weeks=12)[0]) > 0


def test_series_fitted_together_equal_series_fitted_alone():
    rng = np.random.default_rng(5)
    series = [np.maximum(20 + np.cumsum(rng.normal(0, 2, n)), 0) for n in rng.integers(1, 90, 70)]
    series += [np.full(20, 7.0), np.array([1.0, np.nan] * 10), np.empty(0)]
    for alone, together in ((fit_local_linear_trend, fit_local_linear_trends), (fit_auto_arima, fit_auto_arimas)):
        for y, found in zip(series, together(series, 10, 0.9), strict=True):
            own = alone(y, 10, 0.9)
            assert (own is None) == (found is None) and (own is None or np.allclose(own, found, rtol=1e-9))


def test_models_get_many_histories_at_a_time(spark, capsys):
    train = _train(spark, {f"s{i}": 9 for i in range(60)})
    for fit in (M.forecast_kalman, M.forecast_arima):
        forecasts = fit(train, 10, dt.date(2025, 12, 18))
        forecasts.explain()
        assert "FlatMapGroupsInPandas" not in (plan := capsys.readouterr().out) and "MapInPandas" in plan
        assert forecasts.count() == 600
