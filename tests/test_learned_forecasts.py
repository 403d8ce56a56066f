"""The pooled model and bands set right by past errors; single rows are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest

from skucast.operators import calibration as C
from skucast.operators import pooled as P
from skucast.plans.facts import SalesFacts
from skucast.session import materialize
from skucast.sources.tables import FORECASTS

MONDAY = dt.date(2025, 1, 6)


def forecast(sku, value, upper, weeks=(1,), model="m"):
    return [(model, sku, MONDAY + dt.timedelta(7 * k), value, 0.0, upper, 0.9, MONDAY, MONDAY) for k in weeks]


def test_bands_take_the_miss_that_nine_in_ten_rows_do_not_exceed(spark):
    past = [r for i in range(1, 21) for r in forecast(f"s{i}", 10.0, 20.0)] + forecast("flat", 10.0, 10.001) + forecast("out", 10.0, 20.0)
    weeks = [(f"s{i}", MONDAY + dt.timedelta(7), 10.0 + i * (-1) ** i, 0) for i in range(1, 21)]
    weeks += [("flat", MONDAY + dt.timedelta(7), 99.0, 0), ("out", MONDAY + dt.timedelta(7), 99.0, 4)]
    weekly = spark.createDataFrame(weeks, "sku string, week_start date, net_qty_unconstrained double, low_stock_days int")
    factors = C.width_factors(spark.createDataFrame(past, FORECASTS), weekly)
    assert [tuple(r) for r in factors.collect()] == [("m", 1, 1.8, 20)]
    now = C.calibrate_bands(spark.createDataFrame(forecast("a", 9.0, 14.0, weeks=(1, 2)), FORECASTS), factors).orderBy("lead_weeks")
    assert [(r.lower_bound, r.upper_bound, r.width_factor, r.n_errors) for r in now.collect()] == [(0.0, 18.0, 1.8, 20), (4.0, 14.0, 1.0, 0)]


def series(spark, histories):
    rows = [(sku, MONDAY + dt.timedelta(7 * i), float(y), MONDAY + dt.timedelta(7 * 60)) for sku, ys in histories.items() for i, y in enumerate(ys, 61 - len(ys))]
    return spark.createDataFrame(rows, "sku string, week_start date, net_qty_unconstrained double, train_end_week date").repartition(7)


def test_pooled_weights_equal_a_direct_fit(spark):
    rng = np.random.default_rng(3)
    histories = {f"s{i}": rng.poisson(5 + 4 * i, 40) for i in range(12)}
    model = {r.lead_weeks: r for r in P.fit_pooled(series(spark, histories), horizon_weeks=3, ridge=0.0).collect()}
    for lead in (1, 3):
        xs, ys, ws = [], [], []
        for y in histories.values():
            for t in range(len(y) - lead):
                past = y[: t + 1]
                xs.append([past[-span:].mean() for span in P.SPANS] + [past.mean()])
                ys.append(y[t + lead])
                ws.append(1 / np.sqrt(past.mean() + 1))
        x, y, w = np.array(xs), np.array(ys), np.array(ws)
        want = np.linalg.lstsq(x * w[:, None], y * w, rcond=None)[0]
        assert model[lead].weights == pytest.approx(want, rel=1e-6) and model[lead].n_rows == len(y)


def test_a_forecast_depends_on_its_own_history_alone(spark):
    histories = {"a": [3, 9, 4], "b": [3, 9, 4], "one week": [7], "none sold": [0] * 5, "returns": [-4, -2], "c": range(50)}
    model = P.fit_pooled(series(spark, histories))
    got = {}
    for part in (histories, {"a": histories["a"]}):
        for r in P.forecast_pooled(series(spark, part), model, MONDAY).collect():
            assert 0 <= r.lower_bound <= r.forecast_value <= r.upper_bound < float("inf")
            key = ("a" if r.sku == "b" else r.sku, r.forecast_week_start)
            assert got.setdefault(key, r.forecast_value) == r.forecast_value
    assert len(got) == 50
    assert P.fit_pooled(series(spark, {"a": [5]})).filter("n_rows = 0").count() == 10
