"""Jobs on landed vintages: hand-worked rows, made up for the tests, and laws over the given tables."""

import datetime as dt

import pytest

from skucast.operators import demand as D
from skucast.operators import evaluation as E
from skucast.operators import forecasts as FC
from skucast.sources.tables import FORECASTS

MONDAY = dt.date(2025, 1, 6)


def forecast(sku="a", model="m", run=dt.date(2025, 1, 14), end=MONDAY, weeks=range(1, 11), value=10.0, lower=5.0, upper=15.0, confidence=0.9):
    return [(model, sku, end + dt.timedelta(7 * k), value, lower, upper, confidence, run, end) for k in weeks]


def test_faulty_forecasts_are_set_aside_whole_with_a_reason(spark):
    nan, inf = float("nan"), float("inf")
    cases = {
        None: forecast("ok"), "weeks": forecast("w", weeks=range(1, 10)), "train_end_week": forecast("t", end=MONDAY + dt.timedelta(1)),
        "confidence_level": forecast("c", confidence=0.8), "not_finite": forecast("n", weeks=range(1, 10)) + forecast("n", weeks=[10], upper=inf),
        "bounds": forecast("b", weeks=range(1, 10)) + forecast("b", weeks=[10], value=4.0)}
    rows = [r for part in cases.values() for r in part]
    rows += forecast("two ends", weeks=range(1, 6)) + forecast("two ends", end=MONDAY + dt.timedelta(7), weeks=range(5, 10))
    rows += forecast("twice") + forecast("twice", weeks=[3], value=11.0) + forecast("negative", lower=-1.0) + forecast("nan", value=nan)
    rows += forecast("missing", upper=None) + forecast(None)
    found = {r.sku: r.reason for r in FC.judged_forecasts(spark.createDataFrame(rows, FORECASTS)).select("sku", "reason").distinct().collect()}
    assert found == {"ok": None, "w": "weeks", "t": "train_end_week", "c": "confidence_level", "n": "not_finite", "b": "bounds",
                     "two ends": "train_end_week", "twice": "weeks", "negative": "bounds", "nan": "not_finite", "missing": "not_finite", None: None}


def test_only_vintages_from_all_complete_weeks_are_in_use(spark):
    rows = [r for run, end in [("2025-01-13", "2025-01-06"), ("2025-01-19", "2025-01-06"), ("2025-01-20", "2025-01-06"), ("2025-01-12", "2025-01-06")]
            for r in forecast(run=dt.date.fromisoformat(run), end=dt.date.fromisoformat(end))]
    kept = FC.production_vintages(spark.createDataFrame(rows + rows, FORECASTS))
    assert kept.count() == 20 and {r[0].day for r in kept.select("forecast_run_date").distinct().collect()} == {13, 19}


def test_accuracy_counts_all_vintages_by_lead(spark):
    day, later = dt.date(2025, 1, 14), dt.date(2025, 1, 21)
    week = MONDAY + dt.timedelta(14)
    weekly = spark.createDataFrame([("a", week, 8.0, 8, 0), ("b", week, 0.0, 0, 0), ("c", week, 5.0, 5, 4)],
                                   "sku string, week_start date, net_qty_unconstrained double, net_qty_raw long, low_stock_days int")
    rows = (forecast() + forecast("b", value=6.0, lower=0.0) + forecast("c")  # week two of the first vintage
            + forecast(run=later, end=MONDAY + dt.timedelta(7), value=20.0, lower=9.0))  # and week one of the next
    scored = E.score_weeks(spark.createDataFrame(rows, FORECASTS), weekly, by=["forecast_run_date"])
    got = {r.lead_weeks: tuple(r)[2:] for r in E.accuracy_by_lead(scored).collect()}
    assert got == {2: (1, 2, 1.0, 1.0, 0.5, 1.0), 1: (1, 1, 1.5, 1.5, 1.0, 0.0)}
    assert day != later


def test_stock_runs_out_in_the_first_week_that_demand_exceeds_it(spark):
    rows = forecast("a") + forecast("b", "naive") + forecast("b", "n", value=1.0) + forecast("c", "naive", value=1.5) + forecast("d", "m") + forecast("e", "naive")
    stock = spark.createDataFrame([("a", 25), ("b", 10), ("c", 15), ("d", 5), ("e", -3), ("f", 9)], "sku string, inventory_qty long")
    winners = spark.createDataFrame([("a", "m"), ("b", "n"), ("c", "m"), ("a2", "m")], "sku string, selected_model string")
    got = {r.sku: tuple(r)[1:] for r in D.stockout_outlook(stock, spark.createDataFrame(rows, FORECASTS), winners, "naive").collect()}
    week = [MONDAY + dt.timedelta(7 * k) for k in range(11)]
    assert got == {"a": (25, "m", 100.0, week[3], 2, 75.0), "b": (10, "n", 10.0, None, 10, 0.0),
                   "c": (15, "naive", 15.0, None, 10, 0.0), "e": (-3, "naive", 100.0, week[1], 0, 100.0)}
