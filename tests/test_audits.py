"""Audits of reconstruction and ceilings, and forecast revisions, against plain Python over the same rows."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from skucast.operators import audits as A
from skucast.operators import forecasts as FC
from skucast.operators.series import impute_censored
from skucast.plans.facts import SalesFacts
from skucast.sources.tables import FORECASTS

START = dt.date(2025, 1, 6)
DAILY = "sku string, sales_date date, net_qty_raw long, is_low_stock boolean, in_launch_window boolean, net_qty_unconstrained double"


def day(i):
    return START + dt.timedelta(i)


def series(sku, units, low=(), launch=0):
    return [(sku, day(i), u, i in low, i < launch, float(u)) for i, u in enumerate(units)]


@pytest.fixture(scope="module")
def facts(spark, small_dir):
    f = SalesFacts(spark, small_dir)
    return f.daily_table, f.labels_table, f.complete_weeks.collect()


def by_sku(daily):
    found = defaultdict(dict)
    for r in daily.collect():
        found[r.sku][r.sales_date] = r
    return found


def test_two_silent_days_after_steady_sales_are_a_stockout(spark):
    steady = [10] * 56
    rows = series("two", steady + [0, 0, 5]) + series("one", steady + [0, 5, 5]) + series("ends", steady + [0, 0, 0])
    rows += series("recorded", steady + [0, 0, 5]) + series("launch", steady + [0, 0, 5], launch=58) + series("new", [0, 0, 0, 5])
    recorded = spark.createDataFrame([("recorded", day(56))] * 2, "sku string, sales_date date")
    found = A.unrecorded_stockouts(spark.createDataFrame(rows, DAILY), recorded)
    assert sorted(map(tuple, found.collect())) == [("launch", day(56), day(57), 2, 0.000308, 0.0), ("two", day(56), day(57), 2, 0.000308, 20.0)]


def test_days_of_earlier_listed_runs_leave_the_averages(spark):
    units = [10] * 56 + [0] * 3 + [10] * 10 + [0] * 4 + [10]
    found = A.unrecorded_stockouts(spark.createDataFrame(series("a", units), DAILY), spark.createDataFrame([], "sku string, sales_date date"))
    assert [(r.n_days, r.hidden_units) for r in found.orderBy("start_date").collect()] == [(3, 30.0), (4, 40.0)]


def test_unrecorded_stockouts_equal_a_plain_search(spark, facts):
    daily = facts[0]
    expected = {}
    for sku, days in by_sku(daily).items():
        dates = sorted(days)
        runs, run = [], []
        for d in [*dates, None]:
            if d and days[d].net_qty_raw <= 0:
                run.append(d)
            elif run:
                prior = [r for k in range(1, 57) if (r := days.get(run[0] - dt.timedelta(k))) and not r.is_low_stock]
                chance = round(((sum(r.net_qty_raw <= 0 for r in prior) + 1) / (len(prior) + 1)) ** len(run), 6)
                if chance < 0.001 and any(days[x].net_qty_raw > 0 for x in dates if x > run[-1]):
                    runs.append((run, chance))
                run = []
        for run, chance in runs:
            expected[sku, run[0]] = (run[-1], len(run), chance)
    found = A.unrecorded_stockouts(daily, spark.createDataFrame([], "sku string, sales_date date")).collect()
    assert expected and {(r.sku, r.start_date): (r.end_date, r.n_days, r.chance) for r in found} == expected
    assert all(r.hidden_units >= 0 for r in found)


def test_hidden_weeks_are_estimated_as_the_reconstruction_would(spark):
    units = [(i * 7) % 13 for i in range(70)]
    rows = series("a", units, low=(30, 31), launch=14)
    truth = [0.0, 0.0, 0]
    for monday in range(0, 70, 7):
        week = range(monday, monday + 7)
        if monday < 14 or {30, 31} & set(week):
            continue
        hidden = [("a", day(i), 0 if i in week else u, i in week or i in (30, 31), i < 14, 0.0) for i, u in enumerate(units)]
        estimate = sum(r.net_qty_unconstrained for r in impute_censored(spark.createDataFrame(hidden, DAILY)).collect()
                       if day(monday) <= r.sales_date < day(monday + 7))
        actual = sum(units[i] for i in week)
        truth = [truth[0] + estimate, truth[1] + abs(estimate - actual), truth[2] + actual]
    labels = spark.createDataFrame([("a", "X_PODS")], "sku string, brand_category_key string")
    found = {r.rule: r for r in A.imputation_accuracy(spark.createDataFrame(rows, DAILY), labels).collect()}
    best = found["greatest"]
    assert (best.n_weeks, best.actual_units) == (7, truth[2]) and best.estimated_units == pytest.approx(truth[0])
    assert best.wape == pytest.approx(truth[1] / truth[2]) and best.bias == pytest.approx(truth[0] / truth[2] - 1)
    assert set(found) == {"greatest", "28 days", "56 days"}


def test_all_rules_are_tested_on_the_same_weeks(facts):
    groups = defaultdict(set)
    for r in A.imputation_accuracy(facts[0], facts[1]).collect():
        groups[r.brand_category_key].add((r.n_weeks, r.actual_units))
    assert groups and all(len(g) == 1 for g in groups.values())


def test_ceilings_equal_a_plain_calculation(spark, small_dir, facts):
    last = max(r.week_start for r in facts[2]) - dt.timedelta(70)
    skus = defaultdict(list)
    for r in sorted(facts[2], key=lambda r: r.week_start):
        skus[r.sku].append(r)
    rows = []
    for sku, weeks in skus.items():
        train = [r.net_qty_unconstrained for r in weeks if r.week_start <= last]
        refs = sorted(r.net_qty_unconstrained for r in weeks[2:] if r.week_start <= last and r.low_stock_days <= 3)
        tested = [r.net_qty_unconstrained for r in weeks if r.week_start > last and r.low_stock_days <= 3]
        if len(train) >= 4:
            rows.append((-sum(train), sku, train, refs, tested))
    rows.sort()
    size, longer = divmod(len(rows), 4)
    quarters = [q for q in range(1, 5) for _ in range(size + (q <= longer))]
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0, 0.0])
    for quarter, (_, _, train, refs, tested) in zip(quarters, rows):
        n = len(refs)
        for name, place in {"median": math.ceil(n / 2), "p75": math.ceil(3 * n / 4), "max": n, "none": 0}.items():
            cap = 3 * refs[place - 1] if place and refs[place - 1] else math.inf
            capped = [min(u, cap) for u in train]
            forecast = sum(capped[-4:]) / 4
            parts = 1, cap == math.inf, sum(train) - sum(capped), sum(train), sum(abs(forecast - u) for u in tested), sum(tested)
            expected[name, quarter] = [a + b for a, b in zip(expected[name, quarter], parts)]
    found = {(r.reference, r.size_quarter): r for r in A.spike_ceiling_comparison(SalesFacts(spark, small_dir).complete_weeks).collect()}
    assert rows and set(found) == set(expected)
    for key, (n, uncapped, removed, before, missed, sold) in expected.items():
        assert (found[key].n_skus, found[key].n_without_ceiling) == (n, uncapped)
        assert found[key].removed_share == (pytest.approx(removed / before, abs=1e-9) if before > 0 else None)
        assert found[key].wape == (pytest.approx(missed / sold) if sold > 0 else None)


def test_revisions_part_the_window_from_the_forecast(spark):
    def vintage(sku, run, weeks, value, model="m"):
        return [(model, sku, day(7 * w), value, 0.0, 99.0, 0.9, day(run), day(run - 8)) for w in weeks]

    rows = vintage("a", 8, range(1, 11), 10.0) + vintage("a", 15, range(2, 12), 12.0) + vintage("gone", 8, range(1, 11), 1.0)
    rows += vintage("new", 15, range(2, 12), 2.0) + vintage("a", 22, range(3, 13), 5.0, "other") + vintage(None, 8, [1], None)
    found = FC.forecast_revisions(spark.createDataFrame(rows, FORECASTS)).select(
        "sku", "forecast_run_date", "previous_run_date", "total_before", "total_now", "entered_units", "left_units", "revised_units", "status")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", day(15), day(8), 100.0, 120.0, 12.0, 10.0, 18.0, "kept"), ("gone", day(15), day(8), 10.0, 0.0, 0.0, 10.0, 0.0, "dropped"),
        ("new", day(15), day(8), 0.0, 20.0, 20.0, 0.0, 0.0, "added"), (None, day(15), day(8), 0.0, 0.0, 0.0, 0.0, 0.0, "dropped")], key=str)
