"""Hand-worked cases for the operators, on small rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skucast.config import BusinessRules
from skucast.functions.columns import brand_key, pack_size
from skucast.operators import demand as D
from skucast.operators import evaluation as E
from skucast.operators import forecasts as FC
from skucast.operators import inventory as I
from skucast.operators import orders as O
from skucast.operators import series as S

RULES = BusinessRules()
D0 = dt.date(2024, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def test_brand_key(spark):
    df = spark.createDataFrame(
        [("LKAcme (ON) [new]", "Pods"), ("  acme)", "PODS"), (None, "Pods"), ("Acme", None)], "b string, c string")
    got = [r[0] for r in df.select(brand_key(F.col("b"), F.col("c"))).collect()]
    assert got == ["ACME_Pods", "ACME_PODS", "unknown", "unknown"]


def test_pack_size(spark):
    df = spark.createDataFrame(
        [("Mint ( 5 pcs/c)",), ("Kit (20 PC/C",), ("Mint",), (None,), ("X (99999999999999999999 PCS/C)",)], "t string")
    assert [r[0] for r in df.select(pack_size(F.col("t"))).collect()] == [5, 20, 1, 1, 1]


def _line(i, **kw):
    base = dict(line_item_id=i, order_id=1, order_date=D0, sku="10003-001", product_title="Pod",
                sku_variant_title="Mint", customer_name="Shop", net_qty=3, unit_price=None, cancel_at=None,
                last_updated_at=dt.datetime(2024, 1, 2))
    base.update(kw)
    return base


def _lines(spark, rows):
    from skucast.sources.tables import ORDER_LINE_ITEMS

    return spark.createDataFrame([tuple(r[f.name] for f in ORDER_LINE_ITEMS.fields) for r in rows], ORDER_LINE_ITEMS)


def test_normalize_keeps_latest_then_smaller_quantity(spark):
    rows = [
        _line(1, net_qty=5),
        _line(1, net_qty=4, last_updated_at=dt.datetime(2024, 1, 3)),
        _line(1, net_qty=2, last_updated_at=dt.datetime(2024, 1, 3)),
        _line(1, net_qty=None, last_updated_at=dt.datetime(2024, 1, 3)),
        _line(2, sku="10990-007", product_title="ICED COFFEE ICED COFFEE"),
        _line(2, sku="10990-007", product_title="ICED COFFEE ICED COFFEE"),
    ]
    got = {r.line_item_id: r for r in O.normalize_orders(_lines(spark, rows), RULES).collect()}
    assert got[1].net_qty == 2
    assert got[2].sku == "10008-007"
    assert got[2].product_title == "COLD BREW COFFEE COLD BREW COFFEE"
    assert len(got) == 2


def test_exclusions_null_customer(spark):
    rows = [_line(1, customer_name=None), _line(2, product_title="Coffee kit"), _line(3, sku="A-STH"),
            _line(4, customer_name="HSE desk"), _line(5, customer_name="hse desk"), _line(6, net_qty=0),
            _line(7, net_qty=-2), _line(8, sku="none"), _line(9, cancel_at=dt.datetime(2024, 1, 1))]
    clean = O.exclude_orders(_lines(spark, rows), RULES)
    assert sorted(r.line_item_id for r in clean.collect()) == [1, 5, 7]
    demand = O.exclude_non_demand(clean, RULES)
    assert sorted(r.line_item_id for r in demand.collect()) == [5, 7]
    stock_path = O.exclude_non_demand(clean, RULES, keep_nulls=True)
    assert sorted(r.line_item_id for r in stock_path.collect()) == [1, 5, 7]


def _flagged(spark, raws, low):
    rows = [("A", day(i), int(v), bool(i in low), False) for i, v in enumerate(raws)]
    return spark.createDataFrame(rows, "sku string, sales_date date, net_qty_raw long, is_low_stock boolean, "
                                       "in_launch_window boolean")


def test_impute_averages(spark):
    raws = [10] * 28 + [2] * 28 + [1]
    out = S.impute_censored(_flagged(spark, raws, {56})).orderBy("sales_date").collect()
    assert out[-1].net_qty_unconstrained == 6.0
    raws = [5] * 56 + [3]
    out = S.impute_censored(_flagged(spark, raws, set(range(57)))).orderBy("sales_date").collect()
    assert out[-1].net_qty_unconstrained == 3.0


def test_launch_window_and_stockout_flag(spark):
    cal = spark.createDataFrame([("A", day(i), 1) for i in range(90)], "sku string, sales_date date, net_qty_raw long")
    so = spark.createDataFrame([("A", day(83), 0, None)], "sku string, inventory_date date, inv_in_day long, "
                                                          "stock_in_days double")
    rows = {r.sales_date: r for r in S.flag_days(cal, so, 12).collect()}
    assert rows[day(83)].in_launch_window and rows[day(83)].is_low_stock
    assert not rows[day(84)].in_launch_window and not rows[day(84)].is_low_stock


def test_weekly_rollup_keeps_complete_weeks(spark):
    start = dt.date(2024, 1, 3)
    rows = [("A", start + dt.timedelta(days=i), 1, False, False, 1.0) for i in range(14)]
    daily = spark.createDataFrame(rows, "sku string, sales_date date, net_qty_raw long, is_low_stock boolean, "
                                        "in_launch_window boolean, net_qty_unconstrained double")
    weeks = S.weekly_rollup(daily).collect()
    assert [w.week_start for w in weeks] == [dt.date(2024, 1, 8)]


def _weeks(spark, values):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(weeks=i), int(v), float(v), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sku string, week_start date, net_qty_raw long, "
                                       "net_qty_unconstrained double, low_stock_days long")


@pytest.mark.parametrize("values,p75,capped", [
    ([500, 200, 10, 20, 30, 40, 50], 40.0, [120.0, 120.0, 10, 20, 30, 40, 50]),
    ([9, 9, 0, 0, 0, 0, 7], None, [9, 9, 0, 0, 0, 0, 7]),
])
def test_reference_quantile_and_winsorize(spark, values, p75, capped):
    w = _weeks(spark, values)
    refs = S.reference_quantile(w)
    assert refs.collect()[0].ref_p75 == p75
    out = S.winsorize(w, refs).orderBy("week_start").collect()
    assert [r.net_qty_unconstrained for r in out] == [float(v) for v in capped]


def test_naive_band(spark):
    w = _weeks(spark, [10, 20, 30, 40]).withColumn("train_end_week", F.lit(dt.date(2024, 1, 22)))
    out = FC.forecast_naive(w, 10, dt.date(2024, 2, 1)).collect()
    assert len(out) == 10
    r = out[0]
    assert r.forecast_value == 25.0
    assert round(r.lower_bound, 4) == 3.7631 and round(r.upper_bound, 4) == 46.2369


def test_cap_forecasts(spark):
    fc = spark.createDataFrame(
        [("m", "A", 150.0), ("m", "B", 150.0), ("m", "A", -3.0), ("m", "A", None)],
        "model_name string, sku string, forecast_value double")
    weekly = spark.createDataFrame([("A", 40.0), ("B", None)], "sku string, winsor_ref_p75 double")
    got = [r.forecast_value for r in FC.cap_forecasts(fc, weekly).collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == [0.0, 120.0, 150.0, None]


def test_extreme_weeks(spark):
    latest = spark.createDataFrame(
        [("m", "A", dt.date(2024, 1, 8) + dt.timedelta(weeks=i), p, 0.0, 1.0, 0.9, dt.date(2024, 1, 1),
          dt.date(2024, 1, 1)) for i, p in enumerate([15.0, 15.1, 4.9, 5.0])],
        "model_name string, sku string, forecast_week_start date, forecast_value double, lower_bound double, "
        "upper_bound double, confidence_level double, forecast_run_date date, train_end_week date")
    weekly = spark.createDataFrame(
        [("A", dt.date(2024, 1, 8) + dt.timedelta(weeks=i), a, 0, 3 if i < 3 else 4) for i, a in
         enumerate([10.0, 10.0, 0.0, 0.0])] + [("A", dt.date(2024, 2, 5), 1.0, 0, 4)],
        "sku string, week_start date, net_qty_unconstrained double, net_qty_raw long, low_stock_days long")
    weekly = weekly.filter(F.col("week_start") != F.lit(dt.date(2024, 1, 29)))
    weekly = weekly.unionByName(spark.createDataFrame([("A", dt.date(2024, 1, 29), 0.0, 0, 3)], weekly.schema))
    scored = {r.week_start: r.is_extreme_week for r in E.score_weeks(latest, weekly).collect()}
    assert scored == {dt.date(2024, 1, 8): False, dt.date(2024, 1, 15): True, dt.date(2024, 1, 22): False,
                      dt.date(2024, 1, 29): True}


def test_winner_tie_goes_to_naive(spark):
    ev = spark.createDataFrame(
        [("naive_4wk_avg", "A", 8, 1, 50.0, 0.2, 0.9), ("other", "A", 8, 1, 50.0, 0.2, 0.1)],
        "model_name string, sku string, n_weeks_scored long, n_extreme_weeks long, total_actual double, "
        "total_abs_pct_err double, wape double")
    labels = spark.createDataFrame([("A", "desc")], "sku string, sku_description string")
    w = E.select_winner(ev, labels).collect()[0]
    assert w.selected_model == "naive_4wk_avg"
    assert w.sales_category == "1 - first_quarter_selling_sku"


def test_volume_quartiles_sizes(spark):
    leaders = spark.createDataFrame([(f"S{i:02d}", float(100 - i)) for i in range(10)], "sku string, total_actual double")
    q = E.volume_quartiles(leaders).orderBy("sku").collect()
    assert [r.sales_quartile for r in q] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_bootstrap_total(spark):
    rows = [("A", dt.date(2025, 12, 3) + dt.timedelta(days=i), 1, False, 30.0 / 13) for i in range(13)]
    daily = spark.createDataFrame(rows, "sku string, sales_date date, net_qty_raw long, is_low_stock boolean, "
                                        "net_qty_unconstrained double")
    latest = spark.createDataFrame([], "sku string")
    out = D.bootstrap_totals(daily, latest, dt.date(2025, 12, 18)).collect()
    assert out[0].forecast_total_qty == 100.0


@pytest.mark.parametrize("totals,ratio,bucket", [
    ((70.0, 90.0), 0.25, "1 - models agree"),
    ((50.0, 150.0), 1.0, "3 - models disagree"),
    ((0.0, 0.0), None, "n/a (single model)"),
])
def test_model_divergence(spark, totals, ratio, bucket):
    te = dt.date(2025, 12, 8)
    rows = [(m, "A", te + dt.timedelta(days=7), t, te) for m, t in zip(("a", "b"), totals)]
    latest = spark.createDataFrame(rows, "model_name string, sku string, forecast_week_start date, "
                                         "forecast_value double, train_end_week date")
    r = D.model_divergence(latest).collect()[0]
    assert r.model_divergence_ratio == ratio and r.model_divergence == bucket


def test_merge_variants(spark):
    cols = D.TOTAL_COLUMNS + ["sku_description", "brand_category_key", "_extracted_unit_conversion",
                              "forecast_total_unit", "first_sale_date", "sku_age_weeks", "n_oos_days_total",
                              "n_models_comparable", "model_divergence_ratio", "model_divergence"]
    base = spark.createDataFrame(
        [("A", "m1", False, None, None, None, 10, 10.0, "a", "k", 1, 10.0, day(5), 3.0, 1, 2, 0.1, "x"),
         ("A-LK", "m2", True, None, None, None, 10, 30.0, "alk", "k", 1, 30.0, day(2), 2.0, 4, 2, 0.1, "x")],
        "sku string, selected_model string, is_fallback_model boolean, forecast_run_date date, "
        "window_start_week date, window_end_week date, n_forecast_weeks long, forecast_total_qty double, "
        "sku_description string, brand_category_key string, _extracted_unit_conversion long, "
        "forecast_total_unit double, first_sale_date date, sku_age_weeks double, n_oos_days_total long, "
        "n_models_comparable long, model_divergence_ratio double, model_divergence string").select(*cols)
    r = D.merge_variants(base).collect()[0]
    assert (r.sku, r.sku_raw, r.n_merged_skus, r.forecast_total_qty) == ("A", "A + A-LK", 2, 40.0)
    assert r.sku_description == "alk" and r.selected_model == "m2" and r.is_fallback_model
    assert r.first_sale_date == day(2) and r.sku_age_weeks == 3.0 and r.n_oos_days_total == 4


def test_inventory_snapshot_quantities(spark):
    variants = spark.createDataFrame(
        [(1, day(0), 1, 1, "T", "active", 10, "A", 100, 5),
         (1, day(0), 1, 2, "T", "active", 11, "B", 200, 9),
         (1, day(0), 1, 3, "T", "active", 12, "C", 300, 9),
         (1, day(0), 2, 1, "T", "active", 13, None, 400, 9)],
        "page_id long, fetch_date date, product_pos long, variant_pos long, product_title string, "
        "sku_status string, variant_id long, sku string, inventory_item_id long, legacy_inventory_quantity long")
    levels = spark.createDataFrame([(day(0), 100, 1, 3), (day(0), 100, 2, 4), (day(0), 300, 1, None)],
                                   "fetch_date date, inventory_item_id long, location_id long, available long")
    got = {r.sku: r.inventory_qty for r in I.inventory_snapshot(variants, levels).collect()}
    assert got == {"A": 7, "B": 9, "C": 0}


def test_stock_cover(spark):
    snap = spark.createDataFrame([(day(14), "A", "active", 30), (day(14), "B", "active", 5)],
                                 "snapshot_date date, sku string, sku_status string, inventory_qty long")
    lines = _lines(spark, [_line(i, sku="A", net_qty=2, order_date=day(i)) for i in range(14)])
    rates = I.trailing_sales_rate(lines, snap.select("snapshot_date"), RULES)
    got = {r.sku: (r.avg_daily_sales_14d, r.stock_in_days) for r in I.stock_cover(snap, rates).collect()}
    assert got == {"A": (2.0, 15.0), "B": (0.0, None)}


def test_forecast_display_by_hand(spark):
    """One SKU in cartons of 5: a past week, a week with both, and a future week; a second SKU without label or actuals."""
    weekly = spark.createDataFrame([("A", day(1), 2, 3.0, 0, 9.0), ("A", day(8), 4, 4.0, 1, 9.0)],
                                   "sku string, week_start date, net_qty_raw long, net_qty_unconstrained double, "
                                   "low_stock_days long, winsor_cap_qty double")
    latest = spark.createDataFrame([("m", "A", day(8), 6.0, 5.0, 7.0, 0.9, day(2), day(1)), ("m", "A", day(15), 1.0, 0.0, 2.0, 0.9, day(2), day(1)),
                                    ("m", "B-LK", day(8), 2.0, 1.0, 3.0, 0.9, day(2), day(1))],
                                   "model_name string, sku string, forecast_week_start date, forecast_value double, lower_bound double, "
                                   "upper_bound double, confidence_level double, forecast_run_date date, train_end_week date")
    labels = spark.createDataFrame([("A", "a", 5)], "sku string, sku_description string, _extracted_unit_conversion long")
    demand = spark.createDataFrame([("A", "m"), ("B", "m")], "sku string, selected_model string")
    shown = {(r.sku, r.ds): (r.period, r.actual, r.actual_unconstrained, r.forecast_value, r.upper_bound, r.selected_model, r._extracted_unit_conversion)
             for r in D.forecast_display(weekly, latest, labels, demand).collect()}
    assert shown == {("A", day(1)): ("train (history)", 10.0, 15.0, None, None, "m", 5),
                     ("A", day(8)): ("test (holdout)", 20.0, 20.0, 30.0, 35.0, "m", 5),
                     ("A", day(15)): ("forecast only", None, None, 5.0, 10.0, "m", 5),
                     ("B-LK", day(8)): ("forecast only", None, None, 2.0, 3.0, None, None)}


def test_winner_needs_fewer_misses_or_a_smaller_error(spark):
    """Leaders by misses, then error; SKUs without a naive row, or with too few weeks, by hand."""
    rows = [("naive_4wk_avg", "A", 8, 2, 50.0, 0.2, 0.9), ("x", "A", 8, 1, 50.0, 0.9, 0.9), ("naive_4wk_avg", "B", 8, 1, 40.0, 0.3, 0.9),
            ("x", "B", 8, 1, 40.0, 0.2, 0.9), ("x", "C", 8, 0, 30.0, 0.1, 0.1), ("naive_4wk_avg", "D", 5, 0, 20.0, 0.0, 0.0),
            ("x", "D", 6, 1, 20.0, 0.0, 0.0), ("x", "E", 5, 0, 10.0, 0.0, 0.0)]
    ev = spark.createDataFrame(rows, "model_name string, sku string, n_weeks_scored long, n_extreme_weeks long, total_actual double, "
                                     "total_abs_pct_err double, wape double")
    labels = spark.createDataFrame([("A", "a")], "sku string, sku_description string")
    found = {r.sku: (r.selected_model, r.winner_extreme_weeks, r.naive_extreme_weeks, r.sku_description) for r in E.select_winner(ev, labels).collect()}
    assert found == {"A": ("x", 1, 2, "a"), "B": ("x", 1, 1, None), "C": ("naive_4wk_avg", 0, None, None), "D": ("naive_4wk_avg", 1, 0, None)}


def test_production_totals_use_the_winner_or_the_fallback(spark):
    rows = [(m, s, day(1 + 7 * k), v, day(3), day(1)) for m, s, v in (("naive_4wk_avg", "A", 2.0), ("x", "A", 3.0), ("naive_4wk_avg", "B", 1.25), ("x", "C", 9.0)) for k in (1, 2)]
    latest = spark.createDataFrame(rows, "model_name string, sku string, forecast_week_start date, forecast_value double, forecast_run_date date, train_end_week date")
    choice = D.choose_model(latest, spark.createDataFrame([("A", "x")], "sku string, selected_model string"), "naive_4wk_avg")
    totals = {r.sku: (r.selected_model, r.is_fallback_model, r.forecast_total_qty, r.n_forecast_weeks) for r in D.window_totals(latest, choice).collect()}
    assert totals == {"A": ("x", False, 6.0, 2), "B": ("naive_4wk_avg", True, 2.5, 2)}
