"""Reports: hand-worked rows, made up for the tests, and laws over the given tables."""

import datetime as dt

from pyspark.sql import functions as F

from skucast.operators import reports as R
from skucast.plans import reports
from skucast.plans.facts import SalesFacts

D = dt.date


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_label_drift_compares_neighbouring_versions_only(spark):
    one, two, three = D(2025, 1, 1), D(2025, 2, 1), D(2025, 3, 1)
    versions = spark.createDataFrame(
        [(one, "a", "ACME_PODS", 1), (two, "a", "ACME_Pods", 1), (three, "a", "ACME_Pods", 5), (three, "a", "ACME_Pods", 5),
         (one, "b", None, 1), (two, "b", "unknown", 1), (three, "b", "X_PODS", 1),
         (one, "gap", "X_PODS", 1), (three, "gap", "Y_PODS", 1)],
        "version_date date, sku string, brand_category_key string, _extracted_unit_conversion long")
    assert rows(R.label_drift(versions), "sku") == [
        (three, "a", two, "ACME_Pods", "ACME_Pods", 1, 5, False, True),
        (three, "b", two, "unknown", "X_PODS", 1, 1, True, False)]


def test_censoring_share_counts_added_units_of_complete_weeks(spark):
    days = [("a", D(2025, 1, 6) + dt.timedelta(i), 2 if i == 3 else 10, 10.0, i == 3) for i in range(9)]
    daily = spark.createDataFrame(days, "sku string, sales_date date, net_qty_raw long, net_qty_unconstrained double, is_low_stock boolean")
    assert rows(R.censoring_share(daily), "sku") == [("a", D(2025, 1, 6), 1, 70.0, 8.0, 8 / 70)]
    labels = spark.createDataFrame([("a", "X_PODS")], "sku string, brand_category_key string")
    lines = spark.createDataFrame([("a", 1, 4.0), ("a", 3, 2.0), ("a", -9, 7.0), ("a", 5, 0.0)], "sku string, net_qty long, unit_price double")
    assert rows(R.lost_sales(daily, lines, labels), "month") == [(D(2025, 1, 1), "X_PODS", 1, 82, 8.0, 20.0, 8 / 90)]


def test_order_review_takes_the_worst_of_merged_skus(spark):
    demand = spark.createDataFrame(
        [("a", "a + a-LK", None), ("b", "b", "3 - models disagree"), ("c", "c", "1 - models agree")],
        "sku string, sku_raw string, model_divergence string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in
               ("sku_description", "selected_model", "forecast_total_qty", "model_divergence_ratio")])
    winners = spark.createDataFrame([("a", 1, 10), ("a-LK", 5, 10), ("c", 4, 10)],
                                    "sku string, winner_extreme_weeks long, n_weeks_scored long")
    found = R.order_review(demand, winners).select("sku", "winner_extreme_rate", "hard_to_forecast", "models_disagree")
    assert rows(found, "sku") == [("a", 0.5, True, False), ("b", None, False, True)]


def test_winner_stability_counts_changes(spark):
    history = spark.createDataFrame([(D(2025, 1, i), "a", m) for i, m in enumerate("aaba", 1)] + [(D(2025, 1, 4), "a", "a")],
                                    "evaluation_run_date date, sku string, selected_model string")
    sweep = spark.createDataFrame([(8, "a", "x"), (10, "a", "y"), (9, "b", "x")], "holdout_weeks long, sku string, selected_model string")
    assert rows(R.winner_stability(history, sweep), "sku") == [("a", 4, 2, "a", 2, 1), ("b", 0, 0, None, 1, 0)]


def test_every_order_line_is_accounted_for(spark, small_dir):
    facts = SalesFacts(spark, small_dir)
    found = rows(reports.demand_reconciliation(spark, small_dir), "step")
    raw, scoped = [df.agg(F.count(F.lit(1)), F.sum("net_qty")).first() for df in (facts.source("order_line_items"), facts.scoped_lines)]
    assert [r[0] for r in found] == list(range(1, 12))
    assert (sum(r[2] for r in found), sum(r[3] for r in found)) == tuple(raw) and found[-1][2:] == tuple(scoped)


def test_scope_preview_holds_every_label_and_recent_line(spark, small_dir):
    facts = SalesFacts(spark, small_dir)
    total = reports.scope_preview(spark, small_dir).agg(F.sum("n_skus"), F.sum("recent_units")).first()
    recent = facts.demand_lines.filter("order_date > date'2025-10-16'").agg(F.sum("net_qty")).first()[0]
    assert tuple(total) == (facts.labels.count(), recent)
