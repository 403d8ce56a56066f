"""Table writers: dated replacement, empty-write refusal, versioned tables (rows made up for the tests)."""

import datetime as dt

import pytest

from skucast.plans import stock as stock_jobs
from skucast.plans import tables as T
from skucast.sources.tables import STOCK_METRICS
from skucast.sources.writers import EmptyWriteError, VersionedTable, read_dated, write_dated

FC = ("model_name string, sku string, forecast_week_start date, forecast_value double, lower_bound double, "
      "upper_bound double, confidence_level double, forecast_run_date date, train_end_week date")


def _vintage(spark, run, value, model="m"):
    return spark.createDataFrame([(model, "A", run, value, 0.0, 1.0, 0.9, run, run)], FC)


def test_vintage_rerun_replaces_only_its_date(spark, scratch):
    path = f"{scratch}/vintages"
    d1, d2 = dt.date(2025, 1, 6), dt.date(2025, 1, 13)
    T.write_vintage(_vintage(spark, d1, 1.0), path)
    T.write_vintage(_vintage(spark, d2, 2.0), path)
    T.write_vintage(_vintage(spark, d2, 3.0), path)
    T.write_vintage(_vintage(spark, d2, 7.0, model="other"), path)
    got = sorted((r.model_name, r.forecast_run_date, r.forecast_value) for r in T.read_vintages(spark, path).collect())
    assert got == [("m", d1, 1.0), ("m", d2, 3.0), ("other", d2, 7.0)]
    with pytest.raises(EmptyWriteError):
        T.write_vintage(_vintage(spark, d2, 9.0).limit(0), path)
    assert T.read_vintages(spark, path).count() == 3


def test_versioned_table_replay_and_history(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    t.write(spark.createDataFrame([(1,)], "x long"))
    t.write(spark.createDataFrame([(2,)], "x long"))
    t.write(spark.createDataFrame([(3,)], "x long"), version=2)
    assert [r.x for r in t.read().collect()] == [3]
    assert [r.x for r in t.read(at_most=1).collect()] == [1]


def test_winner_history_same_day_rerun(spark, scratch):
    winners = spark.createDataFrame(
        [("A", "d", "naive_4wk_avg", 1.0, "1 - first_quarter_selling_sku", 0, 0, 6, 0.1, 0.1)],
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in T.WINNERS_SCHEMA.fields))
    h = T.history_table(spark, f"{scratch}/history")
    T.snapshot_winners(h, winners, dt.date(2025, 12, 16), 10)
    T.snapshot_winners(h, winners, dt.date(2025, 12, 16), 8)
    T.snapshot_winners(h, winners, dt.date(2025, 12, 18), 10)
    got = sorted((r.evaluation_run_date, r.holdout_weeks) for r in h.read().collect())
    assert got == [(dt.date(2025, 12, 16), 8), (dt.date(2025, 12, 18), 10)]


def test_backfill_inserts_missing_dates_only(spark, scratch):
    path = f"{scratch}/metrics"
    existing = spark.createDataFrame([(dt.date(2025, 7, 14), "A", "active", 5, 1.0, 5.0)],
                                     ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STOCK_METRICS.fields))
    write_dated(existing, path, "snapshot_date")
    merged = spark.createDataFrame(
        [("B", dt.date(2025, 7, 14), "t", None, 0, 0.0), ("B", dt.date(2025, 7, 11), "t", None, 3, None)],
        "sku string, snapshot_date date, product_title string, sku_status string, inventory_qty long, "
        "stock_in_days double")
    assert stock_jobs.backfill_stock_metrics(spark, merged, path) == 1
    assert stock_jobs.backfill_stock_metrics(spark, merged, path) == 0
    got = sorted((r.snapshot_date, r.sku, r.avg_daily_sales_14d) for r in read_dated(spark, path, STOCK_METRICS).collect())
    assert got == [(dt.date(2025, 7, 11), "B", None), (dt.date(2025, 7, 14), "A", 1.0)]
