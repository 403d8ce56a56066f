"""Whole runs: order of writes, stored winners, blocking data tests and the shared folder."""

from types import SimpleNamespace

import pytest

from skucast.plans import runs
from skucast.plans.facts import DataTestFailure, FactsBuild
from skucast.session import shared_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_production_keeps_the_winners_and_the_sweep_repeats_the_evaluation(spark, small_dir, scratch):
    winners = runs.run_evaluation(spark, small_dir, scratch)
    before = rows(winners)
    demand = runs.run_production(spark, small_dir, scratch)
    assert demand.count() and rows(runs.VersionedTable(spark, f"{scratch}/winners", runs.WINNERS_SCHEMA).read()) == before
    runs.run_holdout_sweep(spark, small_dir, f"{scratch}/sweep", holdouts=(10,))
    single = spark.read.parquet(f"{scratch}/evaluation")
    swept = spark.read.parquet(f"{scratch}/sweep/sweep_evaluation")
    assert rows(swept.select(*single.columns)) == rows(single)


@pytest.mark.parametrize("run", [runs.run_evaluation, runs.run_production, runs.run_holdout_sweep])
def test_a_failed_data_test_stops_later_writes(spark, small_dir, scratch, monkeypatch, run):
    monkeypatch.setattr(FactsBuild, "blocking_failures", lambda self: [("unique", "daily", "sku")])
    with pytest.raises(DataTestFailure):
        run(spark, small_dir, scratch)
    import os
    assert os.listdir(scratch) == ["facts"]
    assert spark.read.parquet(f"{scratch}/facts/run_status").first().status == "failed"


def test_winners_and_demand_are_tested_before_they_are_stored(spark):
    schema = "sku string, sales_category string"
    known = next(iter(runs.E.SALES_CATEGORIES.values()))
    assert runs.sound(spark.createDataFrame([("a", known), ("b", None)], schema), "winners").count() == 2
    for bad, name in (([("a", known)] * 2, "demand"), ([(None, known)], "demand"), ([("a", "made up")], "winners")):
        with pytest.raises(DataTestFailure):
            runs.sound(spark.createDataFrame(bad, schema), name)


def test_the_weekly_cycle_collapses_the_order_lines_once(spark, small_dir, monkeypatch):
    used = []
    monkeypatch.setattr(runs, "run_facts_build", lambda facts, out_dir: used.append(facts.sku_days) or FactsBuild(spark, out_dir))
    monkeypatch.setattr(FactsBuild, "blocking_failures", lambda self: [("unique", "daily", "sku")])
    for name in ("run_evaluation", "run_production"):
        def begun(*args, run=getattr(runs, name), **shared):
            with pytest.raises(DataTestFailure):
                run(*args, **shared)
        monkeypatch.setattr(runs, name, begun)
    runs.production_forecast_run(spark, small_dir)
    assert len(used) == 2 and used[0] is used[1]


def test_settings_leave_models_out():
    settings = runs.ForecastSettings(left_out_models=(runs.KALMAN_MODEL,))
    assert len(runs.fitted_models(settings)) == len(runs.fitted_models(runs.ForecastSettings())) - 1


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session)
