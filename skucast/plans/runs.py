"""Evaluation and production runs that write their tables.

A run writes into one warehouse folder: facts, data-test report, forecast
vintages, scored weeks, evaluation, winners and winner history.  A failed
blocking data test stops the run before any forecast table is written;
negative-demand rows, which returns cause, are reported but do not block.
Winners and demand are tested before they replace the stored tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skucast.config import ARIMA_MODEL, KALMAN_MODEL, PRETRAINED_MODEL, ForecastSettings
from skucast.operators import demand as D
from skucast.operators import evaluation as E
from skucast.operators import models as M
from skucast.operators import forecasts as FC
from skucast.operators import quality as Q
from skucast.plans.facts import DataTestFailure, SalesFacts, run_facts_build
from skucast.plans.forecasts import SWEEP_HOLDOUTS, EvaluationRun, ProductionRun, naive_vintage, sweep_evaluation_of
from skucast.plans.tables import WINNERS_SCHEMA, history_table, read_vintages, snapshot_winners, write_vintage
from skucast.session import materialize, new_run_dir
from skucast.sources.writers import VersionedTable, write_table


def sound(df: DataFrame, name: str, by: tuple = ()) -> DataFrame:
    """``df`` computed once and tested: every row has a SKU of its own, and winners a known sales category."""
    df = materialize(df)
    checks = {"not_null": df.filter("sku is null"), "unique": Q.check_unique(df, [*by, "sku"])}
    if name == "winners":
        checks["accepted_values"] = Q.check_accepted_values(df, "sales_category", list(E.SALES_CATEGORIES.values()))
    failures = [(check, name) for check, found in checks.items() if not found.isEmpty()]
    if failures:
        raise DataTestFailure(failures)
    return df


def run_stored_evaluation(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    settings: ForecastSettings | None = None,
    fitted: tuple = (),
    include_landed: bool = True,
    facts: SalesFacts | None = None,
) -> DataFrame:
    """Evaluation run over the naive model, landed vintages and any ``fitted`` model builders.

    ``fitted`` holds callables ``train -> forecasts`` for models
    fitted in this run; their vintages are written next to the naive one.
    Runs that share ``facts`` collapse the order lines once.
    Returns the winners table.
    """
    s = settings or ForecastSettings()
    facts = facts or SalesFacts(spark, data_dir, settings=s)
    build = run_facts_build(facts, f"{warehouse}/facts")
    failures = build.blocking_failures()
    if failures:
        raise DataTestFailure(failures)
    weekly, labels = build.weekly, build.labels
    vintages_path = f"{warehouse}/forecast_vintages"
    write_vintage(naive_vintage(weekly, s, s.holdout_weeks, s.as_of), vintages_path)
    train = FC.training_split(weekly, s.holdout_weeks)
    for fit in fitted:
        write_vintage(fit(train), vintages_path)
    forecasts = read_vintages(spark, vintages_path)
    if include_landed:
        forecasts = FC.union_forecasts(forecasts, facts.source("forecast_vintages"))
    ev = EvaluationRun(weekly, labels, forecasts, s)
    write_table(ev.scored, f"{warehouse}/scored_weeks", ["sku", "week_start"])
    scored = spark.read.parquet(f"{warehouse}/scored_weeks")
    write_table(E.evaluate(scored), f"{warehouse}/evaluation", ["model_name", "sku"])
    evaluation = spark.read.parquet(f"{warehouse}/evaluation")
    winners = VersionedTable(spark, f"{warehouse}/winners", WINNERS_SCHEMA)
    winners.write(sound(E.select_winner(evaluation, labels, s.min_scored_weeks), "winners"), ["sku"])
    snapshot_winners(history_table(spark, f"{warehouse}/winner_history"), winners.read(), s.as_of,
                     s.holdout_weeks)
    return winners.read()


def evaluate_stored_forecasts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Evaluation run with the naive model and the landed external vintages; returns the winners."""
    return run_stored_evaluation(spark, data_dir, warehouse or new_run_dir(spark, "evaluation"))


def fitted_models(s: ForecastSettings, by: tuple = ()) -> tuple:
    """Builders of the fitted models' vintages from training rows, less those that the settings leave out."""
    builders = {
        KALMAN_MODEL: lambda train: M.forecast_kalman(train, s.horizon_weeks, s.as_of, s.confidence_level,
                                                      s.kalman_min_train_weeks, by=by),
        ARIMA_MODEL: lambda train: M.forecast_arima(train, s.horizon_weeks, s.as_of, s.confidence_level, by=by),
        PRETRAINED_MODEL: lambda train: M.forecast_pretrained(train, s.horizon_weeks, s.as_of, s.confidence_level,
                                                              by=by),
    }
    return tuple(fit for model, fit in builders.items() if model not in s.left_out_models)


def run_evaluation(spark: SparkSession, data_dir: str, warehouse: str,
                   settings: ForecastSettings | None = None, facts: SalesFacts | None = None) -> DataFrame:
    """Evaluation run: all four models fitted at the holdout, scored, winners refreshed and snapshotted."""
    s = settings or ForecastSettings()
    return run_stored_evaluation(spark, data_dir, warehouse, s, fitted_models(s), include_landed=False, facts=facts)


def run_production(spark: SparkSession, data_dir: str, warehouse: str,
                   settings: ForecastSettings | None = None, facts: SalesFacts | None = None) -> DataFrame:
    """Production run at holdout 0: facts, all models, vintages, demand table and display.

    Reads the stored winners of the warehouse and never rebuilds them; a
    missing winners table counts as empty, so every SKU takes the fallback.
    Returns the demand table.
    """
    s = replace(settings or ForecastSettings(), holdout_weeks=0)
    facts = facts or SalesFacts(spark, data_dir, settings=s)
    build = run_facts_build(facts, f"{warehouse}/facts")
    failures = build.blocking_failures()
    if failures:
        raise DataTestFailure(failures)
    weekly, daily, labels = build.weekly, build.daily, build.labels
    vintages_path = f"{warehouse}/forecast_vintages"
    write_vintage(naive_vintage(weekly, s, 0, s.as_of), vintages_path)
    train = FC.training_split(weekly, 0)
    for fit in fitted_models(s):
        write_vintage(fit(train), vintages_path)
    winners = VersionedTable(spark, f"{warehouse}/winners", WINNERS_SCHEMA).read()
    prod = ProductionRun(weekly, daily, labels, read_vintages(spark, vintages_path), winners, s)
    write_table(sound(prod.demand, "demand"), f"{warehouse}/demand", ["sku"])
    demand = spark.read.parquet(f"{warehouse}/demand")
    write_table(D.forecast_display(weekly, prod.latest, labels, demand), f"{warehouse}/forecast_display",
                ["model_name", "sku", "ds"])
    return demand


def run_holdout_sweep(spark: SparkSession, data_dir: str, warehouse: str,
                      settings: ForecastSettings | None = None,
                      holdouts: tuple = SWEEP_HOLDOUTS) -> DataFrame:
    """Refit and rescore all four models at every holdout in one job.

    Weekly facts are built once; every model runs once over the weekly rows
    repeated per holdout, with ``holdout_weeks`` as an extra group key, so
    the fits for all holdouts share the same tasks.  Writes the sweep
    evaluation and winners; returns the winners.
    """
    s = settings or ForecastSettings()
    facts = SalesFacts(spark, data_dir, settings=s)
    build = run_facts_build(facts, f"{warehouse}/facts")
    failures = build.blocking_failures()
    if failures:
        raise DataTestFailure(failures)
    weekly, labels = build.weekly, build.labels
    by = ("holdout_weeks",)
    hs = spark.createDataFrame([(int(h),) for h in holdouts], "holdout_weeks long")
    train = FC.training_split(weekly.crossJoin(F.broadcast(hs)), None, by=list(by))
    write_table(train, f"{warehouse}/sweep_training", ["holdout_weeks", "sku", "week_start"])
    train = spark.read.parquet(f"{warehouse}/sweep_training")
    parts = [FC.forecast_naive(train, s.horizon_weeks, s.as_of, s.naive_window_weeks, s.confidence_level,
                               by=list(by))]
    parts += [fit(train) for fit in fitted_models(s, by)]
    write_table(FC.union_forecasts(*parts), f"{warehouse}/sweep_forecasts", ["holdout_weeks", "sku"])
    forecasts = spark.read.parquet(f"{warehouse}/sweep_forecasts")
    write_table(sweep_evaluation_of(weekly, forecasts, s), f"{warehouse}/sweep_evaluation",
                ["holdout_weeks", "model_name", "sku"])
    ev = spark.read.parquet(f"{warehouse}/sweep_evaluation")
    w = E.select_winner(ev.drop("sweep_run_date"), labels, s.min_scored_weeks, by=list(by))
    w = w.select("holdout_weeks", F.lit(s.as_of).alias("sweep_run_date"),
                 *[c for c in w.columns if c != "holdout_weeks"])
    write_table(sound(w, "winners", by), f"{warehouse}/sweep_winners", ["holdout_weeks", "sku"])
    return spark.read.parquet(f"{warehouse}/sweep_winners")


def evaluation_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full evaluation run at holdout 10 with all four models; returns the winners."""
    return run_evaluation(spark, data_dir, new_run_dir(spark, "evaluation"))


def production_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly cycle: an evaluation run refreshes the winners, then production
    at holdout 0 reuses them; returns the demand table."""
    warehouse, facts = new_run_dir(spark, "weekly-cycle"), SalesFacts(spark, data_dir)
    run_evaluation(spark, data_dir, warehouse, facts=facts)
    return run_production(spark, data_dir, warehouse, facts=facts)


def holdout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four models refit and rescored at holdouts 8 to 15; returns the sweep winners."""
    return run_holdout_sweep(spark, data_dir, new_run_dir(spark, "sweep"))


def _train(spark: SparkSession, data_dir: str):
    f = SalesFacts(spark, data_dir)
    return FC.training_split(f.weekly_table, f.settings.holdout_weeks), f.settings


def kalman_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local linear trend vintage per SKU at the evaluation holdout."""
    train, s = _train(spark, data_dir)
    return M.forecast_kalman(train, s.horizon_weeks, s.as_of, s.confidence_level, s.kalman_min_train_weeks)


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-order ARIMA vintage per SKU at the evaluation holdout."""
    train, s = _train(spark, data_dir)
    return M.forecast_arima(train, s.horizon_weeks, s.as_of, s.confidence_level)


def pretrained_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretrained-predictor vintage per SKU at the evaluation holdout (batch inference)."""
    train, s = _train(spark, data_dir)
    return M.forecast_pretrained(train, s.horizon_weeks, s.as_of, s.confidence_level)
