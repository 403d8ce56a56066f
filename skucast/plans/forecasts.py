"""Forecast runs: evaluation (scoring and winners), production (totals and
display) and holdout sweeps, composed from the operators.

A run setting is a holdout (10 to evaluate, 0 for production) and a run
date.  The landed vintages of the outside forecaster are stacked with the
models fitted here; every model then goes through the same cap, latest-vintage
cut, scoring and selection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skucast.config import BusinessRules, ForecastSettings
from skucast.operators import demand as D
from skucast.operators import evaluation as E
from skucast.operators import forecasts as FC
from skucast.operators import quality as Q
from skucast.plans.facts import SalesFacts
from skucast.plans.tables import read_vintages, write_vintage
from skucast.session import materialize, new_run_dir
from skucast.sources.writers import VersionedTable

SWEEP_HOLDOUTS = tuple(range(8, 16))


def naive_vintage(weekly: DataFrame, s: ForecastSettings, holdout: int, run_date: dt.date) -> DataFrame:
    """The naive model's vintage for one holdout."""
    train = FC.training_split(weekly, holdout)
    return FC.forecast_naive(train, s.horizon_weeks, run_date, s.naive_window_weeks, s.confidence_level)


class EvaluationRun:
    """Scoring and winner selection over one forecast set."""

    def __init__(self, weekly: DataFrame, labels: DataFrame, forecasts: DataFrame, settings: ForecastSettings):
        self.weekly = weekly
        self.labels = labels
        self.forecasts = forecasts
        self.s = settings

    @cached_property
    def capped(self) -> DataFrame:
        return FC.cap_forecasts(self.forecasts, self.weekly, self.s.output_cap_multiple)

    @cached_property
    def latest(self) -> DataFrame:
        return FC.latest_vintage(self.capped)

    @cached_property
    def scored(self) -> DataFrame:
        s = self.s
        return E.score_weeks(self.latest, self.weekly, s.horizon_weeks, s.scoring_max_low_stock_days,
                             s.extreme_ape_threshold, s.extreme_zero_week_units)

    @cached_property
    def evaluation(self) -> DataFrame:
        return E.evaluate(self.scored)

    @cached_property
    def leaders(self) -> DataFrame:
        return E.rank_leaders(self.evaluation, self.s.min_scored_weeks)

    @cached_property
    def winners(self) -> DataFrame:
        # Scores are read for the ranking, the quartiles and the naive rows.
        return E.select_winner(materialize(self.evaluation), self.labels, self.s.min_scored_weeks)


class ProductionRun:
    """Totals, base demand and chart table over the production latest forecasts."""

    def __init__(self, weekly: DataFrame, daily: DataFrame, labels: DataFrame, forecasts: DataFrame,
                 winners: DataFrame, settings: ForecastSettings, rules: BusinessRules | None = None):
        self.weekly = weekly
        self.daily = daily
        self.labels = labels
        self.forecasts = forecasts
        self.stored_winners = winners
        self.rules = rules or BusinessRules()
        self.s = settings

    @cached_property
    def latest(self) -> DataFrame:
        return FC.latest_vintage(FC.cap_forecasts(self.forecasts, self.weekly, self.s.output_cap_multiple))

    @cached_property
    def choice(self) -> DataFrame:
        return D.choose_model(self.latest, self.stored_winners, self.s.fallback_model)

    @cached_property
    def window_totals(self) -> DataFrame:
        return D.window_totals(self.latest, self.choice, self.s.horizon_weeks)

    @cached_property
    def bootstrap_totals(self) -> DataFrame:
        s = self.s
        return D.bootstrap_totals(self.daily, self.latest, s.as_of, s.horizon_weeks, s.bootstrap_recent_days)

    @cached_property
    def context(self) -> DataFrame:
        return D.sku_context(self.daily)

    @cached_property
    def divergence(self) -> DataFrame:
        s = self.s
        return D.model_divergence(self.latest, s.horizon_weeks, s.divergence_low, s.divergence_high)

    @cached_property
    def base_demand(self) -> DataFrame:
        totals = self.window_totals.unionByName(self.bootstrap_totals)
        return D.base_demand(totals, self.labels, self.context, self.divergence, self.s.as_of)

    @cached_property
    def demand(self) -> DataFrame:
        return D.merge_variants(self.base_demand, self.rules.variant_suffix)

    @cached_property
    def display(self) -> DataFrame:
        return D.forecast_display(self.weekly, self.latest, self.labels, self.demand)


class StoredForecastRuns:
    """Runs that use the models available without fitting: naive plus landed vintages."""

    def __init__(self, facts: SalesFacts):
        self.facts = facts
        self.s = facts.settings

    @property
    def landed(self) -> DataFrame:
        return self.facts.source("forecast_vintages")

    def naive(self, holdout: int) -> DataFrame:
        return naive_vintage(self.facts.weekly_table, self.s, holdout, self.s.as_of)

    @cached_property
    def evaluation(self) -> EvaluationRun:
        f = self.facts
        union = FC.union_forecasts(self.naive(self.s.holdout_weeks), self.landed)
        return EvaluationRun(f.weekly_table, f.labels_table, union, self.s)

    @cached_property
    def production(self) -> ProductionRun:
        f = self.facts
        union = FC.union_forecasts(self.naive(0), self.landed)
        winners = materialize(self.evaluation.winners)
        return ProductionRun(f.weekly_table, f.daily_table, f.labels_table, union, winners, self.s, f.rules)


def _runs(spark: SparkSession, data_dir: str) -> StoredForecastRuns:
    return StoredForecastRuns(SalesFacts(spark, data_dir))


# -- holdout sweep ---------------------------------------------------------------

def sweep_forecasts(weekly: DataFrame, landed: DataFrame | None, s: ForecastSettings,
                    holdouts: Sequence[int] = SWEEP_HOLDOUTS) -> DataFrame:
    """Naive forecasts at every holdout in one plan, stacked with the landed vintages.

    The weekly facts are repeated once per holdout (a broadcast of a few
    rows); every operator then carries ``holdout_weeks`` as an extra key.
    """
    spark = weekly.sparkSession
    hs = spark.createDataFrame([(int(h),) for h in holdouts], "holdout_weeks long")
    per_h = weekly.crossJoin(F.broadcast(hs))
    train = FC.training_split(per_h, None, by=["holdout_weeks"])
    naive = FC.forecast_naive(train, s.horizon_weeks, s.as_of, s.naive_window_weeks, s.confidence_level,
                              by=["holdout_weeks"])
    if landed is None:
        return naive
    # Only the newest landed vintage of a model can count at any holdout.
    return naive.unionByName(FC.latest_vintage(landed).crossJoin(F.broadcast(hs)).select(*naive.columns))


def sweep_evaluation_of(weekly: DataFrame, forecasts: DataFrame, s: ForecastSettings) -> DataFrame:
    """Evaluation rows per holdout from per-holdout forecast sets."""
    by = ["holdout_weeks"]
    capped = FC.cap_forecasts(forecasts, weekly, s.output_cap_multiple)
    latest = FC.latest_vintage(capped, by=by)
    scored = E.score_weeks(latest, weekly, s.horizon_weeks, s.scoring_max_low_stock_days,
                           s.extreme_ape_threshold, s.extreme_zero_week_units, by=by)
    ev = E.evaluate(scored, by=by)
    return ev.select("holdout_weeks", F.lit(s.as_of).alias("sweep_run_date"),
                     *[c for c in ev.columns if c != "holdout_weeks"])


class StoredSweep:
    """Holdout sweep with naive refits and landed vintages, weekly facts materialized once."""

    def __init__(self, facts: SalesFacts, holdouts: Sequence[int] = SWEEP_HOLDOUTS):
        self.facts = facts
        self.s = facts.settings
        self.holdouts = tuple(holdouts)

    @cached_property
    def weekly(self) -> DataFrame:
        return self.facts.weekly_table

    @cached_property
    def evaluation(self) -> DataFrame:
        fc = sweep_forecasts(self.weekly, self.facts.source("forecast_vintages"), self.s, self.holdouts)
        return sweep_evaluation_of(self.weekly, fc, self.s)

    @cached_property
    def winners(self) -> DataFrame:
        ev = self.evaluation.drop("sweep_run_date")
        w = E.select_winner(ev, self.facts.labels_table, self.s.min_scored_weeks, by=["holdout_weeks"])
        return w.select("holdout_weeks", F.lit(self.s.as_of).alias("sweep_run_date"),
                        *[c for c in w.columns if c != "holdout_weeks"])


def _replaced(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the newest version of a stored table and return it as stored."""
    table = VersionedTable(df.sparkSession, f"{new_run_dir(df.sparkSession, 'forecasts')}/{name}", df.schema)
    table.write(df, ["sku"])
    return table.read()


# -- jobs of (spark, data_dir) ----------------------------------------------------

def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible weekly rows up to the evaluation holdout cutoff."""
    f = SalesFacts(spark, data_dir)
    return FC.training_split(f.weekly_table, f.settings.holdout_weeks)


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive baseline vintage at the evaluation holdout."""
    path = f"{new_run_dir(spark, 'vintages')}/forecast_vintages"
    write_vintage(_runs(spark, data_dir).naive(ForecastSettings().holdout_weeks), path)
    return read_vintages(spark, path)


def union_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive vintage stacked with every landed vintage."""
    return _runs(spark, data_dir).evaluation.forecasts


def capped_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked forecasts clamped to the SKU's output ceiling."""
    return _runs(spark, data_dir).evaluation.capped


def latest_forecast_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's newest capped vintage."""
    return _runs(spark, data_dir).evaluation.latest


def score_forecast_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest forecasts scored against winsorized, mostly in-stock actuals."""
    return _runs(spark, data_dir).evaluation.scored


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and SKU accuracy over the holdout."""
    return _runs(spark, data_dir).evaluation.evaluation


def select_model_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's selected model against the naive baseline."""
    return _replaced(_runs(spark, data_dir).evaluation.winners, "winners")


def volume_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter of scored volume for each SKU's leader."""
    return E.volume_quartiles(_runs(spark, data_dir).evaluation.leaders)


def chosen_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production model per forecast SKU: stored winner, else the fallback."""
    return _runs(spark, data_dir).production.choice


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen model's ten-week order-window totals."""
    return _runs(spark, data_dir).production.window_totals


def bootstrap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-week totals for recently selling SKUs without forecasts."""
    return _runs(spark, data_dir).production.bootstrap_totals


def sku_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sale date and out-of-stock days per SKU."""
    return D.sku_context(SalesFacts(spark, data_dir).daily_table)


def model_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreement between the models' window totals per SKU."""
    return _runs(spark, data_dir).production.divergence


def base_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and bootstrap totals enriched per SKU."""
    return _runs(spark, data_dir).production.base_demand


def merge_variant_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final base-demand table with listed variants merged."""
    return _replaced(_runs(spark, data_dir).production.demand, "demand")


def forecast_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table of actuals and latest forecasts per model."""
    return _runs(spark, data_dir).production.display


def naive_production_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-week base demand from the naive model alone, every SKU on the fallback."""
    f = SalesFacts(spark, data_dir)
    s = f.settings
    weekly = f.weekly_table
    latest = FC.cap_forecasts(naive_vintage(weekly, s, 0, s.as_of), weekly, s.output_cap_multiple)
    empty_winners = spark.createDataFrame([], "sku string, selected_model string")
    choice = D.choose_model(latest, empty_winners, s.fallback_model)
    return D.window_totals(latest, choice, s.horizon_weeks)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner sales categories and stock statuses outside their accepted lists."""
    runs = _runs(spark, data_dir)
    w = Q.check_accepted_values(runs.evaluation.winners, "sales_category", list(E.SALES_CATEGORIES.values()))
    m = Q.check_accepted_values(runs.facts.source("stock_metrics"), "sku_status", ["active", "draft", "archived"])
    return w.select(F.lit("winners").alias("table_name"), F.lit("sales_category").alias("column_name"),
                    "value", F.col("n_rows").cast("long").alias("n_rows")).unionByName(
        m.select(F.lit("stock_metrics").alias("table_name"), F.lit("sku_status").alias("column_name"),
                 "value", F.col("n_rows").cast("long").alias("n_rows")))


def check_monday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-start dates that are not Mondays in weekly facts and landed vintages."""
    f = SalesFacts(spark, data_dir)
    v = f.source("forecast_vintages")
    parts = [("weekly", "week_start", f.weekly_table), ("forecast_vintages", "forecast_week_start", v),
             ("forecast_vintages", "train_end_week", v)]
    out = None
    for table, col, df in parts:
        p = Q.check_week_start(df, col).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                               "week_date", F.col("n_rows").cast("long").alias("n_rows"))
        out = p if out is None else out.unionByName(p)
    return out


def sweep_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows for holdouts 8 to 15 (naive refits plus landed vintages)."""
    return _replaced(StoredSweep(SalesFacts(spark, data_dir)).evaluation, "sweep_evaluation")


def sweep_model_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holdout, SKUs won and share of volume per selected model."""
    return E.model_shares(StoredSweep(SalesFacts(spark, data_dir)).winners)


def forecastability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holdout, mean winner extreme rate, hard-SKU share and always-hard SKUs."""
    return E.forecastability(StoredSweep(SalesFacts(spark, data_dir)).winners)
