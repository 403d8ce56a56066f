"""Facts build: order lines -> labels -> daily facts -> weekly facts, plus checks.

:class:`SalesFacts` holds the lazy DataFrames of one build; nothing runs until
a result is written or collected.  Module-level functions take
``(spark, data_dir)`` and return one stage's DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skucast.config import BusinessRules, ForecastSettings
from skucast.operators import labels as L
from skucast.operators import orders as O
from skucast.operators import quality as Q
from skucast.operators import series as S
from skucast.operators.inventory import stockout_days as _stockout_days
from skucast.session import materialize, new_run_dir, put_down
from skucast.sources.tables import read_source
from skucast.sources.writers import write_table


class SalesFacts:
    """Lazy stages of the facts build over one source folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rules: BusinessRules | None = None,
        settings: ForecastSettings | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules or BusinessRules()
        self.settings = settings or ForecastSettings()

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    # -- order lines -------------------------------------------------------
    @cached_property
    def normalized_lines(self) -> DataFrame:
        return O.normalize_orders(self.source("order_line_items"), self.rules)

    @cached_property
    def clean_lines(self) -> DataFrame:
        return O.exclude_orders(self.normalized_lines, self.rules)

    @cached_property
    def demand_lines(self) -> DataFrame:
        return O.exclude_non_demand(self.clean_lines, self.rules)

    @cached_property
    def scoped_lines(self) -> DataFrame:
        return O.scope_filter(self.demand_lines, self.labels, self.rules)

    # -- labels ------------------------------------------------------------
    @cached_property
    def categories(self) -> DataFrame:
        return L.dedup_categories(self.source("product_categories"), self.rules)

    @cached_property
    def brand_keys(self) -> DataFrame:
        return L.brand_category_keys(self.categories)

    @cached_property
    def pack_sizes(self) -> DataFrame:
        return L.pack_sizes(self.normalized_lines)

    @cached_property
    def labels(self) -> DataFrame:
        return L.sku_labels(self.clean_lines, self.brand_keys)

    # -- stock-outs ---------------------------------------------------------
    @cached_property
    def stockouts(self) -> DataFrame:
        return _stockout_days(self.source("stock_metrics"), self.rules)

    # -- daily -------------------------------------------------------------
    @cached_property
    def daily_sales(self) -> DataFrame:
        return O.scope_filter(S.daily_sales(self.demand_lines), self.labels, self.rules)

    @cached_property
    def calendar(self) -> DataFrame:
        return S.fill_calendar(self.daily_sales)

    @cached_property
    def flagged_days(self) -> DataFrame:
        return S.flagged_calendar(self.daily_sales, self.stockouts, self.settings.launch_weeks)

    @cached_property
    def daily(self) -> DataFrame:
        return S.impute_censored(self.flagged_days)

    # -- weekly ------------------------------------------------------------
    @cached_property
    def complete_weeks(self) -> DataFrame:
        return S.weekly_rollup(self.daily)

    @cached_property
    def winsor_refs(self) -> DataFrame:
        s = self.settings
        return S.reference_quantile(
            self.complete_weeks, s.winsor_ref_exclude_weeks, s.scoring_max_low_stock_days,
            s.input_winsor_multiple,
        )

    @cached_property
    def approx_winsor_refs(self) -> DataFrame:
        s = self.settings
        return S.approx_reference_quantile(
            self.complete_weeks, s.winsor_ref_exclude_weeks, s.scoring_max_low_stock_days,
            s.input_winsor_multiple,
        )

    @cached_property
    def winsorized(self) -> DataFrame:
        return S.winsorize(self.complete_weeks, self.winsor_refs)

    @cached_property
    def weekly(self) -> DataFrame:
        s = self.settings
        return S.flag_eligibility(self.winsorized, s.min_history_weeks, s.activity_window_weeks)

    # -- materialized facts ----------------------------------------------------
    # Forecast runs read the facts many times (training split, caps, scoring,
    # display); checkpointing them once keeps those plans short and lets a lost
    # executor re-read the facts instead of recomputing them from raw lines.
    @cached_property
    def sku_days(self) -> DataFrame:
        """What labels and daily facts need of the cleaned lines, as one stored row per SKU and order date.

        Order lines are collapsed once for both, however often the days are read.
        """
        demand = F.when(O.demand_exclusions(self.rules, keep_nulls=False), F.col("net_qty"))
        # Lines are sorted for this grouping: by date first, since SKUs are long and begin alike, and without unused columns.
        lines = self.clean_lines.select("order_date", "sku", demand.alias("net_qty"), L.label_line().alias("latest"))
        return put_down(lines.groupBy("order_date", "sku").agg(
            F.sum("net_qty").alias("net_qty"), F.max("latest").alias("latest")), "sku-days")

    def labels_of_days(self) -> DataFrame:
        return L.sku_labels(self.sku_days.select("sku", "latest.*"), self.brand_keys)

    def daily_of_days(self, labels: DataFrame) -> DataFrame:
        sold = self.sku_days.filter("net_qty is not null").select("sku", F.col("order_date").alias("sales_date"), "net_qty")
        scoped = O.scope_filter(sold, labels, self.rules)
        return S.impute_censored(S.flagged_calendar(scoped, self.stockouts, self.settings.launch_weeks))

    @cached_property
    def labels_table(self) -> DataFrame:
        return materialize(self.labels_of_days())

    @cached_property
    def daily_table(self) -> DataFrame:
        return materialize(self.daily_of_days(self.labels_table))

    @cached_property
    def weekly_table(self) -> DataFrame:
        s = self.settings
        weeks = S.weekly_rollup(self.daily_table)
        refs = S.reference_quantile(weeks, s.winsor_ref_exclude_weeks, s.scoring_max_low_stock_days,
                                    s.input_winsor_multiple)
        return materialize(
            S.flag_eligibility(S.winsorize(weeks, refs), s.min_history_weeks, s.activity_window_weeks)
        )


# -- data tests -------------------------------------------------------------

NON_BLOCKING_CHECKS = frozenset({"non_negative"})


def quality_report(daily: DataFrame, weekly: DataFrame, stockouts: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per data test with its violation count, passing or not."""
    parts = []

    def add(check: str, table: str, column: str, violations: DataFrame, count_expr=None):
        n = violations.agg((count_expr if count_expr is not None else F.count(F.lit(1))).cast("long").alias("n"))
        parts.append(n.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                              F.lit(column).alias("column_name"),
                              F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_violations")))

    add("unique", "daily", "sku,sales_date", Q.check_unique(daily, ["sku", "sales_date"]))
    add("unique", "weekly", "sku,week_start", Q.check_unique(weekly, ["sku", "week_start"]))
    add("unique", "stockouts", "sku,inventory_date", Q.check_unique(stockouts, ["sku", "inventory_date"]))
    add("unique", "labels", "sku", Q.check_unique(labels, ["sku"]))
    for table, df, cols in (("daily", daily, ["sku", "sales_date"]), ("weekly", weekly, ["sku", "week_start"]),
                            ("labels", labels, ["sku"])):
        for c in cols:
            add("not_null", table, c, df.filter(F.col(c).isNull()))
    add("no_gaps", "daily", "sales_date", Q.check_no_gaps(daily, "sku", "sales_date", 1))
    add("no_gaps", "weekly", "week_start", Q.check_no_gaps(weekly, "sku", "week_start", 7))
    add("non_negative", "daily", "net_qty_unconstrained", Q.check_non_negative(daily, "net_qty_unconstrained"))
    add("non_negative", "weekly", "net_qty_unconstrained", Q.check_non_negative(weekly, "net_qty_unconstrained"))
    add("monday_start", "weekly", "week_start", Q.check_week_start(weekly, "week_start"), F.sum("n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("n_violations") == 0)


class DataTestFailure(RuntimeError):
    """A blocking data test failed; later writes of the run are skipped.  ``failures`` names the tests."""

    def __init__(self, failures: list[tuple]):
        super().__init__(f"blocking data tests failed: {failures}")
        self.failures = failures


class FactsBuild:
    """Written outputs of one facts build."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/{name}")

    @property
    def labels(self) -> DataFrame:
        return self.table("labels")

    @property
    def daily(self) -> DataFrame:
        return self.table("daily_facts")

    @property
    def weekly(self) -> DataFrame:
        return self.table("weekly_facts")

    @property
    def report(self) -> DataFrame:
        return self.table("data_tests")

    def failed_checks(self) -> list[tuple[str, str, str]]:
        rows = self.report.filter(~F.col("passed")).select("check_name", "table_name", "column_name").collect()
        return [tuple(r) for r in rows]

    def blocking_failures(self) -> list[tuple[str, str, str]]:
        return [f for f in self.failed_checks() if f[0] not in NON_BLOCKING_CHECKS]


def run_facts_build(facts: SalesFacts, out_dir: str) -> FactsBuild:
    """Write labels, daily and weekly facts (each replaced whole) and the data-test report.

    Writing daily facts first and reading them back for the weekly stage cuts
    the lineage: a lost executor later re-reads the written table instead of
    recomputing from raw order lines.
    """
    spark = facts.spark
    out = FactsBuild(spark, out_dir)
    write_table(facts.labels_of_days(), f"{out.out_dir}/labels", ["sku"])
    write_table(facts.daily_of_days(out.labels), f"{out.out_dir}/daily_facts", ["sku", "sales_date"])
    write_table(facts.stockouts, f"{out.out_dir}/stockouts", ["sku", "inventory_date"])
    daily = out.daily
    weekly = weekly_from_daily(daily, facts.settings)
    write_table(weekly, f"{out.out_dir}/weekly_facts", ["sku", "week_start"])
    report = quality_report(out.daily, out.weekly, out.table("stockouts"), out.labels)
    write_table(report.coalesce(1), f"{out.out_dir}/data_tests")
    failed = len(out.blocking_failures())
    status = spark.createDataFrame([("failed" if failed else "passed", failed)], "status string, n_failed_tests int")
    write_table(status, f"{out.out_dir}/run_status")
    return out


def weekly_from_daily(daily: DataFrame, s: ForecastSettings) -> DataFrame:
    """Weekly facts from daily ones: rolled up, capped and flagged."""
    weeks = S.weekly_rollup(daily)
    refs = S.reference_quantile(weeks, s.winsor_ref_exclude_weeks, s.scoring_max_low_stock_days,
                                s.input_winsor_multiple)
    return S.flag_eligibility(S.winsorize(weeks, refs), s.min_history_weeks, s.activity_window_weeks)


def _stored(df: DataFrame, name: str, sort_by: list[str]) -> DataFrame:
    """Write a table of this run and return it as written."""
    path = f"{new_run_dir(df.sparkSession, 'facts')}/{name}"
    write_table(df, path, sort_by)
    return df.sparkSession.read.parquet(path)


# -- jobs of (spark, data_dir) -------------------------------------------------

def normalize_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines with re-deliveries collapsed and SKU prefix and titles normalized."""
    return SalesFacts(spark, data_dir).normalized_lines


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized lines passing the global exclusions."""
    return SalesFacts(spark, data_dir).clean_lines


def demand_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines passing the demand-only exclusions."""
    return SalesFacts(spark, data_dir).demand_lines


def scope_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lines whose SKU label lies in the forecasting scope."""
    return SalesFacts(spark, data_dir).scoped_lines


def dedup_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One brand and category row per aliased SKU."""
    return SalesFacts(spark, data_dir).categories


def brand_category_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand-category key per SKU."""
    return SalesFacts(spark, data_dir).brand_keys


def pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per carton for each distinct product title."""
    return SalesFacts(spark, data_dir).pack_sizes


def sku_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the one-row-per-SKU label table."""
    return SalesFacts(spark, data_dir).labels


def stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliased SKU-days that were out of stock."""
    return SalesFacts(spark, data_dir).stockouts


def daily_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped demand units per SKU and order date."""
    return SalesFacts(spark, data_dir).daily_sales


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series per SKU up to the global last sale date."""
    return SalesFacts(spark, data_dir).calendar


def flag_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days flagged as out of stock or in the launch window."""
    return SalesFacts(spark, data_dir).flagged_days


def impute_censored_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts with demand reconstructed on post-launch stock-out days."""
    return _stored(SalesFacts(spark, data_dir).daily, "daily_facts", ["sku", "sales_date"])


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete Monday weeks per SKU."""
    return SalesFacts(spark, data_dir).complete_weeks


def winsor_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-SKU p75 reference week and spike ceiling."""
    return SalesFacts(spark, data_dir).winsor_refs


def approx_winsor_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based per-SKU p75 reference week and spike ceiling."""
    return SalesFacts(spark, data_dir).approx_winsor_refs


def winsorize_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete weeks clipped at the spike ceiling."""
    return SalesFacts(spark, data_dir).winsorized


def weekly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorized weeks with history and activity eligibility flags."""
    f = SalesFacts(spark, data_dir)
    daily = _stored(f.daily, "daily_facts", ["sku", "sales_date"])
    return _stored(weekly_from_daily(daily, f.settings), "weekly_facts", ["sku", "week_start"])


def cap_units_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU, weekly units removed by the spike ceiling."""
    f = SalesFacts(spark, data_dir)
    return S.cap_units_removed(f.complete_weeks, f.winsorized)


def build_sales_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write labels, daily facts, weekly facts and the data-test report; return the weekly facts."""
    out = run_facts_build(SalesFacts(spark, data_dir), out_dir or new_run_dir(spark, "facts"))
    return out.weekly


def facts_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data tests over freshly built facts, one row per test."""
    out = run_facts_build(SalesFacts(spark, data_dir), new_run_dir(spark, "facts"))
    return out.report


# -- standalone checks ---------------------------------------------------------

def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in stock metrics, daily facts, weekly facts and stock-outs."""
    f = SalesFacts(spark, data_dir)
    specs = [
        ("stock_metrics", f.source("stock_metrics"), "snapshot_date"),
        ("daily", f.daily, "sales_date"),
        ("weekly", f.weekly, "week_start"),
        ("stockouts", f.stockouts, "inventory_date"),
    ]
    out = None
    for name, df, date_col in specs:
        part = Q.check_unique(df, ["sku", date_col]).select(
            F.lit(name).alias("table_name"), "sku", F.col(date_col).alias("key_date"),
            F.col("n_rows").cast("long").alias("n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def check_not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of key columns in raw lines, daily, weekly and labels."""
    f = SalesFacts(spark, data_dir)
    specs = [
        ("order_line_items", f.source("order_line_items"), ["sku", "order_date"]),
        ("daily", f.daily, ["sku", "sales_date"]),
        ("weekly", f.weekly, ["sku", "week_start"]),
        ("labels", f.labels, ["sku"]),
    ]
    out = None
    for name, df, cols in specs:
        part = Q.check_not_null(df, cols).select(F.lit(name).alias("table_name"), "column_name", "n_null")
        out = part if out is None else out.unionByName(part)
    return out


def check_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with gaps or repeats in daily facts, weekly facts and stock metrics."""
    f = SalesFacts(spark, data_dir)
    specs = [
        ("daily", f.daily, "sales_date", 1),
        ("weekly", f.weekly, "week_start", 7),
        ("stock_metrics", f.source("stock_metrics"), "snapshot_date", 1),
    ]
    out = None
    for name, df, date_col, step in specs:
        part = Q.check_no_gaps(df, "sku", date_col, step).select(
            F.lit(name).alias("table_name"), "sku", F.col("n_rows").cast("long").alias("n_rows"),
            "expected_rows")
        out = part if out is None else out.unionByName(part)
    return out


def check_non_negative_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and weeks with negative reconstructed demand."""
    f = SalesFacts(spark, data_dir)
    d = Q.check_non_negative(f.daily, "net_qty_unconstrained").select(
        F.lit("daily").alias("table_name"), "sku", F.col("sales_date").alias("period_start"),
        "net_qty_unconstrained")
    w = Q.check_non_negative(f.weekly, "net_qty_unconstrained").select(
        F.lit("weekly").alias("table_name"), "sku", F.col("week_start").alias("period_start"),
        "net_qty_unconstrained")
    return d.unionByName(w)
