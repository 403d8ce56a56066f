"""Sales facts kept current from new order lines, without reading all old ones again.

Arrived lines are compared with their stored versions.  The differences move the
stored daily sums, up or down, and pick new labels; only then are daily and weekly
facts made anew, from one row for each SKU and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skucast.config import BusinessRules, ForecastSettings
from skucast.operators import labels as L
from skucast.operators import orders as O
from skucast.operators import series as S
from skucast.plans.facts import weekly_from_daily
from skucast.session import materialize, put_down
from skucast.sources.tables import ORDER_LINE_COLUMNS, ORDER_LINE_ITEMS
from skucast.sources.writers import VersionedTable, is_empty

LINES_SCHEMA = T.StructType([*[ORDER_LINE_ITEMS[c] for c in ORDER_LINE_COLUMNS], T.StructField("v", T.IntegerType()), T.StructField("part", T.LongType())])
SALES_SCHEMA = "sku string, sales_date date, net_qty long, n_lines long"
TITLES_SCHEMA = "sku string, order_date date, last_updated_at timestamp, product_title string, sku_variant_title string"
DAILY_SCHEMA = ("sku string, sales_date date, net_qty_raw long, is_low_stock boolean, in_launch_window boolean, "
                "net_qty_unconstrained double")
WEEKLY_SCHEMA = ("sku string, week_start date, net_qty_raw long, winsor_cap_qty double, winsor_ref_p75 double, "
                 "net_qty_unconstrained double, low_stock_days long, has_min_history boolean, is_active boolean")
CHANGES_SCHEMA = ("sku string, week_start date, old_qty_raw long, new_qty_raw long, old_demand double, new_demand double, "
                  "cause string")


def changed_weeks(before: DataFrame, after: DataFrame, last_week: dt.date | None, tolerance: float = 0.001) -> DataFrame:
    """Weeks up to ``last_week`` (None: the newest of ``before``) whose facts differ, and whether sales did or only their reconstruction."""
    keys = ["sku", "week_start"]
    old, new = (weeks.select(*keys, F.col("net_qty_raw").alias(f"{age}_qty_raw"), F.col("net_qty_unconstrained").alias(f"{age}_demand"))
                for weeks, age in ((before, "old"), (after, "new")))
    published = before.agg(F.coalesce(F.lit(last_week).cast("date"), F.max("week_start")).alias("last_week"))
    sold = ~F.col("old_qty_raw").eqNullSafe(F.col("new_qty_raw"))
    return (old.join(new, keys, "full").crossJoin(F.broadcast(published)).filter("week_start <= last_week")
            .filter(sold | (F.abs(F.col("new_demand") - F.col("old_demand")) > tolerance))
            .select(*keys, "old_qty_raw", "new_qty_raw", "old_demand", "new_demand", F.when(sold, "sales").otherwise("reconstruction").alias("cause")))


class MaintainedFacts:
    """Labels, daily and weekly facts in ``warehouse`` that equal a full build over all lines taken in so far.

    Lines may arrive in any order and more than once.  Every refresh writes its
    tables under one new version number, the list of changed weeks last: that list
    commits the refresh, so one that broke off is never read.  One writer at a time.

    Lines lie in parts of ``part_ids`` consecutive ids.  As ids rise with time, a
    refresh reads few parts, however old the orders are that it corrects.
    """

    def __init__(self, spark: SparkSession, warehouse: str, rules: BusinessRules | None = None,
                 settings: ForecastSettings | None = None, part_ids: int = 10_000_000):
        self.spark, self.part_ids = spark, part_ids
        self.rules, self.settings = rules or BusinessRules(), settings or ForecastSettings()
        self.lines_path = f"{warehouse}/order_lines"
        self._tables = {name: VersionedTable(spark, f"{warehouse}/{name}", T.StructType.fromDDL(schema)) for name, schema in {
            "sales": SALES_SCHEMA, "titles": TITLES_SCHEMA, "daily_facts": DAILY_SCHEMA, "weekly_facts": WEEKLY_SCHEMA,
            "changed_weeks": CHANGES_SCHEMA}.items()}
        self._tables["labels"] = VersionedTable(spark, f"{warehouse}/labels")

    @property
    def version(self) -> int:
        """The last refresh that was finished, 0 before the first."""
        return self._tables["changed_weeks"].current_version() or 0

    def table(self, name: str) -> DataFrame:
        """``labels``, ``daily_facts``, ``weekly_facts`` or ``changed_weeks`` as of the last finished refresh."""
        return self._tables[name].read(at_most=self.version)

    def _lines(self, version: int) -> DataFrame:
        """All stored versions of lines, as of a refresh."""
        if not version:
            return self.spark.createDataFrame([], LINES_SCHEMA)
        return self.spark.read.schema(LINES_SCHEMA).parquet(self.lines_path).filter(F.col("v") <= version)

    def _part(self) -> Column:
        return F.coalesce(F.floor(F.col("line_item_id") / self.part_ids), F.lit(-1)).cast("long")

    def refresh(self, arrived: DataFrame, categories: DataFrame, stockouts: DataFrame, last_week: dt.date | None = None) -> DataFrame:
        """Take in raw order lines; returns the already published weeks, up to ``last_week``, that changed.

        ``categories`` are the raw ones and ``stockouts`` the stock-out days, both whole.
        """
        done = self.version
        version = done + 1
        # Part numbers only: as many as there are parts, whatever the lines.
        parts = [r[0] for r in arrived.select(self._part().alias("part")).distinct().collect()]
        changes = put_down(O.line_changes(self._lines(done).filter(F.col("part").isin(parts)), arrived), "line-changes")
        # Later refreshes need nothing but what became current.
        (changes.filter("sign > 0").select(*ORDER_LINE_COLUMNS, self._part().alias("part")).hint("rebalance", "part")
         .write.mode("overwrite").partitionBy("part").parquet(f"{self.lines_path}/v={version}"))

        clean = O.exclude_orders(O.rename_lines(changes, self.rules), self.rules)
        titles = self._write("titles", self._titles(clean, version), version)
        labels = self._write("labels", L.sku_labels(titles, L.brand_category_keys(L.dedup_categories(categories, self.rules))), version)
        moved = O.exclude_non_demand(clean, self.rules).groupBy("sku", F.col("order_date").alias("sales_date")).agg(
            F.sum(F.col("sign") * F.col("net_qty")).alias("net_qty"), F.sum("sign").alias("n_lines"))
        sales = self.table("sales").unionByName(moved).groupBy("sku", "sales_date").agg(
            F.sum("net_qty").alias("net_qty"), F.sum("n_lines").alias("n_lines")).filter("n_lines <> 0")
        sales = self._write("sales", sales, version)

        scoped = O.scope_filter(sales, labels, self.rules)
        flagged = S.flagged_calendar(scoped, stockouts, self.settings.launch_weeks)
        daily = self._write("daily_facts", S.impute_censored(flagged), version)
        before = self.table("weekly_facts")
        weekly = self._write("weekly_facts", weekly_from_daily(daily, self.settings), version)
        return self._write("changed_weeks", changed_weeks(before, weekly, last_week), version)

    def _write(self, name: str, rows: DataFrame, version: int) -> DataFrame:
        self._tables[name].write(rows, rows.columns[:2], version)
        return self._tables[name].read(at_most=version)

    def _titles(self, changes: DataFrame, version: int) -> DataFrame:
        """Each SKU's latest clean line.

        A line that was the latest and no longer holds is mostly outdone by its
        own new version.  Only where it is not, as when it was cancelled, are the
        SKU's stored lines searched for the one before.
        """
        columns = T.StructType.fromDDL(TITLES_SCHEMA).names
        stored, line = self.table("titles"), L.label_line()
        sides = changes.groupBy("sku").agg(F.max(F.when(F.col("sign") > 0, line)).alias("added"), F.max(F.when(F.col("sign") < 0, line)).alias("gone"))
        lost = materialize(sides.join(stored.select("sku", line.alias("latest")), "sku").filter(
            (F.col("gone") >= F.col("latest")) & (F.col("added").isNull() | (F.col("added") < F.col("latest")))).select("sku"))
        found = stored.join(lost, "sku", "left_anti").unionByName(changes.filter("sign > 0").select(*columns))
        if not is_empty(lost):
            lines = self._lines(version)
            ids = O.rename_lines(lines, self.rules).join(lost, "sku", "left_semi").select("line_item_id").distinct()
            current = O.normalize_orders(lines.join(ids, "line_item_id", "left_semi"), self.rules)
            found = found.unionByName(O.exclude_orders(current, self.rules).join(lost, "sku", "left_semi").select(*columns))
        return found.groupBy("sku").agg(F.max(line).alias("latest")).select("sku", "latest.*")
