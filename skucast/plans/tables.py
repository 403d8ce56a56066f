"""Table maintenance: label refresh and upsert, forecast vintages and winner history.

Labels, winners and history are :class:`VersionedTable` s: a change is written
as a new version and becomes current only once fully written.  Forecast
vintages are partitioned by run date and replaced one date at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skucast.config import BusinessRules
from skucast.operators import labels as L
from skucast.operators import orders as O
from skucast.sources.tables import FORECASTS, LABEL_COLUMNS
from skucast.sources.writers import VersionedTable, is_empty, read_dated, write_dated

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("_extracted_unit_conversion", T.LongType()),
        T.StructField("brand_category_key", T.StringType()),
        T.StructField("last_updated_at", T.TimestampType()),
    ]
)

WINNERS_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("selected_model", T.StringType()),
        T.StructField("total_actual", T.DoubleType()),
        T.StructField("sales_category", T.StringType()),
        T.StructField("winner_extreme_weeks", T.LongType()),
        T.StructField("naive_extreme_weeks", T.LongType()),
        T.StructField("n_weeks_scored", T.LongType()),
        T.StructField("winner_total_err", T.DoubleType()),
        T.StructField("naive_total_err", T.DoubleType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [T.StructField("evaluation_run_date", T.DateType()), T.StructField("holdout_weeks", T.LongType())]
    + WINNERS_SCHEMA.fields
)


def labels_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, LABELS_SCHEMA)


def upsert_labels(table: VersionedTable, updates: DataFrame) -> int:
    """Write ``stored`` with ``updates`` merged by SKU as a new version."""
    merged = L.upsert(table.read(), updates.select(*LABEL_COLUMNS), "sku")
    return table.write(merged, ["sku"])


def refresh_labels(
    table: VersionedTable,
    raw_lines: DataFrame,
    raw_categories: DataFrame,
    rules: BusinessRules | None = None,
) -> int | None:
    """Incremental label refresh from lines newer than the stored high-water mark.

    The mark is one value, read with a single-row aggregate; the line filter
    is then a literal the Parquet scan pushes down, so only new row groups
    are read.  Filtering versions before collapsing re-deliveries is exact:
    a line's newest version is newer than the mark exactly when some version
    is.  Returns the new version, or None when there is nothing newer.
    """
    rules = rules or BusinessRules()
    mark = table.read().agg(F.max("last_updated_at")).collect()[0][0]
    newer = raw_lines if mark is None else raw_lines.filter(F.col("last_updated_at") > F.lit(mark))
    clean = O.exclude_orders(O.normalize_orders(newer, rules), rules)
    if is_empty(clean):
        return None
    keys = L.brand_category_keys(L.dedup_categories(raw_categories, rules))
    return upsert_labels(table, L.sku_labels(clean, keys))


def write_vintage(vintage: DataFrame, path: str) -> None:
    """Replace the run date's rows of each model in the vintage; an empty vintage aborts.

    The table is partitioned by model and run date, so one model's rerun
    never touches another model's vintage of the same day.
    """
    write_dated(vintage.select(*[f.name for f in FORECASTS.fields]), path, ["model_name", "forecast_run_date"])


def read_vintages(spark: SparkSession, path: str) -> DataFrame:
    return read_dated(spark, path, FORECASTS)


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, HISTORY_SCHEMA)


def snapshot_winners(history: VersionedTable, winners: DataFrame, run_date: dt.date, holdout_weeks: int) -> int:
    """Replace the run date's history rows (whatever their holdout) with ``winners``."""
    snap = winners.select(
        F.lit(run_date).alias("evaluation_run_date"),
        F.lit(int(holdout_weeks)).cast("long").alias("holdout_weeks"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in WINNERS_SCHEMA.fields],
    )
    kept = history.read().filter(F.col("evaluation_run_date") != F.lit(run_date))
    return history.write(kept.unionByName(snap), ["evaluation_run_date", "sku"])
