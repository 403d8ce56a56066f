"""Series preparation: daily sales, gap-free calendar, stock-out flags,
censored-demand imputation, weekly rollup, spike ceiling and eligibility.

Every step after the daily aggregate is keyed by SKU, and each SKU holds at
most one row per calendar day, so windows partitioned by SKU are bounded by
the calendar length however skewed the raw order lines are.  Windows,
per-SKU aggregates and joins on ``sku`` reuse one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skucast.functions.columns import round_half_up, week_start


def daily_sales(lines: DataFrame) -> DataFrame:
    """Units per SKU and order date (returns subtract; every day with a line has a row)."""
    return lines.groupBy("sku", F.col("order_date").alias("sales_date")).agg(
        F.sum("net_qty").cast("long").alias("net_qty")
    )


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def calendar_days(
    sales: DataFrame, stockouts: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """Gap-free (sku, day) rows with raw units and, given stock-outs, the stock-out flag.

    Calendar rows (from each SKU's first sale to the global last sale date),
    sales rows and stock-out rows are stacked and summed per (sku, day), so
    gap filling and flagging are one aggregation instead of two joins.  The
    stack is hash-partitioned by ``sku`` into an explicit number of
    partitions: every later per-SKU window, weekly group and join on ``sku``
    reuses that partitioning, and adaptive execution does not merge these
    CPU-heavy partitions.  The global last date is a one-row aggregate.
    """
    span = sales.groupBy("sku").agg(F.min("sales_date").alias("_first"), F.max("sales_date").alias("_max"))
    last = span.agg(F.max("_max").alias("_last"))
    cal = span.crossJoin(F.broadcast(last)).select(
        "sku",
        F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("sales_date"),
        F.lit(0).cast("long").alias("_units"),
        F.lit(True).alias("_cal"),
        F.lit(False).alias("_oos"),
    )
    parts = [cal, sales.select("sku", "sales_date", F.col("net_qty").cast("long").alias("_units"),
                               F.lit(False).alias("_cal"), F.lit(False).alias("_oos"))]
    if stockouts is not None:
        parts.append(stockouts.select("sku", F.col("inventory_date").alias("sales_date"),
                                      F.lit(0).cast("long").alias("_units"), F.lit(False).alias("_cal"),
                                      F.lit(True).alias("_oos")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    days = rows.repartition(_partitions(sales, partitions), "sku").groupBy("sku", "sales_date").agg(
        F.sum("_units").cast("long").alias("net_qty_raw"),
        F.bool_or("_cal").alias("_in_calendar"),
        F.bool_or("_oos").alias("is_low_stock"),
    )
    return days.filter(F.col("_in_calendar")).drop("_in_calendar")


def fill_calendar(sales: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per SKU and day from its first sale to the global last sale date (0 when no sale)."""
    return calendar_days(sales, None, partitions).select("sku", "sales_date", "net_qty_raw")


def launch_window(days: DataFrame, launch_weeks: int = 12) -> DataFrame:
    """Add ``in_launch_window``: earlier than the SKU's first day + 7 * launch_weeks days."""
    by_sku = Window.partitionBy("sku")
    return days.withColumn(
        "in_launch_window",
        F.col("sales_date") < F.date_add(F.min("sales_date").over(by_sku), 7 * launch_weeks),
    )


def flagged_calendar(sales: DataFrame, stockouts: DataFrame, launch_weeks: int = 12,
                     partitions: int | None = None) -> DataFrame:
    """Gap-free days with both flags, from daily sales and stock-outs in one pass."""
    days = calendar_days(sales, stockouts, partitions)
    return launch_window(days, launch_weeks).select(
        "sku", "sales_date", "net_qty_raw", "is_low_stock", "in_launch_window"
    )


def flag_days(daily: DataFrame, stockouts: DataFrame, launch_weeks: int = 12) -> DataFrame:
    """Add ``is_low_stock`` (a stock-out row exists) and ``in_launch_window``
    (earlier than first sale + 7 * launch_weeks days) to calendar rows."""
    out_days = stockouts.select(
        "sku", F.col("inventory_date").alias("sales_date"), F.lit(True).alias("_oos")
    )
    flagged = daily.join(out_days, on=["sku", "sales_date"], how="left").withColumn(
        "is_low_stock", F.col("_oos").isNotNull()
    )
    return launch_window(flagged, launch_weeks).select(
        "sku", "sales_date", "net_qty_raw", "is_low_stock", "in_launch_window"
    )


def past_averages(in_stock: Column) -> tuple[Column, Column]:
    """Mean raw units of the 28 and of the 56 days before, over the days on which ``in_stock`` holds (0 when there are none)."""
    order = Window.partitionBy("sku").orderBy(F.unix_date("sales_date"))
    units = F.when(in_stock, F.col("net_qty_raw"))
    a28, a56 = (F.coalesce(F.avg(units).over(order.rangeBetween(-days, -1)), F.lit(0.0)) for days in (28, 56))
    return a28, a56


def impute_censored(daily: DataFrame) -> DataFrame:
    """Reconstruct demand on post-launch stock-out days.

    ``greatest(avg28, avg56, raw)`` where the averages are over the in-stock
    raw values of the 28 and 56 days before (0 when there are none).  Both
    frames share one ordering, so Spark evaluates them in a single Window
    node; imputed values never feed later days.
    """
    a28, a56 = past_averages(~F.col("is_low_stock"))
    raw = F.col("net_qty_raw").cast("double")
    return daily.select(
        "sku",
        "sales_date",
        "net_qty_raw",
        "is_low_stock",
        "in_launch_window",
        F.when(F.col("is_low_stock") & ~F.col("in_launch_window"), F.greatest(a28, a56, raw))
        .otherwise(raw)
        .alias("net_qty_unconstrained"),
    )


def weekly_rollup(daily: DataFrame) -> DataFrame:
    """Monday-week sums per SKU, keeping only weeks with all 7 days."""
    weeks = daily.groupBy("sku", week_start(F.col("sales_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("net_qty_raw").cast("long").alias("net_qty_raw"),
        F.sum("net_qty_unconstrained").alias("net_qty_unconstrained"),
        F.count_if("is_low_stock").cast("long").alias("low_stock_days"),
    )
    return weeks.filter(F.col("_days") == 7).drop("_days")


def reference_weeks(weekly: DataFrame, skip_weeks: int, max_low_stock_days: int) -> DataFrame:
    """Add ``_is_ref``: after the SKU's first ``skip_weeks`` weeks and mostly in stock."""
    by_week = Window.partitionBy("sku").orderBy("week_start")
    return weekly.withColumn(
        "_is_ref",
        (F.row_number().over(by_week) > skip_weeks) & (F.col("low_stock_days") <= max_low_stock_days),
    )


def reference_quantile(
    weekly: DataFrame, skip_weeks: int = 2, max_low_stock_days: int = 3, multiple: float = 3.0
) -> DataFrame:
    """Per-SKU p75 of reference weeks (exact: the ceil(0.75 n)-th smallest) and the ceiling.

    Reference weeks are those after the first ``skip_weeks`` with at most
    ``max_low_stock_days`` stock-out days.  A p75 of 0 or no reference weeks
    gives null (no ceiling).  Both windows cluster on ``sku``, so this adds
    sorts but no shuffle on top of the weekly partitioning.
    """
    ref = reference_weeks(weekly, skip_weeks, max_low_stock_days)
    grp = Window.partitionBy("sku", "_is_ref")
    ranked = ref.withColumn(
        "_r", F.row_number().over(grp.orderBy("net_qty_unconstrained"))
    ).withColumn("_n", F.count(F.lit(1)).over(grp))
    target = F.floor((F.col("_n") * 3 + 3) / 4)
    picked = ranked.groupBy("sku").agg(
        F.max(F.when(F.col("_is_ref") & (F.col("_r") == target), F.col("net_qty_unconstrained"))).alias("_v")
    )
    p75 = F.when(F.col("_v") != 0, F.col("_v"))
    return picked.select("sku", p75.alias("ref_p75"), (p75 * F.lit(float(multiple))).alias("cap_qty"))


def approx_reference_quantile(
    weekly: DataFrame,
    skip_weeks: int = 2,
    max_low_stock_days: int = 3,
    multiple: float = 3.0,
    accuracy: int = 10000,
) -> DataFrame:
    """Like :func:`reference_quantile` with a mergeable quantile sketch.

    ``percentile_approx`` aggregates partially on each map task, so it never
    sorts a group; its rank error is at most n / accuracy.
    """
    ref = reference_weeks(weekly, skip_weeks, max_low_stock_days)
    picked = ref.groupBy("sku").agg(
        F.percentile_approx(
            F.when(F.col("_is_ref"), F.col("net_qty_unconstrained")), 0.75, accuracy
        ).alias("_v")
    )
    p75 = F.when(F.col("_v") != 0, F.col("_v"))
    return picked.select("sku", p75.alias("ref_p75"), (p75 * F.lit(float(multiple))).alias("cap_qty"))


def winsorize(weekly: DataFrame, refs: DataFrame) -> DataFrame:
    """Clip every week's unconstrained demand at the SKU's (unrounded) ceiling."""
    j = weekly.join(refs, on="sku", how="left")
    cap = F.col("cap_qty")
    return j.select(
        "sku",
        "week_start",
        "net_qty_raw",
        round_half_up(cap, 1).alias("winsor_cap_qty"),
        round_half_up(F.col("ref_p75"), 1).alias("winsor_ref_p75"),
        F.when(cap.isNotNull(), F.least(F.col("net_qty_unconstrained"), cap))
        .otherwise(F.col("net_qty_unconstrained"))
        .alias("net_qty_unconstrained"),
        "low_stock_days",
    )


def flag_eligibility(weekly: DataFrame, min_weeks: int = 4, active_weeks: int = 9) -> DataFrame:
    """``has_min_history`` (at least ``min_weeks`` complete weeks) and ``is_active``
    (a week with raw sales later than the global last week - ``active_weeks`` weeks)."""
    last = weekly.agg(F.max("week_start").alias("_max_week"))
    by_sku = Window.partitionBy("sku")
    recent_sale = (F.col("net_qty_raw") > 0) & (
        F.col("week_start") > F.date_sub(F.col("_max_week"), 7 * active_weeks)
    )
    return weekly.crossJoin(F.broadcast(last)).select(
        *weekly.columns,
        (F.count(F.lit(1)).over(by_sku) >= min_weeks).alias("has_min_history"),
        F.coalesce(F.max(recent_sale).over(by_sku), F.lit(False)).alias("is_active"),
    )


def cap_units_removed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per SKU, units of reconstructed weekly demand removed by the ceiling."""
    b = before.select("sku", "week_start", F.col("net_qty_unconstrained").alias("_b"))
    a = after.select("sku", "week_start", F.col("net_qty_unconstrained").alias("_a"))
    per_sku = b.join(a, on=["sku", "week_start"]).groupBy("sku").agg(
        F.sum("_b").alias("units_before"),
        F.sum("_a").alias("units_after"),
        F.count_if(F.col("_a") < F.col("_b")).cast("long").alias("n_capped_weeks"),
    )
    return per_sku.select(
        "sku",
        "units_before",
        "units_after",
        "n_capped_weeks",
        F.when(
            F.col("units_before") > 0,
            (F.col("units_before") - F.col("units_after")) / F.col("units_before"),
        ).alias("removed_share"),
    )
