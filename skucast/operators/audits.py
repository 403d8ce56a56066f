"""How far the demand reconstruction and the spike ceiling can be trusted, measured on sales that are known.

Arrays and windows here hold one SKU's days or weeks, so the calendar bounds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skucast.functions.columns import week_start
from skucast.functions.ordering import ntile_column, ordered_positions
from skucast.operators.series import past_averages, reference_weeks


def unrecorded_stockouts(daily: DataFrame, recorded: DataFrame, max_chance: float = 0.001, prior_days: int = 56) -> DataFrame:
    """Runs of days without sales or stock record that are too long to be chance, and the demand they hide.

    ``recorded`` holds the (sku, sales_date) pairs with a stock record.  The chance
    of a run comes from the share of days without sales among the in-stock days
    before it, one such day added.  SKUs that never sell again are discontinued
    rather than out of stock, so their last run is left out.  Hidden units are
    what the stock-out reconstruction gives once all listed runs count as
    stock-outs; the launch window hides nothing.
    """
    by_sku = Window.partitionBy("sku")
    by_day = by_sku.orderBy(F.unix_date("sales_date"))
    before = by_day.rangeBetween(-prior_days, -1)
    sold, low, silent = F.col("net_qty_raw") > 0, F.col("is_low_stock"), F.col("silent")
    marks = recorded.select("sku", "sales_date").distinct().withColumn("has_record", F.lit(True))
    days = daily.drop("net_qty_unconstrained").join(marks, ["sku", "sales_date"], "left").withColumn(
        "silent", ~sold & F.col("has_record").isNull())
    # Days that aren't silent number the runs: no such day lies within one.
    days = days.select(
        "*", F.count_if(~silent).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.struct(F.count_if(~low).over(before).alias("n"), F.count_if(~low & ~sold).over(before).alias("idle")).alias("prior"),
        F.max(F.when(sold, F.col("sales_date"))).over(by_sku).alias("last_sale"))
    run = Window.partitionBy("sku", "run", "silent")
    days = days.select(
        "*", F.min("sales_date").over(run).alias("start_date"), F.max("sales_date").over(run).alias("end_date"),
        F.count("*").over(run).alias("n_days"), F.min_by("prior", "sales_date").over(run).alias("first_prior"))
    share = (F.col("first_prior.idle") + 1) / (F.col("first_prior.n") + 1)
    days = days.withColumn("chance", F.round(F.pow(share, F.col("n_days")), 6)).withColumn(
        "listed", silent & (F.col("chance") < max_chance) & F.coalesce(F.col("last_sale") > F.col("end_date"), F.lit(False)))
    demand = F.greatest(*past_averages(~low & ~F.col("listed")), F.col("net_qty_raw").cast("double"))
    hidden = F.when(F.col("in_launch_window"), 0.0).otherwise(demand - F.col("net_qty_raw"))
    return days.withColumn("hidden", hidden).filter("listed").groupBy("sku", "start_date", "end_date", "n_days", "chance").agg(
        F.sum("hidden").alias("hidden_units"))


def imputation_accuracy(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """How near the stock-out reconstruction comes to weeks whose sales are known, by brand-category and rule.

    Each complete week in stock and past the launch is hidden on its own, as if
    nothing had been sold, and estimated from the days before it.  A day's
    average is that of its usual window less the hidden days before it, so all
    weeks are tested in one pass.
    """
    by_day = Window.partitionBy("sku").orderBy(F.unix_date("sales_date"))
    in_week = Window.partitionBy("sku", "week").orderBy("sales_date").rowsBetween(Window.unboundedPreceding, -1)
    raw, in_stock = F.col("net_qty_raw"), ~F.col("is_low_stock")

    def average(days: int) -> Column:
        window = by_day.rangeBetween(-days, -1)

        def visible(value: Column) -> Column:
            value = F.when(in_stock, value)
            return F.coalesce(F.sum(value).over(window), F.lit(0)) - F.coalesce(F.sum(value).over(in_week), F.lit(0))

        return F.greatest(F.coalesce(F.try_divide(visible(raw), visible(F.lit(1))), F.lit(0.0)), F.lit(0.0))

    rules = {"greatest": F.greatest("a28", "a56"), "28 days": F.col("a28"), "56 days": F.col("a56")}
    days = daily.withColumn("week", week_start(F.col("sales_date"))).select("*", average(28).alias("a28"), average(56).alias("a56"))
    weeks = days.groupBy("sku", "week").agg(
        F.count("*").alias("n"), F.bool_or(F.col("is_low_stock") | F.col("in_launch_window")).alias("unfit"), F.sum(raw).alias("actual"),
        *[F.sum(estimate).alias(rule) for rule, estimate in rules.items()]).filter("n = 7 and not unfit")
    sums = weeks.join(labels.select("sku", "brand_category_key"), "sku").groupBy("brand_category_key").agg(
        F.count("*").alias("n_weeks"), F.sum("actual").alias("actual_units"),
        *[F.struct(F.lit(rule).alias("rule"), F.sum(rule).alias("estimated_units"), F.sum(F.abs(F.col(rule) - F.col("actual"))).alias("missed")).alias(rule)
          for rule in rules])
    actual = F.col("actual_units")
    return sums.select("brand_category_key", "n_weeks", "actual_units", F.inline(F.array(*[F.col(rule) for rule in rules]))).select(
        "brand_category_key", "rule", "n_weeks", "actual_units", "estimated_units",
        F.when(actual > 0, F.col("estimated_units") / actual - 1).alias("bias"), F.when(actual > 0, F.col("missed") / actual).alias("wape"))


def spike_ceiling_comparison(weekly: DataFrame, test_weeks: int = 10, min_weeks: int = 4, skip_weeks: int = 2,
                             max_low_stock_days: int = 3, multiple: float = 3.0, window_weeks: int = 4) -> DataFrame:
    """Units that ceilings on the median, p75 or largest week remove, and what each does to the forecast error.

    ``weekly`` holds uncapped complete weeks.  The last ``test_weeks`` are held
    out; ceilings and the forecast, a mean of the last weeks under the ceiling,
    come from the weeks before.  Errors are against uncapped demand.
    """
    last = weekly.agg(F.max("week_start").alias("last"))
    train = F.col("week_start") <= F.date_sub("last", 7 * test_weeks)
    demand = F.col("net_qty_unconstrained")
    weeks = reference_weeks(weekly.crossJoin(F.broadcast(last)), skip_weeks, max_low_stock_days)
    skus = weeks.groupBy("sku").agg(
        F.array_sort(F.collect_list(F.when(train, F.struct("week_start", demand.alias("units"))))).alias("history"),
        F.array_sort(F.collect_list(F.when(train & F.col("_is_ref"), demand))).alias("reference_weeks"),
        F.collect_list(F.when(~train & (F.col("low_stock_days") <= max_low_stock_days), demand)).alias("tested"),
    ).filter(F.size("history") >= min_weeks)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    skus = skus.withColumn("units", total(F.col("history.units")))
    placed = ordered_positions(skus, [F.col("units").desc(), F.col("sku").asc_nulls_first()])
    n = F.size("reference_weeks")
    places = {"median": F.ceil(n / 2), "p75": F.ceil(n * 3 / 4), "max": n}
    picked = {name: F.get("reference_weeks", (place - 1).cast("int")) for name, place in places.items()} | {"none": F.lit(None).cast("double")}
    ceilings = F.array(*[F.struct(F.lit(name).alias("reference"), (F.nullif(value, F.lit(0.0)) * multiple).alias("ceiling"))
                         for name, value in picked.items()])
    each = placed.select("*", ntile_column(F.col("_pos"), F.col("_n"), 4).alias("size_quarter"), F.inline(ceilings))
    # least() passes over a missing ceiling.
    each = each.withColumn("capped", F.transform("history.units", lambda units: F.least(units, F.col("ceiling"))))
    each = each.withColumn("forecast", total(F.slice("capped", -window_weeks, window_weeks)) / window_weeks)
    missed = total(F.transform("tested", lambda units: F.abs(F.col("forecast") - units)))
    before, sold = F.sum("units"), F.sum(total(F.col("tested")))
    return each.groupBy("reference", "size_quarter").agg(
        F.count("*").alias("n_skus"), F.count_if(F.col("ceiling").isNull()).alias("n_without_ceiling"),
        F.when(before > 0, F.sum(F.col("units") - total(F.col("capped"))) / before).alias("removed_share"),
        F.when(sold > 0, F.sum(missed) / sold).alias("wape"))
