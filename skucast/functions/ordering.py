"""Distributed positions and NTILE over a global ordering.

A window without ``partitionBy`` moves every row to one task.  Here the
rows are range-partitioned and sorted by the ordering, the sorted result is
checkpointed (so partition contents are fixed even if an executor is lost),
and each row's position is its partition's offset plus its index inside the
partition.  Only one row per partition reaches the small offset table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skucast.session import materialize


def ordered_positions(df: DataFrame, order: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Add ``_pos`` (0-based position within the ``by`` group) and ``_n`` (group size)."""
    by_cols = [F.col(b).asc_nulls_first() for b in by]
    ordered = materialize(df.orderBy(*by_cols, *order))
    ids = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    placed = ids.join(F.broadcast(offsets), on="_pid").withColumn("_gpos", F.col("_off") + F.col("_local"))
    if by:
        starts = placed.groupBy(*by).agg(F.min("_gpos").alias("_start"), F.count(F.lit(1)).alias("_n"))
        placed = placed.join(starts, on=list(by)).withColumn("_pos", F.col("_gpos") - F.col("_start"))
    else:
        total = placed.agg(F.count(F.lit(1)).alias("_n"))
        placed = placed.crossJoin(F.broadcast(total)).withColumn("_pos", F.col("_gpos"))
    return placed.drop("_pid", "_mid", "_local", "_off", "_gpos", "_start")


def ntile_column(pos: Column, n: Column, tiles: int) -> Column:
    """NTILE from a 0-based position and the group size: consecutive groups whose
    sizes differ by at most one, larger groups first."""
    base = F.floor(n / tiles)
    rem = n - base * tiles
    big = rem * (base + 1)
    return F.when(pos < big, F.floor(pos / (base + 1)) + 1).otherwise(
        rem + F.floor((pos - big) / base) + 1
    ).cast("long")
