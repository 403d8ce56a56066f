"""Stock-outs, store-page flattening, inventory snapshots, trailing sales rates and stock cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.config import BusinessRules
from skucast.functions.columns import alias_sku
from skucast.operators.orders import demand_exclusions, global_exclusions


def stockout_days(metrics: DataFrame, rules: BusinessRules) -> DataFrame:
    """Aliased SKU-days that were out of stock (quantity <= 0), one row per SKU and day.

    The quantity filter runs before the alias rewrite, so a day is listed when
    either code of a renumbered family was out.
    """
    out = metrics.filter(F.col("inventory_qty") <= 0)
    return out.groupBy(
        alias_sku(F.col("sku"), rules).alias("sku"), F.col("snapshot_date").alias("inventory_date")
    ).agg(
        F.min("inventory_qty").alias("inv_in_day"),
        F.min("stock_in_days").alias("stock_in_days"),
    )


def flatten_variants(pages: DataFrame) -> DataFrame:
    """One row per product variant with its 1-based product and variant positions."""
    products = pages.select(
        "page_id", "fetch_date", F.posexplode("products").alias("_ppos", "_p")
    )
    variants = products.select(
        "page_id",
        "fetch_date",
        (F.col("_ppos") + 1).cast("long").alias("product_pos"),
        F.col("_p.title").alias("product_title"),
        F.col("_p.status").alias("sku_status"),
        F.posexplode(F.col("_p.variants")).alias("_vpos", "_v"),
    )
    return variants.select(
        "page_id",
        "fetch_date",
        "product_pos",
        (F.col("_vpos") + 1).cast("long").alias("variant_pos"),
        "product_title",
        "sku_status",
        F.col("_v.id").alias("variant_id"),
        F.col("_v.sku").alias("sku"),
        F.col("_v.inventory_item_id").alias("inventory_item_id"),
        F.col("_v.inventory_quantity").alias("legacy_inventory_quantity"),
    )


def level_elements(level_pages: DataFrame) -> DataFrame:
    """One row per inventory-level element: fetch date, item, location and available units."""
    return level_pages.select("fetch_date", F.explode("inventory_levels").alias("_l")).select(
        "fetch_date",
        F.col("_l.inventory_item_id").alias("inventory_item_id"),
        F.col("_l.location_id").alias("location_id"),
        F.col("_l.available").alias("available"),
    )


def inventory_snapshot(variants: DataFrame, levels: DataFrame) -> DataFrame:
    """Per fetch date and SKU: summed item quantities, first non-null title and status.

    Arrival order is (page_id, product_pos, variant_pos).  The first variant
    per item is taken with ``min`` over a struct led by the arrival position;
    null item ids form one group, as a group-by key does.
    """
    arrival = F.struct("page_id", "product_pos", "variant_pos")
    kept = variants.filter(F.col("sku").isNotNull() & (F.col("sku") != "none"))
    first_per_item = kept.groupBy("fetch_date", "inventory_item_id").agg(
        F.min(F.struct(arrival.alias("pos"), "sku", "product_title", "sku_status",
                       "legacy_inventory_quantity")).alias("_f")
    ).select(
        "fetch_date",
        "inventory_item_id",
        F.col("_f.pos").alias("pos"),
        F.col("_f.sku").alias("sku"),
        F.col("_f.product_title").alias("product_title"),
        F.col("_f.sku_status").alias("sku_status"),
        F.col("_f.legacy_inventory_quantity").alias("legacy_inventory_quantity"),
    )
    item_levels = levels.groupBy("fetch_date", "inventory_item_id").agg(
        F.coalesce(F.sum("available"), F.lit(0)).alias("level_qty")
    )
    items = first_per_item.join(item_levels, on=["fetch_date", "inventory_item_id"], how="left")
    items = items.withColumn(
        "item_qty",
        F.when(F.col("level_qty").isNotNull(), F.col("level_qty"))
        .when(F.col("legacy_inventory_quantity").isNotNull(), F.col("legacy_inventory_quantity"))
        .otherwise(F.lit(0)),
    )
    return items.groupBy(F.col("fetch_date").alias("snapshot_date"), "sku").agg(
        F.min(F.when(F.col("product_title").isNotNull(), F.struct("pos", "product_title")))
        .getField("product_title").alias("product_title"),
        F.min(F.when(F.col("sku_status").isNotNull(), F.struct("pos", "sku_status")))
        .getField("sku_status").alias("sku_status"),
        F.sum("item_qty").cast("long").alias("inventory_qty"),
    )


def trailing_sales_rate(
    lines: DataFrame, dates: DataFrame, rules: BusinessRules, days: int = 14
) -> DataFrame:
    """Units per day sold per raw SKU over the ``days`` days before each snapshot date.

    ``lines`` are deduplicated order lines with SKUs as typed.  Lines are first
    summed per SKU and day, and each day total is then repeated for the
    ``days`` dates that it counts for and matched to the snapshot dates.
    """
    kept = lines.filter(global_exclusions(rules) & demand_exclusions(rules, keep_nulls=True))
    per_day = kept.groupBy("sku", "order_date").agg(F.sum("net_qty").alias("_units"))
    d = dates.select(F.col("snapshot_date")).distinct()
    counted = F.sequence(F.date_add("order_date", 1), F.date_add("order_date", days))
    joined = per_day.withColumn("snapshot_date", F.explode(counted)).join(d, on="snapshot_date")
    return joined.groupBy("snapshot_date", "sku").agg(
        (F.sum("_units") / F.lit(float(days))).alias("avg_daily_sales_14d")
    )


def stock_cover(snapshot: DataFrame, rates: DataFrame) -> DataFrame:
    """Days of cover = quantity / daily rate; null for a missing or zero rate."""
    j = snapshot.join(rates, on=["snapshot_date", "sku"], how="left")
    rate = F.col("avg_daily_sales_14d")
    return j.select(
        "snapshot_date",
        "sku",
        "sku_status",
        "inventory_qty",
        F.coalesce(rate, F.lit(0.0)).alias("avg_daily_sales_14d"),
        F.when(rate.isNull() | (rate == 0), F.lit(None).cast("double"))
        .otherwise(F.col("inventory_qty") / rate)
        .alias("stock_in_days"),
    )


def read_page_files(spark, product_paths, level_paths):
    """Landed store-API JSON pages (one JSON page per line) read with their declared schemas."""
    from skucast.sources.tables import LEVEL_PAGES, PRODUCT_PAGES

    return (spark.read.schema(PRODUCT_PAGES).json(product_paths),
            spark.read.schema(LEVEL_PAGES).json(level_paths))
