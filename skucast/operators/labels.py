"""Category deduplication, brand-category keys, pack sizes and SKU labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skucast.config import BusinessRules
from skucast.functions.columns import alias_sku, brand_key, pack_size, strip_ws
from skucast.sources.tables import LABEL_COLUMNS


def dedup_categories(raw: DataFrame, rules: BusinessRules) -> DataFrame:
    """One category row per aliased SKU: the first by brand, then category (nulls first)."""
    first = (
        raw.select(alias_sku(F.col("sku"), rules).alias("sku"), "brand", "category_formatted")
        .groupBy("sku")
        .agg(F.min(F.struct("brand", "category_formatted")).alias("_c"))
    )
    return first.select("sku", F.col("_c.brand").alias("brand"),
                        F.col("_c.category_formatted").alias("category_formatted"))


def brand_category_keys(categories: DataFrame) -> DataFrame:
    """``BRAND_category`` per SKU, 'unknown' when brand or category is missing."""
    return categories.select(
        "sku", brand_key(F.col("brand"), F.col("category_formatted")).alias("brand_category_key")
    )


def pack_sizes(lines: DataFrame) -> DataFrame:
    """Units per carton for every distinct non-null product title."""
    titles = lines.select("product_title").where(F.col("product_title").isNotNull()).distinct()
    return titles.select("product_title", pack_size(F.col("product_title")).alias("units_per_carton"))


def sku_description(title, variant):
    """``TITLE_VARIANT`` upper-cased and trimmed; no suffix for a blank variant."""
    t = F.upper(strip_ws(title))
    v = F.upper(strip_ws(variant))
    return F.when(v.isNull() | (v == ""), t).otherwise(F.concat(t, F.lit("_"), v))


def label_line() -> Column:
    """What a label is made from; a SKU's greatest is in use."""
    return F.struct("order_date", "last_updated_at", "product_title", "sku_variant_title")


def sku_labels(clean_lines: DataFrame, keys: DataFrame) -> DataFrame:
    """One label per SKU from its latest cleaned line.

    "Latest" orders by order date, update time, title and variant, all
    descending with nulls last; ``max`` over that struct gives exactly this
    (nulls compare lowest) and aggregates partially before the shuffle, so a
    SKU holding a third of all lines is reduced map-side.
    """
    latest = clean_lines.groupBy("sku").agg(
        F.max(label_line()).alias("_l")
    )
    labels = latest.select(
        "sku",
        sku_description(F.col("_l.product_title"), F.col("_l.sku_variant_title")).alias("sku_description"),
        pack_size(F.col("_l.product_title")).alias("_extracted_unit_conversion"),
        F.col("_l.last_updated_at").alias("last_updated_at"),
    )
    return (
        labels.join(keys, on="sku", how="left")
        .withColumn("brand_category_key", F.coalesce(F.col("brand_category_key"), F.lit("unknown")))
        .select(*LABEL_COLUMNS)
    )


def upsert(target: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Matched keys take the update row, new keys are inserted, the rest are kept."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(updates.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))
