"""Reusable column expressions.

All of these stay JVM-side (built-in functions only) so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skucast.config import BusinessRules

# Leading and trailing white space (Unicode-aware), used instead of ``trim``,
# which only removes the space character.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# Brand decorations removed before building the brand-category key: a leading
# "LK" stamp, any "(...)" or "[...]" group, and any stray ")".
_BRAND_DECORATIONS = r"^LK|\([^)]*\)|\[[^\]]*\]|\)"

# Units per carton written in titles as "(N PC/C" or "(N PCS/C", any case.
_PACK_SIZE = r"(?i)\(\s*([0-9]+)\s*PCS?/C"


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends of a string."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def alias_sku(c: Column, rules: BusinessRules) -> Column:
    """Rewrite renumbered SKU families: an old prefix becomes the new prefix."""
    out = c
    for old, new in rules.sku_alias_prefixes:
        out = F.when(
            out.startswith(old), F.concat(F.lit(new), F.substring(out, len(old) + 1, 1 << 30))
        ).otherwise(out)
    return out


def rename_phrases(c: Column, rules: BusinessRules) -> Column:
    """Apply the title phrase renames (every occurrence, case-sensitive)."""
    out = c
    for old, new in rules.title_renames:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def brand_key(brand: Column, category: Column) -> Column:
    """``BRAND_category``: cleaned, upper-cased brand plus the category as stored."""
    base = F.upper(strip_ws(F.regexp_replace(brand, _BRAND_DECORATIONS, "")))
    return F.when(brand.isNull() | category.isNull(), F.lit("unknown")).otherwise(
        F.concat(base, F.lit("_"), category)
    )


def pack_size(title: Column) -> Column:
    """Units per carton from the title; 1 without a match or when N overflows a long."""
    digits = F.regexp_extract(title, _PACK_SIZE, 1)
    parsed = F.when(digits != "", digits).try_cast("bigint")
    return F.coalesce(parsed, F.lit(1).cast("bigint"))


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles)."""
    return F.round(c, places)


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(d, "week")


def category_part(key: Column) -> Column:
    """Text after the first underscore of a brand-category key ('' without one)."""
    return F.regexp_extract(key, r"(?s)^[^_]*_(.*)$", 1)


def in_scope(key: Column, rules: BusinessRules) -> Column:
    """Whether a brand-category key lies in the forecasting scope (ignoring case)."""
    if rules.scope_keys:
        return F.upper(key).isin([k.upper() for k in rules.scope_keys])
    return F.upper(category_part(key)).isin([c.upper() for c in rules.scope_categories])
