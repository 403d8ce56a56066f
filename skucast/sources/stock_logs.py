"""Legacy spreadsheet stock logs landed as raw CSV text lines.

Each file's first line is its header.  Data lines are parsed with
``from_csv`` (quote-aware), and every field is picked by its position in the
file's own trimmed header, so the three layouts share one plan:

* liquids:  Recording_date, SKU, Brand, Flavor, QTY_merged (no cover column)
* devices:  Recording_date, SKU, Product Name, PUBLISHED, STOCK_merged, STOCK IN DAYS
* house:    Recording_date, HOUSE SKU, Product Title, QTY_merged, STOCK_IN_DAYS
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.functions.columns import strip_ws

# Header names of each field, across the three layouts.
DATE_FIELDS = ("Recording_date",)
SKU_FIELDS = ("SKU", "HOUSE SKU")
QTY_FIELDS = ("QTY_merged", "STOCK_merged")
COVER_FIELDS = ("STOCK IN DAYS", "STOCK_IN_DAYS")
NAME_FIELDS = ("Product Name", "Product Title")
BRAND_FIELD, FLAVOR_FIELD, PUBLISHED_FIELD, HOUSE_SKU_FIELD = "Brand", "Flavor", "PUBLISHED", "HOUSE SKU"

# Layout rank gives the file order used when picking first non-null labels.
LAYOUT_RANK = {"liquids": 1, "devices": 2, "house": 3}

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A plain decimal number: no "nan", no type suffix as in "12d".
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _fields(line, width: int):
    parsed = F.from_csv(line, ", ".join(f"c{i} string" for i in range(width)), _CSV_OPTIONS)
    return F.array(*[parsed.getField(f"c{i}") for i in range(width)])


def _number(text):
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _pick(fields, header, names):
    out = None
    for n in names:
        pos = F.array_position(header, n).cast("int")
        v = F.when(pos > 0, F.try_element_at(fields, pos))
        out = v if out is None else F.coalesce(out, v)
    return out


def _has(header, name):
    return F.array_contains(header, name)


def parse_stock_logs(lines: DataFrame) -> DataFrame:
    """One stock-log row per data line (line_no > 1) in one schema.

    Bad dates and non-numeric quantities or covers become null; the layout
    without a cover column reports 0 cover when the quantity is <= 0.
    """
    header_lines = lines.filter(F.col("line_no") == 1)
    # Commas in the widest header bound the number of fields that any header names.
    commas = header_lines.agg(F.max(F.length("line") - F.length(F.replace("line", F.lit(","))))).first()[0]
    width = (commas or 0) + 1
    headers = header_lines.select(
        "file_name",
        F.transform(_fields(F.col("line"), width), lambda x: strip_ws(x)).alias("_header"),
    )
    data = (
        lines.filter(F.col("line_no") > 1)
        .select("file_name", "line_no", _fields(F.col("line"), width).alias("_fields"))
        .join(headers, on="file_name", how="inner")
    )
    fields = F.col("_fields")
    h = F.col("_header")
    layout = (
        F.when(_has(h, BRAND_FIELD), F.lit("liquids"))
        .when(_has(h, PUBLISHED_FIELD), F.lit("devices"))
        .when(_has(h, HOUSE_SKU_FIELD), F.lit("house"))
    )
    raw_date = _pick(fields, h, DATE_FIELDS)
    qty = _number(strip_ws(_pick(fields, h, QTY_FIELDS)))
    cover = _number(strip_ws(_pick(fields, h, COVER_FIELDS)))
    brand = F.coalesce(strip_ws(_pick(fields, h, (BRAND_FIELD,))), F.lit(""))
    flavor = F.coalesce(strip_ws(_pick(fields, h, (FLAVOR_FIELD,))), F.lit(""))
    parsed = data.select(
        "file_name",
        "line_no",
        layout.alias("layout"),
        F.try_to_date(F.substring(raw_date, 1, 10), "yyyy-MM-dd").alias("snapshot_date"),
        strip_ws(_pick(fields, h, SKU_FIELDS)).alias("sku"),
        F.when(layout == "liquids", F.concat(brand, F.lit("-"), flavor))
        .otherwise(_pick(fields, h, NAME_FIELDS))
        .alias("product_title"),
        F.when(layout == "devices", _pick(fields, h, (PUBLISHED_FIELD,))).alias("sku_status"),
        qty.alias("inventory_qty"),
        F.when(layout == "liquids", F.when(qty <= 0, F.lit(0.0))).otherwise(cover).alias("stock_in_days"),
    )
    return parsed


def merge_stock_logs(parsed: DataFrame) -> DataFrame:
    """One worst-case row per SKU and day: minimum quantity (half-even to a whole
    number), minimum cover, first non-null labels in file order.  Missing quantities
    and those that no long can hold count for nothing."""
    sku = F.col("sku")
    usable = parsed.filter(
        F.col("snapshot_date").isNotNull()
        & F.col("inventory_qty").between(-9.2e18, 9.2e18)
        & sku.isNotNull()
        & (sku != "")
        & ~F.lower(sku).isin("none", "nan")
    )
    rank = F.element_at(
        F.create_map(*[x for k, v in LAYOUT_RANK.items() for x in (F.lit(k), F.lit(v))]), F.col("layout")
    )
    order = F.struct(rank.alias("r"), F.col("file_name").alias("f"), F.col("line_no").alias("n"))

    def first_non_null(c: str):
        return F.min(F.when(F.col(c).isNotNull(), F.struct(order.alias("o"), F.col(c).alias("v")))).getField("v")

    g = usable.groupBy("sku", "snapshot_date").agg(
        first_non_null("product_title").alias("product_title"),
        first_non_null("sku_status").alias("sku_status"),
        F.bround(F.min("inventory_qty"), 0).cast("long").alias("inventory_qty"),
        F.min("stock_in_days").alias("stock_in_days"),
    )
    return g.select("sku", "snapshot_date", "product_title", "sku_status", "inventory_qty", "stock_in_days")


def read_stock_log_files(spark, paths) -> DataFrame:
    """Landed CSV log files as (file_name, line_no, line) rows.

    Each spreadsheet export is read whole (``wholetext``) so line numbers are
    exact; one file is one small spreadsheet, and Spark spreads the files over
    tasks.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value")
    )
    lines = files.select(
        "file_name", F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")).alias("_i", "line")
    )
    return lines.select("file_name", (F.col("_i") + 1).cast("long").alias("line_no"), "line")
