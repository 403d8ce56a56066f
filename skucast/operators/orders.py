"""Order-line normalization, exclusions and forecasting scope."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skucast.config import BusinessRules
from skucast.functions.columns import alias_sku, in_scope, rename_phrases
from skucast.sources.tables import ORDER_LINE_COLUMNS

# Columns after the two ranking keys; they only make the pick among exact
# repeats deterministic.
_TIE_COLUMNS = [
    "order_date",
    "sku",
    "product_title",
    "sku_variant_title",
    "customer_name",
    "unit_price",
    "cancel_at",
    "net_qty",
]


def _version() -> Column:
    """A line's content, led by what ranks its versions: the greatest is current.

    ``bitwise_not`` turns "smaller quantity first" into "larger wins" without
    overflow, and maps a null quantity to null, the lowest struct field value.
    """
    return F.struct(
        F.col("last_updated_at").alias("last_updated_at"),
        F.bitwise_not(F.col("net_qty")).alias("_qty_rank"),
        *[F.col(c).alias(c) for c in _TIE_COLUMNS],
    )


# Lines that one task compares at a time, whatever the size of the table.
LINES_PER_TASK = 500_000


def line_tasks(n_lines: int) -> int:
    """Tasks that so many lines need."""
    return -(-n_lines // LINES_PER_TASK)


def spread_lines(lines: DataFrame, n_lines: int | None = None) -> DataFrame:
    """``lines`` dealt out by ``line_item_id``, to more tasks than usual where there are many.

    Nearly every id is there once, so summing up before the shuffle would only sort
    all lines one more time.  Lines that fill more than one task get a fixed number of
    tasks: adaptive execution would merge them by their compressed size, and a task
    could then hold any number of lines.  ``n_lines`` saves counting them; it may be too high.
    """
    usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = line_tasks(lines.count() if n_lines is None else n_lines)
    return lines.repartition(max(tasks, usual), "line_item_id") if tasks > 1 else lines.repartition("line_item_id")


def latest_line_versions(raw: DataFrame, n_lines: int | None = None) -> DataFrame:
    """One row per ``line_item_id``: the latest ``last_updated_at``, then the smaller
    ``net_qty`` (nulls last).

    Implemented as ``max`` over a struct whose first fields are the ranking keys.
    ``n_lines`` is as in :func:`spread_lines`.
    """
    lines = spread_lines(raw.select(*ORDER_LINE_COLUMNS), n_lines)
    best = lines.groupBy("line_item_id").agg(F.max(_version()).alias("_v"))
    return best.select(
        "line_item_id",
        *[F.col(f"_v.{c}").alias(c) for c in ORDER_LINE_COLUMNS if c != "line_item_id"],
    ).select(*ORDER_LINE_COLUMNS)


def line_changes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """What ``arrived`` changes about the ``stored`` lines: content that no longer holds with ``sign`` -1, new content with 1.

    Lines that arrive again unchanged, or older than stored, give no row.
    """
    columns = ORDER_LINE_COLUMNS
    rows = stored.select(*columns, F.lit(False).alias("_new")).unionByName(arrived.select(*columns, F.lit(True).alias("_new")))
    lines = spread_lines(rows).groupBy("line_item_id").agg(F.max(F.when(~F.col("_new"), _version())).alias("before"), F.max(_version()).alias("after"))
    sides = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(side).alias("_v")) for sign, side in ((-1, "before"), (1, "after"))])
    changed = lines.filter(~F.col("before").eqNullSafe(F.col("after"))).select("line_item_id", F.inline(sides)).filter("_v is not null")
    return changed.select("line_item_id", *[F.col(f"_v.{c}").alias(c) for c in columns if c != "line_item_id"], "sign")


def rename_lines(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Rewrite renumbered SKU prefixes and rename title phrases; other columns stay."""
    return lines.withColumns({
        "sku": alias_sku(F.col("sku"), rules),
        "product_title": rename_phrases(F.col("product_title"), rules),
        "sku_variant_title": rename_phrases(F.col("sku_variant_title"), rules),
        "unit_price": F.col("unit_price").cast("decimal(38,9)"),
    })


def normalize_orders(raw: DataFrame, rules: BusinessRules) -> DataFrame:
    """Collapse re-deliveries, rewrite renumbered SKU prefixes and rename title phrases."""
    return rename_lines(latest_line_versions(raw), rules)


def global_exclusion_reasons(rules: BusinessRules) -> dict[str, Column]:
    """Why a line is no sale, by name and in order; null titles and customers are no reason."""
    title = F.lower(F.coalesce(F.col("product_title"), F.lit("none")))
    sku = F.coalesce(F.col("sku"), F.lit("none"))
    customer = F.coalesce(F.col("customer_name"), F.lit("none"))
    return {
        "cancelled": F.col("cancel_at").isNotNull(),
        "non-product title": title.rlike(rules.non_product_title_pattern),
        "sample sku": sku.endswith(F.lit(rules.sample_sku_suffix)),
        "house customer": customer.startswith(F.lit(rules.house_customer_prefix)),
        "missing sku": sku == F.lit("none"),
        "no quantity": F.coalesce(F.col("net_qty"), F.lit(0)) == 0,
    }


def global_exclusions(rules: BusinessRules) -> Column:
    """Predicate of the lines that no global exclusion drops."""
    return reduce(Column.__and__, [~reason for reason in global_exclusion_reasons(rules).values()])


def exclude_orders(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Drop cancelled, non-product, sample, house-account, SKU-less and zero-quantity lines."""
    return lines.filter(global_exclusions(rules))


def demand_exclusion_reasons(rules: BusinessRules, keep_nulls: bool = False) -> dict[str, Column]:
    """Why a sale is no demand, by name and in order.

    The demand path drops null titles and customers; the stock path keeps them.
    """
    def matches(column: str, pattern: str) -> Column:
        return F.coalesce(F.lower(F.col(column)).rlike(pattern), F.lit(not keep_nulls))

    return {
        "non-demand title": matches("product_title", rules.non_demand_title_pattern),
        "non-demand customer": matches("customer_name", rules.non_demand_customer_pattern),
    }


def demand_exclusions(rules: BusinessRules, keep_nulls: bool) -> Column:
    """Predicate of the lines that no demand-only exclusion drops."""
    return reduce(Column.__and__, [~reason for reason in demand_exclusion_reasons(rules, keep_nulls).values()])


def exclude_non_demand(lines: DataFrame, rules: BusinessRules, keep_nulls: bool = False) -> DataFrame:
    """Drop sample, display, marketing, staff and demo lines."""
    return lines.filter(demand_exclusions(rules, keep_nulls))


def scope_filter(lines: DataFrame, labels: DataFrame, rules: BusinessRules) -> DataFrame:
    """Keep rows whose SKU label falls in the forecasting scope: order lines, or sums of them.

    A left-semi join against the in-scope label keys: the label side is one
    row per SKU, so Spark broadcasts it when its measured size allows and
    otherwise shuffles both sides on ``sku``.  Sum lines by SKU and day first
    where a SKU can hold a large share of them.
    """
    scoped = labels.filter(in_scope(F.col("brand_category_key"), rules)).select("sku")
    return lines.join(scoped, on="sku", how="left_semi").select(*lines.columns)
