"""Maintain the SKU label table while order lines arrive as a stream.

A label follows a SKU's latest kept line.  Each micro-batch:

1. finds each arriving line's previous best version in an append-only version
   log, partitioned by batch and by a hash bucket of the line id, reading only
   the buckets the batch touches, and appends the new best versions;
2. updates a per-SKU table of top lines with ``max`` over the newly kept
   versions (the common case: cost follows the batch, not the history);
3. recomputes from the whole log only the SKUs whose current top line was
   re-delivered, since the new version may no longer be kept (exact under
   retractions);
4. rebuilds labels from the top lines.

The top-line and label tables are written as version ``batch id + 1`` and the
log partition is keyed by the batch id, so a replayed batch rewrites the same
data.  Final result: exactly the batch label rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skucast.config import BusinessRules
from skucast.functions.columns import alias_sku, rename_phrases
from skucast.operators import labels as L
from skucast.operators import orders as O
from skucast.plans.tables import LABELS_SCHEMA
from skucast.sources.tables import ORDER_LINE_COLUMNS, ORDER_LINE_ITEMS
from skucast.sources.writers import VersionedTable

LOG_BUCKETS = 64
_LINE_FIELDS = [f for f in ORDER_LINE_ITEMS.fields if f.name in ORDER_LINE_COLUMNS]
TOPS_SCHEMA = T.StructType(
    [T.StructField("sku", T.StringType())]
    + [f for f in _LINE_FIELDS if f.name in ("order_date", "last_updated_at", "product_title",
                                             "sku_variant_title", "line_item_id")]
)


def _kept(versions: DataFrame, rules: BusinessRules) -> DataFrame:
    """Row-level normalization of best versions, then the global exclusions."""
    rows = versions.select(
        "line_item_id", "order_date", alias_sku(F.col("sku"), rules).alias("sku"),
        rename_phrases(F.col("product_title"), rules).alias("product_title"),
        rename_phrases(F.col("sku_variant_title"), rules).alias("sku_variant_title"),
        "customer_name", "net_qty", "unit_price", "cancel_at", "last_updated_at",
    )
    return O.exclude_orders(rows, rules)


def _top_per_sku(kept: DataFrame) -> DataFrame:
    top = kept.groupBy("sku").agg(F.max(F.struct(
        "order_date", "last_updated_at", "product_title", "sku_variant_title", "line_item_id")).alias("_t"))
    return top.select("sku", "_t.order_date", "_t.last_updated_at", "_t.product_title", "_t.sku_variant_title",
                      "_t.line_item_id")


def process_batch(
    batch: DataFrame,
    batch_id: int,
    log_path: str,
    tops: VersionedTable,
    labels: VersionedTable,
    keys: DataFrame,
    rules: BusinessRules,
) -> None:
    """Apply one micro-batch of raw order lines to the top-line and label tables."""
    spark = batch.sparkSession
    arriving = batch.select(*ORDER_LINE_COLUMNS).withColumn(
        "bucket", F.pmod(F.xxhash64("line_item_id"), F.lit(LOG_BUCKETS))).persist()
    try:
        ids = arriving.select("line_item_id", "bucket").distinct()
        buckets = [r[0] for r in ids.select("bucket").distinct().collect()]
        prior = None
        if batch_id > 0 and buckets:
            log = spark.read.parquet(log_path)
            prior = (log.filter((F.col("batch") < batch_id) & F.col("bucket").isin(buckets))
                     .join(ids, on=["line_item_id", "bucket"], how="left_semi")
                     .select(*ORDER_LINE_COLUMNS, "bucket"))
        pool = arriving if prior is None else arriving.unionByName(prior)
        best = O.latest_line_versions(pool.drop("bucket"))
        (best.withColumn("bucket", F.pmod(F.xxhash64("line_item_id"), F.lit(LOG_BUCKETS)))
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{log_path}/batch={batch_id}"))
        current_tops = tops.read(at_most=batch_id)
        if prior is None:
            dirty = current_tops.limit(0).select("sku")
        else:
            redelivered = prior.select("line_item_id").distinct()
            dirty = current_tops.join(redelivered, on="line_item_id", how="left_semi").select("sku")
        dirty = dirty.distinct().persist()
        fresh = _top_per_sku(_kept(spark.read.parquet(f"{log_path}/batch={batch_id}"), rules))
        merged = _top_per_sku(
            current_tops.join(dirty, on="sku", how="left_anti").unionByName(fresh.select(*current_tops.columns))
        )
        if dirty.limit(1).count():
            everything = O.latest_line_versions(
                spark.read.parquet(log_path).filter(F.col("batch") <= batch_id).select(*ORDER_LINE_COLUMNS))
            kept_dirty = _kept(everything, rules).join(dirty, on="sku", how="left_semi")
            merged = merged.join(dirty, on="sku", how="left_anti").unionByName(
                _top_per_sku(kept_dirty).select(*merged.columns))
        tops.write(merged.select(*[f.name for f in TOPS_SCHEMA.fields]), ["sku"], version=batch_id + 1)
        labels.write(L.sku_labels(tops.read(at_most=batch_id + 1), keys), ["sku"], version=batch_id + 1)
        dirty.unpersist()
    finally:
        arriving.unpersist()


def start_label_stream(
    spark: SparkSession,
    lines_dir: str,
    raw_categories: DataFrame,
    versions_path: str,
    labels_path: str,
    checkpoint: str,
    rules: BusinessRules | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
    available_now: bool = True,
):
    """Start the label stream; returns the ``StreamingQuery``.

    ``versions_path`` holds the version log and the top-line table.
    """
    rules = rules or BusinessRules()
    keys = L.brand_category_keys(L.dedup_categories(raw_categories, rules))
    log_path = f"{versions_path.rstrip('/')}/log"
    tops = VersionedTable(spark, f"{versions_path.rstrip('/')}/tops", TOPS_SCHEMA)
    labels = VersionedTable(spark, labels_path, LABELS_SCHEMA)
    reader = spark.readStream.schema(ORDER_LINE_ITEMS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, log_path, tops, labels, keys, rules)

    writer = reader.parquet(lines_dir).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_labels(spark: SparkSession, labels_path: str) -> DataFrame:
    return VersionedTable(spark, labels_path, LABELS_SCHEMA).read()
