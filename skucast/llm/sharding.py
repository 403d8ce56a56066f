"""A seeded random order over all rows, cut into shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skucast.llm.common import free_name


def shuffle_into_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 17,
                        bucket_bytes: int = 64 << 20) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` and ``slot`` (gapless from 0).

    First pass: a seeded hash of the id scatters rows uniformly into buckets of
    about ``bucket_bytes`` of text, at least one for each shard.  Second pass:
    each bucket is put in a fixed order and then shuffled (Spark's ``shuffle`` is
    a Fisher-Yates shuffle).  Buckets in a row make up the global order, and
    shards are equal cuts of it: their row counts differ by one at most, and a
    bucket's rows go to one shard or to neighbours.

    Null texts have no size and are dealt like other rows.  Rows that repeat an
    id share a bucket; null ids count as one id, so fill them first if many rows
    lack one.  Columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    total, rows = docs.agg(F.coalesce(F.sum(F.octet_length(text_col).cast("long")), F.lit(0)), F.count("*")).first()
    buckets = max(shards, -(-total // bucket_bytes))
    bucket, row, place = (free_name(docs, n) for n in ("bucket", "row", "place"))
    key = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(buckets))

    # The number of rows in earlier buckets; one row for each bucket.
    counts = docs.select(key.alias(bucket)).groupBy(bucket).agg(F.count("*").alias("n"))
    before = counts.select(bucket, (F.sum("n").over(Window.orderBy(bucket)) - F.col("n")).alias(place))

    gathered = docs.select(key.alias(bucket), F.struct(id_col, *[c for c in docs.columns if c != id_col]).alias(row))
    mixed = (gathered.groupBy(bucket).agg(F.array_sort(F.collect_list(row)).alias(row))
             .join(F.broadcast(before) if buckets <= 1_000_000 else before, bucket)
             .select(place, F.posexplode(F.shuffle(row, seed)).alias("at", row)))
    at = F.col(place) + F.col("at")
    small, longer = rows // shards, rows % shards
    in_longer = at < longer * (small + 1)
    shard = F.when(in_longer, F.floor(at / (small + 1))).otherwise(
        longer + F.floor((at - longer * (small + 1)) / max(small, 1)))
    slot = F.when(in_longer, at % (small + 1)).otherwise((at - longer * (small + 1)) % max(small, 1))
    return mixed.select(*[F.col(row)[c].alias(c) for c in docs.columns],
                        shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shards as folders ``shard=N``; each task writes the few shards that its buckets belong to."""
    sharded.write.partitionBy("shard").parquet(path)
