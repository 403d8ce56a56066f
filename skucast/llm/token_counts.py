"""Token totals by source, language and tokenizer, kept current from signed changes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skucast.llm.word_tokens import encoder_of, share_tokenizer
from skucast.session import ship_package
from skucast.sources.writers import VersionedTable

GROUP = ["source", "lang", "tokenizer"]
_STATE = T.StructType([*[T.StructField(c, T.StringType()) for c in GROUP], T.StructField("documents", T.LongType()),
                       T.StructField("tokens", T.LongType()), T.StructField("batch", T.StringType())])


def count_tokens(docs: DataFrame, tokenizer_path: str, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokenizer`` (a version's name) and ``n_tokens`` of the whole text, 0 for null; both replace columns of those names."""
    ship_package(docs.sparkSession)
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)

    def count(texts: pa.Array) -> pa.Array:
        encoder = encoder_of(definition)
        return pa.array([len(encoder.encode(t.as_py())) // 4 for t in texts], pa.int64())

    return docs.drop("tokenizer", "n_tokens").select(
        "*", F.lit(tokenizer).alias("tokenizer"), F.arrow_udf(count, "long")(F.col(text_col)).alias("n_tokens"))


def inserted(counted: DataFrame) -> DataFrame:
    """Changes for new documents."""
    return counted.select(*GROUP, F.lit(1).alias("documents"), F.coalesce("n_tokens", F.lit(0)).alias("tokens"))


def deleted(counted: DataFrame) -> DataFrame:
    """Changes for documents that are gone, given as they were counted."""
    return inserted(counted).select(*GROUP, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose text, source, language or tokenizer is another now."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Totals that are stored once and moved by batches of changes.

    The table holds a row for each group and one for each batch that it includes,
    and every commit writes a new version of both at once.  A batch that is
    committed again, after a lost answer or a restart, changes nothing.  One
    writer at a time.  Null sources and languages are groups of their own.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _STATE)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch's signed changes; false if the totals include it already."""
        state = self.table.read()
        if state.filter(F.col("batch") == batch).head(1):
            return False
        spark = changes.sparkSession
        moved = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        totals = (state.filter("batch is null").drop("batch").unionByName(moved).groupBy(*GROUP)
                  .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                  .filter("documents <> 0 or tokens <> 0").withColumn("batch", F.lit(None).cast("string")))
        mark = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in _STATE[:-1]], F.lit(batch).alias("batch"))
        self.table.write(totals.unionByName(state.filter("batch is not null")).unionByName(mark))
        return True

    def read(self) -> DataFrame:
        return self.table.read().filter("batch is null").drop("batch")
