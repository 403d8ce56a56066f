"""From raw documents to packed training sequences, in four stages.

Each stage is written as Parquet and read back as the next one's input, so a
stage can be rerun alone.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skucast.llm.common import free_name, put_down
from skucast.llm.language_id import identify_language, train_language_model
from skucast.llm.near_duplicates import near_duplicates
from skucast.llm.packing import pack_documents
from skucast.llm.queries import tokenizer_file
from skucast.llm.repeated_lines import drop_repeated_lines


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand whole texts to Python in batches of ``rows`` at most, so that four stages fit in one executor's memory.

    This setting of the session stays in force.  No result depends on it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language: without a letter, or rejected by the classifier."""
    short_batches(spark)
    model = train_language_model(docs)
    return identify_language(docs, model).filter("accepted").select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that stand earlier in the corpus; ``n_chars`` follows the text.

    Documents that had text and have none left go: all of it stands elsewhere.
    """
    short_batches(spark)
    changed = drop_repeated_lines(docs)
    changed = changed.filter((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0)).select(*docs.columns)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.  Rows without an id all stay.

    Rows that share an id count as one document only if their texts are equal.
    Of different texts one is compared under the id, the others under a large
    number made from id and text.
    """
    short_batches(spark)
    own, kept, shared, least = (free_name(docs, n) for n in ("own_id", "kept_id", "shared_id", "least_text"))
    text = F.xxhash64("text")
    several = docs.groupBy(F.col("doc_id").alias(shared)).agg(F.min(text).alias(least), F.max(text).alias("most")).filter(
        F.col(least) < F.col("most")).drop("most")
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    known = docs.filter("doc_id is not null").join(several, F.col("doc_id") == F.col(shared), "left").withColumn(
        own, F.when(F.col(least) != text, made).otherwise(F.col("doc_id").cast("long"))).drop(shared, least)
    ids = near_duplicates(known, id_col=own).filter("kept").select(F.col(own).alias(kept)).distinct()
    found = known.join(ids, F.col(own) == F.col(kept), "left_semi").dropDuplicates([own]).drop(own)
    return found.unionByName(docs.filter("doc_id is null"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens, with their ids.

    Workers of earlier stages may still hold memory, so this one remembers fewer words.
    """
    short_batches(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), cached_words=200_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("repeated lines", new_lines),
    ("near duplicates", one_of_each),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = put_down(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
