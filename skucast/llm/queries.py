"""The operators with production settings, applied to the tables of a folder.

Each function takes a session and the folder, and covers the whole table.
Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skucast.llm.html_text import extract_main_text
from skucast.llm.infilling import fill_in_middle, restored
from skucast.llm.inner_product import top_inner_products
from skucast.llm.language_id import identify_language, train_language_model
from skucast.llm.near_duplicates import near_duplicates
from skucast.llm.neighbour_graph import nearest_by_cosine
from skucast.llm.packing import pack_documents
from skucast.llm.piece_codec import decode_pieces, encode_pieces
from skucast.llm.repeated_lines import drop_repeated_lines
from skucast.llm.secrets import KINDS, find_secrets, spelled
from skucast.llm.sharding import shuffle_into_shards


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(id_col: str = "doc_id") -> Column:
    """A third of all documents, by their id alone, is held out of every training set."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(read(spark, data_dir, "documents"), words=3, threshold=0.85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the model never saw the held-out third."""
    docs = read(spark, data_dir, "documents")
    model = train_language_model(docs.filter(fold() != 1))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold() == 1).alias("held_out"), "lang_pred", "score", "accepted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they give back."""
    path = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(read(spark, data_dir, "documents").select("doc_id", "text"), path)
    return decode_pieces(encoded, path).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 40 shuffled shards of equal row counts."""
    text = F.col("text").cast("binary")
    return shuffle_into_shards(read(spark, data_dir, "documents").select("doc_id", "text"), 40).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every twentieth embedding's 20 highest inner products with all others."""
    return top_inner_products(read(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, 20)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents less the later occurrences of repeated passages."""
    return drop_repeated_lines(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fiftieth embedding's five nearest others by cosine."""
    return nearest_by_cosine(read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, 5)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, their digest and the places of all."""
    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != KINDS[-1])
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:-1]]
    return found.select("doc_id", *counts, F.sha2(spelled(known), 256).alias("base_sha256"), spelled(F.col("secrets")).alias("spans"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut for filling in the middle, with digests of the output and of the text that it gives back."""
    made = fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
