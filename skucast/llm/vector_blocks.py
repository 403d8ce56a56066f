"""Vectors in blocks: what the exact and the approximate search have in common."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skucast.llm.common import put_down
from skucast.session import ship_package


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vec`` (doubles) of rows whose vector has components, all of them finite numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return table.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vec"))


def with_copies(vectors: DataFrame, keep: int) -> DataFrame:
    """One row for each distinct vector with its ``keep`` smallest ids.

    A search for the ``keep - 1`` nearest, ties to smaller ids, can return no
    other copy, so a vector that a third of all rows share costs one row.
    """
    nth = F.row_number().over(Window.partitionBy("vec").orderBy("id"))
    least = vectors.withColumn("nth", nth).filter(F.col("nth") <= keep)
    return least.groupBy("vec").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def packed(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["vec"].to_numpy()).astype(np.float64)


def search_in_blocks(vectors: DataFrame, is_query: Column, k: int, index: Callable, prepare: Callable,
                     search: Callable, shard_rows: int, block_rows: int, name: str,
                     score_type: str) -> DataFrame:
    """The ``k`` best ids for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``index(matrix)`` turns a shard's distinct vectors into arrays, which are
    written as one row a shard.  ``prepare(matrix)`` does the same for a block of
    queries.  ``search(arrays, prepared, ids, own, k)`` yields
    ``(query position, candidate ids, scores)``.  Every query block visits every
    shard of its dimension, and the best ``k`` of each visit are merged.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = put_down(vectors, f"{name}-vectors")
    distinct = put_down(with_copies(vectors, k + 1), f"{name}-distinct")
    shards = max(1, -(-distinct.count() // shard_rows))
    queries = vectors.filter(is_query)
    blocks = max(1, -(-queries.count() // block_rows))

    def pack(frame: pd.DataFrame, arrays: dict[str, np.ndarray], ids: list[list[int]]) -> pd.DataFrame:
        file = io.BytesIO()
        np.savez(file, **arrays, ids=np.concatenate(ids).astype(np.int64), ends=np.cumsum([len(own) for own in ids]))
        return pd.DataFrame({"part": [frame["part"].iloc[0]], "dim": [frame["dim"].iloc[0]], "arrays": [file.getvalue()]})

    def index_shard(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("first")
        return pack(frame, index(packed(frame)), frame["ids"].tolist())

    def pack_queries(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        return pack(frame, prepare(packed(frame)), [[i] for i in frame["id"]])

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for left, right in zip(frame["arrays"], frame["asked"]):
                arrays, asked = (dict(np.load(io.BytesIO(x))) for x in (left, right))
                ids = np.split(arrays.pop("ids"), arrays.pop("ends")[:-1])
                own = asked.pop("ids")
                asked.pop("ends")
                found = [(own[at], i, s) for at, near, scores in search(arrays, asked, ids, own, k)
                         for i, s in zip(near, scores)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    stored = "part int, dim int, arrays binary"
    part = lambda n: F.pmod(F.xxhash64("vec"), F.lit(n)).cast("int").alias("part")
    indexed = put_down(
        distinct.select("vec", "ids", F.col("ids")[0].alias("first"), F.size("vec").alias("dim"), part(shards))
        .groupBy("part", "dim").applyInPandas(index_shard, stored), f"{name}-index")
    asked = put_down(
        queries.select("id", "vec", F.size("vec").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("part"))
        .groupBy("part", "dim").applyInPandas(pack_queries, stored), f"{name}-queries")
    visits = asked.select("dim", F.col("arrays").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"))
    # Spark sizes the visits by the stored query blocks, before they are repeated for every shard.
    # Taken for small, they would all be broadcast through the driver.
    near = visits.hint("merge").join(indexed, ["part", "dim"]).select("arrays", "asked").mapInPandas(
        visit, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
