"""Vector searches against brute force; all vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skucast.llm.inner_product import cover_tree, top_inner_products
from skucast.llm.neighbour_graph import nearest_by_cosine

SCHEMA = "vec_id long, embedding array<float>"
ODD = [(9001, None), (9002, []), (9003, [1.0, None]), (9004, [float("nan"), 1.0]), (9005, [float("inf"), 0.0]), (None, [1.0] * 8)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 8))
    found = centers[rng.integers(0, 12, 900)] + 0.3 * rng.normal(size=(900, 8))
    found[100:400] = found[0]  # one vector that a third of all rows share
    return [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(found)]


def brute(matrix, query, k):
    scores = matrix @ matrix[query] if matrix.dtype == np.int64 else (matrix * matrix[query]).sum(axis=1)
    ids = np.array([i for i in range(len(matrix)) if i != query])
    return [(int(i), scores[i]) for i in ids[np.lexsort((ids, -scores[ids]))][:k]]


def test_inner_products_equal_brute_force(spark, rows):
    table = spark.createDataFrame(rows + ODD, SCHEMA).withColumn("vec", F.lit("x"))
    found = top_inner_products(table, F.col("id") % 10 == 0, 7, shard_rows=200, block_rows=40).toPandas()
    matrix = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64)
    assert set(found.query_id) == set(range(0, 900, 10))
    for query, held in found.sort_values("rank").groupby("query_id"):
        assert list(zip(held.vec_id, held.score)) == brute(matrix, query, 7) and list(held["rank"]) == list(range(1, 8))


def test_cover_tree_covers_and_parts():
    points = np.random.default_rng(4).normal(size=(600, 3))
    tree = cover_tree(points)
    assert sorted(tree["order"]) == list(range(600))
    for n, center in enumerate(tree["center"]):
        members = tree["order"][tree["first"][n] : tree["last"][n]]
        assert (np.linalg.norm(points[members] - points[center], axis=1) <= tree["radius"][n] + 1e-6).all()
        below = tree["center"][tree["below"][n] : tree["beyond"][n]]
        gaps = np.linalg.norm(points[below][:, None] - points[below][None], axis=2)[np.triu_indices(len(below), 1)]
        assert (gaps > tree["radius"][n] / 2 - 1e-6).all()


def test_neighbours_by_cosine(spark, rows):
    table = spark.createDataFrame(rows + ODD + [(9006, [0.0] * 8)], SCHEMA).withColumn("part", F.lit("x"))
    found = nearest_by_cosine(table, F.col("id") % 10 == 0, 5, beam=60, shard_rows=200, block_rows=40).toPandas()
    matrix = np.array([v for _, v in rows])
    units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query, held in found.sort_values("rank").groupby("query_id"):
        true = brute(units, query, 5)
        hits += sum(s >= true[-1][1] - 1e-12 for s in held.score)
        assert query not in set(held.vec_id) and len(held) == 5
        assert np.allclose(held.score, units[held.vec_id] @ units[query], atol=1e-12)
    assert hits >= 0.95 * 5 * found.query_id.nunique()
    copies = found[found.query_id == 200].sort_values("rank")
    assert list(copies.vec_id) == [0, 100, 101, 102, 103]


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_cosine])
def test_few_or_no_candidates(spark, search):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [1.0, 2.0]), (20, [1.0])], SCHEMA)
    found = search(table, F.col("id") % 20 == 0, 5).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 2), (0, 2, 1)]
    assert search(table.limit(0), F.col("id") % 20 == 0, 5).count() == 0


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_cosine])
def test_query_blocks_are_not_broadcast(spark, rows, search, capsys):
    search(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, 5, shard_rows=200, block_rows=40).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
