"""Exact top-k search by inner product with two cover trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skucast.llm.vector_blocks import search_in_blocks, usable_vectors

_LEAF = 16
_GROUP = 256


def cover_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree as flat arrays, children after parents.

    A node covers the points ``order[first:last]`` within ``radius`` of its
    ``center``; its children are the nodes ``below:beyond``.  The centers of a
    node's children are more than half its radius apart, and every point goes to
    the first center within that distance.
    """
    order = np.arange(len(points))
    squares = np.einsum("ij,ij->i", points, points)

    def distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        gaps = squares[rows][:, None] + squares[others][None, :] - 2 * (points[rows] @ points[others].T)
        return np.sqrt(np.maximum(gaps, 0))

    nodes = [[0, float(distances(order[:1], order).max()), 0, len(points), 0, 0]]
    for node in nodes:
        _, radius, first, last, _, _ = node
        if last - first <= _LEAF or radius == 0:
            continue
        left, groups = order[first:last].copy(), []
        while len(left):
            some = left[:256]
            gaps, free = distances(some, left), np.ones(len(left), bool)
            for c in range(len(some)):
                if free[c]:
                    near = free & (gaps[c] <= radius / 2)
                    near[c] = True
                    free &= ~near
                    groups.append((some[c], float(gaps[c][near].max()), left[near]))
            left = left[free]
        if len(groups) == 1:
            continue
        node[4], at = len(nodes), first
        for center, reach, members in groups:
            order[at : at + len(members)] = members
            nodes.append([center, reach, at, at + len(members), 0, 0])
            at += len(members)
        node[5] = len(nodes)
    center, radius, first, last, below, beyond = map(np.array, zip(*nodes))
    return {"points": points, "order": order, "center": center, "radius": radius, "first": first, "last": last,
            "below": below, "beyond": beyond}


def dual_tree_search(tree: dict[str, np.ndarray], asked: dict[str, np.ndarray], ids: list[np.ndarray],
                     own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its best ``k`` candidates in this tree, ties to smaller ids.

    The inner product of any query under one node and any point under another is
    at most ``q.c + |q| r + |c| s + r s`` for centers q, c and radii s, r.  Pairs
    of nodes below the worst k-th score of the query group are left out.
    """
    points, targets = tree["points"], asked["points"]
    sizes = np.linalg.norm(points[tree["center"]], axis=1)
    largest = 1 + np.abs(points).max() * np.abs(targets).max() * points.shape[1]
    # Products of integers are exact in doubles below 2^53; larger ones are counted in 64-bit integers.
    kind, least = (np.float64, -np.inf) if largest < 2**53 else (np.int64, np.iinfo(np.int64).min)

    def below(nodes: np.ndarray) -> np.ndarray:
        return np.concatenate([nodes[:0], *[np.arange(tree["below"][n], tree["beyond"][n]) for n in nodes]])

    def groups(node: int) -> Iterator[np.ndarray]:
        """The queries in parts of up to ``_GROUP`` that stand together in their tree."""
        first, last = asked["first"][node], asked["last"][node]
        if last - first <= _GROUP or not asked["below"][node]:
            yield from (asked["order"][i : min(i + _GROUP, last)] for i in range(first, last, _GROUP))
            return
        start = first
        for child in range(asked["below"][node], asked["beyond"][node]):
            if asked["last"][child] - start > _GROUP:
                if asked["first"][child] > start:
                    yield asked["order"][start : asked["first"][child]]
                start = asked["first"][child]
                if asked["last"][child] - start > _GROUP:
                    yield from groups(child)
                    start = asked["last"][child]
        if last > start:
            yield asked["order"][start:last]

    for members in groups(0):
        queries = targets[members]
        middle = queries.mean(axis=0)
        reach, length = np.linalg.norm(queries - middle, axis=1).max(), np.linalg.norm(middle)
        # One more than k, since a query itself may be among its best.
        best, frontier, found, step = np.full((len(members), k + 1), least, kind), np.array([0]), [], 1024
        while len(frontier):
            far = tree["radius"][frontier]
            upper = points[tree["center"][frontier]] @ middle + length * far + (sizes[frontier] + far) * reach
            open_ = upper + 1e-9 * largest >= best.min()
            frontier, upper = frontier[open_], upper[open_]
            first = np.argsort(-upper)
            chosen, frontier, step = frontier[first[:step]], frontier[first[step:]], 2 * step
            leaves = tree["below"][chosen] == 0
            frontier = np.concatenate([frontier, below(chosen[~leaves])])
            if leaves.any():
                where = np.concatenate([tree["order"][tree["first"][n] : tree["last"][n]] for n in chosen[leaves]])
                scores = queries.astype(kind) @ points[where].T.astype(kind)
                row, column = np.nonzero(scores >= best.min(axis=1, keepdims=True))
                found.append((row, where[column], scores[row, column]))
                best = np.partition(np.concatenate([best, scores], axis=1), -k - 1, axis=1)[:, -k - 1 :]
        row, where, scores = (np.concatenate(x) for x in zip(*found))
        good = scores >= best.min(axis=1)[row]
        row, where, scores = row[good], where[good], scores[good]
        for at, query in enumerate(members):
            mine = row == at
            near = np.concatenate([ids[w] for w in where[mine]])
            score = np.repeat(scores[mine], [len(ids[w]) for w in where[mine]])
            near, score = near[near != own[query]], score[near != own[query]]
            top = np.lexsort((near, -score))[:k]
            yield query, near[top], score[top].astype(np.int64)


def top_inner_products(table: DataFrame, is_query: Column, k: int, scale: int = 64, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = 16_384, block_rows: int = 1024) -> DataFrame:
    """Every query's ``k`` highest integer inner products with all other rows.

    Components become ``floor(scale * x)`` first.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the smaller
    id, and a query gets fewer rows if there are fewer candidates.  Equal
    vectors are all candidates.

    Vectors that are null, empty or hold a null, NaN or infinite component take
    no part, nor do rows with a null id; vectors of different lengths never
    meet.  ``is_query`` is a condition on the column ``id``.  Ids are unique;
    rows that repeat an id are neither found by it nor searched apart.  Scores must fit
    a 64-bit integer.
    """
    vectors = usable_vectors(table, id_col, vector_col).select(
        "id", F.transform("vec", lambda x: F.floor(x * scale).cast("double")).alias("vec"))
    build = lambda matrix: cover_tree(matrix)
    return search_in_blocks(vectors, is_query, k, build, build, dual_tree_search, shard_rows, block_rows,
                            "products", "long")
