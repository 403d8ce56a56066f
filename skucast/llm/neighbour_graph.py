"""Approximate nearest vectors by cosine: a hierarchical small-world graph for every shard."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame

from skucast.llm.vector_blocks import search_in_blocks, usable_vectors


def graph(units: np.ndarray, links: int = 16, pool: int = 48, seed: int = 11) -> dict[str, np.ndarray]:
    """Layers of flat neighbour arrays over unit vectors.

    Each point belongs to the bottom layer and, with a chance of one in
    ``links`` each time, to the next one up.  Points are numbered so that a layer
    holds the first ``len(layer)`` of them.  A shard is small enough to find
    candidates by blocked products; of these each point links to ``links`` in
    different directions and is linked back.
    """
    rng = np.random.default_rng(seed)
    levels = np.floor(-np.log(1 - rng.random(len(units))) / np.log(links)).astype(int)
    order = np.argsort(-levels, kind="stable")
    units, levels, layers = np.ascontiguousarray(units[order]), levels[order], {}
    for level in range(levels.max() + 1):
        members = units[: int((levels >= level).sum())]
        n, width = len(members), min(pool, len(members) - 1)
        chosen, strength = np.full((n, links), -1, np.int32), np.full((n, links), -np.inf, np.float32)
        for at in range(0, n if width > 0 else 0, 256):
            rows = np.arange(at, min(at + 256, n))
            close = members[rows] @ members.T
            close[np.arange(len(rows)), rows] = -np.inf
            near = np.argpartition(-close, width - 1, axis=1)[:, :width]
            own = np.take_along_axis(close, near, 1)
            best = np.argsort(-own, axis=1)
            near, own = np.take_along_axis(near, best, 1), np.take_along_axis(own, best, 1)
            among = np.einsum("rid,rjd->rij", members[near], members[near])
            apart = np.ones((len(rows), width), bool)
            for j in range(1, width):
                apart[:, j] = ~((among[:, j, :j] > own[:, j, None]) & apart[:, :j]).any(axis=1)
            first = np.argsort(~apart, axis=1, kind="stable")[:, :links]
            chosen[rows, : first.shape[1]] = np.take_along_axis(near, first, 1)
            strength[rows, : first.shape[1]] = np.take_along_axis(own, first, 1)
        layers[f"layer{level}"] = _with_links_back(chosen, strength)
    return {"units": units, "order": order, **layers}


def _with_links_back(chosen: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Each row's own links, then as many of the strongest links that lead to it."""
    n, links = chosen.shape
    source, slot = np.nonzero(chosen >= 0)
    target, weight = chosen[source, slot], strength[source, slot]
    best = np.lexsort((-weight, target))
    source, target = source[best], target[best]
    nth = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, links), -1, np.int32)
    back[target[nth < links], nth[nth < links]] = source[nth < links]
    return np.concatenate([chosen, back], axis=1)


def walk(units: np.ndarray, layer: np.ndarray, query: np.ndarray, starts: list[int], beam: int) -> list[tuple[float, int]]:
    """The ``beam`` closest points met on a best-first walk through one layer."""
    seen = np.zeros(len(layer), bool)
    seen[starts] = True
    best = [(float(units[s] @ query), s) for s in starts]
    heapq.heapify(best)
    ahead = [(-c, s) for c, s in best]
    heapq.heapify(ahead)
    while ahead:
        close, node = heapq.heappop(ahead)
        if len(best) >= beam and -close < best[0][0]:
            break
        near = layer[node]
        near = np.unique(near[near >= 0])
        near = near[~seen[near]]
        seen[near] = True
        for c, s in zip((units[near] @ query).tolist(), near.tolist()):
            if len(best) < beam:
                heapq.heappush(best, (c, s))
            elif c > best[0][0]:
                heapq.heapreplace(best, (c, s))
            else:
                continue
            heapq.heappush(ahead, (-c, s))
    return best


def search_graph(arrays: dict[str, np.ndarray], asked: dict[str, np.ndarray], ids: list[np.ndarray],
                 own: np.ndarray, k: int, beam: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Descend from the top layer for each query; score what the bottom layer gives in double precision."""
    units, order, vectors = arrays["units"], arrays["order"], arrays["vectors"]
    top = sum(name.startswith("layer") for name in arrays) - 1
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    for at, query in enumerate(asked["vectors"]):
        length = np.sqrt((query * query).sum())
        unit, starts = (query / length).astype(np.float32), [0]
        for level in range(top, 0, -1):
            starts = [max(walk(units, arrays[f"layer{level}"], unit, starts, 4))[1]]
        where = order[[s for _, s in walk(units, arrays["layer0"], unit, starts, beam)]]
        scores = (vectors[where] * query).sum(axis=1) / (lengths[where] * length)
        near = np.concatenate([ids[w] for w in where])
        scores = np.repeat(scores, [len(ids[w]) for w in where])
        other = near != own[at]
        near, scores = near[other], scores[other]
        first = np.lexsort((near, -scores))[:k]
        yield at, near[first], scores[first]


def nearest_by_cosine(table: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                      beam: int = 160, shard_rows: int = 16_384, block_rows: int = 1024) -> DataFrame:
    """Every query's ``k`` nearest other rows by cosine, as far as the graphs find them.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    of the original vectors in double precision; equal scores go to the smaller
    id.  ``beam`` trades time for recall.  All rows are indexed, and each query
    visits the graph of every shard.

    Vectors that are null, empty, zero or hold a null, NaN or infinite component
    take no part, nor do rows with a null id; vectors of different lengths never
    meet.  Equal vectors are all candidates.  ``is_query`` is a condition on the
    column ``id``; ids are unique.
    """
    vectors = usable_vectors(table, id_col, vector_col).filter("exists(vec, x -> x <> 0)")

    def index(matrix: np.ndarray) -> dict[str, np.ndarray]:
        largest = np.abs(matrix).max(axis=1, keepdims=True)
        scaled = matrix / largest
        units = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
        return {"vectors": matrix, **graph(units)}

    return search_in_blocks(vectors, is_query, k, index, lambda matrix: {"vectors": matrix},
                            lambda *found: search_graph(*found, beam), shard_rows, block_rows, "graph", "double")
