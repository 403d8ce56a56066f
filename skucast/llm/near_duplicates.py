"""Groups of nearly equal documents: minhash signatures, banding, exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.llm.common import hand_back, put_down, tidy
from skucast.llm.components import connected_components
from skucast.session import ship_package

HASHES = 256
#: Odd multipliers: x -> a * x mod 2^64, compared by the high bits, is a universal family.
_MULTIPLIERS = np.random.default_rng(20240101).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; one without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, parts)), np.uint64)
    if len(hashes) < words:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    mixed = np.zeros(len(hashes) - words + 1, np.uint64)
    for i in range(words):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(mixed) + i]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of a non-empty set under each hash function."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 512):
        np.minimum(least, (_MULTIPLIERS[:, None] * hashes[None, i : i + 512]).min(axis=1), out=least)
    return least


def rows_per_band(threshold: float, miss: float = 1e-5) -> int:
    """The most signature rows a band can have so that pairs at the threshold are missed with probability ``miss`` at most."""
    fits = [r for r in range(1, 17) if (1 - threshold**r) ** (HASHES // r) <= miss]
    return max(fits, default=1)


def _sign(batches: Iterator[pa.RecordBatch], words: int, rows: int) -> Iterator[pa.RecordBatch]:
    bands = HASHES // rows
    salt = np.arange(bands, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    weights = _MULTIPLIERS[:rows]
    for batch in batches:
        sizes, prints, keys = [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py(), words)
            sizes.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            if len(found):
                part = signature(found)[: bands * rows].reshape(bands, rows)
                mixed = ((part ^ (part >> np.uint64(31))) * weights).sum(axis=1, dtype=np.uint64) + salt
                keys.append((mixed ^ (mixed >> np.uint64(32))).view(np.int64))
            else:
                keys.append(np.empty(0, np.int64))
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        values = np.concatenate(keys) if keys else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.ListArray.from_arrays(ends, values)], ["id", "n_shingles", "fingerprint", "bands"])


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that join the given sets into the components of "similarity >= threshold".

    Signatures rule out most pairs (five standard deviations below the
    threshold); what is left is counted on the full sets by an inverted index.
    A pair already connected needs no link of its own.
    """
    n, hundredths = len(sets), round(threshold * 100)
    sizes = np.array([len(s) for s in sets])
    signs = np.stack([(signature(s) >> np.uint64(48)).astype(np.uint16) for s in sets])
    floor = HASHES * threshold - 5 * np.sqrt(HASHES * threshold * (1 - threshold))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(n), sizes)
    order = np.argsort(codes, kind="stable")
    posting, starts = owners[order], np.searchsorted(codes[order], np.arange(len(values) + 1))
    ends = np.cumsum(sizes)
    group, links = np.arange(n), []
    for i in range(1, n):
        open_ = np.flatnonzero(group[:i] != group[i])
        open_ = open_[np.count_nonzero(signs[open_] == signs[i], axis=1) >= floor]
        if not len(open_):
            continue
        own = codes[ends[i] - sizes[i] : ends[i]]
        if len(open_) <= 8:
            shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in open_])
        else:
            shared = np.bincount(np.concatenate([posting[starts[c] : starts[c + 1]] for c in own]), minlength=n)[open_]
        near = open_[100 * shared >= hundredths * (sizes[open_] + sizes[i] - shared)]
        for g, first in zip(*np.unique(group[near], return_index=True)):
            links.append((int(ids[i]), int(ids[near[first]])))
            group[group == g] = group[i]
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    threshold: float = 0.8, block_shingles: int = 1_000_000) -> DataFrame:
    """Every row's id with ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of distinct word shingles have a
    Jaccard similarity of ``threshold`` (in whole hundredths) or more;
    ``component_id`` is the smallest id that can be reached over links, and
    ``kept`` marks the document that has it.

    * Documents with equal sets count as one from the start, so a group of
      copies of any size costs one comparison.
    * Bands of the signatures give candidates.  Candidates are joined to groups
      first, and each group is then compared on its full sets in blocks of
      bounded size; a block returns only the links that connect it, never all
      its pairs.  No partner is dropped.
    * Empty or null texts have no shingles and are linked with nothing.  Rows
      with a null id are returned with a null component, kept.  Rows that repeat
      an id are returned as often; their texts count as texts of one document.
      Other columns play no part, whatever their names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = rows_per_band(threshold)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = put_down(source.mapInArrow(tidy(lambda it: _sign(it, words, rows)),
                                        "id long, n_shingles long, fingerprint binary, bands array<long>"), "signatures")
    usable = signed.filter("id is not null and fingerprint is not null")
    classes = put_down(usable.groupBy("fingerprint").agg(F.min("id").alias("first"), F.max("n_shingles").alias("size")),
                       "copies")
    # One row of each class stands for it: the smallest id, which may occur again with another text.
    keys = (usable.join(classes.select("fingerprint", F.col("first").alias("id")), ["fingerprint", "id"])
            .select("fingerprint", F.explode("bands").alias("band")))
    keys = keys.join(classes.select("fingerprint", "first", "size"), "fingerprint").select("band", "first")
    hubs = keys.groupBy("band").agg(F.min("first").alias("hub"), F.max("first").alias("last")).filter("hub < last")
    candidates = connected_components(keys.join(hubs, "band").select("first", "hub"))

    links = _block_links(source, classes, candidates, words, threshold, block_shingles)
    same_id = usable.join(classes, "fingerprint").filter("id <> first").select("id", "first")
    repeated = same_id.join(usable.groupBy("id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).filter("x < y"), "id")
    final = connected_components(links.union(repeated.select("id", "first")))
    heads = classes.join(final.withColumnRenamed("node", "first"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("found"))
    return signed.join(heads, "fingerprint", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("found", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("found", "id"), F.lit(True)).alias("kept"))


def _block_links(source: DataFrame, classes: DataFrame, candidates: DataFrame, words: int, threshold: float,
                 block: int) -> DataFrame:
    """Confirmed links within candidate groups.

    Small groups share a block; a group over ``block`` shingles is cut into
    several blocks, and every two of them meet in one task.
    """
    members = candidates.select(F.col("node").alias("first"), "component").union(
        candidates.select(F.col("component").alias("first"), "component").distinct())
    members = put_down(members.join(classes.select("first", "size"), "first"), "candidates")
    total = members.agg(F.sum("size")).first()[0] or 0
    groups = members.groupBy("component").agg(F.ceil(F.sum("size") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    shared = F.pmod(F.xxhash64("component"), F.lit(total // block * 2 + 12))
    dealt = (members.join(groups, "component")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("first", F.when(F.col("blocks") == 1, F.struct(shared.alias("g"), F.lit(-1).alias("x"), F.lit(-1).alias("y")))
                     .otherwise(F.struct(F.col("component").alias("g"), F.least("own", "other").alias("x"),
                                         F.greatest("own", "other").alias("y"))).alias("task")))
    dealt = dealt.groupBy("first").agg(F.collect_set("task").alias("tasks"))
    texts = source.join(dealt, source["id"] == dealt["first"]).select("id", F.explode("tasks").alias("task"), "text")

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(t, words) for t in frame["text"]]
        full = [k for k, s in enumerate(sets) if len(s)]
        found = confirmed_links(frame["id"].to_numpy()[full], [sets[k] for k in full], threshold) if len(full) > 1 else []
        hand_back()
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return texts.groupBy("task").applyInPandas(link, "a long, b long")
