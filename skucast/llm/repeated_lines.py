"""Removal of passages that occur more than once, by windows of three sentences or lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.llm.common import free_name, put_down, tidy
from skucast.session import ship_package

WINDOW = 3
#: Sentences that are not whole lines count from this size in UTF-8 together, so that stock phrases stay.
LEAST_BYTES = 60
#: The end of a sentence inside a line.  A point after a single letter or digit is an initial or a number.
_END = re.compile(r"""[.!?…。！？](?:(?<=[。！？])["”’」』)]*|(?<!\b\w.)["'”’»)\]]*(?=\s))\s*""")


def sentences(line: str) -> list[str]:
    """The sentences of a line, which joined give the line again."""
    ends = [0, *(m.end() for m in _END.finditer(line)), len(line)]
    return [part for start, end in zip(ends, ends[1:]) if (part := line[start:end])]


def _digests(parts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, parts)), np.uint64)


def _mix(each: np.ndarray) -> np.ndarray:
    """One hash for every run of ``WINDOW`` neighbours."""
    mixed = np.zeros(max(len(each) - WINDOW + 1, 0), np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + each[i : len(mixed) + i]
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def window_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the text's overlapping windows, their first sentences' places, and how many sentences they hold.

    A window is three sentences in a row, and as many more as it takes to reach
    ``LEAST_BYTES``, or three lines that are not blank.  Lines in which any three
    sentences reach that size have no windows of their own.  White space around a line or a sentence
    does not matter.
    """
    lines = [line for raw in (text or "").split("\n") if (line := raw.strip())]
    split = [sentences(line) for line in lines]
    parts = [part.strip().encode("utf-8", "surrogatepass") for line in split for part in line]
    if len(parts) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    before = np.cumsum([0, *map(len, parts)])
    enough = before[WINDOW:] - before[:-WINDOW] >= LEAST_BYTES
    hashes, places, sizes = _mix(_digests(parts))[enough], np.flatnonzero(enough), np.full(enough.sum(), WINDOW)
    if not enough.all():
        more = np.flatnonzero(~enough)
        ends = np.searchsorted(before, before[more] + LEAST_BYTES)
        more, ends = more[ends <= len(parts)], ends[ends <= len(parts)]
        longer = _digests([b"\n".join(parts[i:end]) for i, end in zip(more, ends)]).view(np.int64)
        hashes = np.concatenate([hashes, longer])
        places, sizes = np.concatenate([places, more]), np.concatenate([sizes, ends - more])
    if len(lines) >= WINDOW and not enough.all():
        starts = np.cumsum([0, *map(len, split)])
        first, end = starts[:-WINDOW], starts[WINDOW:]
        short = np.cumsum([0, *~enough])
        own = short[end - WINDOW + 1] > short[first]
        whole = _digests([line.encode("utf-8", "surrogatepass") for line in lines])
        hashes = np.concatenate([hashes, _mix(whole)[own]])
        places, sizes = np.concatenate([places, first[own]]), np.concatenate([sizes, (end - first)[own]])
    return hashes, places.astype(np.int32), sizes.astype(np.int32)


def without(text: str | None, places: list[int] | None) -> str | None:
    """The text less the sentences at ``places``; the rest keeps its order, and lines left empty go."""
    if text is None or places is None:
        return text
    gone, place, kept = set(places), 0, []
    for raw in text.split("\n"):
        parts = sentences(raw.strip())
        left = [part for i, part in enumerate(parts, place) if i not in gone]
        place += len(parts)
        if len(left) == len(parts):
            kept.append(raw)
        elif left:
            kept.append(raw[: len(raw) - len(raw.lstrip())] + "".join(left).rstrip())
    return "\n".join(kept).strip("\n")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of all texts, made for a few hundred texts at a time to keep memory small."""
    for part in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
        found = [window_hashes(t.as_py()) for t in part.column(1)]
        owners = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(h) for h, _, _ in found])))
        hashes, places, sizes = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes), owners, pa.array(places), pa.array(sizes)], ["hash", "id", "place", "size"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the later occurrences of repeated passages taken out of the text.

    A passage is three or more sentences in a row, or three or more lines (blank
    ones aside), that also stand somewhere else, in this document or another.
    It may begin and end inside a line; sentences that it shares only in part
    stay, and so do those of under ``LEAST_BYTES`` together that are not whole
    lines.  The sentences of every occurrence go but for the one with the
    smallest id, then the first place.  That one also loses what it shares with
    a still earlier passage; the earliest of equal sentences always stays.  A
    text may become empty, but no row is dropped and texts without a repeat are
    returned unchanged.  The column ``n_removed`` counts the sentences taken out
    (a line without the end of a sentence is one); one of that name is replaced.

    Null texts stay null.  Rows with a null id are returned unchanged and count
    for nothing.  If an id occurs in several rows, each is cut at the places
    found for any of them only if the texts are equal; rows whose text differs
    are told apart by a hash of the text.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_removed")
    key, places = free_name(docs, "text_key"), free_name(docs, "places")
    text_key = F.xxhash64(text_col)
    source = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.struct(F.col(id_col).alias("id"), text_key.alias("key")).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    windows = put_down(source.mapInArrow(tidy(_windows), f"hash long, id {kind}, place int, size int"), "line-windows")

    spot = F.struct("id", "place")
    repeated = windows.groupBy("hash").agg(F.min(spot).alias("first"), F.max(spot).alias("last")).filter("first <> last")
    later = windows.join(repeated.select("hash", "first"), "hash").filter(F.col("first") != spot)
    runs = later.groupBy("id").agg(F.collect_set(F.struct("place", "size")).alias("runs"))
    covered = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["place"], r["place"] + r["size"] - 1))))
    cuts = runs.select(F.col("id.id").alias(id_col), F.col("id.key").alias(key), covered.alias(places))
    cut = F.udf(without, "string", useArrow=True)
    joined = docs.withColumn(key, text_key).join(cuts, [id_col, key], "left")
    return joined.select(*[
        cut(text_col, places).alias(c) if c == text_col else F.col(c) for c in docs.columns], F.coalesce(F.size(places), F.lit(0)).alias("n_removed"))
