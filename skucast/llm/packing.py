"""Documents packed into training sequences: best fit in every partition, then a merge of what is left."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.llm.common import put_down, tidy
from skucast.llm.word_tokens import encoder_of, share_tokenizer
from skucast.session import materialize, ship_package

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("bin", pa.int64()), ("offset", pa.int64()), ("fill", pa.int64())])


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and the fill of every bin.

    Items go from large to small into the fullest bin that still has room; ties
    keep the items' order.
    """
    where, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r more
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(fills)
            fills.append(0)
        where[item], offset[item] = target, fills[target]
        fills[target] += size
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return where, offset, np.array(fills, np.int64)


def _bin_numbers(start: int, count: int) -> np.ndarray:
    """Numbers no other task gives out: the partition, then a counter."""
    return (TaskContext.get().partitionId() << 34) + np.arange(start, start + count, dtype=np.int64)


def _tokenize_and_fit(batches: Iterator[pa.RecordBatch], definition, capacity: int, end: int,
                      window_tokens: int, cached_words: int) -> Iterator[pa.RecordBatch]:
    encoder, stop = encoder_of(definition, cached_words), np.array([end], "<u4").tobytes()

    def fitted(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        nonlocal made
        where, offset, fills = best_fit(np.array([r[3] for r in rows], np.int64), capacity)
        numbers = _bin_numbers(made, len(fills))
        made += len(fills)
        columns = [*map(list, zip(*rows)), numbers[where], offset, fills[where]]
        table = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)
        for i in range(0, len(rows), 2048):
            yield table.slice(i, 2048)

    rows, held, made = [], 0, 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py()) + stop
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append((doc, piece, at // 4, len(part) // 4, part))
            held += len(ids) // 4
            if held >= window_tokens:
                yield from fitted(rows)
                rows, held = [], 0
    if rows:
        yield from fitted(rows)


def _refit(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """One round over underfull bins: each becomes an item of a new bin."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    where, offset, fills = best_fit(table.column("fill").to_numpy(), capacity)
    numbers = _bin_numbers(0, len(fills))
    yield pa.RecordBatch.from_arrays(
        [table.column("bin").combine_chunks(), pa.array(numbers[where]), pa.array(offset), pa.array(fills[where])],
        ["bin", "parent", "base", "fill"])


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1, nearly_full: float = 0.999,
                   window_tokens: int = 4_000_000, bins_per_task: int = 100_000, cached_words: int = 800_000) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian 32-bit integers),
    ``sequence_id`` and ``offset`` (gapless from 0 in each sequence).

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Only documents over ``capacity`` tokens are cut.  Each
    partition fits its pieces in windows of bounded size.  Bins filled to
    ``nearly_full`` are done; the others become items and meet the bins of other
    partitions in further rounds, each in fewer tasks, of at most about
    ``bins_per_task`` bins, until a round saves less than one bin in a thousand.
    ``cached_words`` trades a worker's memory (about 200 bytes each) for time.
    Rows with a null id or a repeated id are packed like any other; columns
    besides the two named play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = share_tokenizer(spark, tokenizer_path)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary, bin long, offset long, fill long"
    pieces = put_down(source.mapInArrow(
        tidy(lambda it: _tokenize_and_fit(it, definition, capacity, end_id, window_tokens, cached_words)), schema), "pieces")

    done = int(capacity * nearly_full)
    left = pieces.filter((F.col("fill") < done) & (F.col("offset") == 0)).select("bin", "fill")
    moves = left.select("bin", F.col("bin").alias("parent"), F.lit(0).cast("long").alias("base"))
    bins, level = left.count(), 0
    while bins > 1:
        level += 1
        tasks = max(1, -(-bins // bins_per_task))
        # Another seed each round, so that bins meet others than before.
        dealt = left.repartition(tasks, F.xxhash64("bin", F.lit(level)))
        step = materialize(dealt.mapInArrow(lambda it: _refit(it, capacity), "bin long, parent long, base long, fill long"))
        # Bin numbers of different rounds are told apart by the sign and the round.
        step = step.withColumn("parent", -F.col("parent") * 64 - level)
        hop = step.select(F.col("bin").alias("parent"), F.col("parent").alias("next"), F.col("base").alias("more"))
        moves = materialize(moves.join(hop, "parent", "left").select(
            "bin", F.coalesce("next", "parent").alias("parent"), (F.col("base") + F.coalesce("more", F.lit(0))).alias("base")))
        left = step.filter((F.col("fill") < done) & (F.col("base") == 0)).select(F.col("parent").alias("bin"), "fill")
        merged = step.filter("base = 0").count()
        if tasks == 1 or merged > 0.999 * bins:
            break
        bins = left.count()

    names = ["doc_id", "piece", "start", "length", "ids"]
    full = pieces.filter(F.col("fill") >= done).select(*names, F.col("bin").alias("sequence_id"), "offset")
    rest = pieces.filter(F.col("fill") < done).join(moves, "bin").select(
        *names, F.col("parent").alias("sequence_id"), (F.col("offset") + F.col("base")).alias("offset"))
    return full.union(rest)
