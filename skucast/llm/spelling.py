"""Words grouped with their likely misspellings: neighbours by one edit, found through letter counts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skucast.llm.common import put_down
from skucast.session import ship_package

#: Letters fall into this many groups by code point.  A block holds the words with equal length and equal counts of each.
GROUPS = 4
#: Letters fall into this many classes by code point for the products.  Letters of one class only add pairs to verify.
CLASSES = 32
#: Edits that take a word to its own block or a later one: none or a swap between groups, or one letter more.
_SHIFTS = [(0,) * GROUPS] + [
    tuple(int(g == up) - int(g == down) for g in range(GROUPS)) for up in range(GROUPS) for down in range(up + 1, GROUPS)
] + [tuple(int(g == up) for g in range(GROUPS)) for up in range(GROUPS)]
_SWAPS = GROUPS * (GROUPS - 1) // 2


def count_words(docs: DataFrame, text_col: str = "text", letters: str = "A-Za-zÀ-ÿ", least_length: int = 7,
                least_count: int = 2, words_at_once: int = 200_000) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts together.

    A word is a longest run of ``letters`` with at least ``least_length`` code
    points; only A-Z are lower-cased.  Words that occur fewer than ``least_count``
    times in all are left out.  Tasks add up their own counts first and hand on
    ``words_at_once`` different words at a time.  Null texts hold no words.
    """
    run = re.compile(f"[{letters}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return made

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(run.findall(text.as_buffer().to_pybytes().lower().decode()))  # bytes lower-case A-Z only
                    if len(counts) >= words_at_once:
                        yield full()
        yield full()

    each = docs.select(text_col).mapInArrow(count, "word string, n long")
    return each.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _letters(words: pa.StringArray) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    edges = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    points = words.buffers()[2].to_pybytes()[edges[0] : edges[-1]].decode().encode("utf-32-le")
    return np.frombuffer(points, np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each class a word has.  Exact in single precision up to 2000 letters."""
    rows = np.arange(len(letters))[:, None] * CLASSES
    counts = np.bincount((rows + letters % CLASSES).ravel(), minlength=len(letters) * CLASSES)
    return counts.reshape(len(letters), CLASSES).astype(np.float32 if letters.shape[1] <= 2000 else np.float64)


def one_edit_pairs(ours: np.ndarray, theirs: np.ndarray, rows: int = 256, columns: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of different words that one inserted, deleted or replaced letter parts.

    ``ours`` and ``theirs`` hold code points; words of ``theirs`` are as long as ours
    or one letter longer.  A block of products ``a . b`` gives the squared distances of
    the letter counts, ``a . a - 2 a . b + b . b``.  One edit makes them two at most; such
    pairs are then compared letter by letter.
    """
    size, longer = ours.shape[1], theirs.shape[1] - ours.shape[1]
    a, b = letter_counts(ours), letter_counts(theirs)
    # Two more columns turn the product into one less half the squared distance.  All numbers are halves, so it is exact.
    a = np.column_stack([a, 1 - (a * a).sum(axis=1) / 2, np.ones(len(a), a.dtype)])
    b = np.column_stack([b, np.ones(len(b), b.dtype), -(b * b).sum(axis=1) / 2])
    found = []
    for i in range(0, len(a), rows):
        for j in range(0, len(b), columns):
            block = b[j : j + columns]
            at, to = np.divmod(np.flatnonzero(a[i : i + rows] @ block.T >= 0), len(block))
            at, to = at + i, to + j
            same = ours[at] == theirs[to, :size]
            if longer:
                head = np.where(same.all(axis=1), size, same.argmin(axis=1))
                tail = ours[at] == theirs[to, 1:]
                # After the first difference the rest must agree one place further on.
                right = (tail | (np.arange(size) < head[:, None])).all(axis=1)
            else:
                right = np.count_nonzero(~same, axis=1) == 1
            found.append((at[right], to[right]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 2


def _block(word: Column) -> Column:
    """Counts of the letters of each group; their sum is the word's length."""
    groups = F.transform(F.filter(F.split(word, ""), lambda c: c != ""), lambda c: F.ascii(c) % GROUPS)
    return F.array(*[F.size(F.filter(groups, F.lit(g).__eq__)) for g in range(GROUPS)])


def _meet(table: pa.Table) -> pa.Table:
    """Pairs between the words at home, whose ``shift`` is -1, and the guests of one step."""
    shift = table["shift"].to_numpy()
    if shift.max() < 0 or shift.min() >= 0:  # a part may have got no words
        return pa.table({"word": pa.array([], pa.string()), "other": pa.array([], pa.string()), "other_n": pa.array([], pa.int64())})

    def of(rows: np.ndarray) -> tuple[pa.Array, pa.Array]:
        lists = table["words"].filter(pa.array(rows)).combine_chunks()
        words = (pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists).flatten()
        return words.field("word"), words.field("n")

    words, counts = of(shift < 0)
    ours, parts = _letters(words), []
    for first, last in ((0, 0), (1, _SWAPS), (_SWAPS + 1, len(_SHIFTS))):  # own block, same length, one letter longer
        chosen = (shift >= first) & (shift <= last)
        if chosen.any():
            others, other_counts = of(chosen)
            at, to = map(pa.array, one_edit_pairs(ours, _letters(others)))
            here, there = words.take(at), others.take(to)
            parts.append((here, there, other_counts.take(to)))
            if first:  # words of one block meet twice, once at home and once as guests
                parts.append((there, here, counts.take(at)))
    return pa.table([pa.concat_arrays(column) for column in zip(*parts)], ["word", "other", "other_n"])


def near_words(words: DataFrame, part_words: int = 8192) -> DataFrame:
    """Both directions of all pairs of words that one edit parts: ``word``, ``other`` and ``other_n``.

    ``words`` holds different words and their counts, ``n``.  One edit changes the letter
    counts of a block by at most one in and one out, so a block visits itself and the
    few next to it.  Blocks are dealt into parts of about ``part_words`` words, and each
    step lets one part meet one part of every guest: no step grows with the
    vocabulary and no pair is lost.
    """
    ship_package(words.sparkSession)
    placed = words.select("word", "n", _block(F.col("word")).alias("block"))
    blocks = put_down(placed.groupBy("block").agg(F.ceil(F.count("*") / part_words).cast("int").alias("parts")).select(
        "block", "parts", F.monotonically_increasing_id().alias("id")), "letter-blocks")
    part = F.pmod(F.xxhash64("word"), "parts").cast("int")
    packed = put_down(placed.join(blocks, "block").groupBy("id", part.alias("part")).agg(
        F.collect_list(F.struct("word", "n")).alias("words")), "packed-words")

    shifts = F.array(*[F.array(*map(F.lit, shift)) for shift in _SHIFTS])
    guests = blocks.select(F.col("id").alias("guest"), F.col("parts").alias("guest_parts"), "block", F.posexplode(shifts).alias("shift", "by"))
    visits = guests.withColumn("block", F.zip_with("block", "by", lambda x, y: x - y)).join(blocks, "block")
    home_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("home_part")
    guest_part = F.explode(F.sequence(F.lit(0), F.col("guest_parts") - 1)).alias("guest_part")
    step = ["home", "home_part", "guest_part"]
    coming = visits.select("guest", F.col("id").alias("home"), "shift", "guest_parts", home_part).select("*", guest_part).select(
        *step, "shift", F.col("guest").alias("id"), F.col("guest_part").alias("part"))
    waiting = visits.groupBy(F.col("id").alias("home"), "parts").agg(F.max("guest_parts").alias("guest_parts")).select(
        "home", "guest_parts", home_part).select("*", guest_part).select(
        *step, F.lit(-1).alias("shift"), F.col("home").alias("id"), F.col("home_part").alias("part"))
    met = coming.unionByName(waiting).join(packed, ["id", "part"]).select(*step, "shift", "words")
    return met.groupBy(*step).applyInArrow(_meet, "word string, other string, other_n long")


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """``words`` with ``form``, ``root``, ``n_near`` and ``form_n``.

    A word's ``form`` is the most frequent word that one edit parts from it (of equal
    ones the first in code-point order), if that is at least ``times`` as frequent;
    else null.  ``root`` is where the forms lead in the end, the word itself if it has
    none.  ``n_near`` counts the words one edit away.

    ``words`` holds ``word`` and its count ``n``.  Null words are left out, and the
    counts of repeated words are added up.  Other columns are not kept.
    """
    words = put_down(words.filter("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.order"))
    has_form = F.col("form_n") >= times * F.col("n")
    found = put_down(found.select(
        "word", "n", F.when(has_form, F.col("best.other")).alias("form"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n")), "near-words")

    # Each round doubles the number of steps that a root lies ahead.  Counts grow with every step, so a few rounds do.
    roots, ahead = found.filter("form is not null").select("word", F.col("form").alias("root")), 1
    most = found.agg(F.max("form_n")).first()[0] or 0
    while times**ahead < most:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        roots = put_down(roots.join(on, "root", "left").select("word", F.coalesce("later", "root").alias("root")), "roots")
        ahead *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
