"""Texts cut in three and put together again so that a model learns to fill in the middle."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skucast.llm.common import free_name
from skucast.session import ship_package

UNITS = ("character", "word")


class CutIndex:
    """Finds the place of the k-th unit of a UTF-8 text without counting through it.

    The text is parted into blocks of a fixed number of bytes.  A Fenwick tree over
    the blocks sums the units and the code points that begin in them.  A search
    goes down the tree by halving steps to the block that holds the unit, and only
    that block is looked at.

    A ``word`` unit is a word with the white space behind it; white space before the
    first word is a unit of its own.
    """

    def __init__(self, raw: bytes, unit: str = "character", block: int = 4096):
        self.bytes, self.unit, self.block = np.frombuffer(raw, np.uint8), unit, block
        edges = np.arange(0, len(raw), block)
        points = self._points(0, len(raw))
        units = points if unit == "character" else self._words(0, len(raw))
        self.blocks = len(edges)
        self.tree = np.zeros((self.blocks + 1, 2), np.int64)
        if self.blocks:
            self.tree[1:, 0] = np.add.reduceat(units, edges, dtype=np.int64)
            self.tree[1:, 1] = np.add.reduceat(points, edges, dtype=np.int64)
        self.n_units, self.n_points = (int(n) for n in self.tree.sum(axis=0))
        for node in range(1, self.blocks + 1):
            parent = node + (node & -node)
            if parent <= self.blocks:
                self.tree[parent] += self.tree[node]

    def _points(self, start: int, end: int) -> np.ndarray:
        return (self.bytes[start:end] & 0xC0) != 0x80

    def _words(self, start: int, end: int) -> np.ndarray:
        part = self.bytes[max(start - 1, 0) : end]
        space = (part == 32) | ((part >= 9) & (part <= 13))
        begins = ~space[1:] & space[:-1]
        return begins if start else np.concatenate([np.ones(min(end, 1), bool), begins])

    def find(self, unit: int) -> tuple[int, int]:
        """The byte at which unit number ``unit`` (from 0) begins, and the code points before it; the end for ``n_units``."""
        if unit >= self.n_units:
            return len(self.bytes), self.n_points
        node, before = 0, np.zeros(2, np.int64)
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            if node + step <= self.blocks and before[0] + self.tree[node + step, 0] <= unit:
                node += step
                before = before + self.tree[node]
        start = node * self.block
        end = min(start + self.block, len(self.bytes))
        begins = self._points(start, end) if self.unit == "character" else self._words(start, end)
        at = int(np.flatnonzero(begins)[unit - before[0]])
        return start + at, int(before[1]) + int(np.count_nonzero(self._points(start, start + at)))


@dataclass(frozen=True)
class InfillingRule:
    """How texts are cut and put together.

    ``changed`` of a hundred texts are cut, and ``suffix_first`` of a hundred of
    those begin with the suffix.  ``marks`` stand before prefix, suffix and middle.
    """

    seed: int = 1
    changed: int = 90
    suffix_first: int = 20
    marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    unit: str = "character"
    block: int = 4096


def infill(key: str, text: str, rule: InfillingRule) -> dict:
    """One text's form, number of units, lengths and output."""
    raw = text.encode("utf-8", "surrogatepass")
    index = CutIndex(raw, rule.unit, rule.block)
    digest = hashlib.sha256(f"{rule.seed}:{key}".encode()).hexdigest()
    one, two, kept, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or kept % 100 >= rule.changed or any(mark in text for mark in rule.marks):
        return {"form": "plain", "n_units": index.n_units, "prefix_chars": None, "middle_chars": None, "output": text}
    first, second = sorted((one % (index.n_units + 1), two % (index.n_units + 1)))
    (start, before), (end, until) = index.find(first), index.find(second)
    parts = [raw[:start], raw[end:], raw[start:end]]
    prefix, suffix, middle = (mark.encode() + part for mark, part in zip(rule.marks, parts))
    form = "spm" if order % 100 < rule.suffix_first else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return {"form": form, "n_units": index.n_units, "prefix_chars": before, "middle_chars": until - before,
            "output": output.decode("utf-8", "surrogatepass")}


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rule: InfillingRule | None = None) -> DataFrame:
    """``docs`` with ``form``, ``n_units``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A hash of the id sets both cuts, so a rerun gives the same rows wherever
    they are computed.  The whole text is used and nothing of it is lost:
    ``restored`` gives it back.  ``psm`` puts out prefix, suffix, middle and ``spm``
    suffix, prefix, middle.  ``plain`` texts stay as they are and have null lengths:
    empty ones, those that hold a mark already, and the share that the rule leaves.

    Null texts count as empty.  Rows that repeat an id are cut at the same random
    numbers, and null ids share one draw.  Columns of the new names are replaced.
    """
    rule = rule or InfillingRule()
    if rule.unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    ship_package(docs.sparkSession)
    fields = [("form", "string"), ("n_units", "bigint"), ("prefix_chars", "bigint"), ("middle_chars", "bigint"), ("output", "string")]
    kind = pa.struct([(name, pa.string() if t == "string" else pa.int64()) for name, t in fields])

    def cut(keys: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([infill(k.as_py() or "", t.as_py() or "", rule) for k, t in zip(keys, texts)], kind)

    made = F.arrow_udf(cut, "struct<" + ", ".join(f"{name}: {t}" for name, t in fields) + ">")
    kept, new = docs.drop(*[name for name, _ in fields]).columns, free_name(docs, "made")
    return docs.select(*kept, made(F.col(id_col).cast("string"), F.col(text_col)).alias(new)).select(*kept, f"{new}.*")


def restored(output: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that an output was made from.  Marks stand in it once each, as texts that hold one stay plain."""
    prefix_mark, suffix_mark, middle_mark = marks
    ends = F.substring_index(output, middle_mark, 1)
    middle = F.substring_index(output, middle_mark, -1)
    psm = F.concat(F.substring_index(F.substring_index(ends, suffix_mark, 1), prefix_mark, -1), middle,
                   F.substring_index(ends, suffix_mark, -1))
    spm = F.concat(F.substring_index(ends, prefix_mark, -1), middle,
                   F.substring_index(F.substring_index(ends, prefix_mark, 1), suffix_mark, -1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
