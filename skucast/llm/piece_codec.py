"""SentencePiece ids of whole texts, and the texts of ids."""

from __future__ import annotations

import re
import struct
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.session import ship_package

SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD = re.compile(f"[{_LATIN}]+")


class PieceCodec(dict):
    """Encodes with an Aho-Corasick automaton over all pieces and a Viterbi pass.

    The automaton reports the pieces that end at each position, the longest
    first and the others over its output links, and each relaxes the best score
    of its end.  A byte-pair model allows a step only between pieces that would
    not have merged across their border; that leaves one path, the one its merges
    give.  A unigram model (``merges=False``) allows every step.

    Pieces never go on after a word, so the codec is a dict of words it has met,
    up to ``max_words``; it encodes others each time.  The same goes for borders
    between two pieces, up to ``max_pairs``.
    """

    def __init__(self, model: bytes, merges: bool = True, max_words: int = 150_000, max_pairs: int = 1_000_000):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.merges, self.max_words, self.max_pairs = merges, max_words, max_pairs
        size = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (self.library.is_byte(i) or self.library.is_control(i)
                                                 or self.library.is_unknown(i) or self.library.is_unused(i))]
        self.rank = {self.pieces[i]: self.library.get_score(i) for i in normal}
        self.automaton = ahocorasick.Automaton()
        for i in normal:
            self.automaton.add_word(self.pieces[i], (i, len(self.pieces[i]), self.library.get_score(i)))
        self.automaton.make_automaton()
        self.known = {p for p in self.rank if len(p) == 1}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        back = {i: bytes([b]) for b, i in self.bytes.items()}
        spelled = [back.get(i, p.replace(SPACE, " ").encode() if p in self.rank else b"") for i, p in enumerate(self.pieces)]
        self.spelled = pa.array(spelled, pa.large_binary())
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.rank):
            raise ValueError("this model has pieces that go on after a word")
        self.borders: dict[int, bool] = {}  # by left * number of pieces + right
        self.chunks = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        # Where no piece goes on from a Latin letter to anything else, what follows the first letters stands alone.
        self.splits = not any(re.search(f"[{_LATIN}][^{_LATIN}]", p) for p in self.rank)
        self.tails: dict[str, bytes] = {}

    def _holds(self, left: int, right: int) -> bool:
        """Whether merging the letters of two pieces in a row gives these two again."""
        parts = list(self.pieces[left] + self.pieces[right])
        while len(parts) > 1:
            scores = [self.rank.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            top = max(scores)
            if top == -np.inf:
                break
            at = scores.index(top)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [self.pieces[left], self.pieces[right]]

    def _merged_path(self, word: str) -> list[int]:
        """The one path whose borders all hold: each end keeps the first piece that is allowed there."""
        borders, size = self.borders, len(self.pieces)
        last, begun, done = [-1] * (len(word) + 1), [0] * (len(word) + 1), -1
        for at, (piece, length, _) in self.automaton.iter(word):
            if at == done:
                continue  # one path leads here, and it is found
            start = at + 1 - length
            if start:
                pair = last[start] * size + piece
                holds = borders.get(pair)
                if holds is None:
                    holds = self._holds(last[start], piece)
                    if len(borders) < self.max_pairs:
                        borders[pair] = holds
                if not holds:
                    continue
            last[at + 1], begun[at + 1], done = piece, start, at
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at = begun[at]
        return path[::-1]

    def _best_path(self, word: str) -> list[int]:
        if self.merges:
            return self._merged_path(word)
        best, last, begun = [0.0] + [-np.inf] * len(word), [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end, (piece, length, score) in self.automaton.iter(word):
            end, start = end + 1, end + 1 - length
            if best[start] + score > best[end]:
                best[end], last[end], begun[end] = best[start] + score, piece, start
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at = begun[at]
        return path[::-1]

    def _spell(self, chunk: str) -> bytes:
        """The ids of a chunk; characters without a piece of their own are spelled in bytes."""
        ids: list[int] = []
        for known, run in groupby(chunk, self.known.__contains__) if not self.known.issuperset(chunk) else [(True, chunk)]:
            if known:
                ids += self._best_path("".join(run))
            else:
                spelled = "".join(run).encode("utf-8", "surrogatepass")
                ids += [self.bytes.get(b, self.library.unk_id()) for b in spelled]
        return struct.pack(f"<{len(ids)}i", *ids)

    def __missing__(self, word: str) -> bytes:
        """A word after a space; one that begins with a line break has no space before it."""
        letters = self.splits and _WORD.match(word)
        if letters and letters.end() < len(word):
            tail = word[letters.end():]
            ids = self.tails.get(tail)
            if ids is None:
                ids = self._spell(tail)
                if len(self.tails) < self.max_words:
                    self.tails[tail] = ids
            return self[letters[0]] + ids  # not kept, which leaves room for words
        value = self._spell(word if word.startswith("\n") else SPACE + word)
        if len(self) < self.max_words:
            self[word] = value
        return value

    def encode(self, text: str | None) -> bytes:
        """A text's ids as little-endian 32-bit integers; none for null or empty texts."""
        if not text:
            return b""
        text = self.library.normalize(text)
        if text.startswith(SPACE) and SPACE * 2 not in text:
            return b"".join(map(self.__getitem__, text[1:].replace("\n", SPACE + "\n").split(SPACE)))
        return b"".join(map(self._spell, self.chunks.findall(text)))

    def decode(self, ids: pa.Array) -> str:
        spelled = self.spelled.take(ids)  # its bytes stand next to each other
        return str(spelled.buffers()[2] or b"", "utf-8", "replace").removeprefix(" ")


_CODECS: dict[tuple[int, bool], PieceCodec] = {}


def _codec(model: Broadcast, merges: bool) -> PieceCodec:
    key = (hash(model.value), merges)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = PieceCodec(model.value, merges)
    return _CODECS[key]


def _share(docs: DataFrame, path: str) -> Broadcast:
    ship_package(docs.sparkSession)
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", merges: bool = True) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int) in place of any column of that name.

    Whole texts are encoded.  An empty text has no ids, and a null one has null.
    """
    model = _share(docs, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model, merges)
        found = [codec.encode(t.as_py()) for t in texts]
        ends = pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32())
        ids = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(found))])
        return pa.ListArray.from_arrays(ends, ids, mask=texts.is_null())

    # Spark repeats a deterministic function inside later ones that use its result; this one should run once.
    once = F.arrow_udf(encode, "array<int>").asNondeterministic()
    return docs.drop("piece_ids").select("*", once(F.col(text_col)).alias("piece_ids"))


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with ``decoded`` in place of any column of that name: the text of the ids, null for null."""
    model = _share(docs, model_path)

    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(model, True)
        return pa.array((codec.decode(ids.values) if ids.is_valid else None for ids in lists), pa.string())

    return docs.drop("decoded").select("*", F.arrow_udf(decode, "string")(F.col(ids_col)).alias("decoded"))
