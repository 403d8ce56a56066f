"""Token ids of whole texts, looked up word by word."""

from __future__ import annotations

import re
import struct

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Lower-case words of Latin letters go straight to the tokenizer's merges.
_PLAIN = re.compile("[a-zß-öø-ɏ]+")


class WordEncoder(dict):
    """Encodes texts with a tokenizer that treats words apart and drops white space.

    A dict from words to their ids as little-endian 32-bit integers.  It keeps
    the first ``max_words`` words that it meets (frequent ones come early) and
    encodes others each time, so its memory is bounded and the ids are always
    those that the tokenizer gives for the whole text.
    """

    def __init__(self, definition: str, max_words: int = 800_000):
        super().__init__()
        self.tokenizer, self.max_words = Tokenizer.from_str(definition), max_words
        if self.ids("a b.\na") != self.ids("a") + self.ids("b.") + self.ids("a"):
            raise ValueError("this tokenizer does not treat words apart")
        # The library's own byte alphabet: printable Latin-1 characters stand for themselves, the rest follow from 256.
        same = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(same)]
        self.alphabet = {b: 256 + k for k, b in enumerate(rest)}
        self.plain, self.lowers = False, self.ids("ÉA") == self.ids("éa")
        self.plain = self.lowers and all(self[w] == self._packed(self.ids(w)) and self._merged(w) == self.ids(w)
                                         for w in ("straße", "été", "señor", "a"))

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merged(self, word: str) -> list[int]:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.alphabet)
        return [t.id for t in self.tokenizer.model.tokenize(spelled)]

    def __missing__(self, word: str) -> bytes:
        if self.plain and word[-1:] in (".", ",") and _PLAIN.fullmatch(word, 0, len(word) - 1):
            value = self[word[:-1]] + self[word[-1]]  # one mark after letters is a part of its own
        else:
            value = self._packed(self._merged(word) if self.plain and _PLAIN.fullmatch(word) else self.ids(word))
        if len(self) < self.max_words:
            self[word] = value
        return value

    def encode(self, text: str | None) -> bytes:
        """All ids of a text, four bytes each; none for a null text."""
        if not text:
            return b""
        if self.lowers and "Σ" not in text:  # the only letter whose lower case depends on its place
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[int, WordEncoder] = {}


def encoder_of(definition: Broadcast, max_words: int = 800_000) -> WordEncoder:
    """The encoder of a broadcast tokenizer file; a Python worker keeps it between tasks."""
    text = definition.value
    key = hash((text, max_words))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(text, max_words)
    return _ENCODERS[key]


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few megabytes) to the executors, which need no copy of their own."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
