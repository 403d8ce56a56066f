"""Secrets in texts: known formats, and strings too random to be words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skucast.session import ship_package

#: Kinds of spans.  Spans that start together are listed in this order.
KINDS = ("assign", "access", "hex", "entropy")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A shorter run of hexadecimal digits is no match at any place.
_HEX = re.compile(r"[0-9a-f]{32,}")

Span = tuple[str, int, int]


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet, the bits a character that make a window of it suspicious, and what every such window holds."""

    alphabet: str
    bits: float
    holds: tuple[str, ...]


@dataclass(frozen=True)
class EntropyRule:
    """Settings of the search for random strings.

    ``allowed`` lists patterns of strings that are random but no secrets.  They are
    looked for in the string and the 16 characters before it; a find that touches
    a match is dropped.
    """

    window: int = 24
    classes: tuple[CharacterClass, ...] = (
        CharacterClass("0-9A-Fa-f", 3.0, ("0-9", "A-Fa-f")),
        CharacterClass("0-9A-Za-z+/_-", 4.0, ("0-9", "A-Z", "a-z")),
    )
    allowed: tuple[str, ...] = (
        r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
        r"(?i:sha(?:1|224|256|384|512)|md5|commit|checksum|digest|integrity)\W{1,3}[0-9A-Za-z+/_-]+",
        r"base64,[0-9A-Za-z+/]+",
        r"(?i:example|placeholder|abcdefgh|01234567)",
    )

    @cached_property
    def candidates(self) -> re.Pattern:
        return re.compile(f"[0-9A-Za-z+/_-]{{{self.window},}}")

    @cached_property
    def allow_list(self) -> re.Pattern | None:
        return re.compile("|".join(self.allowed)) if self.allowed else None

    @cached_property
    def runs(self) -> list[tuple[re.Pattern, float, list[re.Pattern]]]:
        return [(re.compile(f"[{c.alphabet}]{{{self.window},}}"), c.bits, [re.compile(f"[{h}]") for h in c.holds])
                for c in self.classes]


def window_entropies(run: str, window: int) -> Iterator[float]:
    """Shannon entropy, in bits a character, of every window of ``run`` from left to right.

    A step changes two counts, so it moves the sum of ``c * log2(c)`` by two
    terms and never looks at the window again.
    """
    counts: dict[str, int] = {}
    terms = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    total = 0.0
    for at, character in enumerate(run):
        if at >= window:
            old = run[at - window]
            counts[old] -= 1
            total += terms[counts[old]] - terms[counts[old] + 1]
        count = counts.get(character, 0) + 1
        counts[character] = count
        total += terms[count] - terms[count - 1]
        if at >= window - 1:
            yield log2(window) - total / window


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order of their start, those that touch made one."""
    found: list[tuple[int, int]] = []
    for start, end in spans:
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(found[-1][1], end))
        else:
            found.append((start, end))
    return found


def _random_windows(run: re.Match, bits: float, holds: list[re.Pattern], window: int) -> Iterator[tuple[int, int]]:
    """Windows of a run that reach ``bits`` and hold every needed kind of character."""
    word, start = run.group(), run.start()
    nexts = [-1] * len(holds)  # the first place of each kind from the window's start on
    for at, entropy in enumerate(window_entropies(word, window)):
        if entropy < bits:
            continue
        for k, needed in enumerate(holds):
            if nexts[k] < at:
                match = needed.search(word, at)
                nexts[k] = match.start() if match else len(word)
        if max(nexts, default=-1) < at + window:
            yield start + at, start + at + window


def random_spans(text: str, rule: EntropyRule) -> list[tuple[int, int]]:
    """Joined windows of high entropy in the text's long strings, less those that touch something allowed."""
    found: list[tuple[int, int]] = []
    for candidate in rule.candidates.finditer(text):
        spans = [span for pattern, bits, holds in rule.runs for run in pattern.finditer(text, *candidate.span())
                 for span in _joined(_random_windows(run, bits, holds, rule.window))]
        if spans and rule.allow_list:
            start, end = max(candidate.start() - 16, 0), candidate.end()
            allowed = _joined(m.span() for m in rule.allow_list.finditer(text, start, end))
            spans = [s for s in spans if not any(a < s[1] and s[0] < b for a, b in allowed)]
        found += _joined(sorted(spans))
    return found


def secret_spans(text: str | None, rule: EntropyRule) -> list[Span]:
    """All spans of a text, by start and then kind, in code points with the end left out."""
    if not text:
        return []
    spans: list[Span] = []
    lower = text.encode("utf-8", "surrogatepass").lower()
    if any(word in lower for word in _KEYWORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = list(spans)
    spans += [("entropy", start, end) for start, end in random_spans(text, rule)
              if not any(a <= start and end <= b for _, a, b in known)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, text_col: str = "text", rule: EntropyRule | None = None) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind``, ``start`` and ``end`` (code points, end left out).

    Three kinds have a known format: ``assign`` (a value of eight or more
    characters given to a name such as password or token), ``access`` (access key
    ids) and ``hex`` (32 or more hexadecimal digits).  ``entropy`` spans are
    strings in which a sliding window is too random for its character class
    and that no known span holds already.  Spans are ordered by start, then kind.

    Whole texts are searched.  Null and empty texts have no spans, rows that
    repeat are searched alike, and a column named ``secrets`` is replaced.
    """
    ship_package(docs.sparkSession)
    rule = rule or EntropyRule()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py(), rule)] for t in texts], kind)

    spans = F.arrow_udf(search, "array<struct<kind: string, start: bigint, end: bigint>>")
    return docs.withColumn("secrets", spans(F.col(text_col)))


def spelled(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
