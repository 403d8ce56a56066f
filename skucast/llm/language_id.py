"""The language of a text: averaged hashed subword embeddings under a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skucast.llm.common import free_name, hand_back
from skucast.session import ship_package

BUCKETS = 1 << 15
#: ASCII letters in lower case and all bytes of other scripts stay; everything else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket is hit by the text's runs of two, three and four bytes, word edges included."""
    raw = b" " + text.encode("utf-8", "surrogatepass").translate(_LETTERS) + b" "
    counts = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(raw) - 1, 1 << 16):
        codes = np.frombuffer(raw[at : at + (1 << 16) + 3], np.uint8).astype(np.uint32)
        run = codes
        for size in (2, 3, 4):
            run = run[:-1] * np.uint32(0x01000193) + codes[size - 1 :] + np.uint32(size)
            starts = run[: min(len(run), 1 << 16)]
            if len(starts):
                counts += np.bincount((starts * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=BUCKETS)
    return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """``table`` maps a bucket straight to the scores of all languages (embedding times output weights)."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def scores(self, text: str) -> np.ndarray:
        counts = subword_counts(text)
        return self.probabilities(counts @ self.table / max(counts.sum(), 1))

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        logits = (sums + self.bias) / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def fit(texts: list[str], labels: list[str], dims: int = 16, epochs: int = 8, rate: float = 0.5,
        wrongly_rejected: float = 0.001, seed: int = 7) -> LanguageModel | None:
    """Train by stochastic gradient descent; every fifth text is held back for calibration.

    Calibration fits one temperature to the held-back texts and then sets the
    rejection limit so that a share of ``wrongly_rejected`` of them, at most,
    would fall below it; the limit is never over one half.
    """
    languages = sorted(set(labels))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    target = np.array([languages.index(x) for x in labels])
    rows = []
    for text in texts:
        counts = subword_counts(text)
        hit = np.flatnonzero(counts)
        rows.append((hit, counts[hit] / max(counts.sum(), 1)))
    held = np.arange(len(rows)) % 5 == 4
    embed = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    out, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(train):
            hit, share = rows[k]
            mean = share @ embed[hit]
            logits = mean @ out + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target[k]] -= 1
            back = out @ error
            out -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            embed[hit] -= (step * 50) * np.outer(share, back)
    table = embed @ out
    check = np.flatnonzero(held) if held.any() else train
    sums = np.stack([rows[k][1] @ table[rows[k][0]] for k in check])

    def loss(temperature: float) -> float:
        model = LanguageModel(languages, table, bias, temperature, 0)
        return -sum(np.log(max(model.probabilities(s)[t], 1e-12)) for s, t in zip(sums, target[check]))

    temperature = min(2.0 ** np.arange(-4, 5), key=loss)
    model = LanguageModel(languages, table, bias, float(temperature), 0)
    best = np.sort([model.probabilities(s).max() for s in sums])
    limit = min(0.5, float(best[int(wrongly_rejected * len(best))]) * 0.999)
    return LanguageModel(languages, table, bias, float(temperature), limit)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         rows_per_language: int = 800, characters: int = 20_000) -> LanguageModel | None:
    """Fit on a bounded sample of labelled rows, the same one at every run.

    Up to ``rows_per_language`` texts of each language are taken in the order of
    a hash of their text, from those with 1 to ``characters`` characters.  Null
    texts and labels are left out.  No labelled rows give no model.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.length("text").between(1, characters))
    first = Window.partitionBy("lang").orderBy("order", "text")
    sample = (usable.withColumn("order", F.xxhash64("text")).withColumn("nth", F.row_number().over(first))
              .filter(F.col("nth") <= rows_per_language).orderBy("order", "lang").select("text", "lang").collect())
    return fit([r.text for r in sample], [r.lang for r in sample])


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, which replace columns of those names.

    The whole text counts.  ``score`` is the calibrated probability of the
    predicted language, and ``accepted`` is false below the model's rejection
    limit.  A null text, or one without a letter, is ``und`` with score 0 and
    rejected; so is everything if there is no model.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model, found = shared.value, []
        for text in texts.to_pylist():
            if model is None or not has_letter(text):
                found.append({"lang": "und", "score": 0.0, "accepted": False})
                continue
            odds = model.scores(text)
            best = int(odds.argmax())
            found.append({"lang": model.languages[best], "score": float(odds[best]),
                          "accepted": bool(odds[best] >= model.reject_below)})
        hand_back()
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))

    docs = docs.drop("lang_pred", "score", "accepted")
    guess = free_name(docs, "guess")
    guessed = F.arrow_udf(predict, "lang string, score double, accepted boolean")(F.col(text_col))
    return docs.select("*", guessed.alias(guess)).select(
        *docs.columns, F.col(guess)["lang"].alias("lang_pred"), F.col(guess)["score"].alias("score"),
        F.col(guess)["accepted"].alias("accepted"))
