"""Toxicity: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.boosting import sigmoid
from vigil.llm.labels import training_rows
from vigil.llm.text import map_texts, plain_words

HASH_BITS = 20
MAX_TRAINING_ROWS = 8_000
#: Word pairs at these distances are features beside the words themselves: 1 is a bigram, more a skip-gram.
PAIR_DISTANCES = (1, 2)


def grams(text: bytes) -> list[np.ndarray]:
    """Hashed features of one text: words, bigrams and one-word skip-grams, repeats included."""
    words = plain_words(text)
    codes = np.fromiter(map(crc32, words), np.uint32, len(words))
    found = [codes]
    for distance in PAIR_DISTANCES:
        first, second = codes[:-distance], codes[distance:]
        found.append((first * np.uint32(0x9E3779B1 + 2 * distance)) ^ (second >> np.uint32(7)) ^ (second << np.uint32(25)))
    return [(f * np.uint32(0x85EBCA6B)) >> np.uint32(32 - HASH_BITS) for f in found]


@dataclass
class Weights:
    """A trained model: the few hashed features that L1 left with a weight."""

    bias: float
    index: np.ndarray
    weight: np.ndarray

    def table(self) -> np.ndarray:
        """One weight for each hash value, mostly zero (4 MB)."""
        table = np.zeros(1 << HASH_BITS, np.float32)
        table[self.index] = self.weight
        return table


def train(rows: Iterable[tuple[np.ndarray, int]], epochs: int = 5, alpha: float = 3.0, beta: float = 1.0,
          l1: float | None = None, l2: float = 0.1, min_rows: int = 3) -> Weights:
    """FTRL-proximal over rows of (distinct hashed features, label).

    Each coordinate has its own learning rate, which shrinks with the
    gradients it has seen; one whose summed gradient stays within ``l1`` keeps
    weight zero, so words that only chance ties to the label drop out. By
    default ``l1`` rises with the root of the number of rows, as chance sums
    do, up to 6. Features of fewer than ``min_rows`` rows are left out. No
    rows give the score 0.5.
    """
    rows = list(rows)
    count = np.zeros(1 << HASH_BITS, np.int64)
    for features, _ in rows:
        count[features] += 1
    rows = [(features[count[features] >= min_rows], label) for features, label in rows]
    l1 = min(6.0, 0.11 * len(rows) ** 0.5) if l1 is None else l1
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    bias, seen = 0.0, 1.0
    for _ in range(epochs):
        for features, label in rows:
            zi, ni = z[features], n[features]
            w = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            g = float(sigmoid(np.array(bias + w.sum()))) - label
            grown = ni + g * g
            z[features] = zi + g - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[features] = grown
            seen += g * g
            bias -= alpha * g / np.sqrt(seen)
    index = np.flatnonzero(np.abs(z) > l1)
    zi, ni = z[index], n[index]
    return Weights(bias, index, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Weights:
    """Train on at most ``max_rows`` labelled documents (column ``toxic``); executors hash the texts."""

    def compute(texts: list[bytes]) -> dict:
        return {"features": [np.unique(np.concatenate(grams(t))).astype(np.uint32).tobytes() for t in texts]}

    rows = map_texts(training_rows(docs, labels, "toxic", max_rows), "text", compute, "features binary",
                     keep_text=False)
    order = F.xxhash64("doc_id", F.lit(1))
    table = rows.select("features", "label", order.alias("at")).toPandas().sort_values(["at", "features"])
    return train((np.frombuffer(f, np.uint32), int(y)) for f, y in zip(table["features"], table["label"]))


def score(docs: DataFrame, model: Weights, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher means likelier toxic) and ``predicted`` to every document.

    The whole text counts; a feature counts once however often it occurs. Null
    and empty texts get the score of the bias alone. Columns of ``docs`` with
    the names of the new ones are replaced, all others and all rows stay.
    """
    sparse = (model.bias, model.index, model.weight)
    cache: dict[str, np.ndarray] = {}

    def compute(texts: list[bytes]) -> dict:
        if "table" not in cache:
            cache["table"] = Weights(*sparse).table()
        table = cache["table"]
        margins = np.empty(len(texts))
        for k, text in enumerate(texts):
            hits = [f[table[f] != 0] for f in grams(text)]
            margins[k] = sparse[0] + table[np.unique(np.concatenate(hits))].sum(dtype=np.float64)
        return {"score": sigmoid(margins)}

    scored = map_texts(docs, text, compute, "score double", keep_text)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
