"""Quality rules: document statistics judged by boosted trees with monotonic constraints."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm import boosting
from vigil.llm.labels import training_rows
from vigil.llm.text import map_texts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Features of the trees; a marked one can only lower the score as it grows.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
    "same_as_previous_share": -1, "distinct_share": 0, "upper_share": -1, "shout_share": -1,
}
DIGITS = bytes(range(48, 58))
UPPER = bytes(range(65, 91))


def repeated_window_words(codes: np.ndarray, width: int = WINDOW) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more.

    ``codes`` holds one 64-bit hash per word. Windows are compared by a mixed
    64-bit hash, so two different windows of one text count as equal with a
    chance below one in 10^10 for a million words.
    """
    n = len(codes) - width + 1
    if n < 2:
        return 0
    mixed = np.zeros(n, np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    equal = np.diff(mixed[order].view(np.int64)) == 0
    if not equal.any():
        return 0
    found = np.zeros(n, bool)
    found[order[1:][equal]] = True
    found[order[:-1][equal]] = True
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(found), 1)
    np.add.at(edges, np.flatnonzero(found) + width, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The exact counts named in :data:`STATS` and the values of :data:`FEATURES` for one text."""
    words = text.split()
    n = len(words)
    chars = len(text.translate(None, CONTINUATION + SPACES))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    repeated = repeated_window_words(codes)
    counts = [n, chars, symbols, duplicates, repeated]
    per_word = 1 / max(n, 1)
    features = [
        float(np.log1p(n)), chars * per_word, symbols * per_word, duplicates / max(len(lines), 1),
        repeated * per_word, float((codes[1:] == codes[:-1]).sum()) * per_word, len(set(words)) * per_word,
        (len(text) - len(text.translate(None, UPPER))) / max(chars, 1), text.count(b"!") * per_word,
    ]
    return counts, features


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> boosting.Trees:
    """Train the trees on at most ``max_rows`` labelled documents (column ``quality``)."""
    names = list(FEATURES)

    def compute(texts: list[bytes]) -> dict:
        values = np.array([statistics(t)[1] for t in texts]).reshape(-1, len(names))
        return {name: values[:, k] for k, name in enumerate(names)}

    rows = training_rows(docs, labels, "quality", max_rows).select("doc_id", "text", "label")
    table = map_texts(rows, "text", compute, ", ".join(f"{n} double" for n in names), keep_text=False).toPandas()
    table = table.sort_values(["doc_id", *names])
    return boosting.train(table[names].to_numpy(float), table["label"].to_numpy(float), list(FEATURES.values()))


def judge(docs: DataFrame, model: boosting.Trees, text: str = "text", threshold: float = 0.5,
          keep_text: bool = True) -> DataFrame:
    """Add the statistics, the trees' ``quality`` and the verdict ``kept`` to every document.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of
    their words in repeated 8-word windows; those are never kept. The others
    are kept if the trees give label 1 a probability of at least
    ``threshold``. A null text counts as empty. Columns of ``docs`` with one
    of the new names are replaced; all other columns and all rows stay.
    """

    def compute(texts: list[bytes]) -> dict:
        both = [statistics(t) for t in texts]
        counts = np.array([c for c, _ in both], np.int64)
        scores = model.scores(np.array([f for _, f in both]))
        names = [part.split()[0] for part in STATS.split(", ")]
        return {name: counts[:, k] for k, name in enumerate(names)} | {"quality": scores}

    judged = map_texts(docs, text, compute, f"{STATS}, quality double", keep_text)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
