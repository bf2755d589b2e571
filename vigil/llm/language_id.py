"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text import byte_texts, map_texts, slices

#: Length of a profile: the most frequent n-grams of a language or document, best first.
PROFILE_SIZE = 400
UNKNOWN = "und"
SPACE = 32
#: Characters whose n-grams are counted at a time.
BLOCK = 1 << 20


@cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    def letter(code: int) -> int:
        char = chr(code)
        lower = char.lower()
        return SPACE if not char.isalpha() else ord(lower) if len(lower) == 1 else code

    return np.fromiter(map(letter, range(0x110000)), np.uint32, 0x110000)


def grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, as sorted numbers, and how often each occurs.

    Words are runs of letters with a space on either side; an n-gram never
    reaches from one word into the next.
    """
    codes = letters()[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    codes = np.concatenate([[SPACE], codes, [SPACE]])
    codes = codes[(codes != SPACE) | np.append(True, codes[:-1] != SPACE)].astype(np.uint64)
    codes = np.append(codes, [np.uint64(SPACE)] * 2)
    parts = []
    for start in range(0, len(codes) - 2, BLOCK):
        one, two, three = (codes[start + k:min(start + BLOCK, len(codes) - 2) + k] for k in range(3))
        pairs, inside = one << np.uint64(21) | two, two != SPACE
        parts.append(np.unique(np.concatenate([
            one[one != SPACE], pairs[(one != SPACE) | inside], (pairs << np.uint64(21) | three)[inside],
        ]), return_counts=True))
    if len(parts) == 1:
        return parts[0]
    found, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return found, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def most_frequent(found: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, best first; of equally frequent ones the smaller number leads."""
    return found[np.argsort(-count, kind="stable")[:size]]


def fit(docs: DataFrame, language: str = "lang", text: str = "text", size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The profile of every language in ``docs``, from all of its texts.

    Rows without a language or text are passed over. Tasks count the n-grams
    of their texts; only the profiles, ``size`` numbers a language, reach the
    driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                texts: dict[str, list[bytes]] = {}
                for name, content in zip(batch.column("language").to_pylist(), byte_texts(batch.column("text"))):
                    texts.setdefault(name, []).append(content)
                for name, contents in texts.items():
                    found, counts = grams(b" ".join(contents))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts)],
                        ["language", "gram", "n"])

    known = docs.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    counted = known.mapInArrow(count, "language string, gram long, n long")
    counted = counted.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    best = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("place", best).filter(F.col("place") <= size).toPandas()
    return {name: part.sort_values("place")["gram"].to_numpy(np.uint64) for name, part in rows.groupby("language")}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", size: int = PROFILE_SIZE,
             keep_text: bool = True) -> DataFrame:
    """Add the language of the nearest profile (``lang_pred``) and how near it is (``score``, 0 to 1).

    The distance sums, over the document's most frequent n-grams, how many
    places each one stands apart from its place in the language's profile; one
    that the profile lacks counts ``size`` places. Of equally near languages
    the first by name wins. Null texts, texts without a letter, and all texts
    if no language was learned, give ``und`` with score 0. Columns of ``docs``
    with the names of the new ones are replaced, all others and all rows stay.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    places = np.full((len(known) + 1, len(names)), -1, np.int32)
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def nearest(content: bytes) -> tuple[str, float]:
        own = most_frequent(*grams(content), size)
        if not len(own) or not names:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        apart = np.abs(places[at] - np.arange(len(own), dtype=np.int32)[:, None])
        distance = np.where(places[at] < 0, size, apart).sum(axis=0)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (size * len(own))

    def compute(texts: list[bytes]) -> dict:
        found = [nearest(t) for t in texts]
        return {"lang_pred": [name for name, _ in found], "score": [score for _, score in found]}

    return map_texts(docs, text, compute, "lang_pred string, score double", keep_text)
