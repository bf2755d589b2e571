"""Benchmark decontamination: a prefix-filtered join of item windows with all documents, in DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.text import ascii_lower, packed

WINDOW = 10
#: Document words joined together; each piece also carries the words that a window starting in it needs.
PIECE = 64
#: Item windows joined in one pass over the documents: about 40 MB to broadcast.
PASS_WINDOWS = 200_000
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
WORD_ANY_CASE = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of digits, letters and non-ASCII characters; null has none."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every distinct ``window`` (array of words) with the ids of the ``items`` that hold it.

    A window is ten consecutive words; an item of fewer words is one window
    and one without words has none.
    """
    rows = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("words"))
    width = F.least(F.size("words"), F.lit(WINDOW))
    each = F.transform(F.sequence(F.lit(1), F.size("words") - width + 1), lambda k: F.slice("words", k, width))
    rows = rows.filter(F.size("words") > 0).select("item", F.explode(each).alias("window"))
    return rows.groupBy("window").agg(F.collect_set("item").alias("items"))


def prefixes(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each window's rarest word over all documents (``token``) and its place in the window (``offset``).

    A text that holds a window holds its rarest word, so that word alone is
    the necessary prefix of the window's words ordered by rarity.
    """
    tokens = windows.select(F.explode("window").alias("token")).distinct()
    seen = docs.select(F.explode("words").alias("token")).join(F.broadcast(tokens), "token", "left_semi")
    counts = seen.groupBy("token").count()
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "token"))
    # One row at most per word of a bounded set of windows; a word that many windows share stays spread out.
    placed = placed.join(F.broadcast(counts), "token", "left")
    order = F.struct(F.coalesce("count", F.lit(0)), "token", "offset")
    best = placed.groupBy("window").agg(F.min(order).alias("best"), F.first("items").alias("items"))
    return best.filter("best.col1 > 0").select("window", "items", "best.token", "best.offset")


def occurrences(docs: DataFrame, prefix: DataFrame, keys: list[str]) -> DataFrame:
    """Where windows occur: ``keys``, ``start`` and ``end`` (word positions) and ``items``.

    Documents are cut into pieces so that a joined row never carries a whole
    text. A match of the rare word gives the only place where its window can
    start; the window must start inside the piece, end inside the document,
    and then equal the words there.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    pieces = F.transform(starts, lambda at: F.struct(
        at.alias("base"), F.slice("words", at + 1, PIECE + WINDOW - 1).alias("part")))
    rows = docs.select(*keys, F.explode(pieces).alias("piece"))
    rows = rows.select(*keys, "piece.base", "piece.part", F.posexplode("piece.part").alias("at", "token"))
    start, width = F.col("at") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start < PIECE) & (start + width <= F.size("part"))
    same = F.when(fits, F.slice("part", start + 1, width) == F.col("window"))
    found = rows.join(F.broadcast(prefix), "token").filter(same)
    return found.select(*keys, (F.col("base") + start).alias("start"),
                        (F.col("base") + start + width).alias("end"), "items")


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Documents that hold windows of benchmark items: ``doc_id``, ``text_hash``, ``n_hit``, ``items``.

    ``n_hit`` counts the words inside any occurrence, each once; ``items``
    lists the ids with occurring windows. The item windows are a stated query
    set: they are joined in blocks of bounded size, each against all
    documents. Documents without a hit have no row. Rows equal in id and text
    share one row; items without an id count as hits but are not listed.
    """
    keys = ["doc_id", "text_hash"]
    read = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("words"))
    windows = stored(item_windows(items), "item-windows")
    passes = -(-windows.count() // PASS_WINDOWS) or 1
    found = []
    for k in range(passes):
        block = windows.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        found.append(occurrences(read, stored(prefixes(block, read), "window-prefixes"), keys))
    hits = reduce(DataFrame.union, found).groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["end"]).alias("upto"),
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n")),
        lambda a: a["n"])
    return hits.select(*keys, covered.alias("n_hit"), "items")


def with_leaks(docs: DataFrame, leaks: DataFrame, how: str) -> DataFrame:
    """Join documents that have ``doc_id`` and ``text_hash`` with their row of :func:`find_leaks`, null ids included."""
    leaks = leaks.withColumnsRenamed({"doc_id": "leak_id", "text_hash": "leak_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.col("text_hash") == F.col("leak_hash"))
    joined = docs.join(leaks, same, how)
    return joined.drop("text_hash", "leak_id", "leak_hash")


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Drop every document that holds a benchmark window; the rest stays as it is."""
    leaks = find_leaks(docs, items, text).select("doc_id", "text_hash")
    return with_leaks(packed(docs, "doc_id", F.xxhash64(text).alias("text_hash")), leaks, "left_anti").select("row.*")
