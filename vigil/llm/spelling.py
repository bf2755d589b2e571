"""Spelling variants: rare words one edit away from a far more frequent word.

One inserted, deleted or replaced letter changes the letter counts of a word
by one or two in all. So words are points with a coordinate for each letter,
k-d trees over these points find the few that lie that close, and only their
words are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.text import byte_texts, slices

#: Letters of words: a-z and the Latin-1 range from À to ÿ. Each is one byte in Latin-1.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint8)
#: Words of one length that one task holds; longer lists are cut into boxes by a k-d tree.
BOX_WORDS = 50_000
#: About so many words decide where the boxes lie. Every word is then put into its box.
SAMPLE_WORDS = 200_000
LEAF_POINTS = 8
#: Pairs that are worked on at a time.
BLOCK = 1 << 17


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs in all texts: ``word``, ``n``."""
    pattern = re.compile("[A-Za-zÀ-ÿ]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found: Counter[str] = Counter()
                for content in byte_texts(batch.column("text")):
                    found.update(pattern.findall(content.lower().decode("utf-8", "replace")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def spelled(words: list[str]) -> np.ndarray:
    """Words of equal length as a matrix with a row for each word and a byte for each letter."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each of ``LETTERS`` stands in each row, in the smallest type that also holds differences."""
    kind = np.min_scalar_type(-letters.shape[1] - 2)
    return np.stack([(letters == letter).sum(axis=1, dtype=kind) for letter in LETTERS], axis=1)


@dataclass
class Tree:
    """A k-d tree. Node ``k`` holds the points ``order[start[k]:end[k]]`` within the box ``low[k]`` to ``high[k]``.

    ``child`` is the first of a node's two children, or -1 for a leaf.
    """

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build(points: np.ndarray, leaf: int, cells: bool = False) -> Tree:
    """Halve the points by the letter that varies most until a node has at most ``leaf`` or equal ones.

    Boxes fit their points tightly. With ``cells`` they fill all space
    between them, so that any other point lies in exactly one leaf.
    """
    order, ranges, child = np.arange(len(points)), [(0, len(points))], []
    limit = np.iinfo(points.dtype).max
    low = [np.zeros(points.shape[1], points.dtype)]
    high = [np.full(points.shape[1], limit, points.dtype)]
    for at, (start, end) in enumerate(ranges):
        part = points[order[start:end]]
        if not cells:
            low[at], high[at] = part.min(axis=0), part.max(axis=0)
        letter = int(part.var(axis=0).argmax()) if end - start > leaf else 0
        by = np.argsort(part[:, letter], kind="stable")
        edges = np.flatnonzero(np.diff(part[by, letter])) + 1
        if end - start <= leaf or not len(edges):
            child.append(-1)
            continue
        middle = int(edges[np.abs(edges - (end - start) // 2).argmin()])
        order[start:end] = order[start:end][by]
        child.append(len(ranges))
        ranges += [(start, start + middle), (start + middle, end)]
        low += [low[at], low[at].copy()]
        high += [high[at].copy(), high[at]]
        low[-1][letter] = part[by[middle], letter]
        high[-2][letter] = part[by[middle], letter] - 1
    start, end = np.array(ranges).T
    return Tree(order, start, end, np.array(child), np.array(low), np.array(high))


def leaves_near(points: np.ndarray, tree: Tree, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(point, leaf) for every leaf whose box lies at most ``radius`` from the point, letter differences summed.

    All points walk down the tree together; a point leaves out each node whose
    box is too far away, with all below it.
    """
    waiting = [(np.arange(len(points)), np.zeros(len(points), np.int64))]
    while waiting:
        point, node = waiting.pop()
        if len(point) > BLOCK:
            waiting += zip(np.array_split(point, 2), np.array_split(node, 2))
            continue
        place = points[point]
        apart = np.maximum(np.maximum(tree.low[node] - place, place - tree.high[node]), 0).sum(axis=1)
        point, node = point[apart <= radius], node[apart <= radius]
        ends = tree.child[node] < 0
        yield point[ends], node[ends]
        if not ends.all():
            point, child = point[~ends], tree.child[node[~ends]]
            waiting.append((np.tile(point, 2), np.append(child, child + 1)))


def spread(count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(owner, place) for each place from 0 to ``count[owner]``, in blocks of about ``BLOCK`` pairs."""
    ends = np.cumsum(count)
    for start in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
        at = np.arange(start, min(start + BLOCK, int(ends[-1])))
        owner = np.searchsorted(ends, at, side="right")
        yield owner, at - (ends - count)[owner]


def halves(letters: np.ndarray, head: int, tail: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``head`` and of the last ``tail`` letters of every row."""
    odd = np.random.default_rng(7).integers(1, 1 << 63, max(head, tail), np.uint64) | np.uint64(1)
    return letters[:, :head] @ odd[:head], letters[:, letters.shape[1] - tail:] @ odd[:tail]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether row by row one letter replaced (equal widths) or inserted (``long`` is one wider) turns one into the other."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def near_pairs(short: np.ndarray, long: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``short`` and ``long`` whose words are one edit apart.

    Words with equal letter counts share a point. Points that differ by
    exactly what one edit changes are found by range searches in a k-d tree;
    then their words are compared, first by halves, since an edit leaves one
    half as it is.
    """
    radius = 2 if short.shape[1] == long.shape[1] else 1
    width = long.shape[1]
    first = halves(short, width // 2, short.shape[1] - width // 2 + radius % 2)
    second = halves(long, width // 2, width - width // 2)
    kind = np.min_scalar_type(-width - 2)
    counts = [letter_counts(x).astype(kind) for x in (short, long)]
    used = counts[0].any(axis=0) | counts[1].any(axis=0)
    (a, a_of), (b, b_of) = (np.unique(x[:, used], axis=0, return_inverse=True) for x in counts)
    a_rows, b_rows = np.argsort(a_of, kind="stable"), np.argsort(b_of, kind="stable")
    a_size, b_size = np.bincount(a_of), np.bincount(b_of)
    a_start, b_start = np.cumsum(a_size) - a_size, np.cumsum(b_size) - b_size
    tree = build(b, LEAF_POINTS)
    for point, leaf in leaves_near(a, tree, radius):
        for owner, place in spread((tree.end - tree.start)[leaf]):
            p, q = point[owner], tree.order[tree.start[leaf[owner]] + place]
            close = np.abs(a[p] - b[q]).sum(axis=1) == radius
            p, q = p[close], q[close]
            for pair, word in spread(a_size[p] * b_size[q]):
                i = a_rows[a_start[p[pair]] + word // b_size[q[pair]]]
                j = b_rows[b_start[q[pair]] + word % b_size[q[pair]]]
                alike = (first[0][i] == second[0][j]) | (first[1][i] == second[1][j])
                i, j = i[alike], j[alike]
                edit = one_edit_apart(short[i], long[j])
                yield i[edit], j[edit]


def boxes(words: DataFrame) -> dict[int, Tree]:
    """For each length with more than ``BOX_WORDS`` words, a tree whose leaves are the boxes of single tasks."""
    crowded = {r.length: r["count"] for r in words.groupBy(F.length("word").alias("length")).count()
               .filter(F.col("count") > BOX_WORDS).collect()}
    if not crowded:
        return {}
    share = min(1.0, SAMPLE_WORDS / sum(crowded.values()))
    sample = words.filter(F.length("word").isin(*crowded)).filter(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20))
    found = sample.select("word").toPandas()["word"].sort_values()
    trees = {}
    for length, chosen in found.groupby(found.str.len()):
        points = letter_counts(spelled(chosen.tolist()))
        trees[length] = build(points, max(1, int(BOX_WORDS * len(points) / crowded[length])), cells=True)
    return trees


def dealt(words: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """Every word in its own box, and as a guest in each other box where it may have near words.

    Of two boxes of one length the later one hosts; of two lengths, the longer.
    """
    def homes(letters: np.ndarray, length: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if length not in trees:
            return iter([(np.arange(len(letters)), np.zeros(len(letters), np.int64))])
        tree = trees[length]
        return leaves_near(letter_counts(letters).astype(tree.low.dtype), tree, radius)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = np.array(batch.column("word").to_pylist(), object)
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                letters = spelled(texts[rows].tolist())
                home = np.zeros(len(rows), np.int64)
                for i, box in homes(letters, length, 0):
                    home[i] = box
                found = [(np.arange(len(rows)), home, length)]
                found += [(i[box > home[i]], box[box > home[i]], length) for i, box in homes(letters, length, 2)]
                found += [(i, box, length + 1) for i, box in homes(letters, length + 1, 1)]
                for k, (i, box, host) in enumerate(found):
                    chosen = batch.take(pa.array(rows[i]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(i), host)), pa.array(box), pa.array(np.full(len(i), k == 0)),
                         chosen.column("word"), chosen.column("n")], ["length", "box", "resident", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "length long, box long, resident boolean, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near words: their number and the most frequent one.

    ``words`` has distinct words (``word``) with their frequency (``n``).
    Returns ``word``, ``n_near``, ``near_n`` and ``near``; of equally frequent
    near words the first in code-point order.
    """
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "descending"), ("word", "ascending")])
        texts, resident = np.array(table["word"].to_pylist(), object), table["resident"].to_numpy()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        host = table["length"][0].as_py()
        own, guests, shorter = (np.flatnonzero(x) for x in (resident, ~resident & (lengths == host), lengths < host))
        number, best = np.zeros(len(texts), np.int64), np.full(len(texts), len(texts))

        def credit(near: np.ndarray, to: np.ndarray) -> None:
            np.add.at(number, to, 1)
            np.minimum.at(best, to, near)

        for others in (own, guests, shorter):
            if len(others) and len(own):
                for i, j in near_pairs(spelled(texts[others].tolist()), spelled(texts[own].tolist())):
                    credit(own[j], others[i])
                    if others is not own:
                        credit(others[i], own[j])
        found = np.flatnonzero(number)
        near = table.take(pa.array(best[found]))
        return pa.table([pa.array(texts[found], pa.string()), pa.array(number[found]), near["n"], near["word"]],
                        ["word", "n_near", "near_n", "near"])

    groups = dealt(words, boxes(words)).groupBy("length", "box")
    found = groups.applyInArrow(search, "word string, n_near long, near_n long, near string")
    first = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("first")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first)
    return found.select("word", "n_near", (-F.col("first.n")).alias("near_n"), F.col("first.near").alias("near"))


def group_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2,
                   ratio: int = 10) -> DataFrame:
    """Tie each rare spelling to the frequent word that it probably stands for.

    Words are runs of letters from all texts, A-Z lower-cased, of at least
    ``min_length`` letters and ``min_count`` occurrences. A word's ``form`` is
    its most frequent near word if that is ``ratio`` times as frequent at
    least, else null; ``root`` follows the forms to the last one. Null and
    empty texts have no words; an empty table gives none. Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word.
    """
    words = stored(count_words(docs, text, min_length).filter(F.col("n") >= min_count), "words")
    near = near_words(words)
    variant = F.col("near_n") >= ratio * F.col("n")
    marked = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(variant, F.col("near")).alias("form"), F.when(variant, F.col("near_n")).alias("form_n")), "variants")
    roots = follow(marked.filter("form is not null").select("word", F.col("form").alias("root")))
    return marked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(links: DataFrame) -> DataFrame:
    """Replace each ``root`` by the end of its chain of links; every round doubles the steps taken."""
    while True:
        links = stored(links, "roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(onward, "root")
        if longer.isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
