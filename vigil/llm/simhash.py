"""Near-duplicate documents by SimHash: fingerprints, a binary trie self-join and connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigil.llm.storage import stored
from vigil.llm.text import map_texts, packed

SEED = 42
#: Fingerprints that agree on a block of bits are joined in one task up to this number, else split further.
TASK_FINGERPRINTS = 100_000
#: Node pairs of the tries that are expanded at a time.
FRONTIER = 500_000
#: Node pairs with at most this many leaf pairs are compared leaf by leaf.
SMALL = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text`` (A-Z lower-cased), as a signed 64-bit number.

    A bit is set if it is set in over half of the shingles' hashes, repeats
    counted. A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16), None].view(np.uint8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprint(docs: DataFrame, shingle_words: int = 3, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``fingerprint`` (long) to every document; null texts count as empty."""
    return map_texts(docs, text, lambda texts: {"fingerprint": [fingerprint(t, shingle_words) for t in texts]},
                     "fingerprint long", keep_text)


def blocks(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of ``max_distance + 1`` blocks: two close fingerprints agree on one at least."""
    edges = np.linspace(0, 64, max_distance + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def close_pairs(
    values: np.ndarray, roots: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``max_distance`` bits, found by walking a binary trie against itself.

    ``values`` is sorted, so a trie node is a range of it. ``roots`` has a row
    (low, high, low, high, spent bits) for each pair of nodes at ``depth``; a
    node paired with itself stands for the pairs inside it. A pair of nodes is
    split by the next bit into up to four pairs; where the bits differ, one
    more bit is spent, and a pair that has spent too many is dropped with
    everything below it.
    """
    waiting = [(depth, roots)]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > FRONTIER:
            waiting += [(depth, part) for part in np.array_split(pairs, 2)]
            continue
        a0, a1, b0, b1, spent = pairs.T
        small = (a1 - a0) * (b1 - b0) <= SMALL
        if depth >= 64:
            small[:] = True
        if small.any():
            yield from leaf_pairs(values, pairs[small], max_distance)
            a0, a1, b0, b1, spent = pairs[~small].T
        if not len(a0):
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = (a0 != b0) | (a1 != b1)
        parts = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
                 tuple(x[other] for x in (am, a1, b0, bm, spent + 1))]
        children = np.concatenate([np.stack(p, axis=1) for p in parts])
        alive = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])
        waiting.append((depth + 1, children[alive & (children[:, 4] <= max_distance)]))


def leaf_pairs(values: np.ndarray, pairs: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the leaves under each pair of small nodes by counting differing bits."""
    a0, a1, b0, b1, _ = pairs.T
    width, count = b1 - b0, (a1 - a0) * (b1 - b0)
    owner = np.repeat(np.arange(len(pairs)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    i, j = a0[owner] + place // width[owner], b0[owner] + place % width[owner]
    near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_distance)
    yield i[near], j[near]


def merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of ``i`` and ``j`` pairwise; each position's label ends as the smallest of its set."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_distance`` bits.

    Every fingerprint goes to one group for each of ``max_distance + 1``
    blocks of its bits; close pairs share a group. A task walks the tries of
    its groups and returns a spanning set of links, at most one for each
    fingerprint and block, however many pairs are close. A group of over
    ``TASK_FINGERPRINTS`` is cut by its next six bits: each pair of subtrees
    that differ in few enough of them is its own task.
    """
    cut_bits = 6
    parts = F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned(F.shiftleft("fingerprint", start), 64 - width).alias("shared"),
                 rotated(F.col("fingerprint"), start).alias("value"))
        for k, (start, width) in enumerate(blocks(max_distance))]))
    rows = fingerprints.select(parts.alias("x")).select("x.*")
    crowded = rows.groupBy("block", "shared").count().filter(F.col("count") > TASK_FINGERPRINTS)
    crowded = crowded.select("block", "shared", F.lit(True).alias("crowded"))
    widths = F.element_at(F.array(*[F.lit(w) for _, w in blocks(max_distance)]), F.col("block") + 1)
    masks = [sum(1 << b for b in bits) for n in range(max_distance + 1) for bits in combinations(range(cut_bits), n)]
    # At most one group in TASK_FINGERPRINTS rows is crowded, which bounds the broadcast.
    rows = rows.join(F.broadcast(crowded), ["block", "shared"], "left").withColumn("width", widths)
    head = F.expr(f"shiftrightunsigned(shiftleft(value, width), {64 - cut_bits})")
    tasks = F.when(F.col("crowded"), F.transform(F.array(*[F.lit(m) for m in masks]), lambda m: F.struct(
        m.cast("long").alias("mask"), F.least(head, head.bitwiseXOR(m.cast("long"))).alias("head"))))
    whole = F.array(F.struct(F.lit(-1).cast("long").alias("mask"), F.lit(-1).cast("long").alias("head")))
    rows = rows.withColumn("task", F.explode(F.coalesce(tasks, whole)))
    rows = rows.select("block", "shared", "width", "task.mask", "task.head", "value")
    rows = rows.repartition("block", "shared", "mask", "head")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        table = pa.Table.from_batches(got)
        columns = {n: table.column(n).to_numpy() for n in table.column_names}
        for block, (start, width) in enumerate(blocks(max_distance)):
            own = columns["block"] == block
            for crossing in (False, True):
                chosen = own & ((columns["mask"] > 0) == crossing)
                if chosen.any():
                    yield from tried(*(columns[n][chosen] for n in ("value", "mask", "head")), start, width, crossing)

    def tried(value, mask, head, start, width, crossing) -> Iterator[pa.RecordBatch]:
        """Join the groups of one block: inside each trie, or between two subtrees of it."""
        value = value.view(np.uint64)
        # A subtree pair keeps its rows together: order by pair first, then by value.
        order = np.lexsort((value, head, mask, value >> np.uint64(64 - width)))
        value, mask, head = value[order], mask[order], head[order]
        shared = value >> np.uint64(64 - width)
        new = (np.diff(shared.view(np.int64)) != 0) | (np.diff(mask) != 0) | (np.diff(head) != 0)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        ends = np.append(starts[1:], len(value))
        depth = width
        if crossing:
            depth += cut_bits
            own = (value << np.uint64(width)) >> np.uint64(64 - cut_bits)
            first = np.concatenate([[0], np.cumsum(own == head.view(np.uint64))])
            middle = starts + first[ends] - first[starts]
            roots = np.stack([starts, middle, middle, ends, np.bitwise_count(mask[starts]).astype(np.int64)], axis=1)
            roots = roots[(starts < middle) & (middle < ends)]
        else:
            roots = np.stack([starts, ends, starts, ends, np.zeros_like(starts)], axis=1)
            roots = roots[ends - starts > 1]
        labels = np.arange(len(value))
        for i, j in close_pairs(value, roots, depth, max_distance):
            merge(labels, i, j)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        back = (value << np.uint64(64 - start)) | (value >> np.uint64(start)) if start else value
        yield pa.RecordBatch.from_arrays(
            [pa.array(back[linked].view(np.int64)), pa.array(back[labels[linked]].view(np.int64))], ["a", "b"])

    return rows.mapInArrow(join, "a long, b long")


def rotated(value: Column, bits: int) -> Column:
    """``value`` turned left by ``bits``, which brings a block to the top."""
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def connected(links: DataFrame) -> DataFrame:
    """Connected sets of an undirected graph: every linked ``node`` with the smallest node of its set as ``root``.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. Sets
    shrink to stars in few rounds. Each round is written to the shared folder;
    minima are combined before they are shuffled.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least).distinct(), "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per document: ``doc_id``, ``text_hash``, ``fingerprint``
    (long) and ``component_id``, the smallest id of the group (null if the
    group has no id). Texts without words share fingerprint 0 and so a group.
    """
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    marked = stored(add_fingerprint(rows, shingle_words, keep_text=False), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    sets = connected(links(classes.select("fingerprint"), max_distance))
    roots = classes.join(sets, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(ids, "root").select("fingerprint", "root", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def keep_one(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Of rows with the same id, or of a group without ids, the smallest text
    hash decides; of fully repeated rows one stays. Columns are unchanged.
    """
    groups = near_duplicates(docs, shingle_words, max_distance, text)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    chosen = groups.groupBy("root").agg(F.min_by(F.struct("doc_id", "text_hash"), order).alias("kept"))
    chosen = chosen.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    keyed = packed(docs, "doc_id", F.xxhash64(text).alias("text_hash"))
    kept = keyed.join(chosen, F.col("doc_id").eqNullSafe(F.col("kept_id"))
                      & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
