"""SimHash groups, benchmark leaks and source mixing against brute-force versions."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from vigil.llm import decontamination, mixing, simhash


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def plain_groups(values, distance):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for k, a in enumerate(values):
        for b in values[:k]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                parent[root(a)] = root(b)
    groups = {}
    for v in values:
        groups.setdefault(root(v), set()).add(v)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("crowd, distance", [(100_000, 3), (100_000, 0), (20, 3), (20, 5)])
def test_trie_join_finds_every_link(spark, monkeypatch, crowd, distance):
    """Also with groups so small a limit that most are cut into subtree pairs."""
    monkeypatch.setattr(simhash, "TASK_FINGERPRINTS", crowd)
    dice = random.Random(distance)
    values = {dice.getrandbits(64) for _ in range(50)}
    for value in list(values)[:25]:
        for _ in range(10):
            for bit in dice.sample(range(64 if crowd > 20 else 14), dice.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    values = [signed(v) for v in values]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    root = {r.node: r.root for r in simhash.connected(simhash.links(table, distance)).collect()}
    groups = {}
    for v in values:
        groups.setdefault(root.get(v, v), set()).add(v)
    assert {frozenset(g) for g in groups.values()} == plain_groups(values, distance)


def test_near_duplicates_of_odd_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: signed(plain_fingerprint(t)) for i, t in texts.items()}
    first = {}
    for group in plain_groups(list(set(prints.values())), 3):
        ids = [i for i, p in prints.items() if p in group]
        first |= dict.fromkeys(ids, min(ids))
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (prints[i], first[i]) for i in texts}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(set(first.values()))


def test_keep_one_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "q r s t u v"), (None, "q r s t u v"),
            (7, None), (8, ""), (9, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a b c d e"), (None, "q r s t u v"), (7, None), (9, "x y")], key=str)
    assert simhash.keep_one(docs.limit(0)).count() == 0


WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_leaks(texts, items):
    windows = {}
    for item, text in items:
        words = WORD.findall(lowered(text))
        width = min(10, len(words))
        for k in range(len(words) - width + 1 if width else 0):
            windows.setdefault(tuple(words[k:k + width]), set()).add(str(item))
    found = {}
    for i, text in texts:
        words, covered, hit = WORD.findall(lowered(text)), set(), set()
        for width in {len(w) for w in windows}:
            for k in range(len(words) - width + 1):
                if names := windows.get(tuple(words[k:k + width])):
                    covered.update(range(k, k + width))
                    hit |= names
        if covered:
            found[i] = (len(covered), hit)
    return found


def leaks_of(docs, items):
    return {r.doc_id: (r.n_hit, set(r["items"])) for r in decontamination.find_leaks(docs, items).collect()}


def test_leaks_equal_brute_force(spark, data_root, monkeypatch):
    docs, items = [spark.read.parquet(f"{data_root}/odd/{n}.parquet") for n in ("documents", "benchmark")]
    wanted = plain_leaks(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert wanted and leaks_of(docs, items) == wanted
    monkeypatch.setattr(decontamination, "PASS_WINDOWS", 300)
    assert leaks_of(docs, items) == wanted


def test_short_items_overlaps_and_long_texts(spark):
    words = [f"w{k}" for k in range(200)]
    items = [(1, " ".join(words[50:75])), (2, "Solo"), (3, "two words"), (4, ""), (5, None), (6, " ".join(words[60:71]))]
    texts = [(1, " ".join(words)), (2, "solo, SOLO! two-words"), (3, "É two words é"), (4, None), (5, ""),
             (6, " ".join(words[66:80])), (7, "nothing here"), (8, " ".join(words[50:60] * 3))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert leaks_of(docs, bench) == plain_leaks(texts, items)
    assert sorted(r.doc_id for r in decontamination.remove_leaks(docs, bench).collect()) == [4, 5, 6, 7]
    assert decontamination.remove_leaks(docs, bench.limit(0)).count() == len(texts)


def test_targets_fill_up_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 500), (None, 400)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(sizes).collect()}
    # 3000 words by weights 3, 1, 2, 3: a stops at 200; then 2800 by 1, 2, 3: null stops at 800, c at 1000.
    assert got == pytest.approx({"a": 200, "b": 1000, "c": 1000, None: 800})


def test_mix_comes_near_its_targets_and_repeats(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size")).cache()
    mixed = mixing.apply_plan(sized, mixing.plan(sized)).toPandas()
    assert len(mixed) == docs.count() and mixed.copies.between(0, 2).all()
    sums = mixed.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(sums.taken - sums.target) <= 0.01 * sums.target + mixed["size"].max()).all()
    assert abs(sums.target.sum() / sums.source_size.sum() - 1.5) < 1e-9
    again = mixing.apply_plan(sized, mixing.plan(sized)).toPandas()
    assert mixed.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_documents_are_taken_as_often_as_their_probability_says(spark):
    """Five hundred sources with the same 60 documents are as many draws; the shares are computed by bisection."""
    draws, sizes = 500, [2 ** (k % 8) + k % 3 for k in range(60)]
    docs = spark.createDataFrame([(f"{s}-{k}", f"s{s:03d}", size) for s in range(draws) for k, size in enumerate(sizes)],
                                 "doc_id string, source string, size long")
    merits = [size.bit_length() for size in sizes]
    for share in (0.6, 1.5):
        low, high = 0.0, 2.0
        for _ in range(60):
            level = (low + high) / 2
            low, high = (level, high) if sum(min(2, level * m) * s for m, s in zip(merits, sizes)) < share * sum(sizes) else (low, level)
        want = [min(2, low * m) for m in merits]
        mixed = mixing.apply_plan(docs, mixing.plan(docs, weights=(1,), share=share)).toPandas()
        found = mixed.groupby(mixed.doc_id.str.split("-").str[1].astype(int)).copies.mean()
        assert len({round(w % 1, 6) for w in want}) > 4
        assert max(abs(found[k] - w) for k, w in enumerate(want)) < 0.09
        assert all(set(mixed.copies[mixed["size"] == s]) <= {int(w), int(w) + 1} for s, w in zip(sizes, want))
        taken = mixed.groupby("source").taken.sum()
        assert (abs(taken - share * sum(sizes)) <= max(sizes)).all()
        other = mixing.apply_plan(docs, mixing.plan(docs, weights=(1,), share=share, seed=1)).toPandas()
        assert (other.sort_values("doc_id").copies.values != mixed.sort_values("doc_id").copies.values).any()


def test_mix_of_empty_texts_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 5), (2, None, 5), (None, "b", 3)],
                                 "doc_id long, source string, size long")
    mixed = mixing.apply_plan(docs, mixing.plan(docs)).collect()
    assert len(mixed) == 4 and all(0 <= r.taken <= 2 * r.size for r in mixed)
    assert mixing.apply_plan(docs.limit(0), mixing.plan(docs.limit(0))).count() == 0
