"""URL filters: policy rules, then naive Bayes over segmented host and path words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.text import ascii_lower, byte_texts, packed, slices

#: (verdict, host, path): a rule fits its host and all subdomains where the path starts with the rule's.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
#: Words that mark a URL as unwanted when training: gambling, adult, pills, adverts, spam, piracy.
UNWANTED = frozenset(
    "ads adult adserver advert bet bets betting bingo casino cialis clickbait cracked crack escort gambling hentai "
    "jackpot keygen lottery nude payday phishing pills poker porn roulette sex sexy slots spam torrent viagra warez "
    "xxx".split())
LONGEST_WORD = 24
SHORT = 3          # letters; there are at most 18,278 words of up to three
SMOOTHING = 0.05   # URLs of each kind that every word is taken to have occurred in, beside those seen
MARKUP = re.compile(rb"<[^>]*>")
ASCII_WORD = re.compile(rb"[a-z]{1,24}")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule; both null if none fits.

    ``rules`` is a short policy that becomes part of the expression, not a
    blocklist of thousands of hosts.
    """
    rule = verdict = F.lit(None).cast("string")
    for said, name, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def letters_of(url: Column) -> Column:
    """The names in host and path (runs of letters, lower-cased), parted by spaces; query and fragment do not count."""
    site = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1))
    return F.coalesce(F.trim(F.regexp_replace(site, "[^a-z]+", " ")), F.lit(""))


def cheapest_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The words that are likeliest together by a unigram model, found over all places where a word may end.

    An unknown word costs more with every letter.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        costs = []
        for start in range(max(0, end - LONGEST_WORD), end):
            seen = counts.get(name[start:end])
            cost = log(total / seen) if seen else log(total) + 2.3 * (end - start)
            costs.append((best[start][0] + cost, start))
        best.append(min(costs))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


@dataclass
class Segmenter:
    """Splits run-together names into words by the frequencies of all words in page texts.

    The dictionary stays a table, however many words it has. Only the words of
    up to ``SHORT`` letters, of which there cannot be many, and the unwanted
    ones are held in memory.
    """

    counts: DataFrame           # word, n
    near: dict[str, int]
    total: int

    def split(self, name: str) -> tuple[str, ...]:
        """The words of one name (letters only)."""
        return tuple(self.splits(self.counts.sparkSession.createDataFrame([(name,)], "name string")).first().words)

    def splits(self, names: DataFrame) -> DataFrame:
        """``name, words`` for a table of distinct names: each name meets those of its pieces that are words.

        Pieces find back to their name by a hash. Should two names share one,
        both see the words of both, whose counts are right for either.
        """
        names = names.select("name", F.xxhash64("name").alias("key"))
        starts = F.sequence(F.lit(1), F.length("name") - SHORT)
        windows = names.filter(F.length("name") > SHORT).select("key", F.explode(F.array_distinct(
            F.transform(starts, lambda at: F.substring("name", at, F.lit(LONGEST_WORD))))).alias("window"))
        sizes = F.sequence(F.lit(SHORT + 1), F.length("window"))
        pieces = windows.select("key", F.explode(F.transform(
            sizes, lambda size: F.substring("window", F.lit(1), size))).alias("word"))
        known = pieces.join(self.counts, "word").groupBy("key").agg(F.collect_set(F.struct("word", "n")).alias("known"))
        near, total = self.near, self.total

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = [cheapest_split(name, {x["word"]: x["n"] for x in known or ()} | near, total)
                         for name, known in zip(batch.column("name").to_pylist(), batch.column("known").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("name"), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

        return names.join(known, "key", "left").select("name", "known").mapInArrow(run, "name string, words array<string>")

    def words(self, pages: DataFrame, url: str) -> DataFrame:
        """``key, n, words``: the words of all URLs, once for each distinct sequence of names, which ``n`` URLs have."""
        urls = pages.select(letters_of(F.col(url)).alias("letters")).groupBy(F.md5("letters").alias("key")).agg(
            F.count("*").alias("n"), F.first("letters").alias("letters"))
        names = urls.select("key", "n", F.explode(F.split("letters", " ")).alias("name"))
        splits = self.splits(names.select("name").distinct())
        return names.join(splits, "name").groupBy("key", "n").agg(F.flatten(F.collect_list("words")).alias("words"))


def page_words(pages: DataFrame) -> DataFrame:
    """``word, n`` for every word in the text of all pages; every task counts its own rows before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for whole in batches:
            for batch in slices(whole, "html"):
                for html in byte_texts(batch.column("html")):
                    found.update(ASCII_WORD.findall(MARKUP.sub(b" ", html).lower()))
                if len(found) > 1_000_000:  # hand on what has been counted, so that memory stays bounded
                    yield packed_counts(found)
                    found.clear()
        yield packed_counts(found)

    def packed_counts(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return pages.select("html").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_segmenter(pages: DataFrame) -> Segmenter:
    """Word frequencies from the text of all pages."""
    counts = stored(page_words(pages), "page_words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    near = {r.word: r.n for r in counts.filter((F.length("word") <= SHORT) | F.col("word").isin(*UNWANTED)).collect()}
    # Unwanted words may never occur in page text, yet must be found inside host names.
    floor = max(1, total // 100_000)
    raised = {word: max(near.get(word, 0), floor) for word in UNWANTED}
    total += sum(n - near.get(word, 0) for word, n in raised.items())
    return Segmenter(counts, near | raised, total + 1)


@dataclass
class NaiveBayes:
    """Log-odds that each word adds for an unwanted URL, and those of a URL without words."""

    prior: float
    odds: DataFrame             # word, odds


def fit_bayes(pages: DataFrame, segmenter: Segmenter) -> NaiveBayes:
    """Multinomial naive Bayes over the words of all URLs, however rare.

    A URL counts as unwanted if one of its words is in :data:`UNWANTED`; its
    other words then learn from it. Each unwanted word also counts as one URL
    of its own, so that a corpus without any still knows them.
    """
    unwanted = F.array(*[F.lit(word) for word in sorted(UNWANTED)])
    urls = stored(segmenter.words(pages, "url").select("n", "words", F.arrays_overlap("words", unwanted).alias("bad")),
                  "url_words")
    sums = [F.coalesce(F.sum(F.when(F.col("bad") == kind, F.col("n"))), F.lit(0)) for kind in (False, True)]
    good, bad = urls.agg(*sums).first()
    own = pages.sparkSession.range(1).select(F.explode(unwanted).alias("word"), F.lit(1).alias("n"), F.lit(True).alias("bad"))
    counts = urls.select(F.explode("words").alias("word"), "n", "bad").unionByName(own)
    counts = stored(counts.groupBy("word").agg(sums[0].alias("good"), sums[1].alias("bad")), "url_word_counts")
    size, *totals = counts.agg(F.count("*"), F.sum("good"), F.sum("bad")).first()
    share = [(F.col(kind) + SMOOTHING) / (total + SMOOTHING * size) for kind, total in zip(("good", "bad"), totals)]
    return NaiveBayes(log((bad + 1) / (good + 1)), counts.select("word", F.log(share[1] / share[0]).alias("odds")))


def judge(pages: DataFrame, segmenter: Segmenter, bayes: NaiveBayes, rules: tuple = RULES, url: str = "url",
          threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``unwanted`` (probability) and ``verdict`` to every page.

    The longest fitting rule decides; without one, a URL is blocked if naive
    Bayes finds it unwanted with at least ``threshold``. Null URLs and those
    without ``://`` have empty parts and are allowed unless the prior alone
    says otherwise. Columns with the new names are replaced.
    """
    words = segmenter.words(pages, url).select("key", F.explode("words").alias("word"))
    # Added up in order, so that a URL has the same sum in every run.
    added = F.aggregate(F.array_sort(F.collect_list("odds")), F.lit(0.0), lambda total, x: total + x)
    sums = words.join(bayes.odds, "word").groupBy("key").agg(added.alias("added"))
    address = F.col(url)
    host, path = host_of(address), path_of(address)
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = packed(pages, host.alias("host"), path.alias("path"), F.md5(letters_of(address)).alias("key"))
    total = F.lit(bayes.prior) + F.coalesce("added", F.lit(0.0))
    rows = rows.join(sums, "key", "left").withColumn("unwanted", 1 / (1 + F.exp(-total)))
    method = F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")
    new = {"host": F.col("host"), "path": F.col("path"), "unwanted": F.col("unwanted"), "rule": rule,
           "verdict": F.coalesce(verdict, method)}
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c.lower() not in new]
    return rows.select(*kept, *[column.alias(name) for name, column in new.items()])
