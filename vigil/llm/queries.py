"""Ready-made corpus jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (
    decontamination, extraction, language_id, mixing, pii, quality_cnn, quality_rules, simhash, toxicity, url_filter,
    whitening,
)
from vigil.llm.labels import held_out
from vigil.llm.storage import stored
from vigil.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    return quality_rules.judge(docs.select("doc_id", "text"), quality_rules.fit(docs, labels), keep_text=False)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those that training may not see."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels), keep_text=False)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    docs = read(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    mixed = mixing.apply_plan(sized, mixing.plan(sized))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from its bytes; ``held_out`` marks those that training may not see."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    scored = quality_cnn.score(docs.select("doc_id", "text"), quality_cnn.fit(docs, labels), keep_text=False)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in windows of benchmark items, and of which items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(docs, read(spark, tables_dir, "benchmark"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(decontamination.WORD_ANY_CASE)), F.lit(0)).cast("long")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), n_words.alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return decontamination.with_leaks(counted, leaks, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document; counts and digest cover the strict formats alone."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find(docs, pii.fit(docs)).select("doc_id", "strict_spans", "spans")
    names = F.array(*[F.lit(kind) for kind in pii.KINDS])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")

    counts = [F.size(F.filter("strict_spans", kind_is(k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("strict_spans").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = read(spark, tables_dir, "pages")
    segmenter = url_filter.fit_segmenter(pages)
    bayes = url_filter.fit_bayes(pages, segmenter)
    return url_filter.judge(pages.select("page_id", "url"), segmenter, bayes).select(
        "page_id", "host", "path", "rule", "verdict", "unwanted")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extraction.extract(pages, keep_html=False)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every embedding on the 16 leading components, each of unit variance.

    Entries are first rounded down to steps of 1/64, so that sums over any
    number of vectors are exact. ``deviation`` is the squared distance from
    the mean, times the square of the number ``n`` of distinct vectors; null
    where it exceeds a long.
    """
    step = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = read(spark, tables_dir, "embeddings").filter(whitening.usable("embedding")).select("vec_id", step.alias("x"))
    model = whitening.fit(vectors, "x", components=16)
    n, sums = (model.count, model.sums.astype(int).tolist()) if model else (0, [])
    apart = F.zip_with("x", F.array(*map(F.lit, sums)).cast("array<long>"),
                       lambda x, s: (n * x - s).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    rows = whitening.whiten(vectors.withColumn("deviation", squares.try_cast("long")), model, "x")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, model.explained)), F.col("at") + 1).alias("explained") if model
        else F.lit(None).cast("double").alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; ``held_out`` marks the third that the profiles may not learn from."""
    docs = read(spark, tables_dir, "documents")
    unseen = held_out(F.col("doc_id"), folds=3, fold=1)
    found = language_id.identify(docs.select("doc_id", "text"), language_id.fit(docs.filter(~unseen)), keep_text=False)
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def kind_is(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind
