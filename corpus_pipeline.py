"""Clean a document corpus in five stages and mix its sources for training.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps; its result is written to the shared folder and read back before the
next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, mixing, pii, simhash, toxicity
from vigil.llm.queries import read
from vigil.llm.storage import stored
from vigil.llm.text import packed


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the toxicity model marks; it learns from the labelled ones."""
    model = toxicity.fit(docs, read(spark, tables_dir, "labels"))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    kept = toxicity.score(docs.select("text", others), model).filter("predicted = 0")
    return kept.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that repeat passages of benchmark items."""
    return decontamination.remove_leaks(docs, read(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    clean = pii.redact(docs, pii.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share.

    Adds ``size`` (words) and ``copy`` (1, 2, ... for each document), in place of columns of these names.
    """
    size = mixing.word_count(F.col("text"))
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    mixed = mixing.apply_plan(packed(docs, "doc_id", "source", size.alias("size")), mixing.plan(sized))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("size", "copy")]
    return mixed.filter("copies > 0").select(*kept, "size", copies)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mixed corpus."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
