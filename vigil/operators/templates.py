"""Message patterns of the log feed: which kinds of lines there are, and since when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.quality import dedupe_replayed_records
from vigil.session import checkpointed
from vigil.signatures import LOG_TOPIC

ANY = "<*>"
#: A whole token that has a digit, found from its first character on.
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def masked_messages(envelope: DataFrame) -> DataFrame:
    """Distinct log lines as ``tokens``, those with a digit replaced, with ``n``, ``first`` and ``last`` time.

    Copies of a record count once; records without a value or time are skipped.
    """
    logs = dedupe_replayed_records(envelope.filter(
        (F.col("topic") == LOG_TOPIC) & F.col("value").isNotNull() & F.col("timestamp").isNotNull()))
    line = F.regexp_replace(F.regexp_replace(F.col("value").cast("string"), VARIABLE, ANY), r"\s+", " ")
    counted = logs.groupBy(F.trim(line).alias("line")).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    tokens = F.when(F.col("line") == "", F.array().cast("array<string>")).otherwise(F.split("line", " "))
    return counted.select(tokens.alias("tokens"), "n", "first", "last")


def log_templates(envelope: DataFrame, since: dt.datetime, max_branches: int = 20) -> DataFrame:
    """Reduce log lines to templates: ``template, message_count, first_seen, last_seen, is_new``.

    Lines with equally many tokens form a group. From left to right, a group
    splits by the token at the next place; where it has more than
    ``max_branches`` of them, that place becomes ``<*>`` and the group stays
    whole. ``is_new`` marks templates first seen at or after ``since``.

    A group of at most ``max_branches`` distinct lines is done, since it can
    only split. Every other group goes on at the first place where its lines
    differ, which its smallest and its largest line show. So a round settles
    one place for all groups at once, and no group is ever gathered in a task.
    """
    settled = None
    open_lines = masked_messages(envelope).withColumn("at", F.lit(0).cast("long"))
    size, head = F.size("tokens").alias("size"), F.slice("tokens", F.lit(1), F.col("at").cast("int")).alias("head")
    key = ["size", "at", "head"]
    while True:
        open_lines = checkpointed(open_lines.select("*", size, head))
        groups = open_lines.groupBy(*key).agg(
            F.count(F.lit(1)).alias("lines"), F.min("tokens").alias("least"), F.max("tokens").alias("most"))
        crowded = checkpointed(groups.filter(F.col("lines") > max_branches).select(
            *key, F.array_position(F.zip_with("least", "most", lambda a, b: a != b), True).alias("place")))
        done = open_lines.join(crowded, key, "left_anti").select("tokens", "n", "first", "last")
        settled = done if settled is None else settled.union(done)
        if crowded.isEmpty():
            break
        branching = open_lines.join(crowded, key).withColumn("token", F.element_at("tokens", F.col("place").cast("int")))
        wide = branching.select(*key, "token").distinct().groupBy(*key).count().filter(F.col("count") > max_branches)
        replaced = F.transform("tokens", lambda token, k: F.when(
            F.col("wide") & (k + 1 == F.col("place")), ANY).otherwise(token))
        open_lines = branching.join(wide.select(*key, F.lit(True).alias("wide")), key, "left").groupBy(
            replaced.alias("tokens"), F.col("place").alias("at")).agg(
            F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    return settled.select(
        F.array_join("tokens", " ").alias("template"), F.col("n").alias("message_count"), F.col("first").alias("first_seen"),
        F.col("last").alias("last_seen"), (F.col("first") >= F.lit(since)).alias("is_new"))
