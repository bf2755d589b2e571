"""Attacks that the signatures miss: encoded payloads, and a learned ranking for review."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.detect import log_label
from vigil.operators.quality import dedupe_replayed_records
from vigil.signatures import DEFAULT_SIGNATURES, LOG_TOPIC, NORMAL_TRAFFIC

# A percent sign encoded any number of times (%25, %2525, ...) in front of two digits is one encoded byte.
_ENCODED = re.compile(rb"%(?:25)*([0-9A-Fa-f]{2})")


def decode_fully(value: bytes) -> str:
    """URL-decode until nothing changes; a ``%`` without two hexadecimal digits stays."""
    while True:
        decoded = _ENCODED.sub(lambda m: bytes.fromhex(m[1].decode()), value)
        if decoded == value:
            return value.replace(b"+", b" ").decode("utf-8", "replace")
        value = decoded


@F.pandas_udf(T.StringType())
def fully_decoded(values: pd.Series) -> pd.Series:
    return values.map(decode_fully)


def log_records(envelope: DataFrame) -> DataFrame:
    """Log records with a payload, replayed copies included."""
    logs = envelope.filter((F.col("topic") == LOG_TOPIC) & F.col("value").isNotNull())
    return logs.select("topic", "partition", "offset", "timestamp", "value")


def encoded_attacks(envelope: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """Log records that match a signature only once their payload is URL-decoded.

    Returns ``partition, offset, attack_type, matched, payload``, one row per
    record position: the first matching signature, its leftmost match in the
    decoded text and the payload as sent. Payloads may be encoded several
    times. Only payloads with something to decode leave the JVM, and only the
    few that match are shuffled to drop replayed copies.
    """
    payload = F.col("value").cast("string")
    suspects = log_records(envelope).filter(
        payload.rlike(r"\+|%[0-9A-Fa-f]{2}") & (log_label(payload, signatures) == NORMAL_TRAFFIC))
    decoded = suspects.select("partition", "offset", payload.alias("payload"), fully_decoded("value").alias("text"))
    found = decoded.withColumn("attack_type", log_label(F.col("text"), signatures))
    found = found.filter(F.col("attack_type") != NORMAL_TRAFFIC)
    return found.select("partition", "offset", "attack_type", first_match(signatures).alias("matched"), "payload"
                        ).dropDuplicates(["partition", "offset"])


def first_match(signatures) -> Column:
    """The leftmost match in ``text`` of the signature named by ``attack_type``."""
    match = F.lit(None).cast("string")
    for sig in signatures:
        match = F.when(F.col("attack_type") == sig.label, F.regexp_extract("text", sig.pattern, 0)).otherwise(match)
    return match


def rank_missed_attacks(envelope: DataFrame, split: dt.datetime, signatures=DEFAULT_SIGNATURES,
                        features: int = 1 << 16) -> DataFrame:
    """Score the log records from ``split`` on by how much they look like earlier attacks.

    A logistic regression learns from all earlier records which words and
    signs go with a signature's label. Returns ``partition, offset,
    attack_type, score`` (0 to 1), one row per record position; records of
    normal traffic with a high score are worth a review. The score depends on
    the payload alone. Without both attacks and other records to learn from,
    every score is 0.5. Records without a time are left out.
    """
    records = dedupe_replayed_records(log_records(envelope).filter(F.col("timestamp").isNotNull()))
    payload = F.col("value").cast("string")
    records = records.select("partition", "offset", "timestamp", payload.alias("payload"),
                             log_label(payload, signatures).alias("attack_type"))
    earlier = records.filter(F.col("timestamp") < F.lit(split)).select(
        "payload", (F.col("attack_type") != NORMAL_TRAFFIC).cast("double").alias("label"))
    later = records.filter(F.col("timestamp") >= F.lit(split))
    if earlier.select("label").distinct().count() < 2:
        return later.select("partition", "offset", "attack_type", F.lit(0.5).alias("score"))
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="payload", outputCol="words", pattern=r"[A-Za-z]+|[^\sA-Za-z0-9]+", gaps=False,
                       toLowercase=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(regParam=1e-4, maxIter=50, standardization=False),
    ]).fit(earlier)
    return model.transform(later).select(
        "partition", "offset", "attack_type", vector_to_array("probability")[1].alias("score"))
