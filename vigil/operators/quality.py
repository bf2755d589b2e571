"""Data-quality jobs on landed records: replays, envelope rules, card validity, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.binding import let
from vigil.functions.cards import card_document, is_number, json_type, text_of
from vigil.functions.geo import is_valid_point
from vigil.functions.time import duration_micros
from vigil.signatures import CARD_TOPIC, LOG_TOPIC

POSITION = ["topic", "partition", "offset"]
# Repeated positions sent to every executor: about 50 MB.
BROADCAST_POSITIONS = 1_000_000


def dedupe_replayed_records(envelope: DataFrame) -> DataFrame:
    """One row per record position (topic, partition, offset).

    Replayed copies are byte-identical, so any copy is kept; identical payloads
    at different positions all stay. Nulls in a position equal each other. The repeated positions are found from the
    key columns alone. While they are few enough to broadcast, only their
    records are shuffled and all others stay where they are; a table with more
    repeats is deduplicated as a whole. Idempotent.
    """
    repeated = envelope.groupBy(*POSITION).count().filter("count > 1").select(*POSITION)
    if repeated.limit(BROADCAST_POSITIONS + 1).count() > BROADCAST_POSITIONS:
        return envelope.dropDuplicates(POSITION)
    repeated = F.broadcast(repeated.select(*[F.col(c).alias(f"repeated_{c}") for c in POSITION]))
    same = [F.col(c).eqNullSafe(F.col(f"repeated_{c}")) for c in POSITION]
    copies = envelope.join(repeated, same, "left_semi").dropDuplicates(POSITION)
    return envelope.join(repeated, same, "left_anti").unionByName(copies)


def validate_topic_records(envelope: DataFrame, topics=(LOG_TOPIC, CARD_TOPIC)) -> DataFrame:
    """``topic, partition, offset, problem``: one row per record and rule it breaks.

    Rules: unknown_topic, null_value, blank_value (empty or white space only
    after decoding), null_timestamp, replayed (every copy after the first of a
    position). Record-level rules are a projection; only replays need one
    aggregation by position.
    """
    text = F.col("value").cast("string")
    checks = [
        ("unknown_topic", ~F.coalesce(F.col("topic").isin(*topics), F.lit(False))),
        ("null_value", F.col("value").isNull()),
        ("blank_value", F.col("value").isNotNull() & (F.regexp_replace(text, r"\s", "") == "")),
        ("null_timestamp", F.col("timestamp").isNull()),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    per_row = (envelope.select(*POSITION, F.explode(problems).alias("problem")))
    replays = (envelope.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_copies"))
               .filter(F.col("_copies") > 1)
               .select(*POSITION, F.explode(F.array_repeat(F.lit("replayed"), (F.col("_copies") - 1).cast("int")))
                       .alias("problem")))
    return per_row.unionByName(replays)


def card_problem(value: Column, doc: Column) -> Column:
    """Why a card payload is unusable, or null when it is a usable card.

    ``doc`` is the payload's :func:`~vigil.functions.cards.card_document`, computed once beforehand.
    The first reason wins: null_payload, not_json (not one complete JSON
    object), missing_ip (no text ``ip`` member), bad_amount (absent or not a
    JSON number), bad_location (``geoip.location`` is not a valid point).
    """
    return (F.when(value.isNull(), F.lit("null_payload"))
            .when(doc.isNull(), F.lit("not_json"))
            .when(~F.coalesce(json_type(doc["ip"]) == "STRING", F.lit(False)), F.lit("missing_ip"))
            .when(~is_number(doc["amount"]), F.lit("bad_amount"))
            .when(~F.coalesce(is_valid_point(text_of(doc["geoip"]["location"])), F.lit(False)), F.lit("bad_location")))


def quarantine_card_records(envelope: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, reason, payload`` for every unusable card record.

    Quarantined records still alert: detection labels every card-topic record.
    """
    cards = envelope.filter(F.col("topic") == CARD_TOPIC)
    reason = let(card_document(F.col("value").cast("string")), lambda doc: card_problem(F.col("value"), doc))
    return (cards.select("partition", "offset", "timestamp", reason.alias("reason"),
                         F.col("value").cast("string").alias("payload"))
            .filter(F.col("reason").isNotNull()))


def late_records(envelope: DataFrame, delay: str = "10 minutes", bucket_size: int = 100_000) -> DataFrame:
    """Records behind a watermark of ``delay`` within their topic partition.

    A record is late when its timestamp is earlier than M - delay, M being the
    largest timestamp at strictly smaller offsets of the same partition. The
    running maximum is computed in offset slices of ``bucket_size``: each slice
    is ordered on its own and only one maximum per slice is carried across,
    so a busy partition never has to be ordered in a single task.
    """
    d = duration_micros(delay)
    key = ["topic", "partition"]
    rows = (envelope.select(*key, "offset", "timestamp")
            .withColumn("_b", F.floor(F.col("offset") / F.lit(bucket_size)))
            .withColumn("_t", F.unix_micros("timestamp")))
    by_part = Window.partitionBy(*key).orderBy("_b")
    before_slice = (rows.groupBy(*key, "_b").agg(F.max("_t").alias("_slice_max"))
                    .withColumn("_carried", F.max("_slice_max").over(by_part.rowsBetween(Window.unboundedPreceding, -1)))
                    .drop("_slice_max"))
    in_slice = Window.partitionBy(*key, "_b").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    running = F.max("_t").over(in_slice)
    m = F.greatest(running, F.col("_carried"))
    with_m = rows.join(before_slice, key + ["_b"]).withColumn("_m", m)
    return (with_m.filter(F.col("_t").isNotNull() & F.col("_m").isNotNull() & (F.col("_t") < F.col("_m") - F.lit(d)))
            .select(*key, "offset", "timestamp", ((F.col("_m") - F.col("_t")) / F.lit(1e6)).alias("behind_seconds")))
