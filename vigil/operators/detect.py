"""Detection: decode landed records, label them, reshape both feeds into alerts.

The whole job is one stateless projection and filter of built-in expressions,
so it runs unchanged on a static table or a stream, never leaves the JVM and
never shuffles. Signatures are folded in as literal patterns (compiled once
per task), never joined from a rule table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.binding import let
from vigil.functions.cards import parse_card
from vigil.functions.network import extract_ipv4
from vigil.schemas import ALERT_COLUMNS
from vigil.signatures import (
    CARD_TOPIC,
    CARDING_FRAUD,
    DEFAULT_SIGNATURES,
    LOG_TOPIC,
    NORMAL_TRAFFIC,
    Signature,
    signature,
)

DECODED_COLUMNS = ["topic", "kafka_ts", "payload"]


def decode_envelope(envelope: DataFrame) -> DataFrame:
    """Keep ``topic``, rename ``timestamp`` to ``kafka_ts`` and decode ``value`` to ``payload``.

    Other columns (partition, offset, key) are kept after these three so that
    callers can still address a record by position.
    """
    extra = [c for c in envelope.columns if c not in ("topic", "timestamp", "value")]
    return envelope.select(
        F.col("topic"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("payload"),
        *extra,
    )


def matches(payload: Column, sig: Signature, lowered: Column | None = None) -> Column:
    """True when the signature matches anywhere in the payload (null for null payloads).

    When the signature has hints, the regular expression only runs on payloads
    whose lower-cased text (``lowered``) contains one of them.
    """
    if not sig.hints:
        return payload.rlike(sig.pattern)
    lowered = F.lower(payload) if lowered is None else lowered
    hinted = None
    for hint in sig.hints:
        cond = lowered.contains(hint)
        hinted = cond if hinted is None else hinted | cond
    return hinted & payload.rlike(sig.pattern)


def with_lowered_payload(payload: Column, build) -> Column:
    """Evaluate ``build(lowered)`` with the payload lower-cased once per row, however many
    signatures test it and wherever the optimizer copies the expression."""
    return let(F.lower(payload), build)


def _detect(decoded: DataFrame, label: str, signatures) -> DataFrame:
    sig = signature(label, signatures)
    return decoded.filter((F.col("topic") == LOG_TOPIC) & matches(F.col("payload"), sig)).select(
        *DECODED_COLUMNS
    )


def detect_ssh_failures(decoded: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """Log rows showing a failed login; a row may also match other signatures."""
    return _detect(decoded, "SSH_BRUTE_FORCE", signatures)


def detect_sql_injection(decoded: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """Log rows showing union, tautology or time-delay injection."""
    return _detect(decoded, "SQL_INJECTION", signatures)


def detect_xss(decoded: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """Log rows showing a script tag, script URL or error handler."""
    return _detect(decoded, "XSS_ATTACK", signatures)


def detect_path_traversal(decoded: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """Log rows climbing two directories or naming the password file."""
    return _detect(decoded, "PATH_TRAVERSAL", signatures)


def detect_scanners(decoded: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """Log rows naming a scanning tool."""
    return _detect(decoded, "SCANNER_TOOL", signatures)


def log_label(payload: Column, signatures: Sequence[Signature] = DEFAULT_SIGNATURES,
              lowered: Column | None = None) -> Column:
    """First matching signature's label, else NORMAL_TRAFFIC (also for null payloads)."""
    if lowered is None and any(sig.hints for sig in signatures):
        return with_lowered_payload(payload, lambda lc: log_label(payload, signatures, lc))
    expr = None
    for sig in signatures:
        cond = matches(payload, sig, lowered)
        expr = F.when(cond, sig.label) if expr is None else expr.when(cond, sig.label)
    return expr.otherwise(NORMAL_TRAFFIC)


def classify_expr(topic: Column, payload: Column, signatures=DEFAULT_SIGNATURES,
                  lowered: Column | None = None) -> Column:
    """Label for log rows; null outside the log topic."""
    return F.when(topic == LOG_TOPIC, log_label(payload, signatures, lowered))


def classify_logs(decoded: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """Add ``attack_type``: first matching signature in priority order, else NORMAL_TRAFFIC.

    Null for rows outside the log topic.
    """
    return decoded.withColumn("attack_type", classify_expr(F.col("topic"), F.col("payload"), signatures))


def label_expr(topic: Column, payload: Column, signatures=DEFAULT_SIGNATURES,
               lowered: Column | None = None) -> Column:
    """Route by topic: the log label, CARDING_FRAUD for every card record, else null."""
    return F.coalesce(classify_expr(topic, payload, signatures, lowered),
                      F.when(topic == CARD_TOPIC, F.lit(CARDING_FRAUD)))


def feed_records(envelope: DataFrame) -> DataFrame:
    """Records of the two feeds only: the filter reaches the scan, other topics never get a label."""
    return envelope.filter(F.col("topic").isin(LOG_TOPIC, CARD_TOPIC))


def label_by_topic(decoded: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """Add ``attack_type`` routed by topic (see :func:`label_expr`)."""
    return decoded.withColumn("attack_type", label_expr(F.col("topic"), F.col("payload"), signatures))


def extract_source_ip(decoded: DataFrame) -> DataFrame:
    """Add ``source_ip``: leftmost dotted quad of the payload, '' when none, null for null."""
    return decoded.withColumn("source_ip", extract_ipv4(F.col("payload")))


def parse_transactions(decoded: DataFrame) -> DataFrame:
    """Add the card struct ``json_data`` for card-topic rows, null for others; never fails."""
    return decoded.withColumn(
        "json_data", F.when(F.col("topic") == CARD_TOPIC, parse_card(F.col("payload")))
    )


def unify_events(
    decoded: DataFrame,
    signatures=DEFAULT_SIGNATURES,
    now: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project both feeds onto the alert schema, before normal traffic is dropped.

    ``alert_time`` falls back to ``now`` (the run's current time by default) when
    the record has no timestamp. The card's ``ip`` wins over the payload address
    even when empty; ``user`` defaults to ``unknown``. ``geoip`` and
    ``transaction`` are never null structs. ``keep`` lists extra input columns
    (such as ``partition`` and ``offset``) to carry in front of the alert columns.
    """
    now = F.current_timestamp() if now is None else now
    card = parse_transactions(decoded)
    j = F.col("json_data")
    return card.select(
        *[F.col(c) for c in keep],
        F.coalesce(F.col("kafka_ts"), now).alias("alert_time"),
        label_expr(F.col("topic"), F.col("payload"), signatures).alias("attack_type"),
        F.coalesce(j["ip"], extract_ipv4(F.col("payload"))).alias("source_ip"),
        F.coalesce(j["user"], F.lit("unknown")).alias("user"),
        F.struct(
            j["geoip"]["location"].alias("location"),
            j["country"].alias("country_name"),
            j["city"].alias("city_name"),
        ).alias("geoip"),
        F.struct(
            j["amount"].alias("amount"),
            j["currency"].alias("currency"),
            j["transaction_id"].alias("id"),
            j["status"].alias("status"),
        ).alias("transaction"),
        F.col("payload").alias("raw_message"),
    )


def filter_alerts(events: DataFrame) -> DataFrame:
    """Drop rows labelled NORMAL_TRAFFIC or with no label."""
    return events.filter(F.col("attack_type") != NORMAL_TRAFFIC)


def detect_alerts(
    envelope: DataFrame,
    signatures=DEFAULT_SIGNATURES,
    now: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The whole detection job: decode, label, reshape, keep only alerts.

    Works on a table and on a stream alike; one output row per alerting input
    row, so identical payloads at different offsets stay separate alerts.
    """
    decoded = decode_envelope(feed_records(envelope))
    return filter_alerts(unify_events(decoded, signatures, now, keep)).select(*keep, *ALERT_COLUMNS)


def alerts_by_host(envelope: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """``host, message_count, alert_count`` per sending host (the record key) on the log topic.

    A host sending a large share of the traffic is absorbed by partial aggregation.
    """
    logs = envelope.filter((F.col("topic") == LOG_TOPIC) & F.col("key").isNotNull())
    label = log_label(F.col("value").cast("string"), signatures)
    return (logs.groupBy(F.col("key").cast("string").alias("host"))
            .agg(F.count(F.lit(1)).alias("message_count"),
                 F.count_if(label != NORMAL_TRAFFIC).alias("alert_count")))


def matched_signatures(payload: Column, signatures=DEFAULT_SIGNATURES) -> Column:
    """Labels of every signature matching the payload, in priority order."""
    def build(lowered: Column) -> Column:
        hits = F.array(*[F.when(matches(payload, sig, lowered), F.lit(sig.label)) for sig in signatures])
        return F.filter(hits, lambda x: x.isNotNull())

    return with_lowered_payload(payload, build)


def signature_overlap(decoded: DataFrame, signatures=DEFAULT_SIGNATURES) -> DataFrame:
    """``matched, record_count``: how often each combination of signatures matches a log record."""
    logs = decoded.filter((F.col("topic") == LOG_TOPIC) & F.col("payload").isNotNull())
    return (logs.select(matched_signatures(F.col("payload"), signatures).alias("matched"))
            .filter(F.size("matched") > 0)
            .groupBy("matched").agg(F.count(F.lit(1)).alias("record_count")))
