"""Detection jobs over landed topic records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import blocklist, detect, missed, reports, templates
from vigil.sources import tables

# Records before this time teach the ranking of missed attacks; later ones are ranked.
RANKING_SPLIT = dt.datetime(2024, 3, 22, tzinfo=dt.timezone.utc)
# Log templates first seen from this time on count as new.
NEW_SINCE = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.decode_envelope(tables.topic_records(spark, tables_dir))


def detect_ssh_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows showing failed logins."""
    return detect.detect_ssh_failures(_decoded(spark, tables_dir))


def detect_sql_injection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows showing SQL injection."""
    return detect.detect_sql_injection(_decoded(spark, tables_dir))


def detect_xss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows showing cross-site scripting."""
    return detect.detect_xss(_decoded(spark, tables_dir))


def detect_path_traversal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows showing path traversal."""
    return detect.detect_path_traversal(_decoded(spark, tables_dir))


def detect_scanners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows naming a scanning tool."""
    return detect.detect_scanners(_decoded(spark, tables_dir))


def classify_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its log label (null outside the log topic)."""
    return detect.classify_logs(_decoded(spark, tables_dir)).select("topic", "kafka_ts", "payload", "attack_type")


def extract_source_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the leftmost dotted quad of its payload."""
    return detect.extract_source_ip(_decoded(spark, tables_dir)).select(
        "topic", "partition", "offset", "payload", "source_ip")


def parse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its card fields (null unless a complete card object)."""
    parsed = detect.parse_transactions(_decoded(spark, tables_dir))
    j = F.col("json_data")
    return parsed.select(
        "topic", "partition", "offset",
        *[j[c].alias(c) for c in ("transaction_id", "amount", "currency", "country", "city", "ip", "user", "status")],
        j["geoip"]["location"].alias("location"),
    )


def unify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record on the alert schema, normal traffic included."""
    return detect.unify_events(_decoded(spark, tables_dir))


def detect_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detection job: alerts from both feeds, normal traffic dropped."""
    return detect.detect_alerts(tables.topic_records(spark, tables_dir))


def attacks_by_type_detected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many attacks of each type: detection followed by the type counts."""
    return reports.attacks_by_type(detect.detect_alerts(tables.topic_records(spark, tables_dir)))


def detection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of labelled records that become alerts."""
    records = detect.feed_records(tables.topic_records(spark, tables_dir))
    labelled = detect.label_by_topic(detect.decode_envelope(records))
    return reports.detection_rate(labelled, time_column="kafka_ts")


def topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and hour, with the average rate per second."""
    return reports.topic_throughput(_decoded(spark, tables_dir))


def alerts_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and alerts per sending host on the log topic."""
    return detect.alerts_by_host(tables.topic_records(spark, tables_dir))


def signature_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which combinations of signatures log records match, and how often."""
    return detect.signature_overlap(_decoded(spark, tables_dir))


def encoded_attacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacks that slip past the signatures because their payload is URL-encoded."""
    return missed.encoded_attacks(tables.topic_records(spark, tables_dir))


def missed_attack_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later log records scored by how much they look like earlier attacks, for review."""
    return missed.rank_missed_attacks(tables.topic_records(spark, tables_dir), RANKING_SPLIT)


def log_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message patterns of the log feed; ``is_new`` marks those first seen in the last week."""
    return templates.log_templates(tables.topic_records(spark, tables_dir), NEW_SINCE)


def block_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest network prefixes that cover every attacking address and no clean one."""
    records = detect.feed_records(tables.topic_records(spark, tables_dir))
    return blocklist.block_prefixes(detect.unify_events(detect.decode_envelope(records)))
