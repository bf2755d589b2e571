"""Streaming jobs: each reads a landed table as a stream, runs to the end of the
available input (``availableNow``) with a checkpoint below the shared folder,
and returns what its sink holds. Run again with the same folders, a job
resumes from its checkpoint and processes only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import floor_time
from vigil.operators import correlate, detect, geo, reports, sessions
from vigil.schemas import ALERT_COLUMNS, STORED_ALERT_COLUMNS
from vigil.session import new_run_dir
from vigil.sources import sinks, tables
from vigil.sources.syslog import syslog_to_envelope
from vigil.streaming import incidents, live
from vigil.streaming.detection import run_detection

WATERMARK = "10 minutes"


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.stream_table(spark, tables.table_path(tables_dir, name), name)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _snapshot(spark, aggregated, name, mode="complete", keys=None, finish=None) -> DataFrame:
    run = new_run_dir(spark, name)
    _run(live.start_snapshot_query(aggregated, f"{run}/table", f"{run}/checkpoint", mode, keys, finish))
    latest = live.latest_snapshot(spark, f"{run}/table", aggregated.schema)
    if latest is None:  # no micro-batch ran: the input was empty
        return spark.createDataFrame([], aggregated.schema)
    return latest


def _appended(spark, df, name, start=live.start_append_query) -> DataFrame:
    run = new_run_dir(spark, name)
    _run(start(df, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.schema(df.schema).parquet(f"{run}/table")


def _top_types(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("alert_count").desc(), F.col("attack_type")).limit(10)


def _top_addresses(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("alert_count").desc(), F.col("source_ip")).limit(10)


def attacks_by_type_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live attack-type counts; the whole top-ten table is rewritten each micro-batch."""
    counts = _stream(spark, tables_dir, "alert_store").groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("alert_count"))
    return _snapshot(spark, counts, "attacks-by-type", "complete", finish=_top_types)


def alert_timeline_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hourly counts per attack type; changed hours are merged after each micro-batch."""
    alerts = _stream(spark, tables_dir, "alert_store")
    counts = alerts.groupBy(floor_time(F.col("alert_time"), "1 hour").alias("window_start"), "attack_type").agg(
        F.count(F.lit(1)).alias("alert_count"))
    return _snapshot(spark, counts, "alert-timeline", "update", keys=["window_start", "attack_type"])


def top_source_ips_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live top ten addresses over running per-address counts.

    Each micro-batch emits only the addresses whose count changed; they are
    merged with the previous top ten, which is exact because counts only grow.
    """
    alerts = reports.with_address(_stream(spark, tables_dir, "alert_store"))
    counts = alerts.groupBy("source_ip").agg(F.count(F.lit(1)).alias("alert_count"))
    return _snapshot(spark, counts, "top-source-ips", "update", keys=["source_ip"], finish=_top_addresses)


def burst_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live SSH bursts: closed one-minute windows with five or more failures, appended once."""
    alerts = _stream(spark, tables_dir, "alert_store")
    bursts = reports.burst_alerts(alerts, "SSH_BRUTE_FORCE", "1 minute", None, 5, watermark=WATERMARK)
    return _appended(spark, bursts, "burst-alerts")


def correlate_feeds_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live log/card pairing as a stream-stream interval join with watermarks."""
    left = _stream(spark, tables_dir, "alert_store")
    right = _stream(spark, tables_dir, "alert_store")
    pairs = correlate.correlate_feed_streams(left, right, "1 hour", WATERMARK, bucket="15 minutes")
    return _appended(spark, pairs, "correlate-feeds")


def enrich_geoip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts located by IP range as they stream in (stream-static join)."""
    located = geo.enrich_geoip(_stream(spark, tables_dir, "alert_store"), tables.ip_ranges(spark, tables_dir))
    return _appended(spark, located, "enrich-geoip").select(*STORED_ALERT_COLUMNS)


def detection_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hourly detection rate; changed hours are merged after each micro-batch."""
    records = detect.feed_records(_stream(spark, tables_dir, "topic_records"))
    labelled = detect.label_by_topic(detect.decode_envelope(records))
    rates = reports.detection_rate(labelled, time_column="kafka_ts")
    return _snapshot(spark, rates, "detection-rate", "update", keys=["window_start"])


def topic_throughput_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live messages per topic and hour; changed hours are merged after each micro-batch."""
    decoded = detect.decode_envelope(_stream(spark, tables_dir, "topic_records"))
    return _snapshot(spark, reports.topic_throughput(decoded), "topic-throughput", "update",
                     keys=["window_start", "topic"])


def geographic_coverage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-country coverage over located alerts, with sketched distinct counts."""
    located = geo.enrich_geoip(_stream(spark, tables_dir, "alert_store"), tables.ip_ranges(spark, tables_dir))
    return _snapshot(spark, geo.geographic_coverage(located, approx=True), "geographic-coverage", "complete")


def attack_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sessions per address, each appended once when the watermark closes it."""
    sess = sessions.attack_session_stream(_stream(spark, tables_dir, "alert_store"), "5 minutes", WATERMARK)
    return _appended(spark, sess, "attack-sessions")


def incident_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live incident log: one incident per address and attack wave, opened, escalated and closed once."""
    events = incidents.incident_events(_stream(spark, tables_dir, "alert_store"))
    return _appended(spark, events, "incidents", start=incidents.start_incident_log)


def ingest_syslog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live collector: lines reshaped into log records and appended to a topic store."""
    run = new_run_dir(spark, "syslog-ingest")
    records = syslog_to_envelope(_stream(spark, tables_dir, "syslog_lines"))
    for _ in range(2):
        _run(sinks.publish_topics(records, f"{run}/store", checkpoint=f"{run}/checkpoint"))
    return sinks.read_topic_store(spark, f"{run}/store").select("topic", "key", "value", "timestamp")


def run_detection_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detection stream run to completion, then restarted: the restart adds nothing."""
    run = new_run_dir(spark, "detection")
    source = tables.table_path(tables_dir, "topic_records")
    for _ in range(2):
        _run(run_detection(spark, source, f"{run}/alerts", f"{run}/checkpoint"))
    return sinks.read_alerts(spark, f"{run}/alerts")
