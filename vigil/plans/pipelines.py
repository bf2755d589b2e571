"""Ingestion, data-quality and table-maintenance jobs that write tables.

Jobs that write use a fresh folder below the session's shared folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import detect, geo, quality, rollups
from vigil.schemas import ALERT_COLUMNS
from vigil.session import new_run_dir
from vigil.sources import sinks, tables
from vigil.sources.syslog import syslog_to_envelope as reshape_lines

BACKFILL_FIRST_DAY = dt.date(2024, 3, 10)
BACKFILL_LAST_DAY = dt.date(2024, 3, 12)
ROLLUP_SPLIT = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
POSITION = ["topic", "partition", "offset"]


def syslog_to_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw collector lines reshaped into log-topic envelope rows."""
    return reshape_lines(tables.syslog_lines(spark, tables_dir))


def ingest_syslog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector job: reshape lines and append them to a topic store partitioned by topic."""
    store = f"{new_run_dir(spark, 'topic-store')}/records"
    sinks.publish_topics(reshape_lines(tables.syslog_lines(spark, tables_dir)), store)
    return sinks.read_topic_store(spark, store).select("topic", "key", "value", "timestamp")


def syslog_lines_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log detection straight from collector lines: reshape, then detect."""
    return detect.detect_alerts(reshape_lines(tables.syslog_lines(spark, tables_dir)))


def dedupe_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with replayed copies removed, one row per record position."""
    return quality.dedupe_replayed_records(tables.topic_records(spark, tables_dir))


def validate_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope problems of landed records, written to a quarantine table and read back."""
    out = f"{new_run_dir(spark, 'record-problems')}/problems"
    problems = quality.validate_topic_records(tables.topic_records(spark, tables_dir))
    problems.write.parquet(out)
    return spark.read.schema(problems.schema).parquet(out)


def quarantine_card_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable card records with their reason, written to a quarantine table and read back."""
    out = f"{new_run_dir(spark, 'card-quarantine')}/quarantine"
    quarantined = quality.quarantine_card_records(tables.topic_records(spark, tables_dir))
    quarantined.write.parquet(out)
    return spark.read.schema(quarantined.schema).parquet(out)


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records behind a ten-minute watermark within their topic partition."""
    return quality.late_records(tables.topic_records(spark, tables_dir), "10 minutes")


def detect_and_locate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection plus IP-range location, written to the alert table by date and read back."""
    alerts = detect.detect_alerts(tables.topic_records(spark, tables_dir))
    located = geo.enrich_geoip(alerts, tables.ip_ranges(spark, tables_dir))
    out = f"{new_run_dir(spark, 'located-alerts')}/alerts"
    sinks.write_alerts(located, out)
    return sinks.read_alerts(spark, out)


def upsert_alerts_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge detected alerts into a table keyed by record position.

    Replayed copies of a record collapse to one row; merging the same batch
    again, or batches in another order, leaves the same state.
    """
    records = tables.topic_records(spark, tables_dir)
    table = f"{new_run_dir(spark, 'alerts-by-position')}/alerts"
    alerts = detect.detect_alerts(records, keep=POSITION + ["kafka_ts"])
    merge_alerts_by_position(spark, alerts, table)
    stored = T.StructType(list(alerts.drop("kafka_ts").schema.fields) + [T.StructField("offset_block", T.LongType())])
    return spark.read.schema(stored).parquet(table).select(*POSITION, *ALERT_COLUMNS)


# Offsets per partition folder of the position-keyed alert table.
OFFSET_BLOCK = 10_000_000


def merge_alerts_by_position(spark: SparkSession, alerts: DataFrame, table: str) -> None:
    """Merge alerts carrying ``topic, partition, offset, kafka_ts`` into the position-keyed table.

    Replayed copies collapse to one row; new offsets land in the newest offset
    blocks, so a batch rewrites only the blocks it touches. A record without a
    time keeps the alert time first written for it.
    """
    batch = (alerts.dropDuplicates(POSITION)
             .withColumn("offset_block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
             .withColumn("_no_record_time", F.col("kafka_ts").isNull())
             .drop("kafka_ts"))
    # The merge reads its batch several times; stored once, detection does not run again.
    staged = f"{new_run_dir(spark, 'alert-batch')}/alerts"
    batch.write.parquet(staged)
    batch = spark.read.schema(batch.schema).parquet(staged)
    sinks.upsert_partitions(spark, batch, table, POSITION, ["topic", "partition", "offset_block"],
                            keep_from_existing={"alert_time": "_no_record_time"})


def backfill_alert_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprocess a range of days and replace exactly those days of the alert table (idempotent)."""
    records = tables.topic_records(spark, tables_dir)
    start = dt.datetime.combine(BACKFILL_FIRST_DAY, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(BACKFILL_LAST_DAY, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    records = records.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    alerts = detect.detect_alerts(records, keep=["kafka_ts"]).filter(F.col("kafka_ts").isNotNull()).drop("kafka_ts")
    table = f"{new_run_dir(spark, 'alert-backfill')}/alerts"
    sinks.overwrite_alert_days(alerts, table, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)
    return sinks.read_alerts(spark, table, with_date=True)


def sketch_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts, distinct and busiest addresses and delays of every seven days, from stored hourly summaries.

    The summaries are written in two batches, as a daily run would add to them.
    """
    alerts, path = tables.alert_store(spark, tables_dir), new_run_dir(spark, "rollups")
    rollups.add_hours(alerts.filter(F.col("alert_time") < ROLLUP_SPLIT), path)
    rollups.add_hours(alerts.filter(F.col("alert_time") >= ROLLUP_SPLIT), path)
    return rollups.trailing_days(rollups.read_hours(spark, path), days=7)
