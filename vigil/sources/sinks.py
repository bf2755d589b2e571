"""Writers: topic store, alert table, versioned keyed tables.

Batch writes go through Spark's file committers and streaming writes through
the file sink (whose commit log makes a replayed micro-batch a no-op), so a
lost executor or a restarted job never leaves duplicates behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vigil.functions.time import utc_date
from vigil.schemas import ALERT, ALERT_COLUMNS, TOPIC_RECORD
from vigil.session import new_run_dir

RUN = "run"
VERSION = "version"
SNAPSHOT = [T.StructField(RUN, T.LongType()), T.StructField(VERSION, T.LongType())]
# What a search index calls the time of an event.
INDEX_TIME = "@timestamp"


def with_event_date(alerts: DataFrame, time_col: str = "alert_time") -> DataFrame:
    """Add the UTC ``event_date`` partition column of an alert table."""
    return alerts.withColumn("event_date", utc_date(F.col(time_col)))


def publish_topics(envelope: DataFrame, path: str | None = None, checkpoint: str | None = None,
                   trigger: dict | None = None, sink_format: str = "parquet", options: dict | None = None):
    """Append envelope rows to a topic store partitioned by ``topic``.

    The store is readable again with the topic-record layout. Streams need a
    ``checkpoint``; the started query is returned (``None`` for tables).
    With ``sink_format="kafka"`` the rows' ``topic``, ``key`` and ``value`` are
    produced to the broker named in ``options``.
    """
    if sink_format != "parquet":
        records = envelope.select("topic", "key", "value")
        writer = records.writeStream if records.isStreaming else records.write.mode("append")
        writer = writer.format(sink_format)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if records.isStreaming:
            if not checkpoint:
                raise ValueError("a streaming write needs a checkpoint path")
            return (writer.option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or {"availableNow": True})).start())
        writer.save()
        return None
    if envelope.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming write needs a checkpoint path")
        return (envelope.writeStream.format("parquet").partitionBy("topic").outputMode("append")
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
                .start(path))
    envelope.write.mode("append").partitionBy("topic").parquet(path)
    return None


def read_topic_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic store written by :func:`publish_topics` with the topic-record layout."""
    return spark.read.schema(TOPIC_RECORD).parquet(path).select(*TOPIC_RECORD.fieldNames())


def write_alerts(alerts: DataFrame, path: str | None = None, checkpoint: str | None = None,
                 trigger: dict | None = None, sink_format: str = "parquet", options: dict | None = None):
    """Append alerts, nested structs intact, to a Parquet table partitioned by ``event_date``.

    For a stream this starts and returns the query (file sink, exactly once);
    ``checkpoint`` is required. Another ``sink_format`` (a search-index
    connector, for instance) receives the alert columns with ``options``, the
    alert time under the name ``@timestamp`` that index patterns look for.
    """
    if sink_format != "parquet":
        alerts = alerts.withColumnRenamed("alert_time", INDEX_TIME)
        writer = alerts.writeStream if alerts.isStreaming else alerts.write.mode("append")
        writer = writer.format(sink_format)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if alerts.isStreaming:
            if not checkpoint:
                raise ValueError("a streaming write needs a checkpoint path")
            return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
        if path:
            writer.save(path)
        else:
            writer.save()
        return None
    dated = with_event_date(alerts)
    if dated.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming write needs a checkpoint path")
        return (dated.writeStream.format("parquet").partitionBy("event_date").outputMode("append")
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
                .start(path))
    dated.write.mode("append").partitionBy("event_date").parquet(path)
    return None


def read_alerts(spark: SparkSession, path: str, with_date: bool = False) -> DataFrame:
    """Read an alert table written by :func:`write_alerts` (empty tables included)."""
    schema = T.StructType(list(ALERT.fields) + [T.StructField("event_date", T.DateType())])
    table = spark.read.schema(schema).parquet(path)
    return table if with_date else table.select(*ALERT_COLUMNS)


def overwrite_alert_days(alerts: DataFrame, path: str, first_day: dt.date, last_day: dt.date) -> None:
    """Replace exactly the ``event_date`` partitions from ``first_day`` to ``last_day``.

    Rows outside the range are not written and other dates stay untouched
    (dynamic partition overwrite); a day in range that has alerts in the table
    but none among ``alerts`` ends up empty. A rerun gives the same table. The
    new rows are stored first, so detection runs once.
    """
    in_range = F.col("event_date").between(F.lit(first_day), F.lit(last_day))
    replace_days(with_event_date(alerts).filter(in_range), path, in_range)


def replace_days(dated: DataFrame, path: str, chosen: Column) -> None:
    """Replace the days of an alert table for which ``chosen``, a condition on ``event_date``, holds.

    All rows of ``dated`` are of such days. They may come from the table itself.
    """
    spark = dated.sparkSession
    staged = f"{new_run_dir(spark, 'alert-days')}/alerts"
    dated.write.parquet(staged)
    dated = spark.read.schema(dated.schema).parquet(staged)
    (dated.hint("rebalance", "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))
    table = read_alerts(spark, path, with_date=True).filter(chosen)
    emptied = table.select("event_date").distinct().join(dated.select("event_date").distinct(), "event_date", "left_anti")
    for row in emptied.collect():  # at most one row per replaced day
        dated.drop("event_date").limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/event_date={row[0]}")


def read_versioned(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame | None, int | None]:
    """Latest snapshot of a versioned table and its version number (``None`` when empty).

    ``schema`` is that of the snapshots. The latest is the highest version of
    the run that started last, so a new run's first report replaces the old
    run's last one.
    """
    try:
        table = spark.read.schema(T.StructType([*schema.fields, *SNAPSHOT])).parquet(path)
    except AnalysisException:
        return None, None
    latest = table.agg(F.max(F.struct(RUN, VERSION))).first()[0]
    if latest is None:
        return None, None
    return table.filter((F.col(RUN) == latest[0]) & (F.col(VERSION) == latest[1])).drop(RUN, VERSION), latest[1]


def write_version(df: DataFrame, path: str, version: int, run: int = 0) -> None:
    """Write ``df`` as snapshot ``version`` of run ``run`` of a versioned table.

    Every snapshot has its own folder, so one that is being read is never
    overwritten; only writing the same version of a run again (a replayed
    micro-batch) replaces it, with the same rows. Old snapshots are report-sized
    and stay until the storage's own retention rules remove them.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{RUN}={run}/{VERSION}={version}")


def merge_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], version: int,
                 keep_from_existing: dict | None = None, finish=None, run: int = 0) -> None:
    """Upsert ``updates`` into the versioned table at ``path`` as snapshot ``version``.

    Rows whose key is in ``updates`` are replaced, others are carried over from
    the same run's latest snapshot before ``version``; writing the same version twice
    gives the same snapshot, so a replayed micro-batch changes nothing.
    ``keep_from_existing`` maps a column to a boolean column of ``updates``;
    where it is true and the key already exists, the existing value is kept.
    ``finish`` (for example a top-k) is applied to the merged rows before writing.
    """
    flags = list((keep_from_existing or {}).values())
    columns = [c for c in updates.columns if c not in flags]
    try:
        schema = T.StructType([*updates.select(*columns).schema.fields, *SNAPSHOT])
        table = spark.read.schema(schema).parquet(path).filter((F.col(RUN) == run) & (F.col(VERSION) < version))
        latest = table.agg(F.max(VERSION)).first()[0]
        base = table.filter(F.col(VERSION) == latest).drop(RUN, VERSION) if latest is not None else None
    except AnalysisException:
        base = None
    if base is None:
        merged = updates.select(*columns)
    else:
        carried = base.join(updates.select(*keys), keys, "left_anti").select(*columns)
        replaced = updates
        if keep_from_existing:
            old = base.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in keep_from_existing])
            replaced = updates.join(old, keys, "left")
            for col_name, flag in keep_from_existing.items():
                replaced = replaced.withColumn(
                    col_name, F.when(F.col(flag) & F.col(f"_old_{col_name}").isNotNull(), F.col(f"_old_{col_name}"))
                    .otherwise(F.col(col_name)))
        merged = carried.unionByName(replaced.select(*columns))
    write_version(finish(merged) if finish else merged, path, version, run)


def upsert_partitions(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                      partition_cols: list[str], keep_from_existing: dict | None = None) -> None:
    """Upsert ``updates`` into the Parquet table at ``path``, rewriting only touched partitions.

    The table is partitioned by ``partition_cols``, which must be functions of
    ``keys`` (for record positions: topic, partition and an offset block), so
    a key always lands in the same partition. Existing rows of the partitions
    that ``updates`` touches are read (pruned at run time by the join on the
    partition columns), rows with an updated key are replaced, and exactly
    those partitions are overwritten; all others stay untouched. Merging the
    same updates twice gives the same table. ``keep_from_existing`` maps a
    column to a boolean column of ``updates``: where it is true and the key
    already exists, the existing value is kept.
    """
    flags = list((keep_from_existing or {}).values())
    columns = [c for c in updates.columns if c not in flags]
    try:
        table = spark.read.schema(updates.select(*columns).schema).parquet(path)
    except AnalysisException:
        table = None
    if table is None:
        merged = updates.select(*columns)
    else:
        touched = updates.select(*partition_cols).distinct()
        base = table.join(touched, partition_cols, "left_semi").select(*columns)
        carried = base.join(updates.select(*keys), keys, "left_anti")
        replaced = updates
        if keep_from_existing:
            old = base.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in keep_from_existing])
            replaced = updates.join(old, keys, "left")
            for col_name, flag in keep_from_existing.items():
                replaced = replaced.withColumn(
                    col_name, F.when(F.col(flag) & F.col(f"_old_{col_name}").isNotNull(), F.col(f"_old_{col_name}"))
                    .otherwise(F.col(col_name)))
        merged = carried.unionByName(replaced.select(*columns))
    # Rows of one partition folder meet in one task (adaptive execution splits a large one): few files per folder.
    (merged.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
