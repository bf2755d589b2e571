"""Sessionization: runs of an address's alerts separated by quiet gaps.

A plain window ``partitionBy(source_ip).orderBy(alert_time)`` would put every
alert of a hot address into one task. Instead rows are cut into (address,
time slice) partitions and ordered only within a slice, giving local runs.
Each local run is aggregated to one partial row, and only these partial rows
are ordered per address to stitch runs that continue across a slice border.
The per-address work is then on partials, whose number grows with sessions
and time span, not with alert volume; the data is read once and shuffled
twice (by slice, then by address), and the final merge reuses the second
shuffle's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.network import has_address
from vigil.functions.time import duration_micros


def attack_sessions(alerts: DataFrame, gap: str = "5 minutes", bucket: str = "10 minutes") -> DataFrame:
    """``source_ip, session_start, session_end, alert_count, attack_types`` per session.

    A row continues the session when it is at most ``gap`` after the previous
    row of its address (equal times stay together); ``bucket`` is the slice width.
    Rows without an address are skipped.
    """
    g = duration_micros(gap)
    width = duration_micros(bucket)
    rows = (alerts.filter(has_address(F.col("source_ip")))
            .select("source_ip", "attack_type", F.unix_micros("alert_time").alias("_t"))
            .withColumn("_b", F.floor(F.col("_t") / F.lit(width))))
    in_slice = Window.partitionBy("source_ip", "_b").orderBy("_t")
    prev = F.lag("_t").over(in_slice)
    local = (rows.withColumn("_start", F.when(prev.isNull() | (F.col("_t") - prev > F.lit(g)), F.col("_t")))
             .withColumn("_run", F.max("_start").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))))
    partials = (local.groupBy("source_ip", "_b", "_run")
                .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                     F.count(F.lit(1)).alias("_n"), F.collect_set("attack_type").alias("_types")))
    by_address = Window.partitionBy("source_ip").orderBy("_b", "_first")
    prev_last = F.lag("_last").over(by_address)
    stitched = (partials
                .withColumn("_new", F.when(prev_last.isNull() | (F.col("_first") - prev_last > F.lit(g)),
                                           F.col("_first")))
                .withColumn("_session", F.max("_new").over(by_address.rowsBetween(Window.unboundedPreceding, 0))))
    return (stitched.groupBy("source_ip", "_session")
            .agg(F.timestamp_micros(F.min("_first")).alias("session_start"),
                 F.timestamp_micros(F.max("_last")).alias("session_end"),
                 F.sum("_n").alias("alert_count"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("_types")))).alias("attack_types"))
            .drop("_session"))


def attack_session_stream(alerts: DataFrame, gap: str = "5 minutes", watermark: str = "10 minutes") -> DataFrame:
    """Streaming sessions via ``session_window``, emitted once when the watermark closes them.

    Rows exactly ``gap`` apart stay in one session, as in the batch form. The
    session setting that merges rows before the shuffle keeps a busy address
    from sending every row to one task.
    """
    return (alerts.filter(has_address(F.col("source_ip")))
            .withWatermark("alert_time", watermark)
            .groupBy("source_ip", F.session_window("alert_time", gap).alias("sw"))
            .agg(F.min("alert_time").alias("session_start"),
                 F.max("alert_time").alias("session_end"),
                 F.count(F.lit(1)).alias("alert_count"),
                 F.sort_array(F.collect_set("attack_type")).alias("attack_types"))
            .drop("sw"))
