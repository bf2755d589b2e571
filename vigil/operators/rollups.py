"""Hourly alert summaries that merge: answers for any range of hours without the raw alerts.

Each summary row holds a count and three sketches: distinct addresses
(HyperLogLog), delay quantiles (KLL) and frequent addresses. Merging rows
keeps their error bounds, so a range of a year costs as little as its number
of hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.network import has_address
from vigil.functions.time import floor_time
from vigil.operators.reports import latency_ms, nearest_p95

#: log2 of the HyperLogLog registers: 0.8 % standard error, exact for up to some hundred addresses.
DISTINCT_BITS = 14
#: Size of the quantile sketch: about 0.3 % of the rows off the wanted rank.
QUANTILE_SIZE = 1000
#: Addresses counted at a time: counts are off by less than 0.1 % of the rows.
TRACKED = 10_000
SUMMARY = ("alert_count long, addresses binary, delays binary, frequent struct<sketch: binary, maxItemsTracked: int, "
           "itemDataType: string, itemDataTypeDDL: string>")


def summarize_hours(alerts: DataFrame) -> DataFrame:
    """One summary row for each UTC hour of ``alert_time``: ``hour, alert_count, addresses, delays, frequent``."""
    rows = alerts.select(
        floor_time(F.col("alert_time"), "1 hour").alias("hour"),
        F.when(has_address(F.col("source_ip")), F.col("source_ip")).alias("ip"),
        latency_ms(F.col("ingested_at"), F.col("alert_time")).alias("delay"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.hll_sketch_agg("ip", DISTINCT_BITS).alias("addresses"),
        F.kll_sketch_agg_double("delay", QUANTILE_SIZE).alias("delays"),
        F.expr(f"approx_top_k_accumulate(ip, {TRACKED})").alias("frequent"))


def add_hours(alerts: DataFrame, path: str) -> None:
    """Add the summaries of newly stored ``alerts`` to the table at ``path``; older rows are not touched.

    Late alerts simply add a second row for their hour. A run that fails adds
    nothing and can be repeated.
    """
    summarize_hours(alerts).write.mode("append").parquet(path)


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary rows."""
    return spark.read.schema(f"hour timestamp, {SUMMARY}").parquet(path)


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One row for each value of ``keys``: ``alert_count, distinct_ips, p95_ms, heavy_ips``.

    ``heavy_ips`` has every address with at least 1 % of the alerts and none
    with less than half of that, sorted.
    """
    merged = summaries.groupBy(*keys).agg(
        F.sum("alert_count").alias("alert_count"), F.hll_union_agg("addresses").alias("addresses"),
        F.kll_merge_agg_double("delays").alias("delays"), F.expr("approx_top_k_combine(frequent)").alias("frequent"))
    quantiles = F.array(*[F.kll_sketch_get_quantile_double("delays", F.lit(q)) for q in (0.95, 0.94)])

    def heavy(item: Column) -> Column:
        return item["item"].isNotNull() & (item["count"] >= 0.0075 * F.col("alert_count"))

    # At most 200 addresses can have half a percent of the alerts each.
    addresses = F.transform(F.filter(F.expr("approx_top_k_estimate(frequent, 201)"), heavy), lambda item: item["item"])
    return merged.withColumn("_q", quantiles).select(
        *keys, "alert_count", F.hll_sketch_estimate("addresses").alias("distinct_ips"), nearest_p95().alias("p95_ms"),
        F.array_sort(addresses).alias("heavy_ips"))


def trailing_days(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For every day from the first alert's to the last one's, the merged summary of the ``days`` that end with it."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86400).cast("int"))
    dated = summaries.withColumn("_day", day)
    span = dated.agg(F.min("_day").alias("first"), F.max("_day").alias("last")).filter("first is not null")
    calendar = span.select("last", F.explode(F.sequence("first", "last")).alias("day"))
    reached = dated.withColumn("day", F.explode(F.sequence("_day", F.date_add("_day", days - 1))))
    return calendar.join(merge_summaries(reached, "day"), "day", "left").select(
        "day", F.coalesce("alert_count", F.lit(0)).alias("alert_count"),
        F.coalesce("distinct_ips", F.lit(0)).alias("distinct_ips"), "p95_ms",
        F.coalesce("heavy_ips", F.array().cast("array<string>")).alias("heavy_ips"))
