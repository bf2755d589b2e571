"""Compare an alert table with what detection finds, and repair the table after a failed run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import checkpointed
from vigil.sources.sinks import read_alerts, replace_days, with_event_date

#: Alerts are the same when these columns are equal; tables need not know record positions.
CONTENT = ["alert_time", "attack_type", "source_ip", "raw_message"]
LOST, REPEATED = "LOST", "REPEATED"
#: Copies of one alert that are made from one row at a time.
COPIES = 10_000


def compare_alerts(detected: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerts that the two sides hold in different numbers, one row per content.

    Returns the four :data:`CONTENT` columns, ``detected_count``,
    ``stored_count`` and ``problem``: ``LOST`` when too few are stored,
    ``REPEATED`` when too many are. Equal alerts may rightly be stored several
    times, so copies are counted, not merely found.
    """
    sides = detected.select(*CONTENT, F.lit(1).alias("found"), F.lit(0).alias("kept")).unionByName(
        stored.select(*CONTENT, F.lit(0).alias("found"), F.lit(1).alias("kept")))
    counts = sides.groupBy(*CONTENT).agg(F.sum("found").alias("detected_count"), F.sum("kept").alias("stored_count"))
    return counts.filter("detected_count <> stored_count").withColumn(
        "problem", F.when(F.col("stored_count") < F.col("detected_count"), LOST).otherwise(REPEATED))


def same_content(rows: DataFrame, problems: DataFrame):
    condition = F.lit(True)
    for name in CONTENT:
        condition = condition & rows[name].eqNullSafe(problems[name])
    return condition


def repair_alerts(spark: SparkSession, path: str, detected: DataFrame, problems: DataFrame) -> None:
    """Make the alert table at ``path`` hold each alert of ``problems`` as often as it was detected.

    Lost alerts are added and surplus copies removed. Only days with a problem
    are rewritten. Counts decide, so a repair that was interrupted is completed
    by the next one, and a second repair changes nothing.
    """
    problems = checkpointed(problems)
    day = with_event_date(problems).select("event_date").distinct()
    days = [row.event_date for row in day.collect()]  # one row per day
    if not days:
        return
    touched = F.col("event_date").isin(days)
    table = read_alerts(spark, path, with_date=True).filter(touched)
    right = table.join(problems, same_content(table, problems), "left_anti")
    # One row of each content, made anew as often as it was detected.
    models = detected.join(problems, same_content(detected, problems), "left_semi").groupBy(*CONTENT).agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.struct(*detected.columns)).alias("alert"))
    blocks = models.select("alert", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES))).alias("made"), "copies")
    again = blocks.select("alert", F.explode(F.array_repeat(
        F.lit(1), F.least(F.col("copies") - F.col("made"), F.lit(COPIES)).cast("int")))).select("alert.*")
    replace_days(right.unionByName(with_event_date(again)), path, touched)
