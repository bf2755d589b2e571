"""Questions an analyst asks after the alerts are in: unusual volumes, impossible journeys, broken accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.time import duration_micros, floor_time, utc_date
from vigil.operators.geo import locate_alerts
from vigil.signatures import CARDING_FRAUD, LOG_TOPIC

EARTH_RADIUS_KM = 6371.0
HOUR_MICROS = 3_600_000_000
LOGIN = r"(Failed|Accepted) \S+ for (?:invalid user )?(\S+) from (\S+)"


def alert_volume_anomalies(alerts: DataFrame, baseline_hours: int = 168, k: float = 3.0) -> DataFrame:
    """Hours in which an attack type has more alerts than usual, with the baseline they break.

    The baseline is the mean and population standard deviation of the type's
    hourly counts over the ``baseline_hours`` before the hour; hours without
    alerts count as zero. An hour is reported when its count exceeds the mean
    by more than ``k`` deviations. Alerts are counted per hour and type first,
    so only the small table of counts is ordered.
    """
    counts = alerts.groupBy(F.unix_micros(floor_time(F.col("alert_time"), "1 hour")).alias("_hour"), "attack_type").agg(
        F.count(F.lit(1)).alias("alert_count"))
    span = alerts.agg(F.unix_micros(floor_time(F.min("alert_time"), "1 hour")),
                      F.unix_micros(floor_time(F.max("alert_time"), "1 hour"))).first()
    first, last = (span[0] or 0), (span[1] or 0)
    hours = F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(HOUR_MICROS)))
    grid = alerts.select("attack_type").distinct().select("attack_type", hours.alias("_hour"))
    filled = grid.join(counts, ["attack_type", "_hour"], "left").fillna(0, ["alert_count"])
    before = Window.partitionBy("attack_type").orderBy("_hour").rowsBetween(-baseline_hours, -1)
    judged = (filled.withColumn("baseline_mean", F.avg("alert_count").over(before))
              .withColumn("baseline_stddev", F.stddev_pop("alert_count").over(before)))
    return (judged.filter(F.col("_hour") >= F.lit(first + baseline_hours * HOUR_MICROS))
            .filter(F.col("alert_count") > F.col("baseline_mean") + F.lit(float(k)) * F.col("baseline_stddev"))
            .select(F.timestamp_micros("_hour").alias("window_start"), "attack_type", "alert_count",
                    "baseline_mean", "baseline_stddev"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = (F.pow(F.sin((lat2 - lat1) / 2), 2)
            + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def impossible_travel(alerts: DataFrame, max_speed: float = 900.0, min_distance: float = 700.0) -> DataFrame:
    """Consecutive card alerts of one user that lie too far apart for the time between them.

    A pair counts when it is at least ``min_distance`` km apart and would need
    more than ``max_speed`` km/h. Alerts are ordered within one user and day;
    the first of a day is compared with the last of the user's day before, so
    one busy account is never ordered in a single task.
    """
    located = locate_alerts(alerts.filter((F.col("attack_type") == CARDING_FRAUD) & (F.col("user") != "unknown")))
    rows = located.filter(F.col("lat").isNotNull()).select(
        "user", utc_date(F.col("alert_time")).alias("_day"), F.struct("alert_time", "doc_id", "lat", "lon").alias("at"))
    last = rows.groupBy("user", "_day").agg(F.max("at").alias("_last"))
    last = last.select("user", "_day", F.lag("_last").over(Window.partitionBy("user").orderBy("_day")).alias("_carried"))
    in_day = Window.partitionBy("user", "_day").orderBy("at")
    pairs = rows.withColumn("_before", F.lag("at").over(in_day)).join(last, ["user", "_day"])
    pairs = pairs.withColumn("was", F.coalesce("_before", "_carried")).filter(F.col("was").isNotNull())
    apart = distance_km(F.col("was.lat"), F.col("was.lon"), F.col("at.lat"), F.col("at.lon"))
    hours = (F.unix_micros("at.alert_time") - F.unix_micros("was.alert_time")) / float(HOUR_MICROS)
    found = pairs.select(F.col("at.doc_id").alias("doc_id"), F.col("was.doc_id").alias("previous_doc_id"), "user",
                         apart.alias("distance_km"), hours.alias("hours"))
    return found.filter((F.col("distance_km") >= min_distance)
                        & (F.col("distance_km") > F.lit(max_speed) * F.col("hours")))


def logins_after_brute_force(envelope: DataFrame, within: str = "1 hour", threshold: int = 5) -> DataFrame:
    """Successful SSH logins from addresses with at least ``threshold`` failures in the time ``within`` before.

    Copies of a record count once. Failures are offered to the login through
    (address, time bucket) keys, so an address that attacks for weeks spreads
    over many tasks; ``same_account`` tells whether the account that opened
    was among those tried.
    """
    width = duration_micros(within)
    text = F.col("value").cast("string")
    logs = envelope.filter((F.col("topic") == LOG_TOPIC) & F.col("timestamp").isNotNull() & text.rlike(LOGIN))
    logins = logs.select(
        "partition", "offset", F.unix_micros("timestamp").alias("_t"), F.regexp_extract(text, LOGIN, 1).alias("_outcome"),
        F.regexp_extract(text, LOGIN, 2).alias("account"), F.regexp_extract(text, LOGIN, 3).alias("source_ip"),
    ).dropDuplicates(["partition", "offset"])
    bucket = F.floor(F.col("_t") / F.lit(width))
    failed = logins.filter(F.col("_outcome") == "Failed").select(
        "source_ip", bucket.alias("_bucket"), F.col("_t").alias("_failed"), F.col("account").alias("_tried"))
    opened = logins.filter(F.col("_outcome") == "Accepted").withColumn(
        "_bucket", F.explode(F.array(bucket - 1, bucket)))
    pairs = opened.join(failed, ["source_ip", "_bucket"]).filter(
        (F.col("_failed") < F.col("_t")) & (F.col("_failed") >= F.col("_t") - width))
    tried = pairs.groupBy("partition", "offset", "_t", "source_ip", "account", "_tried").agg(
        F.count(F.lit(1)).alias("_n"))
    return (tried.groupBy("partition", "offset", "_t", "source_ip", "account")
            .agg(F.sum("_n").alias("failed_count"), F.count(F.lit(1)).alias("accounts_tried"),
                 F.max(F.col("_tried") == F.col("account")).alias("same_account"))
            .filter(F.col("failed_count") >= threshold)
            .select("partition", "offset", F.timestamp_micros("_t").alias("login_ts"), "source_ip", "account",
                    "failed_count", "accounts_tried", "same_account"))
