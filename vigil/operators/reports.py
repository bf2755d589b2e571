"""Dashboard reports over the alert table: counts, timelines, top-k, searches.

All of them are single aggregations or filtered top-k, so Spark's partial
(map-side) aggregation absorbs hot addresses before the shuffle and top-k
runs as ``TakeOrderedAndProject`` without a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.network import has_address
from vigil.functions.time import MICROS_PER_SECOND, duration_micros, floor_time, micros_between, utc_date
from vigil.signatures import CARDING_FRAUD, NORMAL_TRAFFIC


def _ts(value) -> Column:
    """A timestamp literal from a datetime (UTC when naive) or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def _minus(ts: Column, duration: str) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(duration_micros(duration)))


def with_address(alerts: DataFrame) -> DataFrame:
    """Rows whose ``source_ip`` carries an address (null and '' mean none)."""
    return alerts.filter(has_address(F.col("source_ip")))


def attacks_by_type(alerts: DataFrame, size: int = 10) -> DataFrame:
    """``attack_type, alert_count`` for the ``size`` largest types, ties by label."""
    return (alerts.groupBy("attack_type").agg(F.count(F.lit(1)).alias("alert_count"))
            .orderBy(F.col("alert_count").desc(), F.col("attack_type").asc())
            .limit(size))


def alert_timeline(alerts: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """``window_start, attack_type, alert_count`` per UTC bucket; empty buckets omitted."""
    return (alerts.groupBy(floor_time(F.col("alert_time"), bucket).alias("window_start"), "attack_type")
            .agg(F.count(F.lit(1)).alias("alert_count")))


def top_source_ips(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest addresses: ``source_ip, alert_count``, ties by address."""
    return (with_address(alerts).groupBy("source_ip").agg(F.count(F.lit(1)).alias("alert_count"))
            .orderBy(F.col("alert_count").desc(), F.col("source_ip").asc())
            .limit(k))


def recent_alerts(alerts: DataFrame, now, lookback: str = "1 hour", size: int = 10,
                  date_column: str | None = None) -> DataFrame:
    """Alerts with ``alert_time >= now - lookback`` (no upper bound), newest first.

    Ties go by ``raw_message`` (nulls last), then ``doc_id`` when present.
    When the table is partitioned by a date column, pass ``date_column`` so that
    older partitions are pruned before the scan.
    """
    since = _minus(_ts(now), lookback)
    recent = alerts.filter(F.col("alert_time") >= since)
    if date_column:
        recent = recent.filter(F.col(date_column) >= utc_date(since))
    order = [F.col("alert_time").desc(), F.col("raw_message").asc_nulls_last()]
    if "doc_id" in alerts.columns:
        order.append(F.col("doc_id").asc())
    return recent.orderBy(*order).limit(size)


def search_alerts(alerts: DataFrame, term: str, start, end) -> DataFrame:
    """Alerts in ``[start, end)`` whose raw message contains ``term``, ignoring case."""
    return alerts.filter(
        (F.col("alert_time") >= _ts(start)) & (F.col("alert_time") < _ts(end))
        & F.lower(F.col("raw_message")).contains(term.lower())
    )


def latency_ms(processed_at: Column, event_time: Column) -> Column:
    """Delay in milliseconds, as a double (microseconds / 1000)."""
    return micros_between(processed_at, event_time) / F.lit(1000.0)


def processing_latency(alerts: DataFrame, processed_at: str = "ingested_at", bucket: str = "1 hour",
                       exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per bucket of alert time: ``alert_count, avg_ms, p95_ms, max_ms`` of the processing delay.

    ``exact`` gives the linearly interpolated percentile without holding a
    bucket's values in one task (see :func:`exact_quantile_by_group`);
    ``exact=False`` returns the sketch's value (``percentile_approx``, rank
    error ``1/accuracy``) in a single aggregation.
    """
    rows = alerts.select(floor_time(F.col("alert_time"), bucket).alias("window_start"),
                         latency_ms(F.col(processed_at), F.col("alert_time")).alias("lat"))
    if not exact:
        return (rows.groupBy("window_start")
                .agg(F.count(F.lit(1)).alias("alert_count"), F.avg("lat").alias("avg_ms"),
                     F.percentile_approx("lat", F.array(F.lit(0.95), F.lit(0.94)), F.lit(accuracy)).alias("_q"),
                     F.max("lat").alias("max_ms"))
                .select("window_start", "alert_count", "avg_ms", nearest_p95().alias("p95_ms"), "max_ms"))
    return exact_quantile_by_group(rows, ["window_start"], "lat", 0.95).select(
        "window_start", F.col("_n").alias("alert_count"), F.col("_avg").alias("avg_ms"),
        F.col("_q").alias("p95_ms"), F.col("_max").alias("max_ms"))


def nearest_p95() -> Column:
    """Of the sketch's values at 0.95 and 0.94, the one whose rank is nearer to ``0.95 (n - 1)``.

    The sketch returns the value of rank ``ceil(q n) - 1``, which for 0.95 lies up to one rank too high.
    """
    def miss(q: float) -> Column:
        return F.abs(F.ceil(F.lit(q) * F.col("alert_count")) - 1 - F.lit(0.95) * (F.col("alert_count") - 1))

    return F.when(miss(0.94) < miss(0.95), F.col("_q")[1]).otherwise(F.col("_q")[0]).cast("double")


def exact_quantile_by_group(df: DataFrame, keys: list[str], value: str, q: float) -> DataFrame:
    """Exact interpolated quantile ``q`` of ``value`` per group, plus ``_n``, ``_avg``, ``_max``.

    The quantile is ``x[floor(r)] + (r - floor(r)) * (x[ceil(r)] - x[floor(r)])`` with
    ``r = q * (n - 1)`` over the sorted non-null values. A first scan counts
    the values of each whole number, which tells in which one or two of them
    the target ranks lie; a second scan counts the distinct values there. Only
    counts are ever ordered, so neither a large group nor many equal values
    gather in one task.
    """
    vals = df.filter(F.col(value).isNotNull()).withColumn("_bin", F.floor(value))
    bins = vals.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_count"), F.sum(value).alias("_sum"),
                                           F.max(value).alias("_top"))
    group = Window.partitionBy(*keys)
    bins = (bins.withColumn("_before", F.sum("_count").over(group.orderBy("_bin")) - F.col("_count"))
            .withColumn("_n", F.sum("_count").over(group))
            .withColumn("_avg", F.sum("_sum").over(group) / F.col("_n"))
            .withColumn("_max", F.max("_top").over(group))
            .withColumn("_r", F.lit(q) * (F.col("_n") - 1))
            .withColumn("_lo", F.floor("_r")).withColumn("_hi", F.ceil("_r")))

    def holds(rank: str) -> Column:
        return (F.col("_before") <= F.col(rank)) & (F.col(rank) < F.col("_before") + F.col("_count"))

    wanted = bins.filter(holds("_lo") | holds("_hi")).drop("_count", "_sum", "_top")
    found = vals.groupBy(*keys, "_bin", value).agg(F.count(F.lit(1)).alias("_count")).join(wanted, [*keys, "_bin"])
    in_bin = Window.partitionBy(*keys, "_bin").orderBy(value)
    found = found.withColumn("_before", F.col("_before") + F.sum("_count").over(in_bin) - F.col("_count"))
    stats = [F.first(c).alias(c) for c in ("_n", "_avg", "_max", "_r", "_lo")]
    picked = found.groupBy(*keys).agg(*stats, F.max(F.when(holds("_lo"), F.col(value))).alias("_xlo"),
                                      F.max(F.when(holds("_hi"), F.col(value))).alias("_xhi"))
    quantile = F.col("_xlo") + (F.col("_r") - F.col("_lo")) * (F.col("_xhi") - F.col("_xlo"))
    return picked.select(*keys, "_n", "_avg", "_max", quantile.alias("_q"))


def topic_throughput(decoded: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """``window_start, topic, message_count, messages_per_second`` for rows with a timestamp."""
    seconds = duration_micros(bucket) / MICROS_PER_SECOND
    return (decoded.filter(F.col("kafka_ts").isNotNull())
            .groupBy(floor_time(F.col("kafka_ts"), bucket).alias("window_start"), "topic")
            .agg(F.count(F.lit(1)).alias("message_count"))
            .withColumn("messages_per_second", F.col("message_count") / F.lit(float(seconds))))


def detection_rate(events: DataFrame, bucket: str = "1 hour", time_column: str = "kafka_ts") -> DataFrame:
    """Share of labelled events that become alerts, per bucket.

    ``events`` are rows before normal traffic is dropped; rows with no label
    (other topics) or no time are not events.
    """
    labelled = events.filter(F.col("attack_type").isNotNull() & F.col(time_column).isNotNull())
    return (labelled.groupBy(floor_time(F.col(time_column), bucket).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("attack_type") != NORMAL_TRAFFIC).alias("alert_count"))
            .withColumn("alert_ratio", F.col("alert_count") / F.col("event_count")))


def card_fraud_by_country(alerts: DataFrame) -> DataFrame:
    """Card-fraud totals per card country and currency."""
    cards = alerts.filter((F.col("attack_type") == CARDING_FRAUD) & F.col("geoip.country_name").isNotNull())
    amount = F.col("transaction.amount")
    return (cards.groupBy(F.col("geoip.country_name").alias("country_name"),
                          F.col("transaction.currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.count_if(F.col("transaction.status") == "DECLINED").alias("declined_count"),
                 F.sum(amount).alias("total_amount"),
                 F.avg(amount).alias("avg_amount"),
                 F.count_distinct(F.col("user")).alias("distinct_users")))


def _card_users(alerts: DataFrame) -> DataFrame:
    return alerts.filter((F.col("attack_type") == CARDING_FRAUD) & (F.col("user") != "unknown"))


def _address_or_null() -> Column:
    return F.when(has_address(F.col("source_ip")), F.col("source_ip"))


def carding_velocity_by_user(alerts: DataFrame, window: str = "1 hour", threshold: int = 3) -> DataFrame:
    """Card users with at least ``threshold`` fraud alerts in one UTC-aligned window."""
    return (_card_users(alerts)
            .groupBy(floor_time(F.col("alert_time"), window).alias("window_start"), "user")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.sum("transaction.amount").alias("total_amount"),
                 F.count_distinct(_address_or_null()).alias("distinct_ips"))
            .filter(F.col("alert_count") >= threshold))


def top_fraud_users(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` card users with the most fraud alerts, ties by user name."""
    return (_card_users(alerts).groupBy("user")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.sum("transaction.amount").alias("total_amount"),
                 F.count_distinct(_address_or_null()).alias("distinct_ips"))
            .orderBy(F.col("alert_count").desc(), F.col("user").asc())
            .limit(k))


def source_ip_profile(alerts: DataFrame) -> DataFrame:
    """One profile per address: first/last seen, volume, variety, card activity, users."""
    return (with_address(alerts).groupBy("source_ip")
            .agg(F.min("alert_time").alias("first_seen"),
                 F.max("alert_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("alert_count"),
                 F.count_distinct("attack_type").alias("type_count"),
                 F.count_if(F.col("attack_type") == CARDING_FRAUD).alias("card_count"),
                 F.count_distinct(F.when(F.col("user") != "unknown", F.col("user"))).alias("user_count")))


def multi_vector_sources(alerts: DataFrame) -> DataFrame:
    """Addresses seen with at least two attack types; the set per address is tiny."""
    return (with_address(alerts).groupBy("source_ip")
            .agg(F.sort_array(F.collect_set("attack_type")).alias("attack_types"),
                 F.count(F.lit(1)).alias("alert_count"))
            .filter(F.size("attack_types") >= 2)
            .withColumn("has_card", F.array_contains("attack_types", CARDING_FRAUD))
            .select("source_ip", "attack_types", "alert_count", "has_card"))


def new_source_ips(alerts: DataFrame, now, recent: str = "1 day") -> DataFrame:
    """Addresses with alerts in ``[now - recent, now)`` and none before."""
    end = _ts(now)
    since = _minus(end, recent)
    t = F.col("alert_time")
    return (with_address(alerts).filter(t < end).groupBy("source_ip")
            .agg(F.min(t).alias("first_seen"), F.count(F.lit(1)).alias("alert_count"))
            .filter(F.col("first_seen") >= since))


def distinct_source_ips_approx(alerts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC day and type: exact alert count and a HyperLogLog++ estimate of addresses."""
    return (with_address(alerts)
            .groupBy(utc_date(F.col("alert_time")).alias("day"), "attack_type")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.approx_count_distinct("source_ip", rsd).alias("distinct_ips")))


def burst_alerts(alerts: DataFrame, attack_type: str = "SSH_BRUTE_FORCE", window: str = "1 minute",
                 slide: str | None = None, threshold: int = 5, watermark: str | None = None) -> DataFrame:
    """Addresses with at least ``threshold`` alerts of one type in a UTC-aligned window.

    Tumbling by default, sliding when ``slide`` (a whole part of ``window``) is
    set: alerts are first counted per address and slide, and only the counts
    are then added up in each window that covers them. Labels are not changed. On a stream, pass
    ``watermark`` (for example ``"10 minutes"``) so that state stays bounded and
    each closed window is emitted once in append mode; rows behind it may be dropped.
    """
    if watermark:
        alerts = alerts.withWatermark("alert_time", watermark)
    elif slide and not alerts.isStreaming and duration_micros(window) % duration_micros(slide) == 0:
        return _sliding_bursts(alerts, attack_type, window, slide, threshold)
    win = F.window("alert_time", window, slide) if slide else F.window("alert_time", window)
    return (with_address(alerts).filter(F.col("attack_type") == attack_type)
            .groupBy(win.alias("w"), "source_ip")
            .agg(F.count(F.lit(1)).alias("alert_count"))
            .filter(F.col("alert_count") >= threshold)
            .select(F.col("w.start").alias("window_start"), "source_ip", "alert_count"))


def _sliding_bursts(alerts: DataFrame, attack_type: str, window: str, slide: str, threshold: int) -> DataFrame:
    """Sliding bursts from counts per slide."""
    step = duration_micros(slide)
    counts = (with_address(alerts).filter(F.col("attack_type") == attack_type)
              .groupBy("source_ip", F.unix_micros(floor_time(F.col("alert_time"), slide)).alias("_slot"))
              .agg(F.count(F.lit(1)).alias("_count")))
    last = F.col("_slot") - F.lit(duration_micros(window) - step)
    starts = F.explode(F.sequence(last, F.col("_slot"), F.lit(step)))
    return (counts.select("source_ip", "_count", starts.alias("_start"))
            .groupBy(F.timestamp_micros("_start").alias("window_start"), "source_ip")
            .agg(F.sum("_count").alias("alert_count"))
            .filter(F.col("alert_count") >= threshold))


def store_replay_duplicates(alerts: DataFrame) -> DataFrame:
    """Alert documents written twice: same content, another id, later ingestion.

    Copies are grouped by every column but ``doc_id`` and ``ingested_at``; the
    kept copy is the earliest ingested (then smallest id). One row per other copy.
    A 64-bit content hash is counted first, so only rows whose hash occurs more
    than once (the replays plus rare collisions) are shuffled and ordered in
    full; collisions are then separated by the exact content.
    """
    content = [c for c in alerts.columns if c not in ("doc_id", "ingested_at")]
    hashed = alerts.withColumn("_h", F.xxhash64(*content))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    w = Window.partitionBy("_h", *content).orderBy(F.col("ingested_at").asc(), F.col("doc_id").asc())
    ranked = candidates.select(
        "doc_id", "ingested_at",
        F.row_number().over(w).alias("rn"),
        F.first("doc_id").over(w).alias("kept_doc_id"),
        F.first("ingested_at").over(w).alias("kept_ingested_at"),
    )
    return ranked.filter(F.col("rn") > 1).select(
        "doc_id", "kept_doc_id",
        (micros_between(F.col("ingested_at"), F.col("kept_ingested_at")) / F.lit(1e6)).alias("delay_seconds"),
    )
