"""Collector reshaping, record checks, quarantine reasons and table writers.

Every line and record here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vigil.functions.network import has_address
from vigil.operators import detect, quality, reports
from vigil.plans import alerts as alert_jobs
from vigil.schemas import SYSLOG_LINE, TOPIC_RECORD
from vigil.sources import sinks
from vigil.sources.syslog import syslog_to_envelope

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("line, key, value", [
    ("<38>Mar  1 07:10:51 gw sshd[42]: Failed password", "gw", "Mar  1 07:10:51 gw sshd 42 Failed password"),
    ("Mar 11 07:10:51 gw sshd: hello", "gw", "Mar 11 07:10:51 gw sshd  hello"),
    ("Mar 11 07:10:51 10.0.0.9 sshd[1]:x\r", "10.0.0.9", "Mar 11 07:10:51 10.0.0.9 sshd 1 x\r"),
    ("<8>1 2024-03-18T00:17:20.000Z host app 1 - - msg", None, "<8>1 2024-03-18T00:17:20.000Z host app 1 - - msg"),
    ("-- MARK --", None, "-- MARK --"),
    ("", None, ""),
    ("Mar  1 07:10:51 gw kernel 3992 [FW-DROP] IN=eth0", None, "Mar  1 07:10:51 gw kernel 3992 [FW-DROP] IN=eth0"),
    ("Mar  1 07:10:51 gw app[7]: two\nlines", "gw", "Mar  1 07:10:51 gw app 7 two\nlines"),
])
def test_syslog_reshaping(spark, line, key, value):
    df = spark.createDataFrame([(line, T0, "10.0.0.1", "udp")], SYSLOG_LINE)
    out = syslog_to_envelope(df).first()
    assert out.topic == "syslogs" and out.timestamp is not None
    assert (out.key.decode() if out.key is not None else None) == key
    assert out.value.decode() == value


def test_host_written_as_address_becomes_the_source(spark):
    df = spark.createDataFrame([("Mar 11 07:10:51 10.0.0.9 sshd[1]: Failed password for x", T0, "p", "tcp")],
                               SYSLOG_LINE)
    alert = detect.detect_alerts(syslog_to_envelope(df)).first()
    assert alert.source_ip == "10.0.0.9" and alert.attack_type == "SSH_BRUTE_FORCE"


CARDS = [
    (None, None),
    ('"ip": "1.2.3.4",', "not_json"),
    ('{"ip":"1.2.3.4","amount":5', "not_json"),
    ("plain text", "not_json"),
    ('{"IP":"1.2.3.4","amount":5,"geoip":{"location":"1,2"}}', "missing_ip"),
    ('{"ip":7,"amount":5,"geoip":{"location":"1,2"}}', "missing_ip"),
    ('{"ip":"1.2.3.4","amount":"5","geoip":{"location":"1,2"}}', "bad_amount"),
    ('{"ip":"1.2.3.4","geoip":{"location":"1,2"}}', "bad_amount"),
    ('{"ip":"1.2.3.4","amount":5.5,"geoip":{"location":"91.5,10.0"}}', "bad_location"),
    ('{"ip":"1.2.3.4","amount":5}', "bad_location"),
    ('{"ip":"","amount":5,"geoip":{"location":"-.35,103.75"}}', "ok"),
    ('{\n  "ip": "1.2.3.4",\n  "amount": 5,\n  "geoip": {"location": "1,2"}\n}', "ok"),
]


def test_quarantine_reasons(spark):
    rows = [(None, p.encode() if p else None, "fraud_alerts", 0, i, T0, 0) for i, (p, _) in enumerate(CARDS)]
    rows.append((None, b"plain", "syslogs", 0, 99, T0, 0))
    env = spark.createDataFrame(rows, TOPIC_RECORD)
    got = {r.offset: r.reason for r in quality.quarantine_card_records(env).collect()}
    want = {i: (reason or "null_payload") for i, (_, reason) in enumerate(CARDS) if reason != "ok"}
    assert got == want
    # Quarantined records still alert.
    assert detect.detect_alerts(env).filter(F.col("attack_type") == "CARDING_FRAUD").count() == len(CARDS)


def test_validation_problems_and_dedupe(spark):
    rows = [
        (None, b"ok", "syslogs", 0, 1, T0, 0),
        (None, b"ok", "syslogs", 0, 1, T0, 0),
        (None, b"ok", "syslogs", 0, 1, T0, 0),
        (None, b" \t", "Syslogs", 0, 2, None, 0),
        (None, None, "audit", 1, 3, T0, 0),
        (None, b"same", "syslogs", 0, 4, T0, 0),
        (None, b"same", "syslogs", 0, 5, T0, 0),
    ]
    env = spark.createDataFrame(rows, TOPIC_RECORD)
    got = sorted((r.offset, r.problem) for r in quality.validate_topic_records(env).collect())
    assert got == [(1, "replayed"), (1, "replayed"), (2, "blank_value"), (2, "null_timestamp"),
                   (2, "unknown_topic"), (3, "null_value"), (3, "unknown_topic")]
    deduped = quality.dedupe_replayed_records(env)
    assert deduped.count() == 5
    assert quality.dedupe_replayed_records(deduped).count() == 5


def test_dedupe_merges_null_positions_at_any_size(spark, monkeypatch):
    rows = [(None, b"a", topic, partition, offset, T0, 0)
            for topic, partition, offset in [(None, 0, 1), ("syslogs", None, 1), ("syslogs", 0, None), ("syslogs", 0, 1)]
            for _ in range(2)]
    env = spark.createDataFrame(rows + [(None, b"a", None, None, None, T0, 0)], TOPIC_RECORD)
    assert quality.dedupe_replayed_records(env).count() == 5
    monkeypatch.setattr(quality, "BROADCAST_POSITIONS", 0)
    assert quality.dedupe_replayed_records(env).count() == 5


def _detected(spark, offsets):
    rows = [(None, b"Failed password from 1.2.3.4", "syslogs", 0, o, T0 + dt.timedelta(days=o % 3), 0)
            for o in offsets]
    rows.append((None, b"Failed password from 5.6.7.8", "syslogs", 1, 0, None, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_merge_by_position_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="merge-test-")
    keys = ["topic", "partition", "offset"]

    def batch(offsets):
        return (detect.detect_alerts(_detected(spark, offsets), keep=keys + ["kafka_ts"])
                .dropDuplicates(keys).withColumn("_late", F.col("kafka_ts").isNull()).drop("kafka_ts"))

    first = batch([1, 2, 2, 3])
    sinks.merge_by_key(spark, first, work, keys, 1, {"alert_time": "_late"})
    schema = first.drop("_late").schema
    state1, _ = sinks.read_versioned(spark, work, schema)
    kept_time = state1.filter(F.col("partition") == 1).first().alert_time
    sinks.merge_by_key(spark, batch([3, 4]), work, keys, 2, {"alert_time": "_late"})
    sinks.merge_by_key(spark, batch([1, 2]), work, keys, 3, {"alert_time": "_late"})
    state, version = sinks.read_versioned(spark, work, schema)
    assert version == 3
    assert sorted((r.partition, r.offset) for r in state.collect()) == [(0, 1), (0, 2), (0, 3), (0, 4), (1, 0)]
    assert state.filter(F.col("partition") == 1).first().alert_time == kept_time


def test_backfill_replaces_only_its_days(spark):
    table = tempfile.mkdtemp(prefix="backfill-test-") + "/alerts"
    alerts = detect.detect_alerts(_detected(spark, range(9)), keep=["kafka_ts"]) \
        .filter(F.col("kafka_ts").isNotNull()).drop("kafka_ts")
    sinks.write_alerts(alerts, table)
    before = {r.event_date: r.n for r in spark.read.parquet(table).groupBy("event_date")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    day = dt.date(2024, 3, 2)
    for _ in range(2):
        sinks.overwrite_alert_days(alerts, table, day, day)
    after = {r.event_date: r.n for r in spark.read.parquet(table).groupBy("event_date")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert after == before


def test_approximate_reports_stay_within_bounds(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    approx = {r.window_start: r.p95_ms for r in alert_jobs.processing_latency_approx(spark, tables_dir).collect()}
    from vigil.sources import tables
    lat = reports.latency_ms(F.col("ingested_at"), F.col("alert_time"))
    store = tables.alert_store(spark, tables_dir).withColumn("lat", lat) \
        .withColumn("w", F.window("alert_time", "1 hour").start)
    groups = {}
    for r in store.select("w", "lat").collect():
        groups.setdefault(r.w, []).append(r.lat)
    for w, values in groups.items():
        values.sort()
        n = len(values)
        ranks = [i for i, v in enumerate(values) if v == approx[w]]
        target = 0.95 * (n - 1)
        # Where no rank lies within 0.01 n of the target, one of the two around it will do.
        reachable = min(abs(round(target) - target), 1.0) <= 0.01 * n
        assert ranks and min(abs(i - target) for i in ranks) <= (0.01 * n if reachable else 1.0) + 1e-9
    exact = {(r.day, r.attack_type): r.n for r in tables.alert_store(spark, tables_dir)
             .filter(has_address(F.col("source_ip")))
             .groupBy(F.to_date("alert_time").alias("day"), "attack_type")
             .agg(F.count_distinct("source_ip").alias("n")).collect()}
    for r in alert_jobs.distinct_source_ips_approx(spark, tables_dir).collect():
        want = exact[(r.day, r.attack_type)]
        assert abs(r.distinct_ips - want) <= (0.05 * want if want > 100 else 5)


def test_position_table_rewrites_only_touched_blocks(spark):
    from vigil.plans.pipelines import merge_alerts_by_position
    table = tempfile.mkdtemp(prefix="position-test-") + "/alerts"
    keys = ["topic", "partition", "offset", "kafka_ts"]

    def alerts(offsets):
        return detect.detect_alerts(_detected(spark, offsets), keep=keys)

    merge_alerts_by_position(spark, alerts([1, 2, 2, 3]), table)
    first = spark.read.parquet(table)
    kept_time = first.filter(F.col("partition") == 1).first().alert_time
    untouched = f"{table}/topic=syslogs/partition=1/offset_block=0"
    files_before = set(os.listdir(untouched))
    merge_alerts_by_position(spark, alerts([3, 4]).filter(F.col("partition") == 0), table)
    # A batch without records of partition 1 leaves that partition's files alone.
    assert set(os.listdir(untouched)) == files_before
    merge_alerts_by_position(spark, alerts([1, 2]), table)
    merge_alerts_by_position(spark, alerts([1, 2]), table)
    state = spark.read.parquet(table)
    assert sorted((r.partition, r.offset) for r in state.collect()) == [(0, 1), (0, 2), (0, 3), (0, 4), (1, 0)]
    assert state.filter(F.col("partition") == 1).first().alert_time == kept_time


def test_exact_quantile_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    groups = {"a": rng.exponential(100.0, 5000), "b": rng.integers(0, 30, 4000).astype(float),
              "c": np.array([7.0]), "d": rng.normal(0, 1, 3)}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r._n, r._q) for r in reports.exact_quantile_by_group(df, ["g"], "v", 0.95).collect()}
    for k, vs in groups.items():
        assert got[k][0] == len(vs)
        assert got[k][1] == pytest.approx(float(np.percentile(vs, 95)), rel=1e-12, abs=1e-12)


def test_newest_run_is_read_and_old_snapshots_stay_readable(spark):
    path = tempfile.mkdtemp(prefix="versions-test-") + "/t"
    rows = {version: spark.range(version + 1).withColumnRenamed("id", "n") for version in range(6)}
    sinks.write_version(rows[0], path, 0, run=10)
    early, _ = sinks.read_versioned(spark, path, rows[0].schema)
    for version in range(1, 6):
        sinks.write_version(rows[version], path, version, run=10)
    sinks.write_version(rows[5], path, 5, run=10)
    latest, version = sinks.read_versioned(spark, path, rows[0].schema)
    assert version == 5 and latest.count() == 6 and latest.columns == ["n"]
    assert early.count() == 1  # opened five snapshots ago
    sinks.write_version(rows[1], path, 0, run=20)
    latest, version = sinks.read_versioned(spark, path, rows[0].schema)
    assert version == 0 and latest.count() == 2


def test_backfill_empties_a_day_without_alerts(spark):
    table = tempfile.mkdtemp(prefix="backfill-test-") + "/alerts"
    alerts = detect.detect_alerts(_detected(spark, range(9)), keep=["kafka_ts"]) \
        .filter(F.col("kafka_ts").isNotNull()).drop("kafka_ts")
    sinks.write_alerts(alerts, table)

    def days():
        rows = sinks.read_alerts(spark, table, with_date=True).groupBy("event_date").count().collect()
        return {r.event_date: r["count"] for r in rows}

    before = days()
    first, gone, last = sorted(before)
    for _ in range(2):
        sinks.overwrite_alert_days(alerts.filter(F.to_date("alert_time") != gone), table, gone, last)
        assert days() == {first: before[first], last: before[last]}


def test_backfill_reads_only_its_days(spark, data_root):
    """Both time bounds reach the scan."""
    from vigil.sources import tables
    records = tables.topic_records(spark, f"{data_root}/sf0.001")
    first, last = [F.lit(dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)) for day in (10, 13)]
    alerts = detect.detect_alerts(records.filter((F.col("timestamp") >= first) & (F.col("timestamp") < last)))
    plan = alerts._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan


def test_approximate_percentile_takes_a_valid_rank(spark):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    for hour, n in enumerate((18, 35, 77, 399)):
        rows = [(start + dt.timedelta(hours=hour), start + dt.timedelta(hours=hour, seconds=k)) for k in range(n)]
        got = reports.processing_latency(spark.createDataFrame(rows, "alert_time timestamp, ingested_at timestamp"),
                                         exact=False).first()
        assert abs(got.p95_ms / 1000 - 0.95 * (n - 1)) <= 0.01 * n


#: Made-up card payloads: (payload, ip, city, amount, reason for quarantine).
PAYLOADS = [
    ('{"ip":"1.1.1.1","amount":1,"geoip":{"location":"1,2"}}', "1.1.1.1", None, 1.0, None),
    (' {"ip":"1.1.1.1",\n"amount":1} ', "1.1.1.1", None, 1.0, "bad_location"),
    ('{"ip":"1.1.1.1","amount":1} x}', None, None, None, "not_json"),
    ('{"ip":"1.1.1.1","amount":1} }', None, None, None, "not_json"),
    ('{"ip":"1.1.1.1"},{"ip":"2.2.2.2"}', None, None, None, "not_json"),
    ('{"ip":"1.1.1.1"', None, None, None, "not_json"),
    ('{"ip":true,"city":[1],"amount":2.5}', None, None, 2.5, "missing_ip"),
    ('{"ip":"a","city":{"x":1},"amount":"3"}', "a", None, None, "bad_amount"),
    ('{"ip":"a","city":1.50,"amount":3,"ip":"b"}', "b", "1.5", 3.0, "bad_location"),
    ('{"ip":7,"city":1e5,"amount":3}', "7", "100000.0", 3.0, "missing_ip"),
    ("[1]", None, None, None, "not_json"), ("", None, None, None, "not_json"),
]


def test_only_one_complete_object_is_a_card(spark):
    rows = [(None, payload.encode(), "fraud_alerts", 0, k, T0, 0) for k, (payload, *_) in enumerate(PAYLOADS)]
    records = spark.createDataFrame(rows, TOPIC_RECORD)
    from vigil.functions.cards import parse_card
    cards = records.select("offset", parse_card(F.col("value").cast("string")).alias("card")).collect()
    got = {r.offset: (r.card.ip, r.card.city, r.card.amount) if r.card else (None,) * 3 for r in cards}
    assert got == {k: card[1:4] for k, card in enumerate(PAYLOADS)}
    reasons = {r.offset: r.reason for r in quality.quarantine_card_records(records).collect()}
    assert reasons == {k: card[4] for k, card in enumerate(PAYLOADS) if card[4]}


def test_position_table_has_few_files(spark):
    from vigil.plans.pipelines import merge_alerts_by_position
    table = tempfile.mkdtemp(prefix="position-test-") + "/alerts"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merge_alerts_by_position(spark, detect.detect_alerts(
            _detected(spark, range(0, 60_000_000, 500_000)), keep=["topic", "partition", "offset", "kafka_ts"]), table)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    folders = [names for _, _, names in os.walk(table) if any(n.endswith(".parquet") for n in names)]
    assert len(folders) == 7
    assert all(sum(n.endswith(".parquet") for n in names) == 1 for names in folders)


def test_other_sink_formats_receive_the_records(spark):
    # The no-op format stands in for a broker or search-index connector.
    env = _detected(spark, [1, 2])
    assert sinks.publish_topics(env, sink_format="noop") is None
    assert sinks.write_alerts(detect.detect_alerts(env), sink_format="noop") is None
    with pytest.raises(ValueError):
        sinks.write_alerts(spark.readStream.format("rate").load(), sink_format="noop")
