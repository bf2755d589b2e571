"""Streams: restarts add only new input, windows close by watermark, snapshots equal batch results.

Input files are made up for the test and land in a scratch folder between runs.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.compare import normalize
from vigil.operators import correlate, detect, reports, sessions
from vigil.schemas import STORED_ALERT, TOPIC_RECORD
from vigil.sources import tables
from vigil.streaming import live
from vigil.streaming.detection import run_detection, stop_detection

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
NO_GEO = (None, None, None)
NO_TX = (None, None, None, None)


def _records(start: int, n: int):
    return [(None, f"Failed password for root from 10.9.{i % 7}.1 port 22".encode(), "syslogs", 0, start + i,
             T0 + dt.timedelta(minutes=start + i), 0) for i in range(n)]


def test_detection_restarts_with_only_new_records(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/alerts", f"{work}/ckpt"
    spark.createDataFrame(_records(0, 30), TOPIC_RECORD).write.parquet(f"{landing}/batch=1")
    run_detection(spark, landing, sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == 30
    spark.createDataFrame(_records(30, 20) + _records(30, 1), TOPIC_RECORD).write.parquet(f"{landing}/batch=2")
    run_detection(spark, landing, sink, ckpt).awaitTermination()
    run_detection(spark, landing, sink, ckpt).awaitTermination()   # nothing new: adds nothing
    out = spark.read.parquet(sink)
    assert out.count() == 51                                         # the replayed record stays separate
    assert "event_date" in out.columns
    batch = detect.detect_alerts(spark.read.schema(TOPIC_RECORD).parquet(landing))
    assert normalize(out.select(*batch.columns).collect()) == normalize(batch.collect())


def _stored(i, t, ip, kind="SSH_BRUTE_FORCE"):
    return (f"d{i:04d}", t, kind, ip, "unknown", NO_GEO, NO_TX, f"m{i}", t)


def test_burst_windows_close_once_and_late_rows_drop(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    first = [_stored(i, T0 + dt.timedelta(seconds=i), "5.5.5.5") for i in range(6)]
    spark.createDataFrame(first, STORED_ALERT).write.parquet(f"{src}/b=1")
    later = [_stored(100, T0 + dt.timedelta(minutes=30), "6.6.6.6")]
    late = [_stored(200 + i, T0 + dt.timedelta(seconds=10 + i), "7.7.7.7") for i in range(6)]

    def run():
        alerts = tables.stream_table(spark, src, "alert_store").withWatermark("alert_time", "10 minutes")
        bursts = reports.burst_alerts(alerts, "SSH_BRUTE_FORCE", "1 minute", None, 5)
        live.start_append_query(bursts, out, ckpt).awaitTermination()

    run()
    spark.createDataFrame(later, STORED_ALERT).write.parquet(f"{src}/b=2")
    run()
    spark.createDataFrame(late, STORED_ALERT).write.parquet(f"{src}/b=3")
    run()
    rows = [(r.source_ip, r.alert_count) for r in spark.read.parquet(out).collect()]
    # 5.5.5.5 closes when the 30-minute row moves the watermark; 7.7.7.7 arrives behind it.
    assert rows == [("5.5.5.5", 6)]


def test_stream_pairs_are_a_subset_of_batch_pairs(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{work}/src"
    rows = [_stored(1, T0, "8.8.8.8"), _stored(2, T0 + dt.timedelta(minutes=60), "8.8.8.8", "CARDING_FRAUD"),
            _stored(3, T0 + dt.timedelta(minutes=61), "8.8.8.8", "CARDING_FRAUD"), _stored(4, T0, "", "CARDING_FRAUD")]
    spark.createDataFrame(rows, STORED_ALERT).write.parquet(f"{src}/b=1")
    left = tables.stream_table(spark, src, "alert_store")
    right = tables.stream_table(spark, src, "alert_store")
    pairs = correlate.correlate_feed_streams(left, right, "1 hour", "10 minutes", bucket="10 minutes")
    live.start_append_query(pairs, f"{work}/out", f"{work}/ckpt").awaitTermination()
    got = {(r.log_doc_id, r.fraud_doc_id) for r in spark.read.parquet(f"{work}/out").collect()}
    batch = {(r.log_doc_id, r.fraud_doc_id)
             for r in correlate.correlate_feeds(spark.createDataFrame(rows, STORED_ALERT)).collect()}
    assert got == batch == {("d0001", "d0002")}


def test_stream_sessions_equal_batch_after_closing_row(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{work}/src"
    rows = [_stored(i, T0 + dt.timedelta(minutes=m), ip)
            for i, (m, ip) in enumerate([(0, "1.1.1.1"), (5, "1.1.1.1"), (11, "1.1.1.1"), (11, "2.2.2.2"),
                                         (12, "2.2.2.2"), (40, "1.1.1.1")])]
    split = T0 + dt.timedelta(minutes=45, microseconds=1)
    rows.append(_stored(50, split, "1.1.1.1"))
    spark.createDataFrame(rows, STORED_ALERT).write.parquet(f"{src}/b=1")
    closing = [_stored(99, T0 + dt.timedelta(days=1), "9.9.9.9")]

    def run():
        sess = sessions.attack_session_stream(tables.stream_table(spark, src, "alert_store"), "5 minutes")
        live.start_append_query(sess, f"{work}/out", f"{work}/ckpt").awaitTermination()

    run()
    spark.createDataFrame(closing, STORED_ALERT).write.parquet(f"{src}/b=2")
    run()
    got = normalize(spark.read.parquet(f"{work}/out").collect())
    want = normalize(sessions.attack_sessions(spark.createDataFrame(rows, STORED_ALERT)).collect())
    assert got == want
    # A gap of exactly five minutes stays in the session; one microsecond more splits it.
    assert len(want) == 5


def test_complete_snapshot_counts_every_row_once(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{work}/src"
    rows = [_stored(i, T0 + dt.timedelta(hours=i % 5), "3.3.3.3", ["XSS_ATTACK", "SQL_INJECTION"][i % 2])
            for i in range(20)]
    for part in range(3):
        spark.createDataFrame(rows[part::3], STORED_ALERT).write.parquet(f"{src}/b={part}")
        counts = tables.stream_table(spark, src, "alert_store").groupBy("attack_type").agg(
            F.count(F.lit(1)).alias("alert_count"))
        live.start_snapshot_query(counts, f"{work}/table", f"{work}/ckpt").awaitTermination()
    got = {r.attack_type: r.alert_count for r in live.latest_snapshot(spark, f"{work}/table", counts.schema).collect()}
    assert got == {"XSS_ATTACK": 10, "SQL_INJECTION": 10}


def test_read_topics_keeps_listed_topics(spark):
    work = tempfile.mkdtemp(prefix="topics-test-")
    rows = _records(0, 3) + [(None, b"{}", "fraud_alerts", 0, 9, T0, 0), (None, b"x", "metrics", 0, 10, T0, 0)]
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{work}/landing")
    batch = tables.read_topics(spark, ["syslogs", "fraud_alerts"], path=f"{work}/landing")
    assert batch.count() == 4
    stream = tables.read_topics(spark, ["fraud_alerts"], path=f"{work}/landing", streaming=True)
    live.start_append_query(stream, f"{work}/out", f"{work}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{work}/out").count() == 1


def test_continuous_detection_stops_cleanly_and_resumes(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/alerts", f"{work}/ckpt"
    spark.createDataFrame(_records(0, 10), TOPIC_RECORD).write.parquet(f"{landing}/batch=1")
    query = run_detection(spark, landing, sink, ckpt, trigger={"processingTime": "1 second"})
    query.processAllAvailable()
    stop_detection(query)
    assert not query.isActive
    spark.createDataFrame(_records(10, 5), TOPIC_RECORD).write.parquet(f"{landing}/batch=2")
    run_detection(spark, landing, sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == 15


def test_stream_pairs_with_late_rows_stay_a_subset(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{work}/src"
    first = [_stored(1, T0, "8.8.8.8"), _stored(2, T0 + dt.timedelta(minutes=30), "8.8.8.8", "CARDING_FRAUD")]
    ahead = [_stored(3, T0 + dt.timedelta(hours=5), "4.4.4.4")]
    late = [_stored(4, T0 + dt.timedelta(minutes=40), "8.8.8.8", "CARDING_FRAUD")]
    batches = [first, ahead, late]

    def run():
        left = tables.stream_table(spark, src, "alert_store")
        right = tables.stream_table(spark, src, "alert_store")
        pairs = correlate.correlate_feed_streams(left, right, "1 hour", "10 minutes", bucket="10 minutes")
        live.start_append_query(pairs, f"{work}/out", f"{work}/ckpt").awaitTermination()

    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, STORED_ALERT).write.parquet(f"{src}/b={i}")
        run()
    got = {(r.log_doc_id, r.fraud_doc_id) for r in spark.read.parquet(f"{work}/out").collect()}
    everything = spark.createDataFrame([r for b in batches for r in b], STORED_ALERT)
    batch = {(r.log_doc_id, r.fraud_doc_id) for r in correlate.correlate_feeds(everything).collect()}
    assert ("d0001", "d0002") in got and got <= batch


def test_detection_stream_can_locate_alerts(spark, data_root):
    work = tempfile.mkdtemp(prefix="stream-test-")
    records = tables.table_path(f"{data_root}/sf0.001", "topic_records")
    ranges = tables.ip_ranges(spark, f"{data_root}/sf0.001")
    run_detection(spark, records, f"{work}/alerts", f"{work}/ckpt", ranges=ranges).awaitTermination()
    from vigil.operators import geo
    from vigil.sources import sinks
    got = sinks.read_alerts(spark, f"{work}/alerts")
    want = geo.enrich_geoip(detect.detect_alerts(tables.topic_records(spark, f"{data_root}/sf0.001")), ranges)
    assert normalize(got.collect()) == normalize(want.collect())


def test_incremental_top_k_is_exact(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{work}/src"
    # Address 9.0.0.9 starts last, then overtakes everyone in the final batch.
    batches = [[("1.0.0.1", 5), ("2.0.0.2", 4), ("3.0.0.3", 3)], [("4.0.0.4", 6), ("1.0.0.1", 2)],
               [("9.0.0.9", 20), ("3.0.0.3", 1)]]
    n = 0
    for i, batch in enumerate(batches):
        rows = []
        for ip, count in batch:
            for _ in range(count):
                n += 1
                rows.append(_stored(n, T0 + dt.timedelta(seconds=n), ip))
        spark.createDataFrame(rows, STORED_ALERT).write.parquet(f"{src}/b={i}")
        counts = reports.with_address(tables.stream_table(spark, src, "alert_store")).groupBy("source_ip").agg(
            F.count(F.lit(1)).alias("alert_count"))
        def top2(df):
            return df.orderBy(F.col("alert_count").desc(), F.col("source_ip")).limit(2)
        live.start_snapshot_query(counts, f"{work}/table", f"{work}/ckpt", "update", ["source_ip"],
                                  top2).awaitTermination()
    got = [(r.source_ip, r.alert_count) for r in live.latest_snapshot(spark, f"{work}/table", counts.schema)
           .orderBy(F.col("alert_count").desc()).collect()]
    assert got == [("9.0.0.9", 20), ("1.0.0.1", 7)]
