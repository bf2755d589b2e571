"""Live incidents equal a plain pass over each address's alerts, however the input arrives."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vigil.plans import streams
from vigil.schemas import STORED_ALERT
from vigil.session import STATE_STORE
from vigil.sources import tables
from vigil.streaming import incidents, live

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
GAP = dt.timedelta(minutes=30)


def stored(k, at, ip, kind):
    return f"d{k:05d}", at, kind, ip, "unknown", (None,) * 3, (None,) * 4, "made-up alert", at


def plain_events(rows):
    """All events of the incidents in ``rows``, by sorting and counting."""
    found = set()
    for ip, alerts in groupby(sorted((r[3], r[1], r[2]) for r in rows if r[3]), key=lambda a: a[0]):
        runs = []
        for _, at, kind in alerts:
            if not runs or at > runs[-1][-1][0] + GAP:
                runs.append([])
            runs[-1].append((at, kind))
        for run in runs:
            def event(name, at):
                found.add((ip, run[0][0], name, at, sum(t <= at for t, _ in run)))

            event("OPENED", run[0][0])
            firsts = sorted(min(t for t, k in run if k == kind) for kind in {k for _, k in run})
            if len(firsts) > 1:
                event("ESCALATED", firsts[1])
            event("CLOSED", run[-1][0] + GAP)
    return found


def test_events_appear_once_across_batches_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, sink, checkpoint = f"{work}/alerts", f"{work}/incidents", f"{work}/checkpoint"
    dice, rows = random.Random(1), []
    for k in range(900):
        at = T0 + dt.timedelta(seconds=30 * k) + dt.timedelta(microseconds=dice.choice([0, 1, 999_999]))
        ip = dice.choice(["5.5.5.5", *[f"6.6.6.{d}" for d in range(40)], "", None])
        rows.append(stored(k, at, ip, dice.choice(["XSS_ATTACK", "SCANNER_TOOL"] if k % 3 else ["XSS_ATTACK"])))
    rows += [stored(1000 + k, rows[k][1], rows[k][3], "SQL_INJECTION") for k in range(0, 900, 50)]
    rows += [stored(2000, T0, "7.7.7.7", "XSS_ATTACK"), stored(2001, T0 + GAP, "7.7.7.7", "XSS_ATTACK"),
             stored(2002, T0 + 2 * GAP + dt.timedelta(microseconds=1), "7.7.7.7", "XSS_ATTACK")]
    rows.sort(key=lambda r: r[1])
    # Each run sees new alerts in no order, some up to eight minutes behind those of the run before.
    # The last one moves the watermark past everything.
    parts = [[], [], [], [stored(9999, T0 + dt.timedelta(days=2), "8.8.8.8", "XSS_ATTACK")]]
    for row in rows:
        minute = (row[1] - T0).total_seconds() / 60 + dice.uniform(-4, 4)
        parts[0 if minute < 150 else 1 if minute < 160 else 2].append(row)
    for n, part in enumerate(parts):
        dice.shuffle(part)
        spark.createDataFrame(part, STORED_ALERT).repartition(3).write.parquet(f"{source}/part={n}")
        events = incidents.incident_events(tables.stream_table(spark, source, "alert_store"))
        live.start_append_query(events, sink, checkpoint).awaitTermination()
        if n == 1:
            so_far = spark.read.parquet(sink).count()
    found = [tuple(r) for r in spark.read.parquet(sink).select(*events.columns).collect()]
    found = [(ip, a.astimezone(dt.timezone.utc), e, b.astimezone(dt.timezone.utc), n) for ip, a, e, b, n in found]
    want = plain_events(rows)
    assert 0 < so_far < len(want)
    assert len(found) == len(set(found)) and set(found) == want


def test_runs_in_a_session_with_the_default_state_store(spark):
    folder, before = tempfile.mkdtemp(prefix="stream-test-"), spark.conf.get(STATE_STORE)
    rows = [stored(k, T0 + dt.timedelta(minutes=at), ip, kind) for k, (at, ip, kind) in enumerate([
        (0, "5.5.5.5", "XSS_ATTACK"), (10, "5.5.5.5", "SCANNER_TOOL"), (50, "5.5.5.5", "XSS_ATTACK"),
        (5, "6.6.6.6", "XSS_ATTACK"), (5, "6.6.6.6", "XSS_ATTACK"), (600, "", "XSS_ATTACK"), (600, "7.7.7.7", "XSS_ATTACK")])]
    spark.createDataFrame(rows, STORED_ALERT).write.parquet(f"{folder}/alert_store.parquet")
    spark.conf.unset(STATE_STORE)
    default = spark.conf.get(STATE_STORE)
    try:
        found = [tuple(r) for r in streams.incident_stream(spark, folder).collect()]
        assert spark.conf.get(STATE_STORE) == default != before
    finally:
        spark.conf.set(STATE_STORE, before)
    found = [(ip, a.astimezone(dt.timezone.utc), e, b.astimezone(dt.timezone.utc), n) for ip, a, e, b, n in found]
    assert sorted(found) == sorted(e for e in plain_events(rows) if e[0] != "7.7.7.7")


def test_alerts_of_one_time_count_together_and_without_sorting(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    minute = dt.timedelta(minutes=1)
    rows = [stored(k, T0 + at * minute, ip, kind) for k, (at, ip, kind) in enumerate([
        (0, "5.5.5.5", "XSS_ATTACK"), (0, "5.5.5.5", "SCANNER_TOOL"), (0, "5.5.5.5", "XSS_ATTACK"),
        (0, "6.6.6.6", None), (0, "6.6.6.6", "XSS_ATTACK"), (1, "6.6.6.6", "XSS_ATTACK"),
        (0, "7.7.7.7", None), (1, "7.7.7.7", None), (2, "7.7.7.7", "XSS_ATTACK"),
        (0, "8.8.8.8", None), (600, "9.9.9.9", "XSS_ATTACK")])]
    schema = StructType([StructField(f.name, f.dataType) for f in STORED_ALERT])
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/alerts")
    events = incidents.incident_events(spark.readStream.schema(schema).parquet(f"{folder}/alerts"))
    query = incidents.start_incident_log(events, f"{folder}/incidents", f"{folder}/checkpoint")
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    found = spark.read.parquet(f"{folder}/incidents").select(
        "source_ip", "event", ((F.unix_micros("event_time") - F.unix_micros(F.lit(T0))) / 60_000_000).cast("int"), "alert_count")
    assert sorted(map(tuple, found.collect())) == [
        ("5.5.5.5", "CLOSED", 30, 3), ("5.5.5.5", "ESCALATED", 0, 3), ("5.5.5.5", "OPENED", 0, 3),
        ("6.6.6.6", "CLOSED", 31, 3), ("6.6.6.6", "OPENED", 0, 2),
        ("7.7.7.7", "CLOSED", 32, 3), ("7.7.7.7", "ESCALATED", 2, 3), ("7.7.7.7", "OPENED", 0, 1),
        ("8.8.8.8", "CLOSED", 30, 1), ("8.8.8.8", "OPENED", 0, 1)]
