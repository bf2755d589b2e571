"""Encoded attacks, the ranking of missed attacks, cards rebuilt from lines and the merging of small files."""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigil.functions.totals import with_total_before
from vigil.operators.missed import decode_fully, encoded_attacks, rank_missed_attacks
from vigil.operators.reassembly import reassemble_cards
from vigil.plans import detection
from vigil.schemas import ALERT, TOPIC_RECORD
from vigil.session import new_run_dir
from vigil.sources import compaction, sinks

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def decode_step_by_step(value: bytes) -> str:
    while True:
        decoded = re.sub(rb"%[0-9a-fA-F]{2}", lambda m: bytes([int(m[0][1:], 16)]), value.replace(b"+", b" "))
        if decoded == value:
            return value.decode("utf-8", "replace")
        value = decoded


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([b"%", b"25", b"2B", b"+", b"41", b"c3", b"A9", b"4", b"z", b"\xff"]), max_size=14))
def test_decoding_equals_one_step_at_a_time(parts):
    assert decode_fully(b"".join(parts)) == decode_step_by_step(b"".join(parts))


def records(spark, rows):
    return spark.createDataFrame(
        [(None, value, topic, 0, offset, time, 0) for offset, topic, value, time in rows], TOPIC_RECORD)


def test_encoded_attacks(spark):
    # Made-up payloads: attack markers in several encodings.
    payloads = {
        1: b"GET /?q=%3Cscript%3E", 2: b"GET /?q=%253Cscript%253E", 3: b"GET /?id=1+union%20+select", 4: b"100% fine + %zz",
        5: b"GET /?q=<script>%20", 6: b"%FF..%2f%2e%2e/", 7: b"%27 OR '1'='1 %3Cscript%3E", 8: b"plain",
    }
    rows = [(k, "syslogs", bytearray(v), NOON) for k, v in payloads.items()]
    rows += [rows[0], (9, "syslogs", None, NOON), (10, "audit", bytearray(payloads[1]), NOON)]
    found = encoded_attacks(records(spark, rows)).collect()
    assert sorted((r.offset, r.attack_type, r.matched) for r in found) == [
        (1, "XSS_ATTACK", "<script>"), (2, "XSS_ATTACK", "<script>"), (3, "SQL_INJECTION", "union  select"),
        (6, "PATH_TRAVERSAL", "../../"), (7, "SQL_INJECTION", "' OR '1'='1")]
    assert {r.offset: r.payload for r in found}[2] == "GET /?q=%253Cscript%253E"
    again = [(r.offset, "syslogs", bytearray(quote(r.payload, safe="").encode()), NOON) for r in found]
    twice = encoded_attacks(records(spark, again)).collect()
    assert sorted((r.offset, r.attack_type, r.matched) for r in twice) == sorted(
        (r.offset, r.attack_type, r.matched) for r in found)


def test_ranking_puts_attacks_first(spark, data_root):
    rows = detection.missed_attack_ranking(spark, f"{data_root}/sf0.01").toPandas()
    attack = rows["attack_type"] != "NORMAL_TRAFFIC"
    assert attack.sum() >= 40 and (~attack).sum() >= 40
    ranks = rows["score"].rank()
    above = (ranks[attack].sum() - attack.sum() * (attack.sum() + 1) / 2) / (attack.sum() * (~attack).sum())
    assert above >= 0.95
    assert rows["score"].between(0, 1).all() and not rows.duplicated(["partition", "offset"]).any()


def test_ranking_with_nothing_to_learn_from(spark):
    rows = [(1, "syslogs", bytearray(b"quiet"), NOON), (2, "syslogs", bytearray(b"nmap"), NOON + dt.timedelta(1)),
            (3, "syslogs", bytearray(b"nmap"), None)]
    ranked = rank_missed_attacks(records(spark, rows), NOON + dt.timedelta(hours=1)).collect()
    assert [(r.offset, r.attack_type, r.score) for r in ranked] == [(2, "SCANNER_TOOL", 0.5)]


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_totals_before(spark, width):
    values = {"a": [3, 0, -2, 5, 1, 1, 7], "b": [4]}
    rows = [(k, i, v) for k, vs in values.items() for i, v in enumerate(vs)]
    df = with_total_before(spark.createDataFrame(rows, "k string, i long, v long"), "before", F.col("v"), "k", "i", width)
    assert sorted(tuple(r) for r in df.collect()) == sorted((k, i, v, sum(values[k][:i])) for k, i, v in rows)


@pytest.mark.parametrize("width", [2, 1000])
def test_cards_are_rebuilt_from_lines(spark, width):
    # Made-up cards; one has braces and quotes inside a text, one is a single line.
    cards = [{"user": "a}{\"", "amount": 5, "geoip": {"location": "1,2"}}, {"user": "b"}, {"user": "c", "city": "\\"}]
    texts = [json.dumps(cards[0], indent=1), json.dumps(cards[1]), json.dumps(cards[2], indent=2), '{\n "user": "unfinished"']
    lines = [(p, n, line) for p in (0, 1) for n, line in enumerate("\n".join(texts).split("\n"))]
    got = reassemble_cards(spark.createDataFrame(lines, "partition int, line long, text string"), width)
    rows = sorted((r.partition, r.first_line, r.line_count, r.card.user) for r in got.collect())
    assert rows == [(p, *r) for p in (0, 1) for r in [(0, 7, 'a}{"'), (7, 1, "b"), (8, 4, "c")]]


def alert_rows(spark, first, count):
    """Made-up alerts spread over three days."""
    time = F.timestamp_seconds(F.lit(1_709_290_000) + (F.col("id") % 3) * 86_400)
    columns = {"alert_time": time, "source_ip": F.sha2(F.col("id").cast("string"), 256)}
    rows = spark.range(first, first + count)
    return rows.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ALERT])


def test_compaction(spark):
    table = f"{new_run_dir(spark, 'test')}/alerts"
    for k in range(5):
        sinks.write_alerts(alert_rows(spark, 1000 * k, 1000).repartition(3), table)

    def state():
        files = sorted(r.path for r in compaction.live_files(spark, table).collect())
        ips = sorted(r.source_ip for r in compaction.read_files(spark, compaction.live_files(spark, table), ALERT).collect())
        return files, ips

    _, before = state()
    size = compaction.live_files(spark, table).agg(F.sum("length") / 3).first()[0]
    target = int(size / 4)
    compaction.compact(spark, table, ALERT, target)
    files, rows = state()
    assert rows == before
    for day in compaction.live_files(spark, table).groupBy("event_date").agg(F.avg("length").alias("mean"), F.count("*")).collect():
        assert day.mean >= target / 2 and day["count(1)"] > 1
    compaction.compact(spark, table, ALERT, target)
    assert state() == (files, rows)

    # An interrupted run leaves files without a list; rows that arrive later are seen at once.
    alert_rows(spark, 0, 50).write.parquet(f"{table}/_compacted/files/interrupted/event_date=2024-03-01")
    assert state() == (files, rows)
    sinks.write_alerts(alert_rows(spark, 9000, 10), table)
    assert len(state()[1]) == len(rows) + 10
    compaction.compact(spark, table, ALERT)
    assert [(r.row_count, r.file_count) for r in compaction.files_per_day(spark, table, ALERT).orderBy("event_date").collect()] == [
        (1671, 1), (1670, 1), (1669, 1)]


def test_rows_that_arrive_during_a_compaction_stay(spark, monkeypatch):
    table = f"{new_run_dir(spark, 'test')}/alerts"
    for k in range(2):
        sinks.write_alerts(alert_rows(spark, 100 * k, 100), table)
    read = compaction.read_files

    def read_while_appending(*args):
        monkeypatch.setattr(compaction, "read_files", read)
        rows = read(*args)
        sinks.write_alerts(alert_rows(spark, 200, 100), table)
        return rows

    monkeypatch.setattr(compaction, "read_files", read_while_appending)
    compaction.compact(spark, table, ALERT)
    days = compaction.files_per_day(spark, table, ALERT).collect()
    assert sum(r.row_count for r in days) == 300 and {r.file_count for r in days} == {1}
