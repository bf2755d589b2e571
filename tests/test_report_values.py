"""Reports over a handful of alerts, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.operators import detect, geo, reports
from vigil.schemas import IP_RANGE, STORED_ALERT, TOPIC_RECORD

T = dt.datetime(2024, 3, 5, 10, tzinfo=dt.timezone.utc)
SSH, XSS, CARD = "SSH_BRUTE_FORCE", "XSS_ATTACK", "CARDING_FRAUD"


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


def alert(doc, minutes, kind, ip, message="m", user="unknown", geoip=(None, None, None), amount=None, status=None):
    currency = "EUR" if kind == CARD else None
    return (doc, at(minutes), kind, ip, user, geoip, (amount, currency, None, status), message, at(minutes))


#: Made up for the test.
ALERTS = [
    alert("a1", 0, SSH, "1.1.1.1", "Admin login"),
    alert("a2", 1, SSH, "1.1.1.1"),
    alert("a3", 2, XSS, "1.1.1.1"),
    alert("a4", 61, XSS, "", "the ADMIN panel"),
    alert("a5", 3, CARD, "2.2.2.2", user="ann", geoip=("10.0,20.0", "France", "Nice"), amount=10.0, status="DECLINED"),
    alert("a6", 4, CARD, "2.2.2.2", user="ann", geoip=("11.0,21.0", "France", "Lyon"), amount=30.0, status="APPROVED"),
    alert("a7", 5, CARD, "", user="ann", geoip=(None, "France", None)),
    alert("a8", 6, CARD, "1.1.1.1", user="bob", geoip=("bad", "Spain", "Vigo"), amount=5.0, status="DECLINED"),
    alert("a9", 7, CARD, "3.3.3.3"),
]


@pytest.fixture(scope="module")
def alerts(spark):
    return spark.createDataFrame(ALERTS, STORED_ALERT).cache()


def rows(table):
    def plain(value):
        if isinstance(value, dt.datetime):
            return value.astimezone(dt.timezone.utc)
        return value

    return [tuple(plain(v) for v in row) for row in table.collect()]


def test_counts_and_ties(alerts):
    assert rows(reports.attacks_by_type(alerts)) == [(CARD, 5), (SSH, 2), (XSS, 2)]
    assert rows(reports.attacks_by_type(alerts, size=2)) == [(CARD, 5), (SSH, 2)]
    assert sorted(rows(reports.alert_timeline(alerts))) == [
        (at(0), CARD, 5), (at(0), SSH, 2), (at(0), XSS, 1), (at(60), XSS, 1)]
    assert rows(reports.top_source_ips(alerts, 2)) == [("1.1.1.1", 4), ("2.2.2.2", 2)]


def test_recent_and_searched_alerts(alerts):
    recent = reports.recent_alerts(alerts, at(62), "1 hour", 3)
    assert [r.doc_id for r in recent.collect()] == ["a4", "a9", "a8"]
    edge = reports.recent_alerts(alerts, at(62), "1 hour", 10)
    assert {r.doc_id for r in edge.collect()} == {"a3", "a4", "a5", "a6", "a7", "a8", "a9"}
    assert [r.doc_id for r in reports.search_alerts(alerts, "admin", at(0), at(61)).collect()] == ["a1"]
    assert {r.doc_id for r in reports.search_alerts(alerts, "ADMIN", at(0), at(62)).collect()} == {"a1", "a4"}


def test_card_reports(alerts):
    assert sorted(rows(reports.card_fraud_by_country(alerts))) == [
        ("France", "EUR", 3, 1, 40.0, 20.0, 1), ("Spain", "EUR", 1, 1, 5.0, 5.0, 1)]
    assert rows(reports.carding_velocity_by_user(alerts)) == [(at(0), "ann", 3, 40.0, 1)]
    assert rows(reports.carding_velocity_by_user(alerts, threshold=4)) == []
    assert rows(reports.top_fraud_users(alerts, 5)) == [("ann", 3, 40.0, 1), ("bob", 1, 5.0, 1)]


def test_address_reports(alerts):
    profile = {r[0]: r[1:] for r in rows(reports.source_ip_profile(alerts))}
    assert profile == {"1.1.1.1": (at(0), at(6), 4, 3, 1, 1), "2.2.2.2": (at(3), at(4), 2, 1, 2, 1),
                       "3.3.3.3": (at(7), at(7), 1, 1, 1, 0)}
    assert rows(reports.multi_vector_sources(alerts)) == [("1.1.1.1", [CARD, SSH, XSS], 4, True)]
    assert rows(reports.new_source_ips(alerts, at(8), "5 minutes")) in (
        [("2.2.2.2", at(3), 2), ("3.3.3.3", at(7), 1)], [("3.3.3.3", at(7), 1), ("2.2.2.2", at(3), 2)])
    assert rows(reports.new_source_ips(alerts, at(7), "3 minutes")) == []


def test_replayed_documents(spark, alerts):
    copy = alerts.filter("doc_id = 'a1'").withColumn("doc_id", F.lit("zz")).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 30 SECONDS"))
    assert rows(reports.store_replay_duplicates(alerts.union(copy))) == [("zz", "a1", 30.0)]


def test_bursts_in_sliding_windows(spark):
    burst = [alert(f"s{k}", k / 6, SSH, "4.4.4.4") for k in range(12)]  # every ten seconds for two minutes
    found = reports.burst_alerts(spark.createDataFrame(burst, STORED_ALERT), SSH, "2 minutes", "1 minute", 7)
    assert rows(found) == [(at(0), "4.4.4.4", 12)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.index("Generate")  # counted before the windows are spread out


def test_feed_rates(spark):
    records = [(None, text, topic, 0, k, when, 0) for k, (text, topic, when) in enumerate([
        (b"Failed password from 1.2.3.4", "syslogs", at(0)), (b"quiet", "syslogs", at(59)),
        (b"quiet", "syslogs", at(60)), (b"{}", "fraud_alerts", at(1)), (b"x", "audit", at(2)), (b"x", "syslogs", None)])]
    decoded = detect.decode_envelope(spark.createDataFrame(records, TOPIC_RECORD))
    assert sorted(rows(reports.topic_throughput(decoded))) == [
        (at(0), "audit", 1, 1 / 3600), (at(0), "fraud_alerts", 1, 1 / 3600), (at(0), "syslogs", 2, 2 / 3600),
        (at(60), "syslogs", 1, 1 / 3600)]
    assert sorted(rows(reports.detection_rate(detect.label_by_topic(decoded)))) == [
        (at(0), 3, 2, 2 / 3), (at(60), 1, 0, 0.0)]


def test_places(spark, alerts):
    assert rows(geo.attack_map(alerts)) == [(2, 4, 2)]
    coverage = {r[0]: r[1:] for r in rows(geo.geographic_coverage(alerts))}
    assert coverage == {"France": (3, 1, 2), "Spain": (1, 1, 1)}
    network = 2 * 2**24
    ranges = spark.createDataFrame([(network, network + 2**24 - 1, "1.0,1.0", "Chile", None)], IP_RANGE)
    found = geo.card_ip_country_mismatch(alerts, ranges).collect()
    assert {r.doc_id for r in found} == {"a5", "a6"}
