"""Detection on hand-made records covering signature priority, case, addresses and card parsing.

All payloads here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from vigil.operators import detect
from vigil.schemas import TOPIC_RECORD

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

# (topic, payload, expected label after unify, expected source_ip)
CASES = [
    ("syslogs", "nmap <script> Failed password from 192.0.2.1", "SSH_BRUTE_FORCE", "192.0.2.1"),
    ("syslogs", "/etc/passwd union   select", "SQL_INJECTION", ""),
    ("syslogs", "failed password /ETC/PASSWD", "NORMAL_TRAFFIC", ""),
    ("syslogs", "DirBuster 192.0.2.1 198.51.100.2", "SCANNER_TOOL", "192.0.2.1"),
    ("syslogs", "page unmapped", "SCANNER_TOOL", ""),
    ("syslogs", "UNION%20SELECT <script src=x> ../x sleep()", "NORMAL_TRAFFIC", ""),
    ("syslogs", "masscan 1234.5.6.7890", "SCANNER_TOOL", "234.5.6.789"),
    ("syslogs", "Failed password for admin from 2001:db8::1", "SSH_BRUTE_FORCE", ""),
    ("syslogs", "GET /login?pass=' OR '1'='1", "SQL_INJECTION", ""),
    ("syslogs", "GET /login?pass= OR 1=1", "NORMAL_TRAFFIC", ""),
    ("syslogs", "x UnIoN\tSeLeCt y", "SQL_INJECTION", ""),
    ("syslogs", "q=SLEEP(12)", "SQL_INJECTION", ""),
    ("syslogs", "a ../../b", "PATH_TRAVERSAL", ""),
    ("syslogs", "ONERROR=alert(1)", "XSS_ATTACK", ""),
    ("syslogs", None, "NORMAL_TRAFFIC", None),
    ("fraud_alerts", '{"ip":"192.0.2.9","status":"APPROVED","fraud_score":0}', "CARDING_FRAUD", "192.0.2.9"),
    ("fraud_alerts", '{"ip":"192.0.2.9","amount":"12.5"}', "CARDING_FRAUD", "192.0.2.9"),
    ("fraud_alerts", "Failed password 192.0.2.9", "CARDING_FRAUD", "192.0.2.9"),
    ("fraud_alerts", '{"ip":"","city":"192.0.2.9"}', "CARDING_FRAUD", ""),
    ("fraud_alerts", '{"ip":"192.0.2.7"} 10.0.0.1', "CARDING_FRAUD", "192.0.2.7"),
    ("fraud_alerts", None, "CARDING_FRAUD", None),
    ("other", "Failed password", None, ""),
    ("Syslogs", "Failed password", None, ""),
]


@pytest.fixture(scope="module")
def envelope(spark):
    rows = [(None, p.encode() if p is not None else None, t, 0, i, T0, 0) for i, (t, p, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_labels_and_addresses(envelope):
    events = detect.unify_events(detect.decode_envelope(envelope), keep=["offset"]).orderBy("offset").collect()
    assert [(e.attack_type, e.source_ip) for e in events] == [(c[2], c[3]) for c in CASES]


def test_structs_never_null_and_user_default(envelope):
    events = detect.unify_events(detect.decode_envelope(envelope), keep=["offset"]).orderBy("offset").collect()
    for e in events:
        assert e.geoip is not None and e.transaction is not None
    logs = [e for e, c in zip(events, CASES) if c[0] != "fraud_alerts"]
    assert all(e.user == "unknown" and e.geoip.location is None and e.transaction.amount is None for e in logs)


def test_card_fields(envelope):
    events = detect.unify_events(detect.decode_envelope(envelope), keep=["offset"]).orderBy("offset").collect()
    by_payload = {c[1]: e for e, c in zip(events, CASES)}
    wrong_type = by_payload['{"ip":"192.0.2.9","amount":"12.5"}']
    assert wrong_type.transaction.amount is None and wrong_type.source_ip == "192.0.2.9"
    approved = by_payload['{"ip":"192.0.2.9","status":"APPROVED","fraud_score":0}']
    assert approved.transaction.status == "APPROVED"
    trailing = by_payload['{"ip":"192.0.2.7"} 10.0.0.1']
    # Text after a complete object makes it no card record; the address comes from the text.
    assert trailing.user == "unknown"


@pytest.mark.parametrize("member, text", [
    *[(digits, digits) for digits in ("9" * 18, "9" * 19, "1234567890" * 2, "-" + "9" * 20, "7" * 38, "8" * 42)],
    ("1.50", "1.5"), ("2.0", "2.0"), ("1e5", "100000.0"), ("true", None), ("null", None), ("[1, 2]", None), ('{"a": 1}', None),
    ('"true"', "true"), ('"false"', "false"), ('"[1, 2]"', "[1, 2]"), ('"{"', "{"), ('""', ""), ('"007"', "007"),
])
def test_text_members_keep_every_digit(spark, member, text):
    """Long numbers stay apart, texts that look like other JSON values stay texts."""
    payload = f'{{"transaction_id": {member}, "amount": 12, "user": {member}, "geoip": {{"location": {member}}}}}'
    table = spark.createDataFrame([(None, payload.encode(), "fraud_alerts", 0, 1, T0, 0)], TOPIC_RECORD)
    alert = detect.detect_alerts(table).first()
    assert (alert.transaction.id, alert.geoip.location, alert.transaction.amount) == (text, text, 12.0)
    assert alert.user == (text if text is not None else "unknown")


def test_detect_alerts_keeps_only_alerts(envelope):
    alerts = detect.detect_alerts(envelope).collect()
    expected = [c for c in CASES if c[2] not in (None, "NORMAL_TRAFFIC")]
    assert len(alerts) == len(expected)


def test_null_time_becomes_now(spark):
    rows = [(None, b"Failed password from 10.1.1.1", "syslogs", 0, 1, None, 0)]
    out = detect.detect_alerts(spark.createDataFrame(rows, TOPIC_RECORD)).collect()
    assert out[0].alert_time is not None


def test_each_signature_ignores_the_others(envelope):
    decoded = detect.decode_envelope(envelope)
    ssh = {r.payload for r in detect.detect_ssh_failures(decoded).collect()}
    assert "nmap <script> Failed password from 192.0.2.1" in ssh
    scanners = {r.payload for r in detect.detect_scanners(decoded).collect()}
    assert "nmap <script> Failed password from 192.0.2.1" in scanners
    assert "Failed password 192.0.2.9" not in ssh  # card topic rows are not log rows


def test_detection_plan_has_no_shuffle_or_python(spark, data_root):
    from vigil.sources import tables
    plan = detect.detect_alerts(tables.topic_records(spark, f"{data_root}/sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_replayed_payloads_stay_separate(spark):
    rows = [(None, b"Failed password from 10.1.1.1", "syslogs", 0, o, T0, 0) for o in (1, 2, 2)]
    assert detect.detect_alerts(spark.createDataFrame(rows, TOPIC_RECORD)).count() == 3


def test_signature_list_is_an_argument(spark):
    from vigil.signatures import Signature
    rows = [(None, b"sudo: bad thing", "syslogs", 0, 1, T0, 0)]
    custom = (Signature("SUDO_ABUSE", r"sudo: bad"),)
    out = detect.detect_alerts(spark.createDataFrame(rows, TOPIC_RECORD), custom).collect()
    assert [r.attack_type for r in out] == ["SUDO_ABUSE"]
