"""Sessions, lateness, interval pairs and campaigns against brute-force versions.

The inputs are made up for the test, with a hot address, equal times, gaps of
exactly the limit and slices small enough that state must cross slice borders.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vigil.operators import correlate, quality, sessions
from vigil.schemas import STORED_ALERT, TOPIC_RECORD

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
NO_GEO = (None, None, None)
TYPES = ["SSH_BRUTE_FORCE", "SQL_INJECTION", "XSS_ATTACK", "CARDING_FRAUD"]


def _alerts(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    t = {ip: T0 for ip in ("198.51.100.23", "10.0.0.1", "7.7.7.7", "", None)}
    for i in range(n):
        ip = rnd.choice(["198.51.100.23"] * 5 + ["10.0.0.1", "7.7.7.7", "", None])
        step = rnd.choice([0, 30, 60, 299, 300, 301, 600, 3600, 7200])
        t[ip] = t[ip] + dt.timedelta(seconds=step, microseconds=rnd.choice([0, 0, 1]))
        kind = rnd.choice(TYPES)
        user = rnd.choice(["u1", "u2", "u3", "unknown", "u4"]) if kind == "CARDING_FRAUD" else "unknown"
        rows.append((f"d{i:05d}", t[ip], kind, ip, user, NO_GEO,
                     (float(i) if i % 3 else None, "USD", f"tx{i}", "DECLINED"), f"m{i}", t[ip]))
    return rows


def _sessions_brute(rows, gap_s):
    by_ip = {}
    for r in rows:
        if r[3]:
            by_ip.setdefault(r[3], []).append(r)
    out = set()
    for ip, rs in by_ip.items():
        rs.sort(key=lambda r: r[1])
        cur = [rs[0]]
        for r in rs[1:]:
            if (r[1] - cur[-1][1]).total_seconds() > gap_s:
                out.add((ip, cur[0][1], cur[-1][1], len(cur), tuple(sorted({x[2] for x in cur}))))
                cur = [r]
            else:
                cur.append(r)
        out.add((ip, cur[0][1], cur[-1][1], len(cur), tuple(sorted({x[2] for x in cur}))))
    return out


@pytest.mark.parametrize("bucket", ["1 minute", "1 hour", "1 day"])
def test_sessions_match_brute_force(spark, bucket):
    rows = _alerts(7)
    df = spark.createDataFrame(rows, STORED_ALERT)
    got = {(r.source_ip, r.session_start, r.session_end, r.alert_count, tuple(r.attack_types))
           for r in sessions.attack_sessions(df, "5 minutes", bucket).collect()}
    want = _sessions_brute(rows, 300)
    def norm(s):
        return {(a, b.timestamp(), c.timestamp(), d, e) for a, b, c, d, e in s}
    assert norm(got) == norm(want)


def test_pairs_match_brute_force(spark):
    rows = _alerts(11)
    df = spark.createDataFrame(rows, STORED_ALERT)
    got = {(r.log_doc_id, r.fraud_doc_id) for r in correlate.correlate_feeds(df, "1 hour").collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[3] and a[3] == b[3] and a[2] != "CARDING_FRAUD" and b[2] == "CARDING_FRAUD" \
                    and a[1] <= b[1] <= a[1] + dt.timedelta(hours=1):
                want.add((a[0], b[0]))
    assert got == want and want


def test_campaigns_match_union_find(spark):
    rows = _alerts(5)
    extra = [("e1", T0, "CARDING_FRAUD", "1.1.1.1", "zed", NO_GEO, (1.0, "USD", "t", "DECLINED"), "m", T0),
             ("e2", T0, "CARDING_FRAUD", "1.1.1.2", "zed", NO_GEO, (2.0, "USD", "t", "DECLINED"), "m", T0),
             ("e3", T0, "CARDING_FRAUD", "1.1.1.2", "amy", NO_GEO, (None, "USD", "t", "DECLINED"), "m", T0),
             ("e4", T0, "CARDING_FRAUD", "1.1.1.9", "solo", NO_GEO, (None, "USD", "t", "DECLINED"), "m", T0)]
    rows += extra
    df = spark.createDataFrame(rows, STORED_ALERT)
    got = {r.campaign_id: (r.user_count, r.ip_count, r.alert_count) for r in correlate.attack_campaigns(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    edges = [(r[3], r[4]) for r in rows if r[2] == "CARDING_FRAUD" and r[3] and r[4] != "unknown"]
    for ip, user in edges:
        parent[find(("ip", ip))] = find(("user", user))
    groups = {}
    for ip, user in edges:
        groups.setdefault(find(("user", user)), []).append((ip, user))
    want = {}
    for members in groups.values():
        users = {u for _, u in members}
        want[min(users)] = (len(users), len({i for i, _ in members}), len(members))
    assert got == want
    assert got["solo"] == (1, 1, 1) and got["amy"] == (2, 2, 3)


@pytest.mark.parametrize("bucket_size", [3, 1000])
def test_late_records_match_brute_force(spark, bucket_size):
    rnd = random.Random(3)
    rows = []
    for part in range(2):
        t = T0
        for off in range(0, 120, rnd.choice([1, 2])):
            t = t + dt.timedelta(minutes=rnd.choice([1, 2, 3]))
            ts = t - dt.timedelta(minutes=rnd.choice([0, 0, 0, 11, 30])) if rnd.random() < 0.9 else None
            rows.append((None, b"x", "syslogs", part, off, ts, 0))
            if rnd.random() < 0.1:
                rows.append((None, b"x", "syslogs", part, off, ts, 0))   # replayed copy
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    got = sorted((r.partition, r.offset, r.behind_seconds)
                 for r in quality.late_records(df, "10 minutes", bucket_size=bucket_size).collect())
    want = []
    for r in rows:
        if r[5] is None:
            continue
        earlier = [x[5] for x in rows if x[3] == r[3] and x[4] < r[4] and x[5] is not None]
        if earlier and r[5] < max(earlier) - dt.timedelta(minutes=10):
            want.append((r[3], r[4], (max(earlier) - r[5]).total_seconds()))
    assert got == sorted(want) and want


@pytest.mark.parametrize("bucket", ["10 minutes", "1 hour"])
def test_pairs_with_finer_buckets_are_the_same(spark, bucket):
    df = spark.createDataFrame(_alerts(13), STORED_ALERT)
    default = {(r.log_doc_id, r.fraud_doc_id) for r in correlate.correlate_feeds(df, "1 hour").collect()}
    finer = correlate.correlate_feeds(df, "1 hour", bucket=bucket)
    assert finer.count() == len(default)
    assert {(r.log_doc_id, r.fraud_doc_id) for r in finer.collect()} == default


def test_campaigns_on_a_long_chain(spark):
    # ip0 - u00 - ip1 - u01 - ip2 ... : one component whose smallest user is u00.
    rows = []
    for i in range(40):
        for ip in (f"9.9.9.{i}", f"9.9.9.{i + 1}"):
            rows.append((f"c{i}-{ip}", T0, "CARDING_FRAUD", ip, f"u{i:02d}", NO_GEO, (1.0, "USD", "t", "DECLINED"),
                         "m", T0))
    out = correlate.attack_campaigns(spark.createDataFrame(rows, STORED_ALERT)).collect()
    assert [(r.campaign_id, r.user_count, r.ip_count, r.alert_count) for r in out] == [("u00", 40, 41, 80)]
