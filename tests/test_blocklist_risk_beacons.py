"""Block list, account risk, beacons and index repair against plain versions on made-up alerts."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

import numpy as np
from pyspark.sql import functions as F

from vigil.operators import beacons, blocklist, risk
from vigil.schemas import ALERT, STORED_ALERT
from vigil.sources import reconcile, sinks

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def plain_prefixes(attackers, clean, start=0, bits=0, shortest=16):
    """Smallest cover below a prefix, by trying the whole prefix before its halves."""
    inside = [a for a in attackers if a >> (32 - bits) == start]
    if not inside:
        return {}
    if bits >= shortest and not any(c >> (32 - bits) == start for c in clean):
        while bits < 32 and len({a >> (31 - bits) for a in inside}) == 1:
            bits += 1
        return {f"{ipaddress.ip_address(inside[0] >> (32 - bits) << (32 - bits))}/{bits}": len(inside)}
    return plain_prefixes(inside, clean, 2 * start, bits + 1) | plain_prefixes(inside, clean, 2 * start + 1, bits + 1)


def test_block_list_is_the_smallest(spark):
    dice = random.Random(5)
    near = [dice.randrange(1 << 32) for _ in range(6)] + [0, (1 << 32) - 1]
    numbers = [min(max(n + dice.randrange(-40, 40), 0), (1 << 32) - 1) for n in near for _ in range(30)]
    numbers += [n ^ (1 << dice.randrange(20)) for n in numbers[:60]]
    kinds = ["SSH_BRUTE_FORCE", "NORMAL_TRAFFIC", "NORMAL_TRAFFIC", None]
    rows = [(str(ipaddress.ip_address(n)), dice.choice(kinds)) for n in numbers]
    rows += [("300.1.1.1", "XSS_ATTACK"), ("", "XSS_ATTACK"), (None, "XSS_ATTACK"), ("010.0.0.1", "XSS_ATTACK")]
    attackers = {int(ipaddress.ip_address(ip)) for ip, kind in rows[:-4] if kind == kinds[0]} | {(10 << 24) + 1}
    clean = {int(ipaddress.ip_address(ip)) for ip, kind in rows[:-4] if kind == kinds[1]} - attackers
    events = spark.createDataFrame(rows * 2, "source_ip string, attack_type string")
    found = {r.prefix: r.attacker_count for r in blocklist.block_prefixes(events).collect()}
    assert found == plain_prefixes(attackers, clean) and len(found) > 20
    assert sum(found.values()) == len(attackers)


def card(k, ip, user, score):
    message = None if score is None else f'{{"fraud_score": {score}}}'
    return f"d{k}", T0, "CARDING_FRAUD", ip, user, (None,) * 3, (None,) * 4, message, T0


def test_risk_solves_the_equations(spark):
    """A hub address, a chain of 30 users, a group without fraud, and scores that do not count."""
    dice = random.Random(6)
    links = [("hub", f"u{dice.randrange(200)}") for _ in range(500)]
    links += [(f"c{k + d}", f"chain{k:02d}") for k in range(30) for d in (0, 1)] + [("hub", "chain00")]
    links += [("alone", "x"), ("alone", "y"), ("alone2", "y")]
    rows = [card(k, ip, user, '"0.99"' if user == "x" else 0.5) for k, (ip, user) in enumerate(links)]
    rows += [card(9000, "hub", "u7", 0.99), card(9001, "c3", "u8", 1), card(9002, "alone", "x", "1} x"), card(9003, "", "x", 1),
             card(9004, "alone", "unknown", 1), card(9005, None, "x", 1), card(9006, "alone", "x", None)]
    links += [("hub", "u7"), ("c3", "u8"), ("alone", "x"), ("alone", "x")]
    nodes = sorted({("ip", ip) for ip, _ in links} | {("user", user) for _, user in links})
    place = {node: k for k, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for ip, user in links:
        a, b = place["ip", ip], place["user", user]
        weights[a, b] += 1
        weights[b, a] += 1
    shares = 0.85 * weights / weights.sum(1, keepdims=True)
    known = [place["user", "u7"], place["user", "u8"]]
    shares[known] = 0
    want = np.linalg.solve(np.eye(len(nodes)) - shares, np.isin(np.arange(len(nodes)), known).astype(float))
    found = {r.user: r for r in risk.account_risk(spark.createDataFrame(rows, STORED_ALERT)).collect()}
    assert set(found) == {user for kind, user in nodes if kind == "user"}
    for user, row in found.items():
        assert abs(row.risk - want[place["user", user]]) <= 1e-3 * want[place["user", user]]
        assert row.known_fraud == (user in ("u7", "u8"))
    assert found["x"].risk == found["y"].risk == 0 and found["u7"].risk == 1


def test_beacons_are_found_and_random_alerts_are_not(spark):
    """Made-up arrivals: jittered beacons with gaps and other traffic, random ones, bursts, one regular burst."""
    dice = random.Random(7)
    month, rows, periods = 30 * 86400, [], {}
    for k in range(60):
        period = periods[f"beacon{k}"] = dice.uniform(900, 80000)
        calls = [n * period + dice.uniform(-0.02, 0.02) * period for n in range(int(month / period)) if dice.random() < 0.8]
        rows += [(f"beacon{k}", t) for t in calls + [dice.uniform(0, month) for _ in range(len(calls) // 8)]]
    for k in range(300):
        rows += [(f"random{k}", dice.uniform(0, month)) for _ in range(dice.choice([3, 20, 60, 400]))]
        starts = [dice.uniform(0, month) for _ in range(dice.choice([2, 10, 30]))]
        rows += [(f"burst{k}", start + dice.uniform(0, 1200)) for start in starts for _ in range(12)]
    rows += [("every minute", 60.0 * n) for n in range(500)] + [("", 3600.0 * n) for n in range(99)] + [(None, 3600.0 * n) for n in range(99)]
    alerts = spark.createDataFrame(rows + rows[::3], "source_ip string, t double").select(
        "source_ip", F.timestamp_micros((F.col("t") * 1_000_000).cast("long")).alias("alert_time"))
    found = {r.source_ip: r.period_seconds for r in beacons.beaconing_sources(alerts).collect()}
    right = [k for k, period in periods.items() if abs(found.get(k, 0) / period - 1) < 0.01]
    assert len(right) >= 0.95 * len(periods), {k: (found.get(k), p) for k, p in periods.items() if k not in right}
    assert len([k for k in found if k not in periods]) <= 3


def test_repair_makes_both_sides_equal(spark, tmp_path):
    """Lost, repeated, foreign and rightly repeated alerts, with nulls; one day has only a foreign alert."""
    def alert(day, message, ip="1.2.3.4"):
        return T0 + dt.timedelta(days=day), "XSS_ATTACK", ip, "unknown", (None,) * 3, (None,) * 4, message

    detected = [alert(0, "twice")] * 2 + [alert(0, "once"), alert(1, None), alert(1, "lost"), alert(2, "fine", None)]
    detected += [alert(0, "often")] * (reconcile.COPIES + 7)
    stored = [alert(0, "twice"), alert(0, "once"), alert(0, "once"), alert(1, None), alert(1, None), alert(2, "fine", None), alert(3, "foreign")]
    detected, path = spark.createDataFrame(detected, ALERT), str(tmp_path / "alerts")
    sinks.write_alerts(spark.createDataFrame(stored, ALERT), path)
    problems = reconcile.compare_alerts(detected, sinks.read_alerts(spark, path))
    assert {(r.raw_message, r.detected_count, r.stored_count, r.problem) for r in problems.collect()} == {
        ("twice", 2, 1, "LOST"), ("once", 1, 2, "REPEATED"), (None, 1, 2, "REPEATED"), ("lost", 1, 0, "LOST"),
        ("foreign", 0, 1, "REPEATED"), ("often", reconcile.COPIES + 7, 0, "LOST")}
    for _ in range(2):
        reconcile.repair_alerts(spark, path, detected, reconcile.compare_alerts(detected, sinks.read_alerts(spark, path)))
        left = sinks.read_alerts(spark, path)
        assert reconcile.compare_alerts(detected, left).count() == 0 and left.count() == detected.count()
