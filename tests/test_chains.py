"""Staged attacks against a plain search over all triples."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vigil.operators import chains
from vigil.schemas import STORED_ALERT

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
OTHERS = ("XSS_ATTACK", "CARDING_FRAUD")


def stored(k, minutes, ip, kind):
    at = T0 + dt.timedelta(minutes=minutes)
    return f"d{k:05d}", at, kind, ip, "unknown", (None,) * 3, (None,) * 4, "made-up alert", at


def plain_chains(rows, within):
    found = set()
    for ip in {r[3] for r in rows if r[3]}:
        own = [(r[1], r[2]) for r in rows if r[3] == ip]
        scans, tries, logins = (sorted({t for t, k in own if k == step}) for step in chains.STEPS)
        triples = [(c, -a.timestamp(), b, a) for a in scans for b in tries for c in logins if a < b < c and c - a <= within]
        after = T0 - dt.timedelta(days=9)
        while left := [t for t in triples if t[3] > after]:
            after, _, b, a = min(left)
            found.add((ip, a, b, after, sum(a <= t <= after for t, _ in own)))
    return found


def rows_of(found):
    return {(r.source_ip, *(t.astimezone(dt.timezone.utc) for t in r[1:4]), r.alert_count) for r in found.collect()}


@pytest.mark.parametrize("width", ["7 minutes", "1 hour", "10 days"])
def test_same_as_plain_search(spark, width):
    """Whatever the slices, also with many alerts at the same minute."""
    dice, rows = random.Random(3), []
    for n, (ip, span, number) in enumerate([("1.1.1.1", 60, 90), ("2.2.2.2", 25, 90), ("3.3.3.3", 3000, 90),
                                            ("4.4.4.4", 9, 14), ("", 60, 90), (None, 60, 90)]):
        rows += [stored(1000 * n + k, dice.randrange(span), ip, dice.choice(chains.STEPS + OTHERS)) for k in range(number)]
    rows += rows[:40]
    rows += [stored(9000 + k, 1440 * k // 2, "5.5.5.5", kind) for k, kind in enumerate(chains.STEPS)]
    rows += [stored(9100 + k, 1441 * k // 2, "6.6.6.6", kind) for k, kind in enumerate(chains.STEPS)]
    alerts = spark.createDataFrame(rows, STORED_ALERT)
    for within in ("24 hours", "5 minutes"):
        want = plain_chains(rows, dt.timedelta(minutes=1440 if within == "24 hours" else 5))
        assert rows_of(chains.attack_chains(alerts, within=within, width=width)) == want
        assert len(want) > 5


def test_picking_slice_by_slice_equals_picking_at_once():
    dice = random.Random(4)
    for _ in range(300):
        order = sorted(dice.choices(range(60), k=40))
        found, last_scan, last_try = {}, None, None
        for at in order:  # latest scan before the latest attempt, for each login
            step = dice.randrange(3)
            if step == 2 and last_try and last_try[1] < at:
                found.setdefault(last_try[0], {"scan": last_try[0], "login": at})
            elif step == 1 and last_scan is not None and last_scan < at and (not last_try or last_scan > last_try[0]):
                last_try = last_scan, at
            elif step == 0:
                last_scan = at
        every = sorted(found.values(), key=lambda c: c["scan"])
        parts = [(k, [c for c in every if c["scan"] // 10 == k]) for k in range(6)]
        entered = chains.entries([{"slice": k, **chains.outcomes(part)} for k, part in parts if part])
        after = {e["slice"]: e["after"] for e in entered}
        assert chains.pick(every, chains.START) == [c for k, part in parts if part for c in chains.pick(part, after[k])]
