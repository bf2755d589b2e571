"""Merged hourly summaries keep their error bounds against exact answers."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from vigil.operators import rollups
from vigil.plans.pipelines import sketch_rollups
from vigil.schemas import STORED_ALERT

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def check(found, alerts):
    """``alerts`` are (day, address, delay in ms) of the whole table."""
    first, last = min(a[0] for a in alerts), max(a[0] for a in alerts)
    rows = {r.day: r for r in found}
    assert sorted(rows) == [first + dt.timedelta(days=k) for k in range((last - first).days + 1)] and len(rows) == len(found)
    for day, row in rows.items():
        part = [a for a in alerts if day - dt.timedelta(days=6) <= a[0] <= day]
        count = Counter(ip for _, ip, _ in part if ip)
        n, delays = len(part), sorted(d for _, _, d in part)
        assert row.alert_count == n
        assert abs(row.distinct_ips - len(count)) <= max(5, 0.05 * len(count) if len(count) > 100 else 5)
        assert row.heavy_ips == sorted(set(row.heavy_ips))
        assert {ip for ip, k in count.items() if k >= n / 100} <= set(row.heavy_ips) <= {ip for ip, k in count.items() if k >= n / 200}
        if not n:
            assert row.p95_ms is None
            continue
        ranks = [r for r, d in enumerate(delays) if d == row.p95_ms]
        target = 0.95 * (n - 1)
        assert ranks and (min(abs(r - target) for r in ranks) <= 0.01 * n or {int(target), int(target) + 1} & set(ranks))


def test_ranges_of_stored_hours(spark):
    """Made-up alerts in three batches, with late ones, a busy address and ten days of silence."""
    dice, rows = random.Random(1), []
    for k in range(6000):
        at = T0 + dt.timedelta(days=dice.choice([0, 1, 2, 3, 14, 15]), seconds=dice.randrange(86400))
        ip = dice.choice(["9.9.9.9", "8.8.8.8" if k % 7 == 0 else "", None, *[f"1.2.{k % 250}.{d}" for d in range(12)]])
        rows.append((f"d{k}", at, "XSS_ATTACK", ip, "unknown", (None,) * 3, (None,) * 4, "", at + dt.timedelta(
            milliseconds=int(dice.expovariate(0.001)))))
    path = tempfile.mkdtemp(prefix="rollups-test-") + "/hours"
    for k in range(3):
        rollups.add_hours(spark.createDataFrame(rows[k::3], STORED_ALERT), path)
    found = rollups.trailing_days(rollups.read_hours(spark, path)).collect()
    check(found, [(r[1].date(), r[3], (r[8] - r[1]) / dt.timedelta(milliseconds=1)) for r in rows])
    assert [r.alert_count for r in found if r.day == dt.date(2024, 3, 12)] == [0]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ranges_of_the_alert_index(spark, data_root, folder):
    table = spark.read.schema(STORED_ALERT).parquet(f"{data_root}/{folder}/alert_store.parquet")
    rows = table.selectExpr("to_date(alert_time)", "source_ip", "(unix_micros(ingested_at) - unix_micros(alert_time)) / 1000.0D")
    check(sketch_rollups(spark, f"{data_root}/{folder}").collect(), list(map(tuple, rows.collect())))
