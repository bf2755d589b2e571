"""Jobs whose result SQL cannot state exactly, checked on the landed tables.

Campaigns against a union-find over the same rows; streams with a watermark
must emit only rows of the batch result (or counts of subsets of them);
sketched counts must stay within their error bounds.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigil.functions.network import has_address
from vigil.plans import alerts, streams
from vigil.sources import tables


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_campaigns_match_union_find(spark, tables_dir):
    store = tables.alert_store(spark, tables_dir)
    rows = store.filter((F.col("attack_type") == "CARDING_FRAUD") & has_address(F.col("source_ip"))
                        & (F.col("user") != "unknown")).select("source_ip", "user", "transaction.amount").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(("ip", r.source_ip)), find(("user", r.user))
        if a != b:
            parent[a] = b
    groups = {}
    for r in rows:
        groups.setdefault(find(("user", r.user)), []).append(r)
    want = {}
    for members in groups.values():
        amounts = [m.amount for m in members if m.amount is not None]
        want[min(m.user for m in members)] = (
            len({m.user for m in members}), len({m.source_ip for m in members}), len(members),
            round(sum(amounts), 6) if amounts else None)
    got = {r.campaign_id: (r.user_count, r.ip_count, r.alert_count,
                           round(r.total_amount, 6) if r.total_amount is not None else None)
           for r in alerts.attack_campaigns(spark, tables_dir).collect()}
    assert got == want


def _subset_of_batch(stream_rows, batch_rows, key, count="alert_count"):
    batch = {tuple(r[k] for k in key): r for r in batch_rows}
    for r in stream_rows:
        k = tuple(r[c] for c in key)
        assert k in batch, k
        assert r[count] <= batch[k][count]


def test_burst_stream_rows_are_batch_rows(spark, tables_dir):
    got = streams.burst_alerts_stream(spark, tables_dir).collect()
    want = alerts.burst_alerts(spark, tables_dir).collect()
    _subset_of_batch(got, want, ["window_start", "source_ip"])
    assert got


def test_session_stream_rows_are_batch_sessions(spark, tables_dir):
    got = streams.attack_sessions_stream(spark, tables_dir).collect()
    batch = alerts.attack_sessions(spark, tables_dir).collect()
    by_ip = {}
    for s in batch:
        by_ip.setdefault(s.source_ip, []).append(s)
    for s in got:
        inside = [b for b in by_ip[s.source_ip]
                  if b.session_start <= s.session_start and s.session_end <= b.session_end]
        assert len(inside) == 1 and s.alert_count <= inside[0].alert_count
        assert set(s.attack_types) <= set(inside[0].attack_types)
    assert len(got) >= 0.9 * len(batch)


def test_correlation_stream_pairs_are_batch_pairs(spark, tables_dir):
    got = [(r.log_doc_id, r.fraud_doc_id) for r in streams.correlate_feeds_stream(spark, tables_dir).collect()]
    want = {(r.log_doc_id, r.fraud_doc_id) for r in alerts.correlate_feeds(spark, tables_dir).collect()}
    assert len(got) == len(set(got))          # each pair at most once
    # The table arrives as one micro-batch, so nothing is behind the watermark.
    assert set(got) == want


def test_coverage_stream_within_sketch_bounds(spark, tables_dir):
    got = {r.country_name: r for r in streams.geographic_coverage_stream(spark, tables_dir).collect()}
    want = {r.country_name: r for r in alerts.geographic_coverage(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for country, exact in want.items():
        est = got[country]
        assert est.alert_count == exact.alert_count
        for col in ("distinct_ips", "distinct_cities"):
            bound = 0.05 * exact[col] if exact[col] > 100 else 5
            assert abs(est[col] - exact[col]) <= bound
