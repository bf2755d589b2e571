"""IP-range lookup, point validation and miss reasons on hand-made rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from vigil.operators import geo
from vigil.schemas import IP_RANGE, STORED_ALERT

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
NO_GEO = (None, None, None)
NO_TX = (None, None, None, None)


def _n(ip: str) -> int:
    a, b, c, d = (int(x) for x in ip.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


RANGES = [
    (_n("20.0.0.0"), _n("20.0.255.255"), "10.5,20.5", "Aland", "Alpha"),
    (_n("20.1.0.0"), _n("20.3.0.10"), "1,2", "Borland", None),          # spans several /16 blocks
    (_n("30.0.0.5"), _n("30.0.0.5"), None, "Single", "One"),            # one address
    (_n("40.0.0.0"), _n("39.0.0.0"), "0,0", "Broken", "Reversed"),      # empty range, ignored
]

ALERTS = [
    ("a1", "20.0.0.0", NO_GEO, ("10.5,20.5", "Aland", "Alpha")),       # lower bound
    ("a2", "20.0.255.255", NO_GEO, ("10.5,20.5", "Aland", "Alpha")),   # upper bound
    ("a3", "20.2.7.7", NO_GEO, ("1,2", "Borland", None)),               # middle block of a wide range
    ("a4", "20.3.0.11", NO_GEO, NO_GEO),                                # just past the end: gap
    ("a5", "30.0.0.5", NO_GEO, (None, "Single", "One")),
    ("a6", "999.1.1.1", NO_GEO, NO_GEO),
    ("a7", "", NO_GEO, NO_GEO),
    ("a8", None, NO_GEO, NO_GEO),
    ("a9", "20.0.0.1", ("5,5", None, None), ("5,5", None, None)),      # own location wins
    ("b1", "10.0.0.1", NO_GEO, NO_GEO),                                 # private
    ("b2", "020.0.0.1", NO_GEO, ("10.5,20.5", "Aland", "Alpha")),      # leading zero is still digits
    ("b3", "20.0.0.1\n", NO_GEO, NO_GEO),                               # trailing line break: unusable
    ("b4", "39.5.0.0", NO_GEO, NO_GEO),
]


@pytest.fixture(scope="module")
def alerts(spark):
    rows = [(d, T0, "SSH_BRUTE_FORCE", ip, "unknown", g, NO_TX, "m", T0) for d, ip, g, _ in ALERTS]
    return spark.createDataFrame(rows, STORED_ALERT)


@pytest.fixture(scope="module")
def ranges(spark):
    return spark.createDataFrame(RANGES, IP_RANGE)


@pytest.mark.parametrize("broadcast", [True, False])
def test_enrich_fills_only_empty_locations(alerts, ranges, broadcast):
    out = {r.doc_id: tuple(r.geoip) for r in geo.enrich_geoip(alerts, ranges, broadcast=broadcast).collect()}
    assert out == {d: want for d, _, _, want in ALERTS}


def test_enrich_is_a_hash_join(alerts, ranges):
    plan = geo.enrich_geoip(alerts, ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_miss_reasons(alerts, ranges):
    located = geo.enrich_geoip(alerts, ranges)
    got = {(r.reason, r.alert_count) for r in geo.geoip_misses(located).collect()}
    assert got == {("no_range", 2), ("invalid_address", 2), ("no_address", 2), ("private_address", 1)}


@pytest.mark.parametrize("text, point", [
    ("-.25,10", (-0.25, 10.0)),
    (" 12.5 , -3e1 ", (12.5, -30.0)),
    ("90,180", (90.0, 180.0)),
    ("-90,-180", (-90.0, -180.0)),
    ("91,0", None), ("0,181", None), ("NaN,0", None), ("1", None), ("1,2,3", None),
    ("", None), ("48.2;11.6", None), (",5", None), ("1e400,0", None), (None, None),
])
def test_point_validation(spark, text, point):
    rows = [("d", T0, "CARDING_FRAUD", "1.1.1.1", "u", (text, None, None), NO_TX, "m", T0)]
    out = geo.locate_alerts(spark.createDataFrame(rows, STORED_ALERT)).first()
    assert ((out.lat, out.lon) if out.lat is not None else None) == point
    assert (out.lat is None) == (out.lon is None)


def test_range_blocks_stay_bounded(spark):
    # A /8 covers 256 blocks; non-overlapping ranges never exceed ranges + 65,536 block rows.
    wide = spark.createDataFrame([(_n("50.0.0.0"), _n("50.255.255.255"), None, "W", None)], IP_RANGE)
    assert geo.range_blocks(wide).count() == 256
