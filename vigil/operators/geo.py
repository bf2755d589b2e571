"""Locations: IP-range lookup, point parsing, map grid and coverage reports.

The lookup is a range join. A bare ``between`` condition would make Spark
fall back to a nested-loop join, so both sides get an equi-join key: the /16
block of the address. Each range is listed once per /16 block it touches;
because ranges never overlap, that adds at most one row per block in the
whole IPv4 space (65,536) on top of the range count, so the lookup side is
bounded however many ranges there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.binding import let
from vigil.functions.geo import point_pair
from vigil.functions.network import has_address, ipv4_to_long, is_private
from vigil.signatures import CARDING_FRAUD

# Largest range table broadcast to every task (rows, about 50 MB of blocks); beyond it the
# lookup is a shuffled hash join on the /16 block, with adaptive skew splits.
BROADCAST_RANGE_LIMIT = 500_000

_BLOCK_BITS = 16


def _geoip_all_null(geoip: Column) -> Column:
    return geoip["location"].isNull() & geoip["country_name"].isNull() & geoip["city_name"].isNull()


def range_blocks(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it touches): ``block, ip_start, ip_end`` and payload."""
    valid = ranges.filter(F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull()
                          & (F.col("ip_start") <= F.col("ip_end")))
    return valid.select(
        F.explode(F.sequence(F.shiftright("ip_start", _BLOCK_BITS), F.shiftright("ip_end", _BLOCK_BITS)))
        .alias("block"),
        "ip_start", "ip_end", "location", "country_name", "city_name",
    )


def should_broadcast(ranges: DataFrame, limit: int = BROADCAST_RANGE_LIMIT) -> bool:
    """True when the range table has at most ``limit`` rows (reads at most limit+1)."""
    return ranges.limit(limit + 1).count() <= limit


def lookup_ranges(df: DataFrame, ip_number: Column, ranges: DataFrame, how: str = "left",
                  broadcast: bool | None = None, prefix: str = "range_") -> DataFrame:
    """Join each row to the range holding ``ip_number`` (null numbers match nothing).

    Adds ``{prefix}location``, ``{prefix}country_name`` and ``{prefix}city_name``.
    Row count is kept with ``how="left"`` because ranges never overlap.
    """
    if broadcast is None:
        broadcast = should_broadcast(ranges)
    blocks = range_blocks(ranges).select(
        F.col("block").alias("_rblock"), F.col("ip_start").alias("_rstart"), F.col("ip_end").alias("_rend"),
        F.col("location").alias(f"{prefix}location"),
        F.col("country_name").alias(f"{prefix}country_name"),
        F.col("city_name").alias(f"{prefix}city_name"),
    )
    if broadcast:
        blocks = F.broadcast(blocks)
    keyed = df.withColumn("_ipnum", ip_number).withColumn("_block", F.shiftright("_ipnum", _BLOCK_BITS))
    cond = ((keyed["_block"] == blocks["_rblock"])
            & keyed["_ipnum"].between(blocks["_rstart"], blocks["_rend"]))
    return keyed.join(blocks, cond, how).drop("_ipnum", "_block", "_rblock", "_rstart", "_rend")


def enrich_geoip(alerts: DataFrame, ranges: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Fill ``geoip`` from the range holding ``source_ip`` when all its fields are null.

    A card's own location wins, even when partly null. Private, unusable
    (not four groups of 1-3 digits each at most 255), empty and unmatched
    addresses keep their row unchanged. Row count is kept. Works on streams
    as a stream-static join.
    """
    needs = _geoip_all_null(F.col("geoip"))
    number = F.when(needs, ipv4_to_long(F.col("source_ip")))
    if broadcast is None:
        broadcast = should_broadcast(ranges)
    blocks = range_blocks(ranges).select(
        F.col("block").alias("_rblock"), F.col("ip_start").alias("_rstart"), F.col("ip_end").alias("_rend"),
        F.struct("location", "country_name", "city_name").alias("_rgeo"),
    )
    keyed = alerts.withColumn("_ipnum", number).withColumn("_block", F.shiftright("_ipnum", _BLOCK_BITS))
    cond = ((keyed["_block"] == blocks["_rblock"])
            & keyed["_ipnum"].between(blocks["_rstart"], blocks["_rend"]))
    geo = F.coalesce(F.col("_rgeo"), F.col("geoip"))
    out = [geo.alias("geoip") if c == "geoip" else F.col(c) for c in alerts.columns]
    if broadcast:
        # A matched range always yields a non-null struct, even when its fields are null.
        return keyed.join(F.broadcast(blocks), cond, "left").select(*out)
    # Shuffled: rows with nothing to look up (a third of the table may be one such key)
    # bypass the join instead of all hashing to one partition.
    lookup = keyed.filter(F.col("_block").isNotNull()).join(blocks, cond, "left").select(*out)
    return lookup.unionByName(keyed.filter(F.col("_block").isNull()).select(*alerts.columns))


def locate_alerts(alerts: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` from ``geoip.location``; both null unless it is a valid point.

    The pair is projected once and then split, so the text is parsed once per row.
    """
    return (alerts.withColumn("_point", point_pair(F.col("geoip.location")))
            .withColumn("lat", F.col("_point")[0]).withColumn("lon", F.col("_point")[1]).drop("_point"))


def attack_map(located: DataFrame, cell_degrees: float = 5) -> DataFrame:
    """``lat_cell, lon_cell, alert_count`` per occupied grid cell; unlocated rows skipped."""
    pts = locate_alerts(located).filter(F.col("lat").isNotNull())
    return (pts.groupBy(F.floor(F.col("lat") / F.lit(cell_degrees)).cast("long").alias("lat_cell"),
                        F.floor(F.col("lon") / F.lit(cell_degrees)).cast("long").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("alert_count")))


def geographic_coverage(located: DataFrame, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per country: alerts, distinct addresses and distinct cities.

    ``approx`` swaps exact distinct counts for HyperLogLog++ sketches, which
    streams and very large tables need.
    """
    ip = F.when(has_address(F.col("source_ip")), F.col("source_ip"))
    city = F.col("geoip.city_name")
    if approx:
        distinct_ips, distinct_cities = F.approx_count_distinct(ip, rsd), F.approx_count_distinct(city, rsd)
    else:
        distinct_ips, distinct_cities = F.count_distinct(ip), F.count_distinct(city)
    return (located.filter(F.col("geoip.country_name").isNotNull())
            .groupBy(F.col("geoip.country_name").alias("country_name"))
            .agg(F.count(F.lit(1)).alias("alert_count"), distinct_ips.alias("distinct_ips"),
                 distinct_cities.alias("distinct_cities")))


def geoip_miss_reason(source_ip: Column) -> Column:
    """Why an address finds no range: no_address, invalid_address, private_address or no_range."""
    def classify(number: Column) -> Column:
        return (F.when(~has_address(source_ip) | source_ip.isNull(), F.lit("no_address"))
                .when(number.isNull(), F.lit("invalid_address"))
                .when(is_private(number), F.lit("private_address"))
                .otherwise(F.lit("no_range")))

    return let(ipv4_to_long(source_ip), classify)


def geoip_misses(located: DataFrame) -> DataFrame:
    """Rows still without any location after the lookup, counted per attack type and reason."""
    missing = located.filter(_geoip_all_null(F.col("geoip")))
    return (missing.groupBy("attack_type", geoip_miss_reason(F.col("source_ip")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("alert_count")))


def card_ip_country_mismatch(alerts: DataFrame, ranges: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Card alerts whose card country differs from the country of their address's range."""
    cards = alerts.filter((F.col("attack_type") == CARDING_FRAUD) & F.col("geoip.country_name").isNotNull())
    joined = lookup_ranges(cards, ipv4_to_long(F.col("source_ip")), ranges, "inner", broadcast, prefix="ip_")
    return (joined.filter(F.col("geoip.country_name") != F.col("ip_country_name"))
            .select("doc_id", "source_ip", F.col("geoip.country_name").alias("card_country"),
                    F.col("ip_country_name").alias("ip_country")))
