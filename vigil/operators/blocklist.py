"""Firewall block list: few network prefixes that cover every attacker and no clean address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.network import ipv4_to_long
from vigil.signatures import NORMAL_TRAFFIC

ADDRESS_BITS = 32


def differing_bits(a: Column, b: Column) -> Column:
    """How many last bits of two numbers hold all their differences; 0 for equal numbers."""
    return F.when(a == b, F.lit(0)).otherwise(F.length(F.bin(a.bitwiseXOR(b))))


def without_last(number: Column, bits: Column) -> Column:
    """``number`` without its last ``bits`` bits."""
    return F.call_function("shiftright", number, bits)


def dotted(number: Column) -> Column:
    """An address number as ``a.b.c.d``."""
    return F.concat_ws(".", *[F.shiftright(number, k).bitwiseAND(F.lit(255)).cast("string") for k in (24, 16, 8, 0)])


def block_prefixes(events: DataFrame, shortest: int = 16) -> DataFrame:
    """The fewest prefixes ``a.b.c.d/n`` that cover every attacking address and no clean one.

    ``events`` are labelled records, normal traffic included. An address with
    any attack is an attacker, every other one is clean. Returns ``prefix`` and
    ``attacker_count``, the distinct attackers it covers. Prefixes have at least
    ``shortest`` bits and never overlap.

    The widest prefix around an attacker that holds no clean address ends one
    bit beyond what the attacker shares with the nearest clean address on either
    side. Attackers with the same widest prefix share one entry, cut down to
    what they all have in common. Each network of ``shortest`` bits is ordered
    on its own, and addresses count once, so no task holds more rows than such
    a network has addresses.
    """
    number = ipv4_to_long(F.col("source_ip"))
    labelled = events.filter(F.col("attack_type").isNotNull()).select(
        number.alias("address"), (F.col("attack_type") != NORMAL_TRAFFIC).alias("attacks"))
    addresses = labelled.filter(F.col("address").isNotNull()).groupBy("address").agg(F.max("attacks").alias("attacks"))
    network = F.shiftright("address", ADDRESS_BITS - shortest)
    clean = F.when(~F.col("attacks"), F.col("address"))
    below = Window.partitionBy(network).orderBy("address").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy(network).orderBy(F.desc("address")).rowsBetween(Window.unboundedPreceding, -1)
    near = addresses.select("address", "attacks", F.last(clean, ignorenulls=True).over(below).alias("below"),
                            F.last(clean, ignorenulls=True).over(above).alias("above")).filter("attacks")
    free = F.least(*[F.coalesce(differing_bits(F.col("address"), F.col(side)) - 1, F.lit(ADDRESS_BITS - shortest))
                     for side in ("below", "above")])
    groups = near.withColumn("free", free).groupBy("free", without_last(F.col("address"), F.col("free")).alias("start")).agg(
        F.min("address").alias("first"), F.max("address").alias("last"), F.count(F.lit(1)).alias("attacker_count"))
    bits = differing_bits(F.col("first"), F.col("last"))
    start = F.call_function("shiftleft", without_last(F.col("first"), bits), bits)
    return groups.select(F.concat(dotted(start), F.lit("/"), (F.lit(ADDRESS_BITS) - bits).cast("string")).alias("prefix"),
                         "attacker_count")
