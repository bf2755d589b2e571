"""Addresses that return at a fixed period, as automated tools do."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.network import has_address
from vigil.functions.time import duration_micros

MICROS = 1_000_000.0
#: Gaps whose logarithms lie in the same or a neighbouring step count as alike: about 4 % either way.
GAP_STEP = 0.03
#: Periods tried around the usual gap, in eighths of a cycle over the whole time.
SHIFTS = range(-12, 13)


def visits(alerts: DataFrame, apart: int) -> DataFrame:
    """First alert of each address in each time bucket: ``source_ip, at`` in seconds.

    Repeated alerts and bursts within a bucket become one visit, so the visits
    of an address are bounded by the time covered, however busy it is.
    """
    micros = F.unix_micros("alert_time")
    return (alerts.filter(has_address(F.col("source_ip"))).groupBy("source_ip", F.floor(micros / apart).alias("bucket"))
            .agg((F.min(micros) / MICROS).alias("at")).drop("bucket"))


def usual_gaps(seen: DataFrame, shortest: float, longest: float) -> DataFrame:
    """The commonest gap between an address's visits: ``source_ip, gap, alike, first, last, number``."""
    day = F.floor(F.col("at") / 86400)
    days = seen.groupBy("source_ip", day.alias("day")).agg(F.max("at").alias("last"), F.min("at").alias("first"),
                                                           F.count(F.lit(1)).alias("number"))
    by_day = Window.partitionBy("source_ip").orderBy("day")
    carried = days.select("source_ip", "day", F.lag("last").over(by_day).alias("carried"))
    before = F.lag("at").over(Window.partitionBy("source_ip", "day").orderBy("at"))
    gaps = seen.withColumn("day", day).withColumn("before", before).join(carried, ["source_ip", "day"])
    gap = F.col("at") - F.coalesce("before", "carried")
    steps = (gaps.select("source_ip", gap.alias("gap")).filter(F.col("gap").between(shortest, longest))
             .groupBy("source_ip", F.floor(F.log("gap") / GAP_STEP).alias("step"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("gap").alias("sum")))
    near = Window.partitionBy("source_ip").orderBy("step").rangeBetween(-1, 1)
    alike = steps.select("source_ip", F.sum("n").over(near).alias("alike"), (F.sum("sum").over(near) / F.sum("n").over(near)).alias("gap"))
    best = alike.groupBy("source_ip").agg(F.max(F.struct("alike", -F.col("gap"))).alias("best"))
    spans = days.groupBy("source_ip").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("number").alias("number"))
    return best.join(spans, "source_ip").select("source_ip", (-F.col("best")["col2"]).alias("gap"), F.col("best.alike").alias("alike"),
                                                "first", "last", "number")


def beaconing_sources(alerts: DataFrame, apart: str = "1 minute", shortest: str = "10 minutes", longest: str = "1 day",
                      least_visits: int = 12, rhythm: float = 0.5, surprise: float = 14.0) -> DataFrame:
    """Addresses whose alerts keep to a fixed period: ``source_ip, period_seconds``.

    The commonest gap between visits suggests a period. A spectral test then
    puts every visit on a clock with that period, and with slightly longer and
    shorter ones, and adds up the hands: their mean length is near 1 if the
    visits keep to the period and near 0 if they come at random. It must reach
    ``rhythm``, and ``surprise`` when squared and multiplied by the number of
    visits, which random visits do about once in a million tries. So jitter,
    missed visits and other alerts of the address are tolerated. Fewer than
    ``least_visits`` prove nothing.

    Visits are ordered within one address and day, and the test is a sum, so a
    busy address spreads over many tasks.
    """
    seen = visits(alerts, duration_micros(apart))
    gaps = usual_gaps(seen, duration_micros(shortest) / MICROS, duration_micros(longest) / MICROS)
    gaps = gaps.filter((F.col("number") >= least_visits) & (F.col("alike") >= least_visits / 3))

    def frequency(shift: int) -> Column:
        return 1 / F.col("gap") + shift / (8 * (F.col("last") - F.col("first")))

    turns = {k: 2 * pi * (F.col("at") - F.col("first")) * frequency(k) for k in SHIFTS}
    sums = [part for k, turn in turns.items() for part in (F.sum(F.cos(turn)).alias(f"x{k}"), F.sum(F.sin(turn)).alias(f"y{k}"))]
    clocks = seen.join(gaps, "source_ip").groupBy("source_ip", "gap", "first", "last", "number").agg(*sums)
    best = F.greatest(*[F.struct((F.hypot(f"x{k}", f"y{k}") / F.col("number")).alias("length"), (1 / frequency(k)).alias("period"))
                        for k in SHIFTS])
    found = clocks.select("source_ip", "number", best.alias("best"))
    length = F.col("best.length")
    return found.filter((length >= rhythm) & (length * length * F.col("number") >= surprise)).select(
        "source_ip", F.col("best.period").alias("period_seconds"))
