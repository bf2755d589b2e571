"""Staged attacks: chains of three attack types from one address, found in time order.

An address may send a third of all alerts, so its alerts are cut into time
slices that separate tasks order. What a slice needs to know of the earlier
ones (the latest scan, the latest attempt, the end of the last chain) is a
single row for each slice and is carried over from slice to slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.network import has_address
from vigil.functions.time import duration_micros
from vigil.session import checkpointed

STEPS = ("SCANNER_TOOL", "SQL_INJECTION", "SSH_BRUTE_FORCE")
CHAIN = "struct<scan: long, login: long, injection: long, alerts: long>"
START = -(1 << 63)


def earlier(rows: DataFrame, name: str, combine: Callable, value: Column, merge: Callable) -> DataFrame:
    """Add ``combine(value)`` over all earlier rows of the same address; no task orders more than a slice."""
    before = (Window.unboundedPreceding, -1)
    totals = rows.groupBy("source_ip", "_slice").agg(combine(value).alias("_total"))
    by_slice = Window.partitionBy("source_ip").orderBy("_slice").rowsBetween(*before)
    carried = totals.select("source_ip", "_slice", combine("_total").over(by_slice).alias("_carried"))
    in_slice = Window.partitionBy("source_ip", "_slice").orderBy("_t").rowsBetween(*before)
    local = rows.withColumn("_local", combine(value).over(in_slice))
    return local.join(carried, ["source_ip", "_slice"]).withColumn(name, merge("_local", "_carried")).drop("_local", "_carried")


def pick(chains: list, after: int) -> list:
    """Of chains in time order, those that start after the one picked before has ended."""
    picked = []
    for chain in chains:
        if chain["scan"] > after:
            picked.append(chain)
            after = chain["login"]
    return picked


def outcomes(chains: list) -> dict:
    """When the last picked chain of a slice ends, if none, one or two of its first chains are barred.

    A chain that began in an earlier slice bars two at most: between the
    starts of two later chains lies an injection that the first one uses.
    """
    ends = [(pick(chains[k:], START) or [{"login": None}])[-1]["login"] for k in range(3)]
    return {"starts": [c["scan"] for c in chains[:2]], "ends": ends}


def entries(slices: list) -> list:
    """For each slice of an address, in order, the end of the last chain picked before it."""
    after, found = START, []
    for part in slices:
        found.append({"slice": part["slice"], "after": after})
        end = part["ends"][sum(start <= after for start in part["starts"])]
        after = after if end is None else end
    return found


def attack_chains(alerts: DataFrame, steps: tuple[str, str, str] = STEPS, within: str = "24 hours",
                  width: str = "1 hour") -> DataFrame:
    """Addresses that go through three attack types, in this order, within ``within``.

    Returns ``source_ip, scan_time, injection_time, login_time, alert_count``
    (all alerts of the address from the first to the last step). Chains of one
    address never overlap: after each one the next to end is taken, of several
    the one that starts latest, with its earliest injection. This gives as many
    chains as possible. The steps' times differ strictly; rows without an
    address are skipped. ``width`` is the length of the slices.
    """
    named = alerts.filter(has_address(F.col("source_ip")))
    kinds = [F.max(F.col("attack_type").eqNullSafe(step)) for step in steps]
    staged = named.groupBy("source_ip").agg(*[k.alias(f"_{n}") for n, k in enumerate(kinds)]).filter("_0 and _1 and _2")
    moments = named.join(staged.select("source_ip"), "source_ip", "left_semi").groupBy(
        "source_ip", F.unix_micros("alert_time").alias("_t")).agg(
        F.count(F.lit(1)).alias("_n"), *[k.alias(name) for k, name in zip(kinds, ("_scan", "_injection", "_login"))])
    moments = moments.withColumn("_slice", F.floor(F.col("_t") / duration_micros(width)))
    counted = earlier(moments, "_before", F.sum, F.col("_n"), lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    events = checkpointed(counted.filter("_scan or _injection or _login"))

    scan = F.when(F.col("_scan"), F.struct("_t", "_before"))
    events = earlier(events, "_last", F.max, scan, F.greatest)
    tried = F.when(F.col("_injection") & F.col("_last").isNotNull(), F.struct(
        F.col("_last._t").alias("scan"), (-F.col("_t")).alias("injection"), F.col("_last._before").alias("before")))
    events = earlier(events, "_tried", F.max, tried, F.greatest)
    chains = events.filter(F.col("_login") & (F.col("_t") - F.col("_tried.scan") <= duration_micros(within))).select(
        "source_ip", F.floor(F.col("_tried.scan") / duration_micros(width)).alias("slice"),
        F.col("_tried.scan").alias("scan"), F.col("_t").alias("login"), (-F.col("_tried.injection")).alias("injection"),
        (F.col("_before") + F.col("_n") - F.col("_tried.before")).alias("alerts"))
    first = chains.groupBy("source_ip", "slice", "scan").agg(F.min(F.struct("scan", "login", "injection", "alerts")).alias("chain"))
    slices = checkpointed(first.groupBy("source_ip", "slice").agg(F.array_sort(F.collect_list("chain")).alias("chains")))

    summary = F.udf(outcomes, "starts array<long>, ends array<long>")("chains").alias("found")
    known = slices.select("source_ip", "slice", summary).select("source_ip", F.struct("slice", "found.*").alias("part"))
    entered = known.groupBy("source_ip").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        "source_ip", F.explode(F.udf(entries, "array<struct<slice: long, after: long>>")("parts")).alias("at"))
    picked = slices.join(entered.select("source_ip", "at.*"), ["source_ip", "slice"]).select(
        "source_ip", F.explode(F.udf(pick, f"array<{CHAIN}>")("chains", "after")).alias("chain"))
    return picked.select("source_ip", F.timestamp_micros("chain.scan").alias("scan_time"),
                         F.timestamp_micros("chain.injection").alias("injection_time"),
                         F.timestamp_micros("chain.login").alias("login_time"), F.col("chain.alerts").alias("alert_count"))
