"""Risk of card accounts by the addresses they share with accounts of known fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.cards import is_number, number_of, one_object
from vigil.operators.correlate import campaign_edges
from vigil.session import checkpointed

SCORED = T.StructType([T.StructField("fraud_score", T.VariantType())])


def scored_as_fraud(payload: Column, least: float) -> Column:
    """True when the payload is one complete card object whose ``fraud_score`` is a number of at least ``least``."""
    score = one_object(payload, SCORED)["fraud_score"]
    return F.coalesce(is_number(score) & (number_of(score) >= least), F.lit(False))


def account_risk(alerts: DataFrame, damping: float = 0.85, known_score: float = 0.99, accuracy: float = 5e-4) -> DataFrame:
    """How close each card user is to known fraud: ``user, known_fraud, risk``.

    Users and addresses are linked by their card-fraud alerts. A user with an
    alert scored ``known_score`` or higher has risk 1; any other user or address
    has ``damping`` times the mean risk of its neighbours, weighted by the
    number of alerts they share. The risk is 0 exactly where no path leads to
    known fraud, else right to a share of ``accuracy``.

    These are linear equations. Chebyshev steps solve them in far fewer rounds
    than passing risks on does: about two for each factor of ten between the
    highest risk and the lowest. Each round sums over the distinct links twice, users to addresses and back, so a
    busy address is pre-aggregated like any other, and stores its state.
    """
    rows = campaign_edges(alerts, "raw_message").withColumn("known", scored_as_fraud(F.col("raw_message"), known_score))
    links = checkpointed(rows.groupBy("ip", "user").agg(F.count(F.lit(1)).alias("weight"), F.max("known").alias("known")))
    users = links.groupBy("user").agg(F.sum("weight").alias("of_user"), F.max("known").alias("known_fraud"))
    addresses = links.groupBy("ip").agg(F.sum("weight").alias("of_ip"))
    links = checkpointed(links.join(users, "user").join(addresses, "ip").select(
        "ip", "user", "known_fraud", (F.col("weight") / F.col("of_ip")).alias("to_ip"),
        (F.col("weight") / F.col("of_user")).alias("to_user")))

    def passed_on(values: DataFrame) -> DataFrame:
        """What users without known fraud get from the ``value`` of all users, two links away."""
        at_address = links.join(values, "user").groupBy("ip").agg(F.sum(F.col("to_ip") * F.col("value")).alias("value"))
        return links.filter(~F.col("known_fraud")).join(at_address, "ip").groupBy("user").agg(
            (F.sum(F.col("to_user") * F.col("value")) * damping ** 2).alias("got"))

    known = users.filter("known_fraud").select("user", F.lit(1.0).alias("value"))
    # The equations' eigenvalues lie between 1 - damping^2 and 1.
    middle, half = 1 - damping ** 2 / 2, damping ** 2 / 2
    ratio = half / middle
    state = checkpointed(passed_on(known).select(
        "user", F.lit(0.0).alias("risk"), F.col("got").alias("missing"), (F.col("got") / middle).alias("step")))
    reached = state.count()
    while reached:
        got = passed_on(state.select("user", F.col("step").alias("value")))
        following = 1 / (2 * middle / half - ratio)
        zero = F.lit(0.0)
        step = F.coalesce("step", zero)
        missing = F.coalesce("missing", zero) - step + F.coalesce("got", zero)
        state = checkpointed(state.join(got, "user", "full").select(
            "user", (F.coalesce("risk", zero) + step).alias("risk"), missing.alias("missing"),
            (following * ratio * step + 2 * following / half * missing).alias("step")))
        ratio = following
        found, error, least = state.agg(F.count(F.lit(1)), F.max(F.abs("missing")), F.min("risk")).first()
        if found == reached and error / (1 - damping ** 2) <= accuracy * least:
            break
        reached = found
    risk = F.when(F.col("known_fraud"), F.lit(1.0)).otherwise(F.coalesce("risk", F.lit(0.0)))
    return users.join(state.select("user", "risk"), "user", "left").select("user", "known_fraud", risk.alias("risk"))
