"""Cross-feed analysis: interval joins between feeds and fraud campaigns.

Both operators are built so that a hot address (one source sending a large
share of all alerts) never lands whole in one task: the interval join adds a
time bucket to its join key, and the campaign search works on distinct edges
with per-key aggregations that Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.network import has_address
from vigil.functions.time import duration_micros
from vigil.session import shared_dir
from vigil.signatures import CARDING_FRAUD


def _log_and_card_sides(alerts: DataFrame):
    addressed = alerts.filter(has_address(F.col("source_ip")))
    has_id = "doc_id" in alerts.columns
    logs = addressed.filter(F.col("attack_type") != CARDING_FRAUD).select(
        "source_ip", "attack_type", F.col("alert_time").alias("log_ts"),
        *([F.col("doc_id").alias("log_doc_id")] if has_id else []))
    cards = addressed.filter(F.col("attack_type") == CARDING_FRAUD).select(
        F.col("source_ip").alias("card_ip"), F.col("alert_time").alias("fraud_ts"),
        F.col("transaction.id").alias("transaction_id"), F.col("transaction.amount").alias("amount"),
        *([F.col("doc_id").alias("fraud_doc_id")] if has_id else []))
    return logs, cards, has_id


def pair_columns(has_id: bool) -> list[str]:
    cols = ["source_ip", "attack_type", "log_ts", "fraud_ts", "transaction_id", "amount"]
    return cols + (["log_doc_id", "fraud_doc_id"] if has_id else [])


def _bucketed_sides(alerts_for_logs: DataFrame, alerts_for_cards: DataFrame, within: int, width: int):
    """Both sides keyed by time bucket: a card alert by its own bucket, a log alert by
    every bucket that ``[t, t + within]`` touches (``within / width + 1`` of them)."""
    logs, _, has_id = _log_and_card_sides(alerts_for_logs)
    _, cards, _ = _log_and_card_sides(alerts_for_cards)
    first = F.floor(F.unix_micros("log_ts") / F.lit(width))
    last = F.floor((F.unix_micros("log_ts") + F.lit(within)) / F.lit(width))
    logs = logs.withColumn("bucket", F.explode(F.sequence(first, last)))
    cards = cards.withColumn("card_bucket", F.floor(F.unix_micros("fraud_ts") / F.lit(width)))
    return logs, cards, has_id


def _pair_condition(logs: DataFrame, cards: DataFrame, width: int) -> Column:
    return ((logs["source_ip"] == cards["card_ip"]) & (logs["bucket"] == cards["card_bucket"])
            & (cards["fraud_ts"] >= logs["log_ts"])
            & (cards["fraud_ts"] <= logs["log_ts"] + F.expr(f"INTERVAL {width} MICROSECONDS")))


def correlate_feeds(alerts: DataFrame, within: str = "1 hour", bucket: str | None = None) -> DataFrame:
    """Pair each log alert with the card alerts of the same address in ``[t, t + within]``.

    Equi-join on (address, time bucket; ``bucket`` defaults to ``within``): a
    card alert sits in one bucket and a log alert is offered to every bucket
    its interval touches, so every pair is found exactly once and a busy
    address spreads over many buckets (tasks) instead of one; a finer
    ``bucket`` spreads it further. The residual condition keeps both ends.
    """
    span = duration_micros(within)
    width = duration_micros(bucket) if bucket else span
    logs, cards, has_id = _bucketed_sides(alerts, alerts, span, width)
    return logs.join(cards, _pair_condition(logs, cards, span), "inner").select(*pair_columns(has_id))


def correlate_feed_streams(logs_alerts: DataFrame, card_alerts: DataFrame, within: str = "1 hour",
                           watermark: str = "10 minutes", bucket: str | None = None) -> DataFrame:
    """Stream-stream version of :func:`correlate_feeds` with watermarks on both sides.

    ``logs_alerts`` and ``card_alerts`` are two streaming reads of the alert
    table. The same (address, bucket) key keeps each key's state small, a finer
    ``bucket`` smaller still, at the price of offering log alerts to more buckets; the
    time-range condition lets Spark drop each side's state once the watermark
    passes the interval.
    """
    span = duration_micros(within)
    logs, cards, has_id = _bucketed_sides(logs_alerts, card_alerts, span,
                                          duration_micros(bucket) if bucket else span)
    logs = logs.withWatermark("log_ts", watermark)
    cards = cards.withWatermark("fraud_ts", watermark)
    return logs.join(cards, _pair_condition(logs, cards, span), "inner").select(*pair_columns(has_id))


def campaign_edges(alerts: DataFrame, *further: str) -> DataFrame:
    """Card-fraud rows linking an address to a user: ``ip, user, alert_time, amount`` and ``further`` columns."""
    return alerts.filter(
        (F.col("attack_type") == CARDING_FRAUD) & has_address(F.col("source_ip"))
        & F.col("user").isNotNull() & (F.col("user") != "unknown")
    ).select(F.col("source_ip").alias("ip"), "user", "alert_time", F.col("transaction.amount").alias("amount"), *further)


def connected_users(edges: DataFrame) -> DataFrame:
    """Component label of every user of a bipartite address-user graph: ``user, campaign_id``.

    The label is the smallest user name in the component. Labels propagate by
    alternating min-aggregations (users -> addresses -> users) plus a jump to
    the label's own label, until no label changes, however many rounds that
    takes. Each round's labels, with a changed flag, are checkpointed to the
    shared folder: lineage stays short, a lost executor costs one round, and
    the convergence test is a scan of the checkpoint.
    """
    spark = edges.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/vigil-checkpoints")
    pairs = edges.select("ip", "user").distinct().checkpoint(eager=True)
    labels = pairs.select("user", F.col("user").alias("label")).distinct()
    while True:
        ip_labels = pairs.join(labels, "user").groupBy("ip").agg(F.min("label").alias("label"))
        hop = pairs.join(ip_labels, "ip").groupBy("user").agg(F.min("label").alias("label"))
        # Jump: a user also takes the label of the user its label names, which
        # roughly doubles the distance a label travels per round on long chains.
        parent = hop.select(F.col("user").alias("label"), F.col("label").alias("parent_label"))
        new_labels = (hop.join(parent, "label", "left")
                      .select("user", F.least("label", F.coalesce("parent_label", "label")).alias("label")))
        flagged = (new_labels.join(labels.withColumnRenamed("label", "_old"), "user", "left")
                   .withColumn("_changed", ~F.col("label").eqNullSafe(F.col("_old")))
                   .drop("_old")
                   .checkpoint(eager=True))
        labels = flagged.drop("_changed")
        if flagged.filter(F.col("_changed")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "campaign_id")


def attack_campaigns(alerts: DataFrame) -> DataFrame:
    """Campaigns: connected groups of card-fraud addresses and users that share alerts.

    One row per campaign: ``campaign_id`` (smallest user name), ``user_count``,
    ``ip_count``, ``alert_count`` (edge rows, replays included),
    ``total_amount``, ``first_seen``, ``last_seen``.
    """
    edges = campaign_edges(alerts)
    labels = connected_users(edges)
    return (edges.join(labels, "user")
            .groupBy("campaign_id")
            .agg(F.count_distinct("user").alias("user_count"),
                 F.count_distinct("ip").alias("ip_count"),
                 F.count(F.lit(1)).alias("alert_count"),
                 F.sum("amount").alias("total_amount"),
                 F.min("alert_time").alias("first_seen"),
                 F.max("alert_time").alias("last_seen")))
