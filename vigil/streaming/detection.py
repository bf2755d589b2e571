"""The detection stream: topic records in, alert table out, restartable."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.detect import detect_alerts
from vigil.operators.geo import enrich_geoip
from vigil.signatures import CARD_TOPIC, DEFAULT_SIGNATURES, LOG_TOPIC
from vigil.sources import sinks, tables


def run_detection(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    source_format: str = "parquet",
    source_options: dict | None = None,
    signatures=DEFAULT_SIGNATURES,
    ranges: DataFrame | None = None,
) -> StreamingQuery:
    """Start detection over the records at ``source`` and append alerts to ``sink``.

    ``source_format`` is ``parquet`` for landed records (read with the fixed
    topic-record schema) or ``kafka`` with ``source_options`` such as
    ``kafka.bootstrap.servers`` and ``subscribe``. The alert table is
    partitioned by alert date. ``checkpoint`` is required: a restart with the
    same checkpoint processes only records not yet committed, and a rerun after
    completion adds nothing. ``trigger`` is passed to ``DataStreamWriter.trigger``
    (default ``{"availableNow": True}``); stop the query with :func:`stop_detection`.
    With ``ranges`` (the IP-range table), alerts without a location are located
    by a stream-static join before they are written.
    """
    if not checkpoint:
        raise ValueError("run_detection needs a checkpoint path")
    if source_format == "parquet":
        records = tables.stream_table(spark, source, "topic_records",
                                      (source_options or {}).get("maxFilesPerTrigger"))
    else:
        records = tables.read_topics(spark, [LOG_TOPIC, CARD_TOPIC], source_format, source_options,
                                     streaming=True)
    alerts = detect_alerts(records, signatures)
    if ranges is not None:
        alerts = enrich_geoip(alerts, ranges)
    return sinks.write_alerts(alerts, sink, checkpoint=checkpoint, trigger=trigger)


def stop_detection(query: StreamingQuery, timeout: float = 60.0) -> None:
    """Stop a detection stream cleanly.

    Waits until no micro-batch is in flight (or ``timeout`` seconds pass) and
    then stops the query; committed batches are in the sink and the
    checkpoint, so the next start resumes after them.
    """
    deadline = time.monotonic() + timeout
    while query.isActive and query.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()
