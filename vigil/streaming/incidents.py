"""Live incidents: opened, escalated and closed once per attacking address and attack wave.

The stream is first counted per address, time and attack type. Such a count
is released when the watermark has passed its time, so the incident logic
gets every address's alerts in time order, none of them twice, and keeps only
a few numbers for each open incident. It returns one row for an incident's
events of a micro-batch; Spark makes one row per event of it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from vigil.functions.network import has_address
from vigil.functions.time import duration_micros
from vigil.session import ROCKSDB, STATE_STORE
from vigil.streaming import live

#: The events of an incident in one micro-batch: their times and the alerts up to each, null for the others.
CHANGE = Row("source_ip", "opened_at", "opened_count", "escalated_at", "escalated_count", "closed_at", "closed_count")
CHANGES = "source_ip string, " + ", ".join(f"{name} long" for name in CHANGE[1:])
NO_EVENT = None, None


class IncidentLog(StatefulProcessor):
    """Follows one address's open incident; a timer closes it even if the address stays silent."""

    def __init__(self, gap: int) -> None:
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.incident = handle.getValueState(
            "incident", "opened_at long, last_at long, alert_count long, attack_type string, escalated boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        """Take up the address's next alerts, all of them later than those before."""
        kept = now = self.incident.get()
        if kept:
            self.handle.deleteTimer(self.expiry(kept[1]))
        times = {}
        for _, at, attack_type, alerts in rows:
            count, types = times.get(at, (0, ()))
            new = attack_type is not None and attack_type not in types
            times[at] = count + alerts, (*types, attack_type) if new else types
        opened_count, escalation = None, NO_EVENT
        for at, (alerts, types) in sorted(times.items()):
            first_type = types[0] if types else None
            if now and at > now[1] + self.gap:
                yield CHANGE(key[0], now[0], opened_count, *escalation, *self.closing(now))
                now, opened_count, escalation = None, None, NO_EVENT
            opened_at, _, count, attack_type, escalated = now or (at, at, 0, first_type, False)
            count += alerts
            if not now:
                opened_count = count
            if not escalated and (len(types) > 1 or first_type != attack_type):
                escalated, escalation = True, (at, count)
            now = opened_at, at, count, attack_type, escalated
        if self.expiry(now[1]) <= timerValues.getCurrentWatermarkInMs():
            yield CHANGE(key[0], now[0], opened_count, *escalation, *self.closing(now))
            if kept:
                self.incident.clear()
        else:
            self.incident.update(now)
            self.handle.registerTimer(self.expiry(now[1]))
            if opened_count or escalation != NO_EVENT:
                yield CHANGE(key[0], now[0], opened_count, *escalation, *NO_EVENT)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = self.incident.get()
        if now:
            yield CHANGE(key[0], now[0], None, *NO_EVENT, *self.closing(now))
            self.incident.clear()

    def close(self) -> None:
        pass

    def expiry(self, last_at: int) -> int:
        """The first watermark, in milliseconds, by which every alert that could prolong the incident is in."""
        return -(-(last_at + self.gap) // 1000)

    def closing(self, incident) -> tuple[int, int]:
        """Time and alert count of the event that closes ``incident``."""
        return incident[1] + self.gap, incident[2]


def incident_events(alerts: DataFrame, gap: str = "30 minutes", watermark: str = "10 minutes") -> DataFrame:
    """Events of a stream of alerts: ``source_ip, opened_at, event, event_time, alert_count``.

    An incident is a run of one address's alerts, each at most ``gap`` after
    the one before. It gives OPENED at its first alert, ESCALATED when a second
    attack type occurs, and CLOSED at its last alert plus ``gap``;
    ``alert_count`` counts its alerts up to the event, copies included. An
    event appears once the watermark has passed its time. Rows without an
    address, and rows behind the watermark when they are read, are left out.
    Start the stream with :func:`start_incident_log`, or in a session whose
    streaming state is in RocksDB.
    """
    counted = alerts.filter(has_address(F.col("source_ip"))).withWatermark("alert_time", watermark).groupBy(
        "source_ip", "alert_time", "attack_type").agg(F.count(F.lit(1)).alias("alerts"))
    rows = counted.select("source_ip", F.unix_micros("alert_time").alias("at"), "attack_type", "alerts")
    changes = rows.groupBy("source_ip").transformWithState(IncidentLog(duration_micros(gap)), CHANGES, "Append", "EventTime")
    events = changes.select("source_ip", "opened_at", F.stack(
        F.lit(3), F.lit("OPENED"), "opened_at", "opened_count", F.lit("ESCALATED"), "escalated_at", "escalated_count",
        F.lit("CLOSED"), "closed_at", "closed_count").alias("event", "event_time", "alert_count"))
    return events.filter("alert_count is not null").withColumns(
        {"opened_at": F.timestamp_micros("opened_at"), "event_time": F.timestamp_micros("event_time")})


def start_incident_log(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the stream of :func:`incident_events` to Parquet files at ``path``.

    Only RocksDB can hold an incident together with its timer, so this query
    keeps its state there, whatever the session is set to. A query takes its
    settings when it starts; the session gets its own back at once.
    """
    conf = events.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return live.start_append_query(events, path, checkpoint, trigger)
    finally:
        conf.set(STATE_STORE, before)
