"""Reports and lookups over the stored alert index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import chains, correlate, geo, investigate, reports, risk, sessions
from vigil.sources import tables

UTC = dt.timezone.utc
# Fixed report parameters of the standard dashboard jobs.
REPORT_NOW = dt.datetime(2024, 4, 1, tzinfo=UTC)
SEARCH_TERM = "admin"
SEARCH_FROM = dt.datetime(2024, 3, 15, tzinfo=UTC)
SEARCH_TO = dt.datetime(2024, 3, 16, tzinfo=UTC)


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.alert_store(spark, tables_dir)


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.enrich_geoip(_alerts(spark, tables_dir), tables.ip_ranges(spark, tables_dir))


def attacks_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per attack type, largest first, ten types at most."""
    return reports.attacks_by_type(_alerts(spark, tables_dir), size=10)


def alert_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per UTC hour and attack type."""
    return reports.alert_timeline(_alerts(spark, tables_dir), "1 hour")


def top_source_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest attacking addresses."""
    return reports.top_source_ips(_alerts(spark, tables_dir), k=10)


def recent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest alerts of the hour before the report time."""
    return reports.recent_alerts(_alerts(spark, tables_dir), REPORT_NOW, "1 hour", 10)


def search_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of one day whose message mentions the search term."""
    return reports.search_alerts(_alerts(spark, tables_dir), SEARCH_TERM, SEARCH_FROM, SEARCH_TO)


def processing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly store delay with the exact 95th percentile."""
    return reports.processing_latency(_alerts(spark, tables_dir), "ingested_at", "1 hour", exact=True)


def processing_latency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly store delay with a sketched 95th percentile, for large volumes."""
    return reports.processing_latency(_alerts(spark, tables_dir), "ingested_at", "1 hour", exact=False)


def card_fraud_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-fraud totals per card country and currency."""
    return reports.card_fraud_by_country(_alerts(spark, tables_dir))


def carding_velocity_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card users with at least three fraud alerts in one hour."""
    return reports.carding_velocity_by_user(_alerts(spark, tables_dir), "1 hour", 3)


def top_fraud_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten card users with the most fraud alerts."""
    return reports.top_fraud_users(_alerts(spark, tables_dir), k=10)


def source_ip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per attacking address."""
    return reports.source_ip_profile(_alerts(spark, tables_dir))


def multi_vector_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses seen with several attack types."""
    return reports.multi_vector_sources(_alerts(spark, tables_dir))


def new_source_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that alerted in the last day before the report time and never before."""
    return reports.new_source_ips(_alerts(spark, tables_dir), REPORT_NOW, "1 day")


def distinct_source_ips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct addresses per UTC day and attack type."""
    return reports.distinct_source_ips_approx(_alerts(spark, tables_dir))


def burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At least five SSH failures from one address in one UTC minute."""
    return reports.burst_alerts(_alerts(spark, tables_dir), "SSH_BRUTE_FORCE", "1 minute", None, 5)


def burst_alerts_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At least ten SSH failures from one address in any ten-minute window, sliding by a minute."""
    return reports.burst_alerts(_alerts(spark, tables_dir), "SSH_BRUTE_FORCE", "10 minutes", "1 minute", 10)


def store_replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert documents written twice by a replay, with the copy that is kept."""
    return reports.store_replay_duplicates(_alerts(spark, tables_dir))


def correlate_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log alerts paired with card fraud from the same address within the next hour."""
    return correlate.correlate_feeds(_alerts(spark, tables_dir), "1 hour")


def attack_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-address sessions of alerts split by five-minute quiet gaps."""
    return sessions.attack_sessions(_alerts(spark, tables_dir), "5 minutes")


def attack_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of card-fraud addresses and users."""
    return correlate.attack_campaigns(_alerts(spark, tables_dir))


def enrich_geoip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored alert, located by IP range where it had no location."""
    return _located(spark, tables_dir)


def locate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated latitude and longitude of every stored alert."""
    return geo.locate_alerts(_alerts(spark, tables_dir)).select(
        "doc_id", "geoip.location", "lat", "lon")


def attack_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located alerts per five-degree grid cell."""
    return geo.attack_map(_located(spark, tables_dir), 5)


def geographic_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: alerts, distinct addresses and distinct cities."""
    return geo.geographic_coverage(_located(spark, tables_dir))


def geoip_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why alerts stay unlocated, per attack type and reason."""
    return geo.geoip_misses(_located(spark, tables_dir))


def card_ip_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card alerts whose card country differs from their address's country."""
    return geo.card_ip_country_mismatch(_alerts(spark, tables_dir), tables.ip_ranges(spark, tables_dir))


def alert_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more alerts of a type than in the week before."""
    return investigate.alert_volume_anomalies(_alerts(spark, tables_dir))


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card users whose consecutive alerts lie too far apart for the time between them."""
    return investigate.impossible_travel(_alerts(spark, tables_dir))


def logins_after_brute_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful SSH logins from addresses that had just failed repeatedly."""
    return investigate.logins_after_brute_force(tables.topic_records(spark, tables_dir))


def attack_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that first scan, then try SQL injection, then fail at logins, all within a day."""
    return chains.attack_chains(_alerts(spark, tables_dir))


def account_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close each card user is to known fraud, through shared addresses."""
    return risk.account_risk(_alerts(spark, tables_dir))
