"""Every job with expected-result SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from vigil.plans import alerts, detection, pipelines, sql, streams

CASES = {
    "detect_ssh_failures": (detection.detect_ssh_failures, sql.DETECT_SSH_FAILURES),
    "detect_sql_injection": (detection.detect_sql_injection, sql.DETECT_SQL_INJECTION),
    "detect_xss": (detection.detect_xss, sql.DETECT_XSS),
    "detect_path_traversal": (detection.detect_path_traversal, sql.DETECT_PATH_TRAVERSAL),
    "detect_scanners": (detection.detect_scanners, sql.DETECT_SCANNERS),
    "classify_logs": (detection.classify_logs, sql.CLASSIFY_LOGS),
    "extract_source_ip": (detection.extract_source_ip, sql.EXTRACT_SOURCE_IP),
    "parse_transactions": (detection.parse_transactions, sql.PARSE_TRANSACTIONS),
    "unify_events": (detection.unify_events, sql.UNIFY_EVENTS),
    "detect_alerts": (detection.detect_alerts, sql.DETECT_ALERTS),
    "attacks_by_type_detected": (detection.attacks_by_type_detected, sql.ATTACKS_BY_TYPE_DETECTED),
    "detection_rate": (detection.detection_rate, sql.DETECTION_RATE),
    "topic_throughput": (detection.topic_throughput, sql.TOPIC_THROUGHPUT),
    "alerts_by_host": (detection.alerts_by_host, sql.ALERTS_BY_HOST),
    "signature_overlap": (detection.signature_overlap, sql.SIGNATURE_OVERLAP),
    "attacks_by_type": (alerts.attacks_by_type, sql.ATTACKS_BY_TYPE),
    "alert_timeline": (alerts.alert_timeline, sql.ALERT_TIMELINE),
    "top_source_ips": (alerts.top_source_ips, sql.TOP_SOURCE_IPS),
    "recent_alerts": (alerts.recent_alerts, sql.RECENT_ALERTS),
    "search_alerts": (alerts.search_alerts, sql.SEARCH_ALERTS),
    "processing_latency": (alerts.processing_latency, sql.PROCESSING_LATENCY),
    "card_fraud_by_country": (alerts.card_fraud_by_country, sql.CARD_FRAUD_BY_COUNTRY),
    "carding_velocity_by_user": (alerts.carding_velocity_by_user, sql.CARDING_VELOCITY_BY_USER),
    "top_fraud_users": (alerts.top_fraud_users, sql.TOP_FRAUD_USERS),
    "source_ip_profile": (alerts.source_ip_profile, sql.SOURCE_IP_PROFILE),
    "multi_vector_sources": (alerts.multi_vector_sources, sql.MULTI_VECTOR_SOURCES),
    "new_source_ips": (alerts.new_source_ips, sql.NEW_SOURCE_IPS),
    "burst_alerts": (alerts.burst_alerts, sql.BURST_ALERTS),
    "burst_alerts_sliding": (alerts.burst_alerts_sliding, sql.BURST_ALERTS_SLIDING),
    "store_replay_duplicates": (alerts.store_replay_duplicates, sql.STORE_REPLAY_DUPLICATES),
    "correlate_feeds": (alerts.correlate_feeds, sql.CORRELATE_FEEDS),
    "attack_sessions": (alerts.attack_sessions, sql.ATTACK_SESSIONS),
    "enrich_geoip": (alerts.enrich_geoip, sql.ENRICH_GEOIP),
    "locate_alerts": (alerts.locate_alerts, sql.LOCATE_ALERTS),
    "attack_map": (alerts.attack_map, sql.ATTACK_MAP),
    "geographic_coverage": (alerts.geographic_coverage, sql.GEOGRAPHIC_COVERAGE),
    "geoip_misses": (alerts.geoip_misses, sql.GEOIP_MISSES),
    "card_ip_country_mismatch": (alerts.card_ip_country_mismatch, sql.CARD_IP_COUNTRY_MISMATCH),
    "syslog_to_envelope": (pipelines.syslog_to_envelope, sql.SYSLOG_TO_ENVELOPE),
    "ingest_syslog_lines": (pipelines.ingest_syslog_lines, sql.INGEST_SYSLOG_LINES),
    "syslog_lines_to_alerts": (pipelines.syslog_lines_to_alerts, sql.SYSLOG_LINES_TO_ALERTS),
    "dedupe_replayed_records": (pipelines.dedupe_replayed_records, sql.DEDUPE_REPLAYED_RECORDS),
    "validate_topic_records": (pipelines.validate_topic_records, sql.VALIDATE_TOPIC_RECORDS),
    "quarantine_card_records": (pipelines.quarantine_card_records, sql.QUARANTINE_CARD_RECORDS),
    "late_records": (pipelines.late_records, sql.LATE_RECORDS),
    "detect_and_locate_alerts": (pipelines.detect_and_locate_alerts, sql.DETECT_AND_LOCATE_ALERTS),
    "upsert_alerts_by_position": (pipelines.upsert_alerts_by_position, sql.UPSERT_ALERTS_BY_POSITION),
    "backfill_alert_days": (pipelines.backfill_alert_days, sql.BACKFILL_ALERT_DAYS),
    "alert_volume_anomalies": (alerts.alert_volume_anomalies, sql.ALERT_VOLUME_ANOMALIES),
    "impossible_travel": (alerts.impossible_travel, sql.IMPOSSIBLE_TRAVEL),
    "logins_after_brute_force": (alerts.logins_after_brute_force, sql.LOGINS_AFTER_BRUTE_FORCE),
    "attacks_by_type_stream": (streams.attacks_by_type_stream, sql.ATTACKS_BY_TYPE),
    "alert_timeline_stream": (streams.alert_timeline_stream, sql.ALERT_TIMELINE),
    "top_source_ips_stream": (streams.top_source_ips_stream, sql.TOP_SOURCE_IPS),
    "correlate_feeds_stream": (streams.correlate_feeds_stream, sql.CORRELATE_FEEDS),
    "enrich_geoip_stream": (streams.enrich_geoip_stream, sql.ENRICH_GEOIP),
    "detection_rate_stream": (streams.detection_rate_stream, sql.DETECTION_RATE),
    "topic_throughput_stream": (streams.topic_throughput_stream, sql.TOPIC_THROUGHPUT),
    "ingest_syslog_stream": (streams.ingest_syslog_stream, sql.INGEST_SYSLOG_LINES),
    "run_detection_stream": (streams.run_detection_stream, sql.DETECT_ALERTS),
}

STREAMS = {name for name in CASES if name.endswith("_stream")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(CASES) - STREAMS))
def test_batch_job_matches_sql(spark, data_root, name, scale):
    job, expected_sql = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables_dir), tables_dir, expected_sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_final_state_matches_sql(spark, data_root, name, scale):
    job, expected_sql = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables_dir), tables_dir, expected_sql)


@pytest.mark.parametrize("name", ["alert_timeline", "burst_alerts", "attack_sessions", "processing_latency",
                                  "backfill_alert_days", "new_source_ips", "late_records", "detection_rate"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    job, expected_sql = CASES[name]
    tables_dir = f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(job(spark, tables_dir), tables_dir, expected_sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
