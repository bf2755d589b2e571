"""SQL, in DuckDB's dialect, stating the expected result of the jobs whose results SQL can state.

The test suite runs each statement over the same Parquet tables (registered
as views under their table names) and compares the rows with the Spark job.
The regular expressions spell ``\\s`` as an explicit ASCII class because the
two engines' regex libraries disagree on vertical tab.
"""

# Records decoded, labelled by the five signatures in priority order, with card fields.
_UNIFIED_TEMPLATE = r"""
WITH decoded AS (
    SELECT topic, "partition", "offset", key, "timestamp" AS kafka_ts, decode(value) AS payload
    FROM __SOURCE__
),
labelled AS (
    SELECT *,
        CASE WHEN topic = 'syslogs' THEN
            CASE WHEN regexp_matches(payload, 'Failed password|authentication failure') THEN 'SSH_BRUTE_FORCE'
                 WHEN regexp_matches(payload, '(?i)UNION[\t\n\x0B\f\r ]+SELECT|'' OR ''1''=''1|sleep\(\d+\)') THEN 'SQL_INJECTION'
                 WHEN regexp_matches(payload, '(?i)<script>|javascript:|onerror=') THEN 'XSS_ATTACK'
                 WHEN regexp_matches(payload, '\.\./\.\./|/etc/passwd') THEN 'PATH_TRAVERSAL'
                 WHEN regexp_matches(payload, '(?i)nmap|masscan|dirbuster') THEN 'SCANNER_TOOL'
                 ELSE 'NORMAL_TRAFFIC' END
             WHEN topic = 'fraud_alerts' THEN 'CARDING_FRAUD' END AS attack_type,
        coalesce(topic = 'fraud_alerts'
            AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS is_card
    FROM decoded
),
cardtext AS (
    SELECT *, CASE WHEN is_card THEN payload END AS card_json FROM labelled
),
carded AS (
    SELECT *,
        json_extract_string(card_json, '$.transaction_id') AS c_transaction_id,
        CASE WHEN json_type(card_json, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(json_extract_string(card_json, '$.amount') AS DOUBLE) END AS c_amount,
        json_extract_string(card_json, '$.currency') AS c_currency,
        json_extract_string(card_json, '$.country') AS c_country,
        json_extract_string(card_json, '$.city') AS c_city,
        json_extract_string(card_json, '$.ip') AS c_ip,
        json_extract_string(card_json, '$.user') AS c_user,
        json_extract_string(card_json, '$.status') AS c_status,
        json_extract_string(card_json, '$.geoip.location') AS c_location,
        regexp_extract(payload, '(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})', 1) AS payload_ip
    FROM cardtext
),
events AS (
    SELECT topic, "partition", "offset", kafka_ts,
        coalesce(kafka_ts, now()) AS alert_time,
        attack_type,
        coalesce(c_ip, payload_ip) AS source_ip,
        coalesce(c_user, 'unknown') AS "user",
        {'location': c_location, 'country_name': c_country, 'city_name': c_city} AS geoip,
        {'amount': c_amount, 'currency': c_currency, 'id': c_transaction_id, 'status': c_status} AS "transaction",
        payload AS raw_message
    FROM carded
)
"""



def unified(source: str = "topic_records") -> str:
    """The labelled-events CTE chain over an envelope relation ``source``."""
    return _UNIFIED_TEMPLATE.replace("__SOURCE__", source)


UNIFIED = unified()

ALERT_SELECT = """alert_time, attack_type, source_ip, "user", geoip, "transaction", raw_message"""

DETECT_ALERTS = UNIFIED + f"""
SELECT {ALERT_SELECT} FROM events
WHERE attack_type IS NOT NULL AND attack_type <> 'NORMAL_TRAFFIC'
"""

UNIFY_EVENTS = UNIFIED + f"SELECT {ALERT_SELECT} FROM events"

CLASSIFY_LOGS = UNIFIED + """
SELECT topic, kafka_ts, payload,
       CASE WHEN topic = 'syslogs' THEN attack_type END AS attack_type
FROM labelled
"""


def _detect(pattern: str) -> str:
    return UNIFIED + f"""
SELECT topic, kafka_ts, payload FROM decoded
WHERE topic = 'syslogs' AND regexp_matches(payload, '{pattern}')
"""


DETECT_SSH_FAILURES = _detect("Failed password|authentication failure")
DETECT_SQL_INJECTION = _detect(r"(?i)UNION[\t\n\x0B\f\r ]+SELECT|'' OR ''1''=''1|sleep\(\d+\)")
DETECT_XSS = _detect("(?i)<script>|javascript:|onerror=")
DETECT_PATH_TRAVERSAL = _detect(r"\.\./\.\./|/etc/passwd")
DETECT_SCANNERS = _detect("(?i)nmap|masscan|dirbuster")

EXTRACT_SOURCE_IP = UNIFIED + """
SELECT topic, "partition", "offset", payload, payload_ip AS source_ip FROM carded
"""

PARSE_TRANSACTIONS = UNIFIED + """
SELECT topic, "partition", "offset", c_transaction_id AS transaction_id, c_amount AS amount,
       c_currency AS currency, c_country AS country, c_city AS city, c_ip AS ip, c_user AS "user",
       c_status AS status, c_location AS location
FROM carded
"""

ATTACKS_BY_TYPE_DETECTED = DETECT_ALERTS.replace(
    f"SELECT {ALERT_SELECT} FROM events", "SELECT attack_type, count(*) AS alert_count FROM events"
) + " GROUP BY attack_type ORDER BY alert_count DESC, attack_type LIMIT 10"

DETECTION_RATE = UNIFIED + """
SELECT time_bucket(INTERVAL 1 HOUR, kafka_ts) AS window_start,
       count(*) AS event_count,
       count(*) FILTER (WHERE attack_type <> 'NORMAL_TRAFFIC') AS alert_count,
       (count(*) FILTER (WHERE attack_type <> 'NORMAL_TRAFFIC')) / count(*) AS alert_ratio
FROM labelled
WHERE attack_type IS NOT NULL AND kafka_ts IS NOT NULL
GROUP BY 1
"""

TOPIC_THROUGHPUT = """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, topic,
       count(*) AS message_count, count(*) / 3600.0 AS messages_per_second
FROM topic_records WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

ALERTS_BY_HOST = UNIFIED + """
SELECT decode(key) AS host, count(*) AS message_count,
       count(*) FILTER (WHERE attack_type <> 'NORMAL_TRAFFIC') AS alert_count
FROM labelled WHERE topic = 'syslogs' AND key IS NOT NULL
GROUP BY 1
"""

SIGNATURE_OVERLAP = UNIFIED + r"""
, matched AS (
    SELECT list_filter([
        CASE WHEN regexp_matches(payload, 'Failed password|authentication failure') THEN 'SSH_BRUTE_FORCE' END,
        CASE WHEN regexp_matches(payload, '(?i)UNION[\t\n\x0B\f\r ]+SELECT|'' OR ''1''=''1|sleep\(\d+\)') THEN 'SQL_INJECTION' END,
        CASE WHEN regexp_matches(payload, '(?i)<script>|javascript:|onerror=') THEN 'XSS_ATTACK' END,
        CASE WHEN regexp_matches(payload, '\.\./\.\./|/etc/passwd') THEN 'PATH_TRAVERSAL' END,
        CASE WHEN regexp_matches(payload, '(?i)nmap|masscan|dirbuster') THEN 'SCANNER_TOOL' END
    ], lambda x: x IS NOT NULL) AS matched
    FROM decoded WHERE topic = 'syslogs' AND payload IS NOT NULL
)
SELECT matched, count(*) AS record_count FROM matched WHERE len(matched) > 0 GROUP BY matched
"""

# --- Time and address helpers (UTC, independent of the DuckDB time zone) ---


def _bucket(col: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({col}) / {seconds * 1_000_000}) * {seconds})"


def _utc_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def _ip_number(col: str) -> str:
    octet = [f"CAST(regexp_extract({col}, '{_QUAD}', {i}) AS BIGINT)" for i in range(1, 5)]
    return (f"CASE WHEN regexp_matches({col}, '{_QUAD}') AND {octet[0]} <= 255 AND {octet[1]} <= 255 "
            f"AND {octet[2]} <= 255 AND {octet[3]} <= 255 "
            f"THEN {octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]} END")


_WS = r"[\t\n\x0B\f\r ]"
_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_POINT = rf"^{_WS}*({_NUM}){_WS}*,{_WS}*({_NUM}){_WS}*$"


def _lat(col: str) -> str:
    lat = f"TRY_CAST(regexp_extract({col}, '{_POINT}', 1) AS DOUBLE)"
    lon = f"TRY_CAST(regexp_extract({col}, '{_POINT}', 2) AS DOUBLE)"
    valid = f"regexp_matches({col}, '{_POINT}') AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    return f"CASE WHEN {valid} THEN {lat} END", f"CASE WHEN {valid} THEN {lon} END"


_HAS_IP = "source_ip IS NOT NULL AND source_ip <> ''"
_STORED = """doc_id, alert_time, attack_type, source_ip, "user", geoip, "transaction", raw_message, ingested_at"""

# --- Reports over the stored alerts ---

ATTACKS_BY_TYPE = """
SELECT attack_type, count(*) AS alert_count FROM alert_store
GROUP BY attack_type ORDER BY alert_count DESC, attack_type LIMIT 10
"""

ALERT_TIMELINE = f"""
SELECT {_bucket('alert_time', 3600)} AS window_start, attack_type, count(*) AS alert_count
FROM alert_store GROUP BY 1, 2
"""

TOP_SOURCE_IPS = f"""
SELECT source_ip, count(*) AS alert_count FROM alert_store WHERE {_HAS_IP}
GROUP BY source_ip ORDER BY alert_count DESC, source_ip LIMIT 10
"""

RECENT_ALERTS = f"""
SELECT {_STORED} FROM alert_store
WHERE alert_time >= TIMESTAMPTZ '2024-03-31 23:00:00+00'
ORDER BY alert_time DESC, raw_message ASC NULLS LAST, doc_id LIMIT 10
"""

SEARCH_ALERTS = f"""
SELECT {_STORED} FROM alert_store
WHERE alert_time >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND alert_time < TIMESTAMPTZ '2024-03-16 00:00:00+00'
  AND contains(lower(raw_message), 'admin')
"""

PROCESSING_LATENCY = f"""
SELECT {_bucket('alert_time', 3600)} AS window_start, count(*) AS alert_count,
       avg(lat) AS avg_ms, quantile_cont(lat, 0.95) AS p95_ms, max(lat) AS max_ms
FROM (SELECT alert_time, (epoch_us(ingested_at) - epoch_us(alert_time)) / 1000.0 AS lat FROM alert_store)
GROUP BY 1
"""

CARD_FRAUD_BY_COUNTRY = """
SELECT geoip.country_name AS country_name, "transaction".currency AS currency, count(*) AS alert_count,
       count(*) FILTER (WHERE "transaction".status = 'DECLINED') AS declined_count,
       sum("transaction".amount) AS total_amount, avg("transaction".amount) AS avg_amount,
       count(DISTINCT "user") AS distinct_users
FROM alert_store WHERE attack_type = 'CARDING_FRAUD' AND geoip.country_name IS NOT NULL
GROUP BY 1, 2
"""

CARDING_VELOCITY_BY_USER = f"""
SELECT {_bucket('alert_time', 3600)} AS window_start, "user", count(*) AS alert_count,
       sum("transaction".amount) AS total_amount,
       count(DISTINCT CASE WHEN {_HAS_IP} THEN source_ip END) AS distinct_ips
FROM alert_store WHERE attack_type = 'CARDING_FRAUD' AND "user" <> 'unknown'
GROUP BY 1, 2 HAVING count(*) >= 3
"""

TOP_FRAUD_USERS = f"""
SELECT "user", count(*) AS alert_count, sum("transaction".amount) AS total_amount,
       count(DISTINCT CASE WHEN {_HAS_IP} THEN source_ip END) AS distinct_ips
FROM alert_store WHERE attack_type = 'CARDING_FRAUD' AND "user" <> 'unknown'
GROUP BY 1 ORDER BY alert_count DESC, "user" LIMIT 10
"""

SOURCE_IP_PROFILE = f"""
SELECT source_ip, min(alert_time) AS first_seen, max(alert_time) AS last_seen, count(*) AS alert_count,
       count(DISTINCT attack_type) AS type_count,
       count(*) FILTER (WHERE attack_type = 'CARDING_FRAUD') AS card_count,
       count(DISTINCT CASE WHEN "user" <> 'unknown' THEN "user" END) AS user_count
FROM alert_store WHERE {_HAS_IP} GROUP BY source_ip
"""

MULTI_VECTOR_SOURCES = f"""
SELECT source_ip, list_sort(list(DISTINCT attack_type)) AS attack_types, count(*) AS alert_count,
       list_contains(list(DISTINCT attack_type), 'CARDING_FRAUD') AS has_card
FROM alert_store WHERE {_HAS_IP} GROUP BY source_ip HAVING count(DISTINCT attack_type) >= 2
"""

NEW_SOURCE_IPS = f"""
SELECT source_ip, min(alert_time) AS first_seen, count(*) AS alert_count
FROM alert_store WHERE {_HAS_IP} AND alert_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY source_ip HAVING min(alert_time) >= TIMESTAMPTZ '2024-03-31 00:00:00+00'
"""

BURST_ALERTS = f"""
SELECT {_bucket('alert_time', 60)} AS window_start, source_ip, count(*) AS alert_count
FROM alert_store WHERE attack_type = 'SSH_BRUTE_FORCE' AND {_HAS_IP}
GROUP BY 1, 2 HAVING count(*) >= 5
"""

BURST_ALERTS_SLIDING = f"""
SELECT to_timestamp((floor(epoch_us(alert_time) / 60000000) - k) * 60) AS window_start, source_ip,
       count(*) AS alert_count
FROM (SELECT alert_time, source_ip, unnest(range(10)) AS k FROM alert_store
      WHERE attack_type = 'SSH_BRUTE_FORCE' AND {_HAS_IP})
GROUP BY 1, 2 HAVING count(*) >= 10
"""

STORE_REPLAY_DUPLICATES = """
SELECT doc_id, kept_doc_id, (epoch_us(ingested_at) - epoch_us(kept_at)) / 1e6 AS delay_seconds FROM (
    SELECT doc_id, ingested_at,
        row_number() OVER w AS rn, first_value(doc_id) OVER w AS kept_doc_id, first_value(ingested_at) OVER w AS kept_at
    FROM alert_store
    WINDOW w AS (PARTITION BY alert_time, attack_type, source_ip, "user", geoip, "transaction", raw_message
                 ORDER BY ingested_at, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE rn > 1
"""

CORRELATE_FEEDS = f"""
SELECT l.source_ip, l.attack_type, l.alert_time AS log_ts, c.alert_time AS fraud_ts,
       c."transaction".id AS transaction_id, c."transaction".amount AS amount,
       l.doc_id AS log_doc_id, c.doc_id AS fraud_doc_id
FROM (SELECT * FROM alert_store WHERE attack_type <> 'CARDING_FRAUD' AND {_HAS_IP}) l
JOIN (SELECT * FROM alert_store WHERE attack_type = 'CARDING_FRAUD' AND {_HAS_IP}) c
  ON l.source_ip = c.source_ip AND c.alert_time >= l.alert_time
 AND c.alert_time <= l.alert_time + INTERVAL 1 HOUR
"""

ATTACK_SESSIONS = f"""
WITH ordered AS (
    SELECT source_ip, alert_time, attack_type,
           lag(alert_time) OVER (PARTITION BY source_ip ORDER BY alert_time) AS prev
    FROM alert_store WHERE {_HAS_IP}
), flagged AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR alert_time - prev > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_ip ORDER BY alert_time ROWS UNBOUNDED PRECEDING) AS sid
    FROM ordered
)
SELECT source_ip, min(alert_time) AS session_start, max(alert_time) AS session_end, count(*) AS alert_count,
       list_sort(list(DISTINCT attack_type)) AS attack_types
FROM flagged GROUP BY source_ip, sid
"""

_LAT, _LON = _lat("geoip.location")

LOCATE_ALERTS = f"""
SELECT doc_id, geoip.location AS location, {_LAT} AS lat, {_LON} AS lon FROM alert_store
"""

ENRICH_GEOIP = f"""
WITH keyed AS (
    SELECT *, CASE WHEN geoip.location IS NULL AND geoip.country_name IS NULL AND geoip.city_name IS NULL
                   THEN {_ip_number('source_ip')} END AS ipnum
    FROM alert_store
)
SELECT doc_id, alert_time, attack_type, source_ip, "user",
       CASE WHEN r.ip_start IS NOT NULL
            THEN {{'location': r.location, 'country_name': r.country_name, 'city_name': r.city_name}}
            ELSE geoip END AS geoip,
       "transaction", raw_message, ingested_at
FROM keyed k LEFT JOIN ip_ranges r ON k.ipnum BETWEEN r.ip_start AND r.ip_end
"""

_LOCATED = f"located AS ({ENRICH_GEOIP})"

ATTACK_MAP = f"""
WITH {_LOCATED}, pts AS (SELECT {_LAT} AS lat, {_LON} AS lon FROM located)
SELECT CAST(floor(lat / 5) AS BIGINT) AS lat_cell, CAST(floor(lon / 5) AS BIGINT) AS lon_cell,
       count(*) AS alert_count
FROM pts WHERE lat IS NOT NULL GROUP BY 1, 2
"""

GEOGRAPHIC_COVERAGE = f"""
WITH {_LOCATED}
SELECT geoip.country_name AS country_name, count(*) AS alert_count,
       count(DISTINCT CASE WHEN {_HAS_IP} THEN source_ip END) AS distinct_ips,
       count(DISTINCT geoip.city_name) AS distinct_cities
FROM located WHERE geoip.country_name IS NOT NULL GROUP BY 1
"""

GEOIP_MISSES = f"""
WITH {_LOCATED}, missing AS (
    SELECT attack_type, source_ip, {_ip_number('source_ip')} AS n FROM located
    WHERE geoip.location IS NULL AND geoip.country_name IS NULL AND geoip.city_name IS NULL
)
SELECT attack_type,
       CASE WHEN source_ip IS NULL OR source_ip = '' THEN 'no_address'
            WHEN n IS NULL THEN 'invalid_address'
            WHEN n BETWEEN 167772160 AND 184549375 OR n BETWEEN 2886729728 AND 2887778303
              OR n BETWEEN 3232235520 AND 3232301055 OR n BETWEEN 2130706432 AND 2147483647
            THEN 'private_address' ELSE 'no_range' END AS reason,
       count(*) AS alert_count
FROM missing GROUP BY 1, 2
"""

CARD_IP_COUNTRY_MISMATCH = f"""
SELECT a.doc_id, a.source_ip, a.geoip.country_name AS card_country, r.country_name AS ip_country
FROM (SELECT *, {_ip_number('source_ip')} AS n FROM alert_store
      WHERE attack_type = 'CARDING_FRAUD' AND geoip.country_name IS NOT NULL) a
JOIN ip_ranges r ON a.n BETWEEN r.ip_start AND r.ip_end
WHERE a.geoip.country_name <> r.country_name
"""

# --- Collector reshaping ---

_HEADER = (r"^(?:<\d{1,3}>)?([A-Z][a-z]{2} [ 0-9][0-9] \d\d:\d\d:\d\d) ([^\t\n\x0B\f\r ]+) "
           r"([^\t\n\x0B\f\r \[:]+)(?:\[(\d+)\])?: ?((?s:.*))$")

ENVELOPE_FROM_LINES = f"""
SELECT 'syslogs' AS topic,
       CASE WHEN regexp_matches(value, '{_HEADER}') THEN encode(regexp_extract(value, '{_HEADER}', 2)) END AS key,
       encode(CASE WHEN regexp_matches(value, '{_HEADER}')
                   THEN concat_ws(' ', regexp_extract(value, '{_HEADER}', 1), regexp_extract(value, '{_HEADER}', 2),
                                  regexp_extract(value, '{_HEADER}', 3), regexp_extract(value, '{_HEADER}', 4),
                                  regexp_extract(value, '{_HEADER}', 5))
                   ELSE value END) AS value,
       received_at AS "timestamp"
FROM syslog_lines
"""

SYSLOG_TO_ENVELOPE = ENVELOPE_FROM_LINES
INGEST_SYSLOG_LINES = ENVELOPE_FROM_LINES

SYSLOG_LINES_TO_ALERTS = unified(
    f"(SELECT topic, key, value, \"timestamp\", NULL::INTEGER AS \"partition\", NULL::BIGINT AS \"offset\" "
    f"FROM ({ENVELOPE_FROM_LINES}))"
) + f"""
SELECT {ALERT_SELECT} FROM events WHERE attack_type IS NOT NULL AND attack_type <> 'NORMAL_TRAFFIC'
"""

# --- Landed-record quality ---

DEDUPE_REPLAYED_RECORDS = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM topic_records
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

VALIDATE_TOPIC_RECORDS = rf"""
SELECT topic, "partition", "offset", 'unknown_topic' AS problem FROM topic_records
WHERE topic IS NULL OR topic NOT IN ('syslogs', 'fraud_alerts')
UNION ALL SELECT topic, "partition", "offset", 'null_value' FROM topic_records WHERE value IS NULL
UNION ALL SELECT topic, "partition", "offset", 'blank_value' FROM topic_records
    WHERE value IS NOT NULL AND regexp_matches(decode(value), '^{_WS}*$')
UNION ALL SELECT topic, "partition", "offset", 'null_timestamp' FROM topic_records WHERE "timestamp" IS NULL
UNION ALL SELECT topic, "partition", "offset", 'replayed' FROM (
    SELECT topic, "partition", "offset",
           row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM topic_records
) WHERE rn > 1
"""

_CARD_LAT, _ = _lat("loc")

QUARANTINE_CARD_RECORDS = f"""
WITH cards AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS payload FROM topic_records
    WHERE topic = 'fraud_alerts'
), valid AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM cards
), judged AS (
    SELECT *,
        CASE WHEN payload IS NULL THEN 'null_payload'
             WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_json'
             WHEN coalesce(json_type(doc, '$.ip'), '') <> 'VARCHAR' THEN 'missing_ip'
             WHEN coalesce(json_type(doc, '$.amount'), '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                 THEN 'bad_amount'
             ELSE NULL END AS early
    FROM valid
), located AS (
    SELECT *, json_extract_string(CASE WHEN early IS NULL THEN doc END, '$.geoip.location') AS loc FROM judged
)
SELECT "partition", "offset", "timestamp",
       coalesce(early, CASE WHEN ({_CARD_LAT}) IS NULL THEN 'bad_location' END) AS reason, payload
FROM located
WHERE coalesce(early, CASE WHEN ({_CARD_LAT}) IS NULL THEN 'bad_location' END) IS NOT NULL
"""

LATE_RECORDS = """
SELECT topic, "partition", "offset", "timestamp", (epoch_us(m) - epoch_us("timestamp")) / 1e6 AS behind_seconds
FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM topic_records
) WHERE "timestamp" IS NOT NULL AND m IS NOT NULL AND "timestamp" < m - INTERVAL 10 MINUTE
"""

# --- Detection written to tables ---

UPSERT_ALERTS_BY_POSITION = UNIFIED + f"""
SELECT topic, "partition", "offset", {ALERT_SELECT} FROM events
WHERE attack_type IS NOT NULL AND attack_type <> 'NORMAL_TRAFFIC'
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

BACKFILL_ALERT_DAYS = UNIFIED + f"""
SELECT {ALERT_SELECT}, {_utc_date('alert_time')} AS event_date FROM events
WHERE attack_type IS NOT NULL AND attack_type <> 'NORMAL_TRAFFIC' AND kafka_ts IS NOT NULL
  AND {_utc_date('alert_time')} BETWEEN DATE '2024-03-10' AND DATE '2024-03-12'
"""

DETECT_AND_LOCATE_ALERTS = UNIFIED + f"""
, alerts AS (
    SELECT {ALERT_SELECT},
           CASE WHEN geoip.location IS NULL AND geoip.country_name IS NULL AND geoip.city_name IS NULL
                THEN {_ip_number('source_ip')} END AS ipnum
    FROM events WHERE attack_type IS NOT NULL AND attack_type <> 'NORMAL_TRAFFIC'
)
SELECT alert_time, attack_type, source_ip, "user",
       CASE WHEN r.ip_start IS NOT NULL
            THEN {{'location': r.location, 'country_name': r.country_name, 'city_name': r.city_name}}
            ELSE geoip END AS geoip,
       "transaction", raw_message
FROM alerts a LEFT JOIN ip_ranges r ON a.ipnum BETWEEN r.ip_start AND r.ip_end
"""

ALERT_VOLUME_ANOMALIES = """
WITH span AS (
    SELECT date_trunc('hour', min(alert_time)) AS lo, date_trunc('hour', max(alert_time)) AS hi FROM alert_store
), hours AS (
    SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM span
), counts AS (
    SELECT h, t.attack_type, count(a.doc_id) AS n
    FROM hours CROSS JOIN (SELECT DISTINCT attack_type FROM alert_store) t
    LEFT JOIN alert_store a ON date_trunc('hour', a.alert_time) = h AND a.attack_type = t.attack_type
    GROUP BY h, t.attack_type
), judged AS (
    SELECT *, avg(n) OVER w AS mean, stddev_pop(n) OVER w AS dev, count(*) OVER w AS before
    FROM counts WINDOW w AS (PARTITION BY attack_type ORDER BY h ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT h AS window_start, attack_type, n AS alert_count, mean AS baseline_mean, dev AS baseline_stddev
FROM judged WHERE before = 168 AND n > mean + 3 * dev
"""

IMPOSSIBLE_TRAVEL = f"""
WITH pts AS (
    SELECT doc_id, "user", alert_time, {_LAT} AS lat, {_LON} AS lon FROM alert_store
    WHERE attack_type = 'CARDING_FRAUD' AND "user" <> 'unknown'
), pairs AS (
    SELECT doc_id, "user", lag(doc_id) OVER w AS previous_doc_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
             + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2)))) AS km,
           (epoch_us(alert_time) - epoch_us(lag(alert_time) OVER w)) / 3.6e9 AS hours
    FROM pts WHERE lat IS NOT NULL
    WINDOW w AS (PARTITION BY "user" ORDER BY alert_time, doc_id)
)
SELECT doc_id, previous_doc_id, "user", km AS distance_km, hours
FROM pairs WHERE previous_doc_id IS NOT NULL AND km >= 700 AND km > 900 * hours
"""

_LOGIN = r"(Failed|Accepted) [^ \t\n\x0B\f\r]+ for (?:invalid user )?([^ \t\n\x0B\f\r]+) from ([^ \t\n\x0B\f\r]+)"

LOGINS_AFTER_BRUTE_FORCE = f"""
WITH logs AS (
    SELECT DISTINCT "partition", "offset", "timestamp" AS t, decode("value") AS v FROM topic_records
    WHERE topic = 'syslogs' AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
), logins AS (
    SELECT "partition", "offset", t, regexp_extract(v, '{_LOGIN}', 1) AS outcome,
           regexp_extract(v, '{_LOGIN}', 2) AS account, regexp_extract(v, '{_LOGIN}', 3) AS source_ip
    FROM logs WHERE regexp_matches(v, '{_LOGIN}')
)
SELECT o."partition", o."offset", o.t AS login_ts, o.source_ip, o.account, count(*) AS failed_count,
       count(DISTINCT f.account) AS accounts_tried, bool_or(f.account = o.account) AS same_account
FROM logins o JOIN logins f ON f.source_ip = o.source_ip AND f.t < o.t AND f.t >= o.t - INTERVAL 1 HOUR
WHERE o.outcome = 'Accepted' AND f.outcome = 'Failed'
GROUP BY ALL HAVING count(*) >= 5
"""
