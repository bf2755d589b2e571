"""Fixed schemas for every table the jobs read or write.

Nothing is ever inferred: sources are read with these schemas so that a
malformed file fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

# Message-bus source layout: one landed record per row.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Raw collector input: one received syslog line per row.
SYSLOG_LINE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("peer", T.StringType()),
    T.StructField("transport", T.StringType()),
])

# Address-to-location lookup; bounds are inclusive unsigned 32-bit numbers.
IP_RANGE = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
])

GEOIP = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
])

TRANSACTION = T.StructType([
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Card record carried as JSON on the fraud topic; extra members are ignored.
# Members are read with their JSON type.
CARD_DOCUMENT = T.StructType([
    *[T.StructField(name, T.VariantType()) for name in (
        "transaction_id", "amount", "currency", "country", "city", "ip", "user", "status")],
    T.StructField("geoip", T.StructType([T.StructField("location", T.VariantType())])),
])

# The alert schema produced by detection, in column order.
ALERT_COLUMNS = ["alert_time", "attack_type", "source_ip", "user", "geoip", "transaction", "raw_message"]
ALERT = T.StructType([
    T.StructField("alert_time", T.TimestampType()),
    T.StructField("attack_type", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("geoip", GEOIP),
    T.StructField("transaction", TRANSACTION),
    T.StructField("raw_message", T.StringType()),
])

# The alert index as exported from the store: alerts plus document id and ingestion time.
STORED_ALERT_COLUMNS = ["doc_id"] + ALERT_COLUMNS + ["ingested_at"]
STORED_ALERT = T.StructType(
    [T.StructField("doc_id", T.StringType())]
    + list(ALERT.fields)
    + [T.StructField("ingested_at", T.TimestampType())]
)
