"""Collector reshaping: raw syslog lines into ``syslogs`` topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.binding import let
from vigil.signatures import LOG_TOPIC

# RFC 3164 header, matched against the whole line: optional <PRI>, then
# DATE HOST PROGRAM[PID]: MSG. The message keeps every byte, line breaks included.
SYSLOG_HEADER = (
    r"(?s)^(?:<\d{1,3}>)?([A-Z][a-z]{2} [ 0-9][0-9] \d\d:\d\d:\d\d) (\S+) ([^\s\[:]+)(?:\[(\d+)\])?: ?(.*)\z"
)


def syslog_to_envelope(lines: DataFrame, line_col: str = "value", received_at: str = "received_at") -> DataFrame:
    """Reshape lines into envelope rows ``topic, key, value, timestamp``.

    With a header: key = HOST, value = ``DATE HOST PROGRAM PID MSG`` joined by
    single spaces (PID empty when absent). Without one (RFC 5424, bare text,
    empty lines, marks): key null, value = the whole line. A host written as an
    IP address is kept as given, so detection may later take it for the source.
    """
    line = F.col(line_col)
    # One regex pass rewrites a header line to DATE (always 15 characters) followed
    # directly by "HOST PROGRAM PID MSG"; a line without a header comes back unchanged,
    # and a rewritten line always differs from its input.
    rewritten = F.regexp_replace(line, SYSLOG_HEADER, "$1$2 $3 $4 $5")

    def reshape(r):
        has_header = r != line
        rest = F.substring(r, 16, 1 << 30)
        host = F.substring_index(rest, " ", 1)
        value = F.when(has_header, F.concat(F.substring(r, 1, 15), F.lit(" "), rest)).otherwise(line)
        return F.struct(F.when(has_header, F.encode(host, "UTF-8")).alias("key"),
                        F.encode(value, "UTF-8").alias("value"))

    # The struct is projected once, then split, so the regex runs once per line.
    return lines.select(
        F.lit(LOG_TOPIC).alias("topic"),
        let(rewritten, reshape).alias("_shaped"),
        F.col(received_at).alias("timestamp"),
    ).select("topic", "_shaped.key", "_shaped.value", "timestamp")
