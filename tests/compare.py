"""Row comparison between Spark results and DuckDB queries stating the expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("topic_records", "syslog_lines", "ip_ranges", "alert_store")
# Times after this come from the run's clock (records without a time) and are not compared.
PROCESSING_TIME_AFTER = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        aware = value if value.tzinfo else value.astimezone()
        if aware >= PROCESSING_TIME_AFTER:
            return "<now>"
        return round(aware.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.sql(sql).fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3) if isinstance(v, float) else v)) for v in row)


def same_rows(got_rows, want_rows, digits: int = 6) -> tuple[bool, str]:
    """Equal as multisets; floats equal when rounded, or else within a relative 1e-9."""
    got, want = normalize(got_rows, digits), normalize(want_rows, digits)
    if got == want:
        return True, ""
    loose_got = sorted(normalize(got_rows, 15).elements(), key=_sort_key)
    loose_want = sorted(normalize(want_rows, 15).elements(), key=_sort_key)
    if len(loose_got) == len(loose_want) and all(_close(a, b) for a, b in zip(loose_got, loose_want)):
        return True, ""
    missing, extra = want - got, got - want
    return False, (f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
                   f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6) -> None:
    ok, message = same_rows(spark_df.collect(), duckdb_rows(tables_dir, sql), digits)
    assert ok, message
