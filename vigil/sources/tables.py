"""Read the landed tables with fixed schemas, as static tables or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.schemas import IP_RANGE, STORED_ALERT, SYSLOG_LINE, TOPIC_RECORD

SCHEMAS = {
    "topic_records": TOPIC_RECORD,
    "syslog_lines": SYSLOG_LINE,
    "ip_ranges": IP_RANGE,
    "alert_store": STORED_ALERT,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files at ``path`` as a stream with the fixed schema of ``name``.

    ``path`` may be a folder or a single file. New files landing under a
    folder are picked up by later micro-batches; the checkpoint of the
    consuming query records which files were processed.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(spark, path):
        path = exact_glob(path)
    return reader.parquet(path)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder of files."""
    path = path.rstrip("/")
    files = spark.read.format("parquet").schema(TOPIC_RECORD).load(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rsplit("/", 1)[-1])


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``: the file stream source takes a single file only as a glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def syslog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "syslog_lines")


def ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_ranges")


def alert_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_store")


def read_topics(
    spark: SparkSession,
    topics: list[str],
    source_format: str = "parquet",
    options: dict | None = None,
    streaming: bool = False,
    path: str | None = None,
) -> DataFrame:
    """Read several topics as one envelope table (key, value, topic, timestamp, ...).

    ``parquet``: landed records at ``path`` with the fixed topic-record schema,
    keeping the listed topics (pushed down to the scan). ``kafka``: a
    subscription to the listed topics; streams start at ``latest`` unless
    ``options`` say otherwise, and ``minPartitions`` / ``maxOffsetsPerTrigger``
    pass through ``options`` for parallelism and back-pressure.
    """
    options = dict(options or {})
    if source_format == "kafka":
        options.setdefault("subscribe", ",".join(topics))
        if streaming:
            options.setdefault("startingOffsets", "latest")
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka")
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()
    if path is None:
        raise ValueError("a file source needs a path")
    if streaming:
        records = stream_table(spark, path, "topic_records", options.get("maxFilesPerTrigger"))
    else:
        records = spark.read.schema(TOPIC_RECORD).parquet(path)
    return records.filter(F.col("topic").isin(*topics))
