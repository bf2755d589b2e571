"""Merge the small files of an alert table into few per day, beside a running stream.

The files that a stream wrote are never touched. A compaction writes larger
files into the hidden folder ``_compacted`` of the table and then commits one
list of the files that they replace. :func:`live_files` applies the lists, so

* rows appended during a run stay visible: their files are in no list;
* an interrupted run changes nothing: files without a committed list do not count.

Replaced files can be removed by the storage's retention rules once no reader
needs them. Run one compaction of a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vigil.sources.sinks import with_event_date

TARGET_SIZE = 128 * 1024 * 1024
REPLACED = T.StructType([T.StructField("path", T.StringType()), T.StructField("run", T.StringType())])


def data_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """``event_date, path, length`` of the Parquet files below ``folder``, from the listing alone; None if it is missing."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    try:
        files = reader.load(folder)
    except AnalysisException:
        return None
    day = F.regexp_extract("path", r"/event_date=([^/]+)/[^/]*$", 1)
    return files.select(F.try_to_date(day, "yyyy-MM-dd").alias("event_date"), "path", "length")


def live_files(spark: SparkSession, table: str) -> DataFrame:
    """The files that hold the table's rows now, each row once: ``event_date, path, length``."""
    files = data_files(spark, table)
    merged = data_files(spark, f"{table}/_compacted/files")
    try:
        replaced = spark.read.schema(REPLACED).option("recursiveFileLookup", "true").parquet(f"{table}/_compacted/replaced")
    except AnalysisException:
        return files
    run = F.regexp_extract("path", r"/_compacted/files/([^/]+)/", 1)
    committed = merged.withColumn("run", run).join(replaced.select("run").distinct(), "run", "left_semi").drop("run")
    return files.unionByName(committed).join(replaced.select("path"), "path", "left_anti").select(*files.columns)


def read_files(spark: SparkSession, files: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of some of the table's files, with ``event_date``. Only file names pass through the driver."""
    paths = [row.path for row in files.select("path").collect()]
    if not paths:
        return with_event_date(spark.createDataFrame([], schema))
    return with_event_date(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths))


def compact(spark: SparkSession, table: str, schema: T.StructType, target_size: int = TARGET_SIZE) -> None:
    """Rewrite the days of ``table`` that have too many files for their size.

    A day smaller than ``target_size`` bytes ends with one file, a larger one
    with files that average at least half of it. Days that are so already stay
    as they are; a second run therefore changes nothing. ``schema`` is that of
    the rows without ``event_date``.
    """
    table = table.rstrip("/")
    while True:
        files = live_files(spark, table)
        days = files.groupBy("event_date").agg(F.sum("length").alias("size"), F.count(F.lit(1)).alias("files"))
        crowded = (F.col("files") > 1) & ((F.col("size") < target_size) | (F.col("size") / F.col("files") < target_size / 2))
        wanted = F.greatest(F.floor(F.col("size") / target_size), F.lit(1)).cast("int")
        plan = [(row.event_date, row.wanted) for row in  # one row per day
                days.filter(crowded).select("event_date", wanted.alias("wanted")).orderBy("event_date").collect()]
        if not plan:
            return
        rewrite(spark, table, files, plan, schema)


def rewrite(spark: SparkSession, table: str, files: DataFrame, plan: list[tuple], schema: T.StructType) -> None:
    """Write each day of ``plan`` (day, number of files) anew and commit the list of replaced files."""
    run = uuid.uuid4().hex
    first, slots = 0, []
    for day, wanted in plan:
        slots.append((day, wanted, first))
        first += wanted
    slots = F.broadcast(spark.createDataFrame(slots, "day date, wanted int, first int"))
    same_day = F.col("event_date").eqNullSafe(F.col("day"))
    # The list of files is fixed here: what the stream appends from now on is not in it.
    old = spark.createDataFrame(files.join(slots, same_day, "left_semi").select("path", F.lit(run).alias("run")).collect(), REPLACED)
    rows = read_files(spark, old, schema).join(slots, same_day)
    slot = F.col("first") + F.pmod(F.xxhash64(*schema.fieldNames()), F.col("wanted")).cast("int")
    rows = rows.repartitionById(first, slot).drop("day", "wanted", "first")
    rows.write.partitionBy("event_date").parquet(f"{table}/_compacted/files/{run}")
    old.coalesce(1).write.parquet(f"{table}/_compacted/replaced/{run}")


def files_per_day(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """``event_date, row_count, file_count`` of the table as a reader sees it."""
    files = live_files(spark, table.rstrip("/"))
    rows = read_files(spark, files, schema).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))
    counts = files.groupBy(F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("file_count"))
    return rows.join(counts, F.col("event_date").eqNullSafe(F.col("day"))).drop("day")
