"""Live reports: streaming aggregations kept in versioned snapshot tables.

Each micro-batch's result (the whole table in complete mode, the changed
groups in update mode) is written as snapshot ``epoch`` of a table, so a
replayed micro-batch rewrites the same snapshot and changes nothing. The
running counts themselves live in the query's checkpoint.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from vigil.sources import sinks


def start_snapshot_query(
    aggregated: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "complete",
    keys: list[str] | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation whose results land in a versioned table at ``path``.

    ``complete`` mode writes the whole result each micro-batch (after
    ``finish``, e.g. a top-k); ``update`` mode merges the changed groups into
    the previous snapshot by ``keys`` and then applies ``finish``. For a top-k
    over counts that only grow, update mode is exact and touches only the
    changed groups plus the previous top-k: a group that did not change and
    was not in the top-k cannot enter it.
    """
    if mode == "update" and not keys:
        raise ValueError("update mode needs the group keys")

    run = run_number(aggregated.sparkSession, checkpoint)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if mode == "complete":
            sinks.write_version(finish(batch) if finish else batch, path, epoch, run)
        else:
            sinks.merge_by_key(spark, batch, path, keys, epoch, finish=finish, run=run)

    return (aggregated.writeStream.outputMode(mode).foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start())


def start_append_query(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream's rows to Parquet files at ``path`` (exactly once via the sink log)."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def run_number(spark: SparkSession, checkpoint: str) -> int:
    """When the checkpoint was first used, in microseconds; a restart from it gives the same number.

    The number is kept in a small table inside the checkpoint folder. It
    orders the snapshots of several runs: micro-batches count from zero again
    whenever a query starts with a new checkpoint.
    """
    path = f"{checkpoint.rstrip('/')}/report-run"
    try:
        return spark.read.schema("run long").parquet(path).first()[0]
    except AnalysisException:
        run = time.time_ns() // 1000
        spark.range(run, run + 1, 1, 1).toDF("run").write.parquet(path)
        return run


def latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The newest snapshot, of the given schema, written by :func:`start_snapshot_query`."""
    df, _ = sinks.read_versioned(spark, path, schema)
    return df
