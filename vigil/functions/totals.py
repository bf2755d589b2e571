"""Running totals that never order a whole key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of the slices of the order column that are summed on their own.
SLICE = 1_000_000


def with_total_before(rows: DataFrame, name: str, value: Column, key: str, order: str, width: int = SLICE) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``key``, 0 for the first.

    ``order`` is a whole number, unique within ``key``. Rows are ordered only
    within slices of it; what the slices before add comes from one sum each,
    so a key with a large share of all rows spreads over many tasks.
    """
    sliced = rows.withColumns({"_slice": F.floor(F.col(order) / F.lit(width)), "_value": value})
    sums = sliced.groupBy(key, "_slice").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(key, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return (local.join(sums, [key, "_slice"]).withColumn(name, F.col("_base") + F.col("_local"))
            .select(*rows.columns, name))
