"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigil.session import new_run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` as Parquet below the shared folder and read it back.

    This cuts the lineage: later jobs start from the files, which outlive any
    executor, instead of computing the table again.
    """
    path = new_run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
