"""Intermediate tables in the cluster's shared folder, and names for columns that only a job itself sees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolake.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps don't compute it again.

    The written files also outlive the executor that made them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
