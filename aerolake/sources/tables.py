"""Reading the landed tables of a data folder.

Each table is a Parquet dataset named ``{name}.parquet`` under one root.
Readers select columns early so Parquet prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table of ``root``; ``columns`` narrows the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
