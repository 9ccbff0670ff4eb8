"""Registry version history maintained as snapshots land.

State is the set of fingerprints already in the history, kept as Parquet
next to the output. Each micro-batch flattens its snapshot rows, keeps the
first row of each version it holds, drops versions whose fingerprint is
already stored, and appends the rest with their fingerprints. Replaying a
snapshot adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import registry as ops


def _text_schema(columns: list[str]) -> str:
    return ", ".join(f"{c} string" for c in columns)
