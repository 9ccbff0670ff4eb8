"""The job that brings sightings, registry and community submissions together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import fusion
from aerolake.operators import registry as registry_ops
from aerolake.plans import registry, sightings, submissions


def fused_airframes(spark: SparkSession, root: str) -> DataFrame:
    """One row per aircraft address known to any source, showing where the sources disagree."""
    snapshots = registry.read_snapshots(spark, root)
    latest = snapshots.agg(F.max("download_date")).scalar()
    return fusion.fused_airframes(
        sightings.daily_airframes_with_day(spark, root),
        registry_ops.flatten(snapshots.filter(F.col("download_date") == latest)),
        submissions.submission_records(spark, root))
