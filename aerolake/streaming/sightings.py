"""Daily sightings maintained from a stream of observation files.

Signatures are a tumbling one-day window per aircraft with a watermark on
the point time; in append mode a day's signatures are emitted once, when the
watermark passes the end of the day plus the allowed lateness. Every
signature of an aircraft-day closes together, so each micro-batch reduces
its closed days to their daily sighting (dominance, then the representative)
and appends them: each (icao, day) row is written once and never updated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import sightings as ops
from aerolake.streaming.runner import batch_folder, read_batches, run_until_caught_up

SIGHTINGS_SCHEMA = ("time timestamp, icao string, r string, t string, dbFlags string, ownOp string, year string, "
                    "desc string, aircraft_category string, day date")
DEFAULT_LATENESS = "31 days"


def closed_signatures(stream: DataFrame, start: dt.date, end: dt.date, lateness: str) -> DataFrame:
    """Signatures per aircraft-day, emitted once the watermark closes their day.

    The watermark follows every landed point, including points outside the
    reduced range, so a later file closes earlier days.
    """
    rows = ops.blank_filled(ops.observations_in_range(stream.withWatermark("time", lateness), start, end))
    return (rows
            .groupBy(F.window("time", "1 day"), *ops.DAY_KEYS, *ops.IDENTITY_ATTRS)
            .agg(F.min("time").alias("time"), F.count(F.lit(1)).alias("n"))
            .drop("window"))


def run(spark: SparkSession, source: str, schema, sink: str, checkpoint: str,
        start: dt.date, end: dt.date, lateness: str = DEFAULT_LATENESS, files_per_batch: int = 1) -> int:
    """Process the observation files landed under ``source`` so far.

    Returns how many signatures (distinct attributes of an aircraft-day in one
    batch) came after their day had closed. They are left out of the sightings;
    a backfill of their days brings them in.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        best = ops.pick_representative(ops.undominated_signatures(batch))
        (best.select(*ops.SIGHTING_COLUMNS, F.col("export_day").alias("day"))
         .write.mode("overwrite").partitionBy("day").parquet(batch_folder(sink, "sightings", batch_id)))

    return run_until_caught_up(closed_signatures(stream, start, end, lateness), process, checkpoint)


def read_sightings(spark: SparkSession, sink: str) -> DataFrame:
    """Daily sightings appended so far, in publication order."""
    return ops.sort_sightings(read_batches(spark, sink, "sightings", SIGHTINGS_SCHEMA))
