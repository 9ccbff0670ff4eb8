"""Trace ingest jobs over a data folder holding ``trace_files`` (path, content)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import sightings
from aerolake.plans.sightings import write_daily_sightings
from aerolake.sources import releases, traces
from aerolake.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trace_files", ["path", "content"])


def ingest_trace_files(spark: SparkSession, root: str) -> DataFrame:
    """Every point of every accepted trace file as an observation row with its export day."""
    return traces.observations(_files(spark, root))


def trace_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Trace files that yield no rows, with the first reason that applies."""
    return traces.rejects(_files(spark, root))


def trace_altitudes(spark: SparkSession, root: str) -> DataFrame:
    """Barometric altitude and ground flag of every accepted trace point."""
    return traces.observations(_files(spark, root)).select("icao", "time", "alt_baro", "on_ground")


def trace_detail_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed detail columns of every accepted trace point."""
    return traces.observations(_files(spark, root)).select(
        "icao", "time", "aircraft_category", "aircraft_flight", "aircraft_nav_modes", "aircraft_nic", "aircraft_mach")


def publish_observations(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Append the accepted points to ``observations``, by export day, and the rejected files to ``rejects``."""
    written = {name: f"{out_root}/{name}" for name in ("observations", "rejects")}
    traces.write_observations(ingest_trace_files(spark, root), written["observations"])
    trace_file_rejects(spark, root).write.mode("append").parquet(written["rejects"])
    return written


def _files_of(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Trace files whose path lies in the range; copies of a trace share their day, so none is missed."""
    day = traces.path_day(F.col("path"))
    return _files(spark, root).filter((day >= F.lit(start)) & (day < F.lit(end)))


def trace_sightings_release(spark: SparkSession, root: str, start: dt.date = dt.date(2026, 3, 1),
                            end: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """Daily sightings of the export days in [start, end), straight from the raw trace files."""
    points = traces.observations(_files_of(spark, root, start, end))
    return sightings.sort_sightings(sightings.daily_airframes(points, start, end))


def publish_trace_release(spark: SparkSession, root: str, out_root: str, start: dt.date = dt.date(2026, 3, 1),
                          end: dt.date = dt.date(2026, 4, 1)) -> dict[str, str]:
    """From raw traces to the published release of [start, end); returns the path of each table.

    Each step reads what the one before has written: ``observations`` by
    export day beside the ``rejects`` with their reasons, then ``sightings``
    by day, then the CSV ``release``. Days without traces add nothing.
    """
    files = _files_of(spark, root, start, end)
    written = {name: f"{out_root}/{name}" for name in ("observations", "rejects", "sightings")}
    traces.write_observations(traces.observations(files), written["observations"])
    traces.rejects(files).write.mode("append").parquet(written["rejects"])
    points = traces.read_observations(spark, written["observations"])
    daily = sightings.daily_airframes(points, start, end)
    write_daily_sightings(daily, written["sightings"])
    days = spark.read.schema(daily.withColumnRenamed("export_day", "day").schema).parquet(written["sightings"])
    release = sightings.sort_sightings(days.withColumnRenamed("day", "export_day"))
    return written | {"release": releases.write_csv_release(release, out_root, "sightings", start,
                                                            end - dt.timedelta(days=1))}
