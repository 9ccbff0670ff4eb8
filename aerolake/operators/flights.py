"""Flights of aircraft from their trace points.

A flight is a longest run of an aircraft's successive airborne points in which
none comes more than a gap after the one before. At equal times ground points
come first. One busy aircraft may send a large share of all points, so its
points are first reduced to one row per instant, its instants are cut into
hours that are worked on independently, and only the runs at the edges of the
hours (at most two for each hour) are then put together per aircraft.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MICROS_PER_HOUR = 3_600_000_000
FLIGHT_COLUMNS = ["icao", "started", "ended", "points", "max_altitude", "callsigns"]


def instants(points: DataFrame) -> DataFrame:
    """One row per aircraft and time: whether it was on the ground, whether (also) airborne, and what it sent in flight."""
    airborne = ~F.col("on_ground")
    callsign = F.trim("aircraft_flight")
    return points.groupBy("icao", "time").agg(
        F.max("on_ground").alias("landed"), F.max(airborne).alias("airborne"),
        F.max(F.when(airborne, F.col("alt_baro"))).alias("max_altitude"),
        F.collect_set(F.when(airborne & (callsign != ""), callsign)).alias("callsigns"))


def _continues(order: Window, start: str, end: str, gap: dt.timedelta) -> Column:
    """Whether a row carries on the flight of the row before it."""
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
    return F.coalesce(F.col("airborne") & ~F.col("landed") & F.lag("airborne").over(order)
                      & (pause <= gap // dt.timedelta(microseconds=1)), F.lit(False))


def _joined(runs: DataFrame, *keys: str) -> DataFrame:
    return runs.groupBy(*keys).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("points").alias("points"),
        F.max("max_altitude").alias("max_altitude"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("callsigns")))).alias("callsigns"),
        F.min_by("landed", "started").alias("landed"), F.max("airborne").alias("airborne"),
        F.max("at_edge").alias("at_edge"))


def flight_log(points: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per flight of every aircraft; ``points`` counts its distinct times.

    Takes (icao, time, on_ground, alt_baro, aircraft_flight). Repeated rows and
    their order change nothing. A flight without known altitudes has a null
    ``max_altitude``, one without callsigns an empty list. No points, no flights.
    """
    hour = F.floor(F.unix_micros("time") / F.lit(MICROS_PER_HOUR))
    in_hour = Window.partitionBy("icao", "hour").orderBy("time")
    timeline = instants(points).withColumn("hour", hour).select(
        "*", F.col("time").alias("started"), F.col("time").alias("ended"), F.lit(1).cast("long").alias("points"),
        (F.lag("time").over(in_hour).isNull() | F.lead("time").over(in_hour).isNull()).alias("at_edge"),
        (~_continues(in_hour, "time", "time", gap)).cast("int").alias("starts"))
    runs = _joined(timeline.withColumn("run", F.sum("starts").over(in_hour)), "icao", "hour", "run")
    # Runs within an hour are whole. Those at its edges may go on in the hours around it, but never in the same one.
    along = Window.partitionBy("icao").orderBy("started")
    goes_on = _continues(along, "started", "ended", gap) & (F.col("hour") != F.lag("hour").over(along))
    edges = runs.filter("at_edge").withColumn("starts", F.when(goes_on, 0).otherwise(1))
    stitched = _joined(edges.withColumn("flight", F.sum("starts").over(along)), "icao", "flight")
    whole = runs.filter(~F.col("at_edge"))
    return (whole.select(*FLIGHT_COLUMNS, "airborne").unionByName(stitched.select(*FLIGHT_COLUMNS, "airborne"))
            .filter("airborne").drop("airborne"))
