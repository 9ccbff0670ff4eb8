"""Sightings jobs over a data folder holding ``observations.parquet``.

Every function takes the session and the folder, reads what it needs with
column pruning, and returns a lazy DataFrame. Release jobs also write files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import flights
from aerolake.operators import sightings as ops
from aerolake.sources import releases
from aerolake.sources.tables import read_table

# Default period of the daily exports: start inclusive, end exclusive.
PERIOD_START = dt.date(2026, 3, 1)
PERIOD_END = dt.date(2026, 3, 29)
OBSERVATION_COLUMNS = ["time", "icao", "export_day", "r", "t", "dbFlags", "ownOp", "year", "desc",
                       "aircraft_category"]


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def read_observations(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "observations", columns or OBSERVATION_COLUMNS)


def observations_in_range(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Observations of export days in [start, end) whose UTC date equals the export day."""
    return ops.observations_in_range(read_observations(spark, root), _date(start), _date(end))


def blank_filled_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every observation with the seven identity attributes as text, null as ''."""
    obs = read_observations(spark, root, ["time", "icao", *ops.IDENTITY_ATTRS])
    return ops.blank_filled(obs).select(*ops.SIGHTING_COLUMNS)


def distinct_signatures(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Distinct identity tuples per aircraft-day with first time and row count."""
    rows = ops.observations_in_range(read_observations(spark, root), _date(start), _date(end))
    return ops.distinct_signatures(rows).select(*ops.SIGHTING_COLUMNS, "export_day", "n")


def undominated_signatures(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Identity tuples not covered by a fuller tuple of the same aircraft-day."""
    rows = ops.observations_in_range(read_observations(spark, root), _date(start), _date(end))
    return ops.undominated_signatures(ops.distinct_signatures(rows)).select(*ops.SIGHTING_COLUMNS, "export_day", "n")


def daily_airframes_with_day(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Daily sightings keeping ``export_day`` for partitioned writes."""
    return ops.daily_airframes(read_observations(spark, root), _date(start), _date(end))


def daily_airframes(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """The daily sightings table: one most informative identity row per aircraft per UTC day."""
    return ops.sort_sightings(daily_airframes_with_day(spark, root, start, end))


def write_daily_sightings(sightings: DataFrame, path: str) -> None:
    """Write sightings as Parquet partitioned by day, replacing only the days present.

    Spark splits large days over several tasks.
    """
    (sightings.withColumnRenamed("export_day", "day")
     .hint("rebalance", "day")
     .sortWithinPartitions("time", "icao")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def publish_daily_sightings(spark: SparkSession, root: str, out: str, start=PERIOD_START, end=PERIOD_END) -> None:
    """Reduce the days in [start, end) and write each to its own partition of the table ``out``."""
    write_daily_sightings(daily_airframes_with_day(spark, root, start, end), out)


def daily_aircraft_counts(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Per export day: distinct aircraft, points, and aircraft with a registration."""
    rows = observations_in_range(spark, root, start, end)
    # Count distinct aircraft from a per-(day, icao) pre-aggregate, so the hot
    # aircraft is collapsed map-side before the day-level shuffle.
    per_aircraft = rows.groupBy("export_day", "icao").agg(
        F.count(F.lit(1)).alias("points"),
        F.max(F.when(F.coalesce(F.col("r"), F.lit("")) != "", 1).otherwise(0)).alias("registered"))
    return per_aircraft.groupBy("export_day").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.sum("points").cast("bigint").alias("points"),
        F.sum("registered").cast("bigint").alias("registered"))


def approx_daily_aircraft(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END,
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per export day (fixed-size state per day)."""
    rows = observations_in_range(spark, root, start, end)
    return rows.groupBy("export_day").agg(F.approx_count_distinct("icao", rsd).cast("double").alias("aircraft_approx"))


def altitude_quantiles_by_type(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile barometric altitude per type code, airborne points only."""
    obs = read_table(spark, root, "observations", ["t", "alt_baro", "on_ground"])
    airborne = obs.filter((~F.col("on_ground")) & F.col("alt_baro").isNotNull() & F.col("t").isNotNull())
    q = F.percentile_approx("alt_baro", [0.5, 0.95], accuracy)
    return (airborne.groupBy("t")
            .agg(F.count(F.lit(1)).alias("points"), q.alias("_q"))
            .select("t", "points", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95")))


def identity_changes(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Days on which an aircraft's registration or type differs from its previous sighted day."""
    return ops.identity_changes(daily_airframes_with_day(spark, root, start, end))


def backfill_release(spark: SparkSession, root: str, start=PERIOD_START, end=None) -> DataFrame:
    """Sightings of export days in [start, end], inclusive, in publication order."""
    end_excl = _date(end) + dt.timedelta(days=1) if end is not None else PERIOD_END
    return daily_airframes(spark, root, start, end_excl)


def publish_backfill(spark: SparkSession, root: str, out_root: str, start=PERIOD_START,
                     end=PERIOD_END - dt.timedelta(days=1)) -> tuple[DataFrame, str]:
    """Rebuild the release for [start, end] in one pass and write it as one named CSV release."""
    df = backfill_release(spark, root, start, end)
    path = releases.write_csv_release(df, out_root, "sightings", _date(start), _date(end))
    return df, path


def publish_daily_release(spark: SparkSession, root: str, previous_release: str, out_root: str,
                          day) -> tuple[DataFrame, str]:
    """Reduce one export day, append it to the previous release and publish the result.

    The previous release's covered range comes from its name; a day already
    covered leaves the history unchanged. The new release is named by its
    range and always has a header, even when empty.
    """
    day = _date(day)
    history = releases.read_sighting_history(spark, previous_release, ops.SIGHTING_COLUMNS[2:])
    bounds = releases.release_ranges(spark.read.options(**releases.CSV_READ_OPTIONS).csv(previous_release)) \
        .agg(F.min("start_date").alias("s"), F.max("end_date").alias("e")).first()
    hist_start, hist_end = (bounds["s"], bounds["e"]) if bounds is not None else (None, None)
    new = daily_airframes(spark, root, day, day + dt.timedelta(days=1)).select(*ops.SIGHTING_COLUMNS)
    combined = ops.sort_sightings(ops.append_day(history.select(*ops.SIGHTING_COLUMNS), new, hist_end, day))
    start = hist_start or day
    end = max(hist_end, day) if hist_end else day
    path = releases.write_csv_release(combined, out_root, "sightings", start, end)
    return combined, path


def combine_releases(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Bag union of release folders (one header each) into one table; no dedup."""
    return releases.read_sighting_history(spark, paths, ops.SIGHTING_COLUMNS[2:]).select(*ops.SIGHTING_COLUMNS)


def release_date_range(spark: SparkSession, release: DataFrame, today) -> DataFrame:
    """Earliest and latest day covered: from release names, else the earliest time and today."""
    today = F.lit(_date(today))
    named = releases.release_ranges(release, "time").agg(
        F.min("start_date").alias("s"), F.max("end_date").alias("e"),
        F.min(F.to_date(releases.parse_iso_time(F.col("time").cast("string")))).alias("t0"))
    return named.select(F.coalesce("s", "t0", today).alias("start_date"),
                        F.when(F.col("s").isNotNull(), F.col("e")).otherwise(today).alias("end_date"))


def aircraft_activity(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Per aircraft over the period: days sighted, first and last day, distinct registrations and
    type codes, and the registration of its latest day that had one.

    One aggregate over the daily sightings (one row per aircraft-day), so an
    aircraft's work is bounded by its number of days.
    """
    daily = daily_airframes_with_day(spark, root, start, end)
    filled_r = F.when(F.col("r") != "", F.col("r"))
    filled_t = F.when(F.col("t") != "", F.col("t"))
    return daily.groupBy("icao").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("export_day").alias("first_day"),
        F.max("export_day").alias("last_day"),
        F.count_distinct(filled_r).alias("registrations"),
        F.count_distinct(filled_t).alias("types"),
        F.max_by(filled_r, F.when(filled_r.isNotNull(), F.col("export_day"))).alias("last_registration"))


def flight_log(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Every flight of every aircraft, across the borders of days and files."""
    return flights.flight_log(read_table(spark, root, "observations",
                                         ["icao", "time", "on_ground", "alt_baro", "aircraft_flight"]), gap)
