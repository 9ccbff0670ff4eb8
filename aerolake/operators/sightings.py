"""Daily sightings: reduce trace points to one identity row per aircraft per day.

The identity of an aircraft on a day is a tuple of seven attributes. Points
disagree (blank fields, a second type code, a suffixed registration), so the
job keeps the most informative tuple:

1. attributes become text, null as '' (so year 0 is the filled value '0');
2. each distinct tuple per (icao, day) keeps its first time and row count;
3. a tuple is dropped when another tuple of the same aircraft-day matches all
   of its filled fields and fills strictly more of them;
4. the survivor with most rows wins, then the earliest, then the smallest
   attribute texts.

Step 2 is a partial-plus-final hash aggregate, so the raw points are reduced
map-side before any shuffle even when one aircraft sends a large share of all
points. Step 3 never pairs tuples: each tuple emits itself and its
projections onto the fill patterns present in its group (at most 127), and
one aggregate per tuple value keeps the tuples nobody projects onto.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.functions.common import blank_text, utc_date

# The seven identity attributes, in tie-break order.
IDENTITY_ATTRS = ["dbFlags", "ownOp", "year", "desc", "aircraft_category", "r", "t"]
# Published column order of the daily sightings table.
SIGHTING_COLUMNS = ["time", "icao", "r", "t", "dbFlags", "ownOp", "year", "desc", "aircraft_category"]
DAY_KEYS = ["icao", "export_day"]


def _as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def observations_in_range(obs: DataFrame, start: str | dt.date, end: str | dt.date,
                          day_col: str = "export_day") -> DataFrame:
    """Points of export days in [start, end) whose UTC date is their export day.

    The range goes on the export day, so Parquet statistics and day partitions
    prune the scan; points that spill past midnight are dropped, not moved.
    """
    return (obs
            .filter((F.col(day_col) >= _as_date(start)) & (F.col(day_col) < _as_date(end)))
            .filter(utc_date("time") == F.col(day_col))
            .select("time", "icao", day_col, *["r", "t", "dbFlags", "ownOp", "year", "desc", "aircraft_category"]))


def blank_filled(df: DataFrame, attrs: list[str] = IDENTITY_ATTRS) -> DataFrame:
    """Cast the attributes to text with null as ''; no trimming or case change."""
    return df.withColumns({a: blank_text(a) for a in attrs})


def distinct_signatures(rows: DataFrame, keys: list[str] = DAY_KEYS,
                        attrs: list[str] = IDENTITY_ATTRS) -> DataFrame:
    """One row per distinct attribute tuple per key, with first time and row count."""
    return (blank_filled(rows, attrs)
            .groupBy(*keys, *attrs)
            .agg(F.min("time").alias("time"), F.count(F.lit(1)).alias("n")))


def _filled_mask(attrs: list[str]) -> Column:
    return reduce(lambda acc, ia: acc + F.when(F.col(ia[1]) != "", F.lit(1 << ia[0])).otherwise(F.lit(0)),
                  enumerate(attrs), F.lit(0))


def undominated_signatures(sigs: DataFrame, keys: list[str] = DAY_KEYS,
                           attrs: list[str] = IDENTITY_ATTRS) -> DataFrame:
    """Drop each tuple that another tuple of the same keys covers with more filled fields.

    A tuple is dominated exactly when it equals the projection of a fuller
    tuple of its group onto the tuple's own filled fields. Every signature
    therefore emits itself and its projections onto the smaller fill patterns
    present in its group (at most 2^7 small integers, gathered with a
    window); one aggregate per tuple value then keeps the tuples that are
    present and that no other tuple projects onto. There is no join and no
    pair of tuples, and the group partitioning of the window is reused by the
    aggregate.
    """
    filled = _filled_mask(attrs)
    staged = sigs.select(*keys, *attrs, "time", "n", filled.alias("_filled"))
    patterns = F.collect_set("_filled").over(Window.partitionBy(*keys))
    emitted = (staged.withColumn("_patterns", patterns)
               .select(*keys, *attrs, "time", "n", "_filled", F.explode("_patterns").alias("_keep"))
               .filter(F.col("_keep").bitwiseAND(F.col("_filled")) == F.col("_keep")))
    is_self = F.col("_keep") == F.col("_filled")
    values = emitted.select(
        *keys, *[F.when(F.col("_keep").bitwiseAND(F.lit(1 << i)) != 0, F.col(a)).otherwise(F.lit("")).alias(a)
                 for i, a in enumerate(attrs)],
        is_self.alias("_self"), F.when(is_self, F.col("time")).alias("time"), F.when(is_self, F.col("n")).alias("n"))
    verdict = values.groupBy(*keys, *attrs).agg(
        F.max("_self").alias("_present"), F.min("_self").alias("_only_self"),
        F.min("time").alias("time"), F.max("n").alias("n"))
    return verdict.filter(F.col("_present") & F.col("_only_self")).drop("_present", "_only_self")


def pick_representative(survivors: DataFrame, keys: list[str] = DAY_KEYS,
                        attrs: list[str] = IDENTITY_ATTRS) -> DataFrame:
    """Per key, the survivor with most rows, then earliest time, then smallest attribute texts.

    An arg-min over a struct is a plain aggregate, so it combines map-side.
    """
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("time"), *[F.col(a) for a in attrs]))
    return (survivors.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, F.col("_best.time").alias("time"), *[F.col(f"_best.{a}").alias(a) for a in attrs],
                    (-F.col("_best.neg_n")).alias("n")))


def daily_airframes(obs: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Daily sightings of export days in [start, end), with ``export_day`` kept for partitioning."""
    sigs = distinct_signatures(observations_in_range(obs, start, end))
    best = pick_representative(undominated_signatures(sigs))
    return best.select(*SIGHTING_COLUMNS, "export_day")


def sort_sightings(df: DataFrame) -> DataFrame:
    """Publication order and column order of the sightings table."""
    return df.select(*SIGHTING_COLUMNS).orderBy("time", "icao")


def append_day(history: DataFrame, new: DataFrame, history_end: dt.date | None, day: dt.date) -> DataFrame:
    """Append a day's sightings only when the day is after the history's inclusive end.

    The decision uses the known end date, so the history itself is not rescanned.
    """
    if history_end is not None and day <= history_end:
        return history
    return history.unionByName(new)


def identity_changes(daily: DataFrame, fields: tuple[str, ...] = ("r", "t")) -> DataFrame:
    """Days whose field differs from the aircraft's previous sighted day; blanks never count.

    The window partitions by aircraft, whose size is its number of sighted days.
    """
    w = Window.partitionBy("icao").orderBy("export_day")
    staged = daily.select("icao", "export_day", *fields, *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields])
    entries = F.array(*[F.when((F.col(f"_prev_{f}") != "") & (F.col(f) != "") & (F.col(f"_prev_{f}") != F.col(f)),
                               F.struct(F.lit(f).alias("field"), F.col(f"_prev_{f}").alias("old_value"),
                                        F.col(f).alias("new_value"))) for f in fields])
    return (staged.select("icao", F.col("export_day").alias("day"),
                          F.inline(F.filter(entries, lambda e: e.isNotNull())))
            .select("icao", "day", "field", "old_value", "new_value"))
