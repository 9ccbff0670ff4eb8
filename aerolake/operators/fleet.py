"""Airline fleet catalogs: flight pages to aircraft records, daily upserts, change logs.

The catalog holds one nested row per (airline_code, registration). Each day,
the last flight of every aircraft in feed order gives its observed record.
Four tracked properties are compared null-safely with the catalog; a change
replaces the connectivity, operator and type structs and the cabin layout,
and appends a history entry per changed property. An unchanged aircraft only
moves ``last_seen`` and its day counter. Days at or before ``last_seen`` are
ignored, so replays are idempotent.

All days of a replay are applied in one pass: the catalog row and the
observed days of an aircraft are ordered in a window, ``lag`` gives the state
each day is compared with (tracked state always equals the previous
observation), and one aggregate per aircraft folds the result. The window
partitions by aircraft, whose row count is bounded by the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.functions import fleet as ff
from aerolake.functions.common import iso_millis_z, null_if_blank

KEY = ["airline_code", "registration"]
SOURCE = "airline_api"

# Field names of the aircraft record on a flight's first leg, as kept per flight.
AIRCRAFT_FIELDS = {
    "registration": "registration",
    "typeCode": "typeCode",
    "typeName": "typeName",
    "subFleetCode": "subFleetCodeId",
    "ownerAirlineName": "ownerAirlineName",
    "cabinCrewEmployer": "cabinCrewEmployer",
    "cockpitCrewEmployer": "cockpitCrewEmployer",
    "wifiEnabled": "wifiEnabled",
    "highSpeedWifi": "highSpeedWifi",
    "satelliteConnectivity": "satelliteConnectivityOnBoard",
    "physicalPaxConfiguration": "physicalPaxConfiguration",
}

CATALOG_SCHEMA = (
    "registration string, airline_code string, airline_name string, icao24 string, status string, "
    "aircraft_type struct<iata_code:string, icao_code:string, manufacturer:string, model:string, "
    "variant:string, full_name:string>, "
    "operator struct<sub_fleet_code:string, cabin_crew_employer:string, cockpit_crew_employer:string>, "
    "cabin struct<physical_configuration:string, saleable_configuration:string, total_seats:int, "
    "classes:struct<first:int, business:int, premium_economy:int, economy:int>, freight_configuration:string>, "
    "connectivity struct<wifi:string, wifi_provider:string, satellite:boolean>, "
    "tracking struct<first_seen:date, last_seen:date, total_flights:int>, "
    "metadata struct<created_at:timestamp, updated_at:timestamp>, "
    "history array<struct<timestamp:string, property:string, old_value:string, new_value:string, source:string>>"
)
HISTORY_TYPE = "array<struct<timestamp:string,property:string,old_value:string,new_value:string,source:string>>"
CATALOG_COLUMNS = ["registration", "airline_code", "airline_name", "icao24", "status", "aircraft_type",
                   "operator", "cabin", "connectivity", "tracking", "metadata", "history"]


def empty_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CATALOG_SCHEMA)


# ---------------------------------------------------------------- flight pages

def flight_records(pages: DataFrame) -> DataFrame:
    """One row per flight of every landed page, with its page position."""
    flights = pages.select("airline", "fetch_date", "page_number", "fetched_at",
                           F.posexplode("operationalFlights").alias("idx", "flight"))
    legs = F.col("flight.flightLegs")
    return flights.select(
        "airline", "fetch_date", "page_number", "idx", "fetched_at",
        F.col("flight.id").alias("flight_id"),
        F.get(legs, 0).getField("aircraft").getField("registration").alias("registration"),
        F.coalesce(F.size(legs), F.lit(0)).cast("int").alias("leg_count"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each (airline, day, page) once: the latest fetch wins."""
    w = Window.partitionBy("airline", "fetch_date", "page_number").orderBy(F.col("fetched_at").desc())
    return pages.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def aircraft_seen(pages: DataFrame) -> DataFrame:
    """The owning airline's aircraft record of each flight's first leg.

    Flights without a registration, or flown for another owner, are skipped;
    '' values become null. ``position`` orders flights in feed order.
    """
    flights = latest_pages(pages.select("airline", "fetch_date", "page_number", "fetched_at", "operationalFlights"))
    exploded = flights.select("airline", "fetch_date", "page_number",
                              F.posexplode("operationalFlights").alias("idx", "flight"))
    aircraft = F.get(F.col("flight.flightLegs"), 0).getField("aircraft")
    rows = exploded.select(
        "airline", "fetch_date",
        (F.col("page_number") * 100 + F.col("idx")).cast("int").alias("position"),
        aircraft.getField("ownerAirlineCode").alias("_owner"),
        *[null_if_blank(aircraft.getField(src)).alias(name) for name, src in AIRCRAFT_FIELDS.items()])
    return (rows.filter(F.col("registration").isNotNull() & (F.col("_owner") == F.col("airline")))
            .drop("_owner"))


def latest_per_day(seen: DataFrame) -> DataFrame:
    """Per (airline, day, registration), the record of the last flight in feed order.

    An arg-max aggregate, so repeated flights combine map-side.
    """
    fields = [c for c in AIRCRAFT_FIELDS if c != "registration"]
    best = F.max(F.struct("position", *fields)).alias("_last")
    return (seen.groupBy("airline", "fetch_date", "registration")
            .agg(best, F.count(F.lit(1)).alias("flights"))
            .select("airline", "fetch_date", "registration", *[F.col(f"_last.{c}").alias(c) for c in fields],
                    "flights"))


def observed_records(latest: DataFrame) -> DataFrame:
    """Daily records with derived catalog values: WiFi tier, provider, seats, type parts."""
    seats = ff.seat_classes("physicalPaxConfiguration")
    return latest.select(
        F.col("airline").alias("airline_code"), "registration", F.col("fetch_date").alias("day"),
        "typeCode", "typeName", "ownerAirlineName",
        ff.wifi_tier("wifiEnabled", "highSpeedWifi").alias("wifi"),
        ff.wifi_provider("highSpeedWifi").alias("wifi_provider"),
        ff.is_yes("satelliteConnectivity").alias("satellite"),
        F.col("physicalPaxConfiguration").alias("physical_configuration"),
        F.col("subFleetCode").alias("sub_fleet_code"),
        "cabinCrewEmployer", "cockpitCrewEmployer",
        seats.alias("seats"))


def day_now(day: Column) -> Column:
    """Default update clock of a day: the next day at 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(F.date_add(day, 1)).cast("bigint") * F.lit(86400))


# ---------------------------------------------------------------- comparisons

def _tracked_of_catalog() -> list[Column]:
    return [F.col("connectivity.wifi"), F.col("connectivity.wifi_provider"),
            F.col("cabin.physical_configuration"), F.col("operator.sub_fleet_code")]


_TRACKED_OBS = ["wifi", "wifi_provider", "physical_configuration", "sub_fleet_code"]


def _change_entries(old: list[Column], new: list[Column], ts: Column) -> Column:
    """Array of history entries, one per tracked property whose values differ null-safely."""
    entries = [F.when(~o.eqNullSafe(n), F.struct(ts.alias("timestamp"), F.lit(p).alias("property"),
                                                  o.cast("string").alias("old_value"),
                                                  n.cast("string").alias("new_value"),
                                                  F.lit(SOURCE).alias("source")))
               for p, o, n in zip(ff.TRACKED_PROPERTIES, old, new)]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def dry_run(catalog: DataFrame, today: DataFrame) -> DataFrame:
    """Label each record seen today new, updated or seen against the catalog; changes nothing."""
    cat = catalog.select(*KEY, F.lit(True).alias("_known"), *[c.alias(f"_c{i}") for i, c in enumerate(_tracked_of_catalog())])
    joined = today.join(cat, on=KEY, how="left")
    diffs = [(~F.col(f"_c{i}").eqNullSafe(F.col(o))).cast("int") for i, o in enumerate(_TRACKED_OBS)]
    n = diffs[0] + diffs[1] + diffs[2] + diffs[3]
    return joined.select(
        *KEY,
        F.when(F.col("_known").isNull(), F.lit("new")).when(n > 0, F.lit("updated")).otherwise(F.lit("seen"))
        .alias("status"),
        F.when(F.col("_known").isNull(), F.lit(0)).otherwise(n).cast("int").alias("changes"))


def day_changes(catalog: DataFrame, today: DataFrame, now: Column) -> DataFrame:
    """One row per tracked property that differs between the catalog and today's record."""
    cat = catalog.select(*KEY, *[c.alias(f"_c{i}") for i, c in enumerate(_tracked_of_catalog())])
    joined = today.join(cat, on=KEY, how="inner")
    entries = _change_entries([F.col(f"_c{i}") for i in range(4)], [F.col(o) for o in _TRACKED_OBS],
                              iso_millis_z(now))
    return (joined.select(*KEY, F.inline(entries))
            .select(*KEY, "property", "old_value", "new_value", "timestamp", "source"))


def _entry_known(history: Column, e: Column) -> Column:
    return F.exists(history, lambda h: h["timestamp"].eqNullSafe(e["timestamp"])
                    & h["property"].eqNullSafe(e["property"])
                    & h["old_value"].eqNullSafe(e["old_value"])
                    & h["new_value"].eqNullSafe(e["new_value"]))


def append_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Every history entry after appending the day's changes that each aircraft lacks."""
    grouped = changes.groupBy(*KEY).agg(F.collect_list(F.struct("timestamp", "property", "old_value",
                                                                 "new_value", "source")).alias("_new"))
    joined = catalog.select(*KEY, "history").join(grouped, on=KEY, how="left")
    history = F.coalesce(F.col("history"), F.array().cast(HISTORY_TYPE))
    merged = F.concat(history, F.filter(F.coalesce(F.col("_new"), F.array().cast(HISTORY_TYPE)),
                                        lambda e: ~_entry_known(history, e)))
    return (joined.select(*KEY, F.inline(merged))
            .select(*KEY, "property", "old_value", "new_value", "timestamp", "source"))


# ---------------------------------------------------------------- replay / upsert

def replay(catalog: DataFrame, observed: DataFrame, clock: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply observed days to the catalog in day order, all in one pass.

    ``observed`` comes from :func:`observed_records` and may hold any number of
    days. ``clock`` gives each day's update time (default: next midnight).
    Returns the new catalog and the change entries that were appended.
    """
    clock = clock if clock is not None else day_now(F.col("day"))
    base = catalog.select(*KEY, F.col("tracking.last_seen").alias("_cat_last"),
                          *[c.alias(o) for c, o in zip(_tracked_of_catalog(), _TRACKED_OBS)])
    obs = (observed.withColumn("_now", clock)
           .join(base.select(*KEY, "_cat_last"), on=KEY, how="left")
           .filter(F.col("_cat_last").isNull() | (F.col("day") > F.col("_cat_last")))
           .drop("_cat_last"))
    # Base rows carry the catalog's tracked state ahead of the first observed day.
    timeline = (obs.withColumn("_base", F.lit(False))
                .unionByName(base.drop("_cat_last").withColumn("_base", F.lit(True)), allowMissingColumns=True))
    w = Window.partitionBy(*KEY).orderBy(F.col("_base").desc(), F.col("day"))
    prev = [F.lag(o).over(w) for o in _TRACKED_OBS]
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    entries = _change_entries(prev, [F.col(o) for o in _TRACKED_OBS], iso_millis_z(F.col("_now")))
    steps = (timeline.select("*", has_prev.alias("_has_prev"), entries.alias("_entries"))
             .filter(~F.col("_base"))
             .withColumn("_event", F.when(~F.col("_has_prev"), F.lit("new"))
                         .when(F.size("_entries") > 0, F.lit("updated")).otherwise(F.lit("seen")))
             .withColumn("_entries", F.when(F.col("_has_prev"), F.col("_entries")).otherwise(F.array())))
    changes = steps.select(*KEY, "day", F.inline("_entries"))

    state = F.struct(
        F.struct(F.col("typeCode").alias("iata_code"), F.lit(None).cast("string").alias("icao_code"),
                 ff.manufacturer_of("typeName").alias("manufacturer"), ff.model_of("typeName").alias("model"),
                 ff.variant_of("typeName").alias("variant"), F.col("typeName").alias("full_name")).alias("aircraft_type"),
        F.struct(F.col("sub_fleet_code"), F.col("cabinCrewEmployer").alias("cabin_crew_employer"),
                 F.col("cockpitCrewEmployer").alias("cockpit_crew_employer")).alias("operator"),
        F.col("physical_configuration"), F.col("seats"),
        F.struct("wifi", "wifi_provider", "satellite").alias("connectivity"),
        F.col("ownerAirlineName").alias("airline_name"), F.col("_now").alias("now"))
    event_day = F.when(F.col("_event") != "seen", F.col("day"))
    folded = steps.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_days"), F.min("day").alias("_first"), F.max("day").alias("_last"),
        F.max_by(state, event_day).alias("_state"),
        F.min(F.when(F.col("_event") == "new", F.col("_now"))).alias("_created"),
        F.flatten(F.array_sort(F.collect_list(F.struct("day", "_entries")))["_entries"]).alias("_appended"))

    joined = catalog.join(folded, on=KEY, how="full_outer")
    known = F.col("status").isNotNull() | F.col("tracking").isNotNull()
    st = F.col("_state")
    changed = known & st.isNotNull()
    classes = F.struct(st["seats"]["first"].alias("first"), st["seats"]["business"].alias("business"),
                       st["seats"]["premium_economy"].alias("premium_economy"),
                       st["seats"]["economy"].alias("economy"))
    new_cabin = F.struct(st["physical_configuration"].alias("physical_configuration"),
                         F.lit(None).cast("string").alias("saleable_configuration"),
                         st["seats"]["total"].alias("total_seats"), classes.alias("classes"),
                         F.lit(None).cast("string").alias("freight_configuration"))
    merged_cabin = F.when(F.col("cabin").isNull(), new_cabin).otherwise(
        F.col("cabin").withField("physical_configuration", st["physical_configuration"])
        .withField("total_seats", st["seats"]["total"]).withField("classes", classes))
    seen_any = F.col("_days").isNotNull()
    history = F.coalesce(F.col("history"), F.array().cast(HISTORY_TYPE))
    appended = F.filter(F.coalesce(F.col("_appended"), F.array().cast(HISTORY_TYPE)),
                        lambda e: ~_entry_known(history, e))
    out = joined.select(
        "registration", "airline_code",
        F.when(known, F.col("airline_name")).otherwise(st["airline_name"]).alias("airline_name"),
        F.when(known, F.col("icao24")).otherwise(F.lit(None).cast("string")).alias("icao24"),
        F.when(known, F.col("status")).otherwise(F.lit("active")).alias("status"),
        F.when(~known | changed, st["aircraft_type"]).otherwise(F.col("aircraft_type")).alias("aircraft_type"),
        F.when(~known | changed, st["operator"]).otherwise(F.col("operator")).alias("operator"),
        F.when(~known, new_cabin).when(changed, merged_cabin).otherwise(F.col("cabin")).alias("cabin"),
        F.when(~known | changed, st["connectivity"]).otherwise(F.col("connectivity")).alias("connectivity"),
        F.when(~known, F.struct(F.col("_first").alias("first_seen"), F.col("_last").alias("last_seen"),
                                F.col("_days").cast("int").alias("total_flights")))
        .when(seen_any, F.col("tracking").withField("last_seen", F.col("_last"))
              .withField("total_flights", (F.coalesce(F.col("tracking.total_flights"), F.lit(0))
                                           + F.col("_days")).cast("int")))
        .otherwise(F.col("tracking")).alias("tracking"),
        F.when(~known, F.struct(F.col("_created").alias("created_at"), st["now"].alias("updated_at")))
        .when(changed, F.coalesce(F.col("metadata"), F.struct(F.lit(None).cast("timestamp").alias("created_at"),
                                                              F.lit(None).cast("timestamp").alias("updated_at")))
              .withField("updated_at", st["now"]))
        .otherwise(F.col("metadata")).alias("metadata"),
        F.concat(history, appended).alias("history"))
    return out, changes


def catalog_view(catalog: DataFrame) -> DataFrame:
    """Flat view of a catalog with the fields reports and checks look at."""
    return catalog.select(
        "airline_code", "registration",
        F.col("aircraft_type.iata_code").alias("type_code"), F.col("aircraft_type.full_name").alias("type_name"),
        F.col("operator.sub_fleet_code").alias("sub_fleet_code"),
        F.col("cabin.physical_configuration").alias("physical_configuration"),
        F.col("cabin.total_seats").alias("total_seats"), F.col("connectivity.wifi").alias("wifi"),
        F.col("connectivity.wifi_provider").alias("wifi_provider"),
        F.col("tracking.first_seen").alias("first_seen"), F.col("tracking.last_seen").alias("last_seen"),
        F.col("tracking.total_flights").alias("total_flights"),
        F.coalesce(F.size("history"), F.lit(0)).cast("int").alias("history_entries"))


def stale(catalog: DataFrame, today: DataFrame, day: dt.date, days: int = 30) -> DataFrame:
    """Catalog aircraft absent today whose last sighting is missing or before day - days."""
    threshold = F.date_sub(F.lit(day), days)
    return (catalog.join(today.select(*KEY).distinct(), on=KEY, how="left_anti")
            .filter(F.col("tracking.last_seen").isNull() | (F.col("tracking.last_seen") < threshold))
            .select(*KEY, F.col("tracking.last_seen").alias("last_seen")))


def catalog_order(type_code: Column, registration: Column) -> list[Column]:
    """Publication order: type code (missing as ''), then registration, by Unicode root collation."""
    return [F.collate(F.coalesce(type_code, F.lit("")), "UNICODE"), F.collate(registration, "UNICODE")]


def sorted_catalog(catalog: DataFrame) -> DataFrame:
    w = Window.partitionBy("airline_code").orderBy(*catalog_order(F.col("aircraft_type.iata_code"),
                                                                  F.col("registration")))
    return catalog.select("airline_code", "registration", F.row_number().over(w).cast("int").alias("rank"))
