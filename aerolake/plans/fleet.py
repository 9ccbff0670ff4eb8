"""Fleet jobs over a data folder holding ``flight_pages`` and ``fleet_catalog``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.functions import fleet as ff
from aerolake.operators import fleet as ops
from aerolake.operators import fleet_reports as reports
from aerolake.session import scratch_path
from aerolake.sources import catalogs
from aerolake.sources.tables import read_table

# Default airline day of the daily jobs.
DEFAULT_DAY = dt.date(2026, 3, 1)


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _now_of(day: dt.date, now=None) -> dt.datetime:
    if now is not None:
        return now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(str(now))
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0, 0), tzinfo=dt.timezone.utc)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fleet_catalog")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_pages")


# ---------------------------------------------------------------- flights

def flight_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed flight with airline, day, page, position and first-leg registration."""
    return ops.flight_records(read_pages(spark, root))


def fleet_aircraft_seen(spark: SparkSession, root: str) -> DataFrame:
    """Owning airline's aircraft record of each flight's first leg."""
    seen = ops.aircraft_seen(read_pages(spark, root))
    return seen.select("airline", "fetch_date", "registration", "typeCode", "typeName", "subFleetCode",
                       "wifiEnabled", "highSpeedWifi", "satelliteConnectivity", "physicalPaxConfiguration",
                       "position")


def latest_aircraft_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per airline, day and registration: the record of the last flight in feed order."""
    latest = ops.latest_per_day(ops.aircraft_seen(read_pages(spark, root)))
    return latest.select("airline", "fetch_date", "registration", "typeCode", "typeName", "subFleetCode",
                         "wifiEnabled", "highSpeedWifi", "satelliteConnectivity", "physicalPaxConfiguration",
                         "flights")


def _observed(spark: SparkSession, root: str, day=None) -> DataFrame:
    latest = ops.latest_per_day(ops.aircraft_seen(read_pages(spark, root)))
    if day is not None:
        latest = latest.filter(F.col("fetch_date") == F.lit(_date(day)))
    return ops.observed_records(latest)


def cabin_seat_counts(spark: SparkSession, root: str) -> DataFrame:
    """Seats per cabin class and in total for each distinct layout string."""
    layouts = ops.latest_per_day(ops.aircraft_seen(read_pages(spark, root))) \
        .select(F.col("physicalPaxConfiguration").alias("layout")).distinct()
    seats = ff.seat_classes("layout")
    return layouts.select("layout", seats["first"].alias("first"), seats["business"].alias("business"),
                          seats["premium_economy"].alias("premium_economy"), seats["economy"].alias("economy"),
                          seats["total"].alias("total"))


def connectivity_tiers(spark: SparkSession, root: str) -> DataFrame:
    """WiFi tier, provider and satellite flag of each daily aircraft record."""
    latest = ops.latest_per_day(ops.aircraft_seen(read_pages(spark, root)))
    return latest.select("airline", "fetch_date", "registration",
                         ff.wifi_tier("wifiEnabled", "highSpeedWifi").alias("wifi"),
                         ff.wifi_provider("highSpeedWifi").alias("wifi_provider"),
                         ff.is_yes("satelliteConnectivity").alias("satellite"))


def aircraft_type_parts(spark: SparkSession, root: str) -> DataFrame:
    """Manufacturer, model and variant guessed from each distinct free-text type name."""
    names = ops.aircraft_seen(read_pages(spark, root)).select(F.col("typeName").alias("type_name")).distinct()
    return names.select("type_name", ff.manufacturer_of("type_name").alias("manufacturer"),
                        ff.model_of("type_name").alias("model"), ff.variant_of("type_name").alias("variant"))


# ---------------------------------------------------------------- daily update

def fleet_dry_run(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Label each aircraft seen on the day new, updated or seen against the catalog."""
    return ops.dry_run(read_catalog(spark, root), _observed(spark, root, day))


def fleet_changes(spark: SparkSession, root: str, day=DEFAULT_DAY, now=None) -> DataFrame:
    """One row per tracked property differing between the catalog and the day's record."""
    day = _date(day)
    return ops.day_changes(read_catalog(spark, root), _observed(spark, root, day), F.lit(_now_of(day, now)))


def fleet_change_log(spark: SparkSession, root: str, day=DEFAULT_DAY, now=None) -> DataFrame:
    """All history entries after appending the day's new changes."""
    day = _date(day)
    catalog = read_catalog(spark, root)
    changes = ops.day_changes(catalog, _observed(spark, root, day), F.lit(_now_of(day, now)))
    return ops.append_changes(catalog, changes)


def daily_update(spark: SparkSession, root: str, day=DEFAULT_DAY, now=None) -> tuple[DataFrame, DataFrame]:
    """New catalog and appended change entries after upserting one day."""
    day = _date(day)
    return ops.replay(read_catalog(spark, root), _observed(spark, root, day), F.lit(_now_of(day, now)))


def fleet_daily_update(spark: SparkSession, root: str, day=DEFAULT_DAY, now=None) -> DataFrame:
    """Catalog after upserting one day's observed aircraft, flattened for inspection."""
    catalog, _ = daily_update(spark, root, day, now)
    return ops.catalog_view(catalog)


def publish_daily_update(spark: SparkSession, root: str, out_root: str, day=DEFAULT_DAY, now=None) -> dict:
    """Daily job: upsert the day, write a new catalog version, its change feed and summary.

    The input catalog is never overwritten; ``out_root`` receives
    ``catalog/{code}.json`` documents, ``changes`` JSON and ``summary``.
    """
    day = _date(day)
    stamp = _now_of(day, now)
    catalog, changes = daily_update(spark, root, day, now)
    written = catalogs.write_catalog_documents(catalog, f"{out_root}/catalog", stamp)
    changes.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{out_root}/changes")
    summary = update_summary(spark, root, day, now)
    summary.write.mode("errorifexists").json(f"{out_root}/summary")
    return {"catalog": written, "changes": f"{out_root}/changes", "summary": f"{out_root}/summary"}


def update_summary(spark: SparkSession, root: str, day=DEFAULT_DAY, now=None) -> DataFrame:
    """Per airline: new, updated and unchanged aircraft, changes made, catalog size after the update."""
    day = _date(day)
    catalog = read_catalog(spark, root)
    today = _observed(spark, root, day)
    labels = ops.dry_run(catalog, today).groupBy("airline_code").agg(
        F.count_if(F.col("status") == "new").alias("new"),
        F.count_if(F.col("status") == "updated").alias("updated"),
        F.count_if(F.col("status") == "seen").alias("seen"))
    changes = ops.day_changes(catalog, today, F.lit(_now_of(day, now))).groupBy("airline_code") \
        .agg(F.count(F.lit(1)).alias("changes"))
    updated, _ = ops.replay(catalog, today, F.lit(_now_of(day, now)))
    sizes = updated.groupBy("airline_code").agg(F.count(F.lit(1)).alias("catalog_size"))
    out = sizes.join(labels, "airline_code", "full_outer").join(changes, "airline_code", "left")
    return out.select("airline_code", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                        for c in ["new", "updated", "seen", "changes", "catalog_size"]])


def bootstrap(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Catalog and change log built from an empty catalog by replaying every landed day."""
    return ops.replay(ops.empty_catalog(spark), _observed(spark, root))


def fleet_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Catalogs rebuilt from scratch by replaying every landed day in order, in one pass."""
    catalog, _ = bootstrap(spark, root)
    return ops.catalog_view(catalog)


def fleet_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per airline and tracked property: change entries and distinct aircraft changed over the replay."""
    _, changes = bootstrap(spark, root)
    return changes.groupBy("airline_code", "property").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("registration").alias("aircraft"))


# ---------------------------------------------------------------- stale aircraft

def stale_aircraft(spark: SparkSession, root: str, day=DEFAULT_DAY, days: int = 30) -> DataFrame:
    """Catalog aircraft not seen on the day whose last sighting is missing or too old."""
    day = _date(day)
    return ops.stale(read_catalog(spark, root), _observed(spark, root, day), day, days)


def stale_preview(spark: SparkSession, root: str, day=DEFAULT_DAY, days: int = 30, k: int = 5) -> DataFrame:
    """First k stale aircraft per airline in catalog order, and how many are not shown."""
    day = _date(day)
    catalog = read_catalog(spark, root)
    stale = ops.stale(catalog, _observed(spark, root, day), day, days) \
        .join(catalog.select(*ops.KEY, F.col("aircraft_type.iata_code").alias("_type")), ops.KEY)
    w = Window.partitionBy("airline_code")
    ranked = stale.select("airline_code", "registration",
                          F.row_number().over(w.orderBy(*ops.catalog_order(F.col("_type"), F.col("registration"))))
                          .alias("rank"),
                          F.count(F.lit(1)).over(w).alias("_total"))
    shown = ranked.filter(F.col("rank") <= k)
    return shown.select("airline_code", F.col("rank").cast("int"), "registration",
                        F.greatest(F.col("_total") - F.least(F.col("_total"), F.lit(k)), F.lit(0))
                        .cast("bigint").alias("remaining"))


# ---------------------------------------------------------------- catalog reads

def sorted_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's catalog rank in publication order."""
    return ops.sorted_catalog(read_catalog(spark, root))


def type_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.type_labels(read_catalog(spark, root))


def fleet_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.fleet_by_type(read_catalog(spark, root))


def fleet_by_config(spark: SparkSession, root: str) -> DataFrame:
    return reports.fleet_by_config(read_catalog(spark, root))


def wifi_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.wifi_summary(read_catalog(spark, root))


def fleet_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.fleet_report(read_catalog(spark, root))


def catalog_search(spark: SparkSession, root: str, wifi: str = "high-speed", type_like: str = "777") -> DataFrame:
    """Aircraft with the given WiFi tier whose type name contains a substring."""
    return reports.search(read_catalog(spark, root), wifi, type_like)


def catalog_violations(spark: SparkSession, root: str) -> DataFrame:
    return reports.violations(read_catalog(spark, root))


def fleet_catalog_export(spark: SparkSession, root: str, out_root: str | None = None,
                         generated_at: dt.datetime | None = None) -> DataFrame:
    """Write one catalog document per airline and return what each document holds."""
    catalog = read_catalog(spark, root)
    out_root = out_root or scratch_path(spark, "catalog-export")
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    catalogs.write_catalog_documents(catalog, out_root, generated_at)
    return catalogs.document_summary(catalog)


def render_fleet_report(report: DataFrame, by_type: DataFrame) -> str:
    """Markdown summary of the fleet figures: one line per airline and for all airlines.

    The inputs are already aggregated (a few rows per airline), so they are
    gathered to format the text.
    """
    rows = sorted(report.collect(), key=lambda r: (r.airline_code == reports.ALL, r.airline_code))
    types = {}
    for r in by_type.orderBy("airline_code", "rank").collect():
        types.setdefault(r.airline_code, []).append(f"{r.label} ({r.aircraft})")
    lines = ["| Airline | Aircraft | Types | Layouts | WiFi | High-speed | Largest type |",
             "|---|---:|---:|---:|---:|---:|---|"]
    for r in rows:
        lines.append(f"| {r.airline_code} | {r.aircraft} | {r.types} | {r.configs} | {r.wifi_pct}% | "
                     f"{r.high_speed_pct}% | {r.top_label or '-'} |")
    for code in sorted(types):
        lines.append("")
        lines.append(f"**{code}**: " + ", ".join(types[code]))
    return "\n".join(lines) + "\n"


def publish_fleet_report(spark: SparkSession, root: str, out_path: str) -> str:
    """Render the fleet report and write it as one Markdown text file under ``out_path``."""
    catalog = read_catalog(spark, root)
    text = render_fleet_report(reports.fleet_report(catalog), reports.fleet_by_type(catalog))
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(out_path)
    return text


def fleet_wifi_rollout(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's WiFi tiers after every landed day, and aircraft newly upgraded to high speed."""
    days = read_table(spark, root, "flight_pages", ["fetch_date"]).distinct()
    return reports.wifi_rollout(read_catalog(spark, root), _observed(spark, root), days)
