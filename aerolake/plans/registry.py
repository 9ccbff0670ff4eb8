"""Registry jobs over a data folder holding ``registry_snapshots`` and ``registry_history``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.functions import registry as rf
from aerolake.operators import registry as ops
from aerolake.plans import sightings
from aerolake.sources import registry_archives, releases
from aerolake.sources.tables import read_table


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_snapshots")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_history")


def flatten_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row flattened to the fixed wide column order, with the entity key."""
    return ops.flatten(read_snapshots(spark, root))


def registry_airframe_keys(spark: SparkSession, root: str) -> DataFrame:
    """Normalised manufacturer|model|serial key of every snapshot row."""
    snaps = read_table(spark, root, "registry_snapshots", ["download_date", "registration_number", "aircraft",
                                                           "serial_number"])
    return snaps.select("download_date", "registration_number",
                        rf.airframe_key(F.col("aircraft.manufacturer"), F.col("aircraft.model"),
                                        F.col("serial_number")).alias("airframe_id"))


def registry_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each flattened snapshot row's canonical content."""
    flat = ops.flatten(read_snapshots(spark, root))
    return ops.with_fingerprint(flat).select("download_date", "registration_number", "fingerprint")


def registry_first_versions(spark: SparkSession, root: str) -> DataFrame:
    """Earliest row of each distinct record version across all snapshots, original values kept."""
    return ops.first_versions(ops.flatten(read_snapshots(spark, root))).select(*ops.HISTORY_COLUMNS)


def align_snapshot_columns(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The latest (or given) snapshot projected onto the history's column list, as text."""
    flat = ops.flatten(read_snapshots(spark, root))
    if day is None:
        # The newest snapshot date from a one-column scan (Parquet min/max statistics make it cheap).
        day = read_table(spark, root, "registry_snapshots", ["download_date"]).agg(F.max("download_date")).first()[0]
    day = _date(day)
    history_columns = read_history(spark, root).columns
    return ops.align(flat.filter(F.col("download_date") == F.lit(day)), history_columns)


def registry_daily_release(spark: SparkSession, root: str, day=None) -> DataFrame:
    """History plus the snapshot's record versions never seen before (default: latest snapshot)."""
    history = read_history(spark, root)
    return ops.merge_history(history, align_snapshot_columns(spark, root, day))


def registry_backfill(spark: SparkSession, root: str) -> DataFrame:
    """History continued with every snapshot date in one pass; each new version at its earliest row."""
    history = read_history(spark, root)
    snapshots = ops.align(ops.flatten(read_snapshots(spark, root)), history.columns)
    return ops.merge_history(history, snapshots)


def registry_snapshot_zips(spark: SparkSession, root: str) -> DataFrame:
    """Every registration of every readable registry archive, in the shape of the snapshot table."""
    return registry_archives.registry_snapshots(read_table(spark, root, "registry_archives", ["path", "content"])).drop("path")


def registry_archive_release(spark: SparkSession, root: str) -> DataFrame:
    """History continued with the registry archives as issued; of equal rows of one date, the least path's counts."""
    history = read_history(spark, root)
    snapshots = registry_archives.registry_snapshots(read_table(spark, root, "registry_archives", ["path", "content"]))
    flat = ops.align(ops.flatten(snapshots, keep=("path",)), [*history.columns, "path"])
    return ops.merge_history(history, flat, then_by=("path",))


def _publish_history(spark: SparkSession, merged: DataFrame, out_root: str) -> dict:
    """Write a version history as one release named by its dates, and its fingerprints.

    The release is checked as written, so dates that go backwards anywhere
    in it are counted.
    """
    bounds = merged.agg(F.min("download_date").alias("s"), F.max("download_date").alias("e")).first()
    path = releases.write_csv_release(merged, out_root, "registry_history", _date(bounds["s"]), _date(bounds["e"]))
    written = releases.read_text_csv(spark, path, merged.columns)
    content = [c for c in merged.columns if c != "download_date"]
    fp_path = f"{out_root}/fingerprints"
    ops.with_fingerprint(written, content).select("fingerprint").distinct().write.mode("errorifexists").parquet(fp_path)
    return {"history": path, "fingerprints": fp_path,
            "date_regressions": ops.date_regressions(releases.read_csv_parts(spark, path, merged.columns)).count()}


def publish_daily_release(spark: SparkSession, root: str, out_root: str, day=None,
                          history_fingerprints: str | None = None) -> dict:
    """Daily job: merge the snapshot, write the history CSV and its fingerprints, and check the release's date order.

    Stored fingerprints of the previous day, when given, spare re-hashing the
    whole history. The input history is never overwritten.
    """
    stored = spark.read.parquet(history_fingerprints) if history_fingerprints else None
    merged = ops.merge_history(read_history(spark, root), align_snapshot_columns(spark, root, day), stored)
    return _publish_history(spark, merged, out_root)


def publish_backfill(spark: SparkSession, root: str, out_root: str) -> dict:
    """Write the history continued with every snapshot as one release."""
    return _publish_history(spark, registry_backfill(spark, root), out_root)


def publish_archive_release(spark: SparkSession, root: str, out_root: str) -> dict:
    """Write the history continued with the registry archives, and a table of the archives that gave nothing."""
    written = _publish_history(spark, registry_archive_release(spark, root), out_root)
    rejects = registry_archives.archive_rejects(read_table(spark, root, "registry_archives", ["path", "content"]))
    rejects.write.mode("errorifexists").parquet(f"{out_root}/rejected_archives")
    return written | {"rejects": f"{out_root}/rejected_archives"}


def registry_date_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the history whose download_date goes backwards in load order."""
    return ops.date_regressions(read_history(spark, root))


def registry_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per registration: versions, first and last date, distinct entity keys."""
    versions = registry_backfill(spark, root)
    return versions.groupBy("registration_number").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.to_date("download_date")).alias("first_date"),
        F.max(F.to_date("download_date")).alias("last_date"),
        F.count_distinct(F.when(F.col("airframe_id") != "||", F.col("airframe_id"))).alias("airframes"))


def registry_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Field-level changes between consecutive versions of each registration."""
    return ops.field_changes(registry_backfill(spark, root))


def sightings_registry_fusion(spark: SparkSession, root: str) -> DataFrame:
    """Daily sightings with the registry record current on each day, matched by transponder address.

    An as-of join written as one window per address: registry rows and
    sightings are ordered by date (registry first on equal dates) and each
    sighting takes the last registry row before it. No sighting is paired
    with more than the one row it keeps.
    """
    daily = sightings.daily_airframes_with_day(spark, root).select("icao", F.col("export_day").alias("day"), "r")
    flat = ops.flatten(read_snapshots(spark, root)).select(
        "download_date", "transponder_code_hex", "registration_number", "airframe_id", "registrant_name")
    per_day = flat.groupBy("transponder_code_hex", "download_date").agg(
        F.min(F.struct("registration_number", "airframe_id", "registrant_name")).alias("_reg"))
    reg_side = per_day.select(F.col("transponder_code_hex").alias("_addr"), F.col("download_date").alias("_at"),
                              F.lit(0).alias("_kind"), "_reg")
    # Non-ICAO addresses never match; they skip the window instead of forming one null-key group.
    addr = F.when(~F.contains(F.col("icao"), F.lit("~")), F.upper("icao"))
    sight_side = daily.filter(addr.isNotNull()).select(
        addr.alias("_addr"), F.col("day").alias("_at"), F.lit(1).alias("_kind"), "icao", "day", "r")
    unmatched = daily.filter(addr.isNull()).select("icao", "day", "r", F.lit(None).cast(per_day.schema["_reg"].dataType)
                                                   .alias("_match"))
    timeline = reg_side.unionByName(sight_side, allowMissingColumns=True)
    w = Window.partitionBy("_addr").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (timeline.select("*", F.last("_reg", ignorenulls=True).over(w).alias("_match"))
               .filter(F.col("_kind") == 1).select("icao", "day", "r", "_match").unionByName(unmatched))
    reg = F.col("_match.registration_number")
    return matched.select(
        "icao", "day", "r", reg.alias("registration_number"), F.col("_match.airframe_id").alias("airframe_id"),
        F.col("_match.registrant_name").alias("registrant_name"),
        F.when((F.col("r") == "") | reg.isNull(), F.lit(None).cast("boolean")).otherwise(F.col("r") == reg)
        .alias("reg_agrees"))


def registry_history_csv_columns() -> list[str]:
    return list(ops.HISTORY_COLUMNS)


def read_history_release(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A published history CSV read back as all-text columns by header name, null as ''."""
    return releases.read_text_csv(spark, path, columns)



def airframe_identity_links(spark: SparkSession, root: str) -> DataFrame:
    """Transponder addresses and registrations grouped into connected identity clusters.

    Links come from observations (address with a registration), registry
    snapshots and parseable submissions.
    """
    from aerolake.operators import identity
    from aerolake.operators import submissions as subs

    obs = read_table(spark, root, "observations", ["icao", "r"]).distinct()
    flat = ops.flatten(read_snapshots(spark, root)).select("transponder_code_hex", "registration_number")
    parsed = subs.parse_files(read_table(spark, root, "submission_files", ["path", "content"]))
    recs = parsed.filter((F.col("status") == "ok") & F.col("is_object")
                         & (F.col("registration_number__type") == "string")
                         & (F.col("transponder_code_hex__type") == "string"))
    edges = (identity.edges_from(obs, F.col("icao"), F.col("r"))
             .unionByName(identity.edges_from(flat, F.col("transponder_code_hex"), F.col("registration_number")))
             .unionByName(identity.edges_from(recs, F.col("transponder_code_hex"), F.col("registration_number"))))
    return identity.clusters_with_size(identity.connected_components(edges))


def registry_current_records(spark: SparkSession, root: str) -> DataFrame:
    """The newest known record version of each registration in the continued history.

    An arg-max aggregate per registration over the versions (newest download
    date, ties broken by the version's values), combined map-side.
    """
    versions = registry_backfill(spark, root)
    cols = versions.columns
    newest = F.max(F.struct(*[F.col(c) for c in cols])).alias("_v")
    return versions.groupBy("registration_number").agg(newest).select(*[F.col(f"_v.{c}").alias(c) for c in cols])


def registry_ownership_periods(spark: SparkSession, root: str) -> DataFrame:
    """Who owned each registration when, with the transfers and removals between the snapshots."""
    return ops.ownership_periods(read_table(spark, root, "registry_snapshots",
                                            ["download_date", "registration_number", "registrant"]))
