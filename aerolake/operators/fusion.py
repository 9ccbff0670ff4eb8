"""What sightings, the registry and the community say about the same aircraft address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS = r"^[0-9A-F]{6}$"


def _text(name: str) -> Column:
    """Trimmed text, null where nothing is left."""
    return F.nullif(F.trim(name), F.lit(""))


def _least(**columns: Column) -> Column:
    """A struct of the columns whose minimum takes the least texts, missing ones last."""
    parts = [part for name, column in columns.items()
             for part in (column.isNull().alias(f"no_{name}"), column.alias(name))]
    return F.struct(*parts)


def fused_airframes(daily: DataFrame, registry: DataFrame, submissions: DataFrame) -> DataFrame:
    """One row per aircraft address known to any source, with each source's registration and whether they agree.

    ``daily`` holds daily sightings with ``export_day``, ``registry`` the flat
    rows of one snapshot day, ``submissions`` parsed submissions. The last
    sighted day counts, and in the registry the least registration. Addresses
    that aren't six hex digits are left out. The sources are stacked and
    aggregated once, so that no source is joined with another.
    """
    seen = daily.select(F.upper("icao").alias("icao"), F.struct(
        (-F.unix_date("export_day")).alias("order"), F.col("time"), _least(r=_text("r"), t=_text("t")).alias("identity"),
        F.col("export_day").alias("day")).alias("seen"))
    listed = registry.select(F.upper("transponder_code_hex").alias("icao"), _least(
        registration=_text("registration_number"), owner=_text("registrant_name")).alias("listed"))
    claimed = submissions.select(F.upper("transponder_code_hex").alias("icao"), F.lit(1).cast("long").alias("claim"),
                                 _text("registration_number").alias("claimed"))
    every = (seen.unionByName(listed, allowMissingColumns=True).unionByName(claimed, allowMissingColumns=True)
             .filter(F.col("icao").rlike(ADDRESS)))
    merged = every.groupBy("icao").agg(
        F.min("seen").alias("seen"), F.min("listed").alias("listed"),
        F.coalesce(F.sum("claim"), F.lit(0).cast("long")).alias("claims"),
        F.array_sort(F.collect_set("claimed")).alias("claimed_registrations"))
    known = F.array_distinct(F.array_compact(F.concat(
        F.array("seen.identity.r", "listed.registration"), F.col("claimed_registrations"))))
    return merged.select(
        "icao", F.col("seen.day").alias("last_sighted"), F.col("seen.identity.r").alias("sighted_registration"),
        F.col("seen.identity.t").alias("sighted_type"), F.col("listed.registration").alias("registry_registration"),
        F.col("listed.owner").alias("registry_owner"), "claims", "claimed_registrations",
        (F.col("seen").isNotNull().cast("int") + F.col("listed").isNotNull().cast("int")
         + (F.col("claims") > 0).cast("int")).alias("sources"),
        F.when(F.size(known) > 0, F.size(known) == 1).alias("agree"))
