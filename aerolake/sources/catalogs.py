"""Airline catalog documents: one JSON document per airline, ``{code}.json``.

A document is an envelope (schema version, generation time, airline, count)
around the airline's aircraft in publication order, each with its nested
structs and history. Nulls are written as explicit fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.fleet import CATALOG_SCHEMA, catalog_order
from aerolake.sources.files import write_documents

SCHEMA_VERSION = "1.0.0"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RECORD_COLUMNS = ["registration", "airline_name", "icao24", "status", "aircraft_type", "operator", "cabin",
                  "connectivity", "tracking", "metadata", "history"]


def _record_type(spark: SparkSession) -> str:
    fields = spark.createDataFrame([], CATALOG_SCHEMA).select(*RECORD_COLUMNS).schema
    return fields.simpleString()[len("struct"):]


def document_frame(catalog: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """One row per airline: the envelope and its aircraft in publication order."""
    order = catalog_order(F.col("aircraft_type.iata_code"), F.col("registration"))
    keyed = catalog.select("airline_code", F.struct(order[0].alias("k0"), order[1].alias("k1"),
                                                    F.struct(*RECORD_COLUMNS).alias("record")).alias("_e"))
    return keyed.groupBy("airline_code").agg(F.array_sort(F.collect_list("_e")).alias("_items")).select(
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(generated_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z")
        .alias("generated_at"),
        "airline_code",
        F.get(F.col("_items"), 0)["record"]["airline_name"].alias("airline_name"),
        F.size("_items").cast("int").alias("aircraft_count"),
        F.transform("_items", lambda e: e["record"]).alias("aircraft"))


def write_catalog_documents(catalog: DataFrame, out_root: str, generated_at: dt.datetime) -> str:
    """Write ``{out_root}/{code}.json`` per airline; returns ``out_root``.

    In a file name, a slash of the code is %2F and a per cent sign %25.
    """
    documents = document_frame(catalog, generated_at)
    name = F.replace(F.replace("airline_code", F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
    content = F.to_json(F.struct(*documents.columns), {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT})
    write_documents(documents.select(F.concat(name, F.lit(".json")).alias("path"), content.alias("content")), out_root)
    return out_root


def _decoded(name: Column) -> Column:
    """The text with its per cent escapes resolved, or as it is where these aren't escapes."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def read_catalog_documents(spark: SparkSession, root: str) -> DataFrame:
    """All aircraft of every ``{code}.json`` document, airline code from the file name.

    A folder without documents yields an empty catalog, not an error.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*.json")
    if not pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    doc_schema = (f"schema_version string, generated_at string, airline_code string, airline_name string, "
                  f"aircraft_count int, aircraft array<struct{_record_type(spark)}>")
    docs = (spark.read.schema(doc_schema).option("multiLine", "true").option("timestampFormat", TIME_FORMAT)
            .json(f"{root.rstrip('/')}/*.json"))
    # Spark gives the file name with escapes of its own around those of the writer.
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1)
    return (docs.select(_decoded(_decoded(name)).alias("airline_code"), F.explode("aircraft").alias("a"))
            .select(F.col("a.registration").alias("registration"), "airline_code",
                    *[F.col(f"a.{c}").alias(c) for c in RECORD_COLUMNS if c != "registration"]))


def document_summary(catalog: DataFrame) -> DataFrame:
    """Per airline: aircraft count, registrations in publication order, total history entries."""
    order = catalog_order(F.col("aircraft_type.iata_code"), F.col("registration"))
    keyed = catalog.select("airline_code", F.struct(order[0].alias("k0"), order[1].alias("k1"),
                                                    F.col("registration").alias("r")).alias("_e"),
                           F.size("history").alias("_h"))
    return keyed.groupBy("airline_code").agg(
        F.count(F.lit(1)).cast("int").alias("aircraft_count"),
        F.transform(F.array_sort(F.collect_list("_e")), lambda e: e["r"]).alias("registrations"),
        F.sum("_h").cast("bigint").alias("history_entries"))
