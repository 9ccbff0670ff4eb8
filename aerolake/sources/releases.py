"""Published CSV releases: writing, reading back, and date ranges from names.

A release is a folder ``{name}_{start}_{end}.csv`` of CSV parts with a header
row. Text survives a round trip: no trimming, quotes escaped by doubling,
'' written as "" and null written as nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that keep text exact in both directions.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
}
# Release names carry their first and last covered day.
RELEASE_NAME_PATTERN = r"([A-Za-z0-9]+(?:_[A-Za-z]+)*)_(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})"


def release_name(name: str, start: dt.date, end: dt.date) -> str:
    return f"{name}_{start.isoformat()}_{end.isoformat()}"


def write_csv_release(df: DataFrame, root: str, name: str, start: dt.date, end: dt.date,
                      gzip: bool = False) -> str:
    """Write ``df`` as the release ``{root}/{name}_{start}_{end}.csv``; returns the folder.

    Nested cells are written as JSON text. An empty table still yields a
    header line.
    """
    out = df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
                      for f in df.schema.fields])
    path = f"{root.rstrip('/')}/{release_name(name, start, end)}.csv"
    writer = out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)
    return path


def read_csv_parts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV parts as they are: all-text columns matched by header name, with the files' metadata."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV parts as all-text columns matched by header name; null becomes ''."""
    return read_csv_parts(spark, path, columns).select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def parse_iso_time(text: Column) -> Column:
    """ISO timestamp text with or without a zone offset; unparseable gives null."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][XXX][XX]")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS][XXX][XX]")),
    )


def read_sighting_history(spark: SparkSession, path: str, attrs: list[str]) -> DataFrame:
    """Read a sightings release back: typed time, attributes as text with null as ''."""
    df = read_text_csv(spark, path, ["time", "icao", *attrs])
    return df.withColumn("time", parse_iso_time(F.nullif(F.col("time"), F.lit(""))))


def release_ranges(df: DataFrame, *keep: str) -> DataFrame:
    """Start and end day of each row's release, taken from its file path."""
    path = F.col("_metadata.file_path")
    return df.select(*keep,
        F.to_date(F.nullif(F.regexp_extract(path, RELEASE_NAME_PATTERN, 2), F.lit(""))).alias("start_date"),
        F.to_date(F.nullif(F.regexp_extract(path, RELEASE_NAME_PATTERN, 3), F.lit(""))).alias("end_date"))
