"""Raw flight-trace files to observation rows.

A trace file is a gzip-compressed JSON object (despite its ``.json`` name):
a header (``icao``, ``timestamp`` in epoch seconds, optional registry fields)
and ``trace``, an array of 14-slot points. Decompression runs in a small
Arrow function; the JSON is parsed once into a variant and every field is read
with JVM expressions. A file that cannot be used is rejected whole, with the
first reason that applies, and never fails the run.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


DATA_SOURCE = "adsb.lol"
POINT_SLOTS = 14
TEXT_BYTES = 4 << 20      # of decompressed traces that a task's Python holds before it passes them on
# Rejection reasons, in the order they are checked.
REJECT_REASONS = ["not_gzip", "bad_json", "missing_field", "short_point", "bad_year", "empty_trace", "shadowed"]

# The observation table: 60 point columns in their fixed order, with Spark types.
OBSERVATION_SCHEMA = [
    ("time", "timestamp"), ("icao", "string"), ("r", "string"), ("t", "string"), ("dbFlags", "int"),
    ("noRegData", "boolean"), ("ownOp", "string"), ("year", "int"), ("desc", "string"), ("lat", "double"),
    ("lon", "double"), ("alt_baro", "int"), ("on_ground", "boolean"), ("ground_speed", "float"),
    ("track_degrees", "float"), ("flags", "bigint"), ("vertical_rate", "int"), ("source", "string"),
    ("geometric_altitude", "int"), ("geometric_vertical_rate", "int"), ("indicated_airspeed", "int"),
    ("roll_angle", "float"),
    ("aircraft_alert", "bigint"), ("aircraft_alt_geom", "bigint"), ("aircraft_gva", "bigint"),
    ("aircraft_nac_p", "bigint"), ("aircraft_nac_v", "bigint"), ("aircraft_nic", "bigint"),
    ("aircraft_nic_baro", "bigint"), ("aircraft_rc", "bigint"), ("aircraft_sda", "bigint"),
    ("aircraft_sil", "bigint"), ("aircraft_sil_type", "string"), ("aircraft_spi", "bigint"),
    ("aircraft_track", "double"), ("aircraft_type", "string"), ("aircraft_version", "bigint"),
    ("aircraft_category", "string"), ("aircraft_emergency", "string"), ("aircraft_flight", "string"),
    ("aircraft_squawk", "string"), ("aircraft_baro_rate", "bigint"), ("aircraft_nav_altitude_fms", "bigint"),
    ("aircraft_nav_altitude_mcp", "bigint"), ("aircraft_nav_modes", "array<string>"),
    ("aircraft_nav_qnh", "double"), ("aircraft_geom_rate", "bigint"), ("aircraft_ias", "bigint"),
    ("aircraft_mach", "double"), ("aircraft_mag_heading", "double"), ("aircraft_oat", "bigint"),
    ("aircraft_roll", "double"), ("aircraft_tas", "bigint"), ("aircraft_tat", "bigint"),
    ("aircraft_true_heading", "double"), ("aircraft_wd", "bigint"), ("aircraft_ws", "bigint"),
    ("aircraft_track_rate", "double"), ("aircraft_nav_heading", "double"), ("data_source", "string"),
]
OBSERVATION_COLUMNS = [name for name, _ in OBSERVATION_SCHEMA]
# Point slots after the offset, in order, with their column names.
POINT_FIELDS = [(1, "lat"), (2, "lon"), (4, "ground_speed"), (5, "track_degrees"), (6, "flags"),
                (7, "vertical_rate"), (9, "source"), (10, "geometric_altitude"), (11, "geometric_vertical_rate"),
                (12, "indicated_airspeed"), (13, "roll_angle")]
# Header fields with their defaults for absent keys (an explicit null stays null).
TEXT_HEADER = ["r", "t", "ownOp", "desc"]
_TYPES = dict(OBSERVATION_SCHEMA)
_PATH_DATE = r"(\d{4})/(\d{2})/(\d{2})/"


def path_day(path: Column) -> Column:
    """The export day named by a trace path's YYYY/MM/DD folders; null when absent or impossible."""
    parts = [F.regexp_extract(path, _PATH_DATE, i) for i in (1, 2, 3)]
    return F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")


def strict_json(text: str) -> str:
    """The text of one JSON value, fit for a variant: of a repeated key, the last value counts.

    Anything else, such as text after the value, raises ValueError.
    """
    repeated = []

    def last_values(pairs):
        fields = dict(pairs)
        if len(fields) < len(pairs):
            repeated.append(True)
        return fields

    def no_number(name):
        raise ValueError(f"not a JSON number: {name}")

    value = json.loads(text, object_pairs_hook=last_values, parse_constant=no_number)
    return json.dumps(value) if repeated else text


def _text_of(content: bytes | None) -> tuple[str | None, str | None]:
    """The JSON text of a trace file, or why there is none: no complete gzip data, or other text than JSON."""
    try:
        if not content:
            return None, "not_gzip"
        raw = gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        return None, "not_gzip"
    try:
        return strict_json(raw.decode("utf-8")), None
    except (ValueError, RecursionError):
        return None, "bad_json"


def gunzip_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``content``, the last column, by its ``text`` and ``reason``.

    Texts are many times larger than their files, so they are passed on
    whenever TEXT_BYTES of them are ready, however many files a batch holds.
    """
    for batch in batches:
        begin, size, found = 0, 0, []
        for place, content in enumerate(batch.column("content"), 1):
            found.append(_text_of(content.as_py()))
            size += len(found[-1][0] or "")
            if size >= TEXT_BYTES or place == batch.num_rows:
                texts, reasons = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(begin, place - begin).columns[:-1], pa.array(texts, pa.string()),
                     pa.array(reasons, pa.string())], names=[*batch.schema.names[:-1], "text", "reason"])
                begin, size, found = place, 0, []


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    k = _kind(v)
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def _present(doc: Column, key: str) -> Column:
    return F.variant_get(doc, f"$.{key}", "variant").isNotNull()


def _non_null(doc: Column, key: str) -> Column:
    v = F.variant_get(doc, f"$.{key}", "variant")
    return v.isNotNull() & ~F.is_variant_null(v)


def same_name_key(path: Column) -> list[Column]:
    """Files sharing a file name and a day folder are copies of one trace."""
    return [F.regexp_extract(path, r"([^/]+)$", 1), path_day(path)]


def documents(files: DataFrame, shadow: bool = True) -> DataFrame:
    """Decompressed, parsed documents with their rejection reason (null when accepted).

    With ``shadow``, only the greatest path among copies of a trace counts.
    An aggregate over paths alone finds the traces that have copies, and only
    these few are joined to the files. Incremental readers pass
    ``shadow=False`` and apply the rule over every file seen.
    """
    files = files.select("path", "content")
    if shadow:
        name, day = same_name_key(F.col("path"))
        copied = (files.groupBy(name.alias("_name"), day.alias("_day"))
                  .agg(F.min("path").alias("_least"), F.max("path").alias("_greatest")).filter("_least < _greatest"))
        flagged = (files.join(copied, (name == F.col("_name")) & day.eqNullSafe(F.col("_day")), "left")
                   .select("path", "content", F.coalesce(F.col("path") < F.col("_greatest"), F.lit(False))
                           .alias("_shadowed")))
    else:
        flagged = files.select("path", "content", F.lit(False).alias("_shadowed"))
    unzipped = flagged.select("path", "_shadowed", "content").mapInArrow(
        gunzip_texts, "path string, _shadowed boolean, text string, reason string")
    staged = unzipped.select("path", "_shadowed", F.col("reason").alias("_zr"), F.try_parse_json("text").alias("doc"))
    d = F.col("doc")
    trace = F.try_variant_get(d, "$.trace", "array<variant>")
    year = F.variant_get(d, "$.year", "variant")
    year_ok = (year.isNull() | _is_number(year)
               | ((_kind(year) == "STRING") & F.try_variant_get(year, "$", "string").rlike(r"^\s*[+-]?\d+\s*$")))
    short = F.exists(trace, lambda p: F.coalesce(F.size(F.try_variant_get(p, "$", "array<variant>")), F.lit(0))
                     < POINT_SLOTS)
    reason = (F.when(F.col("_zr").isNotNull(), F.col("_zr"))
              .when(d.isNull() | ~_kind(d).startswith("OBJECT"), F.lit("bad_json"))
              .when(~_non_null(d, "icao") | ~_non_null(d, "timestamp") | ~_non_null(d, "trace") | trace.isNull(),
                    F.lit("missing_field"))
              .when(short, F.lit("short_point"))
              .when(~year_ok, F.lit("bad_year"))
              .when(F.size(trace) == 0, F.lit("empty_trace")))
    return staged.select("path", "doc", F.coalesce(reason, F.when(F.col("_shadowed"), F.lit("shadowed")))
                         .alias("reason"))


def rejects(files: DataFrame, shadow: bool = True) -> DataFrame:
    """Every file that yields no rows, with the first reason that applies."""
    return documents(files, shadow).filter(F.col("reason").isNotNull()).select("path", "reason")


def _num(v: Column, spark_type: str) -> Column:
    """A numeric slot as the column type; non-numbers give null, fractions truncate toward zero."""
    as_double = F.when(_is_number(v), F.try_variant_get(v, "$", "double"))
    if spark_type in ("int", "bigint"):
        return as_double.try_cast(spark_type)
    return as_double.cast(spark_type)


def _text(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _detail(detail: Column, name: str, spark_type: str) -> Column:
    key = name[len("aircraft_"):]
    v = F.variant_get(detail, f"$.{key}", "variant")
    if spark_type == "string":
        return F.coalesce(F.try_variant_get(v, "$", "string"), F.lit(""))
    if spark_type == "array<string>":
        return F.coalesce(F.try_variant_get(v, "$", "array<string>"), F.array().cast("array<string>"))
    return _num(v, spark_type)


def observations(files: DataFrame, shadow: bool = True, keep_path: bool = False) -> DataFrame:
    """One row per point of every accepted file: the 60 observation columns plus ``export_day``."""
    docs = documents(files, shadow).filter(F.col("reason").isNull())
    d = F.col("doc")
    header = docs.select(
        "path",
        path_day(F.col("path")).alias("export_day"),
        F.try_variant_get(d, "$.icao", "string").alias("icao"),
        F.try_variant_get(d, "$.timestamp", "double").alias("_base"),
        *[F.when(_present(d, k), F.try_variant_get(d, f"$.{k}", "string")).otherwise(F.lit("")).alias(k)
          for k in TEXT_HEADER],
        F.when(_present(d, "dbFlags"), _num(F.variant_get(d, "$.dbFlags", "variant"), "int"))
        .otherwise(F.lit(0)).alias("dbFlags"),
        F.when(_present(d, "year"), F.coalesce(_num(F.variant_get(d, "$.year", "variant"), "int"),
                                               F.trim(F.try_variant_get(d, "$.year", "string")).try_cast("int")))
        .otherwise(F.lit(0)).alias("year"),
        F.when(_present(d, "noRegData"), F.try_variant_get(d, "$.noRegData", "boolean"))
        .otherwise(F.lit(False)).alias("noRegData"),
        F.posexplode(F.try_variant_get(d, "$.trace", "array<variant>")).alias("_i", "_p"))
    point = F.try_variant_get(F.col("_p"), "$", "array<variant>")
    alt = F.get(point, 3)
    detail = F.get(point, 8)
    offset = F.try_variant_get(F.get(point, 0), "$", "double")
    millis = F.round((F.col("_base") + offset) * F.lit(1000.0)).cast("bigint")
    cols = {
        "time": F.timestamp_millis(millis),
        "alt_baro": F.when(_is_number(alt), F.try_variant_get(alt, "$", "double").try_cast("int")),
        "on_ground": F.coalesce(F.when(_kind(alt) == "STRING", _text(alt) == "ground"), F.lit(False)),
        "data_source": F.lit(DATA_SOURCE),
    }
    for slot, name in POINT_FIELDS:
        v = F.get(point, slot)
        cols[name] = _text(v) if _TYPES[name] == "string" else _num(v, _TYPES[name])
    for name, spark_type in OBSERVATION_SCHEMA:
        if name.startswith("aircraft_"):
            cols[name] = _detail(detail, name, spark_type)
    out = header.select("*", *[c.alias(k) for k, c in cols.items()])
    extra = ["path"] if keep_path else []
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in OBSERVATION_SCHEMA], "export_day", *extra)


def write_observations(obs: DataFrame, path: str) -> None:
    """Append observations as Parquet partitioned by export day; Spark splits large days over several tasks."""
    obs.hint("rebalance", "export_day").write.mode("append").partitionBy("export_day").parquet(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The observation table at ``path`` with its fixed columns and ``export_day``; empty where nothing was written."""
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*OBSERVATION_SCHEMA, ("export_day", "date")])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
