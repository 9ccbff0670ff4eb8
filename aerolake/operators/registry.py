"""Registry version history: flatten daily snapshots and keep only new record versions.

A record version is the canonical content of every column but
``download_date``. The history keeps the first row of each version with its
original values, so owner A -> B -> A stores two rows and a deregistration
leaves no trace. Versions are found with a SHA-256 fingerprint of the
canonical cells; merging is an anti join on the fingerprint, and picking the
first row of a version is an arg-min aggregate, so both shuffle only on the
fingerprint and combine map-side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.functions import registry as rf

# Top-level snapshot columns kept as they are, in output order.
TOP_COLUMNS = ["transponder_code", "unique_regulatory_id", "serial_number"]
# Nested struct fields, flattened with their prefixes, in output order.
NESTED = [
    ("registrant", "registrant_", ["name", "street", "city", "state", "zip_code", "county", "country", "type"]),
    ("aircraft", "aircraft_", ["manufacturer", "model", "type", "seats"]),
    ("engine", "engine_", ["manufacturer", "model", "type"]),
    ("certification", "certificate_", ["classification", "operations"]),
]
HISTORY_COLUMNS = (
    ["download_date", "transponder_code_hex", "registration_number", "airframe_id", *TOP_COLUMNS,
     "aircraft_type_2", "engine_type_2"]
    + [prefix + f for _, prefix, fields in NESTED for f in fields]
)
CONTENT_COLUMNS = [c for c in HISTORY_COLUMNS if c != "download_date"]


def _cell(c: Column) -> Column:
    """Null and the literal text 'None' become ''; other values unchanged."""
    return F.when(c.isNull() | (c == "None"), F.lit("")).otherwise(c)


def flatten(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per snapshot row, with prefixes, renamed clashes and the entity key, and ``keep`` columns as they are."""
    nested = {}
    for struct_name, prefix, fields in NESTED:
        for f in fields:
            value = F.col(struct_name).getField(f)
            if f == "operations":
                value = F.to_json(value)
            nested[prefix + f] = _cell(value)
    return snapshots.select(
        "download_date",
        _cell(F.col("transponder_code_hex")).alias("transponder_code_hex"),
        _cell(F.col("registration_number")).alias("registration_number"),
        rf.airframe_key(F.col("aircraft.manufacturer"), F.col("aircraft.model"), F.col("serial_number"))
        .alias("airframe_id"),
        *[_cell(F.col(c)).alias(c) for c in TOP_COLUMNS],
        _cell(F.col("aircraft_type")).alias("aircraft_type_2"),
        _cell(F.col("engine_type")).alias("engine_type_2"),
        *[v.alias(k) for k, v in nested.items()], *keep)


def align(flat: DataFrame, history_columns: list[str]) -> DataFrame:
    """Project a flattened snapshot onto the history's columns, all text.

    A history column missing from the snapshot is an error: the merge must
    never silently drop history fields.
    """
    missing = [c for c in history_columns if c not in flat.columns]
    if missing:
        raise ValueError(f"snapshot lacks history columns: {missing}")
    return flat.select(*[F.date_format(c, "yyyy-MM-dd").alias(c) if c == "download_date"
                         else F.col(c).cast("string").alias(c) for c in history_columns])


def with_fingerprint(df: DataFrame, content: list[str] = CONTENT_COLUMNS) -> DataFrame:
    return rf.with_fingerprint(df, content)


def first_versions(rows: DataFrame, columns: list[str] = HISTORY_COLUMNS, then_by: tuple[str, ...] = ()) -> DataFrame:
    """Earliest row of each fingerprint, ties broken by ``then_by`` columns and then by the row's own values."""
    content = [c for c in columns if c != "download_date"]
    best = F.min(F.struct("download_date", *then_by, F.struct(*columns).alias("row"))).alias("_first")
    return (with_fingerprint(rows, content).groupBy("fingerprint").agg(best)
            .select("fingerprint", *[F.col(f"_first.row.{c}").alias(c) for c in columns]))


def merge_history(history: DataFrame, new_rows: DataFrame, history_fingerprints: DataFrame | None = None,
                  columns: list[str] | None = None, then_by: tuple[str, ...] = ()) -> DataFrame:
    """History plus the first row of every version it does not hold yet.

    ``history_fingerprints`` may be the stored fingerprints of the history;
    without it they are computed from the history rows. ``then_by`` names
    columns of the new rows that decide between equal versions of one date.
    """
    columns = columns or history.columns
    content = [c for c in columns if c != "download_date"]
    if history_fingerprints is None:
        history_fingerprints = with_fingerprint(history, content).select("fingerprint")
    fresh = first_versions(new_rows.select(*columns, *then_by), columns, then_by).join(history_fingerprints, "fingerprint", "left_anti")
    return history.select(*columns).unionByName(fresh.select(*columns))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each file split its falling dates, and one row with its size and its outer dates."""
    names = ["file", "begin", "place", "is_split", "previous_date", "download_date"]
    split, rows = None, []

    def closed(split: tuple, size: int, first: str, last: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*split, size, True)] +
                                          [pa.array([v], pa.string()) for v in (last, first)], names=names)

    for batch in batches:
        files, begins, dates = batch.columns
        moved = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(begins[1:], begins[:-1]))
        edges = [0, *(np.flatnonzero(moved.to_numpy(zero_copy_only=False)) + 1), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:]):
            if start == end:
                continue
            key, own = (files[start].as_py(), begins[start].as_py()), dates[start:end]
            if key != split:
                if split is not None:
                    yield closed(split, *rows)
                split, rows = key, [0, own[0].as_py(), None]
            else:
                own = pa.concat_arrays([pa.array([rows[2]], own.type), own])
            falls = np.flatnonzero(pc.fill_null(pc.less(own[1:], own[:-1]), False).to_numpy(zero_copy_only=False)) + 1
            size = end - start
            if len(falls):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key[0]] * len(falls)), pa.array([key[1]] * len(falls)),
                     pa.array(rows[0] + falls - (len(own) - size)), pa.array([False] * len(falls)),
                     own.take(pa.array(falls - 1)), own.take(pa.array(falls))], names=names)
            rows = [rows[0] + size, rows[1], own[-1].as_py()]
    if split is not None:
        yield closed(split, *rows)


def date_regressions(history: DataFrame) -> DataFrame:
    """Rows whose download_date text is earlier than the row before it in load order.

    ``history`` is read from files; load order is file, then position. Tasks
    compare neighbours within the file splits that they read. Between splits
    only their first and last dates meet, one row per split.
    """
    rows = history.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin"),
                          F.col("download_date").cast("string").alias("download_date"))
    found = rows.mapInArrow(_neighbours, "file string, begin long, place long, is_split boolean, previous_date string, "
                                         "download_date string")
    order = Window.orderBy("file", "begin")
    splits = found.filter("is_split").select(
        "file", "begin", F.coalesce(F.sum("place").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"), F.lag("previous_date").over(order).alias("last_date"), F.col("download_date").alias("first_date"))
    inside = (found.filter("not is_split").join(splits, ["file", "begin"])
              .select((F.col("before") + F.col("place")).alias("row_number"), "previous_date", "download_date"))
    across = splits.filter("first_date < last_date").select(
        F.col("before").alias("row_number"), F.col("last_date").alias("previous_date"),
        F.col("first_date").alias("download_date"))
    return inside.unionByName(across)


def field_changes(versions: DataFrame, key: str = "registration_number",
                  skip: tuple[str, ...] = ("download_date", "registration_number", "airframe_id")) -> DataFrame:
    """Per key, one row per field whose canonical value differs between consecutive versions.

    Versions are ordered by date, ties by their canonical content text; the
    window partitions by key, whose size is its number of versions.
    """
    fields = [c for c in versions.columns if c not in skip and c != "fingerprint"]
    content = [c for c in CONTENT_COLUMNS if c in versions.columns]
    canon = rf.with_canonical(versions, content, "_k_")
    staged = canon.select(key, F.to_date("download_date").alias("_day"),
                          F.to_json(F.array(*[F.col(f"_k_{c}") for c in content])).alias("_content"),
                          *[F.struct(F.col(f"_k_{c}").alias("k"), F.col(c).alias("v")).alias(c) for c in fields])
    w = Window.partitionBy(key).orderBy("_day", "_content")
    with_prev = staged.select(key, "_day", *fields, *[F.lag(c).over(w).alias(f"_p_{c}") for c in fields])
    entries = F.array(*[F.when(F.col(f"_p_{c}").isNotNull() & (F.col(f"_p_{c}")["k"] != F.col(c)["k"]),
                               F.struct(F.lit(c).alias("field"), F.col(f"_p_{c}")["v"].alias("old_value"),
                                        F.col(c)["v"].alias("new_value"))) for c in fields])
    return (with_prev.select(key, F.col("_day").alias("download_date"),
                             F.inline(F.filter(entries, lambda e: e.isNotNull())))
            .select(key, "download_date", "field", "old_value", "new_value"))


def enrich_registry(master: DataFrame, models: DataFrame, engines: DataFrame,
                    model_key: list[str], engine_key: list[str]) -> DataFrame:
    """Attach the aircraft model and engine reference records to each master registration.

    Either record may be absent (left joins). The reference tables are keyed
    by their model codes and hold one row per key; the planner broadcasts
    them when their measured size is small and shuffles otherwise.
    """
    aircraft = models.select(*model_key, F.struct(*[c for c in models.columns if c not in model_key])
                             .alias("aircraft"))
    engine = engines.select(*engine_key, F.struct(*[c for c in engines.columns if c not in engine_key])
                            .alias("engine"))
    return master.join(aircraft, on=model_key, how="left").join(engine, on=engine_key, how="left")


def ownership_periods(snapshots: DataFrame) -> DataFrame:
    """Runs of successive snapshot days on which a registration is listed with the same owner, and how each ended.

    ``ended_by`` is 'transfer' if the next snapshot day lists another owner,
    'removed' if it doesn't list the registration, and null if the run reaches
    the last snapshot day. Null, blank and 'None' owners count as ''. If a day
    lists several owners, the least one with a name counts.

    The distinct days, a few per week at most, are numbered by what follows
    them. The window per registration has one row for each of its days.
    """
    days = snapshots.select("download_date").distinct().select(
        "download_date", F.lead("download_date").over(Window.orderBy("download_date")).alias("next_day"))
    name = F.nullif(_cell(rf.strip_text(F.col("registrant.name"))), F.lit(""))
    listed = (snapshots.groupBy("registration_number", "download_date").agg(F.coalesce(F.min(name), F.lit("")).alias("owner"))
              .join(days, "download_date"))
    order = Window.partitionBy("registration_number").orderBy("download_date")
    goes_on = ((F.lag("owner").over(order) == F.col("owner"))
               & (F.lag("next_day").over(order) == F.col("download_date")))
    ending = F.when(F.lead("download_date").over(order) == F.col("next_day"), F.lit("transfer")).when(
        F.col("next_day").isNotNull(), F.lit("removed"))
    runs = listed.select("*", F.when(goes_on, 0).otherwise(1).alias("starts"), ending.alias("ending"))
    return (runs.withColumn("run", F.sum("starts").over(order)).groupBy("registration_number", "owner", "run")
            .agg(F.min("download_date").alias("from_date"), F.max("download_date").alias("to_date"),
                 F.max_by("ending", "download_date").alias("ended_by")).drop("run"))
