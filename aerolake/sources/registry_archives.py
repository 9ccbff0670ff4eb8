"""Registry snapshots as issued: one zip archive per date, with the registrations and their reference tables as text.

``MASTER.txt`` lists the registrations. ``AIRCRAFT.txt`` and ``ENGINE.txt``
describe the models that its codes stand for. Tasks stream the lines of one
member each, with columns found by their names in the header line; Spark
keeps the last line of every key and joins the members by code. The snapshot
date is in the archive's file name.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MASTER, AIRCRAFT, ENGINE = "MASTER.txt", "AIRCRAFT.txt", "ENGINE.txt"
REGISTRANT = ["name", "street", "city", "state", "zip_code", "county", "country", "type"]
MASTER_COLUMNS = ["registration_number", "transponder_code_hex", "transponder_code", "unique_regulatory_id",
                  "serial_number", "aircraft_type", "engine_type", "aircraft_code", "engine_code", "classification",
                  "operations", *REGISTRANT]
AIRCRAFT_COLUMNS = ["manufacturer", "model", "type", "seats"]
ENGINE_COLUMNS = ["manufacturer", "model", "type"]

LINES_PER_BATCH = 20_000
LONGEST_VALUE = 1 << 30
DAMAGED = (zipfile.BadZipFile, EOFError, OSError, zlib.error, NotImplementedError, RuntimeError, ValueError)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """(path, content) of every ``*.zip`` below ``location``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
            .option("recursiveFileLookup", "true").load(location).select("path", "content"))


def snapshot_date(path: Column) -> Column:
    """The date in an archive's file name, or null."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.try_to_date(F.nullif(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1), F.lit("")), "yyyy-MM-dd")


def _member(archive: zipfile.ZipFile, name: str) -> str | None:
    return next((own for own in archive.namelist() if own.rsplit("/", 1)[-1].upper() == name.upper()), None)


def _problem(content: bytes | None) -> str | None:
    """Why an archive gives no rows: ``damaged`` (all members are read to their ends) or ``no_master``."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            if archive.testzip() is not None:
                return "damaged"
            return None if _member(archive, MASTER) else "no_master"
    except DAMAGED:
        return "damaged"


def member_lines(archives: DataFrame, member: str, columns: list[str]) -> DataFrame:
    """(path, line, ``columns``) of every line of ``member``, as text without outer white space; empty is null.

    A column that the header line doesn't name is null. An archive that is
    damaged anywhere has no lines of ``MASTER.txt``, and of other members
    those before the damage.
    """
    names = ["path", "line", *columns]

    def lines(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            name = _member(archive, member)
            if name is None:
                return
            with archive.open(name) as file:
                csv.field_size_limit(LONGEST_VALUE)
                rows = csv.reader(io.TextIOWrapper(file, encoding="utf-8-sig", errors="replace", newline=""))
                header = [title.strip() for title in next(rows, [])]
                places = [header.index(column) if column in header else None for column in columns]
                first = 0
                while block := list(islice(rows, LINES_PER_BATCH)):
                    values = [[(row[at].strip() or None) if at is not None and at < len(row) else None for row in block]
                              for at in places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(block)), pa.array(range(first, first + len(block)), pa.int64()),
                         *(pa.array(column, pa.string()) for column in values)], names=names)
                    first += len(block)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                content = content.as_py()
                if member == MASTER and _problem(content) is not None:
                    continue
                try:
                    yield from lines(path.as_py(), content)
                except DAMAGED:
                    continue

    texts = ", ".join(f"{column} string" for column in columns)
    return archives.select("path", "content").mapInArrow(read, f"path string, line long, {texts}")


def _last_lines(lines: DataFrame, key: str) -> DataFrame:
    """For each archive and key, the columns of the last line that has it."""
    values = [column for column in lines.columns if column not in ("path", "line", key)]
    return (lines.filter(F.col(key).isNotNull()).groupBy("path", key)
            .agg(F.max_by(F.struct(*values), "line").alias("last")))


def registry_snapshots(archives: DataFrame) -> DataFrame:
    """Snapshot rows with the ``path`` of their archive: the last line of each registration, with its reference records.

    ``archives`` has (path, content). ``aircraft`` and ``engine`` are null
    where the reference member or the code is missing. Archives without a
    date in their name, damaged ones and ones without ``MASTER.txt`` give no
    rows; ``archive_rejects`` lists them.
    """
    dated = archives.filter(snapshot_date(F.col("path")).isNotNull())
    master = (_last_lines(member_lines(dated, MASTER, MASTER_COLUMNS), "registration_number")
              .select("path", "registration_number", "last.*"))
    for name, member, columns in (("aircraft", AIRCRAFT, AIRCRAFT_COLUMNS), ("engine", ENGINE, ENGINE_COLUMNS)):
        code = f"{name}_code"
        records = _last_lines(member_lines(dated, member, ["code", *columns]), "code").select(
            "path", F.col("code").alias(code), F.col("last").alias(name))
        master = master.join(records, ["path", code], "left")
    operations = F.regexp_extract_all(F.coalesce("operations", F.lit("")), F.lit("(?s)."), F.lit(0))
    return master.select(
        "path", snapshot_date(F.col("path")).alias("download_date"), "registration_number", "transponder_code_hex",
        "transponder_code", "unique_regulatory_id", "serial_number", "aircraft_type", "engine_type",
        F.struct(*REGISTRANT).alias("registrant"), "aircraft", "engine",
        F.when(F.col("classification").isNotNull() | F.col("operations").isNotNull(),
               F.struct("classification", operations.alias("operations"))).alias("certification"))


def archive_rejects(archives: DataFrame) -> DataFrame:
    """(path, reason) of the archives that give no rows: ``undated``, ``damaged`` or ``no_master``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems = [_problem(content.as_py()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(problems, pa.string())],
                                             names=["path", "reason"])

    undated = snapshot_date(F.col("path")).isNull()
    checked = archives.filter(~undated).select("path", "content").mapInArrow(check, "path string, reason string")
    return (archives.filter(undated).select("path", F.lit("undated").alias("reason"))
            .unionByName(checked.filter("reason is not null")))
