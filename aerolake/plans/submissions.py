"""Submission jobs over a data folder holding the contributed files and intake tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.json_text import explode_documents
from aerolake.operators import intake as ops_intake
from aerolake.operators import submissions as ops
from aerolake.session import scratch_path
from aerolake.sources import files, releases
from aerolake.sources.tables import read_table

# Default stamping time of accepted batches.
DEFAULT_NOW = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_files(read_table(spark, root, "submission_files", ["path", "content"]))


def _declared(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "declared_tags")


def submission_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per submission of every readable contributed file, keeping the source file."""
    return ops.records(_parsed(spark, root))


def submission_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag of every submission with the value's JSON type."""
    return ops.tags(_parsed(spark, root)).select("path", "pos", "tag", "type", "value_json")


def tag_registry(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's type at its first occurrence across all submissions."""
    return ops.tag_registry(ops.tags(_parsed(spark, root)))


def undeclared_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags used in the data that the schema does not declare, with first-seen type and uses."""
    return ops.undeclared(ops.tags(_parsed(spark, root)), _declared(spark, root))


def tag_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences whose JSON type differs from the registered type."""
    tag_rows = ops.tags(_parsed(spark, root))
    registered = ops.registered_types(tag_rows, _declared(spark, root))
    return ops.type_conflicts(tag_rows, registered, ["path", "pos"])


def tag_schema_update(spark: SparkSession, root: str) -> DataFrame:
    """Updated tag definitions: declared tags kept, valid new tags added with their first-seen type."""
    return schema_update_table(spark, root).select("tag", "type", "is_new")


def schema_update_table(spark: SparkSession, root: str) -> DataFrame:
    return ops.schema_update(_declared(spark, root), ops.tags(_parsed(spark, root)))


def grouped_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions grouped by their first present identifier."""
    return ops.grouped(_parsed(spark, root))


def submission_stats(spark: SparkSession, root: str) -> DataFrame:
    """Totals of submissions, identifier groups and contributors."""
    return ops.stats(_parsed(spark, root))


def submission_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every schema violation of every contributed file, with location and rule code."""
    return ops.violations(_parsed(spark, root), _declared(spark, root), ["path"])


def _release(spark: SparkSession, root: str) -> DataFrame:
    parsed = _parsed(spark, root)
    return ops.release_columns(ops.records(parsed), ops.present_fields(parsed))


def submission_release_columns(spark: SparkSession, root: str) -> DataFrame:
    """Parsed submissions in the release table's column order."""
    return _release(spark, root).drop("path", "pos")


def community_daily_release(spark: SparkSession, root: str) -> DataFrame:
    """The submissions release: ordered by creation time (nulls last), then file and position."""
    rel = _release(spark, root)
    return rel.orderBy(F.col("creation_timestamp").asc_nulls_last(), "path", "pos").drop("path", "pos")


def publish_community_release(spark: SparkSession, root: str, out_root: str, today: dt.date) -> str:
    """Write the sorted release as CSV named by its first creation day and today."""
    rel = community_daily_release(spark, root)
    day = F.try_to_date(F.substr("creation_timestamp", F.lit(1), F.lit(10)), "yyyy-MM-dd")
    start = rel.agg(F.min(day)).first()[0] or today      # a text that isn't a date doesn't count
    return releases.write_csv_release(rel, out_root, "community_submissions", start, today)


def community_tags_as_of(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """What the community says about each aircraft on a day, by the submissions valid on it."""
    return ops.tags_as_of(_parsed(spark, root), day)


def contributor_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Contributors ranked by their submissions, with the aircraft and tags these cover."""
    return ops.contributors(_parsed(spark, root))


# ---------------------------------------------------------------- intake

def _forms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intake_forms")


def _attachments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "attachments")


def intake_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Submission payload of each intake form by the fallback order, with its source."""
    return ops_intake.payloads(_forms(spark, root), _attachments(spark, root))


def contributor_names(spark: SparkSession, root: str) -> DataFrame:
    """Optional contributor name section of each intake form."""
    return ops_intake.contributor_names(_forms(spark, root))


def contributor_uuids(spark: SparkSession, root: str) -> DataFrame:
    """Name-based version 5 UUID of each author id."""
    authors = _forms(spark, root).select("author_id").distinct()
    return authors.select("author_id", ops_intake.contributor_uuid(F.col("author_id")).alias("contributor_uuid"))


def _registered(spark: SparkSession, root: str) -> DataFrame:
    return ops.registered_types(ops.tags(_parsed(spark, root)), _declared(spark, root))


def _routed(spark: SparkSession, root: str, forms: DataFrame | None = None) -> DataFrame:
    forms = forms if forms is not None else _forms(spark, root)
    return ops_intake.routing(forms, _attachments(spark, root), _declared(spark, root), _registered(spark, root))


def batch_routing(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each intake batch, with the first failing check and its error count."""
    return _routed(spark, root).drop("payload")


def intake_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every error of every rejected request, with its author, so that it can be corrected and sent again."""
    return _quarantine(spark, root, intake_payloads(spark, root))


def _quarantine(spark: SparkSession, root: str, found: DataFrame) -> DataFrame:
    errors = ops_intake.payload_errors(found, _declared(spark, root), _registered(spark, root))
    return _forms(spark, root).select("batch_id", "author_id").join(errors, "batch_id")


def intake_schema_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """The tag schema after the intake: declared tags, new ones from files and accepted requests, and how types differ."""
    return _schema_upkeep(spark, root, _routed(spark, root))


def _schema_upkeep(spark: SparkSession, root: str, routed: DataFrame) -> DataFrame:
    accepted = explode_documents(routed.filter("status = 'accepted'"), ["batch_id"], "payload")
    return ops.schema_upkeep(_declared(spark, root), ops.tags(_parsed(spark, root)), ops.tags(accepted, ["batch_id"]))


def publish_tag_schema(schema: DataFrame, out_path: str | None = None) -> list[str]:
    """Names of the new tags of a ``schema_upkeep`` table. It is written to ``out_path`` only if there are any.

    Without ``out_path`` this only reports.
    """
    new = [row["tag"] for row in schema.filter("is_new").select("tag").orderBy("tag").collect()]
    if new and out_path:
        schema.select("tag", "type", "definition").write.mode("errorifexists").parquet(out_path)
    return new


def batch_file_paths(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Content-addressed file path of each accepted, stamped batch."""
    stamped = ops_intake.stamped_batches(_forms(spark, root), _routed(spark, root), now)
    return stamped.select("batch_id", "path",
                          F.size(F.from_json("content", "array<string>")).cast("int").alias("submissions"))


def submission_intake(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                      out_root: str | None = None) -> DataFrame:
    """Whole intake: route every form, stamp accepted batches, land them as submission files.

    Accepted batches are written as JSON files at their paths under
    ``out_root``; the errors of rejected ones go to a quarantine table. The
    tag schema is written anew if accepted batches or files use new tags.
    """
    forms = _forms(spark, root)
    routed = _stored(_routed(spark, root, forms), "routed-batches")
    stamped = _stored(ops_intake.stamped_batches(forms, routed, now), "stamped-batches")
    rows = (explode_documents(stamped.select("batch_id", "content"), ["batch_id"], "content")
            .filter((F.col("status") == "ok") & F.col("is_object")))
    # Several requests may carry the same batch, which then has one path; each keeps its own rows.
    result = (stamped.select("batch_id", "path").join(rows, "batch_id")
              .select("batch_id", "path", "pos", "contributor_uuid", "contributor_name", "creation_timestamp",
                      "registration_number", "transponder_code_hex"))
    out_root = out_root or scratch_path(spark, "intake")
    files.write_documents(stamped.select("path", "content").dropDuplicates(["path"]), f"{out_root}/accepted")
    rejected = routed.filter("status = 'rejected'").select("batch_id", "payload")
    _quarantine(spark, root, rejected).write.mode("errorifexists").parquet(f"{out_root}/quarantine")
    publish_tag_schema(_schema_upkeep(spark, root, routed), f"{out_root}/tag_schema")
    return result


def intake_landing(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land the accepted requests as files, and read these back as contributed submissions."""
    out_root = out_root or scratch_path(spark, "intake-landing")
    submission_intake(spark, root, out_root=out_root)
    landed = read_contributed_folder(spark, f"{out_root}/accepted")
    return landed.withColumn("path", F.expr("substr(path, instr(path, 'community/'))"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder once, for the several steps that read it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_contributed_folder(spark: SparkSession, root: str) -> DataFrame:
    """Parsed submissions of a folder of contributed ``*.json`` files (object or array each)."""
    return ops.records(ops.parse_files(files.read_documents(spark, root)))


