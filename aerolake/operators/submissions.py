"""Community submissions: parsed records, tags and their types, groups, schema checks.

Files are parsed once into one row per element with typed facts (see
``functions.json_text``); every rule below is a Spark expression over those
facts, so checks, registries and reports are joins and aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.functions.json_text import ALLOWED_KEYS, SUBMISSION_FIELDS, explode_documents

# Tag names allowed by the submission schema.
TAG_NAME = r"^[a-z][a-z0-9_]{0,63}$"
HEX_CODE = r"^[0-9A-F]{6}$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
MAX_NAME = 150
MAX_TAG_ENTRIES = 50
SCALAR_TYPES = ["string", "number", "integer", "boolean", "null"]
# Order of identifiers when grouping: the first present one names the group.
GROUP_KEYS = [("registration_number", "reg:"), ("transponder_code_hex", "icao:"), ("airframe_id", "id:")]


def parse_files(files: DataFrame) -> DataFrame:
    """One row per element of every file (``path``, ``content``), plus rows for unusable files."""
    return explode_documents(files, ["path"], "content")


def records(parsed: DataFrame) -> DataFrame:
    """One row per submission object, fields as written, tags as compact JSON."""
    return (parsed.filter((F.col("status") == "ok") & F.col("is_object"))
            .select("path", "pos", *SUBMISSION_FIELDS, "tags_json"))


def tags(parsed: DataFrame, keys: list[str] = ["path"]) -> DataFrame:
    """One row per tag of every submission whose tags value is an object."""
    return (parsed.filter((F.col("status") == "ok") & F.col("is_object") & (F.col("tags_type") == "object"))
            .select(*keys, "pos", F.inline("tags"))
            .select(*keys, "pos", "tag", "tag_pos", "type", "value_json", "size", "nested"))


def tag_registry(tag_rows: DataFrame) -> DataFrame:
    """Each tag's type at its first occurrence (path, then position, then key order)."""
    first = F.min(F.struct("path", "pos", "tag_pos", "type")).alias("_first")
    return tag_rows.groupBy("tag").agg(first).select("tag", F.col("_first.type").alias("type"))


def undeclared(tag_rows: DataFrame, declared: DataFrame) -> DataFrame:
    registry = tag_registry(tag_rows)
    uses = tag_rows.groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    return (registry.join(declared.select("tag"), "tag", "left_anti")
            .join(uses, "tag").select("tag", "type", "uses"))


def registered_types(tag_rows: DataFrame, declared: DataFrame) -> DataFrame:
    """Declared tag types, plus first-seen types of tags not declared."""
    seen = tag_registry(tag_rows).join(declared.select("tag"), "tag", "left_anti")
    return declared.select("tag", "type").unionByName(seen)


def type_conflicts(tag_rows: DataFrame, registered: DataFrame, keys: list[str]) -> DataFrame:
    """Tag occurrences whose JSON type differs from the registered type; unknown tags pass."""
    reg = registered.select("tag", F.col("type").alias("expected"))
    return (tag_rows.join(reg, "tag")
            .filter(F.col("type") != F.col("expected"))
            .select(*keys, "tag", "expected", F.col("type").alias("found")))


def group_key(parsed: DataFrame) -> Column:
    """'reg:', 'icao:' or 'id:' plus the first identifier whose key is present, else '_unknown'.

    A key present with a JSON null value counts, and reads as 'None'.
    """
    out = F.lit("_unknown")
    for field, prefix in reversed(GROUP_KEYS):
        value = F.when(F.col(f"{field}__type") == "null", F.lit("None")).otherwise(F.col(field))
        out = F.when(F.array_contains("keys", field), F.concat(F.lit(prefix), value)).otherwise(out)
    return out


def grouped(parsed: DataFrame) -> DataFrame:
    """One row per identifier group with its members as 'path#pos' in path, position order."""
    subs = parsed.filter((F.col("status") == "ok") & F.col("is_object"))
    member = F.struct("path", "pos", F.concat("path", F.lit("#"), F.col("pos").cast("string")).alias("m"))
    return (subs.select(group_key(subs).alias("group_key"), member.alias("_m"))
            .groupBy("group_key")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("_m")).alias("_ms"))
            .select("group_key", "n", F.transform("_ms", lambda x: x["m"]).alias("members")))


def stats(parsed: DataFrame) -> DataFrame:
    subs = parsed.filter((F.col("status") == "ok") & F.col("is_object"))
    return subs.agg(F.count(F.lit(1)).alias("submissions"),
                    F.count_distinct(group_key(subs)).alias("identifiers"),
                    F.count_distinct(F.coalesce("contributor_uuid", F.lit("unknown"))).alias("contributors"))


def release_columns(recs: DataFrame, present: set[str]) -> DataFrame:
    """Release column order: timestamp, identifiers, name, other present fields A-Z, uuid last."""
    head = ["creation_timestamp", "transponder_code_hex", "registration_number", "airframe_id", "contributor_name"]
    others = sorted(c for c in ["start_date", "end_date", "tags"] if c in present)
    source = {c: c for c in head + ["start_date", "end_date", "contributor_uuid"]}
    source["tags"] = "tags_json"
    cols = head + others + ["contributor_uuid"]
    return recs.select("path", "pos", *[F.col(source[c]).alias(c) for c in cols])


def present_fields(parsed: DataFrame) -> set[str]:
    """Top-level fields present in any submission (a tiny distinct set)."""
    keys = parsed.filter(F.col("is_object")).select(F.explode("keys").alias("k")) \
        .filter(F.col("k").isin(ALLOWED_KEYS)).distinct().collect()
    return {r.k for r in keys}


def _v(cond: Column, field: Column | str, rule: str) -> Column:
    f = F.lit(field) if isinstance(field, str) else field
    return F.when(cond, F.struct(f.alias("field"), F.lit(rule).alias("rule")))


def violations(parsed: DataFrame, declared: DataFrame, keys: list[str]) -> DataFrame:
    """Every schema rule violation, one row per (element, field, rule).

    ``idx`` is the element position inside an array file and null for a
    single object or a file-level error.
    """
    file_level = parsed.filter(F.col("status") != "ok").select(
        *keys, F.lit(None).cast("int").alias("idx"), F.lit("").alias("field"),
        F.when(F.col("status") == "parse", F.lit("parse")).otherwise(F.lit("not_object")).alias("rule"))
    elems = parsed.filter(F.col("status") == "ok")
    idx = F.when(F.col("is_array"), F.col("pos")).cast("int")

    def typ(name):
        return F.col(f"{name}__type")

    def is_str(name):
        return typ(name) == "string"

    checks = [
        _v(~F.col("is_object"), "", "not_object"),
        _v(F.col("is_object") & ~F.array_contains("keys", "registration_number")
           & ~F.array_contains("keys", "transponder_code_hex") & ~F.array_contains("keys", "airframe_id"),
           "", "no_identifier"),
        *[_v(typ(n).isNotNull() & ~is_str(n), n, "type") for n in SUBMISSION_FIELDS],
        _v(is_str("registration_number") & (F.col("registration_number") == ""), "registration_number", "empty"),
        _v(is_str("airframe_id") & (F.col("airframe_id") == ""), "airframe_id", "empty"),
        _v(is_str("transponder_code_hex") & ~F.col("transponder_code_hex").rlike(HEX_CODE),
           "transponder_code_hex", "hex"),
        _v(is_str("contributor_name") & (F.char_length("contributor_name") > MAX_NAME), "contributor_name",
           "name_length"),
        _v(is_str("start_date") & ~F.col("start_date").rlike(DATE_TEXT), "start_date", "date_pattern"),
        _v(is_str("end_date") & ~F.col("end_date").rlike(DATE_TEXT), "end_date", "date_pattern"),
        _v(F.col("tags_type").isNotNull() & (F.col("tags_type") != "object"), "tags", "tags_type"),
    ]
    unknown = F.transform(F.filter(F.coalesce("keys", F.array().cast("array<string>")),
                                   lambda k: ~k.isin(ALLOWED_KEYS)),
                          lambda k: F.struct(k.alias("field"), F.lit("unknown_key").alias("rule")))
    element_rows = elems.select(*keys, idx.alias("idx"),
                                F.inline(F.filter(F.concat(F.array(*checks), unknown), lambda v: v.isNotNull())))

    tag_rows = elems.filter(F.col("is_object") & (F.col("tags_type") == "object")) \
        .select(*keys, idx.alias("idx"), F.inline("tags"))
    decl = declared.select("tag", F.col("type").alias("_declared"))
    typed = tag_rows.join(decl, "tag", "left")
    field = F.concat(F.lit("tags."), F.col("tag"))
    declared_ok = (F.col("type") == F.col("_declared")) | ((F.col("_declared") == "number")
                                                           & (F.col("type") == "integer"))
    value_ok = (F.col("type").isin(SCALAR_TYPES)
                | (F.col("type").isin("array", "object") & (F.col("size") <= MAX_TAG_ENTRIES) & ~F.col("nested")))
    tag_checks = F.array(
        _v(~F.col("tag").rlike(TAG_NAME), field, "tag_name"),
        _v(F.col("_declared").isNotNull() & ~declared_ok, field, "declared_type"),
        _v(F.col("_declared").isNull() & ~value_ok, field, "tag_value"))
    tag_violations = typed.select(*keys, "idx", F.inline(F.filter(tag_checks, lambda v: v.isNotNull())))
    return file_level.unionByName(element_rows).unionByName(tag_violations)


def tag_fragment(type_name: Column) -> Column:
    """JSON Schema fragment for a tag type; arrays and objects hold scalars, with no size cap."""
    return (F.when(type_name == "array", F.lit('{"type": "array", "items": {"$ref": "#/$defs/tagScalar"}}'))
            .when(type_name == "object",
                  F.lit('{"type": "object", "additionalProperties": {"$ref": "#/$defs/tagScalar"}}'))
            .when(type_name.isin(SCALAR_TYPES), F.concat(F.lit('{"type": "'), type_name, F.lit('"}')))
            .otherwise(F.lit('{"$ref": "#/$defs/tagValue"}')))


def schema_update(declared: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Declared tags unchanged plus valid-named new tags with their first-seen type, by tag."""
    new = (undeclared(tag_rows, declared).filter(F.col("tag").rlike(TAG_NAME))
           .select("tag", "type", tag_fragment(F.col("type")).alias("definition"), F.lit(True).alias("is_new")))
    kept = declared.select("tag", "type", "definition", F.lit(False).alias("is_new"))
    return kept.unionByName(new).orderBy("tag")


def schema_upkeep(declared: DataFrame, landed: DataFrame, accepted: DataFrame) -> DataFrame:
    """The tag schema after an intake: (tag, type, definition, is_new, uses, mismatches).

    ``landed`` and ``accepted`` are ``tags`` of contributed files (by path)
    and of accepted requests (by batch_id), which come later. Declared tags
    stay as they are. A well-named new tag has the type of its first
    occurrence. ``mismatches`` counts the uses with another type.
    """
    order = F.struct("later", "path", "batch_id", "pos", "tag_pos")
    types = (landed.withColumn("later", F.lit(False)).unionByName(accepted.withColumn("later", F.lit(True)),
                                                                  allowMissingColumns=True)
             .groupBy("tag", "type").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("uses")))
    used = types.groupBy("tag").agg(F.min(F.struct("first", "type"))["type"].alias("first_type"),
                                    F.sum("uses").alias("uses"), F.collect_list(F.struct("type", "uses")).alias("types"))
    both = declared.select("tag", "type", "definition", F.lit(True).alias("is_declared")).join(used, "tag", "full")
    kind = F.coalesce("type", "first_type")
    agreeing = F.aggregate(F.filter("types", lambda own: own["type"] == kind), F.lit(0).cast("long"),
                           lambda total, own: total + own["uses"])
    uses = F.coalesce("uses", F.lit(0).cast("long"))
    return (both.filter(F.col("is_declared") | F.col("tag").rlike(TAG_NAME))
            .select("tag", kind.alias("type"), F.when(F.col("is_declared"), F.col("definition"))
                    .otherwise(tag_fragment(kind)).alias("definition"), F.col("is_declared").isNull().alias("is_new"),
                    uses.alias("uses"), (uses - F.coalesce(agreeing, F.lit(0).cast("long"))).alias("mismatches")))


def tags_as_of(parsed: DataFrame, day: dt.date) -> DataFrame:
    """Per aircraft and tag, the latest value among the submissions valid on ``day``, and how many of them give it.

    A submission without a start or end date is valid without that limit.
    The latest is the one with the greatest creation time, then path and
    position. Submissions that name no aircraft are left out.
    """
    day = day.isoformat()
    start, end = [F.coalesce(c, F.lit("")) for c in ("start_date", "end_date")]
    valid = parsed.filter((F.col("status") == "ok") & F.col("is_object") & (F.col("tags_type") == "object")
                          & (start <= day) & ((end == "") | (end >= day)))
    claims = (valid.select(group_key(valid).alias("group_key"), F.struct("creation_timestamp", "path", "pos").alias("made"),
                           F.inline("tags")).filter(F.col("group_key") != "_unknown"))
    return (claims.groupBy("group_key", "tag")
            .agg(F.max_by(F.struct("type", "value_json"), "made").alias("latest"), F.count(F.lit(1)).alias("claims"))
            .select("group_key", "tag", "latest.type", "latest.value_json", "claims"))


def contributors(parsed: DataFrame) -> DataFrame:
    """Contributors by their number of submissions, with the aircraft and tags these cover; equals share a rank.

    Submissions without a contributor count together as 'unknown'. Ranks come
    from the number of contributors for each number of submissions, a short
    table, so that the contributors themselves need no common order.
    """
    subs = parsed.filter((F.col("status") == "ok") & F.col("is_object"))
    named = F.when(F.trim("contributor_name") != "", F.struct("creation_timestamp", "path", "pos", "contributor_name"))
    tag_count = F.when(F.col("tags_type") == "object", F.size("tags")).otherwise(0)
    per_aircraft = subs.groupBy(F.coalesce("contributor_uuid", F.lit("unknown")).alias("contributor_uuid"),
                                group_key(subs).alias("group_key")).agg(
        F.count(F.lit(1)).alias("submissions"), F.sum(tag_count).alias("tags"), F.max(named).alias("named"))
    totals = per_aircraft.groupBy("contributor_uuid").agg(
        F.max("named")["contributor_name"].alias("contributor_name"), F.sum("submissions").alias("submissions"),
        F.count_if(F.col("group_key") != "_unknown").alias("aircraft"), F.sum("tags").alias("tags"))
    above = Window.orderBy(F.desc("submissions")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.groupBy("submissions").agg(F.count(F.lit(1)).alias("equals")).select(
        "submissions", (F.coalesce(F.sum("equals").over(above), F.lit(0)) + 1).alias("rank"))
    return totals.join(ranks, "submissions").select("contributor_uuid", "contributor_name", "submissions", "aircraft",
                                                    "tags", "rank")
