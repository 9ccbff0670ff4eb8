"""Submissions and intake: parsing, JSON types, rule codes, grouping, contributor ids."""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections import Counter

from aerolake.functions.json_text import document_rows, TYPE_NAMES
from aerolake.operators import submissions as ops
from aerolake.plans import submissions as plans
from aerolake.sources import releases

# Made-up contributed files for the tests; none of it is real contributor data.
FILES = {
    "community/a.json": json.dumps({"registration_number": "N1", "tags": {"model": "PC12", "seats": 9,
                                                                            "pitch": 1.0, "bad-Name": True}}),
    "community/b.json": json.dumps([{"transponder_code_hex": "abc123", "extra": 1},
                                    {"airframe_id": "", "tags": [1, 2]}, 7]),
    "community/c.json": '{"registration_number": "N2"} trailing',
    "community/d.json": "[]",
    "community/e.json": json.dumps({"registration_number": None, "start_date": "2025-13-45", "end_date": "2025-1-5",
                                    "contributor_name": "x" * 151,
                                    "tags": {"notes": {"k": [1]}, "model": 5, "list": list(range(51))}}),
}
DECLARED = [("model", "string", '{"type": "string"}')]


def parsed(spark):
    files = spark.createDataFrame(list(FILES.items()), "path string, content string")
    return ops.parse_files(files)


def test_json_types():
    assert [TYPE_NAMES[type(v)] for v in [None, True, 1, 1.0, 1e5, "x", [], {}]] == [
        "null", "boolean", "integer", "number", "number", "string", "array", "object"]
    assert document_rows('{"a": 1} junk') == [{"status": "parse"}]
    assert document_rows("3") == [{"status": "not_container"}]


def test_records_and_tags(spark):
    p = parsed(spark)
    recs = {(r.path, r.pos): r for r in ops.records(p).collect()}
    assert set(recs) == {("community/a.json", 0), ("community/b.json", 0), ("community/b.json", 1),
                         ("community/e.json", 0)}
    assert recs[("community/b.json", 1)].tags_json == "[1,2]"
    tags = {(r.path, r.tag): (r.type, r.value_json) for r in ops.tags(p).collect()}
    assert tags[("community/a.json", "seats")] == ("integer", "9")
    assert tags[("community/a.json", "pitch")] == ("number", "1.0")


def test_violation_rules(spark):
    declared = spark.createDataFrame(DECLARED, "tag string, type string, definition string")
    got = {(r.path, r.idx, r.field, r.rule) for r in ops.violations(parsed(spark), declared, ["path"]).collect()}
    expected = {
        ("community/a.json", None, "tags.bad-Name", "tag_name"),
        ("community/b.json", 0, "extra", "unknown_key"),
        ("community/b.json", 0, "transponder_code_hex", "hex"),
        ("community/b.json", 1, "airframe_id", "empty"),
        ("community/b.json", 1, "tags", "tags_type"),
        ("community/b.json", 2, "", "not_object"),
        ("community/c.json", None, "", "parse"),
        ("community/e.json", None, "registration_number", "type"),
        ("community/e.json", None, "end_date", "date_pattern"),
        ("community/e.json", None, "contributor_name", "name_length"),
        ("community/e.json", None, "tags.model", "declared_type"),
        ("community/e.json", None, "tags.notes", "tag_value"),
        ("community/e.json", None, "tags.list", "tag_value"),
    }
    assert got == expected


def test_group_keys_use_presence(spark):
    groups = {r.group_key: list(r.members) for r in ops.grouped(parsed(spark)).collect()}
    assert groups["reg:None"] == ["community/e.json#0"]
    assert groups["icao:abc123"] == ["community/b.json#0"]
    assert groups["id:"] == ["community/b.json#1"]


def test_tag_registry_first_occurrence(spark):
    files = spark.createDataFrame([("p/1.json", '{"tags": {"x": 1, "y": "a"}}'), ("p/2.json", '{"tags": {"x": "s"}}')],
                                  "path string, content string")
    reg = {r.tag: r.type for r in ops.tag_registry(ops.tags(ops.parse_files(files))).collect()}
    assert reg == {"x": "integer", "y": "string"}


def test_published_release_reads_back(spark, small, tmp_path):
    path = plans.publish_community_release(spark, small, str(tmp_path), dt.date(2026, 4, 1))
    assert path.endswith("_2026-04-01.csv")
    want = plans.community_daily_release(spark, small)
    got = releases.read_text_csv(spark, path, want.columns)
    assert got.count() == want.count()
    assert got.select("contributor_uuid").exceptAll(want.select("contributor_uuid").fillna("")).count() == 0


def test_creation_times_that_are_no_dates_dont_stop_the_release(spark, small, tmp_path):
    # Made-up submissions, one with a careless time.
    rows = [("a.json", '{"airframe_id": "X|Y|1", "creation_timestamp": "2026-03-05T01:00:00"}'),
            ("b.json", '{"airframe_id": "X|Y|2", "creation_timestamp": "soon"}')]
    spark.createDataFrame(rows, "path string, content string").write.parquet(str(tmp_path / "in/submission_files.parquet"))
    path = plans.publish_community_release(spark, str(tmp_path / "in"), str(tmp_path / "out"), dt.date(2026, 4, 1))
    assert path.endswith("_2026-03-05_2026-04-01.csv")


def test_quarantine_explains_every_rejection(spark, medium):
    errors = plans.intake_quarantine(spark, medium).collect()
    routed = {r.batch_id: r for r in plans.batch_routing(spark, medium).collect()}
    counts = Counter((r.batch_id, r.reason) for r in errors)
    assert counts == {(r.batch_id, r.reason): r.errors for r in routed.values() if r.status == "rejected"}
    assert {r.reason for r in errors} == {"no_payload", "invalid"}


def test_tag_schema_is_kept_up(spark, medium, tmp_path):
    found = {r.tag: r for r in plans.intake_schema_upkeep(spark, medium).collect()}
    accepted = [json.loads(r.payload) for r in plans.intake_payloads(spark, medium).join(
        plans.batch_routing(spark, medium).filter("status = 'accepted'"), "batch_id").orderBy("batch_id").collect()]
    uses = [(r.tag, r.type) for r in plans.submission_tags(spark, medium).orderBy("path", "pos").collect()]
    uses += [(tag, TYPE_NAMES[type(value)]) for batch in accepted
             for one in (batch if isinstance(batch, list) else [batch]) for tag, value in (one.get("tags") or {}).items()]
    declared = {r.tag: r for r in spark.read.parquet(f"{medium}/declared_tags.parquet").collect()}
    types = {tag: kind for tag, kind in reversed(uses) if re.fullmatch("[a-z][a-z0-9_]{0,63}", tag)}
    types |= {tag: row.type for tag, row in declared.items()}
    assert {tag: (row.type, row.is_new, row.uses, row.mismatches) for tag, row in found.items()} == {
        tag: (kind, tag not in declared, sum(own == tag for own, _ in uses),
              sum(own == tag and other != kind for own, other in uses)) for tag, kind in types.items()}
    assert all(json.loads(row.definition)["type"] == row.type for row in found.values() if row.is_new)
    schema = plans.intake_schema_upkeep(spark, medium)
    new = sorted(tag for tag, row in found.items() if row.is_new)
    assert plans.publish_tag_schema(schema) == plans.publish_tag_schema(schema, str(tmp_path / "new")) == new
    assert spark.read.parquet(str(tmp_path / "new")).count() == len(found)
    assert plans.publish_tag_schema(schema.filter("not is_new"), str(tmp_path / "same")) == []
    assert not (tmp_path / "same").exists()


def test_landed_batches_read_back(spark, small):
    landed = plans.intake_landing(spark, small).collect()
    sent = plans.submission_intake(spark, small).collect()
    assert {(r.path, r.pos, r.contributor_uuid, r.registration_number) for r in landed} == {
        (r.path, r.pos, r.contributor_uuid, r.registration_number) for r in sent}
    assert len(landed) == len({(r.path, r.pos) for r in landed}) > 0
    assert all(list(json.loads(r.tags_json)) == sorted(json.loads(r.tags_json)) for r in landed if r.tags_json)
