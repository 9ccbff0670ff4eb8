"""Trace ingest: rejection reasons and decoded points against a plain-Python decode."""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolake.operators import sightings as ops
from aerolake.plans import sightings
from aerolake.plans import traces as plans
from aerolake.sources import archives, releases, traces


def python_decode(root):
    """Decode the trace files one by one in Python, as the rules state them."""
    files = pq.read_table(f"{root}/trace_files.parquet", columns=["path", "content"]).to_pylist()

    def check(f):
        try:
            d = json.loads(gzip.decompress(f["content"]).decode())
        except (OSError, EOFError, ValueError):
            return ("not_gzip" if not f["content"][:2] == b"\x1f\x8b" else "not_gzip"), None
        if not isinstance(d, dict):
            return "bad_json", None
        if any(d.get(k) is None for k in ("icao", "timestamp", "trace")) or not isinstance(d["trace"], list):
            return "missing_field", None
        if any(not isinstance(p, list) or len(p) < 14 for p in d["trace"]):
            return "short_point", None
        if "year" in d:
            y = d["year"]
            numeric = isinstance(y, (int, float)) and not isinstance(y, bool)
            if not (numeric or (isinstance(y, str) and re.fullmatch(r"\s*[+-]?\d+\s*", y))):
                return "bad_year", None
        if not d["trace"]:
            return "empty_trace", None
        return None, d

    def key(p):
        m = re.search(r"(\d{4})/(\d{2})/(\d{2})/", p)
        return p.rsplit("/", 1)[1], m.groups() if m else None

    latest = {}
    for f in files:
        latest[key(f["path"])] = max(latest.get(key(f["path"]), ""), f["path"])
    rejected, points = {}, collections.Counter()
    for f in files:
        reason, d = check(f)
        if reason is None and f["path"] != latest[key(f["path"])]:
            reason = "shadowed"
        if reason:
            rejected[f["path"]] = reason
            continue
        for p in d["trace"]:
            a = p[3]
            if a == "ground":
                alt = (None, True)
            elif isinstance(a, (int, float)) and not isinstance(a, bool):
                alt = (int(a), False)
            else:
                alt = (None, False)
            t = dt.datetime.fromtimestamp(round((d["timestamp"] + p[0]) * 1000) / 1000, dt.timezone.utc)
            points[(d["icao"], t.replace(tzinfo=None), *alt)] += 1
    return rejected, points


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_trace_decoding_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    want_rejects, want_points = python_decode(root)
    got_rejects = {r.path: r.reason for r in plans.trace_file_rejects(spark, root).collect()}
    assert got_rejects == want_rejects
    got = collections.Counter()
    for r in plans.trace_altitudes(spark, root).collect():
        t = r.time if r.time.tzinfo is None else r.time.astimezone(dt.timezone.utc).replace(tzinfo=None)
        got[(r.icao, t, r.alt_baro, r.on_ground)] += 1
    assert got == want_points


def test_observation_schema_is_fixed(spark, small):
    obs = plans.ingest_trace_files(spark, small)
    assert obs.columns == traces.OBSERVATION_COLUMNS + ["export_day"]
    assert len(traces.OBSERVATION_COLUMNS) == 60
    real = spark.read.parquet(f"{small}/observations.parquet")
    assert [f.dataType for f in obs.schema.fields] == [real.schema[c].dataType for c in obs.columns]


def test_detail_defaults(spark, small):
    rows = plans.trace_detail_fields(spark, small).collect()
    assert all(r.aircraft_nav_modes is not None and r.aircraft_category is not None for r in rows)


def test_only_whole_json_is_accepted(spark):
    # Trace texts made up for this test.
    point = "[0, 1.5, 2.5, 100, 1, 2, 0, 0, null, null, null, null, null, null]"
    good = '{"icao": "abc123", "timestamp": 1772323200, "trace": [%s]}' % point
    texts = {"good": good, "text_after": good + " x", "two_values": good + good,
             "repeated_key": good.replace('"icao": "abc123"', '"icao": "old", "icao": "new"'),
             "not_a_number": good.replace("1.5", "NaN")}
    files = spark.createDataFrame([(f"2026/03/01/{name}.json", bytearray(gzip.compress(text.encode())))
                                   for name, text in texts.items()], "path string, content binary")
    assert {r.path[11:-5]: r.reason for r in traces.rejects(files).collect()} == {
        "text_after": "bad_json", "two_values": "bad_json", "not_a_number": "bad_json"}
    assert sorted(r.icao for r in traces.observations(files).select("icao").collect()) == ["abc123", "new"]


def test_unreadable_archives_are_reported(spark, tmp_path):
    # A file made up for this test: it isn't an archive.
    (tmp_path / "day.tar.gz").write_bytes(b"no archive")
    members = archives.scan_trace_archives(spark, str(tmp_path))
    assert [r.reason for r in traces.rejects(members).collect()] == ["not_gzip"]


def test_published_observations_read_back(spark, small, tmp_path):
    written = plans.publish_observations(spark, small, str(tmp_path))
    got = spark.read.parquet(written["observations"])
    want = plans.ingest_trace_files(spark, small)
    assert got.select("icao", "time", "export_day").exceptAll(want.select("icao", "time", "export_day")).count() == 0
    assert got.count() == want.count()
    assert spark.read.parquet(written["rejects"]).count() == plans.trace_file_rejects(spark, small).count()


def test_published_sightings_read_back(spark, small, tmp_path):
    for _ in range(2):      # a rerun replaces its days
        sightings.publish_daily_sightings(spark, small, str(tmp_path / "sightings"))
    got = spark.read.parquet(str(tmp_path / "sightings"))
    want = sightings.daily_airframes_with_day(spark, small).withColumnRenamed("export_day", "day")
    assert got.select("day", "icao", "r").exceptAll(want.select("day", "icao", "r")).count() == 0
    assert got.count() == want.count()


def test_impossible_dates_dont_stop_the_ingest(spark):
    # Made-up traces: the same one in a folder of a day that doesn't exist, and in a good one.
    text = '{"icao": "abc123", "timestamp": 1772323200, "trace": [[0, 1, 2, 3, 4, 5, 6, 7, null, "x", 8, 9, 10, 11]]}'
    files = spark.createDataFrame([(f"traces/{day}/a/{day[-2:]}.json", bytearray(gzip.compress(text.encode())))
                                   for day in ("2026/02/31", "2026/03/01")], "path string, content binary")
    assert sorted(str(r.export_day) for r in traces.observations(files).collect()) == ["2026-03-01", "None"]


def test_release_straight_from_traces(spark, small, tmp_path):
    start, end = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    written = plans.publish_trace_release(spark, small, str(tmp_path / "all"), start, end)
    found = plans.trace_sightings_release(spark, small)
    back = releases.read_sighting_history(spark, written["release"], found.columns[2:])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, found.collect()))
    assert found.count() == found.select("icao", F.to_date("time")).distinct().count() > 0
    # The same as from the observation table, and the same in two parts.
    points = plans.ingest_trace_files(spark, small)
    assert sorted(map(tuple, found.collect())) == sorted(
        tuple(row)[:-1] for row in ops.daily_airframes(points, start, end).select(*found.columns, "export_day").collect())
    parts = [plans.trace_sightings_release(spark, small, *days) for days in
             ((start, dt.date(2026, 3, 9)), (dt.date(2026, 3, 9), end))]
    assert parts[0].unionByName(parts[1]).exceptAll(found).isEmpty() and parts[0].count() + parts[1].count() == found.count()
    empty = plans.publish_trace_release(spark, small, str(tmp_path / "none"), dt.date(2020, 1, 1), dt.date(2020, 1, 3))
    assert releases.read_text_csv(spark, empty["release"], found.columns).isEmpty()
    assert traces.read_observations(spark, str(tmp_path / "nowhere")).columns == [*traces.OBSERVATION_COLUMNS, "export_day"]
