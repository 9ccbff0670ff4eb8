"""Registry history: entity key, canonical cells, first versions, idempotent merges."""

from __future__ import annotations

from table_rows import normalise
from pyspark.sql import functions as F

from aerolake.functions import registry as rf
from aerolake.operators import registry as ops
from aerolake.plans import registry as plans


def test_airframe_key_examples(spark):
    df = spark.createDataFrame([(" Acme Aero ", "x-1.b", "00 7"), (None, None, None), ("None", "Élan", "a_b")],
                               "m string, mo string, s string")
    got = [r.k for r in df.select(rf.airframe_key("m", "mo", "s").alias("k")).collect()]
    assert got == ["ACMEAERO|X-1B|007", "||", "NONE|ÉLAN|A_B"]


def test_canonical_cells(spark):
    cases = {"007": "7", "7.0": "7", " 7.50 ": "7.5", "1E5": "100000", "nan": "", "None": "", "  ": "",
             "['b', 'a']": "a|b", "['b', None]": "None|b", "12D": "12D", "0x1p3": "0x1p3", "10E500": "10E500",
             " Acme\t": "Acme", "acme": "acme", None: ""}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.c for r in df.select("v", rf.canonical_cells(["v"])[0].alias("c")).collect()}
    assert got == cases


def test_fingerprint_matches_canonical_equality(spark, small):
    flat = ops.flatten(plans.read_snapshots(spark, small))
    rows = ops.with_fingerprint(rf.with_canonical(flat, ops.CONTENT_COLUMNS)).collect()
    by_fp = {}
    for r in rows:
        by_fp.setdefault(r.fingerprint, set()).add(tuple(r[f"_canon_{c}"] for c in ops.CONTENT_COLUMNS))
    assert all(len(v) == 1 for v in by_fp.values())
    assert len({next(iter(v)) for v in by_fp.values()}) == len(by_fp)


def test_merging_the_same_snapshot_twice_changes_nothing(spark, small):
    history = plans.read_history(spark, small)
    snapshot = plans.align_snapshot_columns(spark, small)
    once = ops.merge_history(history, snapshot).cache()
    twice = ops.merge_history(once, snapshot)
    assert once.count() == twice.count()
    assert normalise(once.collect()) == normalise(twice.collect())


def test_backfill_equals_daily_merges_in_order(spark, small):
    history = plans.read_history(spark, small)
    flat = ops.flatten(plans.read_snapshots(spark, small))
    days = sorted(r[0] for r in flat.select("download_date").distinct().collect())
    folded = history
    for day in days:
        folded = ops.merge_history(folded, ops.align(flat.filter(F.col("download_date") == F.lit(day)),
                                                     history.columns)).cache()
    assert normalise(plans.registry_backfill(spark, small).collect()) == normalise(folded.collect())


def test_missing_history_column_is_an_error(spark, small):
    flat = ops.flatten(plans.read_snapshots(spark, small))
    try:
        ops.align(flat.drop("registrant_city"), plans.read_history(spark, small).columns)
    except ValueError as e:
        assert "registrant_city" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_date_regressions_against_row_order(spark, small):
    import pyarrow.parquet as pq
    dates = pq.read_table(f"{small}/registry_history.parquet", columns=["download_date"]).column(0).to_pylist()
    want = [(i, dates[i - 1], dates[i]) for i in range(1, len(dates)) if dates[i] < dates[i - 1]]
    got = [tuple(r) for r in plans.registry_date_regressions(spark, small).orderBy("row_number").collect()]
    assert got == want


def test_first_versions_keep_the_earliest_row(spark, small):
    flat = ops.flatten(plans.read_snapshots(spark, small))
    first = ops.first_versions(flat).collect()
    earliest = {r.fingerprint: r.download_date for r in ops.with_fingerprint(flat)
                .groupBy("fingerprint").agg(F.min("download_date").alias("download_date")).collect()}
    assert all(r.download_date == earliest[r.fingerprint] for r in first)
    assert len(first) == len(earliest)


def test_fusion_matches_brute_force(spark, small):
    from aerolake.plans import sightings
    got = sorted(map(tuple, plans.sightings_registry_fusion(spark, small).collect()), key=repr)
    daily = sightings.daily_airframes_with_day(spark, small).collect()
    flat = plans.flatten_registry(spark, small).select(
        "download_date", "transponder_code_hex", "registration_number", "airframe_id", "registrant_name").distinct()
    by_addr = {}
    for f in flat.collect():
        by_addr.setdefault(f.transponder_code_hex, []).append(f)
    want = []
    for d in daily:
        match = None
        if "~" not in d.icao:
            cands = [f for f in by_addr.get(d.icao.upper(), []) if f.download_date <= d.export_day]
            if cands:
                top = max(c.download_date for c in cands)
                match = min((c for c in cands if c.download_date == top),
                            key=lambda c: (c.registration_number, c.airframe_id, c.registrant_name))
        reg = match.registration_number if match else None
        want.append((d.icao, d.export_day, d.r, reg, match.airframe_id if match else None,
                     match.registrant_name if match else None, None if d.r == "" or reg is None else d.r == reg))
    assert got == sorted(want, key=repr)


def test_current_records_are_the_newest_version(spark, small):
    versions = plans.registry_backfill(spark, small).collect()
    newest = {}
    for v in versions:
        key = v.registration_number
        if key not in newest or tuple(v) > tuple(newest[key]):
            newest[key] = v
    got = {r.registration_number: tuple(r) for r in plans.registry_current_records(spark, small).collect()}
    assert got == {k: tuple(v) for k, v in newest.items()}


def test_publish_daily_release_round_trip(spark, small):
    import tempfile

    from aerolake.sources import releases
    out = "file:" + tempfile.mkdtemp(prefix="registry-publish-", dir="/tmp") + "/run"
    result = plans.publish_daily_release(spark, small, out)
    merged = plans.registry_daily_release(spark, small)
    back = releases.read_text_csv(spark, result["history"], merged.columns)
    assert normalise(back.collect()) == normalise(merged.collect())
    assert spark.read.parquet(result["fingerprints"]).count() == back.count() - (
        back.count() - ops.with_fingerprint(back, ops.CONTENT_COLUMNS).select("fingerprint").distinct().count())
    # the next day's merge can use the stored fingerprints instead of re-hashing the history
    again = plans.publish_daily_release(spark, small, out + "-next", history_fingerprints=result["fingerprints"])
    assert again["date_regressions"] >= 0
