"""Daily sightings: dominance, tie-breaks, range filter, and agreement with plain SQL."""

from __future__ import annotations

import datetime as dt

from table_rows import duckdb_rows, normalise
from pyspark.sql import functions as F

from aerolake.operators import sightings as ops
from aerolake.plans import sightings as plans
from aerolake.plans import sightings_sql

UTC = dt.timezone.utc
SCHEMA = ("time timestamp, icao string, export_day date, r string, t string, dbFlags int, ownOp string, "
          "year int, desc string, aircraft_category string")


def _ts(day, h, m=0):
    return dt.datetime(2026, 3, day, h, m, tzinfo=UTC)


def brute_force_daily(rows):
    """Brute-force computation of the daily sightings in plain Python, pairs and all."""
    attrs = ops.IDENTITY_ATTRS
    groups = {}
    for r in rows:
        if r["time"].astimezone(UTC).date() != r["export_day"]:
            continue
        key = (r["icao"], r["export_day"])
        tup = tuple("" if r[a] is None else str(r[a]) for a in attrs)
        g = groups.setdefault(key, {})
        first, n = g.get(tup, (r["time"], 0))
        g[tup] = (min(first, r["time"]), n + 1)
    out = []
    for (icao, day), g in groups.items():
        def filled(t):
            return sum(1 for v in t if v != "")
        survivors = [a for a in g if not any(
            filled(b) > filled(a) and all(x == "" or x == y for x, y in zip(a, b)) for b in g)]
        best = min(survivors, key=lambda t: (-g[t][1], g[t][0], t))
        vals = dict(zip(attrs, best))
        out.append((g[best][0], icao, vals["r"], vals["t"], vals["dbFlags"], vals["ownOp"], vals["year"],
                    vals["desc"], vals["aircraft_category"]))
    return out


def made_up_rows():
    """Made-up points covering blanks, year 0, conflicting types, repeats and midnight spill."""
    base = dict(r="N1", t="B738", dbFlags=0, ownOp="ACME", year=2005, desc="BOEING", aircraft_category="A3")
    rows = []
    variants = [
        {}, {"r": ""}, {"year": 0}, {"t": "B739"}, {"ownOp": None}, {"desc": "", "r": ""},
        {"r": "N1-X"}, {"aircraft_category": None, "t": ""},
    ]
    for i, v in enumerate(variants):
        for rep in range(1 + i % 3):
            rows.append({**base, **v, "time": _ts(2, 1 + i, rep), "icao": "abc123", "export_day": dt.date(2026, 3, 2)})
    # a point just past midnight after its export day is dropped
    rows.append({**base, "time": _ts(3, 0, 10), "icao": "abc123", "export_day": dt.date(2026, 3, 2)})
    # a second aircraft, and a non-ICAO address kept apart
    rows.append({**base, "time": _ts(2, 5), "icao": "def456", "export_day": dt.date(2026, 3, 2)})
    rows.append({**base, "time": _ts(2, 6), "icao": "~def456", "export_day": dt.date(2026, 3, 2)})
    # a tie on counts: earliest wins
    rows.append({**base, "r": "", "time": _ts(4, 9), "icao": "aaa111", "export_day": dt.date(2026, 3, 4)})
    rows.append({**base, "t": "", "time": _ts(4, 8), "icao": "aaa111", "export_day": dt.date(2026, 3, 4)})
    return rows


def test_daily_airframes_matches_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in rows], SCHEMA)
    got = ops.sort_sightings(ops.daily_airframes(df, "2026-03-01", "2026-03-29")).collect()
    assert normalise(got) == normalise(brute_force_daily(rows))


def test_year_zero_conflicts_with_a_real_year(spark):
    rows = [("x", 2005), ("x", 0)]
    df = spark.createDataFrame(
        [(_ts(2, i), "a", dt.date(2026, 3, 2), r, "T", 1, "O", y, "D", "A1") for i, (r, y) in enumerate(rows)],
        SCHEMA)
    sigs = ops.distinct_signatures(ops.observations_in_range(df, "2026-03-01", "2026-03-29"))
    assert ops.undominated_signatures(sigs).count() == 2


def test_projections_never_pair_tuples(spark):
    """The daily plan has no join at all and scans the points once."""
    obs = spark.createDataFrame([], SCHEMA)
    plan = ops.daily_airframes(obs, "2026-03-01", "2026-03-29")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_daily_airframes_agrees_with_sql(spark, medium):
    got = plans.daily_airframes(spark, medium).collect()
    want = duckdb_rows(medium, sightings_sql.DAILY_AIRFRAMES_SQL)
    assert normalise(got) == normalise(want)


def test_undominated_agrees_with_sql(spark, small):
    got = plans.undominated_signatures(spark, small).collect()
    want = duckdb_rows(small, sightings_sql.UNDOMINATED_SIGNATURES_SQL)
    assert normalise(got) == normalise(want)


def test_daily_counts_agree_with_sql(spark, medium):
    got = plans.daily_aircraft_counts(spark, medium).collect()
    assert normalise(got) == normalise(duckdb_rows(medium, sightings_sql.DAILY_AIRCRAFT_COUNTS_SQL))


def test_result_survives_repartitioning(spark, small):
    obs = plans.read_observations(spark, small)
    a = ops.daily_airframes(obs, plans.PERIOD_START, plans.PERIOD_END).collect()
    b = ops.daily_airframes(obs.repartition(7, "time"), plans.PERIOD_START, plans.PERIOD_END).collect()
    assert normalise(a) == normalise(b)


def test_approx_counts_within_five_percent(spark, medium):
    exact = {r.export_day: r.aircraft for r in plans.daily_aircraft_counts(spark, medium).collect()}
    for r in plans.approx_daily_aircraft(spark, medium).collect():
        assert abs(r.aircraft_approx - exact[r.export_day]) <= 0.05 * exact[r.export_day]


def test_altitude_quantile_ranks(spark, small):
    obs = plans.read_table(spark, small, "observations", ["t", "alt_baro", "on_ground"]).filter(
        ~F.col("on_ground") & F.col("alt_baro").isNotNull() & F.col("t").isNotNull()).collect()
    by_type = {}
    for r in obs:
        by_type.setdefault(r.t, []).append(r.alt_baro)
    for r in plans.altitude_quantiles_by_type(spark, small).collect():
        values = sorted(by_type[r.t])
        assert r.points == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            below = sum(1 for v in values if v < got)
            at_most = sum(1 for v in values if v <= got)
            target = q * len(values)
            assert below - 0.01 * len(values) - 1 <= target <= at_most + 0.01 * len(values) + 1


def test_identity_changes_ignore_blanks(spark):
    days = [dt.date(2026, 3, d) for d in (1, 2, 3, 4)]
    regs = ["N1", "", "N1", "N2"]
    df = spark.createDataFrame(
        [(_ts(d.day, 3), "a", d, r, "T", 1, "O", 2000, "D", "A1") for d, r in zip(days, regs)], SCHEMA)
    changes = ops.identity_changes(ops.daily_airframes(df, "2026-03-01", "2026-03-29")).collect()
    assert [(c.day, c.field, c.old_value, c.new_value) for c in changes] == [(days[3], "r", "N1", "N2")]


def test_published_backfill_reads_back(spark, small, tmp_path):
    want, path = plans.publish_backfill(spark, small, str(tmp_path))
    assert path.endswith("sightings_2026-03-01_2026-03-28.csv")
    got = plans.combine_releases(spark, [path])
    assert got.count() == want.count()
    assert got.select("icao", "r", "t").exceptAll(want.select("icao", "r", "t")).count() == 0
