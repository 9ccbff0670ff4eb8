"""Fleet catalogs: text rules, one-pass replay against a day-by-day fold, reports."""

from __future__ import annotations

import datetime as dt

from table_rows import normalise
from pyspark.sql import functions as F

from aerolake.functions import fleet as ff
from aerolake.operators import fleet as ops
from aerolake.plans import fleet as plans


def test_seat_counts_from_layouts(spark):
    cases = {"Y148": (0, 0, 0, 148, 148), "J034W024Y266": (0, 34, 24, 266, 324),
             "C036M106": (0, 36, 0, 106, 142), "Y5": (0, 0, 0, 0, None), "J010C020": (0, 30, 0, 0, 30),
             "F08J030Y200": (8, 30, 0, 200, 238), None: (0, 0, 0, 0, None), "": (0, 0, 0, 0, None)}
    df = spark.createDataFrame([(k,) for k in cases], "layout string")
    got = {r.layout: tuple(r.s) for r in df.select("layout", ff.seat_classes("layout").alias("s")).collect()}
    assert got == cases


def test_type_labels_and_parts(spark):
    names = ["BOEING 777-200/200 ER", "AIRBUS A220-300 PASSENGER", "BOEING 737-800 (WINGLETS) PASSENGER/BBJ2",
             "", None, "EMBRAER 190"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = {r.n: r for r in df.select("n", ff.type_label("n").alias("label"), ff.manufacturer_of("n").alias("m"),
                                      ff.model_of("n").alias("model"), ff.variant_of("n").alias("v")).collect()}
    assert rows["BOEING 777-200/200 ER"].label == "777-200-200ER"
    assert rows["BOEING 737-800 (WINGLETS) PASSENGER/BBJ2"].label == "737-800"
    assert rows[""].label == "Unknown" and rows[None].label == "Unknown"
    a220 = rows["AIRBUS A220-300 PASSENGER"]
    assert (a220.label, a220.m, a220.model, a220.v) == ("A220-300 PASSENGER", "Airbus", "A220", "300")
    assert (rows["EMBRAER 190"].m, rows["EMBRAER 190"].model, rows["EMBRAER 190"].v) == ("Embraer", "190", None)


def test_wifi_tiers(spark):
    df = spark.createDataFrame([("Y", "Y"), ("Y", "N"), ("N", "Y"), (None, None), ("y", "Y")], "e string, h string")
    got = [(r.t, r.p) for r in df.select(ff.wifi_tier("e", "h").alias("t"), ff.wifi_provider("h").alias("p")).collect()]
    assert got == [("high-speed", "Starlink"), ("low-speed", None), ("none", "Starlink"), ("none", None),
                   ("none", "Starlink")]


def _observed_all(spark, root):
    return ops.observed_records(ops.latest_per_day(ops.aircraft_seen(plans.read_pages(spark, root))))


def _view(df):
    return normalise(ops.catalog_view(df).collect())


def test_replay_equals_daily_fold(spark, small):
    """Applying every day in one pass gives the catalog of applying them one at a time."""
    observed = _observed_all(spark, small)
    days = sorted(r.day for r in observed.select("day").distinct().collect())[:6]
    observed = observed.filter(F.col("day") <= F.lit(days[-1])).cache()
    catalog = plans.read_catalog(spark, small)
    one_pass, _ = ops.replay(catalog, observed)
    folded = catalog
    for day in days:
        folded, _ = ops.replay(folded, observed.filter(F.col("day") == F.lit(day)))
        folded = folded.checkpoint(eager=True)
    assert _view(one_pass) == _view(folded)


def test_replaying_a_day_twice_changes_nothing(spark, small):
    observed = _observed_all(spark, small)
    first, _ = ops.replay(plans.read_catalog(spark, small), observed)
    first = first.cache()
    again, changes = ops.replay(first, observed)
    assert _view(first) == _view(again)
    assert changes.count() == 0


def test_bootstrap_counts_days_not_flights(spark):
    schema = ("airline string, fetch_date date, registration string, typeCode string, typeName string, "
              "subFleetCode string, ownerAirlineName string, cabinCrewEmployer string, cockpitCrewEmployer string, "
              "wifiEnabled string, highSpeedWifi string, satelliteConnectivity string, "
              "physicalPaxConfiguration string, position int")
    # Made-up flights: three on each of two days, WiFi switched on the second day.
    rows = [("XA", dt.date(2026, 3, d), "R-1", "77W", "BOEING 777-300ER", "S1", "Air X", None, None,
             "Y", "N" if d == 1 else "Y", "N", "J040Y300", p) for d in (1, 2) for p in (1, 2, 3)]
    seen = spark.createDataFrame(rows, schema)
    catalog, changes = ops.replay(ops.empty_catalog(spark), ops.observed_records(ops.latest_per_day(seen)))
    view = ops.catalog_view(catalog).first()
    assert (view.total_flights, view.first_seen, view.last_seen, view.wifi) == (
        2, dt.date(2026, 3, 1), dt.date(2026, 3, 2), "high-speed")
    assert sorted(r.property for r in changes.collect()) == ["connectivity.wifi", "connectivity.wifi_provider"]
    assert view.history_entries == 2


def test_percentages_divide_first(spark):
    """23 of 40 is 57: the ratio is taken first, in doubles, then scaled and rounded half up."""
    from aerolake.functions.common import round_half_up_pct
    df = spark.createDataFrame([(1, 8), (23, 40), (0, 0)], "c long, t long")
    assert [r.p for r in df.select(round_half_up_pct(F.col("c"), F.col("t")).alias("p")).collect()] == [13, 57, 0]


def test_publish_daily_update_writes_a_new_version(spark, small):
    import datetime
    import tempfile

    from aerolake.sources import catalogs
    out = "file:" + tempfile.mkdtemp(prefix="fleet-publish-", dir="/tmp") + "/run"
    written = plans.publish_daily_update(spark, small, out, day=datetime.date(2026, 3, 1))
    expected, changes = plans.daily_update(spark, small, datetime.date(2026, 3, 1))
    back = catalogs.read_catalog_documents(spark, written["catalog"])
    assert _view(back) == _view(expected)
    assert spark.read.json(written["changes"]).count() == changes.count()
    assert spark.read.json(written["summary"]).count() == plans.update_summary(spark, small).count()


def test_catalog_documents_give_back_every_value(spark, small, tmp_path):
    from aerolake.sources import catalogs
    catalog = plans.read_catalog(spark, small)
    # Made-up codes and times: what a file name or a text format could change.
    codes = F.array(*map(F.lit, ["A F", "af", "AF", "å/b", "100%", "a%20b", "x+y"]))
    at = F.pmod(F.xxhash64("registration"), F.lit(7)).cast("int")
    odd = catalog.withColumns({
        "registration": F.concat("airline_code", F.lit(" "), "registration"), "airline_code": F.get(codes, at),
        "metadata": F.when(at > 0, F.struct(F.timestamp_micros(F.lit(1772323200123456)).alias("created_at"),
                                            F.lit(None).cast("timestamp").alias("updated_at"))),
        "history": F.when(at == 2, F.slice("history", 1, 0)).otherwise(F.col("history"))})
    for number, table in enumerate((catalog, odd)):
        folder = str(tmp_path / str(number))
        catalogs.write_catalog_documents(table, folder, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
        back = catalogs.read_catalog_documents(spark, folder)
        assert back.columns == table.columns
        assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
