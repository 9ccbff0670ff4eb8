"""Points that land after their day has closed are counted, not lost silently."""

from __future__ import annotations

import datetime as dt

from aerolake.streaming import sightings

SCHEMA = ("time timestamp, icao string, export_day date, r string, t string, dbFlags int, ownOp string, year string, "
          "desc string, aircraft_category string")


def test_late_points_are_counted(spark, tmp_path):
    def land(name: str, *points: tuple[str, int]) -> int:
        rows = [(dt.datetime(2026, 3, day, 12), icao, dt.date(2026, 3, day), "R1", "A320", 0, None, None, None, None)
                for icao, day in points]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{name}")
        return sightings.run(spark, f"{tmp_path}/landing/*", spark.createDataFrame([], SCHEMA).schema, f"{tmp_path}/sink",
                             f"{tmp_path}/checkpoint", dt.date(2026, 3, 1), dt.date(2026, 3, 29), lateness="2 days")

    assert land("a", ("one", 1), ("two", 1)) == 0
    assert land("b", ("one", 10)) == 0
    assert land("c", ("late", 1), ("late", 2), ("one", 11)) == 2
    assert land("d", ("one", 20)) == 0
    found = {(row.icao, row.time.day) for row in sightings.read_sightings(spark, f"{tmp_path}/sink").collect()}
    assert found == {("one", 1), ("two", 1), ("one", 10), ("one", 11)}
