"""Flights against a plain walk along each aircraft's points."""

from __future__ import annotations

import datetime as dt
import random

from aerolake.operators import flights

START = dt.datetime(2026, 3, 1, 22, 0)
SCHEMA = "icao string, time timestamp, on_ground boolean, alt_baro int, aircraft_flight string"


def walked(points: list[tuple], gap: dt.timedelta) -> list[tuple]:
    found = []
    for icao in {p[0] for p in points}:
        flight, last = None, None
        for _, time, ground, altitude, callsign in sorted((p for p in points if p[0] == icao), key=lambda p: (p[1], not p[2])):
            if ground:
                flight = None
                continue
            if flight is None or time - last > gap:
                flight = {"times": [], "altitudes": [], "callsigns": set()}
                found.append((icao, flight))
            last = time
            flight["times"].append(time)
            flight["altitudes"] += [altitude] if altitude is not None else []
            flight["callsigns"] |= {callsign.strip()} - {""} if callsign else set()
    return sorted((icao, min(f["times"]), max(f["times"]), len(set(f["times"])), max(f["altitudes"], default=None),
                   sorted(f["callsigns"])) for icao, f in found)


def test_flights_over_hours_and_long_gaps(spark):
    # Made-up points of three aircraft at whole minutes, so that times repeat and gaps are met exactly.
    for seed, gap in enumerate([dt.timedelta(minutes=10), dt.timedelta(minutes=30), dt.timedelta(hours=3)]):
        pick = random.Random(seed)
        points = [(pick.choice("abc"), START + dt.timedelta(minutes=pick.choice([pick.randrange(2000), pick.randrange(90)])),
                   pick.random() < 0.05, pick.choice([None, 100, 200]), pick.choice([None, "", " ", "X1 ", "X2"]))
                  for _ in range(600)]
        found = flights.flight_log(spark.createDataFrame(points + points[:50], SCHEMA), gap).collect()
        assert sorted(map(tuple, found)) == walked(points, gap)


def test_no_points_no_flights(spark):
    assert flights.flight_log(spark.createDataFrame([], SCHEMA)).collect() == []
