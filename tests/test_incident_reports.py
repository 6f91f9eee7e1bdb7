"""Incidents on the road and the readings before them, against plain searches."""

from __future__ import annotations

import math

import pytest
from brute_force import iso_epoch, network, reading_epoch, vincenty_miles
from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from roadcast.plans.incident_reports import incidents_on_road_job, nearest_segments, reading_before_incident_job
from roadcast.plans.tables import Tables
from roadcast.sources.network import load_network


def segments_of(folder):
    return network(next(r for r in rows_of(folder, "road_network") if r["version"] == 3)["data"])[0]


def points(folder):
    """Distinct (id, lon, lat, created) of incidents with a usable point."""
    found = set()
    for row in rows_of(folder, "incident_snapshots"):
        at = (row["geography_point"] or {}).get("coordinates") or []
        if len(at) == 2 and None not in at and abs(at[1]) <= 90 and abs(at[0]) <= 180:
            found.add((row["id"], *at, row["created"]))
    return found


def place_on(segment, lon, lat):
    """Distance and postmile of the nearest point of a segment's line."""
    (a_lat, a_lon), (b_lat, b_lon) = segment["start_point"], segment["end_point"]
    shrink = math.cos(math.radians(lat))
    ax, ay, px, py = (b_lon - a_lon) * shrink, b_lat - a_lat, (lon - a_lon) * shrink, lat - a_lat
    share = max(0.0, min(1.0, (ax * px + ay * py) / (ax * ax + ay * ay)))
    miles = vincenty_miles(lat, lon, a_lat + share * (b_lat - a_lat), a_lon + share * (b_lon - a_lon))
    return miles, segment["start_postmile"] + share * (segment["end_postmile"] - segment["start_postmile"])


def check_places(got, places, segments):
    by_id = {s["id"]: s for s in segments}
    ranked = {}
    for row in got:
        ranked.setdefault((row.id, row.lon, row.lat), {})[row.rank] = row
    assert set(ranked) == places
    for (_, lon, lat), rows in ranked.items():
        best = sorted(place_on(s, lon, lat)[0] for s in segments)[:3]
        assert sorted(rows) == list(range(1, len(best) + 1))
        for rank, miles in enumerate(best, 1):
            assert rows[rank].miles == pytest.approx(miles, abs=1e-6)
            assert (rows[rank].miles, rows[rank].postmile) == pytest.approx(
                place_on(by_id[rows[rank].segment_id], lon, lat), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearest_segments_equal_all_pairs(spark, folder):
    folder = data_dir(folder)
    check_places(incidents_on_road_job(spark, folder).collect(), {p[:3] for p in points(folder)}, segments_of(folder))


def test_far_places_find_their_segments_too(spark, small_dir):
    places = [("near", -121.9, 37.3), ("other coast", -74.0, 40.7)]
    table = spark.createDataFrame(places, "id string, inc_lon double, inc_lat double")
    net = load_network(Tables(spark, small_dir).network, 3)
    found = nearest_segments(table, net, 3).select("id", F.col("inc_lon").alias("lon"), F.col("inc_lat").alias("lat"), "rank",
                                                   "segment_id", "miles", "postmile").collect()
    assert len(found) == 6 and {r.rank for r in found} == {1, 2, 3}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reading_before_each_incident_equals_a_plain_search(spark, folder):
    folder = data_dir(folder)
    readings = {}
    for row in rows_of(folder, "detector_readings"):
        if reading_epoch(row["time"]) is not None:
            speed = row["average_speed"]
            readings.setdefault(row["station_id"], []).append(
                (reading_epoch(row["time"]), row["publish_time"], speed is not None, speed or 0.0))
    want = {}
    for id_, lon, lat, created in points(folder):
        moment = iso_epoch(created)
        for s in segments_of(folder):
            if moment is None or vincenty_miles(lat, lon, *s["representative_point"]) > 10.0:
                continue
            for station in map(int, s["station_ids"]):
                before = [r for r in readings.get(station, []) if r[0] <= moment]
                if before:
                    event, _, known, speed = max(before)
                    want[id_, moment, station] = (event, speed if known else None)
    got = reading_before_incident_job(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.id, r.created_time, r.station_id): (r.event_time, r.average_speed) for r in got} == want
