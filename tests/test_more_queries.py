"""Further queries against plain-Python rules, round trips and counts."""

from __future__ import annotations

import math
import struct

import pytest
from brute_force import (incident_matches, iso_epoch, network, segment_features,
                         station_speeds, vincenty_miles)
from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from roadcast.operators.matching import incidents_to_segments
from roadcast.plans import feature_parts, feeds, ingest
from roadcast.plans.tables import Tables
from roadcast.streaming import messages

START, END = 1741334400, 1741676400


def _segments(tables):
    doc = next(r for r in rows_of(tables, "road_network") if r["version"] == 3)
    return network(doc["data"])[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incidents_to_segments_against_all_pairs(spark, folder):
    tables = data_dir(folder)
    want = sorted(incident_matches(rows_of(tables, "incident_snapshots"), _segments(tables)))
    got = sorted((r.segment_id, r.message_id, r.miles) for r in
                 feature_parts.incidents_to_segments_job(spark, tables).collect())
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    for (_, _, m1), (_, _, m2) in zip(got, want):
        assert m1 == pytest.approx(m2, rel=1e-9, abs=1e-9)


def test_incident_scores(spark, odd_dir):
    segs = {s["id"]: s for s in _segments(odd_dir)}
    rows = {r["message_id"]: r for r in rows_of(odd_dir, "incident_snapshots")}
    weights = {"Minor": 1, "Moderate": 2, "Major": 3, "Severe": 4, "Unknown": 1}
    got = feature_parts.incident_score_job(spark, odd_dir).collect()
    assert got
    for r in got:
        inc = rows[r.message_id]
        lon, lat = inc["geography_point"]["coordinates"]
        rlat, rlon = segs[r.segment_id]["representative_point"]
        miles = vincenty_miles(lat, lon, rlat, rlon)
        created = iso_epoch(inc["created"])
        assert r.timestamp - 900 <= created < r.timestamp and START <= r.timestamp < END
        want = weights[inc["severity"]] * (math.exp(-(r.timestamp - created) / 1800)
                                           + math.exp(-miles / 5))
        assert r.score == pytest.approx(want, rel=1e-9)


def test_impute_stations_against_plain_rules(spark, odd_dir):
    segs = _segments(odd_dir)
    windows = segment_features(rows_of(odd_dir, "detector_readings"),
                               rows_of(odd_dir, "incident_snapshots"),
                               rows_of(odd_dir, "weather_observations"), segs, START, END)
    want = station_speeds(rows_of(odd_dir, "detector_readings"), segs, START, END, list(windows))
    got = {(r.segment_id, r.timestamp, r.station_id): (r.speed, r.imputed)
           for r in feature_parts.impute_stations_job(spark, odd_dir).collect()}
    assert got == want


def test_assign_event_time_counts(spark, odd_dir):
    got = feature_parts.assign_event_time_job(spark, odd_dir)
    counts = {r.feed: r["count"] for r in got.groupBy("feed").count().collect()}
    assert counts["readings"] == feature_parts.readings_to_segments_job(spark, odd_dir).count()
    assert counts["weather"] == feature_parts.weather_to_segments_job(spark, odd_dir).count()
    assert counts["incidents"] == feature_parts.incidents_to_segments_job(spark, odd_dir).count()


def test_append_table_adds_the_day_again(spark, small_dir):
    readings = Tables(spark, small_dir).readings
    day = readings.where((F.col("publish_time") >= 1741420800 * 10**6)
                         & (F.col("publish_time") < 1741507200 * 10**6))
    out = ingest.append_table_job(spark, small_dir)
    assert out.count() == readings.count() + day.count()
    assert out.exceptAll(readings.unionByName(day)).count() == 0


def test_to_message_narrows_coordinates(spark, small_dir):
    src = rows_of(small_dir, "incident_snapshots")
    out = feeds.to_message_job(spark, small_dir)
    msgs = out.collect()
    assert len(msgs) == len(src) and "message_id" not in out.columns
    coords = sorted(tuple(r.geography_point.coordinates) for r in msgs if r.geography_point)
    want = sorted(tuple(struct.unpack("f", struct.pack("f", c))[0] for c in
                        r["geography_point"]["coordinates"])
                  for r in src if r["geography_point"])
    assert coords == want


def test_backfill_messages_in_order(spark, small_dir):
    import json
    from roadcast.session import new_run_dir
    rows = Tables(spark, small_dir).weather.where("publish_time is not null")
    topic = new_run_dir(spark, "topic") + "/messages"
    messages.backfill(rows, "publish_time BIGINT, name STRING", topic)
    sent = []
    for path in sorted(spark.read.text(topic).inputFiles()):
        with open(path.removeprefix("file:"), encoding="utf-8") as file:
            sent += [json.loads(line)["publish_time"] for line in file]
    assert sent == sorted(r.publish_time for r in rows.collect()) and len(sent) > 0


def test_backfill_feeds_sends_each_archived_row(spark, odd_dir):
    sent = {r["source"]: r["count"] for r in messages.backfill_feeds(spark, odd_dir).groupBy("source").count().collect()}
    for name in messages.REPLAYED:
        inside = [r for r in rows_of(odd_dir, name) if 1741334400 * 10**6 < r["publish_time"] < 1741676400 * 10**6]
        assert sent.get(name, 0) == len(inside)


def test_congestion_episodes_cover_each_slow_window_once(spark):
    speeds = {300: 40.0, 600: 30.0, 900: 55.0, 1200: 49.0, 1800: 10.0}
    rows = [(1, t, v) for t, v in speeds.items()] + [(2, 600, 50.0), (2, 900, 20.0)]
    found = feature_parts.congestion_episodes(
        spark.createDataFrame(rows, "segment_id bigint, timestamp bigint, speed double")).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 300, 600, 2, 30.0), (1, 1200, 1200, 1, 49.0), (1, 1800, 1800, 1, 10.0), (2, 900, 900, 1, 20.0)]


def test_refit_is_as_good_as_a_direct_least_squares_fit(spark, small_dir):
    import numpy as np
    from roadcast.plans import refit
    weights = np.array([r.weight for r in refit.refit_speed_model(spark, small_dir).orderBy("slot").collect()])
    pairs = refit.training_pairs(Tables(spark, small_dir).features, 3, 900).collect()
    x, y = np.array([r.inputs for r in pairs]), np.array([r.target for r in pairs])
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.isfinite(weights).all() and len(weights) == 55
    assert np.mean((x @ weights - y) ** 2) <= 1.01 * np.mean((x @ best - y) ** 2) + 0.01


def test_landed_day_predictions_use_each_feed(spark, small_dir):
    from roadcast.plans import landed_day
    found = landed_day.predict_landed_day(spark, small_dir)
    keys = [(r.segment_id, r.timestamp) for r in found.collect() if r.output is not None]
    assert len(keys) == len(set(keys)) == found.count() > 0
    assert all(1741676400 <= t < 1741762800 for _, t in keys)


def test_message_round_trip(spark, odd_dir):
    back = messages.message_stream_job(spark, odd_dir)
    src = Tables(spark, odd_dir).weather.select(*back.columns)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_station_coverage_sums_imputation(spark, odd_dir):
    from collections import defaultdict
    from datetime import datetime
    from zoneinfo import ZoneInfo
    segs = _segments(odd_dir)
    windows = segment_features(rows_of(odd_dir, "detector_readings"),
                               rows_of(odd_dir, "incident_snapshots"),
                               rows_of(odd_dir, "weather_observations"), segs, START, END)
    speeds = station_speeds(rows_of(odd_dir, "detector_readings"), segs, START, END,
                            list(windows))
    want = defaultdict(lambda: [0, 0])
    for (seg, e, st), (_, imputed) in speeds.items():
        day = datetime.fromtimestamp(e, ZoneInfo("America/Los_Angeles")).date()
        want[(seg, st, day)][0] += 1
        want[(seg, st, day)][1] += 0 if imputed else 1
    got = {(r.segment_id, r.station_id, r.local_date): [r.windows, r.observed_windows]
           for r in feature_parts.station_coverage_job(spark, odd_dir).collect()}
    assert got == dict(want)


def test_incident_exposure_aggregates_scores(spark, odd_dir):
    scores = feature_parts.incident_score_job(spark, odd_dir).collect()
    ids = {r["message_id"]: r["id"] for r in rows_of(odd_dir, "incident_snapshots")}
    peak = {}
    for r in scores:
        i = ids[r.message_id]
        peak[i] = max(peak.get(i, r.score), r.score)
    got = {r.id: r.peak_score for r in feature_parts.incident_exposure_job(spark, odd_dir)
           .collect()}
    assert got == pytest.approx(peak)


def test_incident_exposure_matches_equal_polls_once(spark, odd_dir, monkeypatch):
    matched = []

    def match(incidents, net):
        matched.append(incidents)
        return incidents_to_segments(incidents, net)

    monkeypatch.setattr(feature_parts, "incidents_to_segments", match)
    got = feature_parts.incident_exposure_job(spark, odd_dir).collect()
    reports = matched[0].collect()
    assert len(reports) == matched[0].drop("polls").distinct().count() < sum(r.polls for r in reports)
    scores = feature_parts.incident_score_job(spark, odd_dir).collect()
    ids = {r["message_id"]: r["id"] for r in rows_of(odd_dir, "incident_snapshots")}
    want = {i: [r for r in scores if ids[r.message_id] == i] for i in {ids[r.message_id] for r in scores}}
    assert {r.id: (r.segments, r.segment_windows, r.scored_rows) for r in got} == {
        i: (len({r.segment_id for r in rows}), len({(r.segment_id, r.timestamp) for r in rows}), len(rows))
        for i, rows in want.items()}
