"""The feature job against the plain-Python rules, on real and odd tables."""

from __future__ import annotations

import pytest
from brute_force import network, segment_features
from conftest import data_dir, rows_of

from roadcast.operators.matching import incidents_to_segments
from roadcast.plans import feature_parts, features
from roadcast.plans.features import feature_sources
from roadcast.plans.tables import Tables
from roadcast.sources.network import load_network

START, END = 1741334400, 1741676400


def _expected(tables_dir, feeds="riw", start=START, end=END):
    doc = next(r for r in rows_of(tables_dir, "road_network") if r["version"] == 3)
    segments, _ = network(doc["data"])
    return segment_features(rows_of(tables_dir, "detector_readings"),
                            rows_of(tables_dir, "incident_snapshots"),
                            rows_of(tables_dir, "weather_observations"),
                            segments, start, end, feeds=feeds)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segment_features_match_plain_rules(spark, folder):
    tables = data_dir(folder)
    expected = _expected(tables)
    got = {(r.segment_id, r.timestamp): r for r in
           features.segment_features_job(spark, tables).collect()}
    assert set(got) == set(expected)
    for key, row in got.items():
        want = expected[key]["vector"]
        assert len(row.coefficients) == 55
        assert row.metadata_version == 3
        assert row.publish_time == key[1] * 1_000_000
        for i, (a, b) in enumerate(zip(row.coefficients, want)):
            assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (key, i, a, b)


def test_feeds_are_sorted_by_their_own_keys(spark, small_dir):
    plan = features.segment_features_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line and "station_id#" in line]
    assert sorts and not any("name#" in line or "feed#" in line for line in sorts)


def test_one_hot_blocks_sum_to_one(spark, small_dir):
    for row in features.segment_features_job(spark, small_dir).collect():
        c = row.coefficients
        assert sum(c[0:6]) == 1.0 and sum(c[8:23]) == 1.0
        assert sum(c[24:31]) == 1.0 and sum(c[31:55]) == 1.0


def test_cogroup_counts_match_plain_rules(spark, odd_dir):
    expected = _expected(odd_dir)
    got = {(r.segment_id, r.timestamp): (r.readings, r.weather, r.incidents)
           for r in feature_parts.cogroup_feeds_job(spark, odd_dir).collect()}
    assert got == {k: v["counts"] for k, v in expected.items()}


def test_segment_speed_windows_use_readings_only(spark, odd_dir):
    expected = _expected(odd_dir, feeds="r")
    got = {(r.segment_id, r.timestamp): r.speed
           for r in feature_parts.segment_speed_windows_job(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for key, speed in got.items():
        assert speed == pytest.approx(expected[key]["speed"], rel=1e-12)


def test_top_incident_matches_plain_rules(spark, odd_dir):
    expected = {k: v["incident"] for k, v in _expected(odd_dir, feeds="i").items()
                if v["incident"] is not None}
    got = {(r.segment_id, r.timestamp): (r.score, r.event_type)
           for r in feature_parts.top_incident_job(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for key, (score, kind) in got.items():
        assert kind == expected[key][1]
        assert score == pytest.approx(expected[key][0], rel=1e-9)


def test_daily_run_is_the_day_before_yesterday(spark):
    run = features.daily_run("2025-03-10")
    assert (run.start, run.end) == (1741420800, 1741507200)
    spring = features.daily_run("2025-03-11")
    assert spring.end - spring.start == 23 * 3600


def test_equal_polls_of_an_incident_are_matched_once_and_all_counted(spark, small_dir):
    t = Tables(spark, small_dir)
    net = load_network(t.network, 3)
    polls = t.incidents.unionByName(t.incidents)
    matched = feature_sources(net, incidents=polls).incidents
    assert matched.groupBy("segment_id", "created", "severity", "event_type", "geography_point").count().where(
        "count > 1").isEmpty()
    assert matched.selectExpr("sum(polls)").first()[0] == incidents_to_segments(polls, net).count() > 0
