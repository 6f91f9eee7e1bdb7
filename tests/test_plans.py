"""Plan checks: no Python in the hot plans, filters pushed to the scans, dimensions broadcast."""

from __future__ import annotations

import pytest

from roadcast.operators.matching import incidents_to_segments
from roadcast.plans import feature_parts, features
from roadcast.plans.tables import Tables
from roadcast.sources.network import load_network
from roadcast.sources.weather_responses import weather_archive_rows

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas")
ALL_PAIRS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(capsys, df) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [features.segment_features_job,
                                 feature_parts.segment_speed_windows_job,
                                 feature_parts.impute_stations_job,
                                 feature_parts.incidents_to_segments_job])
def test_feature_plans_stay_in_the_jvm_and_never_pair_everything(spark, small_dir, capsys, job):
    plan = _plan(capsys, job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in ALL_PAIRS)
    assert "BroadcastHashJoin" in plan


def test_feature_scan_pushes_the_arrival_range(spark, small_dir, capsys):
    plan = _plan(capsys, features.segment_features_job(spark, small_dir))
    assert "GreaterThanOrEqual(publish_time,1741333500000000)" in plan
    assert "LessThan(publish_time,1741676400000000)" in plan
    assert "ReadSchema: struct<time:string,station_id:bigint,average_speed:double," \
           "publish_time:bigint>" in plan


def test_feature_job_has_two_aggregate_shuffles(spark, small_dir, capsys):
    plan = _plan(capsys, feature_parts.segment_speed_windows_job(spark, small_dir))
    shuffles = [line for line in plan.splitlines()
                if line.startswith("(") and line.endswith(" Exchange")]
    # the two window aggregates, plus at most one spread of a single-file input
    assert 2 <= len(shuffles) <= 3


def test_weather_bodies_are_not_parsed_for_every_field(spark, small_dir, capsys):
    for part in weather_archive_rows(Tables(spark, small_dir)["weather_responses"]):
        part.explain()
        plan = capsys.readouterr().out.lower().replace("_", "")
        assert 1 <= plan.count("parsejson") <= 3        # for the filter, and for what a row reports


def test_incident_search_broadcasts_each_segment_once(spark, small_dir, capsys):
    t = Tables(spark, small_dir)
    net = load_network(t.network, 3)
    limits = {"roadcast.broadcast.maxRows": str(net.n_segments), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        plan = _plan(capsys, incidents_to_segments(t.incidents, net))
    finally:
        for key in limits:
            spark.conf.unset(key)
    assert "BroadcastHashJoin" in plan
