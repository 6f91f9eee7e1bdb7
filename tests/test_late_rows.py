"""Refreshing a finished run: equal to a full run, and no other window is touched."""

from __future__ import annotations

import pytest
from brute_force import iso_epoch, network, reading_epoch, segment_features as plain_features, vincenty_miles, window_ends
from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from roadcast.config import Run
from roadcast.plans import features
from roadcast.plans.late_rows import refresh_late_windows, refresh_late_windows_job, replace_windows
from roadcast.plans.tables import Tables

START, END, SEEN = 1741334400, 1741420800, 1741676400


def late_windows(tables_dir: str, segments: list[dict]) -> set[tuple[int, int]]:
    """Windows of the run that hold a late row, by going through all rows."""
    touched = set()

    def late(row) -> bool:
        return row["publish_time"] is not None and END <= row["publish_time"] / 1e6 < SEEN

    def touch(segment, t):
        touched.update((segment["id"], e) for e in window_ends(t, 900, 300) if START <= e < END)

    for s in segments:
        stations = {int(x) for x in s["station_ids"]}
        for row in rows_of(tables_dir, "detector_readings"):
            if late(row) and row["station_id"] in stations and reading_epoch(row["time"]) is not None:
                touch(s, reading_epoch(row["time"]))
        for row in rows_of(tables_dir, "weather_observations"):
            if late(row) and row["name"] == s["city"] and row["dt"] is not None:
                touch(s, row["dt"])
        for row in rows_of(tables_dir, "incident_snapshots"):
            at = (row["geography_point"] or {}).get("coordinates") or []
            if late(row) and len(at) == 2 and None not in at and iso_epoch(row["created"]) is not None:
                if vincenty_miles(at[1], at[0], *s["representative_point"]) <= 10.0:
                    touch(s, iso_epoch(row["created"]))
    return touched


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_windows_equal_the_plain_rules(spark, folder):
    tables = data_dir(folder)
    segments, _ = network(next(r for r in rows_of(tables, "road_network") if r["version"] == 3)["data"])
    want = {key: found["vector"] for key, found in plain_features(
        *(rows_of(tables, n) for n in ("detector_readings", "incident_snapshots", "weather_observations")),
        segments, START, SEEN).items()}
    got = {(r.segment_id, r.timestamp): r.coefficients for r in refresh_late_windows_job(spark, tables).collect()}
    assert set(got) == late_windows(tables, segments)
    for key, vector in got.items():
        assert vector == pytest.approx(want[key], rel=1e-9, abs=1e-9)


def test_refreshed_table_equals_a_full_run(spark, small_dir):
    t = Tables(spark, small_dir)
    run = Run(START, END)
    # a third of all readings is held back until after the run
    delay = F.when(F.xxhash64("station_id", "time") % 3 == 0, F.lit((END - START) * 1_000_000)).otherwise(F.lit(0))
    readings = t.readings.withColumn("publish_time", F.col("publish_time") + delay).checkpoint()
    readings = readings.where(F.col("publish_time") < SEEN * 1_000_000)
    table = features.new_feature_table(
        features.segment_features(t.network, run, readings, t.incidents, t.weather).features)
    before = spark.read.parquet(table).collect()
    found = refresh_late_windows(t.network, run, SEEN, readings, t.incidents, t.weather)
    new = found.features.checkpoint()
    replace_windows(new, table)
    after = {(r.segment_id, r.timestamp): r for r in spark.read.parquet(table).collect()}
    everything = [feed.where(F.col("publish_time") < SEEN * 1_000_000).withColumn(
        "publish_time", F.least("publish_time", F.lit(END * 1_000_000 - 1))) for feed in (t.incidents, t.weather)]
    readings_on_time = readings.withColumn(
        "publish_time", F.least("publish_time", F.lit(END * 1_000_000 - 1)))
    full = features.segment_features(t.network, run, readings_on_time, *everything).features.collect()
    assert len(after) == len(full) == spark.read.parquet(table).count()
    for row in full:
        assert after[row.segment_id, row.timestamp].coefficients == pytest.approx(row.coefficients)
    touched = {(r.segment_id, r.timestamp) for r in new.collect()}
    assert 0 < len(touched) < len(full)
    assert all(after[r.segment_id, r.timestamp] == r for r in before if (r.segment_id, r.timestamp) not in touched)


def test_daily_run_writes_a_table_by_default(spark, small_dir, monkeypatch):
    written = []
    monkeypatch.setattr(features, "new_feature_table",
                        lambda rows, build=features.new_feature_table: written.append(build(rows)) or written[0])
    rows = features.daily_segment_features_job(spark, small_dir).collect()
    stored = spark.read.parquet(written[0])
    assert "local_date" in stored.columns and stored.count() == len(rows) > 0
    assert {str(r.local_date) for r in stored.select("local_date").distinct().collect()} == {"2025-03-08"}
