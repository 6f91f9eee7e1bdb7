"""Column functions: time parsing, distance, encodings, dot product, replay clock."""

from __future__ import annotations

import pytest
from brute_force import vincenty_miles
from pyspark.sql import functions as F

from roadcast.functions import (calendar_slots, dot, geodesic_miles, iso_epoch, one_hot,
                                reading_epoch, severity_weight, speed_band)
from roadcast.functions.replay import ReplayClock
from roadcast.config import WEATHER_CONDITIONS


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [
    ("03/10/2024 02:30:00", 1710066600),   # skipped by the spring change: offset before it
    ("03/09/2025 02:30:00", 1741516200),
    ("11/03/2024 01:30:00", 1730622600),   # repeated hour: the earlier instant
    ("03/09/2024 12:00:00", 1710014400),
    ("3/9/2024 12:00:00", None),
    ("not a time", None),
    (None, None),
])
def test_reading_epoch(spark, text, expected):
    assert _one(spark, reading_epoch(F.col("t")), text, "t string") == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-03-09T20:00Z", 1710014400),
    ("2024-03-09T12:00:00-08:00", 1710014400),
    ("2024-03-09T20:00:00.9Z", 1710014400),
    ("2024-03-09T20:00:00.123456789Z", 1710014400),
    ("2024-03-09T20:00:00", 1710014400),
    ("2024-03-09T21:30:00+01:30", 1710014400),
    ("garbage", None),
    (None, None),
])
def test_iso_epoch(spark, text, expected):
    assert _one(spark, iso_epoch(F.col("c")), text, "c string") == expected


@pytest.mark.parametrize("lat2,kept", [(37.145, True), (37.1451, False)])
def test_radius_edge(spark, lat2, kept):
    miles = _one(spark, geodesic_miles(F.lit(37.0), F.lit(-122.0), F.col("x"), F.lit(-122.0)),
                 lat2, "x double")
    assert miles == pytest.approx(vincenty_miles(37.0, -122.0, lat2, -122.0), abs=1e-9)
    assert (miles <= 10.0) is kept


def test_geodesic_against_vincenty(spark):
    pairs = [(34.03, -122.80, 34.015, -122.79), (37.0, -122.0, 37.0, -122.0),
             (45.0, -100.0, 45.1, -99.9), (33.9, -118.2, 33.9, -118.05),
             (60.0, 10.0, 60.05, 10.2), (-33.9, 151.2, -33.95, 151.1)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    got = df.select(geodesic_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()
    for (a, b, c, d), (m,) in zip(pairs, got):
        assert m == pytest.approx(vincenty_miles(a, b, c, d), rel=1e-9, abs=1e-9)


def test_one_hot_and_unknown_labels(spark):
    df = spark.createDataFrame([("Rain",), ("rain",), (None,)], "c string")
    out = [r[0] for r in df.select(one_hot(F.col("c"), WEATHER_CONDITIONS)).collect()]
    assert out[0] == [1.0 if c == "Rain" else 0.0 for c in WEATHER_CONDITIONS]
    assert out[1] is None and out[2] is None


def test_severity_weight(spark):
    df = spark.createDataFrame([("Minor",), ("Moderate",), ("Major",), ("Severe",),
                                ("Unknown",), ("severe",), (" Minor",), (None,)], "s string")
    assert [r[0] for r in df.select(severity_weight(F.col("s"))).collect()] == \
        [1, 2, 3, 4, 1, None, None, None]


def test_speed_band_bounds(spark):
    df = spark.createDataFrame([(29.99,), (30.0,), (40.0,), (50.0,), (59.9,), (60.0,), (None,)],
                               "v double")
    assert [r[0] for r in df.select(speed_band(F.col("v"))).collect()] == \
        ["under_30", "30_40", "40_50", "50_60", "50_60", "60_plus", None]


def test_dot_product(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 4.0]), ([1.0], [3.0, 4.0]),
                                ([1.0, None], [3.0, 4.0])], "x array<double>, w array<double>")
    assert [r[0] for r in df.select(dot(F.col("x"), F.col("w"))).collect()] == [11.0, None, None]


def test_calendar_slots_pacific(spark):
    # 2024-03-09 12:00 Pacific is a Saturday; 2025-03-09 03:00 is the first hour after the change.
    df = spark.createDataFrame([(1710014400,), (1741514400,)], "e bigint")
    rows = [r[0] for r in df.select(calendar_slots(F.col("e"))).collect()]
    assert rows[0].index(1.0) == 5 and rows[0][7:].index(1.0) == 12
    assert rows[1][7:].index(1.0) == 3 and sum(rows[1]) == 2.0


# A clock that shows an archived hour in twenty minutes: 3 simulated seconds a second.
CLOCK = ReplayClock(real_start=70_000, sim_start=500, sim_end=4_100, speed=3)


@pytest.mark.parametrize("real,simulated,phase", [
    (69_990, 470, "before"), (70_000, 500, "active"), (70_777, 2_831, "active"),
    (71_199, 4_097, "active"), (71_200, 4_100, "after"), (71_201, 4_103, "after"),
])
def test_replay_clock(spark, real, simulated, phase):
    df = spark.createDataFrame([(real,)], "r bigint")
    row = df.select(CLOCK.simulated(F.col("r")).alias("s")).select(
        "s", CLOCK.phase(F.col("s")).alias("p"), CLOCK.real(F.col("s")).alias("back")).first()
    assert (row["s"], row["p"], row["back"]) == (simulated, phase, float(real))


@pytest.mark.parametrize("size,period,t,ends", [
    (900, 300, 900, [1200, 1500, 1800]),
    (900, 300, 899, [900, 1200, 1500]),
    (300, 300, 600, [900]),
    (200, 300, 850, []),          # between windows [600, 800) and [900, 1100): none
    (200, 300, 650, [800]),
    (1000, 300, 950, [1000, 1300, 1600, 1900]),
])
def test_sliding_window_ends(spark, size, period, t, ends):
    from roadcast.operators.windows import sliding_windows
    df = spark.createDataFrame([(t,)], "event_time bigint")
    got = sorted(r.window_end for r in sliding_windows(df, size, period).collect())
    assert got == ends


@pytest.mark.parametrize("size,period", [(900, 300), (1000, 300), (200, 300), (300, 300)])
def test_windows_by_end_are_the_sliding_windows(spark, size, period):
    from roadcast.operators.windows import sliding_windows, windows_by_end
    df = spark.createDataFrame([(t,) for t in (0, 299, 300, 650, 850, 899, 900, 1741516200, None)],
                               "event_time bigint")
    want = sorted((r.event_time, r.window_end) for r in sliding_windows(df, size, period).collect())
    assert sorted((r.event_time, r.window) for r in windows_by_end(df, size, period).collect()) == want


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_reading_epoch_ignores_session_zone(spark, session_zone):
    texts = ["03/09/2025 02:30:00", "11/02/2025 01:30:00", "03/08/2025 23:59:59",
             "03/10/2024 02:30:00", "13/01/2025 00:00:00", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(reading_epoch(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1741516200, 1762072200, 1741507199, 1710066600, None, None]

