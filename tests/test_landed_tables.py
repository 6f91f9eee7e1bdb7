"""Landed pages and responses against plain-Python readings of the same tables."""

from __future__ import annotations

import gzip
import json

import pytest
from brute_force import reading_epoch
from conftest import data_dir, rows_of

from roadcast.plans import ingest

# Keys a weather response may hold, by level, in the provider's spelling.
ALLOWED = {
    "coord": {"lon": None, "lat": None},
    "weather": [{"id": None, "main": None, "description": None, "icon": None}],
    "base": None,
    "main": {k: None for k in ["temp", "feels_like", "temp_min", "temp_max", "pressure",
                               "humidity", "sea_level", "grnd_level"]},
    "visibility": None, "wind": {"speed": None, "deg": None, "gust": None},
    "rain": {"1h": None, "3h": None}, "snow": {"1h": None, "3h": None},
    "clouds": {"all": None}, "dt": None,
    "sys": {k: None for k in ["type", "id", "country", "sunrise", "sunset"]},
    "timezone": None, "id": None, "name": None, "cod": None,
}


def _unknown(value, allowed) -> bool:
    if isinstance(value, dict):
        if not isinstance(allowed, dict):
            return bool(value)
        return any(k not in allowed or _unknown(v, allowed[k]) for k, v in value.items())
    if isinstance(value, list) and isinstance(allowed, list):
        return any(_unknown(v, allowed[0]) for v in value)
    return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weather_key_check_matches_a_full_walk(spark, folder):
    tables = data_dir(folder)
    expected = {r["response_id"]: not _unknown(json.loads(r["body"]), ALLOWED)
                for r in rows_of(tables, "weather_responses")}
    got = {r.response_id: r.valid for r in ingest.conform_weather_job(spark, tables).collect()}
    assert got == expected
    assert not all(expected.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incident_events_match_plain_parse(spark, folder):
    tables = data_dir(folder)
    want = {}
    for r in rows_of(tables, "incident_pages"):
        events = json.loads(r["body"].lstrip("\ufeff"))["events"]
        for i, e in enumerate(events):
            want[(r["page_id"], i)] = (len(events), e)
    got = ingest.read_incident_pages_job(spark, tables).collect()
    assert {(r.page_id, r.event_index) for r in got} == set(want)
    for r in got:
        n, event = want[(r.page_id, r.event_index)]
        assert r.events_on_page == n and json.loads(r.event) == event


def _strip(value):
    if isinstance(value, list):
        return [_strip(v) for v in value]
    if not isinstance(value, dict):
        return value
    out = {}
    for k, v in value.items():
        if not k.startswith("+") and ("+" + k) not in value:
            out[k] = _strip(v)
    for k, v in value.items():
        if k.startswith("+"):
            out[k[1:]] = _strip(v)
    return out


def test_stripped_and_conformed_events(spark):
    tables = data_dir("sf0.01")
    raw = {(r.page_id, r.event_index): json.loads(r.event)
           for r in ingest.read_incident_pages_job(spark, tables).collect()}
    stripped = {(r.page_id, r.event_index): json.loads(r.event)
                for r in ingest.strip_plus_keys_job(spark, tables).collect()}
    assert stripped == {k: _strip(v) for k, v in raw.items()}
    conformed = {(r.page_id, r.event_index): r
                 for r in ingest.conform_incidents_job(spark, tables).collect()}
    for k, e in stripped.items():
        row = conformed[k]
        assert (row.id, row.event_type, row.severity, row.created, row.source_id) == \
            tuple(e.get(f) for f in ["id", "event_type", "severity", "created", "source_id"])
        point = e.get("geography")
        assert (row.geography_point is None) == (point is None)
        if point is not None:
            assert row.geography_point.coordinates == point.get("coordinates")


def _number(text, kind):
    return None if text is None or text == "" else kind(text)


def _elide(v):
    return None if v in (0, 0.0, "", False) else v


def _detector_rows(tables_dir, label):
    out = []
    for f in rows_of(tables_dir, "detector_files"):
        if label not in f["file_name"]:
            continue
        for line in gzip.decompress(f["content"]).decode().splitlines():
            if not line:
                continue
            x = line.split(",")

            def g(i, fields=x):
                return fields[i] if i < len(fields) else None

            row = {"time": g(0), "station_id": _number(g(1), int), "district": _number(g(2), int),
                   "freeway": _number(g(3), int), "direction": g(4), "lane_type": g(5),
                   "station_length": _number(g(6), float) or 0.0,
                   "samples": _number(g(7), int), "percentage_observed": _number(g(8), int),
                   "total_flow": _number(g(9), int), "average_occupancy": _number(g(10), float),
                   "average_speed": _number(g(11), float)}
            lanes = []
            for k in range((len(x) - 12) // 5):
                s, fl, occ, sp, flag = x[12 + 5 * k: 17 + 5 * k]
                if s == "" and flag != "" and int(flag) == 0:
                    continue
                lanes.append({"samples": _elide(_number(s, int)), "flow": _elide(_number(fl, int)),
                              "average_occupancy": _elide(_number(occ, float)),
                              "average_speed": _elide(_number(sp, float)),
                              "observed": True if flag == "1" else None})
            row = {k: _elide(v) for k, v in row.items()}
            row["lanes"] = lanes
            t = reading_epoch(row["time"])
            row["publish_time"] = None if t is None else t * 1_000_000
            out.append(row)
    return out


def test_ingested_day_matches_plain_parse(spark):
    tables = data_dir("sf0.01")
    want = _detector_rows(tables, "2025_03_11")
    got = [r.asDict(recursive=True) for r in
           ingest.ingest_detector_day_job(spark, tables).collect()]
    def key(r):
        return json.dumps({k: r[k] for k in sorted(want[0])}, sort_keys=True)

    assert sorted(map(key, got)) == sorted(map(key, want))
