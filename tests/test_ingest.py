"""Ingestion of landed detector files, incident pages and weather responses."""

from __future__ import annotations

import gzip
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from roadcast.schemas import DETECTOR_FILES, INCIDENT_PAGES, WEATHER_RESPONSES
from roadcast.sources import detector_files
from roadcast.sources.detector_files import (DayRequestError, day_labels, elide_defaults,
                                             fold_lanes, publish_micros, read_detector_csv,
                                             type_readings, typed_readings)
from roadcast.sources.weather_responses import conform_weather, weather_archive_rows

# Detector lines made up for the tests: 12 station fields, then lane groups of five.
LINES = [
    # two lanes, the second unused (blank samples, flag 0) and dropped
    "03/09/2025 02:30:00,1,4,80,N,ML,,40,100,0,0.05,61.5,10,5,0.1,60,1,,,,,0",
    # an empty group (kept, numbers null, observed false) and a truncated trailing group
    "03/09/2025 03:30:00,2,4,80,S,ML,0.5,,,,,,,,,,,10,1",
    # exactly 12 fields and exactly 16 fields: no complete lane group
    "03/08/2025 23:55:00,3,4,80,E,ML,1.0,1,1,1,0.0,0",
    "03/08/2025 23:55:00,4,4,80,W,OR,1.0,1,1,1,0.0,0,1,2,3,4",
    "",
    "03/08/2025 23:55:00,4,4,80,W,OR,1.0,1,1,1,0.0,0,1,2,3,4",
]


def _files(spark, lines, name="district_04_station_5min_2025_03_09.txt.gz"):
    content = gzip.compress(("\r\n".join(lines) + "\r\n").encode())
    return spark.createDataFrame([(name, datetime(2025, 3, 10, 12), bytearray(content))],
                                 DETECTOR_FILES)


def test_lines_keep_empty_fields(spark):
    rows = read_detector_csv(_files(spark, LINES)).orderBy("line_number").collect()
    assert [r.line_number for r in rows] == [1, 2, 3, 4, 6]
    assert len(rows[0].fields) == 22 and rows[0].fields[6] == ""
    assert rows[1].fields[-2:] == ["10", "1"]


def test_type_readings_blank_rules(spark):
    rows = type_readings(read_detector_csv(_files(spark, LINES))).orderBy("line_number").collect()
    assert rows[0].station_length == 0.0 and rows[0].total_flow == 0
    assert rows[1].samples is None and rows[1].average_speed is None
    assert rows[0].direction == "N" and rows[0].average_speed == 61.5


def test_fold_lanes_groups(spark):
    lanes = {r.line_number: r.lanes for r in fold_lanes(read_detector_csv(_files(spark, LINES)))
             .collect()}
    assert len(lanes[1]) == 1 and lanes[1][0].observed is True and lanes[1][0].flow == 5
    assert len(lanes[2]) == 1
    empty = lanes[2][0]
    assert (empty.samples, empty.flow, empty.average_speed, empty.observed) == \
        (None, None, None, False)
    assert lanes[3] == [] and lanes[4] == []


def test_elide_defaults_and_publish_time(spark):
    lines = read_detector_csv(_files(spark, LINES))
    typed = type_readings(lines).join(fold_lanes(lines), ["file_name", "line_number"])
    rows = {r.line_number: r for r in elide_defaults(typed).collect()}
    assert rows[1].station_length is None and rows[1].total_flow is None
    assert rows[2].lanes[0].observed is None
    assert rows[1].lanes[0].observed is True
    stamps = lines.select("line_number", publish_micros(F.get("fields", 0)).alias("p")).collect()
    assert {r.line_number: r.p for r in stamps}[1] == 1741516200 * 1_000_000


def test_bad_number_fails_the_job(spark):
    bad = ["03/09/2025 02:30:00,x1,4,80,N,ML,1,40,100,0,0.05,61.5"]
    with pytest.raises(Exception):
        type_readings(read_detector_csv(_files(spark, bad))).collect()


def test_day_labels():
    assert day_labels(None, "2025-03-12") == ["2025_03_11"]
    with pytest.raises(DayRequestError):
        day_labels(["2024_12_31", "2025_01_01"])


# Incident page made up for the test: '+' keys at several depths, an unknown key.
PAGE = {"events": [
    {"+source_id": "a", "source_id": "b", "id": "X/1", "event_type": "INCIDENT",
     "severity": "Minor", "geography": {"coordinates": [-122.0, 37.0], "type": "Point"},
     "roads": [{"+name": "Main", "areas": [{"+id": 7, "name": "Z"}]}],
     "++x": 1, "unknown": {"deep": True}, "created": "2025-03-09T10:00:00Z"},
    {"id": "X/2", "headline": "Ünïcode  text", "+closure_geometry": None,
     "closure_geometry": {"coordinates": [1.0, 2.0], "type": "Point"}},
], "pagination": {"offset": 0}}


def _pages(spark):
    body = "\ufeff" + json.dumps(PAGE, ensure_ascii=False)
    empty = "\ufeff" + json.dumps({"events": []})
    return spark.createDataFrame([(1, datetime(2025, 3, 11, 7), 0, body),
                                  (2, datetime(2025, 3, 11, 7), 20, empty)], INCIDENT_PAGES)


def _responses(spark):
    good = {"coord": {"lon": -122.0, "lat": 37.0},
            "weather": [{"id": 500, "main": "Rain", "description": "light", "icon": "10d"}],
            "main": {"temp": 10.0, "pressure": 1000, "sea_level": 1013, "grnd_level": 990},
            "rain": {"1h": 0.5}, "visibility": 8000, "dt": 1741500000, "name": "Ålder "}
    nested_extra = dict(good, main={"temp": 1.0, "feels_like_x": 2.0})
    entry_extra = dict(good, weather=[{"id": 1, "main": "Rain", "extra": 1}])
    top_extra = dict(good, sea_level_pressure=3)
    deep_extra = dict(good, clouds={"all": {"low": 1}})
    entry_deep = dict(good, weather=[{"id": 1, "main": {"x": "Rain"}}])
    rows = [(i, 100, datetime(2025, 3, 11, 7), json.dumps(b, ensure_ascii=False))
            for i, b in enumerate([good, nested_extra, entry_extra, top_extra, deep_extra,
                                   entry_deep])]
    return spark.createDataFrame(rows, WEATHER_RESPONSES)


def test_conform_weather(spark):
    out = {r.response_id: r for r in conform_weather(_responses(spark)).collect()}
    assert out[0].valid and out[0].sea_level_pressure == 1013
    assert out[0].ground_level_pressure == 990 and out[0].rain_last_1h == 0.5
    assert out[0].name == "Ålder "
    for i in (1, 2, 3, 4, 5):
        assert not out[i].valid and out[i].reason == "unknown key" and out[i].name is None


def test_weather_archive_rows(spark):
    good, bad = weather_archive_rows(_responses(spark))
    rows = good.collect()
    assert len(rows) == 1 and rows[0].rain.last_1h == 0.5 and rows[0].snow is None
    assert rows[0].subscription_name == "weather-archive"
    assert rows[0].publish_time == int(datetime(2025, 3, 11, 7).timestamp()) * 1_000_000
    assert sorted(r.response_id for r in bad.collect()) == [1, 2, 3, 4, 5]


def _one_file(spark, text: bytes):
    return spark.createDataFrame([("district_04_station_5min_2025_03_09.txt.gz", None, gzip.compress(text))],
                                 "file_name STRING, landed_at TIMESTAMP, content BINARY")


def test_lines_end_at_line_feeds_only_and_quotes_hold_commas(spark):
    text = b'a\rb,1\r\n\n"x, ""y""",,z"\n,"",\n'
    rows = read_detector_csv(_one_file(spark, text)).orderBy("line_number").collect()
    assert [(r.line_number, r.fields) for r in rows] == [
        (1, ["a\rb", "1"]), (3, ['x, "y"', "", 'z"']), (4, ["", "", ""])]


def test_files_reach_python_in_pieces(spark, monkeypatch):
    texts = [b"a,1\r\n\nb,2\n", b"", b"c,3\n" * 500]
    files = spark.createDataFrame([("same name", gzip.compress(text)) for text in texts],
                                  "file_name STRING, content BINARY").coalesce(1)
    monkeypatch.setattr(detector_files, "PIECE_BYTES", 10)
    largest = []
    whole = type(files).mapInPandas

    def watched(pieces, *args):
        largest.append(pieces.agg(F.max(F.octet_length("content"))).first()[0])
        return whole(pieces, *args)

    monkeypatch.setattr(type(files), "mapInPandas", watched)
    rows = read_detector_csv(files).collect()
    assert largest == [10]
    assert sorted((r.line_number, r.fields[0]) for r in rows) == sorted(
        [(1, "a"), (3, "b"), *((n, "c") for n in range(1, 501))])


# Made-up detector line with one lane; one field at a time is spoilt.
GOOD_LINE = "03/09/2025 00:00:00,7,4,101,N,ML,.5,10,100,12,0.1,61.5,5,6,.1,60,1".split(",")


@pytest.mark.parametrize("place,value", [(1, " 7 "), (7, "1.5"), (11, "1.5d"), (12, "x"), (16, "yes")])
def test_numbers_are_read_strictly(spark, place, value):
    fields = [*GOOD_LINE]
    assert typed_readings(read_detector_csv(_one_file(spark, ",".join(fields).encode()))).first().lanes[0].observed
    fields[place] = value
    with pytest.raises(Exception, match="not a number"):
        typed_readings(read_detector_csv(_one_file(spark, ",".join(fields).encode()))).collect()


def _strange(value, schema):
    """Every key of a parsed body that the nested schema does not have."""
    if isinstance(value, list):
        return {k for v in value for k in _strange(v, schema)}
    if not isinstance(value, dict):
        return set()
    found = set()
    for key, inner in value.items():
        known = isinstance(schema, dict) and key in schema
        found |= _strange(inner, schema[key]) if known else {key}
    return found


def test_weather_keys_are_checked_at_every_depth(spark):
    from roadcast.sources.weather_responses import NESTED_KEYS, TOP_KEYS, WEATHER_ENTRY_KEYS
    schema = {k: None for k in TOP_KEYS} | {k: dict.fromkeys(v) for k, v in NESTED_KEYS.items()}
    schema["weather"] = dict.fromkeys(WEATHER_ENTRY_KEYS)
    bodies = [{"name": "a", "main": {"temp": 1}}, {"new": 1}, {"main": [{"temp": 1, "q": 2}]},
              {"weather": {"k": 2}}, {"weather": {"id": 2}}, {"visibility": [{"m": 3}]},
              {"main": {"temp": {"deep": {"er": 1}}}}, {"wind": 7, "rain": None}, {"name": "{\"x\": 1}"}]
    texts = [json.dumps(b) for b in bodies] + ["{\"dt\": 5", "plain text", "[1]"]
    rows = conform_weather(spark.createDataFrame([(i, t) for i, t in enumerate(texts)],
                                                 "response_id bigint, body string")).orderBy("response_id").collect()
    assert [r.reason for r in rows] == ["unknown key" if _strange(b, schema) else None for b in bodies] + [
        "not an object"] * 3
