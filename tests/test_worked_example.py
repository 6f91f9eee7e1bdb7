"""A hand-computed feature run: one segment, one hour, all three feeds.

Every row here is made up for the test.  T0 is Saturday 2024-03-09 12:00
Pacific; the run covers [T0, T0 + 3600).
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType

from roadcast.config import Run
from roadcast.plans.features import segment_features
from roadcast.schemas import INCIDENTS_ARCHIVE, NETWORK_TABLE, READINGS_ARCHIVE, WEATHER_ARCHIVE

T0 = 1710014400
DOC = {"segments": [{"id": 1, "city": "Alder", "start_postmile": 0.0, "end_postmile": 1.5,
                     "representative_postmile": 0.75, "start_point": [37.0, -122.0],
                     "end_point": [37.02, -122.0], "representative_point": [37.0, -122.0],
                     "station_ids": {"1000": 0.25, "1001": 0.75, "1002": 0.5}}],
       "model": [0.0] * 55}


def _table(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


@pytest.fixture(scope="module")
def vectors(spark):
    readings = _table(spark, [
        {"time": "03/09/2024 12:00:00", "station_id": 1000, "average_speed": 30.0,
         "publish_time": T0 * 10**6},
        {"time": "03/09/2024 12:00:00", "station_id": 1001, "average_speed": 50.0,
         "publish_time": T0 * 10**6},
        {"time": "03/09/2024 12:05:00", "station_id": 1000, "average_speed": 20.0,
         "publish_time": (T0 + 300) * 10**6}], READINGS_ARCHIVE)
    incidents = _table(spark, [
        {"id": "A/1", "message_id": "m1", "event_type": "INCIDENT", "severity": "Moderate",
         "created": "2024-03-09T20:00:00Z", "publish_time": T0 * 10**6,
         "geography_point": {"coordinates": [-122.0, 37.0], "type": "Point"}}],
        INCIDENTS_ARCHIVE)
    weather = _table(spark, [
        {"message_id": "w1", "name": "Alder", "dt": T0 + 360, "visibility": 4000,
         "weather": [{"id": 500, "main": "Rain", "description": "rain", "icon": "10d"}],
         "publish_time": (T0 + 360) * 10**6}], WEATHER_ARCHIVE)
    network = spark.createDataFrame([(3, json.dumps(DOC))], NETWORK_TABLE)
    result = segment_features(network, Run(start=T0, end=T0 + 3600), readings, incidents,
                              weather)
    return {r.timestamp - T0: r for r in result.features.collect()}


EXPECTED = {
    300: ({2, 21, 29, 43}, 3.692963, 47.368421, 10000.0),
    600: ({2, 10, 29, 43}, 3.433063, 41.860465, 4000.0),
    900: ({2, 10, 29, 43}, 3.213061, 41.860465, 4000.0),
    1200: ({5, 10, 29, 43}, 0.0, 45.0, 4000.0),
}


def test_exactly_four_windows(vectors):
    assert sorted(vectors) == sorted(EXPECTED)


@pytest.mark.parametrize("offset", sorted(EXPECTED))
def test_window_vector(vectors, offset):
    ones, score, speed, visibility = EXPECTED[offset]
    row = vectors[offset]
    c = row.coefficients
    assert row.segment_id == 1 and row.metadata_version == 3
    assert row.publish_time == (T0 + offset) * 10**6
    assert {i for i, v in enumerate(c) if v == 1.0 and i not in (6, 7, 23)} == ones
    assert c[6] == pytest.approx(score, abs=1e-6)
    assert c[7] == pytest.approx(speed, abs=1e-6)
    assert c[23] == visibility
    assert all(v == 0.0 for i, v in enumerate(c) if i not in ones | {6, 7, 23})
