"""Fixed schemas of the feeds, archives and messages, as DDL column lists.

Every archive is a message schema plus four envelope columns.  Nothing is
inferred: readers and sinks take these schemas, so a changed field fails
loudly instead of drifting.
"""

from __future__ import annotations

ENVELOPE_DDL = ("subscription_name STRING, message_id STRING, publish_time BIGINT, "
                "attributes STRING")

LANE_DDL = ("STRUCT<samples: BIGINT, flow: BIGINT, average_occupancy: DOUBLE, "
            "average_speed: DOUBLE, observed: BOOLEAN>")

# One 5-minute detector reading: 12 station fields and the per-lane groups.
READING_DDL = (
    "time STRING, station_id BIGINT, district BIGINT, freeway BIGINT, direction STRING, "
    "lane_type STRING, station_length DOUBLE, samples BIGINT, percentage_observed BIGINT, "
    "total_flow BIGINT, average_occupancy DOUBLE, average_speed DOUBLE, "
    f"lanes ARRAY<{LANE_DDL}>")

POINT_DDL = "STRUCT<coordinates: ARRAY<DOUBLE>, type: STRING>"

# The 22 fields of an incident event.
INCIDENT_DDL = (
    "url STRING, jurisdiction_url STRING, id STRING, status STRING, headline STRING, "
    "event_type STRING, severity STRING, "
    f"geography_point {POINT_DDL}, closure_geometry_point {POINT_DDL}, "
    "created STRING, updated STRING, "
    "schedule STRUCT<recurring_schedules: ARRAY<STRUCT<start_date: STRING, end_date: STRING, "
    "daily_start_time: STRING, daily_end_time: STRING, days: ARRAY<STRING>>>, "
    "exceptions: ARRAY<STRING>, intervals: ARRAY<STRING>>, "
    "timezone STRING, description STRING, event_subtypes ARRAY<STRING>, "
    "grouped_events ARRAY<STRING>, detour STRING, "
    "roads ARRAY<STRUCT<name: STRING, `from`: STRING, `to`: STRING, state: STRING, "
    "direction: STRING, impacted_lane_type: STRING, road_advisory: STRING, "
    "lane_status: STRING, article: STRING, "
    "areas: ARRAY<STRUCT<id: BIGINT, name: STRING, url: STRING>>, "
    "lanes_open: BIGINT, lanes_closed: BIGINT, impacted_systems: ARRAY<STRING>, "
    "restrictions: ARRAY<STRUCT<restriction_type: STRING, value: DOUBLE>>>>, "
    "areas ARRAY<STRUCT<id: BIGINT, name: STRING, url: STRING>>, "
    "attachments ARRAY<STRING>, source_type STRING, source_id STRING")

# The 15 fields of a weather observation.
WEATHER_DDL = (
    "coord STRUCT<lon: DOUBLE, lat: DOUBLE>, "
    "weather ARRAY<STRUCT<id: BIGINT, main: STRING, description: STRING, icon: STRING>>, "
    "base STRING, "
    "main STRUCT<temp: DOUBLE, feels_like: DOUBLE, temp_min: DOUBLE, temp_max: DOUBLE, "
    "pressure: BIGINT, humidity: BIGINT, sea_level_pressure: BIGINT, "
    "ground_level_pressure: BIGINT>, "
    "visibility BIGINT, wind STRUCT<speed: DOUBLE, deg: BIGINT, gust: DOUBLE>, "
    "rain STRUCT<last_1h: DOUBLE, last_3h: DOUBLE>, snow STRUCT<last_1h: DOUBLE, last_3h: DOUBLE>, "
    "clouds STRUCT<`all`: BIGINT>, dt BIGINT, "
    "sys STRUCT<type: BIGINT, id: BIGINT, country: STRING, sunrise: BIGINT, sunset: BIGINT>, "
    "timezone BIGINT, id BIGINT, name STRING, cod BIGINT")

# A segment feature vector keyed by its window end.
FEATURE_DDL = ("coefficients ARRAY<DOUBLE>, metadata_version BIGINT, timestamp BIGINT, "
               "segment_id BIGINT")

# A scored feature vector.
PREDICTION_DDL = "output DOUBLE, metadata_version BIGINT, timestamp BIGINT, segment_id BIGINT"

# The versioned network document: segments with their stations, and model weights.
NETWORK_TABLE_DDL = "version BIGINT, data STRING"
NETWORK_DOC_DDL = (
    "segments ARRAY<STRUCT<id: BIGINT, city: STRING, start_postmile: DOUBLE, "
    "end_postmile: DOUBLE, representative_postmile: DOUBLE, start_point: ARRAY<DOUBLE>, "
    "end_point: ARRAY<DOUBLE>, representative_point: ARRAY<DOUBLE>, "
    "station_ids: MAP<STRING, DOUBLE>>>, model ARRAY<DOUBLE>")

DETECTOR_FILES_DDL = "file_name STRING, landed_at TIMESTAMP, content BINARY"
INCIDENT_PAGES_DDL = "page_id BIGINT, fetched_at TIMESTAMP, page_offset BIGINT, body STRING"
WEATHER_RESPONSES_DDL = ("response_id BIGINT, segment_id BIGINT, requested_at TIMESTAMP, "
                         "body STRING")


READINGS_ARCHIVE = f"{READING_DDL}, {ENVELOPE_DDL}"
# Messages carry coordinates as 32-bit numbers.
INCIDENT_MESSAGE = INCIDENT_DDL.replace("coordinates: ARRAY<DOUBLE>", "coordinates: ARRAY<FLOAT>")
INCIDENTS_ARCHIVE = f"{INCIDENT_DDL}, {ENVELOPE_DDL}"
WEATHER_MESSAGE = WEATHER_DDL
WEATHER_ARCHIVE = f"{WEATHER_DDL}, {ENVELOPE_DDL}"
FEATURES_ARCHIVE = f"{FEATURE_DDL}, {ENVELOPE_DDL}"
PREDICTIONS_ARCHIVE = f"{PREDICTION_DDL}, {ENVELOPE_DDL}"
NETWORK_TABLE = NETWORK_TABLE_DDL
NETWORK_DOC = NETWORK_DOC_DDL
DETECTOR_FILES = DETECTOR_FILES_DDL
INCIDENT_PAGES = INCIDENT_PAGES_DDL
WEATHER_RESPONSES = WEATHER_RESPONSES_DDL

# Archive and landed tables by name, each with the schema it is read under.
# Spark readers, ``from_json`` and ``createDataFrame`` all take DDL text.
TABLES = {
    "detector_readings": READINGS_ARCHIVE,
    "incident_snapshots": INCIDENTS_ARCHIVE,
    "weather_observations": WEATHER_ARCHIVE,
    "feature_archive": FEATURES_ARCHIVE,
    "road_network": NETWORK_TABLE,
    "detector_files": DETECTOR_FILES,
    "incident_pages": INCIDENT_PAGES,
    "weather_responses": WEATHER_RESPONSES,
}
