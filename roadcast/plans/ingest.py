"""Ingestion jobs: landed raw files and pages into typed, enveloped archives.

Each job is map-only up to its sink: no shuffle, so it scales with the number
of landed files and pages.  Outputs are appended to existing archives under
the archive's own schema and never create them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadcast.config import PACIFIC
from roadcast.plans.tables import Tables
from roadcast.schemas import INCIDENTS_ARCHIVE, READINGS_ARCHIVE, WEATHER_ARCHIVE
from roadcast.session import new_run_dir
from roadcast.sources.detector_files import (day_labels, elide_defaults, fold_lanes,
                                             lanes_column,
                                             publish_micros, read_detector_csv,
                                             select_daily_files, station_columns, type_readings,
                                             typed_readings)
from roadcast.sources.incident_pages import (conform_incidents, incident_archive_rows,
                                             read_incident_pages, rejected_pages, strip_plus_keys)
from roadcast.sources.sinks import append_table, create_table
from roadcast.sources.weather_responses import (conform_weather, read_weather_json,
                                                weather_archive_rows)

DEFAULT_DAYS = ("2025_03_11",)
READING_COLUMNS = ["time", "station_id", "district", "freeway", "direction", "lane_type",
                   "station_length", "samples", "percentage_observed", "total_flow",
                   "average_occupancy", "average_speed", "lanes", "subscription_name",
                   "message_id", "publish_time", "attributes"]



def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_detector_csv(Tables(spark, tables_dir)["detector_files"])


def select_daily_files_job(spark: SparkSession, tables_dir: str,
                           days: tuple[str, ...] | None = None,
                           as_of: str = "2025-03-12") -> DataFrame:
    """Landed detector files of the requested days (default: the day before ``as_of``)."""
    labels = day_labels(list(days) if days else None, as_of)
    files = Tables(spark, tables_dir)["detector_files"]
    return select_daily_files(files, labels).select("file_name", "landed_at")


def read_detector_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty line of every landed detector file, split into text fields."""
    return _lines(spark, tables_dir)


def type_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12 station fields of every detector line, typed by position."""
    return type_readings(_lines(spark, tables_dir))


def fold_lanes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lane records folded from the per-lane field groups of every detector line."""
    return fold_lanes(_lines(spark, tables_dir))


def elide_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed detector rows with zeros, empty text and false stored as missing."""
    typed = _lines(spark, tables_dir).select("file_name", "line_number", *station_columns(),
                                             lanes_column().alias("lanes"))
    return elide_defaults(typed).select(
        "file_name", "line_number", "station_length", "samples", "percentage_observed",
        "total_flow", "average_occupancy", "average_speed", "direction", "lanes")


def stamp_publish_time_job(spark: SparkSession, tables_dir: str,
                           zone: str = PACIFIC) -> DataFrame:
    """Publish time (event time in microseconds) of every detector line."""
    return _lines(spark, tables_dir).select(
        "file_name", "line_number", F.get("fields", 0).alias("time"),
        publish_micros(F.get("fields", 0), zone).alias("publish_time"))


def ingest_detector_files(files: DataFrame, labels: list[str], archive: str,
                          zone: str = PACIFIC) -> int:
    """Load the requested days' files into the readings archive at ``archive``.

    The archive must exist.  Returns the number of rows loaded, counted while
    writing (no second pass over the files).
    """
    lines = read_detector_csv(select_daily_files(files, labels))
    loaded = Observation("rows_loaded")
    batch = typed_readings(lines, zone).select(*READING_COLUMNS).observe(
        loaded, F.count(F.lit(1)).alias("rows"))
    append_table(batch, archive)
    return int(loaded.get["rows"])


def ingest_detector_day_job(spark: SparkSession, tables_dir: str,
                            days: tuple[str, ...] = DEFAULT_DAYS,
                            zone: str = PACIFIC) -> DataFrame:
    """Landed detector files of the requested days, appended to a fresh readings archive.

    Returns the archive read back after the append.
    """
    labels = day_labels(list(days))
    archive = new_run_dir(spark, "readings-archive")
    create_table(spark, archive, READINGS_ARCHIVE)
    ingest_detector_files(Tables(spark, tables_dir)["detector_files"], labels, archive, zone)
    return spark.read.schema(READINGS_ARCHIVE).parquet(archive).select(*READING_COLUMNS)


def append_table_job(spark: SparkSession, tables_dir: str, start: int = 1741420800,
                     end: int = 1741507200) -> DataFrame:
    """A copy of the readings archive after appending one day's rows again."""
    readings = Tables(spark, tables_dir).readings
    target = new_run_dir(spark, "readings-copy")
    readings.write.parquet(target)
    batch = readings.where((F.col("publish_time") >= F.lit(start * 1_000_000))
                           & (F.col("publish_time") < F.lit(end * 1_000_000)))
    append_table(batch, target)
    return spark.read.parquet(target).select(*READING_COLUMNS)


def read_incident_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of every landed incident page as raw JSON text."""
    return read_incident_pages(Tables(spark, tables_dir)["incident_pages"]).select(
        "page_id", "event_index", "events_on_page", "event")


def strip_plus_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed incident event with '+' key prefixes removed at every depth."""
    events = read_incident_pages(Tables(spark, tables_dir)["incident_pages"])
    return strip_plus_keys(events).select("page_id", "event_index", "event")


def conform_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed incident event projected onto the incident schema."""
    events = strip_plus_keys(read_incident_pages(Tables(spark, tables_dir)["incident_pages"]))
    return conform_incidents(events).select(
        "page_id", "event_index", "id", "event_type", "severity", "created", "source_id",
        "geography_point", "closure_geometry_point")


def read_weather_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed weather response parsed under the provider's field names."""
    return read_weather_json(Tables(spark, tables_dir)["weather_responses"])


def conform_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed weather response checked against the schema and renamed."""
    return conform_weather(Tables(spark, tables_dir)["weather_responses"])


def ingest_weather_responses(responses: DataFrame, archive: str, quarantine: str) -> None:
    """Append conformed responses to the weather archive; quarantine the others."""
    good, bad = weather_archive_rows(responses)
    append_table(good, archive)
    bad.write.mode("append").parquet(quarantine)


def ingest_weather_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather responses conformed and appended to a fresh weather archive."""
    archive = new_run_dir(spark, "weather-archive")
    quarantine = new_run_dir(spark, "weather-quarantine")
    create_table(spark, archive, WEATHER_ARCHIVE)
    ingest_weather_responses(Tables(spark, tables_dir)["weather_responses"], archive, quarantine)
    return spark.read.schema(WEATHER_ARCHIVE).parquet(archive).select(
        "name", "dt", "id", "visibility", "weather", "main", "rain", "publish_time",
        "message_id")


def ingest_incident_pages(pages: DataFrame, archive: str, rejects: str) -> None:
    """Append the events of landed pages to the incident archive; unusable pages go aside."""
    events = incident_archive_rows(pages)
    append_table(events.drop("page_id", "event_index", "events_on_page", "fetched_at"), archive)
    rejected_pages(pages).write.mode("append").parquet(rejects)


def ingest_incident_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed incident pages conformed and appended to a fresh incident archive."""
    archive = new_run_dir(spark, "incident-archive")
    create_table(spark, archive, INCIDENTS_ARCHIVE)
    ingest_incident_pages(Tables(spark, tables_dir)["incident_pages"], archive,
                          new_run_dir(spark, "incident-rejects"))
    return spark.read.schema(INCIDENTS_ARCHIVE).parquet(archive)


# Reference SQL (DuckDB dialect, tables as views under their names).
DAILY_FILES_SQL = """
SELECT file_name, landed_at FROM detector_files WHERE contains(file_name, '2025_03_11')
"""


def weather_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather responses held back for keys outside the schema, with those keys."""
    _, bad = weather_archive_rows(Tables(spark, tables_dir)["weather_responses"])
    return bad.select("response_id", "segment_id", "reason", "unknown_keys")

WEATHER_RESPONSE_FIELDS_SQL = """
WITH r AS (SELECT response_id, segment_id, body::JSON AS j FROM weather_responses)
SELECT response_id, segment_id, j->>'name' AS name, (j->>'dt')::BIGINT AS dt,
       (j->>'visibility')::BIGINT AS visibility,
       (j->'main'->>'sea_level')::BIGINT AS sea_level,
       (j->'main'->>'grnd_level')::BIGINT AS grnd_level,
       j->'weather'->0->>'main' AS main_condition,
       list_sort(json_keys(j)) AS keys
FROM r
"""
