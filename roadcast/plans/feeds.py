"""Per-row views of the feed archives: event times, encodings, message projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadcast.config import PACIFIC
from roadcast.functions.encode import severity_weight, weather_one_hot
from roadcast.functions.time import iso_epoch, micros_to_seconds, reading_epoch
from roadcast.operators.segment_windows import weather_condition
from roadcast.plans.tables import Tables
from roadcast.schemas import INCIDENT_MESSAGE, TABLES
from roadcast.sources.archive import row_counts


def reading_time_job(spark: SparkSession, tables_dir: str, zone: str = PACIFIC) -> DataFrame:
    """Event time (epoch s) of every detector reading from its local wall-clock text."""
    return Tables(spark, tables_dir).readings.select(
        "station_id", "time", reading_epoch("time", zone).alias("event_time"))


def weather_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every weather observation: its observation time ``dt``."""
    return Tables(spark, tables_dir).weather.select(
        "message_id", "dt", F.timestamp_seconds("dt").alias("event_time"))


def incident_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time (epoch s) of every incident snapshot from its creation text."""
    return Tables(spark, tables_dir).incidents.select(
        "message_id", "id", "created", iso_epoch("created").alias("event_time"))


def publish_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival time of every archived incident message in whole seconds."""
    return Tables(spark, tables_dir).incidents.select(
        "message_id", "publish_time", micros_to_seconds("publish_time").alias("publish_seconds"))


def severity_weight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score weight of every incident snapshot's severity, with a validity flag."""
    w = severity_weight(F.col("severity"))
    return Tables(spark, tables_dir).incidents.select(
        "message_id", "severity", w.alias("weight"), w.isNotNull().alias("valid"))


def one_hot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen-slot condition vector of every weather observation."""
    cond = weather_condition()
    return Tables(spark, tables_dir).weather.select(
        "message_id", cond.alias("condition"), weather_one_hot(cond).alias("vector"))


def to_message(archive: DataFrame, message_ddl: str) -> DataFrame:
    """Archive rows projected onto a message schema; the envelope is dropped."""
    schema = StructType.fromDDL(message_ddl)
    return archive.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in schema.fields])


def to_message_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident archive rows as incident messages, coordinates narrowed to 32-bit floats."""
    return to_message(Tables(spark, tables_dir).incidents, INCIDENT_MESSAGE).select(
        "id", "event_type", "severity", "created", "updated", "headline", "geography_point", "source_id")


ARCHIVE_TABLES = ["detector_readings", "detector_files", "incident_snapshots", "incident_pages",
                  "weather_observations", "weather_responses", "feature_archive",
                  "road_network"]


def row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows held by each archive and landed table."""
    t = Tables(spark, tables_dir)
    return row_counts({name: t[name] for name in ARCHIVE_TABLES if name in TABLES})


# Reference SQL (DuckDB dialect, tables as views under their names).
READING_TIMES_SQL = """
SELECT station_id, time,
       epoch(timezone('America/Los_Angeles', try_strptime(time, '%m/%d/%Y %H:%M:%S')))::BIGINT
         AS event_time
FROM detector_readings
"""

WEATHER_TIMES_SQL = """
SELECT message_id, dt, make_timestamp(dt * 1000000) AS event_time FROM weather_observations
"""

PUBLISH_SECONDS_SQL = """
SELECT message_id, publish_time, (publish_time // 1000000)::BIGINT AS publish_seconds
FROM incident_snapshots
"""

SEVERITY_WEIGHTS_SQL = """
SELECT message_id, severity,
       CASE severity WHEN 'Minor' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Major' THEN 3
                     WHEN 'Severe' THEN 4 WHEN 'Unknown' THEN 1 END::BIGINT AS weight,
       coalesce(severity IN ('Minor', 'Moderate', 'Major', 'Severe', 'Unknown'), false) AS valid
FROM incident_snapshots
"""

CONDITION_VECTORS_SQL = """
WITH c AS (SELECT message_id, weather[1].main AS condition FROM weather_observations),
vocab AS (SELECT ['Thunderstorm', 'Drizzle', 'Rain', 'Snow', 'Mist', 'Smoke', 'Haze', 'Dust',
                  'Fog', 'Sand', 'Ash', 'Squall', 'Tornado', 'Clear', 'Clouds'] AS v)
SELECT message_id, condition,
       CASE WHEN list_contains(v, condition)
            THEN list_transform(v, lambda x: CASE WHEN x = condition THEN 1.0 ELSE 0.0 END::DOUBLE)
       END AS vector
FROM c, vocab
"""

ARCHIVE_ROW_COUNTS_SQL = """
SELECT 'detector_readings' AS table_name, count(*)::BIGINT AS rows FROM detector_readings
UNION ALL SELECT 'detector_files', count(*) FROM detector_files
UNION ALL SELECT 'incident_snapshots', count(*) FROM incident_snapshots
UNION ALL SELECT 'incident_pages', count(*) FROM incident_pages
UNION ALL SELECT 'weather_observations', count(*) FROM weather_observations
UNION ALL SELECT 'weather_responses', count(*) FROM weather_responses
UNION ALL SELECT 'feature_archive', count(*) FROM feature_archive
UNION ALL SELECT 'road_network', count(*) FROM road_network
"""

INCIDENT_TIMES_SQL = r"""
WITH b AS (SELECT message_id, id, created,
                  regexp_replace(regexp_replace(created, '\.[0-9]+', ''), 'Z$', '+00:00') AS t
           FROM incident_snapshots),
c AS (SELECT message_id, id, created,
             CASE WHEN regexp_matches(t, '[+-][0-9]{2}:[0-9]{2}$') THEN t ELSE t || '+00:00' END
               AS t FROM b)
SELECT message_id, id, created,
       epoch(coalesce(try_strptime(t, '%Y-%m-%dT%H:%M:%S%z'),
                      try_strptime(t, '%Y-%m-%dT%H:%M%z')))::BIGINT AS event_time
FROM c
"""
