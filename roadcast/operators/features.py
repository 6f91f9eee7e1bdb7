"""Assemble the 55-slot feature vector of a segment window.

Layout (zero-based):

* 0-5   one-hot type of the top incident (CONSTRUCTION, SPECIAL_EVENT,
        INCIDENT, WEATHER_CONDITION, ROAD_CONDITION, none); 6 its score;
* 7     segment speed, mph;
* 8-22  one-hot condition of the latest weather observation; 23 visibility;
* 24-30 one-hot local weekday of the window end, Monday first;
* 31-54 one-hot local hour of the window end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.config import DEFAULT_CONDITION, DEFAULT_VISIBILITY, PACIFIC
from roadcast.functions.encode import incident_type_one_hot, weather_one_hot
from roadcast.functions.time import calendar_slots


def incident_slots(incident: str = "incident") -> Column:
    """7 slots from a ``struct<score, event_type>``; null means no incident."""
    return F.concat(incident_type_one_hot(F.col(f"{incident}.event_type")),
                    F.array(F.coalesce(F.col(f"{incident}.score"), F.lit(0.0))))


def weather_slots(weather: str = "weather") -> Column:
    """16 slots from a ``struct<condition, visibility>``; null means clear, 10000."""
    vector = F.coalesce(weather_one_hot(F.col(f"{weather}.condition")),
                        weather_one_hot(F.lit(DEFAULT_CONDITION)))
    visibility = F.coalesce(F.col(f"{weather}.visibility").cast("double"),
                            F.lit(float(DEFAULT_VISIBILITY)))
    return F.concat(vector, F.array(visibility))


def coefficients(speed: Column, timestamp: Column, zone: str = PACIFIC) -> Column:
    return F.concat(incident_slots(), F.array(speed.cast("double")), weather_slots(),
                    calendar_slots(timestamp, zone))


def feature_rows(windows: DataFrame, version: int, zone: str = PACIFIC) -> DataFrame:
    """Feature messages from per-window aggregates carrying ``speed``."""
    return windows.select(
        "segment_id", "timestamp",
        F.lit(int(version)).cast("bigint").alias("metadata_version"),
        coefficients(F.col("speed"), F.col("timestamp"), zone).alias("coefficients"),
        (F.col("timestamp") * F.lit(1_000_000)).alias("publish_time"))
