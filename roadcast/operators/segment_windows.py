"""Per-segment, per-window aggregates of the three feeds.

The feeds are brought to one narrow shape -- feed, source key, window and one
struct per feed -- unioned, and aggregated twice:

1. by ``(feed, source key, window)``, where the key is the station of a
   reading, the place name of a weather observation and the matched segment
   of an incident: the latest reading of each station, the latest valid
   observation of each place, the top-scoring valid incident of each
   segment, with row counts;
2. after a broadcast join that fans each source key out to the segments it
   serves (a station to its segments with their weights, a place to every
   segment of that city), by ``(segment, window)``: counts per feed, the
   summed travel time ``weight / speed`` over observed stations, their
   summed weight, and the weather and incident winners.

Aggregating before fanning out keeps the shuffled rows proportional to the
feeds, not to feeds times segments per city or station.  Both aggregates
combine map-side first, so a hot station or city is reduced before the
shuffle, and both run unchanged on streaming DataFrames (the window is the
watermarked event-time key).  Only windows holding at least one matched row
exist: nothing is densified.

"Latest" and "top" are ``max`` over structs whose field order is the
tie-break order; nulls sort lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.config import (DEFAULT_SPEED_MPH, INCIDENT_TYPES, SCORE_AGE_SCALE_S,
                             SCORE_DISTANCE_SCALE_MILES, WEATHER_CONDITIONS)
from roadcast.functions.encode import severity_weight
from roadcast.operators.windows import assign_windows, window_end, windows_by_end, with_event_ts

READINGS, WEATHER, INCIDENTS = "readings", "weather", "incidents"

READING_T = "struct<event_time:bigint,publish_time:bigint,average_speed:double>"
WEATHER_T = "struct<dt:bigint,publish_time:bigint,condition:string,visibility:bigint>"
INCIDENT_T = "struct<score:double,event_type:string>"

TAGGED = ["feed", "station_id", "name", "segment_id", "window", "rows", "reading", "weather",
          "incident"]


def _null(ddl: str) -> Column:
    return F.lit(None).cast(ddl)


def _one_row() -> Column:
    return F.lit(1).cast("bigint").alias("rows")


def weather_condition(weather: str = "weather") -> Column:
    """Condition of an observation: the first entry of its weather list."""
    return F.get(F.col(weather), 0).getField("main")


def weather_is_valid(condition: Column) -> Column:
    return F.coalesce(condition.isin(WEATHER_CONDITIONS), F.lit(False))


def incident_score(weight: Column, window_end_s: Column, created_s: Column,
                   miles: Column) -> Column:
    """``weight * (exp(-age / 1800) + exp(-miles / 5))``; the decays are added."""
    age = (window_end_s - created_s).cast("double")
    return weight * (F.exp(-age / F.lit(SCORE_AGE_SCALE_S))
                     + F.exp(-miles / F.lit(SCORE_DISTANCE_SCALE_MILES)))


def incident_reject_reason(severity: Column, event_type: Column) -> Column:
    """Why an incident cannot score: 'severity' or 'event_type'; null if it can."""
    return (F.when(severity_weight(severity).isNull(), F.lit("severity"))
            .when(~F.coalesce(event_type.isin(INCIDENT_TYPES), F.lit(False)),
                  F.lit("event_type")))


def _keys(station_id: Column | None = None, name: Column | None = None,
          segment_id: Column | None = None) -> list[Column]:
    return [(station_id if station_id is not None else F.lit(None)).cast("bigint")
            .alias("station_id"),
            (name if name is not None else F.lit(None)).cast("string").alias("name"),
            (segment_id if segment_id is not None else F.lit(None)).cast("bigint")
            .alias("segment_id")]


def _windowed(feed: DataFrame, size: int, period: int) -> DataFrame:
    """One row per window: its end second in a batch, Spark's watermarked window in a stream."""
    if feed.isStreaming:
        return assign_windows(with_event_ts(feed), size, period)
    return windows_by_end(feed, size, period)


def tag_readings(readings: DataFrame, size: int, period: int,
                 with_time: bool = False) -> DataFrame:
    """Readings of listed stations, one row per window, keyed by station.

    ``with_time`` also carries the reading's wall-clock text into the
    ``reading`` struct (after the tie-break fields), for reports that show it;
    the feature plan leaves it out to keep the aggregated rows narrow.
    """
    w = _windowed(readings, size, period)
    fields = [F.col("event_time").cast("bigint").alias("event_time"),
              F.col("publish_time").cast("bigint").alias("publish_time"),
              F.col("average_speed").cast("double").alias("average_speed")]
    if with_time:
        fields.append(F.col("time").cast("string").alias("time"))
    return w.select(
        F.lit(READINGS).alias("feed"), *_keys(station_id=F.col("station_id")), "window", _one_row(),
        F.struct(*fields).alias("reading"),
        _null(WEATHER_T).alias("weather"), _null(INCIDENT_T).alias("incident"))


def tag_weather(weather: DataFrame, size: int, period: int) -> DataFrame:
    """Observations of network places, one row per window, keyed by place name.

    Observations without a listed condition are counted but carry no value.
    """
    cond = weather_condition()
    w = _windowed(weather, size, period)
    value = F.struct(F.col("dt").cast("bigint").alias("dt"),
                     F.col("publish_time").cast("bigint").alias("publish_time"),
                     cond.alias("condition"),
                     F.col("visibility").cast("bigint").alias("visibility"))
    return w.select(
        F.lit(WEATHER).alias("feed"), *_keys(name=F.col("name")), "window", _one_row(),
        _null(READING_T).alias("reading"),
        F.when(weather_is_valid(cond), value).alias("weather"),
        _null(INCIDENT_T).alias("incident"))


def scored_incidents(matched: DataFrame, size: int, period: int) -> DataFrame:
    """Matched incidents, one row per window, with ``timestamp`` and ``score``.

    Incidents that already have a ``window`` keep it.
    """
    w = matched if "window" in matched.columns else assign_windows(with_event_ts(matched), size, period)
    e = window_end(size, period)
    return w.withColumn("timestamp", e).withColumn(
        "score", incident_score(severity_weight(F.col("severity")), F.col("timestamp"),
                                F.col("event_time"), F.col("miles")))


def tag_incidents(matched: DataFrame, size: int, period: int) -> DataFrame:
    """Segment-matched incidents, one row per window, keyed by segment.

    Incidents that cannot score are counted but carry no value.  Where a row
    stands for several equal snapshots, ``polls`` is their number.
    """
    s = scored_incidents(matched, size, period)
    ok = incident_reject_reason(F.col("severity"), F.col("event_type")).isNull()
    value = F.struct(F.col("score").alias("score"), F.col("event_type").alias("event_type"))
    return s.select(
        F.lit(INCIDENTS).alias("feed"), *_keys(segment_id=F.col("segment_id")), "window",
        F.col("polls").alias("rows") if "polls" in matched.columns else _one_row(),
        _null(READING_T).alias("reading"), _null(WEATHER_T).alias("weather"),
        F.when(ok, value).alias("incident"))


def union_feeds(parts: list[DataFrame]) -> DataFrame:
    out = parts[0].select(*TAGGED)
    for part in parts[1:]:
        out = out.unionByName(part.select(*TAGGED))
    return out


def per_source_of(tagged: DataFrame, feed: str) -> DataFrame:
    """First aggregate of one feed's rows: one row per source key and window.

    Only the key and value that the feed has are sorted.
    """
    key, value = {READINGS: ("station_id", "reading"), WEATHER: ("name", "weather"),
                  INCIDENTS: ("segment_id", "incident")}[feed]
    found = tagged.groupBy(key, "window").agg(F.sum("rows").alias("n"), F.max(value).alias(value))
    absent = [c for c in TAGGED if c not in (*found.columns, "feed", "rows")]
    return found.select("*", F.lit(feed).alias("feed"),
                        *(F.lit(None).cast(tagged.schema[c].dataType).alias(c) for c in absent))


def per_source(tagged: DataFrame) -> DataFrame:
    """:func:`per_source_of` for each feed of a batch."""
    readings, weather, incidents = (per_source_of(tagged.where(F.col("feed") == feed), feed)
                                    for feed in (READINGS, WEATHER, INCIDENTS))
    return readings.unionByName(weather).unionByName(incidents)


def source_key(feed: Column, station_id: Column, name: Column, segment_id: Column) -> Column:
    """Join key of a source: station id, place name or segment id, as text."""
    return (F.when(feed == READINGS, station_id.cast("string"))
            .when(feed == WEATHER, name)
            .otherwise(segment_id.cast("string")))


def fan_out(sources: DataFrame, fan: DataFrame) -> DataFrame:
    """Each source aggregate once per segment it serves (``fan``: feed, key, target, weight)."""
    keyed = sources.withColumn("key", source_key(F.col("feed"), F.col("station_id"),
                                                 F.col("name"), F.col("segment_id")))
    joined = keyed.drop("segment_id").join(fan, ["feed", "key"])
    return joined.select(F.col("target").alias("segment_id"), "window", "feed", "station_id",
                         "weight", "n", "reading", "weather", "incident")


def per_station(tagged: DataFrame, fan: DataFrame) -> DataFrame:
    """Per (segment, window, feed, station) aggregates: pre-aggregate, then fan out."""
    return fan_out(per_source(tagged), fan)


def incident_stations(matched: DataFrame, size: int, period: int) -> DataFrame:
    """Segment-matched incidents in the form of :func:`per_station`, not aggregated."""
    return tag_incidents(matched, size, period).select(
        "segment_id", "window", "feed", "station_id", _null("double").alias("weight"),
        F.col("rows").alias("n"), "reading", "weather", "incident")


def usable_speed(speed: Column, default: float = DEFAULT_SPEED_MPH) -> Column:
    """A station's speed, or the default when it is null or zero."""
    return F.when(speed.isNull() | (speed == 0), F.lit(float(default))).otherwise(speed)


def per_window(stations: DataFrame, default_speed: float = DEFAULT_SPEED_MPH) -> DataFrame:
    """Second aggregate: one row per segment and window with any matched row."""
    is_r = F.col("feed") == READINGS
    travel = F.col("weight") / usable_speed(F.col("reading.average_speed"), default_speed)
    return stations.groupBy("segment_id", "window").agg(
        F.coalesce(F.sum(F.when(is_r, F.col("n"))), F.lit(0)).alias("readings"),
        F.coalesce(F.sum(F.when(F.col("feed") == WEATHER, F.col("n"))), F.lit(0)).alias("weather_rows"),
        F.coalesce(F.sum(F.when(F.col("feed") == INCIDENTS, F.col("n"))), F.lit(0)).alias("incident_rows"),
        F.coalesce(F.sum(F.when(is_r, travel)), F.lit(0.0)).alias("travel"),
        F.coalesce(F.sum(F.when(is_r, F.col("weight"))), F.lit(0.0)).alias("observed_weight"),
        F.max("weather").alias("weather"),
        F.max("incident").alias("incident"))


def segment_speed(length: Column, total_weight: Column, observed_weight: Column,
                  travel: Column, default_speed: float = DEFAULT_SPEED_MPH) -> Column:
    """Length over summed travel time of all listed stations.

    Stations without a usable reading in the window run at the default
    speed, so their travel time is ``(total_weight - observed_weight) / 60``.
    """
    missing = (total_weight - observed_weight) / F.lit(float(default_speed))
    return F.try_divide(length, missing + travel)
