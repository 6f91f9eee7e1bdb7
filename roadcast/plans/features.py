"""The feature job: three feeds -> one 55-slot vector per segment and window.

Plan: scan each archive by arrival time (pushed down to Parquet) -> match rows
to segments with broadcast network tables -> assign sliding event-time windows
-> keep windows ending inside the run -> union the feeds -> aggregate per
station, then per segment window (two shuffles of pre-aggregated rows) ->
join segment lengths (broadcast) -> build the vector.

Only windows with at least one matched row of some feed produce a vector; a
feed with nothing in a window is imputed (no incident, 60 mph per station,
clear weather with 10000 m visibility).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.config import DEFAULT_SPEED_MPH, INCIDENT_RADIUS_MILES, PACIFIC, Run
from roadcast.functions.time import local_wall_clock
from roadcast.operators.features import feature_rows
from roadcast.operators.matching import (incidents_to_segments, listed_readings,
                                         network_weather, readings_to_segments,
                                         weather_to_segments)
from roadcast.operators.segment_windows import (incident_reject_reason, per_station, per_window,
                                                segment_speed, tag_incidents, tag_readings,
                                                tag_weather, union_feeds, weather_condition,
                                                weather_is_valid)
from roadcast.operators.windows import end_of, in_run
from roadcast.plans.tables import Tables
from roadcast.session import new_run_dir
from roadcast.sources.archive import scan_archive
from roadcast.sources.network import Network, load_network
from roadcast.sources.sinks import append_table, export_json, replace_days

# Envelope columns that computed rows do not have: no message carried them.
UNSENT = ("subscription_name", "message_id", "attributes")
READING_COLS = ["time", "station_id", "average_speed", "publish_time"]
WEATHER_COLS = ["message_id", "name", "dt", "weather", "visibility", "publish_time"]
INCIDENT_COLS = ["message_id", "id", "created", "severity", "event_type", "geography_point",
                 "publish_time"]


@dataclass(frozen=True)
class Matched:
    """The three feeds matched to the network, before windowing.

    From :func:`match_feeds` every row is paired with each segment it serves;
    from :func:`feature_sources` readings and weather keep one row per feed
    row (their segments are attached after the first aggregate) and only
    incidents are paired with segments, equal ones once with their ``polls``.
    """

    readings: DataFrame | None
    weather: DataFrame | None
    incidents: DataFrame | None
    net: Network


@dataclass(frozen=True)
class FeatureResult:
    """Outputs of a feature run."""

    features: DataFrame   # segment_id, timestamp, metadata_version, coefficients, publish_time
    rejects: DataFrame    # feed, message_id, publish_time, reason
    windows: DataFrame    # per segment window aggregates, with speed
    stations: DataFrame   # per segment window feed station aggregates


def _scan(df: DataFrame | None, cols: list[str], run: Run | None) -> DataFrame | None:
    if df is None:
        return None
    if run is not None:
        df = scan_archive(df, run.start, run.end, run.size)
    return df.select(*cols)


def match_feeds(net: Network, readings: DataFrame | None = None,
                incidents: DataFrame | None = None, weather: DataFrame | None = None,
                run: Run | None = None, zone: str = PACIFIC,
                radius_miles: float = INCIDENT_RADIUS_MILES) -> Matched:
    """Scan (when a run is given) and match each supplied feed to segments."""
    r = _scan(readings, READING_COLS, run)
    w = _scan(weather, WEATHER_COLS, run)
    i = _scan(incidents, INCIDENT_COLS, run)
    return Matched(
        readings=None if r is None else readings_to_segments(r, net, zone),
        weather=None if w is None else weather_to_segments(w, net),
        incidents=None if i is None else incidents_to_segments(i, net, radius_miles),
        net=net)


def count_polls(incidents: DataFrame, *keys: str) -> DataFrame:
    """Incidents as the polls reported them, equal reports (of equal ``keys``) once with their number.

    Polls that report the same again score the same, so they are matched once.
    """
    return incidents.groupBy(*keys, "created", "severity", "event_type", "geography_point").agg(
        F.count("*").alias("polls"))


def feature_sources(net: Network, readings: DataFrame | None = None,
                    incidents: DataFrame | None = None, weather: DataFrame | None = None,
                    run: Run | None = None, zone: str = PACIFIC,
                    radius_miles: float = INCIDENT_RADIUS_MILES) -> Matched:
    """Feed rows the network can use, ready for :func:`tagged_feeds`."""
    r = _scan(readings, READING_COLS, run)
    w = _scan(weather, WEATHER_COLS, run)
    i = _scan(incidents, INCIDENT_COLS, run)
    if i is not None:
        i = count_polls(i)
    return Matched(
        readings=None if r is None else listed_readings(r, net, zone),
        weather=None if w is None else network_weather(w, net),
        incidents=None if i is None else incidents_to_segments(i, net, radius_miles),
        net=net)


def tagged_feeds(m: Matched, size: int, period: int, start: int | None = None,
                 end: int | None = None, with_time: bool = False) -> DataFrame:
    """Union of the windowed feeds, restricted to window ends in ``[start, end)``.

    ``with_time`` keeps each reading's wall-clock text (readings only).
    """
    parts = []
    if m.readings is not None:
        parts.append(tag_readings(m.readings, size, period, with_time))
    if m.weather is not None:
        parts.append(tag_weather(m.weather, size, period))
    if m.incidents is not None:
        parts.append(tag_incidents(m.incidents, size, period))
    kept = []
    for part in parts:
        ends = end_of(part, size, period)
        part = part.where(in_run(ends, start, end))
        # Batch: key windows by their end second, which groups faster than the struct.
        kept.append(part if part.isStreaming else part.withColumn("window", ends))
    return union_feeds(kept)


def window_table(stations: DataFrame, net: Network, size: int, period: int,
                 default_speed: float = DEFAULT_SPEED_MPH) -> DataFrame:
    """Per segment window aggregates with ``timestamp`` (window end) and ``speed``."""
    windows = per_window(stations, default_speed)
    windows = windows.withColumn("timestamp", end_of(windows, size, period))
    seg = net.segment_dim().select("segment_id", "length", "total_weight")
    return windows.join(seg, "segment_id").withColumn(
        "speed", segment_speed(F.col("length"), F.col("total_weight"),
                               F.col("observed_weight"), F.col("travel"), default_speed))


def feed_rejects(run: Run | None, incidents: DataFrame | None,
                 weather: DataFrame | None) -> DataFrame:
    """Incidents that cannot score and observations without a usable condition."""
    parts = []
    if incidents is not None:
        inc = _scan(incidents, INCIDENT_COLS, run)
        reason = incident_reject_reason(F.col("severity"), F.col("event_type"))
        parts.append(inc.select(F.lit("incidents").alias("feed"), "message_id", "publish_time",
                                reason.alias("reason")).where(F.col("reason").isNotNull()))
    if weather is not None:
        w = _scan(weather, WEATHER_COLS, run)
        parts.append(w.where(~weather_is_valid(weather_condition()))
                     .select(F.lit("weather").alias("feed"), "message_id", "publish_time",
                             F.lit("condition").alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_features(road_network: DataFrame, run: Run, readings: DataFrame | None = None,
                     incidents: DataFrame | None = None, weather: DataFrame | None = None,
                     zone: str = PACIFIC, radius_miles: float = INCIDENT_RADIUS_MILES,
                     default_speed: float = DEFAULT_SPEED_MPH) -> FeatureResult:
    """Feature vectors of one run over the archives given.

    Fails if the run's network version has no document or several.
    """
    net = load_network(road_network, run.version)
    m = feature_sources(net, readings, incidents, weather, run, zone, radius_miles)
    stations = per_station(tagged_feeds(m, run.size, run.period, run.start, run.end),
                           net.fan_dim())
    windows = window_table(stations, net, run.size, run.period, default_speed)
    features = feature_rows(windows, run.version, zone)
    rejects = feed_rejects(run, incidents, weather) if (incidents is not None
                                                         or weather is not None) else None
    return FeatureResult(features=features, rejects=rejects, windows=windows, stations=stations)


def daily_run(as_of: date | str, version: int = 3, size: int = 900, period: int = 300,
              zone: str = PACIFIC) -> Run:
    """Run over the local day before yesterday, relative to local date ``as_of``.

    Bounds are local midnights, so a run over a spring-forward day spans 23
    hours.
    """
    day = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    tz = ZoneInfo(zone)
    start = datetime.combine(day - timedelta(days=2), time.min, tzinfo=tz)
    end = datetime.combine(day - timedelta(days=1), time.min, tzinfo=tz)
    return Run(start=int(start.timestamp()), end=int(end.timestamp()), version=version,
               size=size, period=period)


def export_name(run: Run) -> str:
    """File name of a run's JSON export: ``{start}_{end}_v{version}.json``."""
    return f"{run.start}_{run.end}_v{run.version}.json"


def local_days(run: Run, zone: str = PACIFIC) -> list[date]:
    """Local dates that a run's window ends can fall on."""
    first, last = (datetime.fromtimestamp(t, ZoneInfo(zone)).date() for t in (run.start, run.end - 1))
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def with_local_date(features: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Add ``local_date``: the local calendar date of each window end."""
    return features.withColumn("local_date", F.to_date(local_wall_clock("timestamp", zone)))


def new_feature_table(features: DataFrame, zone: str = PACIFIC) -> str:
    """Write feature rows as a new table partitioned by ``local_date``; returns its path."""
    path = f"{new_run_dir(features.sparkSession, 'features')}/features"
    with_local_date(features, zone).write.partitionBy("local_date").parquet(path)
    return path


# --- jobs over a folder of archive tables -------------------------------------------------
# The default run covers the archive span, 2025-03-07 00:00 to 2025-03-11 00:00 Pacific.
ARCHIVE_START = 1741334400
ARCHIVE_END = 1741676400


def segment_features_job(spark, tables_dir: str, start: int = ARCHIVE_START,
                         end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                         period: int = 300, output_table: str | None = None,
                         export_dir: str | None = None,
                         rejects_path: str | None = None) -> DataFrame:
    """Feature vectors of every segment window of a run with any matched feed row.

    With ``output_table`` the vectors are appended to it, with ``export_dir``
    written there as JSON lines (see :func:`write_feature_run`).
    """
    t = Tables(spark, tables_dir)
    run = Run(start=start, end=end, version=version, size=size, period=period)
    result = segment_features(t.network, run, t.readings, t.incidents, t.weather)
    if output_table or export_dir:
        write_feature_run(result, run, output_table, export_dir, rejects_path)
    return result.features


def daily_segment_features_job(spark, tables_dir: str, as_of: str = "2025-03-10",
                               version: int = 3, output_table: str | None = None,
                               replace_day: bool = True,
                               rejects_path: str | None = None) -> DataFrame:
    """The scheduled run: the local day before yesterday relative to ``as_of``.

    The day is written to ``output_table`` (partitioned by ``local_date``), by
    default a new one below the session's working folder; a rerun replaces that
    day's rows unless ``replace_day`` is false.
    """
    t = Tables(spark, tables_dir)
    run = daily_run(as_of, version)
    result = segment_features(t.network, run, t.readings, t.incidents, t.weather)
    if output_table is None:
        return spark.read.parquet(new_feature_table(result.features)).select(*result.features.columns)
    write_feature_run(result, run, output_table, rejects_path=rejects_path, replace_day=replace_day)
    return result.features


EXPORT_DDL = ("coefficients ARRAY<DOUBLE>, metadata_version BIGINT, timestamp BIGINT, "
              "segment_id BIGINT, publish_time BIGINT")


def export_features_json_job(spark, tables_dir: str, start: int = ARCHIVE_START,
                             end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                             period: int = 300) -> DataFrame:
    """A feature run written as JSON lines under ``{start}_{end}_v{version}.json``.

    Returns the exported rows read back from the written files.
    """
    t = Tables(spark, tables_dir)
    run = Run(start=start, end=end, version=version, size=size, period=period)
    features = segment_features(t.network, run, t.readings, t.incidents, t.weather).features
    path = export_json(features.select("coefficients", "metadata_version", "timestamp",
                                       "segment_id", "publish_time"),
                       new_run_dir(spark, "feature-export"), export_name(run))
    return spark.read.schema(EXPORT_DDL).json(path).select(
        "segment_id", "timestamp", "metadata_version", "coefficients", "publish_time")


def write_feature_run(result: FeatureResult, run: Run, output_table: str | None = None,
                      export_dir: str | None = None, rejects_path: str | None = None,
                      replace_day: bool = False, zone: str = PACIFIC) -> str:
    """Write a feature run: to a table when given, else as JSON lines.

    * ``output_table``: appended to under its own schema (never created).
      With ``replace_day`` the table must be partitioned by ``local_date``
      (the local date of the window end) and the run's days are replaced, so
      re-running a day does not add copies.
    * otherwise JSON lines go to ``{export_dir}/{start}_{end}_v{version}.json``.
    * ``rejects_path``: incidents and observations that could not be used,
      with a reason, appended as Parquet.

    Returns where the features went.
    """
    rows = result.features
    if rejects_path and result.rejects is not None:
        result.rejects.write.mode("append").parquet(rejects_path)
    if output_table is None:
        if export_dir is None:
            raise ValueError("give an output table or an export folder")
        return export_json(rows.select("coefficients", "metadata_version", "timestamp",
                                       "segment_id", "publish_time"),
                           export_dir, export_name(run))
    if replace_day:
        replace_days(with_local_date(rows, zone), output_table, "local_date", local_days(run, zone), UNSENT)
    else:
        append_table(rows, output_table, UNSENT)
    return output_table


def feature_rejects_job(spark, tables_dir: str, start: int = ARCHIVE_START,
                        end: int = ARCHIVE_END, version: int = 3) -> DataFrame:
    """Incidents and observations of a run that no feature can use, with the reason.

    Incidents with a null or unlisted severity or type ('severity',
    'event_type') and observations with an empty or unlisted first condition
    ('condition') are counted in their windows but never chosen.
    """
    t = Tables(spark, tables_dir)
    run = Run(start=start, end=end, version=version)
    return feed_rejects(run, t.incidents, t.weather)
