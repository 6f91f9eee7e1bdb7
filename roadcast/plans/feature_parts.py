"""Intermediate tables of the feature job, each a query of its own.

They expose the steps of :mod:`roadcast.plans.features` -- matching, window
assignment, the per-station and per-window aggregates, the vector slots --
for inspection, dashboards and tests, using exactly the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.config import INCIDENT_RADIUS_MILES, PACIFIC, Run
from roadcast.functions.time import local_wall_clock, reading_epoch
from roadcast.operators.features import incident_slots, weather_slots
from roadcast.operators.matching import incidents_to_segments
from roadcast.operators.segment_windows import (INCIDENTS, READINGS, per_station,
                                                scored_incidents, usable_speed,
                                                weather_condition)
from roadcast.operators.windows import (assign_windows, end_of, in_run, sliding_windows,
                                        window_end, with_event_ts)
from roadcast.plans.features import (ARCHIVE_END, ARCHIVE_START, count_polls, feature_sources,
                                     match_feeds, tagged_feeds, window_table)
from roadcast.plans.network import SEGMENT_POINTS_CTE
from roadcast.plans.tables import Tables
from roadcast.sources.archive import scan_archive
from roadcast.sources.network import load_network


def _run(start: int, end: int, version: int, size: int, period: int) -> Run:
    return Run(start=start, end=end, version=version, size=size, period=period)


def _windows(t: Tables, run: Run, feeds: str = "riw", with_time: bool = False):
    net = load_network(t.network, run.version)
    m = feature_sources(net, t.readings if "r" in feeds else None,
                        t.incidents if "i" in feeds else None,
                        t.weather if "w" in feeds else None, run)
    tagged = tagged_feeds(m, run.size, run.period, run.start, run.end, with_time=with_time)
    stations = per_station(tagged, net.fan_dim())
    return net, stations, window_table(stations, net, run.size, run.period)


def cogroup_feeds_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                      end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                      period: int = 300) -> DataFrame:
    """Matched row counts per feed for every segment window with any matched row."""
    _, _, w = _windows(Tables(spark, tables_dir), _run(start, end, version, size, period))
    return w.select("segment_id", "timestamp", "readings",
                    F.col("weather_rows").alias("weather"),
                    F.col("incident_rows").alias("incidents"))


def latest_reading_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                       end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                       period: int = 300) -> DataFrame:
    """Latest reading of each listed station in each segment window."""
    run = _run(start, end, version, size, period)
    _, stations, _ = _windows(Tables(spark, tables_dir), run, feeds="r", with_time=True)
    return stations.where(F.col("feed") == READINGS).select(
        "segment_id", end_of(stations, size, period).alias("timestamp"), "station_id",
        F.col("reading.time").alias("time"),
        F.col("reading.average_speed").alias("average_speed"),
        F.col("reading.publish_time").alias("publish_time"))


def impute_stations_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                        end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                        period: int = 300) -> DataFrame:
    """Every listed station of every feature window, with its speed or the 60 mph default.

    One pass: the per-station aggregate is grouped by segment window into a
    small map of observed station speeds (bounded by the segment's station
    list), then joined with the broadcast station list and looked up.
    """
    run = _run(start, end, version, size, period)
    t = Tables(spark, tables_dir)
    net = load_network(t.network, run.version)
    m = feature_sources(net, t.readings, t.incidents, t.weather, run)
    stations = per_station(tagged_feeds(m, size, period, start, end), net.fan_dim())
    seen_speed = F.when(F.col("feed") == READINGS,
                        F.struct("station_id", F.col("reading.average_speed").alias("speed")))
    windows = stations.groupBy("segment_id", "window").agg(
        F.map_from_entries(F.collect_list(seen_speed)).alias("seen"))
    listed = windows.join(net.station_dim(), "segment_id")
    observed = F.try_element_at(F.col("seen"), F.col("station_id"))
    imputed = observed.isNull() | (observed == 0)
    return listed.select("segment_id", end_of(listed, size, period).alias("timestamp"),
                         "station_id", "weight", usable_speed(observed).alias("speed"),
                         imputed.alias("imputed"))


def segment_speed_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                      end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                      period: int = 300) -> DataFrame:
    """Segment speed of every feature window, weather- or incident-only ones included."""
    _, _, w = _windows(Tables(spark, tables_dir), _run(start, end, version, size, period))
    return w.select("segment_id", "timestamp", "speed")


def segment_speed_windows_job(spark: SparkSession, tables_dir: str,
                              start: int = ARCHIVE_START, end: int = ARCHIVE_END,
                              version: int = 3, size: int = 900,
                              period: int = 300) -> DataFrame:
    """Segment speed of every window holding at least one matched reading."""
    _, _, w = _windows(Tables(spark, tables_dir), _run(start, end, version, size, period),
                       feeds="r")
    return w.select("segment_id", "timestamp", "speed")


def incident_features_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                          end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                          period: int = 300) -> DataFrame:
    """The seven incident slots of every feature window."""
    _, _, w = _windows(Tables(spark, tables_dir), _run(start, end, version, size, period))
    return w.select("segment_id", "timestamp", incident_slots().alias("slots"))


def weather_features_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                         end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                         period: int = 300) -> DataFrame:
    """The sixteen weather slots of every feature window."""
    _, _, w = _windows(Tables(spark, tables_dir), _run(start, end, version, size, period))
    return w.select("segment_id", "timestamp", weather_slots().alias("slots"))


def top_incident_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                     end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                     period: int = 300) -> DataFrame:
    """Highest-scoring valid incident of each segment window."""
    run = _run(start, end, version, size, period)
    _, stations, _ = _windows(Tables(spark, tables_dir), run, feeds="i")
    return stations.where((F.col("feed") == INCIDENTS) & F.col("incident").isNotNull()).select(
        "segment_id", end_of(stations, size, period).alias("timestamp"),
        F.col("incident.event_type").alias("event_type"),
        F.col("incident.score").alias("score"))


def latest_weather_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                       end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                       period: int = 300) -> DataFrame:
    """Latest matched observation of each segment window, valid condition or not."""
    run = _run(start, end, version, size, period)
    t = Tables(spark, tables_dir)
    net = load_network(t.network, version)
    m = feature_sources(net, weather=t.weather, run=run)
    w = assign_windows(with_event_ts(m.weather), size, period)
    e = window_end(size, period)
    latest = F.max(F.struct(F.col("dt"), F.col("publish_time"),
                            weather_condition().alias("condition"),
                            F.col("visibility"))).alias("w")
    # Latest per place and window first, then once per segment of that place.
    per_place = w.where(in_run(e, start, end)).groupBy("name", "window").agg(latest)
    cities = net.dimension(net.segments.select("segment_id", F.col("city").alias("name")),
                           net.n_segments)
    return per_place.join(cities, "name").select(
        "segment_id", window_end(size, period).alias("timestamp"), F.col("w.dt").alias("dt"),
        F.col("w.condition").alias("condition"), F.col("w.visibility").alias("visibility"))


def incident_score_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                       end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                       period: int = 300) -> DataFrame:
    """Score of every matched incident snapshot in every run window holding its creation."""
    run = _run(start, end, version, size, period)
    t = Tables(spark, tables_dir)
    net = load_network(t.network, version)
    m = match_feeds(net, incidents=t.incidents, run=run)
    s = scored_incidents(m.incidents, size, period)
    return s.where(in_run(F.col("timestamp"), start, end) & F.col("score").isNotNull()).select(
        "segment_id", "timestamp", "message_id", "event_type", "score")


def readings_to_segments_job(spark: SparkSession, tables_dir: str,
                             version: int = 3) -> DataFrame:
    """Every reading paired with every segment listing its station."""
    t = Tables(spark, tables_dir)
    m = match_feeds(load_network(t.network, version), readings=t.readings)
    return m.readings.select("segment_id", "station_id", "time", "event_time",
                             "average_speed", "weight", "publish_time")


def weather_to_segments_job(spark: SparkSession, tables_dir: str,
                            version: int = 3) -> DataFrame:
    """Every observation paired with every segment of its city."""
    t = Tables(spark, tables_dir)
    m = match_feeds(load_network(t.network, version), weather=t.weather)
    return m.weather.select("segment_id", "message_id", "name", "dt", "event_time",
                            "publish_time")


def incidents_to_segments_job(spark: SparkSession, tables_dir: str, version: int = 3,
                              radius_miles: float = INCIDENT_RADIUS_MILES) -> DataFrame:
    """Every incident snapshot paired with every segment within the radius."""
    t = Tables(spark, tables_dir)
    m = match_feeds(load_network(t.network, version), incidents=t.incidents,
                    radius_miles=radius_miles)
    return m.incidents.select("segment_id", "id", "message_id", "created", "miles",
                              "publish_time")


def assign_event_time_job(spark: SparkSession, tables_dir: str, version: int = 3) -> DataFrame:
    """Every segment-matched row of the three feeds with its event time."""
    t = Tables(spark, tables_dir)
    m = match_feeds(load_network(t.network, version), t.readings, t.incidents, t.weather)
    cols = ["segment_id", F.col("event_time").cast("bigint").alias("event_time"),
            "publish_time"]
    return (m.readings.select(F.lit("readings").alias("feed"), *cols)
            .unionByName(m.weather.select(F.lit("weather").alias("feed"), *cols))
            .unionByName(m.incidents.select(F.lit("incidents").alias("feed"), *cols)))


def sliding_windows_job(spark: SparkSession, tables_dir: str, size: int = 900,
                        period: int = 300, zone: str = PACIFIC) -> DataFrame:
    """Each detector reading once per sliding window containing its event time."""
    r = Tables(spark, tables_dir).readings.select(
        "station_id", "time", reading_epoch("time", zone).alias("event_time"))
    return sliding_windows(r, size, period).select("station_id", "time", "event_time",
                                                   "window_end")


def scan_archive_job(spark: SparkSession, tables_dir: str, start: int = 1741420800,
                     end: int = 1741507200, buffer: int = 900) -> DataFrame:
    """Detector archive rows that arrived in the run's range widened by ``buffer``."""
    return scan_archive(Tables(spark, tables_dir).readings, start, end, buffer)


# Reference SQL (DuckDB dialect, tables as views under their names; lists are 1-based).

_LOCAL_EPOCH = ("epoch(timezone('America/Los_Angeles', "
                "try_strptime(time, '%m/%d/%Y %H:%M:%S')))::BIGINT")

ARCHIVE_SCAN_SQL = """
SELECT * FROM detector_readings
WHERE publish_time >= (1741420800 - 900)::BIGINT * 1000000 AND publish_time < 1741507200::BIGINT * 1000000
"""

READINGS_BY_SEGMENT_SQL = SEGMENT_POINTS_CTE + f"""
SELECT st.segment_id, r.station_id, r.time, {_LOCAL_EPOCH} AS event_time, r.average_speed,
       st.weight, r.publish_time
FROM detector_readings r JOIN st ON st.station_id = r.station_id
"""

WEATHER_BY_SEGMENT_SQL = SEGMENT_POINTS_CTE + """
SELECT seg.segment_id, w.message_id, w.name, w.dt, w.dt AS event_time, w.publish_time
FROM weather_observations w JOIN seg ON seg.city = w.name
"""

SLIDING_WINDOWS_SQL = f"""
WITH r AS (SELECT station_id, time, {_LOCAL_EPOCH} AS event_time FROM detector_readings)
SELECT station_id, time, event_time, event_time // 300 * 300 + k * 300 AS window_end
FROM r, range(1, 4) t(k) WHERE event_time IS NOT NULL
"""

# Matched readings of the default run, one row per window end in the run.
_RUN_READINGS = SEGMENT_POINTS_CTE + f""",
r AS (SELECT station_id, time, average_speed, publish_time, {_LOCAL_EPOCH} AS t
      FROM detector_readings
      WHERE publish_time >= (1741334400 - 900)::BIGINT * 1000000
        AND publish_time < 1741676400::BIGINT * 1000000),
rw AS (SELECT st.segment_id, r.*, r.t // 300 * 300 + k * 300 AS e
       FROM r JOIN st ON st.station_id = r.station_id, range(1, 4) w(k)
       WHERE r.t IS NOT NULL),
latest AS (SELECT * FROM (
             SELECT rw.*, row_number() OVER (
               PARTITION BY segment_id, e, station_id
               ORDER BY t DESC, publish_time DESC, average_speed DESC NULLS LAST) AS rn
             FROM rw WHERE e >= 1741334400 AND e < 1741676400) WHERE rn = 1)"""

LATEST_READINGS_SQL = _RUN_READINGS + """
SELECT segment_id, e AS timestamp, station_id, time, average_speed, publish_time FROM latest
"""

SEGMENT_SPEED_WINDOWS_SQL = _RUN_READINGS + """,
win AS (SELECT DISTINCT segment_id, e FROM latest)
SELECT w.segment_id, w.e AS timestamp,
       seg.length / sum(st.weight / coalesce(nullif(l.average_speed, 0), 60.0)) AS speed
FROM win w JOIN st ON st.segment_id = w.segment_id JOIN seg ON seg.segment_id = w.segment_id
LEFT JOIN latest l ON l.segment_id = w.segment_id AND l.e = w.e AND l.station_id = st.station_id
GROUP BY w.segment_id, w.e, seg.length
"""

LATEST_WEATHER_SQL = SEGMENT_POINTS_CTE + """,
w AS (SELECT seg.segment_id, o.dt, o.publish_time, o.weather[1].main AS condition,
             o.visibility, o.dt // 300 * 300 + k * 300 AS e
      FROM weather_observations o JOIN seg ON seg.city = o.name, range(1, 4) t(k)
      WHERE o.publish_time >= (1741334400 - 900)::BIGINT * 1000000
        AND o.publish_time < 1741676400::BIGINT * 1000000 AND o.dt IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (
             PARTITION BY segment_id, e
             ORDER BY dt DESC, publish_time DESC, condition DESC NULLS LAST,
                      visibility DESC NULLS LAST) AS rn
           FROM w WHERE e >= 1741334400 AND e < 1741676400)
SELECT segment_id, e AS timestamp, dt, condition, visibility FROM ranked WHERE rn = 1
"""


def station_coverage_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                         end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                         period: int = 300, zone: str = PACIFIC) -> DataFrame:
    """Share of each local day's feature windows in which a listed station had a usable reading.

    A data-quality report: stations that are often imputed at 60 mph make
    their segment's speed slot unreliable.  One row per segment, station and
    local date of the window end.
    """
    imputed = impute_stations_job(spark, tables_dir, start, end, version, size, period)
    day = F.to_date(local_wall_clock("timestamp", zone)).alias("local_date")
    return imputed.groupBy("segment_id", "station_id", day).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum((~F.col("imputed")).cast("bigint")).alias("observed_windows"),
        F.avg((~F.col("imputed")).cast("double")).alias("coverage"))


def incident_exposure_job(spark: SparkSession, tables_dir: str, start: int = ARCHIVE_START,
                          end: int = ARCHIVE_END, version: int = 3, size: int = 900,
                          period: int = 300) -> DataFrame:
    """Reach of each incident: segments and windows it scored in, and its peak score.

    An audit of the radius and decay settings, one row per incident id,
    aggregated from the per-window scores of all its snapshots.
    """
    run = _run(start, end, version, size, period)
    t = Tables(spark, tables_dir)
    net = load_network(t.network, version)
    polls = count_polls(scan_archive(t.incidents, start, end, size), "id")
    s = scored_incidents(incidents_to_segments(polls, net), size, period)
    s = s.where(in_run(F.col("timestamp"), start, end) & F.col("score").isNotNull())
    windows = s.groupBy("id", "segment_id", "timestamp").agg(
        F.sum("polls").alias("polls"), F.max("score").alias("score"), F.min("miles").alias("miles"))
    return windows.groupBy("id").agg(
        F.countDistinct("segment_id").alias("segments"),
        F.count("segment_id").alias("segment_windows"),
        F.sum("polls").alias("scored_rows"),
        F.max("score").alias("peak_score"),
        F.min("miles").alias("nearest_miles"))


def congestion_episodes(speeds: DataFrame, threshold: float = 50.0, period: int = 300) -> DataFrame:
    """Longest runs of consecutive windows in which a segment was slow.

    ``speeds`` has one row per ``segment_id`` and window end ``timestamp``.
    Windows of one run keep the same distance to their row number.
    """
    place = F.row_number().over(Window.partitionBy("segment_id").orderBy("timestamp"))
    return (speeds.where(F.col("speed") < threshold)
            .withColumn("run", F.col("timestamp") - place * period)
            .groupBy("segment_id", "run").agg(
                F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                F.count("*").alias("windows"), F.min("speed").alias("lowest_speed")).drop("run"))


def congestion_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each segment was congested, for how long and how slow it got."""
    return congestion_episodes(segment_speed_windows_job(spark, tables_dir))
