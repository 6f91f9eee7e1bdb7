"""Bring a finished feature run up to date with rows that arrived after it.

A run sees what had been published when it ended.  Rows that arrive later
touch only a few segment windows.  These are found first, from the late rows
alone; then only sources that serve them (their stations, places and matched
incidents) enter the aggregates, and only their rows are replaced in the
feature table.  The result is the table that a full run over all rows would give.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.config import PACIFIC, Run
from roadcast.operators.features import feature_rows
from roadcast.operators.segment_windows import fan_out, per_source, source_key
from roadcast.plans.features import (ARCHIVE_END, UNSENT, feature_sources, feed_rejects, new_feature_table,
                                     segment_features, tagged_feeds, window_table, with_local_date)
from roadcast.plans.tables import Tables
from roadcast.session import work_dir
from roadcast.sources.archive import scan_archive
from roadcast.sources.network import Network, load_network
from roadcast.sources.sinks import read_target, replace_days


@dataclass(frozen=True)
class Refresh:
    """Feature rows of the touched windows, and late rows that no feature can use."""

    features: DataFrame
    rejects: DataFrame


def _key() -> Column:
    return source_key(F.col("feed"), F.col("station_id"), F.col("name"), F.col("segment_id"))


def touched_windows(net: Network, run: Run, readings: DataFrame, incidents: DataFrame,
                    weather: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Segment windows (``segment_id``, ``window``) of a run that hold any of the given rows."""
    tagged = tagged_feeds(feature_sources(net, readings, incidents, weather, zone=zone),
                          run.size, run.period, run.start, run.end)
    sources = tagged.select("feed", _key().alias("key"), "window").distinct()
    return sources.join(net.fan_dim(), ["feed", "key"]).select(
        F.col("target").alias("segment_id"), "window").distinct()


def refresh_late_windows(road_network: DataFrame, run: Run, seen: int, readings: DataFrame,
                         incidents: DataFrame, weather: DataFrame, zone: str = PACIFIC) -> Refresh:
    """Features of all windows of ``run`` touched by rows that arrived in ``[run.end, seen)``.

    Each row is the one that a full run would give that sees all archive rows
    published before ``seen``.  Fails if the run's network version has no
    document or several.
    """
    work_dir(road_network.sparkSession)
    net = load_network(road_network, run.version)
    late = [scan_archive(feed, run.end, seen) for feed in (readings, incidents, weather)]
    touched = touched_windows(net, run, *late, zone=zone).checkpoint()
    touched = net.dimension(touched, touched.count())
    fan = net.fan_dim()
    needed = touched.join(fan, F.col("segment_id") == F.col("target")).select("feed", "key", "window").distinct()
    known = [scan_archive(feed, run.start, seen, run.size) for feed in (readings, incidents, weather)]
    tagged = tagged_feeds(feature_sources(net, *known, zone=zone), run.size, run.period, run.start, run.end)
    rows = tagged.withColumn("key", _key()).join(needed, ["feed", "key", "window"], "left_semi").drop("key")
    # a source may also serve segments whose other sources were not read
    stations = fan_out(per_source(rows), fan).join(touched, ["segment_id", "window"], "left_semi")
    return Refresh(features=feature_rows(window_table(stations, net, run.size, run.period), run.version, zone),
                   rejects=feed_rejects(None, late[1], late[2]))


def replace_windows(features: DataFrame, table: str, zone: str = PACIFIC) -> None:
    """Put feature rows in place of those of the same segment and window end.

    ``table`` is partitioned by ``local_date``; only the days of the given rows
    are written again, and their other rows stay as they are.
    """
    new = with_local_date(features, zone).checkpoint()
    days = [row.local_date for row in new.select("local_date").distinct().collect()]
    if not days:
        return
    kept = read_target(new.sparkSession, table).where(F.col("local_date").isin(days)).join(
        new.select("segment_id", "timestamp"), ["segment_id", "timestamp"], "left_anti")
    # written before the days are cleared, since it reads them
    merged = kept.unionByName(new, allowMissingColumns=True).checkpoint()
    replace_days(merged, table, "local_date", days, UNSENT)


def refresh_late_windows_job(spark: SparkSession, tables_dir: str, start: int = 1741334400, end: int = 1741420800,
                             seen: int = ARCHIVE_END, version: int = 3, size: int = 900, period: int = 300,
                             feature_table: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Refresh the features of an earlier run with what arrived since; returns the new rows.

    They replace those of ``feature_table``.  Without one, the earlier run is
    first written to a new table.
    """
    t = Tables(spark, tables_dir)
    run = Run(start=start, end=end, version=version, size=size, period=period)
    if feature_table is None:
        feature_table = new_feature_table(segment_features(t.network, run, t.readings, t.incidents, t.weather).features)
    found = refresh_late_windows(t.network, run, seen, t.readings, t.incidents, t.weather)
    features = found.features.checkpoint()
    replace_windows(features, feature_table)
    if rejects_path:
        found.rejects.write.mode("append").parquet(rejects_path)
    return features
