"""Match feed rows to road segments.

* readings  -> every segment that lists the reading's station (equi-join);
* weather   -> every segment of the observation's city (equi-join on name);
* incidents -> every segment whose representative point lies within a radius
  (a distance join, run as an equi-join on Earth-centred grid cells followed
  by the exact distance test, so it never compares all pairs).

The network side of each join is a broadcast dimension when its proven size
allows, so the feed side is neither shuffled nor skewed by hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.config import INCIDENT_RADIUS_MILES, PACIFIC
from roadcast.functions.geo import geodesic_miles, grid_cell, radius_to_metres, valid_lat_lon
from roadcast.functions.time import iso_epoch, reading_epoch
from roadcast.sources.network import Network


def _with_event_time(df: DataFrame, event_time) -> DataFrame:
    """Add ``event_time`` (epoch s) unless the feed already carries it."""
    return df if "event_time" in df.columns else df.withColumn("event_time", event_time)


def readings_to_segments(readings: DataFrame, net: Network, zone: str = PACIFIC) -> DataFrame:
    """Each reading once per segment listing its station, with weight and event time."""
    out = readings.join(net.station_dim(), "station_id")
    return _with_event_time(out, reading_epoch("time", zone))


def weather_to_segments(weather: DataFrame, net: Network) -> DataFrame:
    """Each observation once per segment whose city equals its name exactly."""
    cities = net.dimension(net.segments.select("segment_id", F.col("city")), net.n_segments)
    out = weather.join(cities, weather["name"] == cities["city"]).drop("city")
    return _with_event_time(out, F.col("dt"))


def listed_readings(readings: DataFrame, net: Network, zone: str = PACIFIC) -> DataFrame:
    """Readings of stations the network lists (each once), with event time."""
    out = readings.join(net.listed_station_ids(), "station_id", "left_semi")
    return _with_event_time(out, reading_epoch("time", zone))


def network_weather(weather: DataFrame, net: Network) -> DataFrame:
    """Observations whose name is a network city (each once), with event time."""
    out = weather.join(net.place_names(), "name", "left_semi")
    return _with_event_time(out, F.col("dt"))


def incident_point(incidents: DataFrame) -> DataFrame:
    """Add ``inc_lat`` / ``inc_lon`` from ``geography_point.coordinates`` ([lon, lat])."""
    coords = F.col("geography_point.coordinates")
    lon = F.get(coords, 0)
    lat = F.get(coords, 1)
    ok = (F.size(coords) == 2) & valid_lat_lon(lat, lon)
    return incidents.withColumns({"inc_lat": F.when(ok, lat), "inc_lon": F.when(ok, lon)})


def _near_segments(points: DataFrame, net: Network, radius_miles: float) -> DataFrame:
    """Rows with ``inc_lat``, ``inc_lon`` once per segment within the radius; adds ``miles``.

    Each point looks for segments in the 3x3x3 block of grid cells around it.
    """
    edge = radius_to_metres(radius_miles) + 1.0
    points = points.withColumn("_cell", grid_cell(F.col("inc_lat"), F.col("inc_lon"), edge))
    for axis in "xyz":
        around = F.array(*[F.col(f"_cell.{axis}") + i for i in (-1, 0, 1)])
        points = points.withColumn(f"c{axis}", F.explode(around))
    cell = grid_cell(F.col("rep_lat"), F.col("rep_lon"), edge)
    segs = net.dimension(net.segments.select("segment_id", "rep_lat", "rep_lon", *(
        cell[axis].alias(f"c{axis}") for axis in "xyz")), net.n_segments)
    miles = geodesic_miles(F.col("inc_lat"), F.col("inc_lon"), F.col("rep_lat"), F.col("rep_lon"))
    return (points.join(segs, ["cx", "cy", "cz"])
            .withColumn("miles", miles)
            .where(F.col("miles") <= F.lit(float(radius_miles)))
            .drop("_cell", "cx", "cy", "cz", "rep_lat", "rep_lon"))


def incidents_to_segments(incidents: DataFrame, net: Network,
                          radius_miles: float = INCIDENT_RADIUS_MILES) -> DataFrame:
    """Each incident once per segment within ``radius_miles`` (inclusive).

    Adds ``segment_id``, ``miles`` and ``event_time`` (from ``created``).
    A null or malformed point matches nothing.
    """
    located = incident_point(incidents).where(F.col("inc_lat").isNotNull())
    if located.isStreaming:
        matched = _near_segments(located, net, radius_miles)
    else:
        # A feed repeats an incident with every poll: search once for each place.  Few places
        # match many rows, so they are dealt over a fixed number of tasks, which AQE keeps.
        tasks = int(located.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        places = located.select("inc_lat", "inc_lon").repartition(tasks, "inc_lat", "inc_lon").distinct()
        matched = located.join(_near_segments(places, net, radius_miles), ["inc_lat", "inc_lon"])
    return matched.transform(lambda df: _with_event_time(df, iso_epoch("created")))
