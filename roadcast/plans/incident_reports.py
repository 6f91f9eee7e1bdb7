"""Where each incident lies on the road, and what detectors saw before it.

Snapshots repeat an incident in every poll; both reports start from its
distinct places or creation times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.config import PACIFIC
from roadcast.functions.geo import METRES_PER_MILE, ecef, geodesic_miles
from roadcast.functions.time import reading_epoch
from roadcast.operators.matching import incident_point, incidents_to_segments
from roadcast.plans.tables import Tables
from roadcast.session import work_dir
from roadcast.sources.network import Network, load_network

HOUR = 3600
FIRST_REACH_MILES = 8.0
WIDEST_REACH_MILES = 16384.0        # beyond half the Earth's circumference


def nearest_reading_before(moments: DataFrame, readings: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Last reading of a station at or before a moment, however long ago it was.

    ``moments`` has distinct ``station_id`` and ``moment`` (epoch s).  Readings are
    first reduced to the latest of each station and hour.  Within the moment's
    own hour they are compared one by one; otherwise the latest of the hour
    before that has any counts.  So no station's readings are sorted as a whole.
    """
    hour = F.floor(F.col("event_time") / HOUR)
    seen = (readings.join(moments.select("station_id"), "station_id", "left_semi")
            .select("station_id", reading_epoch("time", zone).alias("event_time"), "publish_time", "average_speed")
            .where("event_time is not null"))
    reading = F.struct("event_time", "publish_time", "average_speed")
    asked = moments.select("station_id", "moment", F.floor(F.col("moment") / HOUR).alias("hour"))
    same_hour = (asked.join(seen.withColumn("hour", hour), ["station_id", "hour"]).where("event_time <= moment")
                 .groupBy("station_id", "moment").agg(F.max(reading).alias("within")))
    by_hour = seen.groupBy("station_id", hour.alias("hour")).agg(F.max(reading).alias("latest"))
    earlier = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    steps = by_hour.join(asked.select("station_id", "hour").distinct(), ["station_id", "hour"], "full")
    before = steps.select("station_id", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    return (asked.join(before, ["station_id", "hour"]).join(same_hour, ["station_id", "moment"], "left")
            .select("station_id", "moment", F.coalesce("within", "before").alias("reading"))
            .where("reading is not null"))


def readings_before_incidents(incidents: DataFrame, readings: DataFrame, net: Network,
                              zone: str = PACIFIC) -> DataFrame:
    """Last reading of every station near an incident before it was created."""
    near = (incidents_to_segments(incidents.select("id", "created", "geography_point").distinct(), net)
            .where("event_time is not null").select("id", F.col("event_time").alias("created_time"), "segment_id"))
    asked = near.join(net.station_dim(), "segment_id").select("id", "created_time", "station_id").distinct()
    found = nearest_reading_before(
        asked.select("station_id", F.col("created_time").alias("moment")).distinct(), readings, zone)
    return asked.join(found.withColumnRenamed("moment", "created_time"), ["station_id", "created_time"]).select(
        "id", "created_time", "station_id", F.col("reading.event_time").alias("event_time"),
        F.col("reading.average_speed").alias("average_speed"))


def reading_before_incident_job(spark: SparkSession, tables_dir: str, version: int = 3) -> DataFrame:
    """Last detector reading of each nearby station before every incident began."""
    t = Tables(spark, tables_dir)
    return readings_before_incidents(t.incidents, t.readings, load_network(t.network, version))


def _cells(lat: str, lon: str, reach_miles: float):
    """Cell of a point in a cube grid around the Earth's centre, ``reach_miles`` wide."""
    return [F.floor(axis / (reach_miles * METRES_PER_MILE)).alias(name)
            for name, axis in zip(("x", "y", "z"), ecef(F.col(lat), F.col(lon)))]


def _around(name: str):
    return F.explode(F.array(*(F.col(name) + d for d in (-1, 0, 1)))).alias(name)


def nearest_segments(places: DataFrame, net: Network, k: int = 3) -> DataFrame:
    """The ``k`` segments nearest to each place (``inc_lat``, ``inc_lon``), with the nearest point.

    Places and segment middles meet in grid cells.  A segment reaches at most
    half its length from its middle, so once ``k`` segments lie within the
    searched distance no other can be nearer.  Places that found fewer search
    again eight times as far.
    """
    work_dir(places.sparkSession)
    lines = net.segments.select("segment_id", "start_lat", "start_lon", "end_lat", "end_lon", "start_postmile", "length",
                                ((F.col("start_lat") + F.col("end_lat")) / 2).alias("mid_lat"),
                                ((F.col("start_lon") + F.col("end_lon")) / 2).alias("mid_lon"))
    half = geodesic_miles(F.col("mid_lat"), F.col("mid_lon"), F.col("end_lat"), F.col("end_lon"))
    lines = lines.where("start_lat is not null and end_lat is not null").checkpoint()
    longest = lines.agg(F.max(half)).first()[0] or 0.0
    wanted = min(k, net.n_segments)
    left, found, reach = places.distinct().checkpoint(), [], FIRST_REACH_MILES
    while True:
        last = reach >= WIDEST_REACH_MILES
        width = reach + 1.01 * longest + 0.01       # a middle this far off may belong to a line within reach
        near = (left.select("*", *_cells("inc_lat", "inc_lon", width)).select(
                    *places.columns, _around("x"), "y", "z").select(*places.columns, "x", _around("y"), "z")
                .select(*places.columns, "x", "y", _around("z"))
                .join(lines.select("*", *_cells("mid_lat", "mid_lon", width)), ["x", "y", "z"]))
        measured = _with_foot(near).select(*places.columns, "segment_id", "miles", "postmile")
        if not last:
            measured = measured.where(F.col("miles") <= reach)
        nearest = F.slice(F.array_sort(F.collect_list(F.struct("miles", "segment_id", "postmile"))), 1, k)
        ranked = measured.groupBy(*places.columns).agg(nearest.alias("nearest")).checkpoint()
        done = ranked if last else ranked.where(F.size("nearest") >= wanted)
        found.append(done.select(*places.columns, F.posexplode("nearest").alias("rank", "near")))
        left = left.join(done.select(*places.columns), places.columns, "left_anti").checkpoint()
        if last or left.isEmpty():
            break
        reach *= 8
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(*places.columns, (F.col("rank") + 1).alias("rank"), "near.*")


def _with_foot(near: DataFrame) -> DataFrame:
    """Add ``miles`` to the nearest point of each line, and that point's ``postmile``."""
    shrink = F.cos(F.radians("inc_lat"))            # degrees of longitude are shorter than those of latitude
    along_x, along_y = (F.col("end_lon") - F.col("start_lon")) * shrink, F.col("end_lat") - F.col("start_lat")
    from_x, from_y = (F.col("inc_lon") - F.col("start_lon")) * shrink, F.col("inc_lat") - F.col("start_lat")
    share = F.coalesce(F.try_divide(from_x * along_x + from_y * along_y, along_x * along_x + along_y * along_y), F.lit(0.0))
    placed = near.withColumn("share", F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))
    lat = F.col("start_lat") + F.col("share") * (F.col("end_lat") - F.col("start_lat"))
    lon = F.col("start_lon") + F.col("share") * (F.col("end_lon") - F.col("start_lon"))
    return placed.withColumns({"miles": geodesic_miles(F.col("inc_lat"), F.col("inc_lon"), lat, lon),
                               "postmile": F.col("start_postmile") + F.col("share") * F.col("length")})


def incidents_on_road_job(spark: SparkSession, tables_dir: str, version: int = 3, k: int = 3) -> DataFrame:
    """The nearest segments of every incident place, the distance and the postmile there."""
    t = Tables(spark, tables_dir)
    places = incident_point(t.incidents).where("inc_lat is not null").select("id", "inc_lat", "inc_lon")
    return nearest_segments(places, load_network(t.network, version), k).select(
        "id", F.col("inc_lon").alias("lon"), F.col("inc_lat").alias("lat"), "rank", "segment_id", "miles", "postmile")
