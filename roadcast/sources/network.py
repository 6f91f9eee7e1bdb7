"""The versioned road network: segments, their detector stations and the model.

A network version is one JSON document holding the segments (city, postmiles,
points as [lat, lon], and ``station_ids``: station id text -> miles of the
segment that station covers) and the linear model's weight list.  It is small
next to the feeds -- thousands of segments, not billions -- so its tables are
broadcast to the feed scans, but only behind a row-count check: a network too
large for broadcasting falls back to ordinary shuffled joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.schemas import NETWORK_DOC
from roadcast.session import work_dir

# Dimension tables up to this many rows are broadcast; the session setting
# ``roadcast.broadcast.maxRows`` overrides it.
BROADCAST_MAX_ROWS = 2_000_000


class NetworkVersionError(ValueError):
    """The requested network version has no document, or more than one."""


@dataclass(frozen=True)
class Network:
    """Tables of one network version, with their proven row counts."""

    version: int
    segments: DataFrame
    stations: DataFrame
    model: DataFrame
    n_segments: int
    n_station_entries: int
    n_weights: int

    def _limit(self) -> int:
        spark = self.segments.sparkSession
        return int(spark.conf.get("roadcast.broadcast.maxRows", str(BROADCAST_MAX_ROWS)))

    def dimension(self, df: DataFrame, rows: int) -> DataFrame:
        """``df`` marked for broadcast when its known row count allows it."""
        return F.broadcast(df) if rows <= self._limit() else df

    def segment_dim(self) -> DataFrame:
        return self.dimension(self.segments, self.n_segments)

    def station_dim(self) -> DataFrame:
        return self.dimension(self.stations, self.n_station_entries)

    def model_dim(self) -> DataFrame:
        return F.broadcast(self.model)

    def listed_station_ids(self) -> DataFrame:
        """Station ids of the network (repeats allowed), for semi-joins that filter feeds."""
        return self.dimension(self.stations.select("station_id"), self.n_station_entries)

    def place_names(self) -> DataFrame:
        """City names of the network (repeats allowed), for semi-joins that filter feeds."""
        return self.dimension(self.segments.select(F.col("city").alias("name")),
                              self.n_segments)

    def fan_dim(self) -> DataFrame:
        """Source key -> segments it serves: (feed, key, target, weight).

        A station serves each segment listing it (with that segment's weight),
        a place name every segment of that city, and an incident's matched
        segment itself.
        """
        none = F.lit(None).cast("double")
        stations = self.stations.select(F.lit("readings").alias("feed"),
                                        F.col("station_id").cast("string").alias("key"),
                                        F.col("segment_id").alias("target"), "weight")
        cities = self.segments.select(F.lit("weather").alias("feed"), F.col("city").alias("key"),
                                      F.col("segment_id").alias("target"), none.alias("weight"))
        own = self.segments.select(F.lit("incidents").alias("feed"),
                                   F.col("segment_id").cast("string").alias("key"),
                                   F.col("segment_id").alias("target"), none.alias("weight"))
        fan = stations.unionByName(cities).unionByName(own).where(F.col("key").isNotNull())
        return self.dimension(fan, self.n_station_entries + 2 * self.n_segments)


def _document(road_network: DataFrame, version: int) -> DataFrame:
    return (road_network.where(F.col("version") == F.lit(int(version)))
            .select(F.col("version").alias("metadata_version"),
                    F.from_json("data", NETWORK_DOC).alias("doc")))


def load_network(road_network: DataFrame, version: int) -> Network:
    """Parse network ``version``; fail unless exactly one document has it."""
    work_dir(road_network.sparkSession)
    # Parsed once, since a query uses these tables many times.  Not cached: a session that
    # outlives a network update must read the new document.
    doc = _document(road_network, version).checkpoint()
    stats = doc.agg(
        F.count(F.lit(1)).alias("docs"),
        F.max(F.size("doc.segments")).alias("segments"),
        F.max(F.aggregate(F.transform("doc.segments", lambda s: F.size(s["station_ids"])),
                          F.lit(0), lambda acc, n: acc + n)).alias("stations"),
        F.max(F.size("doc.model")).alias("weights"),
    ).first()
    if stats["docs"] != 1:
        raise NetworkVersionError(
            f"network version {version}: expected exactly one document, found {stats['docs']}")

    segs = doc.select(F.explode("doc.segments").alias("s")).select(
        F.col("s.id").alias("segment_id"),
        F.col("s.city").alias("city"),
        F.col("s.start_postmile").alias("start_postmile"),
        F.col("s.end_postmile").alias("end_postmile"),
        (F.col("s.end_postmile") - F.col("s.start_postmile")).alias("length"),
        F.get("s.representative_point", 0).alias("rep_lat"),
        F.get("s.representative_point", 1).alias("rep_lon"),
        F.get("s.start_point", 0).alias("start_lat"),
        F.get("s.start_point", 1).alias("start_lon"),
        F.get("s.end_point", 0).alias("end_lat"),
        F.get("s.end_point", 1).alias("end_lon"),
        F.size("s.station_ids").cast("bigint").alias("station_count"),
        F.aggregate(F.map_values("s.station_ids"), F.lit(0.0).cast("double"),
                    lambda acc, w: acc + w).alias("total_weight"),
        F.col("s.station_ids").alias("station_ids"),
    )
    stations = (segs.select("segment_id", F.explode("station_ids").alias("key", "weight"))
                .select("segment_id", F.col("key").cast("bigint").alias("station_id"),
                        "weight"))
    model = doc.select(F.col("metadata_version"), F.col("doc.model").alias("weights"))
    return Network(version=int(version), segments=segs.drop("station_ids"), stations=stations,
                   model=model, n_segments=int(stats["segments"] or 0),
                   n_station_entries=int(stats["stations"] or 0),
                   n_weights=int(stats["weights"] or 0))
