"""Access to a folder of archive tables stored as ``{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.sources.archive import read_table


class Tables:
    """Lazily read tables of one folder under their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @property
    def readings(self) -> DataFrame:
        return self["detector_readings"]

    @property
    def incidents(self) -> DataFrame:
        return self["incident_snapshots"]

    @property
    def weather(self) -> DataFrame:
        return self["weather_observations"]

    @property
    def features(self) -> DataFrame:
        return self["feature_archive"]

    @property
    def network(self) -> DataFrame:
        return self["road_network"]
