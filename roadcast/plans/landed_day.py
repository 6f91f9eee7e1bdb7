"""Predict a day's segment speeds straight from what was landed for it."""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from roadcast.config import PACIFIC, Run
from roadcast.plans.features import segment_features, write_feature_run
from roadcast.plans.ingest import ingest_detector_files, ingest_incident_pages, ingest_weather_responses
from roadcast.plans.scoring import write_predictions
from roadcast.plans.tables import Tables
from roadcast.schemas import (FEATURES_ARCHIVE, INCIDENTS_ARCHIVE, PREDICTIONS_ARCHIVE, READINGS_ARCHIVE,
                              WEATHER_ARCHIVE)
from roadcast.session import new_run_dir
from roadcast.sources.network import load_network
from roadcast.sources.sinks import create_table


def local_day_run(day: str, version: int, size: int = 900, period: int = 300, zone: str = PACIFIC) -> Run:
    """The run from local midnight to midnight of a ``yyyy_MM_dd`` day."""
    start = datetime.strptime(day, "%Y_%m_%d").replace(tzinfo=ZoneInfo(zone))
    return Run(start=int(start.timestamp()), end=int((start + timedelta(days=1)).timestamp()),
               version=version, size=size, period=period)


def predict_landed_day(spark: SparkSession, tables_dir: str, day: str = "2025_03_11", version: int = 3) -> DataFrame:
    """Speeds predicted for a day from its landed files, pages and responses.

    The feeds, vectors and predictions are appended to fresh archives in one
    run folder, beside what each step rejected and why.
    """
    landed, out = Tables(spark, tables_dir), new_run_dir(spark, "landed-day")
    net = load_network(landed.network, version)
    feeds = {"readings": READINGS_ARCHIVE, "incidents": INCIDENTS_ARCHIVE, "weather": WEATHER_ARCHIVE}
    for name, ddl in {**feeds, "features": FEATURES_ARCHIVE, "predictions": PREDICTIONS_ARCHIVE}.items():
        create_table(spark, f"{out}/{name}", ddl)
    ingest_detector_files(landed["detector_files"], [day], f"{out}/readings")
    ingest_incident_pages(landed["incident_pages"], f"{out}/incidents", f"{out}/rejected_pages")
    ingest_weather_responses(landed["weather_responses"], f"{out}/weather", f"{out}/rejected_responses")

    readings, incidents, weather = (spark.read.schema(ddl).parquet(f"{out}/{name}") for name, ddl in feeds.items())
    run = local_day_run(day, version)
    result = segment_features(landed.network, run, readings, incidents, weather)
    write_feature_run(result, run, f"{out}/features", rejects_path=f"{out}/rejected_rows")
    write_predictions(spark.read.schema(FEATURES_ARCHIVE).parquet(f"{out}/features"), net,
                      f"{out}/predictions", f"{out}/rejected_vectors")
    return spark.read.schema(PREDICTIONS_ARCHIVE).parquet(f"{out}/predictions").select(
        "output", "metadata_version", "timestamp", "segment_id")
