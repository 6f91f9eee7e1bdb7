"""Score feature messages as they arrive.

Stateless: each feature row is checked against the configured version and
model length, joined with the broadcast model and scored on its own.
Predictions and rejects go to separate exactly-once file sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadcast.operators.scoring import predict
from roadcast.plans.tables import Tables
from roadcast.schemas import FEATURES_ARCHIVE
from roadcast.session import new_run_dir
from roadcast.sources.network import Network, load_network
from roadcast.streaming.runner import finish, read_sink, start_to_parquet, table_stream

PREDICTION_COLUMNS = ["output", "metadata_version", "timestamp", "segment_id"]


def stream_predictions(features: DataFrame, net: Network) -> tuple[DataFrame, DataFrame]:
    """(predictions, rejects) of a stream of feature messages."""
    scored, rejects = predict(features, net)
    return (scored.select(*PREDICTION_COLUMNS),
            rejects.select("segment_id", "timestamp", "metadata_version", "reason"))


def run_stream_predictions(features: DataFrame, net: Network, out_dir: str,
                           available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Start scoring into ``{out_dir}/predictions`` and ``{out_dir}/rejects``.

    Returns both running queries.
    """
    scored, rejects = stream_predictions(features, net)
    return tuple(start_to_parquet(rows, f"{out_dir}/{name}", f"{out_dir}/_checkpoints/{name}",
                                  available_now=available_now)
                 for name, rows in (("predictions", scored), ("rejects", rejects)))


def stream_predictions_job(spark: SparkSession, tables_dir: str, version: int = 3) -> DataFrame:
    """Predictions of the feature archive read as a stream."""
    net = load_network(Tables(spark, tables_dir).network, version)
    out = new_run_dir(spark, "stream-predictions")
    features = table_stream(spark, tables_dir, "feature_archive", FEATURES_ARCHIVE)
    finish(*run_stream_predictions(features, net, out, available_now=True))
    return read_sink(spark, f"{out}/predictions").select(*PREDICTION_COLUMNS).withColumn(
        "output", F.col("output").cast("double"))
