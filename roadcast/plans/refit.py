"""Refit the linear speed model on archived feature vectors.

An example pairs a segment's vector with the segment's speed one horizon later.
Each partition sums its part of the normal equations, so only one small matrix
per partition is shuffled, however long the archive is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.plans.tables import Tables
from roadcast.schemas import NETWORK_DOC, NETWORK_TABLE
from roadcast.session import new_run_dir
from roadcast.sources.network import load_network
from roadcast.sources.sinks import append_table, create_table

N_SLOTS = 55
SPEED_SLOT = 7


def training_pairs(features: DataFrame, version: int, horizon: int) -> DataFrame:
    """``inputs`` and ``target``: each vector with its segment's speed ``horizon`` seconds later."""
    finite = F.forall("coefficients", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = (features.where((F.col("metadata_version") == version) & (F.size("coefficients") == N_SLOTS) & finite)
            .select("segment_id", "timestamp", "coefficients").distinct())
    later = used.select("segment_id", (F.col("timestamp") - horizon).alias("timestamp"),
                        F.get("coefficients", SPEED_SLOT).alias("target"))
    return used.join(later, ["segment_id", "timestamp"]).select(F.col("coefficients").alias("inputs"), "target")


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of all products of two inputs, and of inputs with the target."""
    total = np.zeros((N_SLOTS, N_SLOTS + 1))
    for batch in batches:
        x = batch.column("inputs").flatten().to_numpy().reshape(-1, N_SLOTS)
        total += x.T @ np.column_stack([x, batch.column("target").to_numpy()])
    row, column = np.indices(total.shape, np.int32).reshape(2, -1)
    yield pa.RecordBatch.from_pydict({"row": row, "column": column, "total": total.ravel()})


def fit_weights(pairs: DataFrame) -> np.ndarray:
    """Least-squares weights; slots that never vary together get the smallest ones."""
    sums = np.zeros((N_SLOTS, N_SLOTS + 1))
    for r in (pairs.mapInArrow(_products, "row int, column int, total double")
              .groupBy("row", "column").agg(F.sum("total").alias("total")).collect()):
        sums[r["row"], r["column"]] = r["total"]
    scale = np.sqrt(np.maximum(np.diag(sums), 1e-12))
    scaled = sums[:, :-1] / np.outer(scale, scale)
    return np.linalg.lstsq(scaled, sums[:, -1] / scale, rcond=1e-10)[0] / scale


def publish_model(road_network: DataFrame, version: int, weights: np.ndarray, table: str) -> None:
    """Append a network version with the segments of ``version`` and new weights.

    It gets the first number above all versions in use.
    """
    unused = road_network.agg(F.max("version")).first()[0] + 1
    document = F.from_json("data", NETWORK_DOC).withField("model", F.array(*(F.lit(float(w)) for w in weights)))
    append_table(road_network.where(F.col("version") == version).select(
        F.lit(unused).alias("version"), F.to_json(document).alias("data")), table)


def refit_speed_model(spark: SparkSession, tables_dir: str, version: int = 3, horizon: int = 900) -> DataFrame:
    """Refitted weight of each vector slot, published as a new network version."""
    tables = Tables(spark, tables_dir)
    load_network(tables.network, version)           # fails unless the version has one document
    weights = fit_weights(training_pairs(tables.features, version, horizon))
    published = new_run_dir(spark, "road-network")
    create_table(spark, published, NETWORK_TABLE)
    publish_model(tables.network, version, weights, published)
    return spark.read.schema(NETWORK_TABLE).parquet(published).select(
        F.posexplode(F.from_json("data", NETWORK_DOC)["model"]).alias("slot", "weight"))
