"""Document quality score: kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics of a text.  Each partition sums its part of the normal equations, so
only matrices of a fixed size travel, and the ridge solution is calibrated to a
probability with isotonic regression on rows that the fit has not seen.

Defined results: null and empty texts are scored like any other, from zero
counts; repeated rows get equal scores; without labels of both classes every
score is the share of good labels, or 0.5 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.corpus import in_sample, is_held_out, is_learnable, read_table
from roadcast.llm.statistics import count_texts, profile
from roadcast.session import work_dir

FEATURES = 256
KERNEL_WIDTH = 4.0
TIE_BREAK = 0.01


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray      # calibration curve: raw score -> probability
    probabilities: np.ndarray

    def features(self, profiles: np.ndarray) -> np.ndarray:
        x = np.clip((profiles - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(x), 1))])

    def score(self, profiles: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality; the raw score orders ties."""
        raw = self.features(profiles) @ self.weights
        curve = np.interp(raw, self.raw_scores, self.probabilities)
        return (1 - TIE_BREAK) * curve + TIE_BREAK * np.clip((raw + 1) / 3, 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted non-decreasing least-squares fit (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([float(value), float(weight), 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            u[0], u[1], u[2] = (u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = profile(count_texts(batch.column("text").to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("fold"), batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))],
            names=["fold", "label", "profile"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("profile").to_pylist(), float)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 60_000,
          ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on labelled documents outside the held-out third.

    ``max_rows`` bounds the sample of labelled rows (chosen by a hash of the
    id).  Half of it fits the regression, the other half the calibration.
    """
    spark = docs.sparkSession
    work_dir(spark)
    known = labels.where(is_learnable(F.col("doc_id")) & F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("double").alias("label"))
    total = max(known.count(), 1)
    picked = known.where(in_sample(F.col("doc_id"), F.lit(total), max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select((F.crc32(F.col("doc_id").cast("string")) % 3).cast("int").alias("fold"), "label", "text")
            .mapInArrow(_profiles, "fold int, label double, profile array<double>").checkpoint())

    dims = len(profile(count_texts([""]))[0])
    moments = rows.agg(*(f(F.col("profile")[i]) for i in range(dims) for f in (F.avg, F.stddev_pop)),
                       F.avg("label")).first()
    mean = np.array([x or 0.0 for x in moments[0:-1:2]])
    scale = np.array([x or 1.0 for x in moments[1:-1:2]])
    random = np.random.default_rng(seed)
    model = QualityModel(mean, scale, random.normal(size=(dims, FEATURES)) / KERNEL_WIDTH,
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1),
                         np.zeros(1), np.array([0.5 if moments[-1] is None else moments[-1]]))
    if not moments[-1] or moments[-1] == 1:
        return model

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            z = model.features(_matrix(batch))
            left += z.T @ z
            right += z.T @ batch.column("label").to_numpy()
        yield pa.RecordBatch.from_pydict({"sums": [np.vstack([left, right]).tobytes()]})

    sums = sum(np.frombuffer(r["sums"]).reshape(-1, FEATURES + 1) for r in
               rows.where("fold = 0").coalesce(8).mapInArrow(normal_equations, "sums binary").collect())
    left, right = sums[:-1], sums[-1]
    weights = np.linalg.solve(left + ridge * max(left[-1, -1], 1) * np.eye(len(left)), right)

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.round(model.features(_matrix(batch)) @ weights, 2)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("label")], names=["raw", "label"])

    bins = (rows.where("fold = 2").mapInArrow(raw_scores, "raw double, label double").groupBy("raw")
            .agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("raw").toArrow().to_pandas())
    if bins.empty:
        bins.loc[0] = [0.5, 0, 0]
    curve = isotonic((bins["good"] + 0.5) / (bins["n"] + 1), bins["n"] + 1)
    return QualityModel(mean, scale, model.frequencies, model.phases, weights,
                        bins["raw"].to_numpy(float), curve)


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(profile(count_texts(texts.to_pylist()))))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(spark, F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
