"""Prepare a text corpus for training: filter, deduplicate, redact and pack.

``run`` applies the stages in order to the ``documents`` of a folder.  Each
stage reads what its predecessor wrote, so a failed run can be traced to its
stage; all but the last return the columns of ``documents``.  Rows with null
values pass through every stage that has no reason to drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import language_id, near_duplicates, packing, quality_classifier, secret_scan
from roadcast.llm.byte_bpe import default_vocabulary, encoded_lengths, load_vocabulary
from roadcast.llm.corpus import read_table
from roadcast.session import new_run_dir

LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    model = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.quality_score(spark, F.col("text"), model) >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, whose language cannot be told.

    Any other text counts as the most similar labelled language, so texts in
    languages without labelled documents are kept.
    """
    model = language_id.train(docs)
    found = language_id.identify(spark, F.col("text"), model)
    return docs.where(found["lang_pred"] != language_id.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs."""
    return near_duplicates.drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; ``n_chars`` follows the new text."""
    clean = secret_scan.redact_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    vocabulary = load_vocabulary(spark, default_vocabulary())
    return packing.pack_documents(encoded_lengths(docs, vocabulary))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """All stages over the documents of a folder; returns the packed sequences.

    Each stage is written to its own new folder below ``out_dir``, by default a
    fresh one.  Token offsets in the result belong to the redacted texts in
    ``{out_dir}/secrets``, not to those of the original documents.
    """
    folder = out_dir or new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
