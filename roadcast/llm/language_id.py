"""Language identification with multinomial naive Bayes over character n-grams.

Letters are lower-cased, everything else counts as a word boundary, and the
two- and three-character sequences are hashed into a fixed number of buckets.
Bucket counts per language come from one distributed pass over a sample of
labelled documents; the resulting log-probability matrix (buckets x languages)
has a fixed height, so it is broadcast, and documents are scored in numpy.

Defined results: a text that is null or holds no letter gets the language
``und`` with score 0; equal likelihoods resolve to the alphabetically first
language; repeated rows get equal results; without any labelled document every
text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.corpus import in_sample, is_held_out, is_learnable, read_table, slices

BUCKETS = 1 << 16
UNKNOWN = "und"
PREDICTION = "struct<lang_pred:string,score:double>"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray    # languages x buckets, float64
    log_prior: np.ndarray   # languages


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row index and bucket of every two- and three-letter sequence."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "surrogatepass"),
                           np.uint32)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in lowered])
    letters = _letters()[points]
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0           # one boundary after each word
    keep[:-1] |= letters[1:] != 0           # and one before it
    letters, rows = letters[keep], rows[keep]
    if len(letters) < 2:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    pair = letters[:-1] * np.uint32(0x9E3779B1) ^ letters[1:] * np.uint32(0x85EBCA77)
    triple = (pair[:-1] * np.uint32(0xC2B2AE3D) + letters[2:]) * np.uint32(0x27D4EB2F)
    in_pair, in_triple = rows[:-1] == rows[1:], rows[:-2] == rows[2:]
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    where = np.concatenate([rows[:-1][in_pair], rows[:-2][in_triple]])
    hashed = np.concatenate([(pair * np.uint32(0x165667B1))[in_pair], triple[in_triple]])
    return where, (hashed >> shift).astype(np.int32)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Non-zero bucket counts of one partition, by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for start, stop in slices(texts):
            rows, buckets = gram_buckets(texts[start:stop])
            names = sorted(set(langs[start:stop]))
            codes = np.array([names.index(x) for x in langs[start:stop]], np.int64)
            counts = np.bincount(codes[rows] * BUCKETS + buckets, minlength=len(names) * BUCKETS)
            for name, part in zip(names, counts.reshape(-1, BUCKETS)):
                totals[name] = totals.get(name, 0) + part
    for name, part in totals.items():
        used = np.flatnonzero(part)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([name] * len(used), pa.string()),
            "bucket": pa.array(used.astype(np.int32)), "n": pa.array(part[used])})


def train(docs: DataFrame, docs_per_language: int = 20_000,
          smoothing: float = 0.5) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of documents outside the held-out third.

    ``docs_per_language`` bounds the sample of each language (chosen by a hash
    of the document id); rare languages are used whole.
    """
    labelled = docs.where(is_learnable(F.col("doc_id")) & F.col("lang").isNotNull()
                          & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    total = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("lang")]
    counts = (labelled.where(in_sample(F.col("doc_id"), total, docs_per_language))
              .select("lang", "text")
              .mapInArrow(_count_grams, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    matrix = np.full((len(languages), BUCKETS), smoothing)
    matrix[[languages.index(x) for x in counts["lang"]], counts["bucket"].to_numpy(int)] += counts["n"]
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=1, keepdims=True)),
                         np.log(prior / prior.sum()))


def classify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most likely language of each text and its posterior probability."""
    found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    whole = [t or "" for t in texts]
    if not model.languages:
        return found, scores
    for start, stop in slices(whole):
        rows, buckets = gram_buckets(whole[start:stop])
        n = stop - start
        likely = np.stack([np.bincount(rows, row[buckets], n) for row in model.log_prob], axis=1)
        likely = likely + model.log_prior
        best = likely.argmax(axis=1)
        posterior = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
        for i in np.flatnonzero(np.bincount(rows, minlength=n)):
            found[start + i], scores[start + i] = model.languages[best[i]], posterior[i]
    return found, scores


def identify(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct column ``lang_pred``, ``score`` for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        found, scores = classify(texts.to_pylist(), shared.value)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)],
                                          names=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        identify(spark, F.col("text"), train(docs)).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
