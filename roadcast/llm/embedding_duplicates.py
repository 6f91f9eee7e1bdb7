"""Near-duplicate embeddings through a pivot-permutation index.

A few hundred reference vectors (pivots) are drawn from a bounded sample.  Each
vector is described by its nearest pivots in order; close vectors see nearly
the same ones.  An inverted list per label and pivot holds the vectors that
have the pivot among their nearest, and two vectors become a candidate pair if
they share at least ``LEAST_SHARED`` pivots.  Their cosine in double precision
decides.

Equal vectors of one label are compared once, as one class with a weight.  Long
lists are dealt into blocks, every pair of blocks is one unit of work, and a
unit returns link counts and one group label per vector instead of pairs.

Defined results: vectors that are null, zero or hold null or non-finite
components, and rows with a null label, link with nothing and are kept; so do
vectors of different lengths among each other.  Rows that share an id count as
one vector that has all their links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.components import connected_components
from roadcast.llm.corpus import in_sample, read_table
from roadcast.session import work_dir

LEAST_COSINE = 0.93
PIVOTS = 256
NEAREST = 12
LEAST_SHARED = 2
BLOCK = 1000


def _usable(embedding: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(classes: DataFrame, pivots: int = PIVOTS, seed: int = 3) -> dict[int, np.ndarray]:
    """Reference vectors for each vector length, from a sample of about four times as many."""
    total = max(classes.count(), 1)
    sample = (classes.where(in_sample(F.col("class"), F.lit(total), 4 * pivots))
              .select("class", "embedding").toArrow().sort_by("class"))
    found: dict[int, list] = {}
    for vector in sample.column("embedding").to_pylist():
        found.setdefault(len(vector), []).append(vector)
    random = np.random.default_rng(seed)
    return {size: _unit(np.array(rows, float)[random.permutation(len(rows))[:pivots]])
            for size, rows in found.items()}


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray | None) -> np.ndarray:
    """Numbers of the nearest pivots of each unit vector, nearest first."""
    if pivots is None:
        return np.zeros((len(vectors), 1), np.int32)
    near = min(NEAREST, len(pivots))
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :near].astype(np.int32)


def index_vectors(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add ``near``, the ordered nearest pivots, to each class."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def describe(embeddings: pa.Array) -> pa.Array:
        rows: list = [None] * len(embeddings)
        sizes = np.array([len(e) for e in embeddings])
        for size in np.unique(sizes):
            where = np.flatnonzero(sizes == size)
            vectors = _unit(np.array(embeddings.take(pa.array(where)).to_pylist(), float))
            for i, near in zip(where, nearest_pivots(vectors, shared.value.get(int(size)))):
                rows[i] = near
        return pa.array(rows, pa.list_(pa.int32()))

    return classes.withColumn("near", describe("embedding"))


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links of one pair of blocks that belong to this list.

    A pair that shares several pivots meets in several lists and counts only
    in that of its lowest shared pivot.
    """
    names, weights, blocks = (table.column(c).to_numpy() for c in ("class", "weight", "block"))
    near = np.array(table.column("near").to_pylist(), np.int32)
    pivot = table.column("pivot")[0].as_py()
    vectors = _unit(np.array(table.column("embedding").to_pylist(), float))
    has = np.zeros((len(names), near.max() + 1), np.float32)
    has[np.arange(len(names))[:, None], near] = 1
    own = has @ has.T >= min(LEAST_SHARED, near.shape[1])
    own &= has[:, :pivot] @ has[:, :pivot].T == 0
    linked = own & (vectors @ vectors.T >= LEAST_COSINE)
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks
    np.fill_diagonal(linked, False)
    links = linked @ weights
    lowest = np.where(linked, names, names[:, None]).min(axis=1, initial=np.iinfo(np.int64).max)
    lowest = np.minimum(lowest, names)
    while True:     # spread the smallest name over the block's links
        lower = np.minimum(np.where(linked, lowest, np.iinfo(np.int64).max).min(axis=1), lowest)
        if (lower == lowest).all():
            break
        lowest = lower
    some = links > 0
    return pa.table({"class": names[some], "root": lowest[some], "links": links[some]})


def link_vectors(indexed: DataFrame) -> DataFrame:
    """``class``, ``root`` (a class of the same group) and ``links`` by list and block."""
    listed = indexed.withColumn("pivot", F.explode("near")).withColumn("size", F.size("embedding"))
    place = ["label", "size", "pivot"]
    blocks = listed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                        F.count("*").alias("n")).where("n > 1").drop("n")
    dealt = (listed.join(blocks, place)
             .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.select(*place, "class", "weight", "near", "embedding", "block",
                         F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .groupBy(*place, "low", "high").applyInArrow(_compare_blocks, "class long, root long, links long"))


def group_embeddings(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row."""
    work_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("embedding"))
    whole = F.when(usable, F.xxhash64("label", F.transform("embedding", lambda x: x + F.lit(0.0))))
    rows = rows.withColumn("class", whole).checkpoint()
    filled = rows.where("class is not null")
    classes = filled.groupBy("class").agg(
        F.count_distinct("vec_id").alias("weight"), F.min("vec_id").alias("first"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding")).checkpoint()
    found = link_vectors(index_vectors(classes, choose_pivots(classes))).checkpoint()
    same_id = filled.groupBy("vec_id").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b")
    links = found.select("root", "class").union(filled.join(same_id, "vec_id").select("a", "class"))
    groups = (classes.select("class", "first", "weight")
              .join(connected_components(links), F.col("class") == F.col("node"), "left")
              .withColumn("group", F.coalesce("component", "class")))
    judged = (groups.join(groups.groupBy("group").agg(F.min("first").alias("component_id")), "group")
              .join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
              .select("class", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    return rows.select("vec_id", "class").join(judged, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group and link count of every embedding."""
    return group_embeddings(read_table(spark, tables_dir, "embeddings"))
