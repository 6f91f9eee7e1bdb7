"""Quality rules: fixed limits, then an isolation forest on the rule statistics.

The base rule rejects very short texts and texts made mostly of repeated
passages.  All other documents are judged by an isolation forest: random splits
separate unusual documents after few steps, so a short average path marks an
anomaly.  Every labelled document takes part: one half is dealt over the trees
of the forest, the other half sets the path length below which a document is
rejected.

Defined results: a null text has no words and fails the base rule, as an empty
one does; repeated rows get equal results; without labelled rows of both
classes the forest rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.corpus import is_learnable, read_table
from roadcast.llm.statistics import COUNTS, count_texts, profile
from roadcast.session import work_dir

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
UNUSUAL_SHARE = 0.01
DEPTH = 8
REPORTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICTS = ("doc_id long, " + ", ".join(f"{x} long" for x in REPORTED)
            + ", base_failed boolean, kept boolean, path_length double")


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees of equal depth, stored level by level.

    A branch that ends early keeps sending its rows left; ``lengths`` holds the
    path length of each bottom position.
    """

    columns: np.ndarray     # trees x inner nodes
    limits: np.ndarray      # trees x inner nodes
    lengths: np.ndarray     # trees x bottom positions

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that separate each row from the others, to three decimals."""
        total, all_rows = np.zeros(len(rows)), np.arange(len(rows))
        for columns, limits, lengths in zip(self.columns, self.limits, self.lengths):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(lengths).bit_length() - 1):
                node = 2 * node + 1 + (rows[all_rows, columns[node]] > limits[node])
            total += lengths[node - len(columns)]
        return np.round(total / len(self.columns), 3)


def _expected_depth(n: int) -> float:
    """Average path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_tree(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns, limits and path lengths of one tree: random splits of the rows, in any order."""
    random = np.random.default_rng(seed)
    inner = 2 ** DEPTH - 1
    columns, limits, lengths = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
    open_nodes = [(0, 0, rows, None)]
    while open_nodes:
        node, level, rows, ended = open_nodes.pop()
        spread = np.flatnonzero(np.ptp(rows, axis=0)) if len(rows) > 1 else []
        if ended is None and (level == DEPTH or not len(spread)):
            ended = level + _expected_depth(len(rows))
        if level == DEPTH:
            lengths[node - inner] = ended
            continue
        right = rows[:0]
        if ended is None:
            column = random.choice(spread)
            limit = random.uniform(rows[:, column].min(), rows[:, column].max())
            columns[node], limits[node] = column, limit
            beyond = rows[:, column] > limit
            rows, right = rows[~beyond], rows[beyond]
        open_nodes += [(2 * node + 1, level + 1, rows, ended), (2 * node + 2, level + 1, right, ended)]
    return columns, limits, lengths


def grow_forest(rows: DataFrame, trees: int = 200, rows_per_tree: int = 256, seed: int = 11) -> IsolationForest:
    """A forest over all rows of ``doc_id``, ``good``, ``ratios``, dealt over its trees.

    Few rows are dealt to several trees each, so that every tree gets about
    ``rows_per_tree`` or more.  Bad rows have a small share, without which a
    statistic that is constant in good texts would never be split.
    """
    n = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).first()
    copies = min(trees, -(-trees * rows_per_tree // max(n.good, 1)))
    bad_copies = min(trees, max(1, round(UNUSUAL_SHARE * n.good * copies / max(n.bad, 1))))
    turns = F.sequence(F.lit(1), F.when(F.col("good"), copies).otherwise(bad_copies))
    dealt = rows.select("ratios", F.explode(F.array_distinct(F.transform(
        turns, lambda turn: F.pmod(F.xxhash64("doc_id", turn), F.lit(trees))))).alias("tree"))

    def grow(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        parts = grow_tree(np.array(group.column("ratios").to_pylist()), seed + tree)
        return pa.table({"tree": [tree], **{x: [part] for x, part in zip(("columns", "limits", "lengths"), parts)}})

    grown = dealt.groupBy("tree").applyInArrow(
        grow, "tree long, columns array<long>, limits array<double>, lengths array<double>").orderBy("tree").collect()
    parts = [(t.columns, t.limits, t.lengths) for t in grown] or [grow_tree(np.zeros((1, 1)), seed)]
    return IsolationForest(*(np.array(part) for part in zip(*parts)))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratios of the documents that pass the base rule."""
    for batch in batches:
        counts = count_texts(batch.column("text").to_pylist())
        passed = ~fails_base(counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").filter(pa.array(passed)),
             pa.array(list(rule_ratios(counts[passed])), pa.list_(pa.float64()))], names=["doc_id", "ratios"])


def rule_ratios(counts: np.ndarray) -> np.ndarray:
    """The statistics that the forest sees: all ratios, no document sizes."""
    return profile(counts)[:, 2:]


def fails_base(counts: np.ndarray) -> np.ndarray:
    words = counts[:, COUNTS.index("n_words")]
    repeated = counts[:, COUNTS.index("n_repeat_words")]
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)


def calibrate(lengths: np.ndarray, good: np.ndarray, bad: np.ndarray, most_lost: float = 0.01) -> float:
    """Path length that rejects most bad rows, losing ``most_lost`` good ones.

    ``good`` and ``bad`` count the rows of each path length, in ascending
    order.  Among the limits that keep the other good rows, the one with the
    best balance of found bad and lost good rows wins.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    lost, found = ((np.cumsum(n) - n) / n.sum() for n in (good, bad))
    return float(lengths[np.argmax(np.where(lost <= most_lost, found - lost, -np.inf))])


def train(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float]:
    """Grow the forest and calibrate its threshold on all labelled documents.

    Half of them, chosen by a hash of the id, grow the forest; the others set
    the threshold.
    """
    work_dir(docs.sparkSession)
    known = labels.where(is_learnable(F.col("doc_id")) & F.col("quality").isin(0, 1)).select(
        "doc_id", (F.col("quality") == 1).alias("good"))
    # texts are counted before the join, so that only their ratios are shuffled
    rows = (docs.where(is_learnable(F.col("doc_id"))).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(_judged, "doc_id long, ratios array<double>").join(known, "doc_id").checkpoint())
    grows = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    forest = grow_forest(rows.where(grows))
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = np.array(batch.column("ratios").to_pylist()).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.array(shared.value.path_length(ratios))], names=["good", "length"])

    lengths = (rows.where(~grows).select("good", "ratios").mapInArrow(measure, "good boolean, length double")
               .groupBy("length").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
               .orderBy("length").toArrow())
    return forest, calibrate(*(lengths.column(x).to_numpy() for x in ("length", "good", "bad")))


def apply_rules(docs: DataFrame, forest: IsolationForest, limit: float) -> DataFrame:
    """Counts and verdicts for each row of ``doc_id``, ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast((forest, limit))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, limit = shared.value
        for batch in batches:
            counts = count_texts(batch.column("text").to_pylist())
            failed = fails_base(counts)
            length = forest.path_length(rule_ratios(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(counts[:, COUNTS.index(x)]) for x in REPORTED),
                 pa.array(failed), pa.array(~failed & (length >= limit)), pa.array(length)],
                names=["doc_id", *REPORTED, "base_failed", "kept", "path_length"])

    return docs.select("doc_id", "text").mapInArrow(judge, VERDICTS)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return apply_rules(docs, *train(docs, read_table(spark, tables_dir, "labels")))
