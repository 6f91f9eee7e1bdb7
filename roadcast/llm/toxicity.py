"""Toxicity score from two class-conditional Kneser-Ney word models.

One model describes toxic texts, the other ordinary ones.  Both have two
orders: a word after the word before it, and the word alone.  Following Kneser
and Ney, the weight of a gram in a class is the number of different words it
follows there, not how often it occurs, so a passage that is copied a thousand
times counts once.  A fixed discount is taken from each weight and goes to the
next lower order, and from single words to a backoff distribution that both
classes share and that counts all documents; a rare expression therefore speaks
for neither class.

A text is scored by its most toxic passage: the largest difference of the two
log-likelihoods, normalised by length, over every run of a few words.  A
logistic curve, fitted on texts that the word models have not seen, turns it
into a probability.  Only grams that some class keeps weight for are broadcast,
which the sample of labelled documents bounds; for all others the two models
differ by a constant, however large the vocabulary is.

Defined results: null, empty and letterless texts have difference 0; repeated
rows get equal scores; without labels of both classes every score is the share
of toxic labels, or 0 without any label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from roadcast.llm.corpus import in_sample, is_held_out, is_learnable, read_table, slices
from roadcast.session import work_dir

WORD_BITS, BEFORE_BITS = 40, 22      # of a word's hash; and of that of the word before it
PASSAGE_WORDS = 3
WORD_DISCOUNT, PAIR_DISCOUNT = 3, 20
PARTS = 8
TOXIC_FROM = 0.7

_words = regex.compile(r"\p{L}+").findall


@dataclass(frozen=True)
class ToxicityModel:
    """Differences log P(word | toxic) - log P(word | ordinary); the last of each array is that of all others."""

    words: np.ndarray           # sorted hashes of the words in some gram that speaks for a class
    word_ratio: np.ndarray      # the difference for each word alone
    context_ratio: np.ndarray   # what each word adds to that of the next one
    pairs: np.ndarray           # sorted pairs of positions in ``words``, first * len(words) + second
    pair_ratio: np.ndarray      # the difference for the second word of each pair
    slope: float = 0.0
    offset: float = 0.0

    def difference(self, text: str | None) -> float:
        """Largest mean log-ratio over runs of ``PASSAGE_WORDS`` words, or over a shorter text."""
        found = word_hashes(text)
        if not len(found):
            return 0.0
        at = _positions(self.words, found)
        ratios = self.word_ratio[at].astype(float)
        ratios[1:] += self.context_ratio[at[:-1]]
        pair = _positions(self.pairs, at[:-1] * len(self.words) + at[1:])
        known = pair < len(self.pairs) - 1
        ratios[1:][known] = self.pair_ratio[pair[known]]
        sums = np.concatenate([[0.0], np.cumsum(ratios)])
        size = min(PASSAGE_WORDS, len(found))
        return float((sums[size:] - sums[:-size]).max()) / size

    def score(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.offset, -50, 50)))


NONE = np.array([-1])                   # ends every sorted list; no hash or pair is negative


def _positions(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` stand in ``values``, which end with ``NONE``: the place of all that are missing."""
    at = np.searchsorted(values[:-1], wanted)
    return np.where(values[at] == wanted, at, len(values) - 1)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word, in order and without regard to case."""
    found = np.fromiter(map(xxh3_64_intdigest, _words((text or "").lower())), np.uint64)
    return (found >> np.uint64(64 - WORD_BITS)).view(np.int64)


def _followed_grams(contexts: np.ndarray | None):
    """Distinct grams with their class, the word before them and the parts of the rows that hold them.

    Single words have context 0; pairs are those whose first word is in ``contexts``.
    These rows are most of what a model writes to disk, so they are packed into two
    numbers and sorted, which compresses well; ``_unpacked`` has the columns.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, parts, texts = (batch.column(c).to_pylist() for c in ("label", "part", "text"))
            for start, stop in slices([text or "" for text in texts], 1 << 23):
                found = [np.empty((4, 0), np.int64)]
                for label, part, text in zip(labels[start:stop], parts[start:stop], texts[start:stop]):
                    words = np.concatenate([[0, 0], word_hashes(text)])
                    if contexts is None:
                        grams = np.stack([np.zeros(len(words) - 2, np.int64), words[2:], words[1:-1]])
                    else:
                        grams = np.stack([words[2:-1], words[3:], words[1:-2]])
                        grams = grams[:, _positions(contexts, grams[0]) < len(contexts) - 1]
                    before = (label << BEFORE_BITS) | (grams[2] >> (WORD_BITS - BEFORE_BITS))
                    found.append(np.stack([*grams[:2], before, np.full(len(before), 1 << part)]))
                context, word, before, held = np.concatenate(found, axis=1)
                if not len(word):
                    continue
                followed = (word << (BEFORE_BITS + 1)) | before
                order = np.lexsort((followed, context))
                context, followed = context[order], followed[order]
                first = np.flatnonzero(np.diff(context, prepend=-1) | np.diff(followed, prepend=-1))
                followed = followed[first]
                shared = (context[first] << PARTS) | np.bitwise_or.reduceat(held[order], first)
                order = np.lexsort((followed, shared))
                yield pa.RecordBatch.from_pydict({"word_before": pa.array(followed[order]),
                                                  "context_parts": pa.array(shared[order])})

    return follow


def _unpacked() -> dict[str, Column]:
    """Columns of the rows that ``_followed_grams`` makes."""
    return {"context": F.shiftright("context_parts", PARTS),
            "word": F.shiftright("word_before", BEFORE_BITS + 1),
            "before": F.col("word_before").bitwiseAND(F.lit((1 << (BEFORE_BITS + 1)) - 1)).cast("int"),
            "parts": F.col("context_parts").bitwiseAND(F.lit((1 << PARTS) - 1)).cast("int")}


def backoff_counts(docs: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Tells in how many documents each of some sorted words occurs.

    The words end with ``NONE``, which gets the sum for all other words.
    """
    def count(words: np.ndarray) -> np.ndarray:
        def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [np.unique(word_hashes(text.as_py())) for text in batch.column("text")]
                at = _positions(words, np.concatenate([np.empty(0, np.int64), *found]))
                counts = np.bincount(at, minlength=len(words))
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"at": pa.array(at), "n": pa.array(counts[at])})

        found = (docs.select("text").mapInArrow(occurrences, "at long, n long")
                 .groupBy("at").agg(F.sum("n").alias("n")).toArrow())
        counts = np.zeros(len(words), np.int64)
        counts[found.column("at").to_numpy()] = found.column("n").to_numpy()
        return counts

    return count


def count_followed(rows: DataFrame, discount: int, contexts: np.ndarray | None = None) -> DataFrame:
    """How many words each gram of labelled ``rows`` follows, by class.

    Column ``n_i`` leaves out part ``i`` of the rows, and the last one nothing.
    Grams that the discount takes all weight from are added up for each context,
    in a row without a word.
    """
    masks = [~(1 << part) for part in range(PARTS)] + [-1]
    names = [f"n_{i}" for i in range(len(masks))]
    gram = _unpacked()
    counts = (rows.select("label", "part", "text")
              .mapInArrow(_followed_grams(contexts), "word_before long, context_parts long")
              .repartition(gram["context"], gram["word"])       # serves both of the next steps
              .select(*(column.alias(name) for name, column in gram.items()))
              .groupBy("context", "word", "before").agg(F.bit_or("parts").alias("parts"))
              .groupBy("context", "word", F.shiftright("before", BEFORE_BITS).alias("label"))
              .agg(*(F.count_if(F.col("parts").bitwiseAND(F.lit(mask)) != 0).alias(name)
                     for name, mask in zip(names, masks))))
    return (counts.groupBy("context", "label", F.when(F.col(names[-1]) > discount, F.col("word")).alias("word"))
            .agg(*(F.sum(name).alias(name) for name in names)).checkpoint())


def learn_models(frequencies: Callable[[np.ndarray], np.ndarray], rows: DataFrame) -> list[ToxicityModel]:
    """Models without each ``part`` of the labelled ``rows`` in turn, and last the one from all.

    ``frequencies`` are the backoff counts of all documents.
    """
    names = [f"n_{i}" for i in range(PARTS + 1)]
    single = count_followed(rows, WORD_DISCOUNT)
    # a pair follows no more words than its first word does
    frequent = single.where(F.col("word").isNotNull() & (F.col(names[-1]) > PAIR_DISCOUNT)).select("word").distinct()
    contexts = np.append(np.sort(frequent.toArrow().column("word").to_numpy()), NONE)
    counts = single.union(count_followed(rows, PAIR_DISCOUNT, contexts))
    discount = F.when(F.col("context") == 0, WORD_DISCOUNT).otherwise(PAIR_DISCOUNT)

    def by_class(column: Column, label: int) -> Column:
        return F.sum(F.when(F.col("label") == label, column).otherwise(0))

    def weight(name: str) -> Column:
        return F.when(F.col("word").isNotNull(), F.greatest(F.col(name) - discount, F.lit(0))).otherwise(0)

    weights = [by_class(weight(n), label).alias(f"{n}_{label}") for n in names for label in (0, 1)]
    kept = counts.where("word is not null").groupBy("context", "word").agg(*weights)
    grams = kept.toArrow().to_pandas().sort_values(["context", "word"])
    # only words in some gram are told apart: the whole vocabulary would have to be shuffled
    words = np.append(np.unique(grams["word"].to_numpy(np.int64)), NONE)
    occurring = frequencies(words)
    grams["n"] = occurring[_positions(words, grams["word"].to_numpy())]
    after = counts.groupBy("context").agg(
        F.max(weight(names[-1])).alias("most"),
        *(by_class(F.col(n), label).alias(f"{n}_{label}") for n in names for label in (0, 1)),
        *(by_class(weight(n), label).alias(f"kept_{n}_{label}") for n in names for label in (0, 1)))
    totals = after.where("most > 0 or context = 0").toArrow().to_pandas().sort_values("context")
    return [_model(grams, totals, name, max(occurring.sum(), 1)) for name in names]


def _model(grams: pd.DataFrame, contexts: pd.DataFrame, name: str, everywhere: int) -> ToxicityModel:
    """The model from one column of counts; see ``learn_models``."""
    words = np.append(np.unique(np.concatenate([grams["word"], contexts["context"]]).astype(np.int64)), NONE)
    single, paired = grams[grams["context"] == 0], grams[grams["context"] != 0]
    after = contexts[contexts["context"] != 0]
    shared = np.ones(len(words))        # cancels out for words without a weight
    shared[_positions(words, grams["word"].to_numpy())] = grams["n"] / everywhere
    first, second = (_positions(words, paired[c].to_numpy()) for c in ("context", "word"))
    alone, passed_on, together = [], [], []
    for label in (0, 1):
        column = f"{name}_{label}"
        total = max(contexts.loc[contexts["context"] == 0, column].sum(), 1)
        own = np.zeros(len(words))
        own[_positions(words, single["word"].to_numpy())] = single[column]
        alone.append(own / total + max(total - own.sum(), 1) / total * shared)
        totals, free = np.ones(len(words)), np.ones(len(words))
        at = _positions(words, after["context"].to_numpy())
        totals[at] = np.maximum(after[column], 1)
        free[at] = 1 - after[f"kept_{column}"] / totals[at]
        passed_on.append(free)
        together.append(paired[column].to_numpy() / totals[first] + free[first] * alone[-1][second])
    pairs = first * len(words) + second
    order = np.argsort(pairs)

    def ratio(likely: list[np.ndarray]) -> np.ndarray:
        return np.log(likely[1] / likely[0]).astype(np.float32)

    return ToxicityModel(words, ratio(alone), ratio(passed_on), np.append(pairs[order], NONE),
                         np.append(ratio(together)[order], np.float32(0)))


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method."""
    center, scale = x.mean(), x.std() or 1.0
    z = np.stack([(x - center) / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        slope = z.T @ (p - y) + penalty * w * [1, 0]
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag([penalty, 1e-9])
        w = w - np.linalg.solve(curve, slope)
    return w[0] / scale, w[1] - w[0] * center / scale


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 200_000) -> ToxicityModel:
    """Fit on labelled documents outside the held-out third.

    ``max_rows`` bounds the sample of labelled rows (chosen by a hash of the
    id); the shared backoff counts cover every document.
    """
    known = labels.where(is_learnable(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("long").alias("label"))
    sizes = known.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not sizes["toxic"] or sizes["toxic"] == sizes["n"]:
        return ToxicityModel(NONE, np.zeros(1), np.zeros(1), NONE, np.zeros(1), 0.0, 50.0 if sizes["toxic"] else -50.0)
    work_dir(docs.sparkSession)
    picked = known.where(in_sample(F.col("doc_id"), F.lit(sizes["n"]), max_rows)).withColumn(
        "part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(PARTS)))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "text", "part")
    *partial, model = learn_models(backoff_counts(docs), rows)
    shared = docs.sparkSession.sparkContext.broadcast(partial)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value[part].difference(text.as_py())
                     for part, text in zip(batch.column("part").to_pylist(), batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.float64())],
                                             names=["label", "difference"])

    sample = rows.mapInArrow(differences, "label long, difference double").toArrow().to_pandas()
    slope, offset = fit_curve(sample["difference"].to_numpy(), sample["label"].to_numpy())
    return replace(model, slope=slope, offset=offset)


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        return pa.array(model.score(np.array(
            [model.difference(t.as_py()) for t in texts], float)))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                       toxicity_score(spark, F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
