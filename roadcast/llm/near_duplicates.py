"""Near-duplicate documents by bottom-k sketches and exact word-shingle overlap.

Every document becomes a set of two-word shingles.  One hash function orders
all shingles, and the smallest ``SKETCH`` hashes of a set are its sketch.
Documents with equal sets form one class, and only classes are compared:

1. Inverted lists over hashes find candidates.  A single hash of a common phrase
   would list half the corpus, so each list is keyed by the first four hashes of
   the whole set in one of ``LISTS`` different orders.  A pair with the least
   accepted similarity shares such a list with a probability above 0.999999,
   also when one text contains the other.
2. Classes that lists connect form a region.  Within it, the hashes that two
   sketches share bound the estimated similarity of their sets, the part of the
   smallest ``SKETCH`` hashes of the union that is in both, and rule out most pairs.
3. The full sets of the two texts decide about the others.

Defined results: texts without words have no shingles and no links; one word
counts as one shingle; rows that share an id are one document that has all
their links; a null id links with nothing and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from roadcast.llm.components import connected_components
from roadcast.llm.corpus import broadcast_if_small, read_table
from roadcast.session import work_dir

SKETCH = 64
LISTS = 40
HASHES_PER_LIST = 4
LEAST_PERCENT = 80
BLOCK = 500
HAS_CLASS = "n_shingles > 0 and doc_id is not null"
SLICE = 4096                # hashes put in order at a time
LEAST_ESTIMATE = 0.5        # over five standard errors of the estimate below the limit

_ORDERS = np.random.default_rng(17).integers(1, 1 << 63, LISTS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, size: int = 2) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = hashes[:len(words) - size + 1]
    for i in range(1, size):
        total = _mix(total) + hashes[i:len(words) - size + 1 + i]
    return np.unique(_mix(total))


def list_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per order: the first few hashes of a set in that order."""
    first = np.empty((LISTS, 0), np.uint64)
    for start in range(0, len(hashes), SLICE):
        orders = _mix(hashes[None, start:start + SLICE] * _ORDERS[:, None])
        first = np.concatenate([first, orders], axis=1) if start else orders
        if first.shape[1] > HASHES_PER_LIST:
            first = np.partition(first, HASHES_PER_LIST - 1, axis=1)[:, :HASHES_PER_LIST]
    return (_mix(first).sum(axis=1, dtype=np.uint64) ^ _ORDERS).view(np.int64)


def small_set_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys shared by small sets that differ in one shingle: all but one of them."""
    if len(hashes) > 10:
        return np.empty(0, np.int64)
    mixed = _mix(hashes)
    return np.append(mixed.sum(dtype=np.uint64) - mixed, mixed.sum(dtype=np.uint64)).view(np.int64)


def sketch_documents(docs: DataFrame, size: int = 2) -> DataFrame:
    """Number of shingles, a hash of the whole set and the list keys of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), size) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)),
                 pa.array([np.append(list_keys(s), small_set_keys(s)).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "class", "keys"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sketch, "doc_id long, text_hash long, n_shingles long, class long, keys binary")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [np.unique(np.frombuffer(packed.as_py(), np.int64)) for packed in batch.column("keys")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("class").to_numpy(), [len(k) for k in keys])),
             pa.array(np.concatenate([np.empty(0, np.int64), *keys]))], names=["class", "key"])


def link_classes(classes: DataFrame, docs: DataFrame, size: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all classes of similar documents."""
    lists = classes.select("class", "keys").mapInArrow(_listed, "class long, key long")
    heads = lists.groupBy("key").agg(F.min("class").alias("head"))
    candidates = lists.join(heads, "key").where(F.col("class") != F.col("head")).select("head", "class")
    regions = connected_components(candidates).select(
        F.col("node").alias("class"), F.col("component").alias("region"))
    return link_regions(regions, classes, docs, size)


def link_regions(regions: DataFrame, classes: DataFrame, docs: DataFrame, size: int = 2) -> DataFrame:
    """Compare the classes of each region and link those that are similar.

    Sets can only be similar if their sizes are, so a region is cut into bands
    of sizes, each compared with itself and the next one.  Bands are dealt into
    blocks of about ``BLOCK`` classes, and each pair of blocks is one unit of
    work: the largest region spreads over many tasks, and a task returns one
    link for each class instead of all pairs.
    """
    known = regions.join(classes.select("class", "doc_id", "text_hash", "n_shingles"), "class").withColumn(
        "band", F.floor(F.log("n_shingles") / np.log(100 / LEAST_PERCENT)).cast("int"))
    here = known.select("*", F.explode(F.array("band", F.col("band") + 1)).alias("place")).checkpoint()
    blocks = here.groupBy("region", "place").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = (here.join(blocks, ["region", "place"])
             .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("region", "place", "class", "doc_id", "text_hash", "block",
                     (F.col("band") < F.col("place")).alias("guest"),
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(
        broadcast_if_small(here.select("doc_id", "text_hash")), ["doc_id", "text_hash"], "left_semi")
    return (texts.join(dealt, ["doc_id", "text_hash"]).groupBy("region", "place", "low", "high")
            .applyInArrow(_linked_blocks(size), "a long, b long"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    _, found, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1               # elements of a single set cannot be shared
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[times[found] > 1]
    columns = number[found[times[found] > 1]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(columns.max(initial=-1)) + 1, 4096):
        part = (columns >= start) & (columns < start + 4096)
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[rows[part], columns[part] - start] = 1
        shared += holds @ holds.T
    return shared


def _linked_blocks(size: int):
    def link(table: pa.Table) -> pa.Table:
        """The smallest class that each class reaches over links in two blocks."""
        names, blocks, guests = (table.column(c).to_numpy() for c in ("class", "block", "guest"))
        sets = [shingles(t.as_py(), size) for t in table.column("text")]
        allowed = ~(guests[:, None] & guests)
        if blocks.min() != blocks.max():
            allowed &= blocks[:, None] != blocks
        np.fill_diagonal(allowed, False)
        kept = np.minimum([len(s) for s in sets], SKETCH)
        retained = _overlaps([s[:SKETCH] for s in sets])
        # the smallest hashes of the union that both sets hold are among the retained ones
        allowed &= retained >= LEAST_ESTIMATE * np.minimum(kept[:, None] + kept - retained, SKETCH)
        some = np.flatnonzero(allowed.any(axis=1))
        if not len(some):
            return pa.table({"a": names[:0], "b": names[:0]})
        names, sets, allowed = names[some], [sets[i] for i in some], allowed[np.ix_(some, some)]
        counts, shared = np.array([len(s) for s in sets]), _overlaps(sets)
        similar = allowed & (100 * shared >= LEAST_PERCENT * (counts[:, None] + counts - shared))
        lowest, above = names, np.iinfo(np.int64).max
        while True:
            lower = np.minimum(np.where(similar, lowest, above).min(axis=1), lowest)
            if (lower == lowest).all():
                break
            lowest = lower
        linked = lowest < names
        return pa.table({"a": names[linked], "b": lowest[linked]})

    return link


def _similar_classes(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketched rows, their classes, and links between similar classes."""
    work_dir(docs.sparkSession)
    sketched = sketch_documents(docs, size).checkpoint()
    classes = sketched.where(HAS_CLASS).groupBy("class").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("keys").alias("keys"),
        F.first("n_shingles").alias("n_shingles")).select("class", "first.*", "keys", "n_shingles").checkpoint()
    return sketched, classes, link_classes(classes, docs, size)


def _grouped(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with the ``group`` that links put them in."""
    return (classes.join(connected_components(links), F.col("class") == F.col("node"), "left")
            .select("class", "doc_id", "text_hash", F.coalesce("component", "class").alias("group")))


def group_documents(docs: DataFrame, size: int = 2) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id that is reachable over links.
    """
    sketched, classes, links = _similar_classes(docs, size)
    filled = sketched.where(HAS_CLASS)
    same_id = filled.groupBy("doc_id").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b")
    groups = _grouped(classes, links.union(filled.join(same_id, "doc_id").select("a", F.col("class").alias("b"))))
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(smallest, "group").select("class", "component_id")
    return (sketched.join(found, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.expr(HAS_CLASS), F.col("component_id")).alias("component_id"))
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """One row of each group of near-duplicate texts: that with the smallest id.

    Only texts count: different ones that share an id stay, and so do texts
    without words and rows without an id.
    """
    sketched, classes, links = _similar_classes(docs, size)
    groups = _grouped(classes, links).withColumn("first", F.struct("doc_id", "text_hash"))
    chosen = groups.join(groups.groupBy("group").agg(F.min("first").alias("chosen")), "group").select("class", "chosen")
    found = (sketched.where(HAS_CLASS).join(chosen, "class")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.max(F.struct("doc_id", "text_hash") == F.col("chosen")).alias("kept"), F.count("*").alias("n"))
             .checkpoint())

    def among(texts: DataFrame):
        return (docs["doc_id"] == texts["_id"]) & (F.xxhash64(docs["text"]) == texts["_hash"])

    dropped = broadcast_if_small(found.where("not kept").select("_id", "_hash"))
    repeated = broadcast_if_small(found.where("kept and n > 1").select("_id", "_hash"))
    left = docs.join(dropped, among(dropped), "left_anti")
    return left.join(repeated, among(repeated), "left_anti").unionByName(
        left.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_documents(read_table(spark, tables_dir, "documents"))
