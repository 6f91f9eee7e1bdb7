"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_RANGE = 1 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table of a folder, stored as ``{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def is_learnable(doc_id: Column) -> Column:
    """True for documents with an id outside the held-out third."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 != 1, F.lit(False))


def in_sample(doc_id: Column, total: Column, wanted: int) -> Column:
    """Keep about ``wanted`` of ``total`` rows, chosen by a hash of the id."""
    share = F.ceil(F.lit(float(wanted * HASH_RANGE)) / total)
    return F.pmod(F.xxhash64(doc_id), F.lit(HASH_RANGE)) < share


def broadcast_if_small(rows: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if a count proves it small.

    A larger one is left as it is and meets the other side in a shuffled join.
    """
    return F.broadcast(rows) if rows.count() <= most_rows else rows


def slices(texts: Sequence[str], characters: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive (start, stop) ranges of about ``characters`` each.

    Bounds the working arrays of vectorised operators; a text longer than the
    limit gets a range of its own and is never cut.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)
