"""Best-fit packing of documents into training sequences of several lengths.

Documents are dealt evenly over shards of a bounded number of tokens.  A shard
places its pieces from long to short, each into the open sequence that it fills
best.  If none has room, a new sequence is opened; its length is the permitted
one with the least cost for each token that it can expect to hold, given the
pieces still to come.  At the end every sequence shrinks to the shortest
permitted length that holds its contents.

Defined results: a document longer than the longest sequence is cut into full
sequences and a rest, so no token is lost; a document without tokens gives one
row without a sequence; equal lengths are placed in order of id; rows that share
an id are packed separately.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.byte_bpe import default_vocabulary, encoded_lengths, load_vocabulary
from roadcast.llm.corpus import read_table
from roadcast.session import work_dir

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_TOKENS = 4_000_000
PLACEMENT = ("doc_id long, start long, n_tokens long, sequence_id long, "
             "sequence_length int, position int")


def training_cost(length: int) -> float:
    """Relative cost of one sequence: per token, per token pair, and fixed."""
    return 64 + length + length * length / 16384


def pack_lengths(lengths: np.ndarray, permitted: Sequence[int],
                 cost: Callable[[int], float] = training_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and position of each length, and each sequence's length.

    ``lengths`` are in falling order, positive and no longer than the longest
    permitted sequence.
    """
    permitted, costs = sorted(permitted), [cost(x) for x in sorted(permitted)]
    volume = np.append(np.cumsum(lengths[::-1])[::-1], 0)      # tokens from each piece on
    rising = -lengths
    sequence, position = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room: list[tuple[int, int]] = []        # (free tokens, -sequence), ordered
    for i, length in enumerate(lengths.tolist()):
        at = bisect_left(room, (length, -len(used)))
        if at < len(room):
            free, number = room.pop(at)
            number = -number
        else:
            best = np.inf
            for size, price in zip(permitted, costs):
                if size >= length:
                    fitting = max(i + 1, int(np.searchsorted(rising, length - size)))
                    share = price / (length + min(size - length, int(volume[fitting])))
                    if share < best:
                        best, free = share, size
            number = len(used)
            used.append(0)
        sequence[i], position[i] = number, used[number]
        used[number] += length
        if free > length:
            insort(room, (free - length, -number))
    sizes = np.array(permitted)
    return sequence, position, sizes[np.searchsorted(sizes, used)]


def pack_documents(lengths: DataFrame, permitted: Sequence[int] = SEQUENCE_LENGTHS,
                   cost: Callable[[int], float] = training_cost) -> DataFrame:
    """Place each row of ``doc_id``, ``n_tokens`` in a training sequence.

    Returns one row per piece: the document, the piece's first token and length,
    the sequence, its length and the piece's position in it.
    """
    work_dir(lengths.sparkSession)
    longest = max(permitted)
    lengths = lengths.select("doc_id", "n_tokens").checkpoint()
    shards = -(-int(lengths.agg(F.sum("n_tokens")).first()[0] or 1) // SHARD_TOKENS)
    last = F.greatest(F.ceil(F.col("n_tokens") / longest) - 1, F.lit(0))
    pieces = (lengths.select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
              .select("doc_id", (F.col("piece") * longest).alias("start"),
                      F.least(F.col("n_tokens") - F.col("piece") * longest, F.lit(longest)).alias("n_tokens")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = list(batches)               # bounded by SHARD_TOKENS
        if not shard:
            return
        table = pa.Table.from_batches(shard)
        sizes = table.column("n_tokens").to_numpy()
        filled = int((sizes > 0).sum())     # pieces without tokens come last
        sequence, position, found = pack_lengths(sizes[:filled], permitted, cost)
        rest = pa.nulls(len(sizes) - filled, pa.int64())
        first_id = TaskContext.get().partitionId() << 32
        columns = {"sequence_id": sequence + first_id, "sequence_length": found[sequence], "position": position}
        for name, values in columns.items():
            table = table.append_column(name, pa.chunked_array([pa.array(values, pa.int64()), rest]))
        yield from table.cast(pa.schema([
            ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("sequence_id", pa.int64()),
            ("sequence_length", pa.int32()), ("position", pa.int32())])).to_batches()

    return (pieces.repartition(shards).sortWithinPartitions(F.desc("n_tokens"), "doc_id", "start")
            .mapInArrow(place, PLACEMENT))


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Training sequence of every document, by the number of ids that the encoder gives it."""
    vocabulary = load_vocabulary(spark, vocabulary_path or default_vocabulary())
    return pack_documents(encoded_lengths(read_table(spark, tables_dir, "documents"), vocabulary))
