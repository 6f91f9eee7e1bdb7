"""Greedy word-piece counts from a linear longest-match automaton.

A word is cut greedily: the longest vocabulary entry that it starts with, then
the longest one that the rest starts with, and so on.  All entries sit in a
trie.  When the next byte has no edge, the failure link leads to the node that
is reached after cutting off the pieces that are certain by now, and a count
stored beside the link says how many pieces these are.  A word's number of
pieces is the sum of such counts along one walk over its bytes; no piece is
ever built, and no byte is read twice.

Words are the pieces of the vocabulary's split pattern, so that leading spaces
belong to their word.  Defined results: null and empty texts have no words and
no pieces; repeated rows get equal results; time is linear in the text, however
long one word is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from roadcast.llm.byte_bpe import SPLIT_PATTERN, default_vocabulary, load_vocabulary, parse_ranks
from roadcast.llm.corpus import read_table

REMEMBERED_WORDS = 1 << 19
REMEMBERED_LENGTH = 64


class LongestMatchCounter:
    """Counts the pieces of greedy longest-match cutting.

    The vocabulary must hold every single byte, so that every word can be cut.
    """

    def __init__(self, entries: Iterable[bytes], pattern: str = SPLIT_PATTERN):
        self.words_of = regex.compile(pattern).findall
        self.known: dict[str, int] = {}
        self.edges: list[dict[int, int]] = [{}]
        whole = {0}                                     # nodes that end an entry
        for entry in entries:
            node = 0
            for byte in entry:
                following = self.edges[node].get(byte)
                if following is None:
                    following = self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                node = following
            whole.add(node)
        self.fail = [0] * len(self.edges)
        self.popped = [0] * len(self.edges)
        level = [(0, byte, child) for byte, child in self.edges[0].items()]
        while level:
            for parent, byte, node in level:
                if node in whole:                       # the entry itself is cut off
                    self.fail[node], self.popped[node] = 0, 1
                else:                                   # cut what the parent would, then go on
                    start, pieces = self.fail[parent], self.popped[parent]
                    self.fail[node], more = self._step(start, byte)
                    self.popped[node] = pieces + more
            level = [(node, byte, child) for _, _, node in level for byte, child in self.edges[node].items()]

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """Node after one more byte, and the pieces cut off on the way."""
        pieces = 0
        while byte not in self.edges[node]:
            pieces += self.popped[node]
            node = self.fail[node]
        return self.edges[node][byte], pieces

    def count_word(self, raw: bytes) -> int:
        """Number of pieces of one word."""
        node = pieces = 0
        edges, fail, popped = self.edges, self.fail, self.popped
        for byte in raw:
            following = edges[node].get(byte)
            while following is None:
                pieces += popped[node]
                node = fail[node]
                following = edges[node].get(byte)
            node = following
        while node:
            pieces += popped[node]
            node = fail[node]
        return pieces

    def count(self, text: str) -> tuple[int, int]:
        """Number of words and of pieces of a text."""
        words = pieces = 0
        for word, times in Counter(self.words_of(text)).items():
            found = self.known.get(word)
            if found is None:
                found = self.count_word(word.encode("utf-8", "surrogatepass"))
                if len(word) <= REMEMBERED_LENGTH:
                    if len(self.known) >= REMEMBERED_WORDS:
                        self.known.clear()
                    self.known[word] = found
            words += times
            pieces += times * found
        return words, pieces


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> LongestMatchCounter:
    """One automaton per worker process and vocabulary."""
    return LongestMatchCounter(parse_ranks(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: Broadcast[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            found = [counter.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([w for w, _ in found], pa.int64()),
                 pa.array([p for _, p in found], pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str,
                          vocabulary_path: str | None = None) -> DataFrame:
    """Word and token count of every document, to plan batches and budgets."""
    vocabulary = load_vocabulary(spark, vocabulary_path or default_vocabulary())
    return count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
