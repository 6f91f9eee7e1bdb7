"""Byte-level BPE encoding and decoding with exact merges in linear time.

A text is cut by the vocabulary's split pattern; each piece is encoded alone.
The bytes of a piece are read as Latin-1 characters, so that an Aho-Corasick
automaton over all tokens finds the longest token at every position.  Encoding
walks left to right, takes the longest token that may follow the one before,
and steps back when none may.  Whether two tokens may stand side by side
(their bytes would merge into just these two) is remembered per pair, and a
position once given up is never tried again.  The result equals that of merging
the lowest-ranked pair again and again.

Defined results: null and empty texts have no tokens; repeated rows get equal
results; very long pieces take time in proportion to their length.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.corpus import read_table


def split_pattern(letters: str, numbers: str, spaces: str) -> str:
    """Contractions, letters, numbers and other signs with one leading space, white space."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
            rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


SPLIT_PATTERN = split_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}")
_any_pieces = regex.compile(SPLIT_PATTERN).findall
#: The same classes within Latin-1, where the standard library is over twice as fast.
_latin_pieces = re.compile(split_pattern("A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\x09-\x0D\x20\x85\xA0")).findall
REMEMBERED_PIECES = 1 << 17
REMEMBERED_COUNTS = 1 << 18
REMEMBERED_PAIRS = 1 << 18
REMEMBERED_LENGTH = 64


def split_text(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _any_pieces(text)
    return _latin_pieces(text)


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and ranks in the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())}


class BytePairEncoder:
    """Encodes and decodes texts by a table of ranked byte sequences."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.may_follow: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}
        self.known_lengths: dict[str, int] = {}
        self.lengths_before: dict[str, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}    # the two tokens merged last
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) > 1:
                halves = self._merged(token, 2)
                if len(halves) != 2 or halves[0] + halves[1] != token:
                    continue                            # merging never builds this token
                self.halves[rank] = ranks[halves[0]], ranks[halves[1]]
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.shorter = {rank: self._shorter(token) for token, rank in ranks.items()}

    def _shorter(self, token: bytes) -> int | None:
        """The longest other token that a token starts with."""
        for size in range(len(token) - 1, 0, -1):
            rank = self.ranks.get(token[:size])
            if rank is not None and (size == 1 or rank in self.halves):
                return rank
        return None

    def _merged(self, raw: bytes, least: int) -> list[bytes]:
        """Merge the lowest-ranked adjacent pairs down to ``least`` parts."""
        parts, none = [raw[i:i + 1] for i in range(len(raw))], np.inf
        while len(parts) > least:
            ranked = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            lowest = min(ranked)
            if lowest == none:
                break
            i = ranked.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives just these two.

        Undoes the merges beside the seam, latest first.  The tokens do not
        stay apart if, at some moment, the two parts then at the seam could
        merge before either of them takes part in its own next merge.
        """
        pair, next_left, next_right, found = left << 32 | right, np.inf, np.inf, None
        while found is None:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            # between equal ranks the leftmost merge goes first
            if joined is not None and joined < next_left and joined <= next_right:
                found = False
            elif left not in self.halves and right not in self.halves:
                found = True
            elif right not in self.halves or left in self.halves and left >= right:
                next_left, left = left, self.halves[left][1]
            else:
                next_right, right = right, self.halves[right][0]
        if len(self.may_follow) >= REMEMBERED_PAIRS:
            self.may_follow.clear()
        self.may_follow[pair] = found
        return found

    def encode_piece(self, raw: bytes) -> list[int]:
        """Tokens of one piece."""
        if raw in self.ranks:
            return [self.ranks[raw]]
        longest = [0] * len(raw)
        for end, (length, rank) in self.automaton.iter(raw.decode("latin-1")):
            longest[end - length + 1] = rank        # longer tokens from here come later
        ids: list[int] = []
        at, rank, given_up = 0, longest[0], set()
        sizes, shorter, known_to_follow = self.sizes, self.shorter, self.may_follow.get
        while True:
            while rank is not None:
                end = at + sizes[rank]
                if end not in given_up:
                    if not ids:
                        break
                    fits = known_to_follow(ids[-1] << 32 | rank)
                    if fits or fits is None and self._compatible(ids[-1], rank):
                        break
                rank = shorter[rank]
            if rank is None:                        # no token fits behind the last one
                given_up.add(at)
                rank = ids.pop()
                at -= sizes[rank]
                rank = shorter[rank]
                continue
            ids.append(rank)
            at = end
            if at == len(raw):
                return ids
            rank = longest[at]

    def _packed(self, piece: str) -> bytes:
        """Tokens of a piece as bytes; keeps two generations of recent pieces."""
        found = self.known.get(piece)
        if found is None:
            found = self.known_before.get(piece)
            if found is None:
                ids = self.encode_piece(piece.encode("utf-8", "surrogatepass"))
                found = pack(f"<{len(ids)}I", *ids)
            if len(piece) <= REMEMBERED_LENGTH:
                if len(self.known) >= REMEMBERED_PIECES:
                    self.known_before, self.known = self.known, {}
                self.known[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._packed, split_text(text)))

    def count(self, text: str) -> int:
        """Number of token ids that ``encode`` gives."""
        total = 0
        for piece, times in Counter(split_text(text)).items():
            found = self.known_lengths.get(piece)
            if found is None:
                found = self.lengths_before.get(piece)
                if found is None:
                    found = len(self.encode_piece(piece.encode("utf-8", "surrogatepass")))
                if len(piece) <= REMEMBERED_LENGTH:
                    if len(self.known_lengths) >= REMEMBERED_COUNTS:
                        self.lengths_before, self.known_lengths = self.known_lengths, {}
                    self.known_lengths[piece] = found
            total += times * found
        return total

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _coder(vocabulary: bytes) -> BytePairEncoder:
    """One encoder per worker process and vocabulary."""
    return BytePairEncoder(parse_ranks(vocabulary))


def encode_texts(docs: DataFrame, vocabulary: Broadcast[bytes]) -> DataFrame:
    """``doc_id`` and ``ids`` (packed little-endian unsigned 32-bit integers) of each text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for batch in batches:
            ids = [coder.encode(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def encoded_lengths(docs: DataFrame, vocabulary: Broadcast[bytes]) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the number of ids that ``encode_texts`` gives each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for batch in batches:
            found = [coder.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found, pa.int64())],
                                             names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def token_bytes(ids: Column, vocabulary: Broadcast[bytes]) -> Column:
    """The bytes that packed token ids stand for."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        coder = _coder(vocabulary.value)
        return pa.array([coder.decode(x.as_py() or b"") for x in packed], pa.binary())

    return decode(ids)


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Send a vocabulary file (a megabyte or so) to all executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes."""
    vocabulary = load_vocabulary(spark, vocabulary_path or default_vocabulary())
    return encode_texts(read_table(spark, tables_dir, "documents"), vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(token_bytes(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
