"""Byte-pair encoding and decoding of whole texts with a given rank table.

A text is cut by the vocabulary's split pattern; each piece starts as single
bytes, and the pair of neighbours with the lowest rank is joined, leftmost
first, until no pair has a rank.  The waiting pairs lie in one bucket per rank.
A two-level bitmap tells the lowest rank in use by finding its first set bit, so a step costs
the same in a word and in a piece of a million bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from quarry.sources.tables import read_table

# The split pattern published with the rank table.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_LEAF_BITS = 512
_KNOWN_PIECES = 1 << 19
_TEXTS_AT_ONCE = 500


class RankQueue:
    """Positions waiting by rank, with the lowest rank found through a bitmap."""

    def __init__(self) -> None:
        self.top = 0
        self.leaves: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def open(self, rank: int) -> list[int]:
        """A new, empty bucket for a rank that has none."""
        leaf, bit = divmod(rank, _LEAF_BITS)
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << bit
        self.top |= 1 << leaf
        bucket = self.buckets[rank] = []
        return bucket

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions from right to left."""
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        rank = leaf * _LEAF_BITS + (bits & -bits).bit_length() - 1
        self.leaves[leaf] = bits & (bits - 1)
        if not self.leaves[leaf]:
            self.top &= self.top - 1
        return rank, sorted(self.buckets.pop(rank), reverse=True)


def join_pairs(pieces: list[bytes], ranks: dict[bytes, int], byte_pairs: np.ndarray) -> list[list[int]]:
    """Token ids of each piece; ``byte_pairs`` holds the rank of any two bytes, -1 if none.

    All pieces lie in one row of bytes and share one queue.  A gap of one byte,
    which never belongs to a token, keeps neighbouring pieces apart.
    """
    row = b"\0" + b"\0".join(pieces) + b"\0"
    gaps = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    ends = np.arange(1, len(row) + 1)
    ends[gaps] = 0
    codes = np.frombuffer(row, np.uint8).astype(np.int64)
    pairs = np.append(byte_pairs[codes[:-1] * 256 + codes[1:]], -1)
    pairs[gaps] = pairs[gaps[1:] - 1] = -1
    end = ends.tolist()  # by a token's first byte; 0 for gaps and for bytes inside a token
    before = list(range(-1, len(row)))
    paired = pairs.tolist()  # rank of the token here with the next one

    queue = RankQueue()
    buckets, look = queue.buckets, ranks.get
    order = np.argsort(pairs, kind="stable")[np.count_nonzero(pairs < 0) :]
    for places in np.split(order, np.flatnonzero(np.diff(pairs[order])) + 1) if len(order) else ():
        queue.open(int(pairs[places[0]])).extend(places.tolist())
    while queue.top:
        rank, waiting = queue.pop()
        lowest = rank
        while waiting:
            first = waiting.pop()
            if paired[first] != rank:
                continue  # stale: the token or its neighbour has changed since
            middle = end[first]
            last = end[middle]
            end[first] = last
            end[middle] = 0
            paired[middle] = -1
            left = before[last] = first
            right = end[last]
            new = paired[first] = look(row[first:right], -1) if right else -1
            while True:  # the pair with the next token, then the one with the token before
                if new >= 0:
                    if new in buckets:
                        buckets[new].append(left)
                    else:
                        queue.open(new).append(left)
                        lowest = min(lowest, new)
                if left != first or not end[before[first]]:
                    break
                left = before[first]
                new = paired[left] = look(row[left:last], -1)
            if lowest < rank and waiting:
                queue.open(rank).extend(waiting)
                break
    out = []
    for i, gap in zip((gaps[:-1] + 1).tolist(), gaps[1:].tolist()):
        ids = []
        while i < gap:
            ids.append(ranks[row[i : end[i]]])
            i = end[i]
        out.append(ids)
    return out


class Codec:
    """Encodes texts and decodes ids; remembers the ids of pieces that it has met."""

    def __init__(self, table: bytes, pattern: str):
        pairs = (line.split() for line in table.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_pairs = np.array([self.ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)])
        self.split = regex.compile(pattern).findall
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[str | None]) -> Iterator[list[int]]:
        """Ids of each text; null counts as empty."""
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            split = [self.split(text) if text else [] for text in texts[start : start + _TEXTS_AT_ONCE]]
            if len(self.known) > _KNOWN_PIECES:
                self.known.clear()
            new = [piece for piece in set(chain.from_iterable(split)) if piece not in self.known]
            raw = [piece.encode() for piece in new]
            whole = {piece: [self.ranks[r]] for piece, r in zip(new, raw) if r in self.ranks}
            self.known |= whole
            rest = [(piece, r) for piece, r in zip(new, raw) if piece not in whole]
            self.known.update(zip((p for p, _ in rest), join_pairs([r for _, r in rest], self.ranks, self.byte_pairs)))
            for pieces in split:
                yield list(chain.from_iterable(map(self.known.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(table: bytes, pattern: str = PATTERN) -> Codec:
    """The codec of a rank table, built once in a worker process."""
    return Codec(table, pattern)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank table in ``folder``, by default the one that TOKENIZER_DIR names.

    It has a fixed size of under 1 MB and travels to the tasks with their code.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, table: bytes, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the text's token ids in ``ids array<int>`` instead of the text.

    A null text counts as empty and gives no ids.  A column named ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "ids")]
    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table, pattern)
        for batch in batches:
            ids = pa.array(list(own.encode(batch.column(text).to_pylist())), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), ids], names=[*kept, "ids"])

    return docs.select(*kept, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, table: bytes) -> DataFrame:
    """``encoded`` with ``bytes binary``, the UTF-8 text, instead of ``ids``; null ids give none."""
    kept = [c for c in encoded.columns if c not in ("ids", "bytes")]
    schema = encoded.select(*kept).schema.add("bytes", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table)
        for batch in batches:
            raw = pa.array([own.decode(ids or []) for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), raw], names=[*kept, "bytes"])

    return encoded.select(*kept, "ids").mapInArrow(run, schema)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of token ids, a digest of them and a digest of what they decode to."""
    return digests(read_table(spark, root, "documents"), read_ranks())


def digests(docs: DataFrame, table: bytes) -> DataFrame:
    """Encode and decode each text in one pass and keep digests: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    ``ids_sha256`` covers the decimal ids joined by one space.  Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table)
        decimal = {rank: b"%d" % rank for rank in own.tokens}
        for batch in batches:
            rows = []
            for ids in own.encode(batch.column(1).to_pylist()):
                joined = b" ".join(map(decimal.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            counts, ids_sha, texts_sha = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(texts_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = docs.select("doc_id").schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return docs.select("doc_id", F.col("text")).mapInArrow(run, schema)
