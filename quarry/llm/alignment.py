"""Aligning the tokens of two tokenizers on the same texts.

Places where tokens of both end cut a text into groups; every first token of a group is
linked with every second one.  How well an id of one vocabulary translates to one of the
other shows in how many documents link the two.

Documents are counted with an inverted index.  A block of documents holds, per linked pair,
compressed bitmaps of documents, one for each binary digit of the number of links in a
document.  Their union tells in how many documents a pair occurs; blocks share no document,
so these counts add up.  The counts then return to the blocks, whose bitmaps say
which documents they belong to.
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
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType
from sentencepiece import SentencePieceProcessor

from quarry.llm.byte_pairs import PATTERN, read_ranks
from quarry.llm.shared import written
from quarry.llm.word_codec import OffsetTable
from quarry.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
BLOCK_ROWS = 4096
BLOCK_LETTERS = 1 << 22
_SPACE = "▁"
_BITMAP = BLOCK_ROWS // 8


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, first: bytes, second: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, first.splitlines())}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        self.second_bytes = [self._bytes(i) for i in range(self.second.get_piece_size())]
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = list(map(len, ranks))
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        most = max(len(self.first_sizes), len(self.second_sizes))
        self.decimals = OffsetTable(b"%d%c" % (i, mark) for i in range(most) for mark in b",|;")

    def _bytes(self, i: int) -> bytes:
        name = self.second.id_to_piece(i)
        return bytes([int(name[1:-1], 16)]) if self.second.is_byte(i) else name.replace(_SPACE, " ").encode()

    def ids(self, text: str | None) -> tuple[list[int], list[int]]:
        """Token ids of a text behind a space; none if it is empty or the second tokenizer changes its bytes."""
        if not text:
            return [], []
        second = self.second.encode(text)
        if b"".join(map(self.second_bytes.__getitem__, second)) != (" " + text).encode():
            return [], []
        return self.first.encode_ordinary(" " + text), second


@lru_cache(maxsize=2)
def aligner(first: bytes, second: bytes) -> Aligner:
    """The aligner of two vocabularies, built once in a worker process."""
    return Aligner(first, second)


class Alignment:
    """The groups of some texts.  Both tokenizers cover the same bytes, so the texts are aligned in one row."""

    def __init__(self, own: Aligner, texts: list[str | None]):
        self.own = own
        ids = [own.ids(text) for text in texts]
        self.first, self.second = (np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*ids))
        ends = np.cumsum(own.first_sizes[self.first]), np.cumsum(own.second_sizes[self.second])
        match = np.searchsorted(ends[1], ends[0])
        last = np.flatnonzero(ends[1][match] == ends[0])
        # Where each group begins among the first and the second tokens, and each text among tokens and groups.
        self.first_edges, self.second_edges = np.append(0, last + 1), np.append(0, match[last] + 1)
        self.n_first, self.n_second = (np.array(list(map(len, side)), np.int64) for side in zip(*ids))
        self.edges = np.searchsorted(self.first_edges, np.cumsum(np.append(0, self.n_first)))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every link as ``first id * 65536 + second id``, and how many links each text has."""
        n_first, n_second = np.diff(self.first_edges), np.diff(self.second_edges)
        sizes = n_first * n_second
        ends = np.cumsum(np.append(0, sizes))
        rank = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        one, other = np.divmod(rank, np.repeat(n_second, sizes))
        one += np.repeat(self.first_edges[:-1], sizes)
        other += np.repeat(self.second_edges[:-1], sizes)
        return self.first[one] << 16 | self.second[other], np.diff(ends[self.edges])

    def written_out(self) -> Iterator[bytes]:
        """The groups of each text: ``a1,a2|b1;a3|b2,b3`` lists the first and second ids of each."""
        n_first, n_second = np.diff(self.first_edges), np.diff(self.second_edges)
        row = np.zeros(len(self.first) + len(self.second), np.int64)
        row[np.arange(len(self.first)) + np.repeat(self.second_edges[:-1], n_first)] = 3 * self.first
        row[np.arange(len(self.second)) + np.repeat(self.first_edges[1:], n_second)] = 3 * self.second
        row[self.first_edges[1:] + self.second_edges[:-1] - 1] += 1
        row[self.first_edges[1:] + self.second_edges[1:] - 1] += 2
        edges = (self.first_edges + self.second_edges)[self.edges].tolist()
        return (self.own.decimals.joined(row[start:end]) for start, end in zip(edges, edges[1:]))


def blocks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in blocks of bounded size, each with the number of its first text."""
    waiting, size = [], 0
    for i, text in enumerate(texts):
        waiting.append(text.as_py())
        size += len(waiting[-1] or "")
        if len(waiting) == BLOCK_ROWS or size >= BLOCK_LETTERS or i == len(texts) - 1:
            yield i + 1 - len(waiting), waiting
            waiting, size = [], 0


def compressed(slots: np.ndarray, places: np.ndarray, n: int) -> pa.BinaryArray:
    """``n`` sets of places in a block: two bytes for each place, or a bitmap of the block where that is shorter.

    ``slots`` tells for each place which set holds it and ascends.
    """
    sizes = np.bincount(slots, minlength=n)
    dense = 2 * sizes >= _BITMAP
    offsets = np.concatenate([[0], np.cumsum(np.where(dense, _BITMAP, 2 * sizes))])
    data = np.zeros(offsets[-1], np.uint8)
    rank = np.arange(len(slots)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    listed = ~dense[slots]
    data.view("<u2")[(offsets[slots] // 2 + rank)[listed]] = places[listed]
    slots, places = slots[~listed], places[~listed]
    np.bitwise_or.at(data, offsets[slots] + places // 8, (128 >> places % 8).astype(np.uint8))
    return pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def totals(sets: list[bytes], weights: np.ndarray) -> np.ndarray:
    """For each place in a block the sum of the weights (rows by set) of the compressed sets that hold it."""
    out = np.zeros((BLOCK_ROWS, weights.shape[1]), np.int64)
    dense = np.fromiter((len(one) == _BITMAP for one in sets), bool, len(sets))
    listed = [one for one in sets if len(one) != _BITMAP]
    places = np.frombuffer(b"".join(listed), "<u2")
    np.add.at(out, places, np.repeat(weights[~dense], [len(one) // 2 for one in listed], axis=0))
    for start in np.flatnonzero(dense):
        out[np.unpackbits(np.frombuffer(sets[start], np.uint8)).astype(bool)] += weights[start]
    return out


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_POSTINGS = {"block": pa.int64(), "pair": pa.int64(), "n_docs": pa.int64(), "digits": pa.list_(pa.binary())}


def postings(block: int, places: np.ndarray, links: np.ndarray) -> dict[str, pa.Array]:
    """The index of a block: per pair, the documents that link it and, by binary digit, how often they do."""
    found, times = np.unique(links * BLOCK_ROWS + places, return_counts=True)
    pair, places = np.divmod(found, BLOCK_ROWS)
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    n_docs = np.diff(first, append=len(pair))
    n_digits = np.frexp(np.maximum.reduceat(times, first).astype(float))[1] if len(first) else first
    base = np.repeat(np.cumsum(n_digits) - n_digits, n_docs)
    digits = range(int(n_digits.max(initial=0)))
    sets = [np.flatnonzero(times >> digit & 1) for digit in digits]
    slots = np.concatenate([base[:0], *(base[held] + digit for digit, held in zip(digits, sets))])
    held = np.concatenate([places[:0], *(places[held] for held in sets)])
    order = np.argsort(slots, kind="stable")
    planes = compressed(slots[order], held[order], int(n_digits.sum()))
    offsets = pa.array(np.concatenate([[0], np.cumsum(n_digits)]), pa.int32())
    return {
        "block": pa.array(np.full(len(first), block), pa.int64()), "pair": pa.array(pair[first], pa.int64()),
        "n_docs": pa.array(n_docs, pa.int64()), "digits": pa.ListArray.from_arrays(offsets, planes),
    }


def indexed(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """One row per document with its alignment, and the index of linked pairs, stored in one table.

    Index rows have ``(block, pair, n_docs, digits)``, document rows the other columns.
    ``row`` numbers the documents; a block's number is that of its first document.
    """
    schema = docs.select("doc_id").schema.add("row", "long")
    for name in _COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("groups_sha256", "string")
    schema = schema.add("block", "long").add("pair", "long").add("n_docs", "long").add("digits", ArrayType(BinaryType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(first, second)
        for batch in batches:
            columns = [("row", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("groups_sha256", pa.string())]
            kinds = pa.schema([batch.schema.field(0), *columns, *_POSTINGS.items()])
            for start, texts in blocks(batch.column(2)):
                found = Alignment(own, texts)
                links, n_links = found.links()
                digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in found.written_out()]
                counts = (found.n_first, found.n_second, np.diff(found.edges), n_links)
                ids, rows = (batch.column(i).slice(start, len(texts)) for i in range(2))
                index = postings(rows[0].as_py(), np.repeat(np.arange(len(texts)), n_links), links)
                for part in ({"doc_id": ids, "row": rows, "groups_sha256": pa.array(digests)} | dict(zip(_COUNTS, map(pa.array, counts))), index):
                    n = len(next(iter(part.values())))
                    yield pa.RecordBatch.from_arrays([part.get(kind.name, pa.nulls(n, kind.type)) for kind in kinds], schema=kinds)

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return written(numbered.mapInArrow(run, schema), "aligned")


def pair_counts(index: DataFrame) -> DataFrame:
    """``(pair, n_docs, best)``: in how many documents a pair is linked, and whether no other pair of its first id is in more."""
    counts = index.where("pair is not null").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    most = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 16)))
    return counts.select("pair", "n_docs", (F.col("n_docs") == most).alias("best"))


def returned(index: DataFrame, counts: DataFrame) -> DataFrame:
    """``(row, n_best, count_sum)``: over a document's links, how many are best and the sum of their pairs' counts."""

    def run(table: pa.Table) -> pa.Table:
        digits = table.column("digits").combine_chunks()
        n_digits = np.diff(digits.offsets.to_numpy())
        weights = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("best", "n_docs")], axis=1)
        digit = np.arange(n_digits.sum()) - np.repeat(np.cumsum(n_digits) - n_digits, n_digits)
        sums = totals(digits.flatten().to_pylist(), np.repeat(weights, n_digits, axis=0) << digit[:, None])
        linked = np.flatnonzero(sums[:, 1])
        rows = table.column("block")[0].as_py() + linked
        return pa.table({"row": rows, "n_best": sums[linked, 0], "count_sum": sums[linked, 1]})

    scored = index.where("pair is not null").select("block", "pair", "digits").join(counts, "pair")
    return scored.groupBy("block").applyInArrow(run, "row long, n_best long, count_sum long")


def aligned_documents(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Per document how its tokens align, and how usual its links are in all documents.

    Columns: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.  Null and
    empty texts, and those whose bytes either tokenizer changes, have zeros and an empty
    digest.  Each row is a document of its own, also if ids or texts repeat.
    """
    index = indexed(docs, first, second)
    sums = returned(index, pair_counts(index))
    return index.where("pair is null").join(sums, "row", "left").select(
        "doc_id", *_COUNTS,
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def aligned_groups(docs: DataFrame, first: bytes, second: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``groups``, the alignment itself: ``a1,a2|b1;a3|b2,b3`` lists the ids of each group.

    It is empty for null and empty texts and those whose bytes get lost.  A column named ``groups`` is replaced.
    """
    kept = [c for c in docs.columns if c != "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(first, second)
        for batch in batches:
            groups = [found.decode() for _, texts in blocks(batch.column(text)) for found in Alignment(own, texts).written_out()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(groups, pa.string())], names=[*kept, "groups"])

    return docs.select(*kept).mapInArrow(run, docs.select(*kept).schema.add("groups", "string"))


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both vocabulary files in ``folder``, by default the one that TOKENIZER_DIR names; a few MB of fixed size."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return read_ranks(folder), file.read()


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary align in each document."""
    return aligned_documents(read_table(spark, root, "documents"), *read_vocabularies())
