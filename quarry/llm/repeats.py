"""Removing long passages that documents with smaller ids hold as well.

Seed and extend.  Every run of ``LENGTH`` words picks one of its shorter seeds, the
one with the smallest hash, so two copies of a run pick the same seed.  Neighbouring
runs mostly share a seed; together they form a stretch around it.

1. Stretches that are equal as a whole are repeats: only the first document keeps them.
2. Where a seed has several different stretches around it, copies agree only partly.
   There each stretch is extended from the seed word by word, to both sides, and
   every run of ``LENGTH`` words on the way is looked up among the others.

Documents never meet in pairs: a seed, stretch or run is compared with the smallest
document id that has it, an aggregate that combines copies before any shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared import written
from quarry.llm.words import Runs, WordHashes, shingles
from quarry.sources.tables import read_table

LENGTH = 50
SEED_WORDS = 10
_AT_ONCE = 1 << 16


def stretches(hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(seed, stretch, start, end)``: runs start to end - 1 share a seed; stretch is the hash of all their words."""
    n = len(hashes) - length + 1
    if n < 1:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    width = min(SEED_WORDS, length)
    seeds = shingles(hashes, width)
    span = length - width + 1  # seeds in a run
    parts = (seeds[i : i + _AT_ONCE + span - 1] for i in range(0, n, _AT_ONCE))
    picked = np.arange(n) + np.concatenate([np.lib.stride_tricks.sliding_window_view(p, span).argmin(axis=1) for p in parts])
    start = np.flatnonzero(np.diff(picked, prepend=-1))
    end = np.append(start[1:], n)
    return seeds[picked[start]], Runs(hashes).of(start, end + length - 1), start, end


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def found_stretches(docs: DataFrame, length: int) -> DataFrame:
    """``(doc, seed, stretch)`` for every stretch of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            docs, seeds, found = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seed, stretch, _, _ = stretches(hashes.of((text or b"").split()), length)
                docs.append(np.full(len(seed), doc, np.int64))
                seeds.append(seed)
                found.append(stretch)
            if docs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(docs)), _signed(np.concatenate(seeds)), _signed(np.concatenate(found))],
                    names=["doc", "seed", "stretch"],
                )

    return docs.select("doc", "text").mapInArrow(run, "doc long, seed long, stretch long")


def extended(docs: DataFrame, length: int) -> DataFrame:
    """``(doc, run)``: hash of every run of words inside the stretches listed in ``open``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc, text, wanted in zip(*(column.to_pylist() for column in batch.columns)):
                words = hashes.of(text.split())
                _, stretch, start, end = stretches(words, length)
                at = np.flatnonzero(within(stretch, wanted, start, end, len(words) - length + 1))
                runs = np.unique(Runs(words).of(at, at + length))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), doc, np.int64)), _signed(runs)], names=["doc", "run"])

    return docs.select("doc", "text", "open").mapInArrow(run, "doc long, run long")


def within(stretch: np.ndarray, wanted: list[int], start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` runs lie in a wanted stretch."""
    change = np.zeros(n + 1, np.int64)
    picked = np.isin(stretch.view(np.int64), np.array(wanted, np.int64))
    change[start[picked]] += 1
    change[end[picked]] -= 1
    return np.cumsum(change)[:n] > 0


def removed_words(words: np.ndarray, whole: list[int] | None, runs: list[int] | None, length: int) -> np.ndarray:
    """Which words go, given the text's repeated stretches and single runs."""
    n = len(words) - length + 1
    gone = np.zeros(len(words), bool)
    if n < 1 or not (whole or runs):
        return gone
    _, stretch, start, end = stretches(words, length)
    repeated = within(stretch, whole or [], start, end, n)
    if runs:
        at = np.arange(n)
        repeated |= np.isin(Runs(words).of(at, at + length).view(np.int64), np.array(runs, np.int64))
    change = np.zeros(len(words) + 1, np.int64)
    change[:n] += repeated
    change[length : length + n] -= repeated
    return np.cumsum(change)[:-1] > 0


def with_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (``doc``, ``text`` as bytes, others) with ``whole`` and ``runs``, the repeated parts by hash.

    A part is repeated if a document with a smaller ``doc`` has it.  Equal ids count as one document.
    """
    found = written(found_stretches(docs, length), "stretches")
    shared = found.groupBy("stretch").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    shared = written(shared.where("first < last").select("stretch", "first"), "shared")
    whole = found.join(shared, "stretch").where("first < doc").groupBy("doc").agg(F.collect_set("stretch").alias("whole"))
    varied = found.groupBy("seed").agg(
        (F.min("stretch") < F.max("stretch")).alias("differ"), (F.min("doc") < F.max("doc")).alias("meet")
    ).where("differ and meet").select("seed")
    opened = found.join(varied, "seed").join(shared, "stretch", "left").where("first is null or first = doc")
    opened = opened.groupBy("doc").agg(F.collect_set("stretch").alias("open"))
    runs = written(extended(docs.select("doc", "text").join(opened, "doc"), length), "runs")
    shared = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    partly = runs.join(shared.select("run", "first"), "run").where("first < doc").groupBy("doc").agg(F.collect_set("run").alias("runs"))
    return docs.join(whole.join(partly, "doc", "full"), "doc", "left")


def keyed(docs: DataFrame) -> DataFrame:
    """Rows packed in ``row``, with ``doc`` (a null id counts as the largest) and ``text`` as bytes."""
    return docs.select(
        F.struct("*").alias("row"),
        F.coalesce(docs["doc_id"].cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        docs["text"].cast("binary").alias("text"),
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The same rows with repeated passages cut out of ``text``; white space around what stays is kept.

    Null and short texts stay as they are, repeated rows with equal ids too.
    A text that is repeated as a whole becomes empty.
    """
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = [
                text if text is None or not (whole or runs) else cut(text, removed_words(hashes.of(text.split()), whole, runs, length))
                for text, whole, runs in zip(*(batch.column(c).to_pylist() for c in ("text", "whole", "runs")))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.binary())], names=["row", "text"])

    rows = with_repeats(keyed(docs), length)
    rows = rows.withColumn("row", F.col("row").dropFields("text")) if len(columns) > 1 else rows
    schema = rows.select("row", "text").schema
    cleaned = rows.select("row", "text", "whole", "runs").mapInArrow(run, schema)
    return cleaned.select(*[F.col("text").cast("string").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns])


def cut(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked in ``gone`` and the white space after them."""
    raw = np.frombuffer(text, np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    begins = ~space & np.append(True, space[:-1])
    word = np.cumsum(begins) - 1
    return raw[~np.append(gone, False)[word]].tobytes() if len(gone) else text


def repeat_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)``: words, those in repeated passages, and a digest of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text, whole, runs in zip(*(batch.column(c).to_pylist() for c in ("text", "whole", "runs"))):
                words = (text or b"").split()
                if whole or runs:
                    gone = removed_words(hashes.of(words), whole, runs, length)
                    kept = [word for word, out in zip(words, gone.tolist()) if not out]
                else:
                    kept = words
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            total, removed, digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    rows = with_repeats(keyed(docs.select("doc_id", "text")).select("row.doc_id", "doc", "text"), length)
    schema = docs.select("doc_id").schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    return rows.select("doc_id", "text", "whole", "runs").mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document its words, the words that an earlier document repeats, and a digest of the others."""
    return repeat_digests(read_table(spark, root, "documents"))
