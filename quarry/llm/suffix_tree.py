"""Scoring texts with a probabilistic suffix tree.

The tree predicts a text byte by byte, after ASCII capitals are lowered and white
space is reduced to one space.  A node is a context of up to ``DEPTH`` bytes.  It is
kept only if the bytes that follow it diverge enough from those that follow its
shorter suffix.  A prediction starts from the longest kept suffix of what precedes,
across word boundaries.  Each node's distribution is smoothed with that of its suffix.
The probability of a whole word joins the tree's with the word's own discounted count.

The tree and the word counts are tables that grow with the input.  Texts are scored in
parts of bounded size, and each part gets only the entries that occur in it, by a join.

Beside it stands a plain word-frequency model with exact counts of all words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shared import written
from quarry.llm.words import WordHashes
from quarry.sources.tables import read_table

DEPTH = 5
END = b"\n"  # ends a text; never part of a word
LEAST_DIVERGENCE = 20.0  # count times Kullback-Leibler divergence, in nats
TREE_SHARE = 0.7  # weight of the tree beside words' own counts
DISCOUNT = 0.6  # what each known word's count gives up to the tree as well
PRIOR = 2.0  # weight of the suffix's distribution, in observations
_PART_BYTES = 1 << 26  # of text in a part on average; none has more than twice as much
_PIECE_BYTES = 1 << 22


def normal(text: bytes | None) -> list[bytes]:
    """Words of a text with ASCII capitals lowered."""
    return (text or b"").lower().split()


def merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes with their counts added up."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def runs(texts: list[list[bytes]]) -> np.ndarray:
    """For every byte of some texts, the byte and the ``DEPTH`` bytes before it in one number."""
    lines = [b" ".join([*found, END]) for found in texts]
    raw = np.frombuffer(b"".join([END * DEPTH + line for line in lines]), np.uint8).astype(np.int64)
    codes = raw.copy()
    for k in range(1, DEPTH + 1):
        codes[k:] |= raw[:-k] << 8 * k
    sizes = np.full((len(lines), 2), DEPTH)
    sizes[:, 1] = list(map(len, lines))
    return codes[np.tile([False, True], len(lines)).repeat(sizes.ravel())]


def pieces(rows: Iterable[tuple[bool, bytes | None]]) -> Iterator[list[tuple[bool, list[bytes]]]]:
    """Rows with their texts' words, some megabytes at a time."""
    some, size = [], 0
    for held_out, text in rows:
        some.append((held_out, normal(text)))
        size += len(text or b"")
        if size > _PIECE_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def in_parts(rows: DataFrame) -> DataFrame:
    """``rows`` stored with ``part``, a number shared by neighbouring rows of bounded size.

    Small partitions are joined first: the fewer parts, the fewer entries occur in several of them.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, size = TaskContext.get().partitionId(), 0
        for batch in batches:
            part = np.full(batch.num_rows, task << 32 | size // (2 * _PART_BYTES), np.int64)
            size += batch.nbytes
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=[*batch.schema.names, "part"])

    return written(rows.coalesce(size // _PART_BYTES + 1).mapInArrow(run, rows.select("*", F.lit(0).cast("long").alias("part")).schema), "parts")


def counted(parts: DataFrame) -> DataFrame:
    """``(part, kind, code, n)``: what occurs in a part, and how often in its rows that aren't held out.

    Kind 0 are runs of ``DEPTH`` + 1 bytes, kind 1 words by hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part, group in groupby(rows, key=lambda row: row[0]):
            found, size, words, others = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0, Counter(), {END}
            for some in pieces(row[1:] for row in group):
                for held_out in (False, True):
                    texts = [text for out, text in some if out == held_out]
                    new, times = np.unique(runs(texts), return_counts=True)
                    found.append((new, times * (not held_out)))
                    size += len(new)
                    if size > len(found[0][0]):  # merged each time their number may have doubled
                        found, size = [merged(*map(np.concatenate, zip(*found)))], 0
                    (others if held_out else words).update(chain.from_iterable(texts))
                    words[END] += len(texts) * (not held_out)
            codes, counts = merged(*map(np.concatenate, zip(*found)))
            words = dict.fromkeys(others, 0) | words
            ids = hashes.of(list(words)).view(np.int64)
            for kind, code, n in ((0, codes, counts), (1, ids, np.fromiter(words.values(), np.int64, len(words)))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(code), part, np.int64)), pa.array(np.full(len(code), kind, np.int32)), pa.array(code), pa.array(n)],
                    names=["part", "kind", "code", "n"],
                )

    return parts.select("part", "held_out", "text").mapInArrow(run, "part long, kind int, code long, n long")


def predicted(counts: DataFrame) -> DataFrame:
    """``(code, value)``: log10 probability of each run's last byte after the others, from ``(code, n)``.

    Runs with a count of 0 are predicted too, but teach nothing.  Suffixes are done before longer contexts.
    """
    masks = [(1 << 8 * (depth + 1)) - 1 for depth in range(DEPTH + 1)]
    levels = [counts]
    for mask in masks[-2::-1]:
        shorter = levels[0].groupBy(F.col("code").bitwiseAND(mask).alias("code")).agg(F.sum("n").alias("n"))
        levels.insert(0, written(shorter, "contexts"))
    total = levels[0].agg(F.sum("n")).first()[0] or 0
    found = levels[0].select("code", F.log10((F.col("n") + 1e-9) / (total + 256e-9)).alias("value"))
    n, shorter, context = F.col("n"), F.col("shorter"), Window.partitionBy("context")
    for depth in range(1, DEPTH + 1):
        rows = levels[depth].select("code", "n", F.shiftright("code", 8).alias("context"), F.col("code").bitwiseAND(masks[depth - 1]).alias("suffix"))
        rows = rows.join(found.select(F.col("code").alias("suffix"), F.col("value").alias("shorter")), "suffix")
        gain = F.when(n > 0, n * (F.log(n) - shorter * math.log(10)))
        rows = rows.select("code", "n", "shorter", F.sum("n").over(context).alias("total"), F.sum(gain).over(context).alias("gain"))
        kept = F.when(F.col("total") > 0, F.col("gain") - F.col("total") * F.log("total")) >= LEAST_DIVERGENCE
        value = F.log10((n + PRIOR * F.pow(F.lit(10.0), shorter)) / (F.col("total") + PRIOR))
        found = rows.select("code", F.when(kept, value).otherwise(shorter).alias("value"))
    return found


def word_scores(spelled: np.ndarray, n: np.ndarray, train: int, known: int) -> np.ndarray:
    """Log10 probability of words from the tree's and from their counts among ``train`` words.

    The counts of the ``known`` different words have what ``TREE_SHARE`` leaves of the weight, less
    ``DISCOUNT`` of each count.  So a word's own frequency says more the more often it was seen.
    """
    train = max(train, 1)
    with np.errstate(divide="ignore"):
        own = np.log((1 - TREE_SHARE) * np.maximum(n - DISCOUNT, 0) / train)
    tree = TREE_SHARE + (1 - TREE_SHARE) * DISCOUNT * known / train
    return np.logaddexp(own, spelled * math.log(10) + math.log(tree)) / math.log(10)


def scored(docs: DataFrame, held_out: F.Column) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Learns from the rows that aren't held out.  A null text counts as empty and still
    has its end as a token.
    """
    parts = in_parts(docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text")))
    needed = written(counted(parts), "counts")
    counts = written(needed.groupBy("kind", "code").agg(F.sum("n").alias("n")), "totals")
    words = counts.where("kind = 1")
    known, train = words.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    floor = math.log10(train + 0.1 * (known + 1))
    values = predicted(counts.where("kind = 0")).select(F.lit(0).alias("kind"), "code", "value")
    values = values.unionByName(words.select("kind", "code", F.col("n").cast("double").alias("value")))
    values = needed.select("part", "kind", "code").join(values, ["kind", "code"])

    def run(rows: pa.Table, values: pa.Table) -> pa.Table:
        kind, codes, found = (values[name].to_numpy() for name in ("kind", "code", "value"))
        tables = []
        for k in (0, 1):
            own = np.flatnonzero(kind == k)
            own = own[np.argsort(codes[own])]
            tables.append((codes[own], found[own]))
        look_up = lambda k, wanted: tables[k][1][np.searchsorted(tables[k][0], wanted)]
        hashes, out = WordHashes(), []
        few = rows.select(["held_out", "text"]).to_batches(max_chunksize=1000)
        for some in pieces(row for batch in few for row in zip(*(column.to_pylist() for column in batch.columns))):
            texts = [words for _, words in some]
            tokens = [token for words in texts for token in (*words, END)]
            n_tokens = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
            ends = np.cumsum(n_tokens)
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1  # with the space after a word
            sizes[ends - 1] = 1
            spelled = np.add.reduceat(look_up(0, runs(texts)), np.cumsum(sizes) - sizes)
            n = look_up(1, hashes.of(tokens).view(np.int64))
            sums = [np.add.reduceat(x, ends - n_tokens) for x in ((n > 0).astype(np.int64), np.log10(n + 0.1) - floor, word_scores(spelled, n, train, known))]
            out.append((n_tokens, *sums))
        columns = [pa.array(np.concatenate(column)) for column in zip(*out)]
        return pa.table([rows["doc_id"], rows["held_out"], *columns], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    schema = parts.select("doc_id", "held_out").schema.add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    return parts.groupBy("part").cogroup(values.groupBy("part")).applyInArrow(run, schema).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of every document; a tenth of them, by a checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return scored(read_table(spark, root, "documents"), held_out)
