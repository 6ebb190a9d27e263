"""Scoring texts for toxicity after undoing disguises of words.

Insults are often disguised: digits for letters, letters spelled apart or repeated.
A disguised word is taken for the output of a noisy channel.  Each of its characters
may stand for one or several letters or for none, and the Viterbi algorithm finds the
letters that are likeliest under a character trigram model of the whole corpus.
The restored words and their beginnings then score the text in a logistic model.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Letters that a character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "(": "c", "*": string.ascii_lowercase,
}
SEPARATORS = "._-~'*"
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[\d@$!|+€(*._~-]|.*(.)\1\1)", re.S)
SPELLED_APART = re.compile(r"(?<!\S)\S(?:[ ._-]\S){2,}(?!\S)")
OPENING, CLOSING = "\"'“«„([{<", string.punctuation + "…»”“’¡¿"
SKIP_COST = 2.0  # of a dropped repeated letter or separator, in natural logarithms
LABELLED_ROWS = 4000  # the classifier is fitted on at most so many labelled documents
FEATURES = 1024
_BUCKETS = 1 << 20
_SYMBOLS = 27  # word edge and a to z
_CACHED_WORDS = 1 << 18


def symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0


def trigram_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter or word edge after two others, counted over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.zeros(256, np.int64)
        codes[97:123] = codes[65:91] = np.arange(1, _SYMBOLS)
        counts = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = codes[np.frombuffer(text or b"", np.uint8)]
                counts += np.bincount((found[:-2] * _SYMBOLS + found[1:-1]) * _SYMBOLS + found[2:], minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["code", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(run, "code long, n long").where("n > 0").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(_SYMBOLS**3, 0.1)
    counts[rows["code"].to_numpy(np.int64)] += rows["n"].to_numpy(np.float64)
    counts = counts.reshape((_SYMBOLS,) * 3)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest undisguised spelling of a lower-case word."""
    best = {("", ""): (0.0, "")}  # by the last two letters
    for at, char in enumerate(word):
        letters = STANDS_FOR.get(char, char if char.isalpha() else "")
        new: dict[tuple[str, str], tuple[float, str]] = {}
        for (a, b), (score, spelled) in best.items():
            for letter in letters:
                s = score + model[symbol(a), symbol(b), symbol(letter)]
                if s > new.get((b, letter), (-np.inf,))[0]:
                    new[b, letter] = s, spelled + letter
            if char in SEPARATORS or not letters or (b in letters and b and at and word[at - 1] == char):
                s = score - SKIP_COST
                if s > new.get((a, b), (-np.inf,))[0]:
                    new[a, b] = s, spelled
        best = new
    return max((score + model[symbol(a), symbol(b), 0], spelled) for (a, b), (score, spelled) in best.items())[1]


def word_features(word: str, model: np.ndarray) -> list[int]:
    """Buckets of a word and its beginnings, once restored if it looks disguised."""
    word = word.lstrip(OPENING).rstrip(CLOSING)
    if DISGUISED.match(word):
        word = restore(word, model)
    parts = [word + "$", *(word[:n] for n in range(3, min(len(word), 8) + 1))] if len(word) > 2 else []
    return [xxhash.xxh3_64_intdigest(part) % _BUCKETS for part in parts]


def text_words(text: str) -> set[str]:
    """Distinct lower-case words, letters spelled apart also as one word."""
    text = text.lower()
    return {*text.split(), *(re.sub(r"[ ._-]", "", m[0]) for m in SPELLED_APART.finditer(text))}


def in_fold(fold: int) -> F.Column:
    """Whether the checksum of the document's id falls into one of three folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == fold


def fitted(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """``(buckets, weights, bias)`` of a logistic model over the words in labelled documents.

    Rows of fold 1 are never used.  Of the others, at most ``LABELLED_ROWS`` are, chosen by a hash of their ids.
    """
    chosen = labels.where(~in_fold(1) & F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELLED_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({b for word in text_words(t or "") for b in word_features(word, model)}) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "found"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    rows = rows.mapInArrow(run, "toxic int, found array<int>").toPandas()
    toxic = rows["toxic"].to_numpy(np.float64)
    if not 0 < toxic.sum() < len(toxic):
        return np.empty(0, np.int64), np.empty(0), 4.0 * (2 * toxic.mean() - 1) if len(toxic) else -4.0
    in_toxic, in_clean = (
        np.bincount(np.concatenate([*rows["found"][toxic == value], np.empty(0, np.int64)]).astype(np.int64), minlength=_BUCKETS) for value in (1, 0)
    )
    rate = (in_toxic + 0.1) / (toxic.sum() + 0.2), (in_clean + 0.1) / ((1 - toxic).sum() + 0.2)
    buckets = np.sort(np.argsort(-in_toxic * np.log(rate[0] / rate[1]), kind="stable")[:FEATURES])
    present = np.zeros((len(rows), FEATURES), np.float32)
    for row, found in zip(present, rows["found"]):
        row[np.isin(buckets, found)] = 1
    weights, bias = np.zeros(FEATURES), float(np.log(toxic.mean() / (1 - toxic.mean())))
    squares, square = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(400):  # gradient steps scaled per weight
        error = 1 / (1 + np.exp(-(present @ weights + bias))) - toxic
        step = present.T @ error / len(rows) + 1e-5 * weights
        squares, square = squares + step**2, square + error.mean() ** 2
        weights -= 0.3 * step / np.sqrt(squares)
        bias -= 0.3 * error.mean() / np.sqrt(square)
    return buckets, weights, bias


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    The score depends on the text alone; null counts as empty.  ``held_out`` marks
    the fold whose labels are never used.  Without labels of both kinds all scores are equal.
    """
    model = trigram_model(docs)
    buckets, weights, bias = fitted(docs, labels, model)
    place = {bucket: i for i, bucket in enumerate(buckets.tolist())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            scores = []
            for text in batch.column(2).to_pylist():
                words = text_words(text or "")
                for word in [w for w in words if w not in known]:
                    known[word] = tuple(place[b] for b in word_features(word, model) if b in place)
                found = set().union(*map(known.__getitem__, words))
                scores.append(float(1 / (1 + np.exp(-(bias + weights[list(found)].sum())))) if found else float(1 / (1 + np.exp(-bias))))
                if len(known) > _CACHED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], names=["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", F.coalesce(in_fold(1), F.lit(False)).alias("held_out"), "text")
    schema = rows.select("doc_id", "held_out").schema.add("score", "double")
    return rows.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
