"""Finding stretches of text that repeat with a period, such as looped model output.

A run is a stretch of words, at least twice as long as its smallest period, that no
neighbouring word extends.  Periods are searched by doubling scales.  At scale ``t`` a
position is selected if the smallest hash of ``t`` words in the window from it to the
position ``t`` words on lies at one of the window's two ends.  This depends on ``2 t`` words only, so equal
stretches select equal positions, about one in ``t / 2``: two selected positions with
equal words around them, ``3 t - 1`` to ``6 t - 2`` words apart, propose their distance
as a period.

Where ``t`` words repeat with a period of up to ``t / 3``, nothing is selected.  Those regions
are known from smaller scales.  A longer period that holds no selected pair lies across two
of them that touch and repeat the same words, so such regions propose the distances at
which their words agree.  Comparing hashes of doubling length extends every proposal to a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.words import WordHashes, mixed

SHORTEST_RUN = 12
_WORDS_AT_ONCE = 1 << 18
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


class Row:
    """Texts behind each other, the longest first, each followed by a gap that equals nothing else.

    Larger scales concern long texts only, which are the beginning of the row.
    """

    def __init__(self, texts: Sequence[np.ndarray]):
        self.order = np.argsort([-len(text) for text in texts], kind="stable")
        self.sizes = np.array([len(texts[i]) for i in self.order], np.int64)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        gaps = mixed(np.arange(1, len(texts) + 1, dtype=np.uint64))
        self.levels = [np.concatenate([part for i, gap in zip(self.order, gaps) for part in (texts[i], [gap])])]
        width = 1
        while 2 * width <= self.sizes[0]:
            last = self.levels[-1][: self.reach(2 * width) - width + 1]
            self.levels.append(mixed(last[:-width] * np.uint64(0x9E3779B97F4A7C15) + last[width:]))
            width *= 2

    def reach(self, size: int) -> int:
        """The length of the part of the row whose texts have at least ``size`` words."""
        texts = int(np.searchsorted(-self.sizes, -size, side="right"))
        return int(self.starts[texts - 1] + self.sizes[texts - 1]) if texts else 0

    def extended(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the stretch in which words keep equal at the distance of each two positions."""
        back, ahead = np.zeros_like(left), np.zeros_like(left)
        for k in reversed(range(len(self.levels))):
            level, width = self.levels[k], 1 << k
            i = np.flatnonzero(right + ahead < len(level))
            ahead[i[level[left[i] + ahead[i]] == level[right[i] + ahead[i]]]] += width
            i = np.flatnonzero((left - back >= width) & (right - back - width < len(level)))
            back[i[level[left[i] - back[i] - width] == level[right[i] - back[i] - width]]] += width
        return left - back, right + ahead


def selected(row: Row, scale: int, size: int, runs: np.ndarray) -> np.ndarray:
    """The selected positions among the first ``size`` words, outside regions of short period."""
    width = 1 << scale
    hashes = row.levels[scale][: size - width + 1].copy()
    starts, ends, periods = runs
    short = (3 * periods <= width) & (ends - starts >= width) & (starts + width <= size)
    edges = np.bincount(starts[short], minlength=size + 1) - np.bincount(
        np.minimum(ends[short] - width + 1, size), minlength=size + 1
    )
    hashes[np.cumsum(edges)[: len(hashes)] > 0] = _NEVER
    least = hashes
    for k in range(scale):
        least = np.minimum(least[: -(1 << k)], least[1 << k :])
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero(((least == hashes[: len(least)]) | (least == hashes[width:])) & (least != _NEVER))


def proposed(row: Row, scale: int, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of selected positions with equal words after them, at the distances of this scale."""
    fewest, most = (3 << scale) - 1, (6 << scale) - 2
    around = row.levels[scale + 1][places]
    first, step = np.arange(len(places)), 1
    while True:
        first = first[: np.searchsorted(first, len(places) - step)]
        first = first[places[first + step] - places[first] <= most]
        if not len(first):
            return
        same = (around[first] == around[first + step]) & (places[first + step] - places[first] >= fewest)
        yield places[first[same]], places[first[same] + step]
        step += 1


def across(row: Row, scale: int, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in two touching regions that repeat the same few words, at the distances of this scale."""
    fewest, most = (3 << scale) - 1, (6 << scale) - 2
    starts, ends, periods = runs[:, (3 * runs[2] <= 1 << scale) & (runs[1] - runs[0] >= fewest)]
    order = np.lexsort((starts, periods))
    starts, ends, periods = starts[order], ends[order], periods[order]
    for i in np.flatnonzero((periods[1:] == periods[:-1]) & (starts[1:] <= ends[:-1])).tolist():
        one, other, period = int(starts[i]), int(starts[i + 1]), int(periods[i])
        level = row.levels[(period - 1).bit_length()]
        for shift in np.flatnonzero(level[other : other + period] == level[one]).tolist():
            distance = other + shift - one
            first = fewest + (distance - fewest) % period
            last = min(most, int(ends[i]) - one, int(ends[i + 1]) - other)
            distances = np.arange(first, last + 1, period)
            left = np.maximum(one, other - distances)
            yield left, left + distances


def distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.any(np.diff(runs[:2], prepend=-1) != 0, axis=0)]


def repetitions(texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text of word hashes: rows of start, length and period in ascending order."""
    if not any(map(len, texts)):
        return [np.zeros((0, 3), np.int64) for _ in texts]
    row = Row(texts)
    twins = np.flatnonzero(row.levels[0][:-1] == row.levels[0][1:])
    twins = twins[np.diff(twins, prepend=-2) > 1]
    runs, pairs, scale = np.zeros((3, 0), np.int64), [(twins, twins + 1)], 0
    while True:
        if pairs:
            left, right = (np.concatenate(side) for side in zip(*pairs))
            starts, ends = row.extended(left, right)
            new = np.array([starts, ends, right - left])
            runs = distinct(np.concatenate([runs, new[:, ends - starts >= 2 * new[2]]], axis=1))
        size = row.reach((6 << scale) - 2)
        if not size:
            break
        pairs = [*proposed(row, scale, selected(row, scale, size, runs)), *across(row, scale, runs)]
        scale += 1
    owner = np.searchsorted(row.starts, runs[0], side="right") - 1
    found = np.stack([runs[0] - row.starts[owner], runs[1] - runs[0], runs[2]], axis=1)
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = [found] * len(texts)
    for place, text in enumerate(row.order):
        out[text] = found[edges[place] : edges[place + 1]]
    return out


def text_runs(texts: list[bytes | None], shortest: int = SHORTEST_RUN) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and runs of each text; ``shortest`` is the smallest length of a run in words."""
    hashes = WordHashes()
    waiting, size = [], 0
    for i, text in enumerate(texts):
        words = text.split() if text else []
        waiting.append((words, hashes.of(words)))
        size += len(words)
        if size >= _WORDS_AT_ONCE or i == len(texts) - 1:
            for (words, _), runs in zip(waiting, repetitions([one for _, one in waiting])):
                yield words, runs[runs[:, 1] >= shortest]
            waiting, size = [], 0


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that any run has after its first period."""
    if not len(runs):
        return b" ".join(words)
    starts, sizes, periods = runs.T
    edges = np.bincount(starts + periods, minlength=len(words) + 1) - np.bincount(starts + sizes, minlength=len(words) + 1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()])


def periodic_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST_RUN) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text with each repeated stretch cut to its first period.

    ``runs`` holds structs of start (word number), length and period, in this order; it is
    empty for null, empty and blank texts, whose ``collapsed`` is empty.  Every row is
    judged by itself, so repeated rows give equal results.  Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    schema = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    whole = docs.select(*kept).schema
    for field in docs.sparkSession.createDataFrame([], schema).schema:
        whole = whole.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                ([dict(zip(("start", "length", "period"), one)) for one in runs.tolist()], collapsed(words, runs).decode())
                for words, runs in text_runs([one and one.encode() for one in batch.column(text).to_pylist()], shortest)
            ]
            found, texts = zip(*rows) if rows else ((), ())
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(found, kind), pa.array(texts, pa.string())], names=[*kept, "runs", "collapsed"]
            )

    return docs.select(*kept).mapInArrow(run, whole)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest of them, and digests of all runs and of the collapsed text.

    The longest run is the first of equally long ones; without runs its columns are null.
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, runs in text_runs(batch.column(1).to_pylist()):
                longest = runs[np.argmax(runs[:, 1])].tolist() if len(runs) else [None] * 3
                exponent = 1000 * longest[1] // longest[2] if len(runs) else None
                lines = b"".join(b"%d,%d,%d\n" % tuple(one) for one in runs.tolist())
                digests = (hashlib.sha256(part).hexdigest() for part in (lines, collapsed(words, runs)))
                rows.append((len(runs), *longest, exponent, *digests))
            columns = list(zip(*rows)) if rows else [()] * 7
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=names)

    schema = docs.select("doc_id").schema
    for name in names[1:]:
        schema = schema.add(name, "string" if name.endswith("sha256") else "long")
    return docs.selectExpr("doc_id", "cast(text as binary) text").mapInArrow(run, schema)
