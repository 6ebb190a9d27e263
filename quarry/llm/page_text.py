"""Extracting the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its blocks of text.  Each block is a vector made of
its tag path (elements with their classes and ids) and its words, both hashed.  A
bidirectional LSTM reads the sequence, so each block is judged in the context of the
whole page, and only blocks labelled as main text are kept.

There are no labels for pages, so the labeller learns from the pages' own markup: a
block inside a menu, footer or advert is none, others inside the article are.  While
learning, containers are renamed at random within their kind, and so are elements
inside menus and the like, so that it also knows layouts that the sample lacks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Elements without readable text, those that never have an end tag, and those inside a line of text.
HIDDEN = frozenset("script style template noscript title svg iframe object canvas textarea select button math".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
# Names of elements, classes and ids around main text and around everything else.
MAIN = ["article", "main", "article-body", "content", "post", "entry-content", "story", "text"]
OTHER = [
    "nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert", "banner", "promo", "sponsored", "cookie", "notice",
    "consent", "popup", "newsletter", "subscribe", "share", "social", "related", "breadcrumb", "pagination", "comments", "comment", "reply", "login", "search",
]
INSIDE = ["p", "li", "ul", "h1", "h2", "div", "section"]
SIZE, HIDDEN_UNITS = 48, 16
SAMPLED_PAGES = 200  # the labeller is fitted on so many pages, chosen by a hash of their ids
_AT_ONCE = 128
_KNOWN_WORDS = 1 << 17
_WORDS_AT_ONCE = 1 << 16
_BLOCKS_AT_ONCE = 1 << 16


class Blocks(HTMLParser):
    """Collects ``(path, text)`` of each block; white space is reduced and character references are decoded."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden, self.parts, self.found = 0, [], []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(([name for _, names in self.open for name in names], text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.parts.append(" " if tag == "br" else "")
            return
        self.end_block()
        if tag in ("p", "li") and any(name == tag for name, _ in self.open[-1:]):
            self.close_element(tag)
        if tag not in EMPTY:
            names = re.split(r"[\s_]+", " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower())
            self.open.append((tag, (tag, *filter(None, names))))
            self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
            self.close_element(tag)

    def close_element(self, tag: str) -> None:
        if any(name == tag for name, _ in self.open):
            while self.open:
                name = self.open.pop()[0]
                self.hidden -= name in HIDDEN
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def directions(names: list[str]) -> np.ndarray:
    """A fixed random direction for each name or word."""
    seeds = b"".join([xxhash.xxh3_128_digest(name)[: SIZE // 8] for name in names])
    return np.unpackbits(np.frombuffer(seeds, np.uint8)).reshape(-1, SIZE).astype(np.float32) * 2 - 1


@lru_cache(maxsize=1 << 14)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Sum of the directions of a path's names."""
    return directions(["<" + name for name in path]).sum(axis=0)


class WordDirections(dict):
    """Rows of ``table`` by word; forgets them all when there are too many."""

    def __init__(self):
        super().__init__()
        self.table, self.new = np.empty((0, SIZE), np.float32), []

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def sums(self, words: list[str], starts: np.ndarray) -> np.ndarray:
        """Sum of the words' directions from each start to the next."""
        if len(self) > _KNOWN_WORDS:
            self.clear()
            self.table = self.table[:0]
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self.table, self.new = np.concatenate([self.table, directions(self.new)]), []
        return np.add.reduceat(self.table[rows], starts, axis=0)

    def means(self, texts: list[str]) -> np.ndarray:
        """Mean direction of all words of each text; every text has a word."""
        found = [text.lower().split() for text in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends, out = np.cumsum(sizes), np.zeros((len(found), SIZE), np.float32)
        words = list(chain.from_iterable(found))
        for low in range(0, len(words), _WORDS_AT_ONCE):
            high = min(low + _WORDS_AT_ONCE, len(words))
            first, last = np.searchsorted(ends, [low, high - 1], side="right")
            starts = np.maximum(ends[first : last + 1] - sizes[first : last + 1] - low, 0)
            out[first : last + 1] += self.sums(words[low:high], starts)
        return out / sizes[:, None].astype(np.float32)


def features(paths: list[list[str]], texts: list[str], means: np.ndarray) -> np.ndarray:
    """Per block the path's vector, the mean of its words' directions and the logarithm of its length."""
    sizes = np.log1p(np.fromiter(map(len, texts), np.float32, len(texts))) / 4
    return np.column_stack([np.stack([path_vector(tuple(path)) for path in paths]), means, sizes])


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 7):
        draw, width = np.random.default_rng(seed), 2 * SIZE + 1
        self.w = {
            f"{name}{way}": draw.normal(0, 0.1, shape).astype(np.float32)
            for way in "fb" for name, shape in (("in", (width, 4 * HIDDEN_UNITS)), ("own", (HIDDEN_UNITS, 4 * HIDDEN_UNITS)), ("bias", (4 * HIDDEN_UNITS,)), ("out", (HIDDEN_UNITS,)))
        } | {"offset": np.zeros(1, np.float32)}

    def read(self, x: np.ndarray, there: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each block, and what learning needs; ``there`` is 0 past a page's last block."""
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        h = c = np.zeros((x.shape[1], HIDDEN_UNITS), np.float32)
        states, trace = np.zeros((*x.shape[:2], HIDDEN_UNITS), np.float32), []
        given = x @ self.w["in" + way] + self.w["bias" + way]
        for t in steps:
            gates = given[t] + h @ self.w["own" + way]
            keep, write, show = (1 / (1 + np.exp(-gates[:, k * HIDDEN_UNITS : (k + 1) * HIDDEN_UNITS])) for k in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN_UNITS :])
            trace.append((t, h, c, keep, write, show, new))
            c = (keep * c + write * new) * there[t][:, None]
            h = show * np.tanh(c)
            states[t] = h
        return states, trace

    def judge(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Log odds that each block is main text."""
        return sum(self.read(x, there, way)[0] @ self.w["out" + way] for way in "fb") + self.w["offset"]

    def slopes(self, x: np.ndarray, there: np.ndarray, main: np.ndarray) -> dict[str, np.ndarray]:
        """How the summed error of some pages changes with each weight, back through the whole sequence."""
        read = {way: self.read(x, there, way) for way in "fb"}
        odds = sum(read[way][0] @ self.w["out" + way] for way in "fb") + self.w["offset"]
        error = (1 / (1 + np.exp(-odds)) - main) * there
        slope = {"offset": error.sum(keepdims=True).reshape(1)}
        for way, (states, trace) in read.items():
            slope["out" + way] = np.einsum("tb,tbh->h", error, states)
            slope["own" + way] = np.zeros_like(self.w["own" + way])
            gates = np.zeros((*x.shape[:2], 4 * HIDDEN_UNITS), np.float32)
            dh = dc = np.zeros_like(trace[0][1])
            for t, h, c, keep, write, show, new in reversed(trace):
                on = there[t][:, None]
                cell = np.tanh((keep * c + write * new) * on)
                dh = dh + error[t][:, None] * self.w["out" + way]
                dc = (dc + dh * show * (1 - cell**2)) * on
                gates[t] = np.concatenate([
                    dc * c * keep * (1 - keep), dc * new * write * (1 - write), dh * cell * show * (1 - show), dc * write * (1 - new**2)
                ], axis=1)
                slope["own" + way] += h.T @ gates[t]
                dh, dc = gates[t] @ self.w["own" + way].T, dc * keep
            slope["in" + way] = np.einsum("tbd,tbg->dg", x, gates, optimize=True)
            slope["bias" + way] = gates.sum(axis=(0, 1))
        return slope

    def learn(self, groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int = 150) -> Labeller:
        """Fit by gradient descent with moments; each step adds up the slopes of all groups of pages."""
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.w.items()}
        blocks = np.float32(sum(there.sum() for _, there, _ in groups))
        for turn in range(1, rounds + 1):
            slope = {name: np.zeros_like(w) for name, w in self.w.items()}
            for group in groups:
                for name, part in self.slopes(*group).items():
                    slope[name] += part / blocks
            for name, (first, second) in moments.items():
                first += 0.1 * (slope[name] - first)
                second += 0.01 * (slope[name] ** 2 - second)
                self.w[name] = self.w[name] - 0.02 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
        return self


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of vectors as one array by block and page, and where there is a block."""
    x = np.zeros((max(map(len, pages)), len(pages), 2 * SIZE + 1), np.float32)
    there = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], there[: len(page), k] = page, 1
    return x, there


def alike(pages: list[np.ndarray], main: list[list[bool]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole pages in groups of similar length, as ``padded`` gives them, with the wanted labels."""
    order, groups = sorted(range(len(pages)), key=lambda k: len(pages[k])), []
    for k in order:
        if not groups or len(pages[k]) > 2 * max(16, len(pages[groups[-1][0]])) or len(pages[k]) * len(groups[-1]) >= _BLOCKS_AT_ONCE:
            groups.append([])
        groups[-1].append(k)
    out = []
    for group in groups:
        x, there = padded([pages[k] for k in group])
        wanted = np.zeros_like(there)
        for column, k in enumerate(group):
            wanted[: len(main[k]), column] = main[k]
        out.append((x, there, wanted))
    return out


def fitted(pages: DataFrame) -> Labeller:
    """A labeller that has learned from the markup of a bounded sample of pages."""
    sample = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLED_PAGES)
    rows = pages.select("page_id", "html").join(F.broadcast(sample), "page_id").where("html is not null").select("html")
    draw, x, main, words = np.random.default_rng(11), [], [], WordDirections()

    def renamed(name: str, outside: bool) -> str:
        kind = MAIN if name in MAIN else OTHER if name in OTHER else INSIDE if outside and name in INSIDE else [name]
        return str(draw.choice(kind))

    for html in sorted(row.html for row in rows.toLocalIterator()):
        blocks = Blocks(html).found
        texts = [text for _, text in blocks]
        means = words.means(texts) if blocks else None
        for turn in range(3 if blocks else 0):
            main.append([any(n in MAIN for n in path) and not any(n in OTHER for n in path) for path, _ in blocks])
            names = {(name, ok): renamed(name, not ok) if turn else name for (path, _), ok in zip(blocks, main[-1]) for name in path}
            x.append(features([[names[name, ok] for name in path] for (path, _), ok in zip(blocks, main[-1])], texts, means))
    if not x:
        return Labeller()
    return Labeller().learn(alike(x, main))


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the blocks of main text in page order, one per line.

    Every row is read whole.  Null or empty pages, and pages without main text, give an empty text.
    """
    labeller = fitted(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordDirections()
        for batch in batches:
            found = [Blocks(html or "").found for html in batch.column(2).to_pylist()]
            texts = [""] * len(found)
            order = sorted((k for k, blocks in enumerate(found) if blocks), key=lambda k: len(found[k]))
            for start in range(0, len(order), _AT_ONCE):
                some = order[start : start + _AT_ONCE]
                paths, block_texts = zip(*(block for k in some for block in found[k]))
                ends = np.cumsum([len(found[k]) for k in some])
                odds = labeller.judge(*padded(np.split(features(paths, block_texts, words.means(block_texts)), ends[:-1])))
                for column, k in enumerate(some):
                    texts[k] = "\n".join(text for (_, text), o in zip(found[k], odds[:, column]) if o > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, root, "pages"))
