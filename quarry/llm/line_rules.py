"""Line-first cleaning: judge every line, drop the bad ones, then judge what is left.

A page is often half good: an article between menus, share buttons and legal
notices.  So the rules look at single lines.  A text is rejected only if the lines
removed held too much of it, or if it is too short or too repetitive as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.words import WordHashes, shingles
from quarry.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# A mark that ends a sentence, with closing quotes and brackets.
SENTENCE_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*(?:\s|$)")
# Phrases of legal notices, share buttons and consent banners, in lower case.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under the|terms of (?:use|service)|privacy policy|"
    r"cookie|javascript|copyright (?:\(c\)|©|\d)|^©|subscribe to|sign up|log in|click here|read more|share on|"
    r"powered by|alle rechte vorbehalten|datenschutz|tous droits réservés|mentions légales|"
    r"todos los derechos reservados|política de privacidad"
)
NAVIGATION_MARKS = re.compile(r"(?:^|\s)(?:[|»›>·•]|/)(?=\s|$)")


@dataclass(frozen=True)
class Limits:
    """When a line and when a whole text fails."""

    headline_words: int = 12  # a longer line without the end of a sentence is a list or a fragment
    navigation_share: float = 0.2  # separators per word
    symbol_share: float = 0.1  # symbols per character
    notice_words: int = 40  # longer lines may speak of cookies or copyright
    lost_share: float = 0.5  # characters in removed lines
    least_words: int = 50
    repeated_percent: int = 50  # words in three-word runs that occur twice


def line_fault(line: str, limits: Limits = Limits()) -> str | None:
    """Why a line is removed: symbols, navigation, boilerplate, capitals, punctuation or None."""
    line = line.strip(WHITE_SPACE)
    if not line:
        return None
    n_words = line.count(" ") + 1
    if sum(map(line.count, SYMBOLS)) - line.count("|") > limits.symbol_share * len(line):
        return "symbols"
    if len(NAVIGATION_MARKS.findall(line)) > limits.navigation_share * n_words:
        return "navigation"
    if n_words <= limits.notice_words and BOILERPLATE.search(line.lower()):
        return "boilerplate"
    if n_words > 3 and line.upper() == line != line.lower():
        return "capitals"
    if n_words > limits.headline_words and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def clean_lines(text: str, limits: Limits = Limits()) -> tuple[str, int]:
    """The text without its bad lines, and the number of characters in those lines."""
    lines = text.split("\n")
    good = [line for line in lines if line_fault(line, limits) is None]
    return "\n".join(good), sum(map(len, lines)) - sum(map(len, good))


def measure(text: str, hashes: WordHashes, limits: Limits = Limits()) -> tuple:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)`` of one text."""
    words = text.encode().split()
    n = len(words)
    filled = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = np.zeros(n, bool)
    runs = shingles(hashes.of(words), 3)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        repeated[starts + k] = True
    n_repeat = int(np.count_nonzero(repeated))
    failed = n < limits.least_words or 100 * n_repeat > limits.repeated_percent * n
    kept = not failed and clean_lines(text, limits)[1] <= limits.lost_share * len(text)
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    return n, chars, sum(map(text.count, SYMBOLS)), len(filled) - len(set(filled)), n_repeat, failed, kept


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def text_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, measures of the whole text and whether it is kept.

    A null text counts as empty; texts without words are never kept.  Every row
    is judged by itself, so repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        types = [pa.int64()] * 5 + [pa.bool_()] * 2
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for batch in batches:
            rows = [measure(text or "", hashes, limits) for text in batch.column(1).to_pylist()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 7, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *names])

    schema = docs.select("doc_id").schema
    for part in MEASURES.split(", "):
        schema = schema.add(*part.split())
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def clean_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, without their bad lines; other columns stay as they are.

    Null and empty texts have too few words and go.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            good = [measure(text or "", hashes, limits)[-1] for text in texts]
            rows = batch.filter(pa.array(good, pa.bool_()))
            cleaned = pa.array([clean_lines(t, limits)[0] for t, ok in zip(texts, good) if ok], pa.string())
            at = rows.schema.get_field_index("text")
            yield pa.RecordBatch.from_arrays([*rows.columns[:at], cleaned, *rows.columns[at + 1 :]], names=rows.schema.names)

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    return text_quality(read_table(spark, root, "documents"))
