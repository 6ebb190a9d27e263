"""Byte-pair encoding with a vocabulary that marks word ends, by backtracking.

Byte-pair merges give the one sequence of tokens in which every two neighbours are what
merging them alone would give.  So no merges are replayed: an Aho-Corasick automaton finds
the longest token at each place of a word, tokens are taken from left to right as long as
neighbours are compatible, and a place from which no token leads on is left for good.
A word costs time in proportion to its length.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from quarry.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
# Stands for the end of a word inside tokens; the alphabet of bytes has no space.
END = " "
_SYMBOL = re.compile(f"(?s).{END}?")
_KNOWN_PIECES = 1 << 19
_KNOWN_PAIRS = 1 << 21
_LONGEST_KNOWN = 64


def byte_alphabet() -> dict[int, str]:
    """A printable character for each byte: itself where it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class OffsetTable:
    """Strings in one row of bytes, each closed by a separator of one byte, and where each of them begins."""

    def __init__(self, strings: Iterable[bytes]):
        parts = list(strings)
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.offsets = np.cumsum([0, *map(len, parts)])

    def joined(self, numbers: np.ndarray) -> bytes:
        """The numbered strings behind each other, without the last separator."""
        starts = self.offsets[numbers]
        sizes = self.offsets[numbers + 1] - starts
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.bytes[places].tobytes()[:-1]


class WordCodec:
    """Encodes texts and decodes ids by a vocabulary file of the ``tokenizers`` format."""

    def __init__(self, file: bytes):
        described = json.loads(file)
        model, mark = described["model"], described["model"]["end_of_word_suffix"]
        own = lambda token: token.removesuffix(mark) + END if token.endswith(mark) else token
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.ids = {own(token): i for token, i in model["vocab"].items()}
        self.ranks = {(own(a), own(b)): rank for rank, (a, b) in enumerate(model["merges"])}
        self.pieces = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.letters = byte_alphabet()
        self.shorter = {token: self._next_prefix(token) for token in self.ids}
        # Over reversed tokens, what ends at a place of the reversed word begins there in the word.
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token[::-1], token)
        self.automaton.make_automaton()
        names = {i: token for token, i in (model["vocab"] | self.special).items()}
        self.tokens = OffsetTable(f"{names.get(i, '')} ".encode() for i in range(max(names) + 1))
        self.decimals = OffsetTable(b"%d " % i for i in range(max(names) + 1))
        self.known: dict[str, list[int]] = {}
        self.words: dict[str, list[int]] = {}
        self.compatible: dict[tuple[str, str], bool] = {}

    def _next_prefix(self, token: str) -> str | None:
        """The longest token that is a shorter prefix of this one."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the symbols of both tokens gives just these two; fills the table of known pairs.

        At the beginning of a word ``left`` is empty.
        """
        if len(self.compatible) >= _KNOWN_PAIRS:
            self.compatible.clear()
        parts = _SYMBOL.findall(left + right)
        while len(parts) > 1:
            ranks = [self.ranks.get(two, len(self.ranks)) for two in zip(parts, parts[1:])]
            first = ranks.index(min(ranks))
            if ranks[first] == len(self.ranks):
                break
            parts[first : first + 2] = [parts[first] + parts[first + 1]]
        fits = self.compatible[left, right] = parts == [token for token in (left, right) if token]
        return fits

    def word(self, word: str) -> list[int]:
        """Token ids of one word, given in the alphabet of bytes and closed by ``END``."""
        longest: list[str | None] = [None] * len(word)
        last = -1
        for end, token in self.automaton.iter(word[::-1]):  # the longest one of each place comes first
            if end != last:
                longest[-1 - end] = token
                last = end
        known, shorter, n = self.compatible.get, self.shorter, len(word)
        taken, left = [""], ""
        closed = bytearray(n + 1)
        place, token = 0, longest[0]
        while place < n:
            while token:
                if not closed[place + len(token)]:
                    fits = known((left, token))
                    if self.fits(left, token) if fits is None else fits:
                        break
                token = shorter[token]
            if token:
                taken.append(token)
                left = token
                place += len(token)
                token = longest[place] if place < n else None
            else:
                closed[place] = 1
                last = taken.pop()
                left = taken[-1]
                place -= len(last)
                token = shorter[last]
        return [self.ids[token] for token in taken[1:]]

    def piece(self, text: str) -> list[int]:
        """Token ids of a text in which words may be new."""
        ids = []
        for part in self.cut(text):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Letter by letter, so that a final sigma becomes the usual small one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.pieces(part):
                if word not in self.words:
                    self.words[word] = self.word("".join(map(self.letters.__getitem__, word.encode())) + END)
                ids += self.words[word]
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; null counts as empty.  No token reaches across a space."""
        pieces = text.split(" ") if text else []
        if len(self.known) > _KNOWN_PIECES:
            self.known.clear()
        if len(self.words) > _KNOWN_PIECES:
            self.words.clear()
        found = []
        for piece in pieces:
            ids = self.known.get(piece)
            if ids is None:
                ids = self.piece(piece)
                if len(piece) <= _LONGEST_KNOWN:
                    self.known[piece] = ids
            found.append(ids)
        return np.fromiter(chain.from_iterable(found), np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' strings, word ends included, with a space between them: the format names no other decoder."""
        return self.tokens.joined(ids)


@lru_cache(maxsize=2)
def codec(file: bytes) -> WordCodec:
    """The codec of a vocabulary file, built once in a worker process."""
    return WordCodec(file)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names.

    It has a fixed size of a few MB and travels to the tasks with their code.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the text's token ids in ``ids array<int>`` instead of the text.

    Texts are put in composed form and lower case, and white space is dropped, as the
    vocabulary expects.  A null, empty or blank text gives no ids; repeated rows stay.
    A column named ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "ids")]
    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            ids = pa.array([own.encode(one).astype(np.int32) for one in batch.column(text).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), ids], names=[*kept, "ids"])

    return docs.select(*kept, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with ``tokens string``, the tokens set apart by spaces, instead of ``ids``; null ids give none."""
    kept = [c for c in encoded.columns if c not in ("ids", "tokens")]
    schema = encoded.select(*kept).schema.add("tokens", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            texts = [own.decode(np.array(ids or [], np.int64)).decode() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "tokens"])

    return encoded.select(*kept, "ids").mapInArrow(run, schema)


def digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode and decode each text in one pass and keep digests: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    ``ids_sha256`` covers the decimal ids joined by one space.  Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            counts, ids_sha, tokens_sha = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py())
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(own.decimals.joined(ids)).hexdigest())
                tokens_sha.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(tokens_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = docs.select("doc_id").schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def word_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of word-vocabulary tokens and digests of their ids and of what they decode to."""
    return digests(read_table(spark, root, "documents"), read_vocabulary())
