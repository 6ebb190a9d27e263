"""Word vocabulary, token alignment and periodic runs against libraries and brute force, on made-up rows."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import alignment, periodic_runs, word_codec

SCHEMA = "doc_id long, text string, row string, block long, ids string, runs string"
TEXTS = [
    "The lazy dog’s bowl, it's 42!", "the  lazy\tdog\n", "ΑΣΣ Σας İstanbul été", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "\x1c\x85 x　y",
    "日本語 ก็ 👨‍👩‍👧", "ab" * 900, "so it goes " * 40, "one two " * 7 + "one", "a a a a a a a a a a a a b", None, "", "   ", "▁lost bytes", "The lazy dog’s bowl, it's 42!",
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "r", k, None, "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_codec_equals_the_library(docs, empty):
    file = word_codec.read_vocabulary()
    own, library = word_codec.codec(file), Tokenizer.from_buffer(file)
    draw = random.Random(3)
    drawn = ["".join(draw.choice(pool) for _ in range(draw.randint(0, 40))) for pool in ["the in", "aab", "a'sd ", "éΣ́ß 1!", "👍日 x"] for _ in range(200)]
    for text in [*filter(None, TEXTS), *drawn, "a" * 30000, "!?" * 9000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, np.int64)).decode() == library.decode(ids, skip_special_tokens=False)
    encoded = word_codec.encode(docs, file)
    assert encoded.columns == ["doc_id", "row", "block", "runs", "ids"] and encoded.count() == docs.count()
    back = {row.doc_id: row.tokens for row in word_codec.decode(encoded, file).collect()}
    assert back[1] == "the</w> lazy</w> dog</w>" and back[10] == back[11] == back[12] == ""
    digests = {row.doc_id: row for row in word_codec.digests(docs, file).collect()}
    assert digests[1].n_tokens == 3 and digests[1].decoded_sha256 == sha(back[1]) and digests[10].ids_sha256 == sha("")
    assert word_codec.digests(empty, file).count() == 0


def brute_alignment(text: str | None, first: Tokenizer, second: SentencePieceProcessor):
    """Group lists of a whole text, without cutting it first."""
    letters = {letter: byte for byte, letter in word_codec.byte_alphabet().items()}
    if not text:
        return []
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    names = [second.id_to_piece(i) for i in b]
    a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
    b_bytes = [bytes([int(n[1:-1], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    a_ends, b_ends = (list(accumulate(map(len, parts))) for parts in (a_bytes, b_bytes))
    groups, start = [], 0
    for end in sorted({*a_ends} & {*b_ends}):
        groups.append(([i for i, e in zip(a.ids, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
        start = end
    return groups


def test_alignment_equals_brute_force(docs, empty):
    first, second = alignment.read_vocabularies()
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")  # the ranks' vocabulary in another format
    one, other = Tokenizer.from_file(file), SentencePieceProcessor(model_proto=second)
    one.encode_special_tokens = True
    rows = docs.select("doc_id", "text").collect()
    groups = [brute_alignment(row.text, one, other) for row in rows]
    links = [Counter((a, b) for left, right in found for a in left for b in right) for found in groups]
    counts = Counter(pair for found in links for pair in found)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    want = []
    for row, found, linked in zip(rows, groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        want.append((
            row.doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(linked.values()),
            sum(n for pair, n in linked.items() if counts[pair] == best[pair[0]]), sum(n * counts[pair] for pair, n in linked.items()),
            sha(text) if found else "",
        ))
    got = alignment.aligned_documents(docs, first, second).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    texts = {row.doc_id: row.groups for row in alignment.aligned_groups(docs, first, second).collect()}
    assert texts[10] == texts[13] == "" and texts[0].count(";") == want[[row[0] for row in want].index(0)][3] - 1
    assert alignment.aligned_documents(empty, first, second).count() == 0


def test_postings_hold_common_and_rare_pairs():
    draw = np.random.default_rng(5)
    places = np.sort(draw.integers(0, alignment.BLOCK_ROWS, 20000))
    links = np.where(draw.random(20000) < 0.5, 7, draw.integers(8, 4000, 20000))
    index = alignment.postings(0, places, links)
    times = Counter(zip(links.tolist(), places.tolist()))
    assert dict(zip(index["pair"].to_pylist(), index["n_docs"].to_pylist())) == Counter(pair for pair, _ in times)
    for pair, digits in list(zip(index["pair"].to_pylist(), index["digits"].to_pylist()))[:50]:
        sums = alignment.totals(digits, 1 << np.arange(len(digits))[:, None])[:, 0]
        assert {int(i): int(sums[i]) for i in np.flatnonzero(sums)} == {place: n for (p, place), n in times.items() if p == pair}


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start >= period:
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(11)
    hashes = np.array([draw.getrandbits(64) for _ in range(8)], np.uint64)

    def text() -> list[int]:
        kind, n = draw.random(), draw.randint(0, 120)
        if kind < 0.4:
            return [draw.randrange(2 + (n > 60)) for _ in range(n)]
        if kind < 0.6:  # few words repeating, interrupted: periods across regions of shorter period
            part = [0, 1] * draw.randint(5, 30)
            return draw.choice([part + part[1:] + part, (part + [0]) * 3, part + part[1:]])
        cycle = [draw.randrange(5) for _ in range(draw.randint(1, 25))]
        return (cycle * draw.randint(1, 9) + [draw.randrange(5)]) * draw.randint(1, 3)

    for _ in range(60):
        texts = [text() for _ in range(draw.randint(1, 9))]
        found = periodic_runs.repetitions([hashes[np.array(one, int)] for one in texts])
        assert [list(map(tuple, runs.tolist())) for runs in found] == [brute_runs(one) for one in texts]


def test_periodic_runs_collapse_texts(docs, empty):
    rows = {row.doc_id: row for row in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(run) for run in rows[8].runs] == [(0, 15, 2)] and rows[8].collapsed == "one two"
    assert rows[9].runs[0].period == 1 and rows[9].collapsed == "a b" and rows[7].collapsed == "so it goes"
    assert rows[10].runs == [] and rows[10].collapsed == rows[12].collapsed == "" and rows[0].row == "r"
    digests = {row.doc_id: row for row in periodic_runs.run_digests(docs).collect()}
    assert (digests[7].start, digests[7].length, digests[7].period, digests[7].exponent_milli) == (0, 120, 3, 40000)
    assert digests[7].runs_sha256 == sha("0,120,3\n") and digests[0].start is None and digests[11].runs_sha256 == sha("")
    assert periodic_runs.run_digests(empty).count() == periodic_runs.periodic_runs(empty).count() == 0
