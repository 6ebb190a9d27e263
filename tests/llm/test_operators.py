"""The corpus operators against brute force, on small rows that are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import byte_pairs, fingerprints, jaccard_join, line_rules, mixing, page_text, repeats, sharding, suffix_tree, toxicity
from quarry.llm.words import folded_words

SCHEMA = "doc_id long, text string, source string, row string, class long"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["ba", "lo", "Mi", "ten", "ru", "so"]) + draw.choice(["n", "st", "", "ke"]) + str(draw.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd white space, nulls, repeated rows and columns with clashing names."""
    long, passage = prose(1, 400), prose(2, 60)
    texts = [long, long, long.replace("ten", "TEN"), long[:-9] + " x", f"{prose(3, 30)} {passage}\n{prose(4, 70)}", f"{passage}\t{prose(5, 20)}",
             passage, None, "", "  \n", "one", "one two", "ONE two", "é\u0085à 𝄞 b", prose(6, 90) + " " + long[:900]]
    found = [(k * 3 + 1, text, [None, "b", "a", "é"][k % 4], "r", k) for k, text in enumerate(texts)]
    return [*found, found[0], (None, passage, "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_pairs_equal_the_library_and_decode_exactly(docs, empty):
    table = byte_pairs.read_ranks()
    own = byte_pairs.codec(table)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    draw = random.Random(5)
    texts = ["", "a" * 5000, "ab" * 3000, *("".join(draw.choice("ab c \né😀1.'") for _ in range(80)) for _ in range(300))]
    assert list(own.encode(texts)) == [library.encode_ordinary(text) for text in texts]
    back = byte_pairs.decode(byte_pairs.encode(docs, table), table).select("doc_id", F.col("bytes").cast("string")).collect()
    assert sorted(map(str, back)) == sorted(map(str, docs.select("doc_id", F.coalesce("text", F.lit("")).alias("bytes")).collect()))
    assert byte_pairs.digests(empty, table).count() == 0


def test_repeats_equal_brute_force(docs, rows, empty):
    length, first = 50, {}
    words = [((i if i is not None else 1 << 62), (text or "").encode().split()) for i, text, *_ in rows]
    for i, found in words:
        for k in range(len(found) - length + 1):
            run = tuple(found[k : k + length])
            first[run] = min(first.get(run, i), i)
    wanted = []
    for (i, *_), (key, found) in zip(rows, words):
        gone = [False] * len(found)
        for k in range(len(found) - length + 1):
            if first[tuple(found[k : k + length])] < key:
                gone[k : k + length] = [True] * length
        kept = b" ".join(word for word, out in zip(found, gone) if not out)
        wanted.append((i, len(found), sum(gone), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(str, map(tuple, repeats.repeat_digests(docs).collect()))) == sorted(map(str, wanted))
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert repeats.repeat_digests(empty).count() == 0


def test_similar_groups_equal_brute_force(spark, docs, rows, empty):
    def groups(rows, width, percent):
        sets = []
        for _, text, *_ in rows:
            found = (text or "").encode().lower().split()
            sets.append({tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set())
        part = list(range(len(rows)))
        for _ in rows:
            for a, x in enumerate(sets):
                for b, y in enumerate(sets):
                    if x and 100 * len(x & y) >= percent * len(x | y):
                        part[a] = part[b] = min(part[a], part[b])
        ids = {p: min((rows[k][0] for k in range(len(rows)) if part[k] == p and rows[k][0] is not None), default=None) for p in part}
        return sorted(str((row[0], len(found), ids[p])) for row, found, p in zip(rows, sets, part))

    # Near copies that differ by a few words each, so links form chains.
    base = prose(9, 60).split()
    chain = [(100 + k, " ".join(w if not j < 3 * k else f"new{j}" for j, w in enumerate(base)), None, None, None) for k in range(6)]
    for data in (rows, chain):
        for width, percent in ((4, 85), (5, 80)):
            found = jaccard_join.similar_groups(spark.createDataFrame(data, SCHEMA), width, percent).drop("class")
            assert sorted(str(tuple(row)) for row in found.collect()) == groups(data, width, percent)
    assert jaccard_join.similar_groups(empty).count() == 0


def test_index_keys_are_shared_by_similar_sets():
    """Differences are placed where they touch most parts: at random, at the start and one per part."""
    draw = np.random.default_rng(3)
    for n in [*range(1, 40), 100, 257, 1000, 5000]:
        for percent in (80, 85):
            x = np.unique(draw.integers(0, 1 << 64, n, np.uint64))
            spread = np.unique(x >> np.uint64(64 - n.bit_length()), return_index=True)[1]
            for gone in (draw.permutation(n), np.arange(n), np.append(spread, np.arange(n))):
                most = (100 - percent) * n // 100
                y = np.delete(x, gone[:most])
                more = np.unique(np.append(np.delete(x, gone[: most // 2]), draw.integers(0, 1 << 64, most // 3, np.uint64)))
                for a, b in ((x, y), (x, more), (y, more)):
                    both = len(np.intersect1d(a, b))
                    if 100 * both >= percent * (len(a) + len(b) - both) and len(a) + len(b) > 2 * both:
                        assert np.intersect1d(jaccard_join.index_keys(a, percent), jaccard_join.index_keys(b, percent)).size
                    assert jaccard_join.least_difference(jaccard_join.sketch(a, 4096).tobytes(), jaccard_join.sketch(b).tobytes()) <= len(a) + len(b) - 2 * both


def test_folded_words_tell_words_apart():
    texts = [b"", b" \t", b"One two", b"\none  TWO ", b"onetwo", b"two one", "é\u0085à b".encode()]
    words = [word for text in texts for word in text.lower().split()]
    found = np.concatenate([folded_words(text) for text in texts]).tolist()
    assert len(found) == len(words) and len(set(zip(found, words))) == len(set(found)) == len(set(words))


def test_shards_are_even_and_hold_every_source(spark, docs, rows, empty):
    found = sharding.interleave(docs, shards=4).collect()
    assert len(found) == len(rows)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} <= {4, 5}
    many = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 10)).alias("source"))
    counts = sharding.interleave(many, shards=10).groupBy("source", "shard").count().groupBy("source").agg(F.max("count") - F.min("count"))
    assert max(row[1] for row in counts.collect()) <= 2
    assert sharding.interleave(empty).count() == 0


def test_mix_reaches_targets(spark, empty):
    data = [(k, " ".join(["w"] * (k % 37 + 1)), None if k % 5 == 0 else f"s{k % 3}", None, None) for k in range(900)]
    mix = mixing.mix(spark.createDataFrame(data, SCHEMA)).collect()
    size = {s: sum(len(r[1].split()) for r in data if r[2] == s) for s in ("s0", "s1", "s2", None)}
    total, weights = 1.5 * sum(size.values()), dict(zip(size, (3, 1, 2, 3)))
    low, high = 0.0, total
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * size[s], level * weights[s]) for s in size) < total else (low, level)
    for s in size:
        assert abs(sum(len(r.text.split()) for r in mix if r.source == s) - min(2 * size[s], low * weights[s])) <= 40
    assert max(sum(r.doc_id == k for r in mix) for k in range(0, 900, 50)) <= 2
    assert mixing.mix(empty).count() == 0


def test_fingerprints_follow_similarity(docs, empty):
    found = fingerprints.edited_likeness(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].fingerprint == by_id[4].fingerprint and by_id[4].near_next == 1.0 and all(0 <= r.near_edited <= 1 for r in found)
    assert fingerprints.edited_likeness(docs).count() == docs.count() and fingerprints.fingerprints(empty).count() == 0


def test_line_rules_measure_and_keep(docs, empty):
    good = "This is a sentence with a number of words in it.\n" * 1 + " ".join(f"Word{k} goes on." for k in range(30))
    assert line_rules.clean_lines(f"Home | News | Sport | About\n{good}\nAll rights reserved.")[0] == good
    n, chars, symbols, same, repeated, failed, kept = line_rules.measure("a b c d\nx\na b c d\nx", line_rules.WordHashes())
    assert (n, chars, symbols, same, repeated, failed, kept) == (10, 10, 0, 2, 10, True, False)
    assert line_rules.text_quality(docs).count() == docs.count() and line_rules.clean_documents(empty).count() == 0


def test_word_frequencies_are_exact_and_probabilities_add_up(docs, rows, empty):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    found = suffix_tree.scored(docs, held_out).collect()
    train = sum(len((text or "").encode().split()) + 1 for i, text, *_ in rows if i is None or i % 5)
    assert {r.train_tokens for r in found} == {train} and all(r.score < 0 and r.n_known <= r.n_tokens for r in found)
    parts = suffix_tree.in_parts(docs.select("doc_id", F.lit(False).alias("held_out"), F.col("text").cast("binary").alias("text")))
    runs = suffix_tree.counted(parts).where("kind = 0").select("code", "n")
    contexts = [int.from_bytes(context.rjust(suffix_tree.DEPTH, b"\n")) for context in (b"", b" ", b" ten", b"zz")]
    every = docs.sparkSession.createDataFrame([(c << 8 | byte, 0) for c in contexts for byte in range(256)], "code long, n long")
    found = suffix_tree.predicted(runs.union(every).groupBy("code").agg(F.sum("n").alias("n")))
    sums = found.groupBy(F.shiftright("code", 8).alias("context")).agg(F.sum(F.pow(F.lit(10.0), "value")).alias("p")).where(F.col("context").isin(contexts)).collect()
    assert len(sums) == len(contexts) and all(abs(row.p - 1) < 1e-6 for row in sums)
    assert suffix_tree.scored(empty, held_out).count() == 0


def test_disguised_insults_are_found(spark, empty):
    """Texts and labels are made up; every third one is an insult."""
    data = [(k, f"{prose(k, 20)} {'you idiot' if k % 3 == 0 else 'my friend'}", None, None, None) for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(240)], "doc_id long, toxic int")
    odd = [(900, "you 1d10t", None, None, None), (901, "you i d i o t", None, None, None), (902, "my friend", None, None, None), (903, None, None, None, None)]
    found = {r.doc_id: r for r in toxicity.toxicity(spark.createDataFrame(data + odd, SCHEMA), labels).collect()}
    assert [found[k].predicted for k in (900, 901, 902, 903)] == [1, 1, 0, 0]
    assert all(found[k].held_out == (zlib.crc32(str(k).encode()) % 3 == 1) for k in range(240))
    assert toxicity.toxicity(empty, labels).count() == 0


def test_main_text_is_extracted(spark):
    """Made-up pages: a menu, an article and a footer."""
    page = "<html><body><nav><ul><li>Home<li>News</ul></nav><article><h1>Title {0} here</h1><p>Some text\n of page {0} &amp; more.<p><b>Second.</article><footer>Legal {0}</footer>"
    pages = spark.createDataFrame([(k, "u", page.format(k)) for k in range(60)] + [(60, None, None), (61, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert found[7] == "Title 7 here\nSome text of page 7 & more.\nSecond." and found[60] == found[61] == ""


def test_blocks_are_told_apart_by_all_their_words():
    """Made-up blocks that differ in their last word only, one of them longer than what is looked up at once."""
    words = page_text.WordDirections()
    for n in (30, 70_000):
        start = " ".join(["the"] * n)
        means = words.means([f"{start} advert", "one", f"{start} story"])
        wanted = [page_text.directions(text.split()).mean(axis=0) for text in (f"{start} advert", "one", f"{start} story")]
        assert (means[0] != means[2]).any() and np.allclose(means, wanted, atol=1e-4)


def test_the_middle_of_long_pages_is_learned(spark):
    """Made-up pages whose menu and footer have 25 blocks each, around a short article."""
    menu, footer = ("".join(f"<li>{name} {k}</li>" for k in range(25)) for name in ("Section", "Legal"))
    page = f"<body><nav><ul>{menu}</ul></nav><article><p>Some text of page {{0}}.</p><p>And more.</p></article><footer><ul>{footer}</ul></footer></body>"
    pages = spark.createDataFrame([(k, "u", page.format(k)) for k in range(40)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_texts(pages).collect()} == {k: f"Some text of page {k}.\nAnd more." for k in range(40)}


def test_scores_use_all_contexts_across_words(docs, rows):
    """Against a tree of plain dictionaries that is asked for every byte with all bytes before it."""
    depth, counts, words = suffix_tree.DEPTH, {}, {}
    texts = [[*(text or "").encode().lower().split(), b"\n"] for _, text, *_ in rows]
    for found in texts:
        line = b"\n" * depth + b" ".join(found)
        for word in found:
            words[word] = words.get(word, 0) + 1
        for i in range(depth, len(line)):
            for d in range(depth + 1):
                after = counts.setdefault(line[i - d : i], {})
                after[line[i]] = after.get(line[i], 0) + 1
    kept = {}

    def probability(context, byte):
        n = counts[context]
        if not context:
            return n[byte] / sum(n.values())
        if context not in kept:
            kept[context] = sum(k * np.log(k / sum(n.values()) / probability(context[1:], b)) for b, k in n.items()) >= suffix_tree.LEAST_DIVERGENCE
        shorter = probability(context[1:], byte)
        return (n[byte] + suffix_tree.PRIOR * shorter) / (sum(n.values()) + suffix_tree.PRIOR) if kept[context] else shorter

    wanted, train = [], sum(words.values())
    share, less = suffix_tree.TREE_SHARE, suffix_tree.DISCOUNT
    for found in texts:
        line, at, score = b"\n" * depth + b" ".join(found), depth, 0.0
        for word in found:
            end = at + len(word) + (word != b"\n")
            spelled = np.prod([probability(line[i - depth : i], line[i]) for i in range(at, end)])
            own = (1 - share) * (words[word] - less) / train
            score += np.log10(own + (share + (1 - share) * less * len(words) / train) * spelled)
            at = end
        wanted.append(score)
    assert np.allclose(sorted(r.score for r in suffix_tree.scored(docs, F.lit(False)).collect()), sorted(wanted), atol=1e-6)


def test_evidence_counts_however_large_the_corpus_is(spark):
    runs = [(int.from_bytes(b"aaaaaa"), 10**10), (int.from_bytes(b"zzzzzq"), 1000)]
    found = {r.code: r.value for r in suffix_tree.predicted(spark.createDataFrame(runs, "code long, n long")).collect()}
    assert 10 ** found[runs[1][0]] > 0.99


def test_word_probabilities_add_up_to_one():
    """Three known words and all others, whose spellings have the rest of the tree's probability."""
    n, spelled = np.array([1.0, 7.0, 992.0, 0.0]), np.array([0.001, 0.2, 0.7, 0.099])
    score = 10 ** suffix_tree.word_scores(np.log10(spelled), n, 1000, 3)
    assert np.isclose(score.sum(), 1) and score[0] > 0.0001 and (score > suffix_tree.TREE_SHARE * spelled).all()


def test_held_out_documents_score_above_word_frequencies(spark, data_dir):
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = suffix_tree.scored(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), held_out).where("held_out")
    better, n = found.agg(F.count_if(F.col("score") > F.col("base_score")), F.count("*")).first()
    assert better > n / 2
