"""Joining documents whose sets of word n-grams are nearly equal.

A single shingle is a poor index entry: a notice or menu that many documents share
would bring all of them together.  So combinations of shingles are indexed.  A set is
cut by hash ranges into more parts than similar sets can have differences.  A
difference touches one part only, so two similar sets agree on a whole part, and on
one among the first of them, their prefix.  A set that leaves too many ranges empty
for this also indexes the single shingles of its prefix.

Equal sets are one class from the start.  In each step every class is compared with at most
one other that shares an index entry with it, and linked classes become one part.  Only
classes that are still in different parts when this no longer links many are compared
with all others of their index entries, so near copies never meet in all pairs.  Every
candidate is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.shared import written
from quarry.llm.words import folded_words, mixed, shingles
from quarry.sources.tables import read_table

# Bits of a set's sketch: each shingle flips one, so sets differ in at least as many shingles as their sketches in bits.
SKETCH_BITS = 512
# Steps of single comparisons go on while they link at least this share of the classes compared.
WORTHWHILE = 0.25
# Documents looked up by id are first narrowed down by so many groups of ids, which every task gets.
ID_GROUPS = 1 << 18


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Distinct shingles in ascending order; a shorter text is one shingle, an empty one has none."""
    words = folded_words(text or b"")
    found = np.sort(shingles(words, min(width, max(len(words), 1))))
    return found[np.diff(found, prepend=~found[:1]) != 0]


def index_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one if they differ and are ``percent`` similar.

    The smaller of two sets decides into how many parts both are cut, a power of two.
    So a set is indexed for its own size and for the smallest size that it can be similar to.
    """
    n = len(found)
    least = -(-percent * n // 100)  # shingles of the smallest similar set
    most, fewest = ((100 - percent) * size // percent for size in (n, least))  # differences
    if not most:
        return found[:0]
    keys, short = [], False
    for bits in range(_part_bits(max(fewest, 1)), _part_bits(most) + 1):
        part = found >> np.uint64(64 - bits)
        first = np.flatnonzero(np.diff(part, prepend=~part[:1]))
        differences = min(most, ((1 << bits) - 1) * 12 // 13)
        combined = mixed(np.add.reduceat(mixed(found), first) + mixed(part[first] + np.uint64(1 << bits)))
        keys.append(combined[: differences + 1])
        short |= len(first) <= differences
    return np.concatenate([*keys, found[: n - least + 1]] if short else keys)


def _part_bits(differences: int) -> int:
    """Binary logarithm of the number of parts: more than the differences, and a twelfth more for empty ones."""
    return (differences + differences // 12 + 1).bit_length()


def indexed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n, class, keys, sketch, detail)``: each document's set by size, hash (null if empty), index keys and sketches.

    Only the first of the equal sets that a task meets together has keys and sketches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch.column(1).to_pylist()]
            classes = class_ids(sets)
            first = set(dict(zip(reversed(classes.to_pylist()), range(len(sets) - 1, -1, -1))).values())
            new = [found if i in first and len(found) else None for i, found in enumerate(sets)]
            each = lambda what, kind: pa.array([None if found is None else what(found) for found in new], kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(found) for found in sets], pa.int64()), classes,
                 each(lambda found: index_keys(found, percent).view(np.int64), pa.list_(pa.int64())),
                 each(lambda found: sketch(found).view(np.int64), pa.list_(pa.int64())),
                 each(lambda found: sketch(found, len(found)).tobytes(), pa.binary())],
                names=["doc_id", "n", "class", "keys", "sketch", "detail"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, class long, keys array<long>, sketch array<long>, detail binary"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def sketch(found: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Whether an odd number of shingles fell on each bit, packed; at least ``bits`` bits, a power of two."""
    size = max(SKETCH_BITS.bit_length() - 1, (bits - 1).bit_length())
    odd = np.bincount((found >> np.uint64(64 - size)).astype(np.int64), minlength=1 << size) & 1
    return np.packbits(odd.astype(bool))


def least_difference(a: bytes, b: bytes) -> int:
    """In how many shingles two sets differ at least; the longer sketch is folded to the other's length."""
    a, b = sorted((np.unpackbits(np.frombuffer(x, np.uint8)) for x in (a, b)), key=len)
    return int(np.count_nonzero(a ^ np.bitwise_xor.reduce(b.reshape(len(a), -1), axis=1)))


def class_ids(sets: list[np.ndarray]) -> pa.Array:
    """A hash of each set, null if it is empty."""
    ids = np.array([xxhash.xxh3_64_intdigest(found.tobytes()) for found in sets], np.uint64).view(np.int64)
    return pa.array(ids, mask=np.array([len(found) == 0 for found in sets], bool))


def alike(a: str, b: str, percent: int) -> F.Column:
    """Whether two sets' sketches leave it possible that they are similar enough; columns hold ``n`` and ``sketch``."""
    bits = [F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))) for i in range(SKETCH_BITS // 64)]
    return (100 + percent) * sum(bits[1:], bits[0]) <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def likelier(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``pairs(a, b)`` left by the detailed sketches, whose length follows the size of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "of_a", "of_b")))
            good = [(100 + percent) * least_difference(x, y) <= (100 - percent) * (n + m) for n, m, x, y in rows]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left, right = (classes.select(F.col("class").alias(c), F.col("n").alias(f"n_{c}"), F.col("detail").alias(f"of_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").mapInArrow(run, "a long, b long")


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets are similar enough, compared shingle by shingle."""
    pairs = written(likelier(written(pairs, "likely"), classes, percent), "likelier")
    if pairs.isEmpty():
        return pairs
    needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    needed = written(needed.join(classes, "class").select("example").distinct(), "needed")
    group = lambda column: F.pmod(F.xxhash64(column), F.lit(ID_GROUPS))
    near = docs.join(F.broadcast(needed.select(group("example").alias("group")).distinct()), group("doc_id") == F.col("group"), "left_semi")
    texts = near.join(needed, near["doc_id"].eqNullSafe(needed["example"]), "left_semi")
    texts = written(class_texts(texts, width).dropDuplicates(["class"]), "texts")
    left, right = (texts.select(F.col("class").alias(c), F.col("text").alias(f"of_{c}")) for c in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for pair in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()):
                x, y = (shingle_set(text, width) for text in pair)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return written(pairs.join(left, "a").join(right, "b").mapInArrow(run, "a long, b long"), "linked")


def proposals(groups: DataFrame, parts: DataFrame, classes: DataFrame, percent: int, step: int) -> DataFrame:
    """``(a, b)``: for each class at most one other, from another part, that shares an index entry and has a similar sketch.

    An entry proposes the class that comes first in an order drawn anew for each step.  All
    entries use the same order, so near copies mostly take the same few classes.
    """
    rows = groups.join(parts.join(classes.select("class", "n", "sketch"), "class"), "class")
    drawn = F.struct(F.xxhash64("class", F.lit(step)), "class")
    pivots = rows.groupBy("key").agg(
        F.min_by(F.struct("class", "part", "n", "sketch"), drawn).alias("pivot"), F.min("part").alias("low"), F.max("part").alias("high")
    ).where("low < high")
    x, y = rows.alias("x"), pivots.select("key", "pivot.*").alias("y")
    near = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.part") != F.col("y.part")) & alike("x", "y", percent))
    first = F.min_by("y.class", F.struct(F.xxhash64("y.class", F.lit(step)), "y.class"))
    return near.groupBy(F.col("x.class").alias("a")).agg(first.alias("b"))


def merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts(class, part)`` with the parts of linked classes made one."""
    left, right = (parts.select(F.col("class").alias(c), F.col("part").alias(f"part_{c}")) for c in "ab")
    between = links.join(left, "a").join(right, "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    joined = components(between)
    part = F.coalesce("component", "part").alias("part")
    return written(parts.join(joined, F.col("part") == F.col("node"), "left").select("class", part), "joined")


def linked_classes(found: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(node, component)`` for every class of equal sets; linked classes have the same component."""
    classes = found.where("class is not null").groupBy("class").agg(
        F.any_value("n").alias("n"), F.any_value("sketch", True).alias("sketch"), F.any_value("detail", True).alias("detail"),
        F.min("doc_id").alias("example"),
    )
    classes = written(classes, "classes")
    entries = found.select("class", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    groups = written(entries.join(shared.select("key"), "key").distinct(), "groups")
    parts, step = classes.select("class", F.col("class").alias("part")), 0
    while True:
        pairs = written(proposals(groups, parts, classes, percent, step), "proposed")
        links = verified(pairs, classes, docs, width, percent)
        n_links = links.count()
        if n_links:
            parts = merged(parts, links)
        if n_links < WORTHWHILE * pairs.count() or not n_links:
            break
        step += 1
    rest = verified(written(unconnected(groups, parts, classes, percent), "rest"), classes, docs, width, percent)
    return merged(parts, rest).select(F.col("class").alias("node"), F.col("part").alias("component"))


def unconnected(groups: DataFrame, parts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: all classes that share an index entry, are in different parts, and whose sketches are alike."""
    grouped = groups.join(parts, "class")
    split = grouped.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = grouped.join(split.select("key"), "key").join(classes.select("class", "n", "sketch"), "class")
    apart = written(apart, "apart")
    x, y = apart.alias("x"), apart.alias("y")
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.part") != F.col("y.part")) & (F.col("x.class") < F.col("y.class"))
    return x.join(y, near & alike("x", "y", percent)).select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()


def class_texts(texts: DataFrame, width: int) -> DataFrame:
    """``(class, text)`` of every text that has a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([class_ids(sets), batch.column(0)], names=["class", "text"])

    return texts.select(F.col("text").cast("binary")).mapInArrow(run, "class long, text binary").where("class is not null")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, class, component_id)``: the smallest id reachable over links of similar documents.

    Two documents are linked if their shared shingles are ``percent`` of all their
    shingles.  Texts without words (or null) are linked with nothing.  Rows without an
    id take part; their component is null if no linked document has an id.
    """
    found = written(indexed(docs, width, percent), "indexed")
    linked = linked_classes(found, docs, width, percent)
    rows = found.select("doc_id", "n", "class").join(linked, F.col("class") == F.col("node"), "left")
    rows = written(rows.select("doc_id", F.col("n").alias("n_shingles"), "class", F.coalesce("component", "class").alias("part")), "parts")
    firsts = rows.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("first"))
    return rows.join(firsts, "part", "left").select(
        "doc_id", "n_shingles", "class", F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("component_id")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_groups(read_table(spark, root, "documents"), 4, 85).drop("class")


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest id; all columns stay.

    Documents without words are similar to nothing and stay.  Rows that share an id,
    or have none, can't be told apart and stay or go together.
    """
    groups = similar_groups(docs, width, percent).where("doc_id <=> component_id")
    chosen = written(groups.select(F.col("doc_id").alias("chosen")).distinct(), "chosen")
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen"]), "left_semi")
