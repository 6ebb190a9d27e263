"""Fingerprints of texts by one-permutation MinHash.

Every run of five words is hashed once.  The leading bits of a hash choose one of
128 bins, and each bin keeps its smallest hash.  An empty bin borrows from a filled
one; which one is a random but fixed choice for that bin among the filled ones, so
texts with the same filled bins borrow alike.  Of each bin one byte is stored.  Two
different bytes are equal by accident once in 256 times, which the likeness corrects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.ordering import WORD_BREAK
from quarry.llm.shared import written
from quarry.sources.tables import read_table

WIDTH = 5
BINS = 128
_BYTE = 256


def with_bins(rows: DataFrame, text: str, out: str) -> DataFrame:
    """``rows`` with ``out array<smallint>``: bin number times 256 plus the bin's byte, in order.

    Texts shorter than five words are one run; a text without words has one empty word.
    Column names starting with ``mh_`` are used on the way.
    """
    words = F.split(F.regexp_replace(text, rf"^{WORD_BREAK}+|{WORD_BREAK}+\z", ""), f"{WORD_BREAK}+")
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("mh_words") - WIDTH + 1, F.lit(1))), lambda i: F.xxhash64(F.slice("mh_words", i, WIDTH))
    )
    bin_of = lambda value: F.shiftrightunsigned(value, 56)
    sorted_runs = F.sort_array(F.transform("mh_runs", lambda h: F.shiftrightunsigned(h, 1)))
    smallest = F.filter("mh_runs", lambda h, i: F.coalesce(bin_of(F.get("mh_runs", i - 1)) != bin_of(h), F.lit(True)))
    filled = F.transform(smallest, lambda h: (bin_of(h) * _BYTE + h.bitwiseAND(_BYTE - 1)).cast("smallint"))
    numbers = F.transform("mh_filled", lambda code: F.shiftright(code, 8))
    empty = F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), numbers)
    choice = lambda i, code: F.xxhash64(i, F.shiftright(code, 8)).bitwiseAND(-_BYTE).bitwiseOR(code.cast("long").bitwiseAND(_BYTE - 1))
    borrowed = F.transform(
        empty, lambda i: (i * _BYTE + F.array_min(F.transform("mh_filled", lambda code: choice(i, code))).bitwiseAND(_BYTE - 1)).cast("smallint")
    )
    return (
        rows.withColumn("mh_words", words).withColumn("mh_runs", runs).withColumn("mh_runs", sorted_runs)
        .withColumn("mh_filled", filled).withColumn(out, F.sort_array(F.concat("mh_filled", borrowed)))
        .drop("mh_words", "mh_runs", "mh_filled")
    )


def packed(bins: str) -> Column:
    """The bins' bytes as a string of hexadecimal digits."""
    return F.lower(F.array_join(F.transform(bins, lambda code: F.substring(F.hex(code.cast("long").bitwiseAND(_BYTE - 1) + _BYTE), 2, 2)), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two texts from their bins, 0 to 1."""
    equal = F.size(F.array_intersect(a, b)) / F.lit(float(BINS))
    return F.greatest(F.lit(0.0), (equal * _BYTE - 1) / (_BYTE - 1))


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the packed bins of the text; null counts as empty."""
    rows = docs.withColumn("mh_text", F.coalesce(text, F.lit("")))
    return with_bins(rows, "mh_text", "mh_bins").withColumn("fingerprint", packed("mh_bins")).drop("mh_text", "mh_bins")


def followers(ids: DataFrame) -> DataFrame:
    """``(doc_id, next_id)``: the next smaller id, null last; after the last one the largest.

    Ids are sorted in ranges.  Only one row per range meets in a single task.
    """
    ranges = written(ids.select("doc_id").distinct().repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ranges")
    after = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    parts = ranges.groupBy("part").agg(F.max("doc_id").alias("top"))
    first = F.max("top").over(Window.partitionBy())
    before = Window.orderBy("part")
    parts = parts.select("part", F.when(F.row_number().over(before) == 1, first).otherwise(F.lag("top").over(before)).alias("below"))
    inside = F.row_number().over(after) < F.count(F.lit(1)).over(Window.partitionBy("part"))
    placed = ranges.select("*", F.lead("doc_id").over(after).alias("lead"), inside.alias("inside"))
    return placed.join(parts, "part").select("doc_id", F.when(F.col("inside"), F.col("lead")).otherwise(F.col("below")).alias("next_id"))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How far a fingerprint follows an edit, tried on every document.

    The edited text has its last half replaced by the beginning of the next document,
    by descending id.  Null texts count as empty.  Rows that share an id share the next
    document; if that has several texts, the smallest one counts.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    halves = rows.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 2)).alias("half"))
    links = followers(rows).withColumnRenamed("doc_id", "for_id")
    links = links.join(halves, links["for_id"].eqNullSafe(halves["doc_id"])).select("for_id", "next_id", "half")
    marked = with_bins(rows, "text", "bins")
    heads = marked.join(written(links, "links"), F.col("doc_id").eqNullSafe(F.col("next_id"))).groupBy("for_id").agg(
        F.min(F.struct(F.expr("left(text, half)").alias("head"), F.col("bins").alias("next_bins"))).alias("next")
    )
    half = F.floor(F.length("text") / 2)
    joined = marked.join(heads, F.col("doc_id").eqNullSafe(F.col("for_id"))).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "bins", "next.next_bins",
        F.concat(F.expr("left(text, length(text) - floor(length(text) / 2))"), F.substring(F.col("next.head"), F.lit(1), half.cast("int"))).alias("edited"),
    )
    return with_bins(joined, "edited", "edited_bins").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed("bins").alias("fingerprint"),
        packed("edited_bins").alias("edited_fingerprint"), likeness("bins", "edited_bins").alias("near_edited"), likeness("bins", "next_bins").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return edited_likeness(read_table(spark, root, "documents"))
