"""Relating spans of a text to each other: by sentence, by what precedes them, by overlap.

Spans are rows with 0-based inclusive ``begin`` and ``end``.  Each relation is one pass over
a document's spans in text order, so no two span tables are joined by ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _merged(first: DataFrame, second: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of both tables: ``keys``, and each row as ``first`` or ``second``, the other null."""
    return first.select(*keys, F.struct(*first.columns).alias("first")).unionByName(
        second.select(*keys, F.struct(*second.columns).alias("second")), allowMissingColumns=True
    )


def in_sentences(spans: DataFrame, sentences: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``spans`` with the ``sent_idx`` of their sentence; those that cross a sentence's end are dropped."""
    rows = _merged(sentences.select(*keys, "sent_idx", "begin", "end"), spans, keys)
    order = Window.partitionBy(*keys).orderBy(F.coalesce("first.begin", "second.begin"), F.col("second").isNotNull())
    held = rows.withColumn("first", F.last("first", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return held.where(F.col("second").isNotNull() & (F.col("second.end") <= F.col("first.end"))).select("second.*", "first.sent_idx")


def with_last_before(spans: DataFrame, owners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``spans`` with ``owner``, the row of ``owners`` that ends last before they begin; others are dropped.

    ``keys`` bound the search, such as document and sentence.  Of owners that end at the same place the longest counts.
    """
    rows = _merged(owners, spans, keys)
    order = Window.partitionBy(*keys).orderBy(
        F.coalesce("first.end", "second.begin"), F.col("first").isNotNull(), F.desc("first.begin")
    )
    held = rows.withColumn("first", F.last("first", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return held.where(F.col("first").isNotNull() & F.col("second").isNotNull()).select("second.*", F.col("first").alias("owner"))


def joined_spans(spans: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Spans that share characters as one row, that of the first (then longest) one with the last ``end`` of all."""
    order = Window.partitionBy(*keys).orderBy("begin", F.desc("end"))
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("_new", (reach.isNull() | (reach < F.col("begin"))).cast("int"))
    marked = marked.withColumn("_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct("begin", -F.col("end"))
    others = [c for c in spans.columns if c not in (*keys, "end")]
    return marked.groupBy(*keys, "_group").agg(
        *(F.min_by(c, place).alias(c) for c in others), F.max("end").alias("end")
    ).select(*spans.columns)


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` replaced: structs of ``begin, end, marker`` in text order that share no characters."""
    step = lambda done, span: F.struct(
        F.concat(done["out"], F.substring(text, done["next"] + 1, span["begin"] - done["next"]), span["marker"]).alias("out"),
        (span["end"] + 1).alias("next"),
    )
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("next"))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["next"] + 1, F.length(text))))


def without_overlaps(spans: DataFrame, order: Sequence[Column], keys: Sequence[str]) -> DataFrame:
    """The spans kept by taking them in ``order`` and skipping each that overlaps one already taken.

    Overlapping spans form chains; a chain lies within one sentence or text and is decided in a single pass over its sorted rows.
    """
    chains = Window.partitionBy(*keys).orderBy("begin", "end")
    reach = F.max("end").over(chains.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("_new", (reach.isNull() | (reach < F.col("begin"))).cast("int"))
    marked = marked.withColumn("_chain", F.sum("_new").over(chains.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = marked.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, "_chain").orderBy(*order)))
    row = F.struct("_rank", *spans.columns)
    free = lambda taken, span: ~F.exists(taken, lambda t: (t["begin"] <= span["end"]) & (span["begin"] <= t["end"]))
    gathered = ranked.groupBy(*keys, "_chain").agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    taken = F.aggregate(
        "_rows", F.slice("_rows", 1, 1), lambda done, span: F.when(free(done, span), F.concat(done, F.array(span))).otherwise(done)
    )
    return gathered.select(F.inline(taken)).select(*spans.columns)
