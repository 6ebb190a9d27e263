"""Mixing sources to target sizes by Pareto order sampling.

Each source gets a target in words.  Inside a source, longer documents are
preferred: expected copies grow with the number of binary digits of a document's
length, up to a limit.  The whole part of that number is certain.  For the rest,
every document draws a random number.  Its odds, divided by the odds of the
wanted chance, rank the documents of a source, and the first of them are taken
until the source has its words.  So the size is fixed while chances differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.ordering import SLICES, chance, word_count
from quarry.llm.shared import written
from quarry.sources.tables import read_table

WEIGHTS = (3, 1, 2)  # by the sources' order, repeating
SHARE = 1.5  # words of the mix per word of the input
MOST_COPIES = 2
SEED = 29


def filled(table: DataFrame, group: Sequence[str], total: Column, weight: Column, most: Column) -> Column:
    """Split each group's ``total`` by weight, no row above ``most``, the excess shared out again by weight.

    Rows fill up in the order of ``most / weight``.  The common level per weight
    rises while rows fill up and falls afterwards, so its maximum is the answer.
    """
    rows = Window.partitionBy(*group).orderBy(most / weight)
    full = F.coalesce(F.sum(most).over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (total - full) / F.sum(weight).over(rows.rowsBetween(0, Window.unboundedFollowing))
    return table.withColumn("level", level).withColumn(
        "allotted", F.least(most, weight * F.max("level").over(Window.partitionBy(*group)))
    ).drop("level")


def features(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with ``size`` in words, ``stratum`` (the source, null last), ``digits`` and ``draw``."""
    source = F.col("source").cast("string")
    size = word_count(F.col("text"))
    return docs.withColumns({
        "size": size,
        "stratum": F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source)),
        "draw": chance(F.col("doc_id"), F.col("text"), seed=seed),
    }).withColumn("digits", F.length(F.bin("size")))


def order() -> Column:
    """Random odds over wanted odds, mapped from 0..infinity to 0..1; null where no chance is wanted."""
    odds = F.try_divide(F.col("draw") * (1 - F.col("wanted")), (1 - F.col("draw")) * F.col("wanted"))
    return odds / (1 + odds)


def allotment(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Per source and length class: certain copies, wanted chance of one more, and the last rank taken.

    One row per source and class of lengths, whatever the number of documents:
    ``(stratum, digits, source_size, target, certain, wanted, last)``.
    """
    classes = written(sized.groupBy("stratum", "digits").agg(F.sum("size").alias("words")), "classes")
    sources = classes.groupBy("stratum").agg(F.sum("words").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.select(
        "*",
        F.get(cycle, (F.row_number().over(Window.orderBy("stratum")) - 1) % len(weights)).alias("weight"),
        (F.lit(share) * F.sum("source_size").over(Window.partitionBy())).alias("total"),
    )
    sources = filled(sources, [], F.col("total"), F.col("weight"), F.lit(most) * F.col("source_size"))
    sources = sources.select("stratum", "source_size", F.col("allotted").alias("target"))
    plan = filled(
        classes.where("words > 0").join(sources, "stratum"), ["stratum"],
        F.col("target"), F.col("digits") * F.col("words"), F.lit(most) * F.col("words"),
    )
    copies = F.round(F.col("allotted") / F.col("words"), 9)
    plan = written(
        plan.select("stratum", "digits", "words", "target", F.floor(copies).alias("certain"), (copies - F.floor(copies)).alias("wanted")),
        "copies",
    )
    missing = plan.groupBy("stratum").agg((F.max("target") - F.sum(F.col("certain") * F.col("words"))).alias("missing"))
    ranked = sized.join(plan.where("wanted > 0"), ["stratum", "digits"]).select("stratum", "size", order().alias("place"))
    ranked = ranked.withColumn("slice", F.floor(F.col("place") * SLICES))
    by_slice = Window.partitionBy("stratum").orderBy("slice")
    slices = ranked.groupBy("stratum", "slice").agg(F.sum("size").alias("words"))
    slices = slices.withColumn("before", F.sum("words").over(by_slice) - F.col("words")).join(missing, "stratum")
    edge = slices.where("before < missing").groupBy("stratum").agg(
        F.max(F.struct("slice", (F.col("missing") - F.col("before")).alias("left"))).alias("edge")
    ).select("stratum", "edge.*")
    by_place = Window.partitionBy("stratum").orderBy("place")
    last = (
        ranked.join(edge, ["stratum", "slice"])
        .withColumn("middle", F.sum("size").over(by_place) - F.col("size") / 2)
        .groupBy("stratum")
        .agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("left"), F.col("place"))), F.max("slice") / SLICES - 1e-15).alias("last"))
    )
    everything = classes.select("stratum", "digits").join(sources, "stratum").join(
        plan.select("stratum", "digits", "certain", "wanted"), ["stratum", "digits"], "left"
    )
    return written(everything.join(last, "stratum", "left").na.fill({"certain": 0, "wanted": 0.0, "last": -1.0}), "allotment")


def copies() -> Column:
    """Copies that a document gets, from its features and its class's allotment."""
    return F.col("certain") + ((F.col("wanted") > 0) & (order() <= F.col("last"))).cast("long")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """The mix: every row of ``docs`` as often as it is taken, with the same columns.

    Null texts and texts without words have no size and are not taken; null is a source
    of its own.  Equal rows are taken alike.  Texts are never shuffled: a row's copies
    follow from its own values and the small table of allotments.
    """
    columns = docs.columns
    rows = docs.select(F.struct("*").alias("row"), *[docs[c] for c in ("doc_id", "source", "text")])
    rows = features(rows)
    plan = allotment(written(rows.select("stratum", "digits", "size", "draw"), "sizes"), weights, share, most)
    taken = rows.join(plan, ["stratum", "digits"]).where("size > 0")
    repeated = taken.select("row", F.explode(F.array_repeat(F.lit(True), copies().cast("int"))))
    return repeated.select(*[F.col("row")[c].alias(c) for c in columns])


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    docs = features(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    sized = written(docs.select("doc_id", "source", "stratum", "digits", "size", "draw"), "sizes")
    return sized.join(allotment(sized), ["stratum", "digits"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"), "source"
    )
