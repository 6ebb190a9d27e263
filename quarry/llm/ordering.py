"""Numbering rows by a place between 0 and 1 without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Equal slices of the places from 0 to 1; only one row per slice meets in a single task.
SLICES = 4096
WORD_BREAK = r"[\x20\x09-\x0D]"


def chance(*values: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends only on the values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(*values, F.lit(seed)), 11) / F.lit(float(1 << 53))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    edges = text.rlike(rf"^(?:{WORD_BREAK}|\z)").cast("long") + text.rlike(rf"{WORD_BREAK}\z").cast("long")
    return F.size(F.split(text, f"{WORD_BREAK}+")).cast("long") - edges


def numbered(rows: DataFrame, group: Sequence[str], place: str, ties: Sequence[str]) -> DataFrame:
    """``rows`` with ``rank`` (from 0, by ``place``, then ``ties``) and ``rows_in_group``.

    The group columns hold no nulls.  Places should be spread evenly: each slice of
    them is sorted by itself, and only the slices' row counts are added up per group.
    """
    sliced = rows.withColumn("slice", F.least(F.floor(F.col(place) * SLICES), F.lit(SLICES - 1)))
    keys = [*group, "slice"]
    counts = sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy(*group)
    earlier = counts.select(
        *keys,
        F.coalesce(F.sum("n").over(every.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.sum("n").over(every).alias("rows_in_group"),
    )
    within = Window.partitionBy(*keys).orderBy(place, *ties)
    return (
        sliced.withColumn("own", F.row_number().over(within))
        .join(earlier, keys)
        .withColumn("rank", F.col("earlier") + F.col("own") - 1)
        .drop("slice", "own", "earlier")
    )
