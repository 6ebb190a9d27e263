"""From raw documents to token ids: clean, deduplicate, mix, encode.

Each stage takes ``(spark, docs, root)``, works on all that the stage before it kept,
and returns rows that are stored before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import byte_pairs, jaccard_join, line_rules, mixing, repeats
from quarry.llm.shared import written
from quarry.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop bad lines, and documents that are short, repetitive or mostly bad lines."""
    return line_rules.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return jaccard_join.distinct_documents(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    return repeats.without_repeats(docs)


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that sources reach their target sizes, some of them twice."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace texts by their token ids."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
