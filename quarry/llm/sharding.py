"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seed and numbered.  A row's number as a
fraction of its source's rows is its place on a common line, where the sources are
thus evenly interleaved.  Cutting that line into equal parts gives shards of equal
row counts in which every source has its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ordering import chance, numbered
from quarry.llm.shared import written
from quarry.sources.tables import read_table

SHARDS = 24


def interleave(rows: DataFrame, source: str = "source", shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's gapless position in its shard.

    Row counts of shards differ by one at most.  Null is a source of its own.  Equal
    rows are interchangeable, so a rerun gives the same result.  Columns named
    ``shard`` or ``slot`` are replaced.  All other columns move along twice, so give
    keys rather than long texts where that matters.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    columns = [rows[c] for c in kept]
    shuffled = rows.select(
        F.struct(*columns).alias("row"),
        F.concat(F.when(rows[source].isNull(), "1").otherwise("0"), F.coalesce(rows[source].cast("string"), F.lit(""))).alias("stratum"),
        chance(*columns, seed=seed).alias("draw"),
    )
    ranked = numbered(written(shuffled, "shuffled"), ["stratum"], "draw", ["row"])
    placed = ranked.select("row", "stratum", "draw", ((F.col("rank") + F.col("draw")) / F.col("rows_in_group")).alias("place"))
    line = numbered(written(placed, "placed"), [], "place", ["stratum", "row"])
    n, count = F.col("rows_in_group"), F.lit(shards).cast("long")
    shard = F.floor(F.col("rank") * count / n)
    shard = F.when(F.col("rank") * count < shard * n, shard - 1).otherwise(shard)
    first = F.ceil(shard * n / count)
    return line.select("row.*", shard.cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, rows in the order of their slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and a checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return interleave(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
