"""Helpers shared by the streaming jobs: sources, progress and exact sinks.

Every job reads a folder of Parquet files as a stream and processes each
micro-batch with ``foreachBatch``.  The checkpoint folder records which batches
are committed, so a restart resumes after the last one.  A batch that ran but
was not committed runs again.  Each batch has a part of the output table to
itself, which counts once it is complete and is then never written again, so
nothing is lost or stored twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


# Size of the files in one batch when their number isn't given.
BATCH_BYTES = 256 << 20


def parquet_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over the Parquet files under ``path``, a few files per batch.

    With None, a batch takes files up to ``BATCH_BYTES``: each batch has fixed costs, which
    many small files would multiply.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def complete_parts(spark: SparkSession, table: str, batch: str = "*") -> list[str]:
    """Folders of ``table`` that a finished write left, in order; what a stopped one left is not among them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/batch_id={batch}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(one.getPath().getParent().toString() for one in found or ())


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Store a batch's rows in their part of ``table``, unless an earlier run of the batch already has."""
    if not complete_parts(df.sparkSession, table, str(batch_id)):
        df.write.parquet(f"{table.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows that batches have stored in ``table``."""
    parts = complete_parts(spark, table)
    return spark.read.option("basePath", table).parquet(*parts).drop("batch_id", "attempt")


def run_until_done(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> StreamingQuery:
    """Run ``handler`` on every available batch, then stop; progress is checkpointed."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
