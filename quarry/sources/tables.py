"""Locating input tables and the shared folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables put them here, so every
    executor can reach them and a lost executor's work can be recomputed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs, "
            "e.g. SparkSession.builder.config('spark.checkpoint.dir', 'hdfs:///tmp/quarry')"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared work folder."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_stream_path(root: str, name: str) -> str:
    """A path that lets the file stream source read the table ``name``.

    The stream source lists a folder or a glob; a glob that names the table's
    file works whether the table is one Parquet file or a folder of them.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared folder.

    Used where several branches of one job read the same shuffled rows: the
    checkpoint keeps the rows' partitioning and ordering, so the branches
    neither repeat the shuffle's reduce-side work nor add an exchange, and a
    lost executor re-reads the checkpoint instead of recomputing the lineage.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
