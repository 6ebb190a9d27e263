"""Tables with one row per key that are kept current by merging new rows into them.

A table is cut into parts by a column such as the month.  A merge writes the parts that it
changes to a new version folder and leaves all others alone; a part's current rows are those
of its newest complete version.  A merge that was stopped midway leaves nothing that is read,
and one that brings nothing new writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(one.getPath().toString() for one in found or ())


def current_parts(spark: SparkSession, table: str) -> list[str]:
    """The folder of each part's newest complete version."""
    parts = {}
    for done in _folders(spark, f"{table.rstrip('/')}/version=*/_SUCCESS"):
        for folder in _folders(spark, f"{done.removesuffix('/_SUCCESS')}/*=*"):
            parts[folder.rsplit("/", 1)[1]] = folder
    return list(parts.values())


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's current rows with the part's column last; None if nothing is stored yet."""
    folders = current_parts(spark, table)
    return spark.read.option("basePath", table).parquet(*folders).drop("version") if folders else None


def merge(rows: DataFrame, table: str, keys: Sequence[str], order: str, part: str) -> None:
    """Store ``rows`` whose key is new or whose ``order`` is later than the stored row's.

    ``rows`` has each key once; ``part`` names a column that the key decides.
    """
    spark = rows.sparkSession
    stored = read_current(spark, table)
    if stored is not None:
        stored = stored.withColumn(part, F.col(part).cast(rows.schema[part].dataType)).select(*rows.columns)
        known = stored.select(*keys, F.col(order).alias("_stored"))
        same = [rows[key] == known[key] for key in keys] + [known["_stored"] >= rows[order]]
        rows = rows.join(known, same, "left_anti")
    rows = rows.persist()
    try:
        touched = [row[0] for row in rows.select(part).distinct().collect()]  # a table has few parts
        if not touched:
            return
        if stored is not None:
            kept = stored.where(F.col(part).isin(touched)).join(rows.select(*keys), list(keys), "left_anti")
            rows = rows.unionByName(kept.select(*rows.columns))
        last = max((int(one.rsplit("=", 1)[1]) for one in _folders(spark, f"{table.rstrip('/')}/version=*")), default=0)
        rows.repartition(part, *keys).write.partitionBy(part).parquet(f"{table.rstrip('/')}/version={last + 1:09d}")
    finally:
        rows.unpersist()
