"""Keeping intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.sources.tables import fresh_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once into a new Parquet table of the shared work folder.

    Later steps read the table, so neither several readers nor a lost executor
    make Spark compute it again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
