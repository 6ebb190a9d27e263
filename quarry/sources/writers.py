"""Writers for the text-shaped outputs jobs hand to people and other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import fresh_dir


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: later actions read the stored rows instead of
    recomputing the plan, and a lost executor only costs a re-read.
    """
    path = fresh_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def escape_field(col: Column) -> Column:
    """Escape backslash, tab, carriage return and line feed for a TSV field."""
    out = F.regexp_replace(col.cast("string"), r"\\", r"\\\\")
    out = F.regexp_replace(out, "\t", r"\\t")
    out = F.regexp_replace(out, "\r", r"\\r")
    return F.regexp_replace(out, "\n", r"\\n")


def write_tab_lines(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """One escaped, tab-separated text line per row; fails if ``path`` exists."""
    line = F.concat_ws("\t", *[F.coalesce(escape_field(F.col(c)), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_csv(
    df: DataFrame, path: str, header: bool = True, null_as_quotes: bool = False, mode: str = "errorifexists"
) -> None:
    """CSV folder; with ``null_as_quotes`` a null is written as two double quotes."""
    w = df.write.mode(mode).option("header", header)
    w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if null_as_quotes:
        w = w.option("nullValue", '""')
    w.csv(path)


def write_delimited_lines(
    df: DataFrame,
    columns: Sequence[str],
    path: str,
    order: Sequence[str],
    sep: str = "\t",
    line_sep: str = "\r\n",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    together: Sequence[str] | None = None,
) -> None:
    """Headerless delimited text in a fixed row order, null as an empty field.

    Rows are range-partitioned and sorted within partitions by
    ``partition_by + order``, so part files concatenated in name order follow
    that order and a large output file is written by many tasks.  Rows that
    agree in ``together``, the first columns of ``order``, share a part file.
    No quoting is applied: the fields are corpus tokens.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    staged = df.select(*partition_by, *order, line.alias("value"))
    staged = staged.repartitionByRange(*partition_by, *(together or order)).sortWithinPartitions(*partition_by, *order)
    staged.select(*partition_by, "value").write.mode(mode).option("lineSep", line_sep).partitionBy(
        *partition_by
    ).text(path)
