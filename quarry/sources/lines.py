"""Reading folders of text files as one row per line, with line numbers.

``spark.read.text`` splits large files across tasks, and rows carry no line
number.  Within one split the rows arrive in file order and get consecutive
``monotonically_increasing_id`` values, so a line's number is the number of
lines in earlier splits of the same file plus its position in its own split.
Only the per-split counts (one row per split) are aggregated and broadcast
back; no task ever holds a large file whole.

Small files are read whole and once: with many of them, opening a file costs
more than its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Files up to this many bytes are read whole.
SMALL_FILE = 1 << 17
# Names of compressed files, which are unpacked line by line.
COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst|zstd)$"


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Lines of every file under ``path``: ``(file_path, line_no, line)``.

    With ``recursive=False`` partition folders such as ``key=value`` are
    discovered and their columns come first.

    Blank and white-space-only lines are kept; LF, CRLF and CR line ends are
    all removed.  ``line_no`` counts from 1 in file order.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    small = (F.col("_metadata.file_size") <= SMALL_FILE) & ~F.col("_metadata.file_name").rlike(COMPRESSED)
    raw = reader.text(path)
    extra = [c for c in raw.columns if c != "value"]
    few = _lines_of_small_files(reader.format("binaryFile").load(path).where(small), extra)
    return few.unionByName(_lines_of_split_files(raw.where(~small), extra))


def _lines_of_small_files(files: DataFrame, extra: list[str]) -> DataFrame:
    """Lines of files given whole, as ``spark.read.text`` would split them."""
    text = F.col("content").cast("string")
    lines = F.split(F.regexp_replace(text, "^\ufeff|(?:\r\n|\r|\n)\\z", ""), "\r\n|\r|\n", -1)
    return files.where(~text.isin("", "\ufeff")).select(
        *extra, F.col("_metadata.file_path").alias("file_path"), F.posexplode(lines).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("long") + 1)


def _lines_of_split_files(raw: DataFrame, extra: list[str]) -> DataFrame:
    """Lines of files that several tasks may share, numbered by the lines in earlier splits."""
    staged = raw.select(
        *extra,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = staged.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    w = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "block", "_p0", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return staged.join(offsets, ["file_path", "block"]).select(
        *extra,
        "file_path", (F.col("_off") + F.col("_pos") - F.col("_p0") + 1).cast("long").alias("line_no"), "line"
    )


def read_phrase_file(spark: SparkSession, path: str) -> DataFrame:
    """A phrase dictionary stored as text, one phrase per line: ``(phrase)``.

    Lines are trimmed of white space, empty lines are dropped and repeats kept
    once; tokenizing and lower-casing happen when the dictionary is matched.
    """
    lines = spark.read.text(path)
    phrase = F.regexp_replace("value", r"^\s+|\s+$", "")
    return lines.select(phrase.alias("phrase")).where(F.length("phrase") > 0).distinct()
