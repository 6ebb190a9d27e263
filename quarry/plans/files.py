"""Jobs over raw text files (``text_lines``), staff records and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import records as R
from quarry.sources.tables import fresh_dir, read_table
from quarry.sources.writers import write_csv



def count_matching_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per file: all lines, lines containing 'a' and lines containing 'b'.

    One aggregation with conditional counts; partial counts combine map-side,
    so a file holding a tenth of all lines is no hot spot.
    """
    lines = read_table(spark, root, "text_lines").select("file_name", "line")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line").contains("a")).alias("n_with_a"),
        F.count_if(F.col("line").contains("b")).alias("n_with_b"),
    )


def drop_header_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each CSV export except those identical to the file's first line.

    The header per file is found with a map-side ``min_by`` aggregate (one row
    per file) and joined back, broadcast when the file count allows.
    """
    lines = read_table(spark, root, "text_lines").where(F.col("file_name").endswith(".csv"))
    lines = lines.select("file_name", "line_no", "line")
    heads = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("_header"))
    return lines.join(heads, "file_name").where(F.col("line") != F.col("_header")).select("file_name", "line_no", "line")


def parse_staff_csv_lines(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed staff rows from the export lines; malformed lines written aside."""
    good, bad = R.parse_staff_lines(drop_header_lines(spark, root))
    bad.select("file_name", "line_no", "line").write.mode("errorifexists").parquet(
        rejects_dir or fresh_dir(spark, "staff-rejects")
    )
    return good


def employee_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Valid staff records and the quarantine of invalid JSON bodies."""
    return R.parse_employee_json(read_table(spark, root, "employee_json").select("rec_id", "file_name", "body"))


def read_employee_json(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Staff JSON records as typed columns; invalid bodies written to a quarantine."""
    good, bad = employee_records(spark, root)
    bad.select("rec_id", "file_name", "body").write.mode("errorifexists").parquet(
        quarantine_dir or fresh_dir(spark, "employee-quarantine")
    )
    return good.select("rec_id", *R.EMPLOYEE_FIELDS)


def employee_json_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write all valid staff records as CSV and a renamed two-name CSV with header."""
    good, _ = employee_records(spark, root)
    base = out_dir or fresh_dir(spark, "employee-export")
    full = good.select("rec_id", "file_name", *R.EMPLOYEE_FIELDS)
    write_csv(full, f"{base}/all", header=False)
    named = good.select("rec_id", F.col("firstName").alias("fname"), F.col("lastName").alias("lastname"))
    write_csv(named, f"{base}/names", header=True)
    return named


def unpivot_catalog_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each product's SKU and name as (field, field_ord, value) rows, nulls kept."""
    cat = read_table(spark, root, "product_catalog").select("id", "sku", "name").dropDuplicates(["id"])
    return cat.unpivot("id", ["sku", "name"], "_col", "value").select(
        "id",
        F.when(F.col("_col") == "sku", "SKU").otherwise("Name").alias("field"),
        F.when(F.col("_col") == "sku", 1).otherwise(2).alias("field_ord"),
        "value",
    )
