"""Staff records held as JSON text, CSV exports and JSON array files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a staff record, matched against JSON keys without regard to case.
EMPLOYEE_FIELDS = [
    "userId", "jobTitleName", "firstName", "lastName", "preferredFullName",
    "employeeCode", "region", "phoneNumber", "emailAddress", "startDate",
]


def parse_employee_json(records: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """Parse JSON bodies into typed staff rows and a quarantine of invalid ones.

    A body is valid when it parses as one JSON object.  Keys are matched to
    the fields ignoring case; missing keys and JSON nulls give null, escapes
    are decoded and values are kept as written.  Other columns pass through.
    """
    others = [c for c in records.columns if c != body]
    # A parser stops after the first object.  What may follow it can't close both an array and an object.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", strict)
    nested = F.from_json(F.concat(F.lit('{"o":'), body, F.lit("}")), "o map<string,string>", strict)
    parsed = records.select(*others, F.col(body), listed.alias("_l"), nested.alias("_n"))
    only = (F.size("_l") == 1) & F.col("_n.o").isNotNull()
    parsed = parsed.select(*others, F.col(body), F.when(only, F.get("_l", F.lit(0))).alias("_m"))
    valid = parsed.where(F.col("_m").isNotNull())
    entries = F.map_entries("_m")

    def field(name: str) -> F.Column:
        hit = F.filter(entries, lambda e: F.lower(e["key"]) == name.lower())
        return F.get(hit, 0)["value"].alias(name)

    good = valid.select(*others, *[field(f) for f in EMPLOYEE_FIELDS])
    bad = parsed.where(F.col("_m").isNull()).select(*others, F.col(body))
    return good, bad


def parse_staff_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Comma-separated staff lines to typed rows and rejected lines.

    Exactly seven fields; empno, sal and deptno whole numbers; manager a whole
    number or null when empty or the text NULL; hire_date a real M/d/yyyy
    date.  Anything else, a header line included, is rejected.
    """
    others = [c for c in lines.columns if c != line]
    f = F.split(F.col(line), ",", -1)
    whole = r"^[+-]?\d+$"

    def num(i: int, typ: str) -> F.Column:
        v = F.get(f, i)
        return F.when(v.rlike(whole), v.try_cast(typ))

    mgr_text = F.get(f, 3)
    manager = F.when((mgr_text == "") | (mgr_text == "NULL"), F.lit(None).cast("bigint")).otherwise(num(3, "bigint"))
    hire_text = F.get(f, 4)
    hire = F.when(hire_text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(hire_text, "M/d/yyyy"))
    typed = lines.select(
        *others,
        F.col(line),
        (F.size(f) == 7).alias("_seven"),
        num(0, "bigint").alias("empno"),
        F.get(f, 1).alias("ename"),
        F.get(f, 2).alias("designation"),
        manager.alias("manager"),
        ((mgr_text == "") | (mgr_text == "NULL") | manager.isNotNull()).alias("_mgr_ok"),
        hire.alias("hire_date"),
        num(5, "bigint").alias("sal"),
        num(6, "int").alias("deptno"),
    )
    ok = (
        F.col("_seven")
        & F.col("empno").isNotNull()
        & F.col("_mgr_ok")
        & F.col("hire_date").isNotNull()
        & F.col("sal").isNotNull()
        & F.col("deptno").isNotNull()
    )
    ok = F.coalesce(ok, F.lit(False))
    good = typed.where(ok).select(*others, "empno", "ename", "designation", "manager", "hire_date", "sal", "deptno")
    bad = typed.where(~ok).select(*others, F.col(line))
    return good, bad


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of staff objects over many lines.

    Each file is read whole and parsed as an array of objects, so parallelism
    comes from the number of files.  Keys are matched to the fields ignoring
    case, exactly as :func:`parse_employee_json` does; ``recId`` gives
    ``rec_id``.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    objs = files.select(F.explode(F.from_json("value", "array<map<string,string>>")).alias("_m"))
    entries = F.map_entries("_m")

    def field(name: str) -> F.Column:
        return F.get(F.filter(entries, lambda e: F.lower(e["key"]) == name.lower()), 0)["value"]

    return objs.select(field("recId").cast("bigint").alias("rec_id"), *[field(f).alias(f) for f in EMPLOYEE_FIELDS])


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files of any layout into typed rows, one per object, nested fields included.

    A file may hold an array of objects or a single one, spread over many lines.  Fields
    and types come from all objects of all files: whole numbers are bigint, others
    double, and a field that an object lacks is null.  Parallelism comes from the number of files.
    """
    return spark.read.option("multiLine", "true").option("recursiveFileLookup", "true").json(path)


def field_types(df: DataFrame) -> DataFrame:
    """``(field, type)`` of each column, sorted by name."""
    return df.sparkSession.createDataFrame(sorted(df.dtypes), "field string, type string")


# Declared column types of the product catalogue export.
CATALOG_SCHEMA = (
    "id bigint, type string, sku string, name string, published int, is_featured int, visibility string, "
    "short_description string, description string, sale_price_starts string, in_stock int, stock bigint, "
    "weight_lbs double, regular_price bigint, sale_price string, categories string, images string, "
    "parent string, attribute_1_name string, attribute_1_values string, attribute_2_name string, "
    "attribute_2_values string"
)


# The CSV parser hands an unquoted empty field over as this marker and a quoted
# "" as an empty string, so nulls and empty strings stay apart.
_UNQUOTED_EMPTY = "\u0000"


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a quoted, headed catalogue CSV export with the declared schema.

    Quoted fields may hold commas, doubled quotes and line breaks, so the
    reader runs in multi-line mode; an empty unquoted field is null and two
    quotes are an empty string.  Spark's default would read both as null.
    """
    return (
        spark.read.schema(CATALOG_SCHEMA)
        .option("header", "true")
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_catalog_csv(df: DataFrame, path: str, parts: int = 4) -> None:
    """Write a table as ``parts`` headed CSV files, each in a folder of its own.

    Every string is in quotes, with inner quotes doubled; a null is an empty field without them.
    """
    quoted = [
        F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')) if kind == "string" else F.col(name).cast("string")
        for name, kind in df.dtypes
    ]
    line = F.concat_ws(",", *[F.coalesce(field, F.lit("")) for field in quoted])
    rows = df.select(F.pmod(F.xxhash64(*df.columns), F.lit(parts)).alias("part"), F.lit(1).alias("place"), line.alias("value"))
    heads = df.sparkSession.range(parts).select(F.col("id").alias("part"), F.lit(0), F.lit(",".join(df.columns)))
    files = rows.union(heads).repartition("part").sortWithinPartitions("part", "place")
    files.select("part", "value").write.mode("errorifexists").partitionBy("part").text(path)


# Declared columns of a headerless readings CSV export.
OBSERVATION_CSV_SCHEMA = (
    "sid string, date date, measure string, value double, m_flag string, q_flag string, s_flag string, obs_time string"
)


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless readings CSV with a declared schema and a yyyyMMdd date.

    Extra trailing fields are ignored; a day that is not a real date reads as
    null (permissive mode), so the caller can quarantine those rows.
    """
    return (
        spark.read.schema(OBSERVATION_CSV_SCHEMA)
        .option("header", "false")
        .option("dateFormat", "yyyyMMdd")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
