from pyspark.sql import functions as F

from quarry.plans import files
from quarry.sources import records as R
from quarry.sources.lines import read_lines
from quarry.sources.tables import fresh_dir


def test_staff_lines(spark):
    rows = [
        ("a.csv", 1, "81055,VELL,BUYER,23260,5/1/2023,3641,30"),
        ("a.csv", 2, "81056,ASH,CLERK,NULL,12/31/1999,100,10"),
        ("a.csv", 3, "81057,ASH,CLERK,,1/2/2000,100,10"),
        ("a.csv", 4, "EMPNO,ENAME,DESIGNATION,MANAGER,HIRE_DATE,SAL,DEPTNO"),
        ("a.csv", 5, "1,X,Y,2,2/30/2000,1,1"),
        ("a.csv", 6, "1,X,Y,2,2/3/2000,1"),
        ("a.csv", 7, "1,X,Y,abc,2/3/2000,1,1"),
    ]
    good, bad = R.parse_staff_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert sorted(r.line_no for r in good.collect()) == [1, 2, 3]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5, 6, 7]
    g = {r.line_no: r for r in good.collect()}
    assert g[2].manager is None and g[1].manager == 23260 and str(g[2].hire_date) == "1999-12-31"


def test_employee_json_matches_keys_ignoring_case(spark):
    # Made-up staff records for the test, including broken bodies.
    rows = [
        (1, "f", '{"firstName": "\\u00c9lodie", "lastname": "O\'Farrel", "phoneNumber": null, "startDate": "2020"}'),
        (2, "f", '{\n   "firstName": "Evrin",\n   "lastName": "Calloway"\n}'),
        (3, "f", '{"firstName": "Cut'),
        (4, "f", "[1, 2]"),
        (5, "f", '{"a": 1} trailing'),
    ]
    good, bad = R.parse_employee_json(spark.createDataFrame(rows, "rec_id long, file_name string, body string"))
    g = {r.rec_id: r for r in good.collect()}
    assert set(g) == {1, 2}
    assert g[1].firstName == "Élodie" and g[1].lastName == "O'Farrel" and g[1].phoneNumber is None
    assert g[1].startDate == "2020" and g[2].lastName == "Calloway"
    assert sorted(r.rec_id for r in bad.collect()) == [3, 4, 5]


def test_drop_header_lines(spark, odd):
    out = files.drop_header_lines(spark, odd)
    src = spark.read.parquet(f"{odd}/text_lines.parquet").where(F.col("file_name").endswith(".csv"))
    first = src.groupBy("file_name").agg(F.min_by("line", "line_no").alias("h"))
    kept = src.join(first, "file_name").where(F.col("line") != F.col("h")).drop("h")
    assert out.exceptAll(kept).count() == 0 and kept.exceptAll(out).count() == 0 and out.count() > 0


def test_read_lines_numbers_lines_across_splits(spark):
    base = fresh_dir(spark, "t-lines")
    lines = [f"line {i}" if i % 7 else "" for i in range(30000)]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(base)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_lines(spark, base)
        assert got.rdd.getNumPartitions() > 1 or spark.read.text(base).rdd.getNumPartitions() > 1
        rows = sorted((r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [(i + 1, x) for i, x in enumerate(lines)]


def test_read_lines_reads_small_files_once(spark):
    base = fresh_dir(spark, "t-small")
    # Made-up texts with all kinds of line ends; only the third file is large enough to be split.
    texts = ["a\r\n\n b \rc", "\ufeffx\n\r\n", "line\n" * 40000, "", "\n"]
    for i, text in enumerate(texts):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\0").text(f"{base}/{i}")
    wanted = {(i, n, x) for i, text in enumerate(texts) for n, x in enumerate((text.lstrip("\ufeff") + "\0").splitlines(), 1)}
    got = read_lines(spark, base)
    assert "binaryFile" in got._jdf.queryExecution().toString()
    place = F.regexp_extract("file_path", r"/(\d)/[^/]*$", 1).cast("int")
    rows = got.select(place, "line_no", "line").collect()
    assert len(rows) == len(wanted) and set(map(tuple, rows)) == wanted


def test_catalog_csv_round_trip_keeps_values(spark):
    rows = [(1, "variable", ' A,"b" ', "line\nbreak", None), (1, "variable", ' A,"b" ', "line\nbreak", None), (2, "simple", "", "é", "x")]
    df = spark.createDataFrame(rows, "id bigint, type string, sku string, name string, parent string")
    full = df.select(*[F.col(c) for c in df.columns], *[F.lit(None).cast(t).alias(n) for n, t in [
        ("published", "int"), ("is_featured", "int"), ("visibility", "string"), ("short_description", "string"),
        ("description", "string"), ("sale_price_starts", "string"), ("in_stock", "int"), ("stock", "bigint"),
        ("weight_lbs", "double"), ("regular_price", "bigint"), ("sale_price", "string"), ("categories", "string"),
        ("images", "string"), ("attribute_1_name", "string"), ("attribute_1_values", "string"),
        ("attribute_2_name", "string"), ("attribute_2_values", "string")]])
    cols = [c.split()[0] for c in R.CATALOG_SCHEMA.split(", ")]
    full = full.select(*cols)
    path = fresh_dir(spark, "t-catalog")
    R.write_catalog_csv(full, path, parts=2)
    back = R.read_catalog_csv(spark, path)
    assert back.exceptAll(full).count() == 0 and full.exceptAll(back).count() == 0


def test_read_phrase_file(spark):
    from quarry.operators.matchers import match_phrases
    from quarry.sources.lines import read_phrase_file

    base = fresh_dir(spark, "t-phrases")
    spark.createDataFrame([("  Renewal Date ",), ("",), ("renewal date",), ("   ",), ("term end",)], "value string").coalesce(
        1
    ).write.option("lineSep", "\r\n").text(base)
    phrases = read_phrase_file(spark, base)
    assert sorted(r.phrase for r in phrases.collect()) == ["Renewal Date", "renewal date", "term end"]
    docs = spark.createDataFrame([(1, "The renewal  DATE and Term End.")], "doc_id bigint, text string")
    assert [(r.begin, r.end, r.phrase) for r in match_phrases(docs, phrases).orderBy("begin").collect()] == [
        (4, 16, "renewal date"),
        (22, 29, "term end"),
    ]


def test_only_single_valid_json_objects_are_accepted(spark):
    good = ['{"userId": "1"}', ' {"userId": "a\\u0041",\n "region": null} \n', '{"userId": "x}] y"}', "{}"]
    bad = ["{'a': 'b'}", '{"a": "1"} {"b": "2"}', '{"a": "1"}}', '{"a": "1"}]', '{"a": NaN}', '[{"a": "1"}]', '{"a": "1"', "", "7", '{"a": "1"}, {"b": "2"}', None]
    rows = [(i, body) for i, body in enumerate(good + bad)]
    accepted, rejected = R.parse_employee_json(spark.createDataFrame(rows, "i int, body string"))
    assert sorted(row.i for row in accepted.collect()) == [0, 1, 2, 3] and rejected.count() == len(bad)
    assert {row.i: row.userId for row in accepted.collect()} == {0: "1", 1: "aA", 2: "x}] y", 3: None}


def test_catalogue_export_quotes_every_string(spark, tmp_path):
    """Made-up products with commas, quotes, line breaks, empty strings and nulls."""
    kinds = [column.split() for column in R.CATALOG_SCHEMA.split(", ")]
    texts = ["a,b", 'say "hi"', "two\nlines", "", None, " edge ", "é", "plain"]
    rows = [tuple(text if kind == "string" else (1.5 if kind == "double" else k) for _, kind in kinds) for k, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[0]], R.CATALOG_SCHEMA)
    R.write_catalog_csv(table, f"{tmp_path}/csv", 3)
    back = R.read_catalog_csv(spark, f"{tmp_path}/csv")
    assert back.count() == 9 and back.exceptAll(table).count() == 0
    written = [path.read_text() for path in (tmp_path / "csv").glob("part=*/part-*")]
    assert len(written) == 3 and all(text.startswith("id,type,") for text in written) and any('7,"plain","plain"' in text for text in written)
