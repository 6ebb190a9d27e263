import re

from pyspark.sql import functions as F

from quarry.functions.patterns import TOKEN_PATTERN
from quarry.operators import matchers as M
from quarry.operators import text as T
from quarry.plans import documents as D

GOLDEN = "Norvale Inc. set the Renewal Date 03/04/2031 at 5% for ZX-900."


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_tokenize_golden(spark):
    rows = T.tokenize(docs(spark, [(1, GOLDEN)])).orderBy("tok_idx").collect()
    assert [r.token for r in rows] == [
        "Norvale", "Inc", ".", "set", "the", "Renewal", "Date", "03/04/2031", "at", "5%", "for", "ZX-900", ".",
    ]
    assert (rows[7].begin, rows[7].end) == (34, 43)
    assert (rows[0].begin, rows[0].end) == (0, 6)


def test_tokenize_matches_python_regex_and_slices_back(spark, odd):
    src = T.unique_documents(spark.read.parquet(f"{odd}/doc_texts.parquet").select("doc_id", "text"))
    got = T.tokenize(src)
    # Offsets slice back to the token text.
    bad = got.join(src, "doc_id").where(F.substring("text", F.col("begin") + 1, F.col("end") - F.col("begin") + 1) != F.col("token"))
    assert bad.count() == 0
    # Brute force: Python's re over the same texts, code-point offsets.
    expected = set()
    for r in src.collect():
        if r.text is None:
            continue
        for i, m in enumerate(re.finditer(TOKEN_PATTERN, r.text)):
            expected.add((r.doc_id, i, m.start(), m.end() - 1, m.group(0)))
    actual = {(r.doc_id, r.tok_idx, r.begin, r.end, r.token) for r in got.collect()}
    assert actual == expected and actual


def test_blank_and_null_documents_give_no_tokens(spark):
    d = docs(spark, [(1, None), (2, ""), (3, "  \t\n "), (4, "😀 ok.")])
    rows = T.tokenize(d).collect()
    assert {r.doc_id for r in rows} == {4}
    assert [(r.token, r.begin) for r in sorted(rows, key=lambda r: r.tok_idx)] == [("😀", 0), ("ok", 2), (".", 4)]


def test_sentences(spark):
    text = "Norvale Inc. set it. The U.S. office is open!  Dr. Vell met Mr. Ash.\nNext line? yes"
    rows = T.split_sentences(docs(spark, [(1, text)])).orderBy("sent_idx").collect()
    assert [r.text for r in rows] == [
        "Norvale Inc. set it.", "The U.S. office is open!", "Dr. Vell met Mr. Ash.", "Next line?", "yes",
    ]
    for r in rows:
        assert text[r.begin : r.end + 1] == r.text
    one = T.split_sentences(docs(spark, [(2, GOLDEN)])).collect()
    assert [(r.begin, r.end) for r in one] == [(0, 61)]


def test_tokenize_sentences_equals_document_tokens(spark, odd):
    src = spark.read.parquet(f"{odd}/doc_texts.parquet")
    a = T.tokenize_sentences(src).select("doc_id", "begin", "end", "token")
    b = T.tokenize(src).select("doc_id", "begin", "end", "token")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_match_phrases_golden_overlaps_and_case(spark):
    phrases = spark.createDataFrame([("renewal date",), ("  Renewal  Date ",), ("date 03/04/2031",), ("",)], "phrase string")
    d = docs(spark, [(1, GOLDEN), (2, "😀 RENEWAL   date renewal date")])
    rows = sorted(M.match_phrases(d, phrases).collect(), key=lambda r: (r.doc_id, r.begin, r.end))
    assert [(r.doc_id, r.begin, r.end, r.phrase, r.text) for r in rows] == [
        (1, 21, 32, "renewal date", "Renewal Date"),
        (1, 29, 43, "date 03/04/2031", "Date 03/04/2031"),
        (2, 2, 15, "renewal date", "RENEWAL   date"),
        (2, 17, 28, "renewal date", "renewal date"),
    ]


def test_match_dates(spark):
    text = "On 03/04/2031, 2/29/2024, 02/30/2023, 12-5-2020, 2031-3-4, March 4, 2031, 4 march 2031 and 13/45/2022 x1/2/2020"
    rows = sorted(M.match_dates(docs(spark, [(1, text)])).collect(), key=lambda r: r.begin)
    assert [(r.text, r.value) for r in rows] == [
        ("03/04/2031", "2031/03/04"),
        ("2/29/2024", "2024/02/29"),
        ("12-5-2020", "2020/12/05"),
        ("2031-3-4", "2031/03/04"),
        ("March 4, 2031", "2031/03/04"),
        ("4 march 2031", "2031/03/04"),
    ]
    for r in rows:
        assert text[r.begin : r.end + 1] == r.text


def test_relative_dates(spark):
    text = (
        "today, Tomorrow, yesterday; next week, last month, next year; next Friday, last Thursday, "
        "this Sunday; 3 weeks ago, in 2 months, 1 day ago; 24 January; Feb 30; March 4, 2031"
    )
    rows = sorted(M.resolve_relative_dates(docs(spark, [(1, text)])).collect(), key=lambda r: r.begin)
    assert [(r.text, r.value) for r in rows] == [
        ("today", "2024/01/11"),
        ("Tomorrow", "2024/01/12"),
        ("yesterday", "2024/01/10"),
        ("next week", "2024/01/18"),
        ("last month", "2023/12/11"),
        ("next year", "2025/01/11"),
        ("next Friday", "2024/01/12"),
        ("last Thursday", "2024/01/04"),
        ("this Sunday", "2024/01/14"),
        ("3 weeks ago", "2023/12/21"),
        ("in 2 months", "2024/03/11"),
        ("1 day ago", "2024/01/10"),
        ("24 January", "2024/01/24"),
    ]


def test_contacts(spark):
    # Made-up contact details for the test.
    text = (
        "Mail Ana.Vell+x@Mail.Example.net. or call +1 (555) 555-0123, 555-0166 or 555.123.4567. "
        "Card 4111-1111-1111-1111, IP 10.20.30.40, id 12555-01234. "
        "Write to 4912 Old  Mill Dr, Kestrel Point, IL 20866 or 1570 Tanner's Lane, Ironvale, GA 19562."
    )
    rows = sorted(M.extract_contacts(docs(spark, [(1, text)])).collect(), key=lambda r: (r.kind, r.begin))
    got = [(r.kind, r.value) for r in rows]
    assert got == [
        ("address", "4912 Old Mill Dr, Kestrel Point, IL 20866"),
        ("address", "1570 Tanner's Lane, Ironvale, GA 19562"),
        ("email", "ana.vell+x@mail.example.net"),
        ("phone", "5555550123"),
        ("phone", "5550166"),
        ("phone", "5551234567"),
    ]
    for r in rows:
        assert text[r.begin : r.end + 1] == r.text


def test_finish_annotations_keeps_empty_documents(spark):
    d = docs(spark, [(1, "a b."), (2, None), (3, " ")])
    out = {r.doc_id: r for r in T.finish_annotations(d, T.tokenize(d)).collect()}
    assert out[1].tokens == ["a", "b", "."] and out[1].begins == [0, 2, 3]
    assert out[2].tokens == [] and out[3].tokens == []


def test_zip_lists_pads_with_nulls(spark):
    toks = spark.createDataFrame([(1, 0, 0, "a"), (1, 1, 0, "b"), (1, 2, 0, "c")], "doc_id bigint, o1 int, o2 int, v string")
    dates = spark.createDataFrame([(1, 5, 0, "d1")], "doc_id bigint, o1 int, o2 int, v string")
    rows = D.zip_lists({"token": toks, "date": dates}).orderBy("pos").collect()
    assert [(r.pos, r.token, r.date) for r in rows] == [(0, "a", "d1"), (1, "b", None), (2, "c", None)]


def test_results_do_not_depend_on_partitioning(spark, small):
    src = spark.read.parquet(f"{small}/doc_texts.parquet").select("doc_id", "text")
    phrases = spark.read.parquet(f"{small}/phrase_list.parquet")
    a = M.find_all(T.unique_documents(src), phrases, ["doc_id"])
    b = M.find_all(T.unique_documents(src.repartition(3)), phrases, ["doc_id"])
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_document_annotations_are_ordered_and_complete(spark, small):
    out = D.document_annotations(spark, small)
    row = out.orderBy("doc_id").first()
    begins = [a.begin for a in row.token]
    assert begins == sorted(begins) and all(a.annotatorType == "token" for a in row.token)
    assert row.document[0].begin == 0 and row.document[0].result is not None
    n_docs = spark.read.parquet(f"{small}/doc_texts.parquet").where("text is not null").select("doc_id").distinct().count()
    assert out.count() == n_docs
    assert out.where(F.size("date") < 0).count() == 0


def test_find_all_dates_equal_the_date_matchers(spark, small):
    src = T.unique_documents(spark.read.parquet(f"{small}/doc_texts.parquet").select("doc_id", "text"))
    phrases = spark.read.parquet(f"{small}/phrase_list.parquet")
    dates = M.find_all(src, phrases, ["doc_id"]).where("kind = 'date'").drop("kind")
    want = M.match_dates(src).unionByName(M.resolve_relative_dates(src))
    assert dates.count() > 0
    assert dates.exceptAll(want).count() == 0 and want.exceptAll(dates).count() == 0


def test_vocabulary_estimate_within_five_percent(spark, odd):
    src = spark.read.parquet(f"{odd}/doc_texts.parquet")
    got = {r.lang: r for r in D.vocabulary_size_estimate(spark, odd).collect()}
    toks = T.tokenize(src.select("doc_id", "text")).join(D.documents(spark, odd).select("doc_id", "lang"), "doc_id")
    exact = toks.groupBy("lang").agg(F.countDistinct("doc_id").alias("n"), F.countDistinct(F.lower("token")).alias("d"))
    rows = exact.collect()
    assert rows and set(got) == {r.lang for r in rows}
    for r in rows:
        assert got[r.lang].n_docs == r.n
        assert abs(got[r.lang].est_distinct - r.d) <= 0.05 * r.d


def test_count_rollups_match_direct_counts(spark, small):
    got = {(r.source, r.phrase): (r.n_docs, r.n_matches) for r in D.phrase_document_counts(spark, small).collect()}
    docs = D.documents(spark, small).select("doc_id", "source", "text")
    hits = M.match_phrases(docs.select("doc_id", "text"), D.phrases(spark, small)).join(docs.select("doc_id", "source"), "doc_id")
    want = {(r.source, r.phrase): (r.d, r.m) for r in hits.groupBy("source", "phrase").agg(
        F.countDistinct("doc_id").alias("d"), F.count("*").alias("m")).collect()}
    assert got == want and got
    months = {r.month: (r.n_mentions, r.n_docs, r.n_relative) for r in D.date_mentions_by_month(spark, small).collect()}
    texts = D._texts(spark, small)
    both = M.match_dates(texts).withColumn("rel", F.lit(0)).unionByName(M.resolve_relative_dates(texts).withColumn("rel", F.lit(1)))
    want2 = {r.month: (r.m, r.d, r.r) for r in both.groupBy(F.substring("value", 1, 7).alias("month")).agg(
        F.count("*").alias("m"), F.countDistinct("doc_id").alias("d"), F.sum("rel").alias("r")).collect()}
    assert months == want2 and months


def test_extract_findings_laws(spark, small):
    found = D.extract_findings(spark, small)
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    joined = found.join(lines, ["file_name", "line_no"])
    assert found.count() > 0
    covered = F.substring("line", F.col("begin") + 1, F.col("end") - F.col("begin") + 1)
    assert joined.where(covered != F.col("text")).count() == 0
    assert found.groupBy("file_name", "line_no", "kind", "begin", "end").count().where("count > 1").count() == 0
    phrases = spark.read.parquet(f"{small}/phrase_list.parquet")
    other = M.find_all(lines.repartition(5).where(F.length(F.trim("line")) > 0), phrases, ["file_name", "line_no"], text="line")
    assert found.exceptAll(other).count() == 0 and other.exceptAll(found).count() == 0


def test_relative_dates_read_any_number_and_only_years_as_years(spark):
    """Made-up sentences: large numbers of units, and month days followed by other numbers."""
    texts = ["10000 days ago", "in 12345 days", "Jan 5, 3 people came", "5 March 12:30", "5 March 2031", "99999999999 days ago"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.text) for r in M.resolve_relative_dates(docs).collect()}
    assert found == {(0, "10000 days ago"), (1, "in 12345 days"), (2, "Jan 5"), (3, "5 March")}


def test_only_likely_entries_are_shuffled_to_a_large_dictionary(spark):
    docs = spark.createDataFrame([(1, "The red lamp and the red chair"), (2, "Nothing")], "doc_id long, text string")
    entries = M.phrase_dictionary(spark.createDataFrame([("red lamp",), ("Red",), ("blue lamp",)], "phrase string"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hits = M.match_token_ngrams(T.token_rows(docs, ["doc_id"]), entries, ["doc_id"])
        assert sorted((r.begin, r.end, r.phrase) for r in hits.collect()) == [(4, 6, "red"), (4, 11, "red lamp"), (21, 23, "red")]
        joins = hits._jdf.queryExecution().optimizedPlan().toString()
        assert joins.count("rightHint=(strategy=broadcast)") == 2 and joins.count("Join ") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_phrases_are_found_without_shuffling_texts(spark):
    # Made-up texts: white space within and around phrases, nested and overlapping phrases.
    texts = [(1, "\tRenewal  date,\nrenewal DATE of the"), (2, None), (3, " , "), (4, "\U0001f600 été date"), (5, "date " * 3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    entries = M.phrase_dictionary(spark.createDataFrame([("renewal date",), ("date",), ("date of the",), ("ÉTÉ date",)], "phrase string"))
    found = M.match_entries(docs, entries, ["doc_id"])
    other = M.match_token_ngrams(T.token_rows(docs, ["doc_id"]), entries, ["doc_id"]).drop("first_tok")
    assert found.exceptAll(other).count() == 0 and other.exceptAll(found).count() == 0
    assert {(r.begin, r.end, r.text) for r in found.where("doc_id = 1 and phrase = 'renewal date'").collect()} == {(1, 13, "Renewal  date"), (16, 27, "renewal DATE")}
    assert "hashpartitioning(doc_id" not in found._jdf.queryExecution().executedPlan().toString()
