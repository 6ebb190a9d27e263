"""People, key dates, redaction and product labels against brute force on made-up letters and the small tables."""

import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.operators import matchers as M
from quarry.operators import text as T
from quarry.operators.nearby import without_overlaps
from quarry.plans import agreements as A

# Made up for the test.
LETTERS = [
    (1, "Please contact Ana Orb at a@b.example or call 555-0100. Bo Lin: c@d.example\nMail e@f.example"),
    (2, "Service runs from the go-live date 01/02/2030 until the Term End Date of 03/04/2031. Then 05/06/2032, and tomorrow."),
    (3, None), (4, "  "), (5, "Nobody. x@y.example, 12 Oak Rd, Mill Town, CA 90210; 1.2.3.4"),
]


@pytest.fixture(scope="module")
def letters(spark):
    return spark.createDataFrame(LETTERS, "doc_id long, text string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_contacts_belong_to_the_last_person_of_their_sentence(spark, letters):
    places = [(d, text.index(name), name) for d, text in LETTERS for name in ("Ana Orb", "Bo Lin") if text and name in text]
    people = spark.createDataFrame([(d, b, b + len(n) - 1, n) for d, b, n in places], "doc_id long, begin int, end int, text string")
    assert rows(A.directory_of(letters, people)) == [
        ("Ana Orb", "email", "a@b.example", 1, 1), ("Ana Orb", "phone", "5550100", 1, 1), ("Bo Lin", "email", "c@d.example", 1, 1),
    ]


def test_dates_take_the_last_longest_term(spark, letters):
    terms = spark.createDataFrame([("go-live date",), ("term end date",), ("End Date",), ("then",)], "phrase string")
    got = [(row.text, row.date, row.term) for row in A.key_dates(letters, terms).orderBy("begin").collect()]
    assert got == [
        ("01/02/2030", "2030/01/02", "go-live date"), ("03/04/2031", "2031/03/04", "term end date"),
        ("05/06/2032", "2032/05/06", "then"), ("tomorrow", "2024/01/12", "then"),
    ]


def test_key_dates_equal_brute_force(spark, small):
    docs = T.unique_documents(spark.read.parquet(f"{small}/doc_texts.parquet")).select("doc_id", "text")
    terms = spark.read.parquet(f"{small}/phrase_list.parquet")
    sentences = [tuple(r) for r in T.split_sentences(docs).select("doc_id", "begin", "end").collect()]
    home = lambda d, b, e: next((s for s in sentences if s[0] == d and s[1] <= b and e <= s[2]), None)
    hits = [(r.doc_id, r.begin, r.end, r.phrase) for r in M.match_phrases(docs, terms).collect()]
    want = []
    for d in M.match_dates(docs).unionByName(M.resolve_relative_dates(docs)).collect():
        sentence = home(d.doc_id, d.begin, d.end)
        near = [h for h in hits if h[0] == d.doc_id and h[2] < d.begin and sentence and home(*h[:3]) == sentence]
        if near:
            best = max(near, key=lambda h: (h[2], -h[1]))
            want.append((d.doc_id, d.begin, d.end, d.text, d.value, best[3], best[1]))
    assert want and rows(A.key_dates(docs, terms)) == sorted(want, key=str)


def test_redaction_leaves_all_other_text(spark, letters, small):
    got = {row.doc_id: row for row in A.redacted(letters).collect()}
    assert got[1].redacted.startswith("Please contact Ana Orb at [EMAIL] or call [PHONE]. Bo Lin: [EMAIL]\n")
    assert got[5].redacted == "Nobody. [EMAIL], [ADDRESS]; 1.2.3.4" and got[5].n_address == 1
    assert got[3].redacted is None and got[3].n_email == 0 and got[4].redacted == "  "
    docs = T.unique_documents(spark.read.parquet(f"{small}/doc_texts.parquet")).select("doc_id", "text")
    spans = {}
    for r in M.extract_contacts(docs).collect():
        spans.setdefault(r.doc_id, []).append((r.begin, -r.end, r.kind))
    done = {row.doc_id: row.redacted for row in A.redacted(docs).collect()}
    for doc_id, text in docs.collect():
        out, last = "", -1
        for begin, end, kind in sorted(spans.get(doc_id, [])):
            if begin > last:
                out += text[last + 1 : begin] + f"[{kind.upper()}]"
            last = max(last, -end)
        assert done[doc_id] == (None if text is None else out + text[last + 1 :])


def test_overlapping_mentions_are_taken_in_order(spark):
    draw = random.Random(8)
    spans = [(k % 9, b, b + draw.randint(0, 6), draw.choice(["sku", "name"])) for k in range(150) for b in [draw.randint(0, 40)]]
    spans = sorted(set(spans))
    order = [F.desc(F.col("end") - F.col("begin")), F.col("begin"), F.desc("kind")]
    got = without_overlaps(spark.createDataFrame(spans, "doc_id int, begin int, end int, kind string"), order, ["doc_id"])
    want = []
    for span in sorted(spans, key=lambda s: (s[1] - s[2], s[1], s[3] != "sku")):
        if all(span[0] != t[0] or span[2] < t[1] or t[2] < span[1] for t in want):
            want.append(span)
    assert rows(got) == sorted(want, key=str)


def test_products_become_labels(spark, tmp_path):
    text = "Get AB-1 Red Mug now. Red\nMug, red mug AB-1."
    docs = spark.createDataFrame([(1, text), (2, "None here.")], "doc_id long, text string")
    entries = spark.createDataFrame([("sku", "AB-1"), ("name", "red mug"), ("name", "AB-1 Red"), ("name", "AB-1")], "kind string, phrase string")
    tokens = T.tokenize_sentences(docs)
    hits = M.match_token_ngrams(T.token_rows(docs, ["doc_id"]), M.phrase_dictionary(entries, extra=["kind"]), ["doc_id"], ["kind"])
    labelled = A.labelled_products(tokens, hits)
    got = [(r.token, r.label) for r in labelled.where("doc_id = 1").orderBy("sent_idx", "tok_idx").collect()]
    desc, sku = "PRODUCT-DESC", "PRODUCT-SKU"
    assert got == [
        ("Get", "O"), ("AB-1", f"B-{desc}"), ("Red", f"I-{desc}"), ("Mug", "O"), ("now", "O"), (".", "O"), ("Red", "O"), ("Mug", "O"), (",", "O"),
        ("red", f"B-{desc}"), ("mug", f"I-{desc}"), ("AB-1", f"B-{sku}"), (".", "O"),
    ]
    A.write_labelled(labelled, f"{tmp_path}/corpus")
    lines = [row.value for row in spark.read.text(f"{tmp_path}/corpus").collect()]
    assert len(lines) == tokens.count() + 2 + 4 and lines.count("") == 4 and f"AB-1 NNP I-NP B-{sku}" in lines and "None -X- -X- O" in lines


def test_labelling_leaves_tokens_where_their_document_is(spark, tmp_path):
    """With too many mentions for a broadcast; the document is made up."""
    spark.createDataFrame([(1, "Get AB-1 now.")], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(1, 4, 7, "sku")], "doc_id long, begin int, end int, kind string").write.parquet(f"{tmp_path}/mentions")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tokens = T.tokenize_sentences(spark.read.parquet(f"{tmp_path}/docs"))
        labelled = A.labelled_products(tokens, spark.read.parquet(f"{tmp_path}/mentions"))
        plan = labelled._jdf.queryExecution().executedPlan().toString()
        assert [r.label for r in labelled.orderBy("tok_idx").collect()] == ["O", "B-PRODUCT-SKU", "O", "O"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "_mentions" in plan and not re.search(r"hashpartitioning\(doc_id#\w+, sent_idx#\w+, begin#", plan)
