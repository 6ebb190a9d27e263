import datetime as dt

from pyspark.sql import functions as F
from quarry.operators.matchers import find_all
from quarry.sources.keyed import merge, read_current
from quarry.sources.tables import fresh_dir
from quarry.streaming import findings, scores
from quarry.streaming.common import read_batches, write_batch


def split_into_files(df, path, parts):
    """Write ``df`` as ``parts`` Parquet files under ``path`` (a stream source)."""
    df.repartition(parts).write.parquet(path)


def test_findings_stream_equals_batch_and_skips_redelivery(spark, small):
    docs = spark.read.parquet(f"{small}/doc_texts.parquet")
    phrases = spark.read.parquet(f"{small}/phrase_list.parquet").select("phrase")
    base = fresh_dir(spark, "t-stream-findings")
    # Deliver every document twice, in two separate rounds of files.
    split_into_files(docs, f"{base}/in/a", 3)
    ck, table = f"{base}/ck", f"{base}/out"
    findings.start_findings_stream(spark, f"{base}/in/*", phrases, table, ck)
    split_into_files(docs.orderBy(F.rand(7)), f"{base}/in/b", 2)
    findings.start_findings_stream(spark, f"{base}/in/*", phrases, table, ck)
    got = findings.read_findings(spark, table)
    uniq = docs.dropDuplicates(["doc_id"]).select("doc_id", "text")
    want = find_all(uniq, phrases, ["doc_id"])
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(table).select("batch_id").distinct().count() >= 3


def test_small_document_files_share_a_batch(spark, small):
    docs = spark.read.parquet(f"{small}/doc_texts.parquet")
    phrases = spark.read.parquet(f"{small}/phrase_list.parquet").select("phrase")
    base = fresh_dir(spark, "t-small-files")
    split_into_files(docs, f"{base}/in", 4)
    findings.start_findings_stream(spark, f"{base}/in", phrases, f"{base}/out", f"{base}/ck", files_per_batch=None)
    want = find_all(docs.dropDuplicates(["doc_id"]).select("doc_id", "text"), phrases, ["doc_id"])
    assert findings.read_findings(spark, f"{base}/out").count() == want.count() > 0
    assert spark.read.parquet(f"{base}/out").select("batch_id").distinct().count() == 1


def test_merge_replaces_older_rows_and_skips_stopped_writes(spark, tmp_path):
    table = f"{tmp_path}/keyed"
    rows = lambda *found: spark.createDataFrame(found, "k int, v string, at int, part string")
    merge(rows((1, "a", 1, "x"), (2, "b", 1, "x"), (3, "c", 5, "y")), table, ["k"], "at", "part")
    merge(rows((1, "new", 2, "x"), (3, "old", 4, "y"), (4, "d", 1, "z")), table, ["k"], "at", "part")
    (tmp_path / "keyed/version=000000009/part=x/_temporary").mkdir(parents=True)  # as a stopped write leaves it
    assert sorted(map(tuple, read_current(spark, table).select("k", "v").collect())) == [(1, "new"), (2, "b"), (3, "c"), (4, "d")]
    merge(rows((4, "e", 2, "z")), table, ["k"], "at", "part")
    assert {row.v for row in read_current(spark, table).collect()} == {"new", "b", "c", "e"}


def test_a_batch_that_runs_again_is_stored_once(spark, tmp_path):
    table, batch = f"{tmp_path}/batches", spark.range(5)
    (tmp_path / "batches/batch_id=0/attempt=stopped/_temporary").mkdir(parents=True)
    for batch_id in (0, 1, 1, 0):
        write_batch(batch, table, batch_id)
    assert read_batches(spark, table).count() == spark.read.parquet(table).count() == 10
