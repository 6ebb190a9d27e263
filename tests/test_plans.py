import re

from quarry.plans import documents, files


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_based_text_jobs_stay_in_the_jvm(spark, small):
    for job in (documents.tokenize, documents.match_phrases, documents.extract_contacts,
                documents.match_dates, documents.split_sentences):
        p = plan(job(spark, small))
        assert "EvalPython" not in p and "PythonUDF" not in p, job.__name__


def test_tokenize_shuffles_documents_once(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(documents.tokenize(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
    assert "Window" in p


def test_phrase_dictionary_is_broadcast(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(documents.match_phrases(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert len(re.findall(r"Exchange hashpartitioning\(doc_id", p)) == 1


def test_scans_read_only_needed_columns(spark, small):
    p = plan(files.count_matching_lines(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas and all("line_no" not in s for s in schemas)


def test_findings_branches_read_checkpointed_documents(spark, small):
    p = plan(documents.findings_per_document(spark, small))
    # De-duplication ran once, before the checkpoint; no branch repeats it.
    assert "first(text" not in p
    assert "Scan ExistingRDD" in p or "ExistingRDD" in p
