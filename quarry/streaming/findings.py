"""Extract findings from documents as they arrive, once per document id.

Redelivered documents are dropped by a streaming ``dropDuplicates`` on
``doc_id``, whose seen-id state lives in the checkpoint and survives
restarts.  Each batch's new documents go through the same batch extractor
as :func:`quarry.operators.matchers.find_all`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.spans import is_blank
from quarry.operators.matchers import find_all
from quarry.sources.tables import fresh_dir, read_table, stored, table_stream_path
from quarry.streaming.common import parquet_stream, read_batches, run_until_done, write_batch

DOC_SCHEMA = "doc_id bigint, source string, title string, text string, lang string, created_at timestamp"


def start_findings_stream(
    spark: SparkSession, docs_path: str, phrases: DataFrame, table: str, checkpoint: str, files_per_batch: int | None = 1,
    run: int | None = None,
):
    """Process every available document file once; returns the finished query.

    Progress, the ids of processed documents and the findings outlive a stop.  If ``run``
    is given, a column of this name tells which run wrote a finding.
    """
    stream = parquet_stream(spark, docs_path, DOC_SCHEMA, files_per_batch).select("doc_id", "text")
    fresh = stream.dropDuplicates(["doc_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = stored(batch.where(~is_blank(F.col("text"))).repartition("doc_id"))
        found = find_all(docs, phrases, ["doc_id"])
        write_batch(found if run is None else found.withColumn("run", F.lit(run)), table, batch_id)

    return run_until_done(fresh, handle, checkpoint)


def read_findings(spark: SparkSession, table: str) -> DataFrame:
    """The findings stored so far, each once."""
    return read_batches(spark, table)


def stream_extract_findings(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``doc_texts`` through the extractor and return the findings table."""
    base = fresh_dir(spark, "stream-findings")
    phrases = read_table(spark, root, "phrase_list").select("phrase")
    start_findings_stream(
        spark, table_stream_path(root, "doc_texts"), phrases, f"{base}/findings", f"{base}/checkpoint", files_per_batch=None
    )
    return read_findings(spark, f"{base}/findings")
