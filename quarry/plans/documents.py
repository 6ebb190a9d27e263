"""Jobs over the document table ``doc_texts`` and the phrase dictionary.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables as ``<name>.parquet``, and returns a DataFrame.  A repeated delivery of a
document is an identical copy.  What is found within a text is found first and de-duplicated
then, so no text is shuffled; jobs that number tokens de-duplicate documents by ``doc_id``
first, and their windows reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.spans import is_blank, shorten
from quarry.operators import matchers as M
from quarry.operators import text as T
from quarry.sources.tables import fresh_dir, read_table, stored
from quarry.sources.writers import materialize, write_tab_lines


def documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_texts`` with one row per ``doc_id``."""
    return T.unique_documents(read_table(spark, root, "doc_texts"))


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return T.unique_documents(read_table(spark, root, "doc_texts").select("doc_id", "text"))


def _stored_texts(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated ``(doc_id, text)`` checkpointed once for jobs with several branches."""
    return stored(_texts(spark, root))


def _delivered(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, text)`` as delivered, copies included."""
    return read_table(spark, root, "doc_texts").select("doc_id", "text")


def _once(found: DataFrame) -> DataFrame:
    """What was found in copies of a document counts once."""
    return found.dropDuplicates([c for c in ("doc_id", "kind", "begin", "end", "phrase") if c in found.columns])


def phrases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "phrase_list").select("phrase")


def assemble_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text as one whole-document span."""
    return T.assemble_documents(read_table(spark, root, "doc_texts"))


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentence spans of every document."""
    return T.split_sentences(read_table(spark, root, "doc_texts"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Tokens with exact code-point offsets for every document."""
    return T.tokenize(read_table(spark, root, "doc_texts"))


def tokenize_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Tokens numbered within their sentence, offsets in the document."""
    return T.tokenize_sentences(read_table(spark, root, "doc_texts"))


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens reduced to their letters, empty ones dropped, offsets kept."""
    return T.normalize_tokens(tokenize(spark, root))


def clean_stop_words(spark: SparkSession, root: str, stop_words: DataFrame | None = None) -> DataFrame:
    """Tokens without stop words (MLlib's English list by default)."""
    stops = stop_words if stop_words is not None else T.default_stop_words(spark)
    return T.remove_stop_tokens(tokenize(spark, root), stops)


def finish_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Ordered token, begin and end arrays per document, empty when none."""
    docs = _texts(spark, root)
    return T.finish_annotations(docs, T.token_rows(docs, ["doc_id"], "text"))


def match_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Every dictionary phrase occurrence, ignoring case."""
    return _once(M.match_phrases(_delivered(spark, root), phrases(spark, root)))


def match_dates(spark: SparkSession, root: str) -> DataFrame:
    """Written calendar dates normalised to yyyy/MM/dd."""
    return _once(M.match_dates(_delivered(spark, root)))


def resolve_relative_dates(spark: SparkSession, root: str) -> DataFrame:
    """Relative and year-less dates resolved against 2024-01-11."""
    return _once(M.resolve_relative_dates(_delivered(spark, root)))


def extract_contacts(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses, phone numbers and street addresses."""
    return _once(M.extract_contacts(_delivered(spark, root)))


def document_findings(spark: SparkSession, root: str) -> DataFrame:
    """Phrases, dates, e-mails, phones and addresses of every document."""
    return _once(M.find_all(_delivered(spark, root), phrases(spark, root), ["doc_id"]))


def phrase_document_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per source and phrase: documents containing it and total occurrences.

    Matches are first counted per document, so the final aggregation counts rows
    instead of distinct ids.
    """
    src = T.unique_documents(read_table(spark, root, "doc_texts").select("doc_id", "source"))
    per_doc = match_phrases(spark, root).groupBy("doc_id", "phrase").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_doc.join(src, "doc_id")
        .groupBy("source", "phrase")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("_n").cast("bigint").alias("n_matches"))
    )


def date_mentions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Date mentions per referenced month, absolute and relative together."""
    ab = match_dates(spark, root).select("doc_id", "value", F.lit(0).alias("rel"))
    rel = resolve_relative_dates(spark, root).select("doc_id", "value", F.lit(1).alias("rel"))
    per_doc = (
        ab.unionByName(rel)
        .groupBy("doc_id", F.substring("value", 1, 7).alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rel").alias("_r"))
    )
    return per_doc.groupBy("month").agg(
        F.sum("_n").cast("bigint").alias("n_mentions"),
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("_r").cast("bigint").alias("n_relative"),
    )


def contact_counts_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Per e-mail domain: distinct addresses, documents and mentions."""
    emails = extract_contacts(spark, root).where(F.col("kind") == "email")
    return emails.groupBy(F.substring_index("value", "@", -1).alias("domain")).agg(
        F.countDistinct("value").alias("n_addresses"),
        F.countDistinct("doc_id").alias("n_docs"),
        F.count(F.lit(1)).alias("n_mentions"),
    )


def vocabulary_size_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct lower-cased tokens per language (HyperLogLog++).

    The sketch merges map-side, so a dominant language costs no more than
    any other; the relative standard deviation is 1%.  Documents with at
    least one token (text holding a non-space character) are counted on the
    document rows, so token rows are never shuffled for an exact distinct.
    """
    docs = documents(spark, root).select("doc_id", "lang", "text")
    toks = T.token_rows(docs, ["doc_id"], "text", carry=["lang"])
    sizes = toks.groupBy("lang").agg(F.approx_count_distinct(F.lower("token"), 0.01).cast("double").alias("est_distinct"))
    counts = docs.where(F.col("text").rlike(r"[^ \t\r\n]")).groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs"))
    joined = counts.join(sizes, counts["lang"].eqNullSafe(sizes["lang"]))
    return joined.select(counts["lang"], "n_docs", "est_distinct")


def document_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of document length per source."""
    docs = documents(spark, root).where(F.col("text").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], 10000)
    return (
        docs.groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_docs"), q.alias("_q"))
        .select(
            "source",
            "n_docs",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` smallest doc_ids with title and text cut to 20 code points.

    Only ids are shuffled to find the ``n`` smallest; the at most ``n`` chosen
    ids are broadcast back to pick their rows.
    """
    raw = read_table(spark, root, "doc_texts")
    first = raw.select("doc_id").distinct().orderBy("doc_id").limit(n)
    rows = raw.join(F.broadcast(first), "doc_id").dropDuplicates(["doc_id"])
    return rows.select(
        "doc_id", "source", shorten(F.col("title")).alias("title_short"), shorten(F.col("text")).alias("text_short")
    ).orderBy("doc_id")


def zip_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, dates and phrases of each document lined up by position."""
    docs = _stored_texts(spark, root).where(~is_blank(F.col("text")))
    toks = T.token_rows(docs, ["doc_id"], "text")
    dates = M.match_dates(docs)
    hits = M.match_phrases(docs, phrases(spark, root))
    return zip_lists(
        {
            "token": toks.select("doc_id", F.col("tok_idx").alias("pos"), F.col("token").alias("v")),
            "date": dates.select("doc_id", F.col("begin").alias("o1"), F.lit(0).alias("o2"), F.col("value").alias("v")),
            "phrase": hits.select("doc_id", F.col("begin").alias("o1"), F.col("end").alias("o2"), F.col("text").alias("v")),
        }
    )


def zip_lists(lists: dict[str, DataFrame], key: str = "doc_id") -> DataFrame:
    """Zip per-key lists by position, padding shorter ones with nulls.

    Each list is ``(key, pos, v)`` when already numbered from 0, or
    ``(key, o1, o2, v)`` to be numbered by ``(o1, o2)`` inside its key (a
    window over one document's short list).  The numbered lists are unioned
    and one aggregation on ``(key, pos)`` lines them up, so each key has as
    many rows as its longest list.
    """
    tagged = None
    for name, df in lists.items():
        if "pos" not in df.columns:
            w = Window.partitionBy(key).orderBy("o1", "o2")
            df = df.select(key, (F.row_number().over(w) - 1).cast("int").alias("pos"), "v")
        part = df.select(key, F.col("pos").cast("int").alias("pos"), F.lit(name).alias("_list"), "v")
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(key, "pos").agg(
        *[F.max(F.when(F.col("_list") == name, F.col("v"))).alias(name) for name in lists]
    )


def findings_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Findings of each kind per document, zero for documents with none."""
    found = stored(document_findings(spark, root).select("doc_id", "kind"))
    ids = read_table(spark, root, "doc_texts").select("doc_id").distinct()
    marks = ids.withColumn("kind", F.lit(None).cast("string")).unionByName(found)
    kinds = ["phrase", "date", "email", "phone", "address"]
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds]
    out = marks.groupBy("doc_id").agg(*counts)
    return out.withColumn("n_total", sum((F.col(f"n_{k}") for k in kinds), F.lit(0)).cast("bigint"))


def match_catalog_products(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of catalogue SKUs and names in documents.

    The catalogue is the dictionary; it grows with the data, so Spark picks the join by its size.
    """
    cat = read_table(spark, root, "product_catalog").select("sku", "name")
    entries = cat.select(F.lit("sku").alias("kind"), F.col("sku").alias("phrase")).unionByName(
        cat.select(F.lit("name").alias("kind"), F.col("name").alias("phrase"))
    )
    dictionary = M.phrase_dictionary(entries, "phrase", extra=["kind"])
    hits = _once(M.match_entries(_delivered(spark, root), dictionary, ["doc_id"], extra=["kind"]))
    return hits.select("doc_id", "begin", "end", "kind", F.col("phrase").alias("entry"), "text")


def extract_findings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Findings in raw text-file lines, also written as escaped text lines.

    Dates and contacts are found where the lines are read.  The findings are stored
    once as Parquet in the shared folder, and the text lines are written from there.
    """
    lines = read_table(spark, root, "text_lines").select("file_name", "line_no", "line")
    found = M.find_all(lines, phrases(spark, root), ["file_name", "line_no"], text="line")
    saved = materialize(found, spark, "findings")
    path = out_dir or fresh_dir(spark, "findings-text")
    write_tab_lines(saved, ["file_name", "line_no", "kind", "begin", "end", "value"], path)
    return saved


def findings_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per document source and finding kind: findings, documents with one, distinct values.

    Shows which feeds carry contact details and dates, e.g. to decide where
    personal data must be masked.
    """
    src = T.unique_documents(read_table(spark, root, "doc_texts").select("doc_id", "source"))
    return (
        document_findings(spark, root).join(src, "doc_id")
        .groupBy("source", "kind")
        .agg(
            F.count(F.lit(1)).alias("n_findings"),
            F.countDistinct("doc_id").alias("n_docs"),
            F.approx_count_distinct("value", 0.01).alias("n_values"),
        )
    )


def document_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Per document, nested annotation arrays: document, sentences, tokens, dates, phrases.

    Each array holds ``struct(annotatorType, begin, end, result, metadata,
    embeddings)`` in text order, the layout that annotation tools exchange;
    it is built from the flat span tables with one ``collect_list`` per
    document and kind, and every document with text is kept.
    """
    docs = _stored_texts(spark, root).where(F.col("text").isNotNull())
    whole = T.assemble_documents(docs)
    sentences = T.sentence_rows(docs, ["doc_id"], "text").withColumnRenamed("text", "result")
    tokens = T.token_rows(docs, ["doc_id"], "text").withColumnRenamed("token", "result")
    dates = M.match_dates(docs).unionByName(M.resolve_relative_dates(docs)).withColumnRenamed("value", "result")
    hits = M.match_phrases(docs, phrases(spark, root)).withColumnRenamed("text", "result")
    parts = [
        T.to_annotations(whole, "doc_id", "document"),
        T.to_annotations(sentences, "doc_id", "sentence"),
        T.to_annotations(tokens, "doc_id", "token"),
        T.to_annotations(dates, "doc_id", "date"),
        T.to_annotations(hits, "doc_id", "chunk"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "doc_id", "left")
    empty = F.array().cast(T.ANNOTATION_SCHEMA)
    return out.select(
        "doc_id", *[F.coalesce(F.col(c), empty).alias(c) for c in ("document", "sentence", "token", "date", "chunk")]
    )
