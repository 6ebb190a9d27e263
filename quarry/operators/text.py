"""Rule-based annotation of a document table: documents, sentences, tokens.

Every function takes a DataFrame and returns a DataFrame.  Span outputs are
flat tables ``(key..., idx, begin, end, text)`` with 0-based inclusive offsets
that count code points.  Work is done by JVM expressions (regular
expressions, ``posexplode`` and windows partitioned by the document key), so
whole-stage code generation covers it and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.patterns import SENTENCE_SEPARATOR, TOKEN_PATTERN
from quarry.functions.spans import is_blank

ANNOTATION_SCHEMA = (
    "array<struct<annotatorType:string,begin:int,end:int,result:string,"
    "metadata:map<string,string>,embeddings:array<float>>>"
)


def unique_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per key; repeated deliveries of a document are identical copies.

    ``dropDuplicates`` is an aggregate with a map-side partial step, so a
    document delivered many times is collapsed before the shuffle, and the
    result is hash-partitioned by the key, which later per-document windows
    reuse without another exchange.
    """
    return docs.dropDuplicates([key])


def assemble_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Wrap each non-null text as one whole-document span (begin 0, end len-1)."""
    return unique_documents(docs.select(key, text), key).where(F.col(text).isNotNull()).select(
        key,
        F.lit("document").alias("annotator_type"),
        F.lit(0).alias("begin"),
        (F.length(text) - 1).cast("int").alias("end"),
        F.col(text).alias("result"),
    )


def token_lists(df: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``keys + [_toks, _gaps]``: the tokens of each text that has any, and the white space before each of them and at the end."""
    return df.select(
        *keys,
        F.regexp_extract_all(F.col(text), F.lit(TOKEN_PATTERN), 0).alias("_toks"),
        F.split(F.col(text), TOKEN_PATTERN, -1).alias("_gaps"),
    ).where(F.size("_toks") > 0)


def token_rows(
    df: DataFrame, keys: Sequence[str], text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """Tokens with offsets plus the white space before each token (``gap``).

    The token pattern's matches and the gaps between them rejoin to the exact
    text, so a running sum of their lengths gives each token's offset.
    Returns ``keys + carry + [tok_idx, begin, end, token, gap]``.
    """
    keys, carry = list(keys), list(carry)
    arrays = token_lists(df, [*keys, *carry], text)
    exploded = arrays.select(
        *keys,
        *carry,
        F.posexplode(
            F.arrays_zip(
                F.col("_toks").alias("token"),
                F.slice("_gaps", 1, F.size("_toks")).alias("gap"),
            )
        ).alias("tok_idx", "z"),
    )
    w = Window.partitionBy(*keys).orderBy("tok_idx").rowsBetween(Window.unboundedPreceding, 0)
    run = F.sum(F.length("z.gap") + F.length("z.token")).over(w)
    return exploded.select(
        *keys,
        *carry,
        F.col("tok_idx").cast("int").alias("tok_idx"),
        (run - F.length("z.token")).cast("int").alias("begin"),
        (run - 1).cast("int").alias("end"),
        F.col("z.token").alias("token"),
        F.col("z.gap").alias("gap"),
    )


def tokenize(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of each document: ``(key, tok_idx, begin, end, token)``.

    Case is kept, a trailing full stop is split off, and dates, percentages
    and hyphenated codes stay whole.  Null or blank text gives no rows.
    """
    docs = unique_documents(docs.select(key, text), key)
    return token_rows(docs, [key], text).drop("gap")


def split_sentences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sentence spans: ``(key, sent_idx, begin, end, text)``.

    A sentence ends at a line feed, or at '.', '!' or '?' followed by white
    space, except after a listed company or title abbreviation or an
    initialism such as U.S.  Pieces are trimmed and empty ones dropped.
    """
    docs = unique_documents(docs.select(key, text), key)
    return sentence_rows(docs, [key], text)


def sentence_rows(df: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """Sentence spans of already de-duplicated rows keyed by ``keys``."""
    keys = list(keys)
    exploded = df.where(~is_blank(F.col(text))).select(
        *keys,
        F.posexplode(
            F.arrays_zip(
                F.split(F.col(text), SENTENCE_SEPARATOR, -1).alias("piece"),
                F.regexp_extract_all(F.col(text), F.lit(SENTENCE_SEPARATOR), 0).alias("sep"),
            )
        ).alias("p_idx", "z"),
    )
    lead_ws = F.length(F.regexp_extract("z.piece", r"^[ \t\r\n]*", 0))
    body = F.regexp_replace("z.piece", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    nonempty = (F.length(body) > 0).cast("int")
    w = Window.partitionBy(*keys).orderBy("p_idx").rowsBetween(Window.unboundedPreceding, 0)
    step = F.length("z.piece") + F.coalesce(F.length("z.sep"), F.lit(0))
    staged = exploded.select(
        *keys,
        (F.sum(step).over(w) - step + lead_ws).alias("_b"),
        body.alias("_s"),
        (F.sum(nonempty).over(w) - 1).alias("_i"),
    )
    return staged.where(F.length("_s") > 0).select(
        *keys,
        F.col("_i").cast("int").alias("sent_idx"),
        F.col("_b").cast("int").alias("begin"),
        (F.col("_b") + F.length("_s") - 1).cast("int").alias("end"),
        F.col("_s").alias("text"),
    )


def tokenize_sentences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens numbered within their sentence, offsets relative to the document.

    Returns ``(key, sent_idx, tok_idx, begin, end, token)``.  Sentence breaks
    always sit on white space, so these are exactly the document's tokens.
    """
    sentences = split_sentences(docs, key, text).withColumnRenamed("begin", "s_begin")
    toks = token_rows(sentences, [key, "sent_idx"], "text", carry=["s_begin"])
    return toks.select(
        key,
        "sent_idx",
        "tok_idx",
        (F.col("begin") + F.col("s_begin")).cast("int").alias("begin"),
        (F.col("end") + F.col("s_begin")).cast("int").alias("end"),
        "token",
    )


def normalize_tokens(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Add ``normal``: the token with every non-letter removed; drop empty ones."""
    return tokens.withColumn("normal", F.regexp_replace(F.col(token), r"[^\p{L}]", "")).where(
        F.length("normal") > 0
    )


def remove_stop_tokens(
    tokens: DataFrame, stop_words: DataFrame, token: str = "token", word: str = "word"
) -> DataFrame:
    """Drop tokens whose lower-cased form is in ``stop_words``.

    The stop list is a small, fixed table; it is broadcast for a map-side
    anti join, so the token table is never shuffled.
    """
    stops = stop_words.select(F.lower(F.col(word)).alias("_stop")).distinct()
    return tokens.join(
        F.broadcast(stops), F.lower(F.col(token)) == F.col("_stop"), "left_anti"
    )


def default_stop_words(spark, language: str = "english") -> DataFrame:
    """Spark MLlib's built-in stop-word list as a one-column table ``word``."""
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords(language)
    return spark.createDataFrame([(w,) for w in words], "word string")


def finish_annotations(
    docs: DataFrame, tokens: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Gather token spans back into ordered arrays per document.

    Every distinct document key appears, with empty arrays when it has no
    tokens.  ``collect_list`` of a struct sorted by begin builds each array;
    one document is bounded by its own text, never by the corpus.
    """
    gathered = tokens.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("begin", "end", "token"))).alias("_s")
    )
    ids = docs.select(key).distinct()
    out = ids.join(gathered, key, "left")
    empty = F.array().cast("array<struct<begin:int,end:int,token:string>>")
    spans = F.coalesce(F.col("_s"), empty)
    return out.select(
        key,
        F.transform(spans, lambda s: s["token"]).alias("tokens"),
        F.transform(spans, lambda s: s["begin"]).alias("begins"),
        F.transform(spans, lambda s: s["end"]).alias("ends"),
    )


def to_annotations(spans: DataFrame, key: str, kind: str, result: str = "result") -> DataFrame:
    """Nest flat spans into the annotation-array form, one row per key."""
    rec = F.struct(
        F.lit(kind).alias("annotatorType"),
        F.col("begin").cast("int").alias("begin"),
        F.col("end").cast("int").alias("end"),
        F.col(result).alias("result"),
        F.create_map().cast("map<string,string>").alias("metadata"),
        F.array().cast("array<float>").alias("embeddings"),
    )
    keyed = F.struct(F.col("begin").cast("int").alias("b"), F.col("end").cast("int").alias("e"), rec.alias("r"))
    ordered = F.array_sort(F.collect_list(keyed), lambda x, y: _compare_spans(x, y))
    return spans.groupBy(key).agg(F.transform(ordered, lambda x: x["r"]).alias(kind))


def _compare_spans(x, y):
    """Order spans by begin, then end."""
    return (
        F.when(x["b"] < y["b"], -1)
        .when(x["b"] > y["b"], 1)
        .when(x["e"] < y["e"], -1)
        .when(x["e"] > y["e"], 1)
        .otherwise(0)
    )
