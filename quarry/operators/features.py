"""Word features of short texts: word lists, stop words, hashed counts, TF-IDF.

Word lists are exploded rows ``(id, pos, word)``; counts and weights are
aggregates over them, so every step distributes by id and term.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t\r\n\f]"
# Vocabularies up to this many terms are broadcast into the count join.
BROADCAST_VOCABULARY_ROWS = 1_000_000


def split_words(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Lower-case and split at every single white-space character.

    Two white-space characters in a row give an empty word between them and
    leading white space an empty first word; empty words at the end are
    dropped, like ``String.split`` and MLlib's ``Tokenizer``.
    """
    low = F.lower(F.col(text))
    parts = F.split(low, WHITE_SPACE, -1)
    trimmed = F.regexp_replace(low, WHITE_SPACE + "+$", "")
    keep = F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, WHITE_SPACE, -1)))
    staged = df.where(F.col(text).isNotNull()).select(key, parts.alias("_w"), keep.alias("_k"))
    return staged.select(key, "_k", F.posexplode("_w").alias("pos", "word")).where(F.col("pos") < F.col("_k")).select(
        key, F.col("pos").cast("int").alias("pos"), "word"
    )


def remove_stop_words(words: DataFrame, stop_words: DataFrame, word: str = "word") -> DataFrame:
    """Drop words equal to a stop word ignoring case; the small list is broadcast."""
    stops = stop_words.select(F.lower(F.col("word")).alias("_stop")).distinct()
    return words.join(F.broadcast(stops), F.lower(F.col(word)) == F.col("_stop"), "left_anti")


def hashing_tf(words: DataFrame, key: str, num_buckets: int = 20) -> DataFrame:
    """Per id and bucket holding a word: how many of its words fall in it, by MLlib's ``HashingTF``."""
    lists = words.where("word is not null").groupBy(key).agg(F.collect_list("word").alias("words"))
    hashed = HashingTF(numFeatures=num_buckets, inputCol="words", outputCol="counts").transform(lists)
    counts = hashed.select(key, F.posexplode(vector_to_array("counts")).alias("bucket", "count")).where("count > 0")
    return counts.select(key, "bucket", F.col("count").cast("long").alias("count"))


def tf_idf(counts: DataFrame, key: str, n_docs: int) -> DataFrame:
    """Weight hashed counts by ln((N + 1) / (df + 1)); ``df`` per bucket is joined back.

    The per-bucket table has at most the number of buckets rows.
    """
    dfs = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((F.lit(n_docs) + 1.0) / (F.col("_df") + 1.0))
    return counts.join(F.broadcast(dfs), "bucket").select(
        key, "bucket", "count", (F.col("count") * idf).alias("weight")
    )


def top_terms(words: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word: ``(term_index, term)``.

    The ranking is a global top-k (``orderBy`` + ``limit``), which Spark runs
    as a per-task top-k followed by one merge of at most ``k`` rows per task;
    only those ``k`` rows are numbered.
    """
    totals = words.groupBy(F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("_n"))
    top = totals.orderBy(F.desc("_n"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("_n"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term")


def count_vectorize(words: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Counts of each vocabulary word per id, over the corpus's top-``k`` words."""
    vocab = top_terms(words, k)
    if k > BROADCAST_VOCABULARY_ROWS:
        joined = words.join(vocab, F.col("word") == F.col("term"))
    else:
        joined = words.join(F.broadcast(vocab), F.col("word") == F.col("term"))
    return joined.groupBy(key, "term_index", "term").agg(F.count(F.lit(1)).alias("count"))
