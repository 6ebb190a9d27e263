import math
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.operators import features as X


def reviews(spark):
    rows = [
        (1, "I loved it", "positive"), (2, "Great  boot!", " Positive "), (3, "I don't like it. Bad", "negative"),
        (4, "Never good, sad", "NEGATIVE"), (5, "great and loved", None), (6, "not great", None), (7, None, None),
        (8, "  lead space\ttab\n", None), (9, "", None),
    ]
    return spark.createDataFrame(rows, "review_id bigint, text string, sentiment string")


def test_split_words_matches_mllib_tokenizer(spark):
    r = reviews(spark).where(F.col("text").isNotNull())
    mine = X.split_words(r, "review_id").groupBy("review_id").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("w"))
    mine = {x.review_id: [y.word for y in x.w] for x in mine.collect()}
    ref = {x.review_id: x.words for x in Tokenizer(inputCol="text", outputCol="words").transform(r).collect()}
    for k, words in ref.items():
        expected = [] if all(w == "" for w in words) else words
        assert mine.get(k, []) == expected, k


def test_hash_buckets_match_mllib(spark):
    r = reviews(spark).where(F.col("text").isNotNull())
    words = X.split_words(r, "review_id")
    mine = {(x.review_id, x.bucket, x["count"]) for x in X.hashing_tf(words, "review_id", 20).collect()}
    arr = words.groupBy("review_id").agg(F.collect_list("word").alias("ws"))
    vec = HashingTF(numFeatures=20, inputCol="ws", outputCol="v").transform(arr)
    ref = set()
    for x in vec.select("review_id", vector_to_array("v").alias("a")).collect():
        ref |= {(x.review_id, i, int(c)) for i, c in enumerate(x.a) if c > 0}
    assert mine == ref
