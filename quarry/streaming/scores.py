"""Score unlabelled reviews as they arrive with a fitted sentiment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sentiment import NaiveBayesSentimentModel
from quarry.plans.reviews import fitted_sentiment
from quarry.sources.tables import fresh_dir, table_stream_path
from quarry.streaming.common import parquet_stream, read_batches, run_until_done, write_batch

REVIEW_SCHEMA = "review_id bigint, product_sku string, text string, sentiment string, posted_at timestamp"


def start_scoring_stream(
    spark: SparkSession, model: NaiveBayesSentimentModel, reviews_path: str, table: str, checkpoint: str, files_per_batch: int = 1
):
    """Score each arriving unlabelled review once; returns the finished query."""
    stream = parquet_stream(spark, reviews_path, REVIEW_SCHEMA, files_per_batch)
    todo = stream.where(F.col("sentiment").isNull() & F.col("text").isNotNull()).select("review_id", "text")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(model.scores(batch), table, batch_id)

    return run_until_done(todo, handle, checkpoint)


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """The scores stored so far, each once."""
    return read_batches(spark, table)


def stream_score_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Fit once on labelled reviews, stream all reviews through the scorer."""
    base = fresh_dir(spark, "stream-scores")
    model = fitted_sentiment(spark, root)
    start_scoring_stream(spark, model, table_stream_path(root, "reviews"), f"{base}/scores", f"{base}/checkpoint")
    return read_scores(spark, f"{base}/scores")
