"""Keep a readings table current from a stream of delivered readings.

Each batch is validated like the batch loader.  Invalid rows go to a quarantine
table; valid ones are merged into the keyed table, where the latest ``loaded_at``
per (sid, date, measure) stays.  So applying batches in any order, replaying one, or
receiving a row months late all give the same table.  No watermark is used: late rows are
never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.climate import load_readings
from quarry.sources.keyed import merge, read_current
from quarry.sources.tables import fresh_dir, table_stream_path
from quarry.streaming.common import parquet_stream, run_until_done, write_batch

OBS_SCHEMA = (
    "sid string, obs_day string, measure string, value double, m_flag string, q_flag string, "
    "s_flag string, obs_time string, loaded_at timestamp"
)


def start_upsert_stream(spark: SparkSession, obs_path: str, table: str, quarantine: str, checkpoint: str, files_per_batch: int | None = 1):
    """Merge every available readings file into the keyed table; returns the finished query."""
    stream = parquet_stream(spark, obs_path, OBS_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = load_readings(batch)
        write_batch(bad, quarantine, batch_id)
        merge_readings(good, table)

    return run_until_done(stream, handle, checkpoint)


def merge_readings(readings: DataFrame, table: str) -> None:
    """Merge validated readings into the table, which is kept in parts by month."""
    merge(readings.withColumn("month", F.date_format("date", "yyyy-MM")), table, ["sid", "date", "measure"], "loaded_at", "month")


def current_readings(spark: SparkSession, table: str) -> DataFrame:
    """The readings table: one row per (sid, date, measure)."""
    rows = read_current(spark, table)
    if rows is None:
        rows = spark.createDataFrame([], "sid string, date date, measure string, value double, loaded_at timestamp")
    return rows.select("sid", "date", "measure", "value", "loaded_at")


def compact_readings(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Write the current rows to a new folder of their own and return them."""
    current_readings(spark, table).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def stream_weather_obs_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``weather_obs`` into the keyed readings table and return it."""
    base = fresh_dir(spark, "stream-readings")
    start_upsert_stream(
        spark, table_stream_path(root, "weather_obs"), f"{base}/readings", f"{base}/quarantine", f"{base}/checkpoint",
        files_per_batch=None,
    )
    return current_readings(spark, f"{base}/readings")
