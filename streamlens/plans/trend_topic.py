"""Jobs reading the trend topic: decoding records and the latest count per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.wire import decodable, decode_trends, latest_per_key
from streamlens.settings import TREND_WINDOW_MS
from streamlens.sources.topics import distinct_records, read_records, table_path


def trend_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_records(spark, table_path(data_dir, "trend_records")))


def trend_load(spark: SparkSession, data_dir: str, window_ms: int = TREND_WINDOW_MS) -> DataFrame:
    """Decoded trend records: keyword, window and count per record."""
    records = trend_records(spark, data_dir)
    return decode_trends(records.where(decodable(records)), window_ms).select(
        "partition_id", "log_offset", "keyword", "window_start", "window_end", "count")


def trend_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend records that do not decode (quarantine)."""
    records = trend_records(spark, data_dir)
    return records.where(~decodable(records)).select(
        "partition_id", "log_offset", "msg_key", "msg_value")


def trend_latest(spark: SparkSession, data_dir: str, window_ms: int = TREND_WINDOW_MS) -> DataFrame:
    """The changelog materialized: latest count per keyword and window, deletions applied.

    Copies of a record cannot change which record of a key is the latest,
    so no deduplicating shuffle is needed before the per-key maximum.
    """
    latest = latest_per_key(read_records(spark, table_path(data_dir, "trend_records")))
    return decode_trends(latest, window_ms).select("keyword", "window_start", "window_end", "count")
