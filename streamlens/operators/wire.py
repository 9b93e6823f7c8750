"""Trend records on the analytics topic: decoding and latest-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.codecs import bytes_long
from streamlens.settings import TREND_WINDOW_MS

def _prefix() -> F.Column:
    """The key without its last 8 bytes."""
    return F.expr("substring(msg_key, 1, length(msg_key) - 8)")


# Window starts beyond this many milliseconds from 1970 are no timestamps.
MAX_WINDOW_START_MS = 9_000_000_000_000_000


def _start_ms() -> F.Column:
    return bytes_long(F.expr("substring(msg_key, -8, 8)"))


def _key_ok() -> F.Column:
    return ((F.length("msg_key") >= 8)
            & F.coalesce(F.is_valid_utf8(_prefix().cast("string")), F.lit(False))
            & _start_ms().between(-MAX_WINDOW_START_MS, MAX_WINDOW_START_MS))


def decodable(records: DataFrame) -> F.Column:
    """True for a record that decodes: 8-byte value, key of 8+ bytes with a UTF-8 prefix and a real time."""
    return F.coalesce(_key_ok() & (F.length("msg_value") == 8), F.lit(False))


def decode_trends(records: DataFrame, window_ms: int = TREND_WINDOW_MS) -> DataFrame:
    """Add keyword, window_start, window_end and count decoded from the key and value."""
    start_ms = F.when(_start_ms().between(-MAX_WINDOW_START_MS, MAX_WINDOW_START_MS), _start_ms())
    return (records
            .withColumn("keyword", _prefix().cast("string"))
            .withColumn("window_start", F.timestamp_millis(start_ms))
            .withColumn("window_end", F.timestamp_millis(start_ms + window_ms))
            .withColumn("count", bytes_long("msg_value")))


def _considered(records: DataFrame) -> DataFrame:
    return records.where(F.coalesce(
        _key_ok() & (F.col("msg_value").isNull() | (F.length("msg_value") == 8)), F.lit(False)))


def latest_per_key(records: DataFrame) -> DataFrame:
    """The latest record of each raw key, by (record_ts, partition_id, log_offset).

    Records with a malformed key or a value that is neither null nor 8 bytes
    are ignored. Keys whose latest value is null (a deletion) have no row.
    The aggregation is partial per task, so a busy key is combined early.
    """
    latest = _considered(records).groupBy("msg_key").agg(
        F.max_by("msg_value", F.struct("record_ts", "partition_id", "log_offset")).alias("msg_value"))
    return latest.where(F.col("msg_value").isNotNull())
