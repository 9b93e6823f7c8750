"""Search analytics jobs over a stored capture of the search topic.

Each function takes a session and the folder holding the tables
(``search_records``, ``products``, ``trend_records``) and returns a DataFrame.
Copies of a record are dropped after projecting to the columns a job needs,
so the deduplicating shuffle carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.codecs import long_hex, windowed_key_hex
from streamlens.operators.ingest import (EVENT_COLUMNS, parse_search_records, rejected_records,
                                         require_all_valid, valid_events)
from streamlens.operators.lateness import flag_late_events, with_window
from streamlens.operators.search import explode_keywords, normalize
from streamlens.operators.trends import TREND_COLUMNS, above_threshold, changelog, count_keywords
from streamlens.settings import TREND_MIN_COUNT, TREND_WINDOW_MS
from streamlens.sources.topics import distinct_records, read_records, table_path


def parsed_search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search record, parsed, with its rejection reason (null when valid)."""
    return parse_search_records(read_records(spark, table_path(data_dir, "search_records")))


def counted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with a non-empty cleaned query: identity, ts, cleaned query (with copies)."""
    valid = valid_events(parsed_search_records(spark, data_dir))
    return normalize(valid.select("topic", "partition_id", "log_offset", "ts", "query"))


def search_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed search events, one per distinct valid record."""
    valid = valid_events(parsed_search_records(spark, data_dir))
    return distinct_records(valid).select(*EVENT_COLUMNS)


def search_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: each distinct rejected record with its first reason."""
    rejected = rejected_records(parsed_search_records(spark, data_dir))
    return distinct_records(rejected).select("partition_id", "log_offset", "msg_key",
                                             "msg_value", "reason")


def search_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict ingestion: raise ``InvalidRecordError`` naming a bad record, else ingest."""
    require_all_valid(parsed_search_records(spark, data_dir))
    return search_ingest(spark, data_dir)


def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid events with a cleaned, non-empty query (topic kept)."""
    valid = valid_events(parsed_search_records(spark, data_dir))
    cols = ["topic", "partition_id", "log_offset", "msg_key", "ts", "user_id", "payload_ts", "query"]
    return distinct_records(normalize(valid.select(*cols)))


def search_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned search events; events whose query cleans to empty are dropped."""
    return normalized_events(spark, data_dir).select(
        "partition_id", "log_offset", "msg_key", "ts", "user_id", "query")


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned event and keyword, with the keyword's position."""
    events = distinct_records(counted_events(spark, data_dir))
    return explode_keywords(events, keep=["partition_id", "log_offset", "ts"])


def keyword_window_counts(spark: SparkSession, data_dir: str,
                          window_ms: int = TREND_WINDOW_MS) -> DataFrame:
    """Count every keyword per tumbling window; no threshold, late rows included."""
    events = with_window(distinct_records(counted_events(spark, data_dir)), window_ms)
    rows = explode_keywords(events, keep=["window_start", "window_end"])
    return count_keywords(rows).select(*TREND_COLUMNS)


def flagged_events(spark: SparkSession, data_dir: str,
                   window_ms: int = TREND_WINDOW_MS) -> DataFrame:
    """Distinct counted events with window, partition stream time and late flag."""
    return flag_late_events(counted_events(spark, data_dir), window_ms)


def trending_late_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword row with its window, its partition's stream time and whether it is late."""
    rows = explode_keywords(flagged_events(spark, data_dir),
                            keep=["partition_id", "log_offset", "window_start", "window_end",
                                  "stream_time", "late"])
    return rows.select("partition_id", "log_offset", "keyword", "window_start", "window_end",
                       "stream_time", "late")


def trending_keywords_custom(spark: SparkSession, data_dir: str,
                             window_ms: int = TREND_WINDOW_MS,
                             min_count: int = TREND_MIN_COUNT) -> DataFrame:
    """Keywords counted at least ``min_count`` times in a window, late rows ignored."""
    on_time = flagged_events(spark, data_dir, window_ms).where(~F.col("late"))
    rows = explode_keywords(on_time, keep=["window_start", "window_end"])
    return above_threshold(count_keywords(rows), min_count)


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords searched at least 5 times in a 10-second window, late rows ignored."""
    return trending_keywords_custom(spark, data_dir)


def trending_keywords_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse trend report: one-minute windows and a threshold of 25."""
    return trending_keywords_custom(spark, data_dir, window_ms=60_000, min_count=25)


def trending_keywords_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trends: keyword windows reaching 5, late rows counted too."""
    return above_threshold(keyword_window_counts(spark, data_dir))


def trending_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job's changelog: counts 5, 6, ..., c for each trending window."""
    return changelog(trending_keywords(spark, data_dir))


def _encoded(trends: DataFrame) -> DataFrame:
    start_ms = F.unix_millis("window_start")
    return trends.withColumn("key_hex", windowed_key_hex("keyword", start_ms)) \
                 .withColumn("value_hex", long_hex("count"))


def trend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending rows as binary windowed-key records (hex) for the analytics topic."""
    return _encoded(trending_keywords(spark, data_dir)).select(
        "keyword", "window_start", "key_hex", "value_hex")


def trend_changelog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog as windowed-key records, one per emitted update."""
    return _encoded(trending_changelog(spark, data_dir)).select(
        "keyword", "window_start", "count", "key_hex", "value_hex")


def trending_keywords_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending keywords with count-min sketch estimates (never below the exact count)."""
    from streamlens.operators.sketch import estimate_trends
    on_time = flagged_events(spark, data_dir).where(~F.col("late"))
    return estimate_trends(explode_keywords(on_time, keep=["window_start", "window_end"]))
