"""Publishing: run a batch job over a stored capture and write its topic outputs.

Each job writes under an output folder: the records it publishes (key and
value bytes, named after the output topic), its quarantine, and its tap
lines. Existing folders are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.codecs import long_bytes, windowed_key
from streamlens.functions.text import reverse_text as reverse_expr
from streamlens.functions.text import upper_text
from streamlens.operators.text_jobs import labelled_taps, tap_line
from streamlens.plans import enrich, search, text, trend_topic
from streamlens.settings import (CLEANED_SEARCH_TOPIC, ORDERS_INPUT_LABEL, ORDERS_OUTPUT_LABEL,
                                 ORDERS_OUTPUT_TOPIC, ORDERS_TOPIC, REVERSE_INPUT_TOPIC,
                                 REVERSE_OUTPUT_TOPIC, SEARCH_TOPIC, TREND_TOPIC,
                                 UPPERCASE_INPUT_TOPIC, UPPERCASE_OUTPUT_TOPIC)
from streamlens.sources.sinks import as_record, write_lines, write_records
from streamlens.sources.topics import decode_utf8, distinct_records


def _text_job(spark, data_dir, out_dir, table, topic, transform, out_topic, labels):
    texts = text.texts(spark, data_dir, table, topic)
    out = texts.withColumn("msg_value", transform(F.col("msg_value")))
    write_records(out.select(*as_record(F.col("msg_key"), F.col("msg_value"))), f"{out_dir}/{out_topic}")
    write_lines(labelled_taps(texts, transform, *labels), f"{out_dir}/taps/{out_topic}")


def publish_uppercase_text(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    _text_job(spark, data_dir, out_dir, "text_records", UPPERCASE_INPUT_TOPIC, upper_text,
              UPPERCASE_OUTPUT_TOPIC, (UPPERCASE_INPUT_TOPIC, UPPERCASE_OUTPUT_TOPIC))


def publish_uppercase_orders(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    _text_job(spark, data_dir, out_dir, "order_records", ORDERS_TOPIC, upper_text,
              ORDERS_OUTPUT_TOPIC, (ORDERS_INPUT_LABEL, ORDERS_OUTPUT_LABEL))


def publish_reverse_text(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    _text_job(spark, data_dir, out_dir, "text_records", REVERSE_INPUT_TOPIC, reverse_expr,
              REVERSE_OUTPUT_TOPIC, (REVERSE_INPUT_TOPIC, REVERSE_OUTPUT_TOPIC))


def publish_search_enrich(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Cleaned, enriched search events, the quarantine and the taps of both topics."""
    enriched = enrich.search_enrich(spark, data_dir)
    write_records(enriched.select(*as_record(F.col("msg_key"), F.col("msg_value"))),
                  f"{out_dir}/{CLEANED_SEARCH_TOPIC}")
    search.search_rejects(spark, data_dir).write.parquet(f"{out_dir}/quarantine/{SEARCH_TOPIC}")
    raw = distinct_records(search.parsed_search_records(spark, data_dir).select(
        "topic", "partition_id", "log_offset", "msg_key", decode_utf8("msg_value").alias("value")))
    taps = raw.select(tap_line(SEARCH_TOPIC, F.col("msg_key"), F.col("value")).alias("line")).unionByName(
        enriched.select(tap_line(CLEANED_SEARCH_TOPIC, F.col("msg_key"), F.col("msg_value")).alias("line")))
    write_lines(taps, f"{out_dir}/taps/{CLEANED_SEARCH_TOPIC}")


def _trend_records(trends: DataFrame) -> DataFrame:
    return trends.select(windowed_key("keyword", F.unix_millis("window_start")).alias("key"),
                         long_bytes("count").alias("value"))


def publish_trending(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Trending rows as windowed-key records, and the quarantine of invalid searches."""
    write_records(_trend_records(search.trending_keywords(spark, data_dir)), f"{out_dir}/{TREND_TOPIC}")
    search.search_rejects(spark, data_dir).write.parquet(f"{out_dir}/quarantine/{SEARCH_TOPIC}")


def publish_trending_changelog(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The changelog as windowed-key records, one per emitted update."""
    write_records(_trend_records(search.trending_changelog(spark, data_dir)),
                  f"{out_dir}/{TREND_TOPIC}-changelog")


def publish_trend_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The latest count of each keyword and window of the trend topic; undecodable records are quarantined."""
    trend_topic.trend_latest(spark, data_dir).write.parquet(f"{out_dir}/trend-table")
    trend_topic.trend_load_rejects(spark, data_dir).write.parquet(f"{out_dir}/quarantine/{TREND_TOPIC}")


JOBS = {
    "uppercase_text": publish_uppercase_text,
    "uppercase_orders": publish_uppercase_orders,
    "reverse_text": publish_reverse_text,
    "search_enrich": publish_search_enrich,
    "trending": publish_trending,
    "trending_changelog": publish_trending_changelog,
    "trend_table": publish_trend_table,
}
