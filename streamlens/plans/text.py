"""Text jobs over stored captures of the text and orders topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamlens.functions.text import upper_text
from streamlens.operators.text_jobs import (TEXT_COLUMNS, RecordProcessor, ReversingProcessor,
                                            decode_records, labelled_taps, reverse, run_processor,
                                            uppercase)
from streamlens.settings import (ORDERS_INPUT_LABEL, ORDERS_OUTPUT_LABEL, ORDERS_TOPIC,
                                 REVERSE_INPUT_TOPIC, UPPERCASE_INPUT_TOPIC)
from streamlens.sources.topics import RECORD_ID, distinct_records, read_records, table_path


def texts(spark: SparkSession, data_dir: str, table: str, topic: str | None = None,
          with_ts: bool = True) -> DataFrame:
    """Distinct records of one topic in a stored table, decoded as text.

    Without ``with_ts`` the record time is not read at all.
    """
    records = read_records(spark, table_path(data_dir, table))
    decoded = decode_records(records, topic)
    if not with_ts:
        decoded = decoded.drop("ts")
    return distinct_records(decoded)


def text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the text and orders topics, decoded as UTF-8."""
    both = texts(spark, data_dir, "text_records").unionByName(texts(spark, data_dir, "order_records"))
    return both.select(*RECORD_ID, "msg_key", "msg_value", "ts")


def uppercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input-text topic upper-cased, keys kept (published as output-text)."""
    return uppercase(texts(spark, data_dir, "text_records", UPPERCASE_INPUT_TOPIC, with_ts=False)
                     ).select(*TEXT_COLUMNS)


def uppercase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records upper-cased as opaque text, keys kept (published as orders-analytics)."""
    return uppercase(texts(spark, data_dir, "order_records", ORDERS_TOPIC, with_ts=False)
                     ).select(*TEXT_COLUMNS)


def reverse_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input-topic topic reversed by code point, keys kept (published as output-topic)."""
    return reverse(texts(spark, data_dir, "text_records", REVERSE_INPUT_TOPIC, with_ts=False)
                   ).select(*TEXT_COLUMNS)


def record_processor(spark: SparkSession, data_dir: str,
                     make_processor: Callable[[], RecordProcessor] = ReversingProcessor) -> DataFrame:
    """A per-record processor over the input-topic topic (by default the reversing one)."""
    return run_processor(texts(spark, data_dir, "text_records", REVERSE_INPUT_TOPIC), make_processor)


def labelled_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tap lines of the orders job: its input and its upper-cased output."""
    orders = texts(spark, data_dir, "order_records", ORDERS_TOPIC, with_ts=False)
    return labelled_taps(orders, upper_text, ORDERS_INPUT_LABEL, ORDERS_OUTPUT_LABEL)
