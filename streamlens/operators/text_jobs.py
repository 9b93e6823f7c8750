"""Keyed text jobs: decoding, upper-casing, reversing, user processors and taps.

These are projections: no job here shuffles except to drop copies of a record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import reverse_text, upper_text
from streamlens.sources.topics import decode_utf8

TEXT_COLUMNS = ["partition_id", "log_offset", "msg_key", "msg_value"]


def decode_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Topic records with key and value decoded as UTF-8 text, ``ts`` the record time."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.select("topic", "partition_id", "log_offset",
                          decode_utf8("msg_key").alias("msg_key"),
                          decode_utf8("msg_value").alias("msg_value"),
                          F.col("record_ts").alias("ts"))


def map_values(texts: DataFrame, fn: Callable) -> DataFrame:
    """Replace each value by ``fn(value)``, keeping the key (a narrow projection)."""
    return texts.withColumn("msg_value", fn(F.col("msg_value")))


def uppercase(texts: DataFrame) -> DataFrame:
    return map_values(texts, upper_text)


def reverse(texts: DataFrame) -> DataFrame:
    return map_values(texts, reverse_text)


class RecordProcessor:
    """Per-record logic over a keyed text stream.

    ``open`` runs once per worker task, ``process`` receives each record and
    yields the (key, value) records it forwards, and ``close`` runs once at
    the end of the task.
    """

    def open(self) -> None:
        pass

    def process(self, key: str | None, value: str | None, timestamp) -> Iterable[tuple]:
        raise NotImplementedError

    def close(self) -> None:
        pass


class ReversingProcessor(RecordProcessor):
    """The shipped processor: forwards each record with its value reversed by code point."""

    def process(self, key, value, timestamp):
        yield key, (None if value is None else value[::-1])


def run_processor(texts: DataFrame, make_processor: Callable[[], RecordProcessor]) -> DataFrame:
    """Run a processor over decoded records with ``mapInPandas``, one instance per task.

    Works on batch and streaming DataFrames alike. Forwarded records keep the
    partition and offset of the record that produced them.
    """
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = make_processor()
        processor.open()
        try:
            for batch in batches:
                out = {"partition_id": [], "log_offset": [], "msg_key": [], "msg_value": []}
                for part, offset, key, value, ts in zip(
                        batch["partition_id"], batch["log_offset"], batch["msg_key"],
                        batch["msg_value"], batch["ts"]):
                    key = None if pd.isna(key) else key
                    value = None if pd.isna(value) else value
                    for new_key, new_value in processor.process(key, value, ts):
                        out["partition_id"].append(part)
                        out["log_offset"].append(offset)
                        out["msg_key"].append(new_key)
                        out["msg_value"].append(new_value)
                yield pd.DataFrame(out).astype({"partition_id": "int32", "log_offset": "int64"})
        finally:
            processor.close()

    schema = "partition_id int, log_offset bigint, msg_key string, msg_value string"
    return texts.select("partition_id", "log_offset", "msg_key", "msg_value", "ts") \
        .mapInPandas(apply, schema)


def tap_line(label: str, key, value):
    """``[label]: key, value``; a null key or value prints as ``null``."""
    return F.concat(F.lit(f"[{label}]: "), F.coalesce(key, F.lit("null")), F.lit(", "),
                    F.coalesce(value, F.lit("null")))


def labelled_taps(texts: DataFrame, transform: Callable, input_label: str,
                  output_label: str) -> DataFrame:
    """Tap lines for the input and the output of a job, from one scan of the input.

    Returns label, partition_id, log_offset, line; two rows per record.
    """
    out_value = transform(F.col("msg_value"))
    lines = F.array(
        F.struct(F.lit(input_label).alias("label"),
                 tap_line(input_label, F.col("msg_key"), F.col("msg_value")).alias("line")),
        F.struct(F.lit(output_label).alias("label"),
                 tap_line(output_label, F.col("msg_key"), out_value).alias("line")))
    return texts.select("partition_id", "log_offset", F.inline(lines)) \
        .select("label", "partition_id", "log_offset", "line")
