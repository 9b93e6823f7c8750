"""Sinks: keyed records and tap lines written to folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_record(key: Column, value: Column) -> list[Column]:
    """Key and value as the bytes a topic record carries (UTF-8 for text)."""
    def to_bytes(c: Column) -> Column:
        return F.encode(c, "UTF-8")
    return [to_bytes(key).alias("key"), to_bytes(value).alias("value")]


def write_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write (key, value) byte records to a folder of Parquet files."""
    records.select("key", "value").write.mode(mode).parquet(path)


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write tap lines as a text folder, one line per row."""
    lines.select(column).write.text(path)
