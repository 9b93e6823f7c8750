"""The whole application: all live jobs started from one entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import reverse_text, upper_text
from streamlens.settings import (CLEANED_SEARCH_TOPIC, ORDERS_INPUT_LABEL, ORDERS_OUTPUT_LABEL, ORDERS_TOPIC,
                                 REVERSE_INPUT_TOPIC, REVERSE_OUTPUT_TOPIC, TREND_TOPIC, UPPERCASE_INPUT_TOPIC,
                                 UPPERCASE_OUTPUT_TOPIC)
from streamlens.streaming.jobs import StreamRun, start_taps, start_text_job
from streamlens.streaming.live_search import start_search_topics

# Text jobs: name, source table, topic, transform, and the labels of their taps.
TEXT_JOBS = [
    ("uppercase_text", "text_records", UPPERCASE_INPUT_TOPIC, upper_text, UPPERCASE_INPUT_TOPIC, UPPERCASE_OUTPUT_TOPIC),
    ("uppercase_orders", "order_records", ORDERS_TOPIC, upper_text, ORDERS_INPUT_LABEL, ORDERS_OUTPUT_LABEL),
    ("reverse_text", "text_records", REVERSE_INPUT_TOPIC, reverse_text, REVERSE_INPUT_TOPIC, REVERSE_OUTPUT_TOPIC),
]


def start_search_analytics(records: DataFrame, catalog: DataFrame, folder: str, source_partitions: int | None = None,
                           available_now: bool = True, processing_time: str | None = None) -> dict[str, StreamRun]:
    """One job that reads the search topic once and feeds enrichment, trends and quarantine.

    Returns the outputs by name; they share one query.
    """
    run = start_search_topics(records, catalog, folder, f"{folder}/checkpoints/search", source_partitions,
                              available_now=available_now, processing_time=processing_time)

    def of_topic(topic: str):
        return lambda spark: run.read(spark).where(F.col("topic") == topic)

    return {
        "search_enrich": StreamRun(run.query, f"{folder}/topics", run.checkpoint, of_topic(CLEANED_SEARCH_TOPIC)),
        "trending_keywords": StreamRun(run.query, f"{folder}/topics", run.checkpoint, of_topic(TREND_TOPIC)),
        "search_rejects": run.quarantine,
    }


def start_application(sources: dict[str, DataFrame], catalog: DataFrame, folder: str,
                      source_partitions: int | None = None, taps: bool = True, available_now: bool = True,
                      processing_time: str | None = None) -> dict[str, StreamRun]:
    """Start every job of the application, with the taps that log their input and output records.

    ``sources`` maps ``search_records``, ``text_records`` and ``order_records``
    to streams of topic records; ``source_partitions`` counts the search topic's.
    """
    how = {"available_now": available_now, "processing_time": processing_time}
    runs = start_search_analytics(sources["search_records"], catalog, f"{folder}/search", source_partitions, **how)
    for name, table, topic, transform, input_label, output_label in TEXT_JOBS:
        runs[name] = start_text_job(sources[table], transform, topic, f"{folder}/{name}",
                                    f"{folder}/checkpoints/{name}", **how)
        if taps:
            runs[f"{name}_taps"] = start_taps(sources[table], transform, topic, input_label, output_label,
                                              f"{folder}/checkpoints/{name}-taps", f"{folder}/{name}-taps", **how)
    return runs


def summarize_runs(spark: SparkSession, runs: dict[str, StreamRun]) -> DataFrame:
    """One row per job: name, output folder and the rows its sink holds."""
    rows = [(name, run.output, run.read(spark).count()) for name, run in sorted(runs.items())]
    return spark.createDataFrame(rows, "job string, output string, rows long")
