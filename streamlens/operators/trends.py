"""Keyword counts per tumbling event-time window, thresholds and changelogs.

All counts are hash aggregations with a partial (map-side) step, so a hot
keyword is combined within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.settings import TREND_MIN_COUNT

TREND_COLUMNS = ["keyword", "window_start", "window_end", "count"]


def count_keywords(keyword_rows: DataFrame) -> DataFrame:
    """Count keyword rows per keyword and window (rows carry window_start/window_end)."""
    return (keyword_rows.groupBy("keyword", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("count")))


def above_threshold(counts: DataFrame, min_count: int = TREND_MIN_COUNT) -> DataFrame:
    """Keep keyword windows whose count reaches ``min_count``."""
    return counts.where(F.col("count") >= min_count).select(*TREND_COLUMNS)


def changelog(trends: DataFrame, min_count: int = TREND_MIN_COUNT) -> DataFrame:
    """Expand final counts into the updates a live job emits: min_count, ..., count.

    ``trends`` must only hold counts of at least ``min_count``.
    """
    return trends.select(
        "keyword", "window_start", "window_end",
        F.explode(F.sequence(F.lit(min_count).cast("bigint"), F.col("count"))).alias("count"))
