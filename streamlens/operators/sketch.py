"""Estimated keyword counts per window with a count-min sketch.

Each keyword row adds one to ``depth`` cells of its window's sketch, one per
hash function, each chosen among ``width`` cells. A keyword's estimate is
the smallest of its cells: never below its exact count, and above it by more
than ``epsilon * N`` (N = rows in the window) only with probability below
``(1 / (width * epsilon)) ** depth``. The sketch of a window has at most
``depth * width`` cells however many distinct keywords it sees, so a live
job can keep it as bounded state and keep per-keyword state only for
keywords whose estimate reaches the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.settings import TREND_MIN_COUNT

SKETCH_DEPTH = 8
SKETCH_WIDTH = 1 << 15


def _cells(keyword: str, depth: int, width: int):
    return F.array(*[F.pmod(F.xxhash64(F.col(keyword), F.lit(j)), F.lit(width)) for j in range(depth)])


def sketch_cells(rows: DataFrame, depth: int = SKETCH_DEPTH, width: int = SKETCH_WIDTH) -> DataFrame:
    """The sketch of each window: window_start, row, cell, count (non-zero cells only)."""
    return (rows.select("window_start", F.posexplode(_cells("keyword", depth, width)).alias("row", "cell"))
            .groupBy("window_start", "row", "cell").agg(F.count(F.lit(1)).alias("count")))


def estimate_trends(rows: DataFrame, min_count: int = TREND_MIN_COUNT, depth: int = SKETCH_DEPTH,
                    width: int = SKETCH_WIDTH) -> DataFrame:
    """Keywords whose estimated count in a window reaches ``min_count``.

    ``rows`` holds counted keyword rows with keyword, window_start and
    window_end. Returns keyword, window_start, window_end, count (estimate).
    """
    cells = sketch_cells(rows, depth, width)
    keys = rows.select("keyword", "window_start", "window_end").distinct()
    probes = keys.select("keyword", "window_start", "window_end",
                         F.posexplode(_cells("keyword", depth, width)).alias("row", "cell"))
    estimates = (probes.join(cells, ["window_start", "row", "cell"])
                 .groupBy("keyword", "window_start", "window_end")
                 .agg(F.min("count").alias("count")))
    return estimates.where(F.col("count") >= min_count).select(
        "keyword", "window_start", "window_end", "count")
