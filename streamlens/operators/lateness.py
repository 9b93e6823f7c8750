"""Zero-grace lateness of search events, replayed exactly on a stored log.

Each source partition has its own clock: the stream time of an event is the
largest record time among the partition's counted events at or before its
offset. A row is late when its window ends at or before that stream time.

The clock is a running maximum in offset order. Running it as one window
over a whole partition would put a partition (which may hold a large share
of all rows) into one task, so it runs in two levels instead:

1. Rows are hash-partitioned by (topic, partition, offset block) and copies
   (identical rows) are dropped in that exchange. The result is written once
   to the shared folder, because both steps below read it; a running maximum
   then runs inside each block (one more exchange of these narrow rows).
2. The per-block maxima (one row per block) get an exclusive running maximum
   over the blocks of each partition, joined back on the block key. The large
   side is already partitioned by that key, so only the small side moves.

A block holds at most ``block_offsets`` offsets of one partition, so no task
sorts more than that many rows for one group however skewed the partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import cut_lineage
from streamlens.settings import CLOCK_BLOCK_OFFSETS, TREND_WINDOW_MS

PARTITION = ["topic", "partition_id"]


def window_start_ms(ts: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``, in epoch ms."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    return ms - F.pmod(ms, F.lit(size_ms))


def with_window(df: DataFrame, size_ms: int = TREND_WINDOW_MS, ts: str = "ts") -> DataFrame:
    """Add window_start and window_end (timestamps) for tumbling windows of ``size_ms``."""
    start = window_start_ms(ts, size_ms)
    return (df.withColumn("_wstart_ms", start)
            .withColumn("window_start", F.timestamp_millis("_wstart_ms"))
            .withColumn("window_end", F.timestamp_millis(F.col("_wstart_ms") + size_ms))
            .drop("_wstart_ms"))


def flag_late_events(events: DataFrame, size_ms: int = TREND_WINDOW_MS,
                     block_offsets: int = CLOCK_BLOCK_OFFSETS,
                     materialize: bool = True, clocks: DataFrame | None = None) -> DataFrame:
    """Drop copies and flag late events.

    ``events`` holds the counted events (non-empty cleaned query) with
    topic, partition_id, log_offset and ts, possibly with copies. Adds
    window_start, window_end, stream_time and late. With ``materialize`` the
    deduplicated events are checkpointed (eagerly) before the two passes.
    When ``events`` continue an earlier part of the log, ``clocks`` holds where
    each partition's clock stood at its end (topic, partition_id, clock_ms).
    """
    block_key = PARTITION + ["_block"]
    rows = (events.withColumn("_block", F.floor(F.col("log_offset") / F.lit(block_offsets)))
            .repartition(*block_key)
            .distinct()
            .withColumn("_ts_ms", F.unix_millis("ts")))
    if materialize:
        # Both the in-block pass and the block maxima read these rows; writing
        # them once to the shared checkpoint folder keeps the input from being
        # parsed twice and cuts the lineage. The block partitioning is kept.
        rows = cut_lineage(rows)
    in_block = Window.partitionBy(*block_key).orderBy("log_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_run_max", F.max("_ts_ms").over(in_block))
    earlier = Window.partitionBy(*PARTITION).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*block_key).agg(F.max("_ts_ms").alias("_block_max"))
              .withColumn("_prior_max", F.max("_block_max").over(earlier))
              .drop("_block_max"))
    if clocks is not None:
        blocks = blocks.join(clocks.select(*PARTITION, "clock_ms"), PARTITION, "left").withColumn(
            "_prior_max", F.greatest("_prior_max", "clock_ms")).drop("clock_ms")
    joined = rows.join(blocks, block_key, "left")
    stream_ms = F.greatest(F.col("_run_max"), F.col("_prior_max"))
    start = F.col("_ts_ms") - F.pmod(F.col("_ts_ms"), F.lit(size_ms))
    return (joined
            .withColumn("window_start", F.timestamp_millis(start))
            .withColumn("window_end", F.timestamp_millis(start + size_ms))
            .withColumn("stream_time", F.timestamp_millis(stream_ms))
            .withColumn("late", (start + size_ms) <= stream_ms)
            .drop("_block", "_ts_ms", "_run_max", "_prior_max"))
