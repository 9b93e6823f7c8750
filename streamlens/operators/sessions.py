"""Sessions of searches, and the steps shoppers take from one query to the next.

A user's searches are ordered by time over all source partitions. One user (a
monitoring client, or everyone behind a shared account) may hold a large share
of them, so users are not sorted one by one. All searches are sorted together
into blocks of about equal size, and what a block has to know of those before it
is one row for each block: where the last user's searches stood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import cut_lineage

GAP_MS = 30 * 60_000
TOP_STEPS = 5

ORDER = ["ts", "partition_id", "log_offset"]


def with_sessions(searches: DataFrame, gap_ms: int = GAP_MS, blocks: int | None = None) -> DataFrame:
    """Add each search's previous query and the first search of its session.

    ``searches`` has user_id (not null), ts, partition_id, log_offset and query,
    one row per search. A search ``gap_ms`` or more after the user's previous
    one, or without one, starts a session. Adds previous (the previous search's
    query in the same session, else null) and first (ts, partition_id and
    log_offset of the search that started the session). ``blocks`` defaults to
    the session's shuffle partitions.
    """
    place = ["user_id", *ORDER]
    spread = [blocks] if blocks else []
    rows = cut_lineage(searches.select(*place, "query").repartitionByRange(*spread, *place).withColumn(
        "block", F.spark_partition_id()), "ordered-searches")
    this = F.struct(*place, "query")
    in_block = Window.partitionBy("block").orderBy(*place)
    all_blocks = Window.orderBy("block")

    ends = rows.groupBy("block").agg(F.max(this).alias("end"))
    before = F.coalesce(F.lag(this).over(in_block), "edge")
    same = ((F.col("before.user_id") == F.col("user_id"))
            & (F.unix_millis("ts") - F.unix_millis("before.ts") < gap_ms))
    rows = rows.join(ends.select("block", F.lag("end").over(all_blocks).alias("edge")), "block").withColumn(
        "before", before).withColumn("same", F.coalesce(same, F.lit(False)))
    rows = cut_lineage(rows.select(
        "block", *place, "query", F.when(F.col("same"), F.col("before.query")).alias("previous"),
        F.when(~F.col("same"), F.struct(*ORDER)).alias("start")), "session-starts")

    # A session started at the last start up to its searches, in their block or an earlier one. A block's
    # last user has the last start in it, unless the whole block lies inside one session.
    starts = rows.groupBy("block").agg(F.max(F.when(F.col("start").isNotNull(), F.struct("user_id", "start"))).alias("s"))
    carried = F.last("s.start", ignorenulls=True).over(all_blocks.rowsBetween(Window.unboundedPreceding, -1))
    upto = F.last("start", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(starts.select("block", carried.alias("carried")), "block").withColumn(
        "first", F.coalesce(upto, "carried")).select(*place, "query", "previous", "first")


def summarize_sessions(rows: DataFrame) -> DataFrame:
    """One row per session of ``with_sessions``: its bounds, size and first and last query."""
    this = F.struct(*ORDER, "query")
    # Equal queries of a session combine first, so counting the distinct ones needs no second pass over all searches.
    per_query = rows.groupBy("user_id", "first", "query").agg(
        F.count(F.lit(1)).alias("n"), F.min(this).alias("low"), F.max(this).alias("high"))
    return per_query.groupBy("user_id", "first").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("searches"),
        F.count(F.lit(1)).alias("distinct_queries")).select(
        "user_id", F.col("low.ts").alias("session_start"), F.col("high.ts").alias("session_end"), "searches",
        "distinct_queries", F.col("low.query").alias("first_query"), F.col("high.query").alias("last_query"))


def next_queries(rows: DataFrame, top: int = TOP_STEPS, buckets: int = 64) -> DataFrame:
    """For each query the ``top`` queries that most users search next in the same session.

    Returns query, rank, next_query and users; ties go to the smaller next
    query. A query followed by very many others is ranked in ``buckets`` groups
    first, so no group of all its followers is sorted.
    """
    steps = rows.where("previous is not null and previous != query").select(
        F.col("previous").alias("query"), F.col("query").alias("next_query"), "user_id").distinct()
    users = steps.groupBy("query", "next_query").agg(F.count(F.lit(1)).alias("users"))
    best = [F.desc("users"), F.col("next_query")]
    some = Window.partitionBy("query", F.pmod(F.xxhash64("next_query"), F.lit(buckets))).orderBy(*best)
    every = Window.partitionBy("query").orderBy(*best)
    return (users.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= top)
            .select("query", "rank", "next_query", "users"))
