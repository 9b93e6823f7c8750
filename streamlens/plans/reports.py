"""Reports over stored captures: sessions, suggestions, demand, data quality and trend migration.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.text import has_query_word
from streamlens.operators.enrich import match_queries
from streamlens.operators.ingest import parse_search_records
from streamlens.operators.orders import ordered_items
from streamlens.operators.sessions import next_queries, summarize_sessions, with_sessions
from streamlens.plans.enrich import products
from streamlens.plans.search import normalized_events, trending_keywords
from streamlens.plans.trend_topic import trend_latest
from streamlens.session import cut_lineage
from streamlens.settings import TREND_WINDOW_MS
from streamlens.sources.topics import RECORD_ID, read_records, table_path

HOUR_MS = 3_600_000


def user_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned searches of known users, with their sessions."""
    return with_sessions(normalized_events(spark, data_dir).where("user_id is not null"))


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's searches in sessions that end after 30 minutes without a search."""
    return summarize_sessions(user_searches(spark, data_dir))


def query_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query, the five queries that most users search next."""
    return next_queries(user_searches(spark, data_dir))


def product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product is found by a search, and how often it is ordered.

    One row per product of the catalog or of an order. Searches are counted per
    distinct query before the match, so no event is joined.
    """
    queries = cut_lineage(normalized_events(spark, data_dir).groupBy("query").agg(F.count(F.lit(1)).alias("searches")))
    found = match_queries(queries, products(spark, data_dir)).where("product_id is not null").join(queries, "query")
    items = ordered_items(read_records(spark, table_path(data_dir, "order_records")))
    none = F.lit(0).cast("long")
    rows = (products(spark, data_dir).select("product_id", none.alias("searches"), none.alias("orders"), none.alias("units"))
            .unionByName(found.select("product_id", "searches", none.alias("orders"), none.alias("units")))
            .unionByName(items.select(F.col("sku").alias("product_id"), none.alias("searches"),
                                      F.lit(1).cast("long").alias("orders"), "units")))
    return rows.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in ("searches", "orders", "units")])


def trend_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend counts stored by an earlier deployment beside those recomputed from the search log."""
    stored = trend_latest(spark, data_dir).select("keyword", "window_start", F.col("count").alias("stored_count"))
    new = trending_keywords(spark, data_dir).select("keyword", "window_start", F.col("count").alias("recomputed_count"))
    status = (F.when(F.col("stored_count").isNull(), "missing").when(F.col("recomputed_count").isNull(), "extra")
              .when(F.col("stored_count") == F.col("recomputed_count"), "same").otherwise("different"))
    end = F.timestamp_millis(F.unix_millis("window_start") + TREND_WINDOW_MS)
    return stored.join(new, ["keyword", "window_start"], "full").select(
        "keyword", "window_start", end.alias("window_end"), "stored_count", "recomputed_count", status.alias("status"))


def search_quality_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many search records of each client platform and hour are usable, empty or rejected, and why."""
    parsed = parse_search_records(read_records(spark, table_path(data_dir, "search_records")), ("platform",))
    outcome = F.coalesce("reason", F.when(has_query_word("query"), "ok").otherwise("empty_query"))
    hour = F.timestamp_millis((F.floor(F.unix_millis("ts") / HOUR_MS) * HOUR_MS).cast("long"))
    rows = parsed.select(*RECORD_ID, F.coalesce("platform", F.lit("unknown")).alias("platform"),
                         hour.alias("hour_start"), outcome.alias("outcome")).distinct()
    counts = rows.groupBy("platform", "hour_start", "outcome").agg(F.count(F.lit(1)).alias("records"))
    return counts.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("platform", "hour_start")))
