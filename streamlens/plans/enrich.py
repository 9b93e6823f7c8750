"""Enrichment jobs: catalog word index, catalog matching and enriched search events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.codecs import search_event_json
from streamlens.operators.enrich import NoProductLookup, ProductLookup, lookup_products, match_queries
from streamlens.operators.ingest import valid_events
from streamlens.operators.joins import join_checked
from streamlens.operators.search import catalog_keywords as index_catalog
from streamlens.plans.search import counted_events, normalized_events, parsed_search_records
from streamlens.session import cut_lineage
from streamlens.sources.topics import distinct_records, read_products, table_path

ENRICHED_COLUMNS = ["partition_id", "log_offset", "msg_key", "ts", "user_id", "query",
                    "product_id", "product_description", "msg_value"]


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_products(spark, table_path(data_dir, "products"))


def catalog_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog indexed by cleaned description word."""
    return index_catalog(products(spark, data_dir))


def search_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cleaned query with the catalog product sharing most words with it.

    Copies of a record do not change the set of distinct queries, so the
    queries are taken before copies are dropped.
    """
    return match_queries(counted_events(spark, data_dir), products(spark, data_dir))


def enrich_events(events: DataFrame, catalog: DataFrame,
                  queries: DataFrame | None = None) -> DataFrame:
    """Attach the best catalog product to cleaned events and render them as JSON.

    The product replaces any client hint, also when there is no match. Row
    count is unchanged: the match holds one row per distinct query.
    ``queries`` may supply the cleaned queries from a cheaper plan than
    ``events`` (for example before copies are dropped).
    """
    match = match_queries(queries if queries is not None else events, catalog).select(
        "query", "product_id", F.col("description").alias("product_description"))
    enriched = join_checked(events, match, "query", "left", materialize=True)
    return enriched.withColumn("msg_value", search_event_json(
        "payload_ts", "user_id", "query", "product_id", "product_description"))


def search_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned search events with their best-matching product, as keyed JSON records.

    The cleaned events feed both the distinct queries of the match and the
    final join, so they are materialized once (narrow rows, lineage cut)
    rather than parsed from the raw log twice.
    """
    events = cut_lineage(normalized_events(spark, data_dir))
    return enrich_events(events, products(spark, data_dir)).select(*ENRICHED_COLUMNS)


def search_enrich_service(spark: SparkSession, data_dir: str,
                          make_lookup: Callable[[], ProductLookup] = NoProductLookup) -> DataFrame:
    """Cleaned events enriched through a lookup service (the shipped one finds nothing)."""
    events = cut_lineage(normalized_events(spark, data_dir))
    answers = lookup_products(events, make_lookup)
    joined = join_checked(events, answers, "query", "left", materialize=True)
    return joined.select("partition_id", "log_offset", "query", "product_id",
                         "product_description")


def search_event_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid search events rendered back as canonical JSON payloads (raw query, hints)."""
    valid = distinct_records(valid_events(parsed_search_records(spark, data_dir)))
    return valid.select("partition_id", "log_offset", "msg_key", search_event_json(
        "payload_ts", "user_id", "query", "hint_product_id", "hint_description",
        has_product=F.col("hint_present")).alias("msg_value"))


def query_vocabulary(events: DataFrame, catalog: DataFrame, min_frequency: int = 20) -> DataFrame:
    """Recognized words with their search frequency: catalog words and frequent query words.

    A query word counts as recognized once it is searched at least
    ``min_frequency`` times, however many other events there are.
    """
    from streamlens.operators.search import catalog_keywords as index
    searched = (events.select(F.explode(F.split("query", " ")).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("frequency")))
    in_catalog = index(catalog).select("word").distinct().withColumn("in_catalog", F.lit(True))
    both = searched.join(in_catalog, "word", "full")
    return both.where(F.col("in_catalog") | (F.col("frequency") >= min_frequency)).select(
        "word", F.coalesce("frequency", F.lit(0)).alias("frequency"))


def query_typo_correction(spark: SparkSession, data_dir: str, min_frequency: int = 20) -> DataFrame:
    """Cleaned events with unrecognized words replaced by close vocabulary words or discarded."""
    from streamlens.operators.typos import correct_queries
    # The cleaned events feed the vocabulary, the unknown words and the final
    # rebuild; materializing them once keeps the raw log from being parsed
    # for each of those.
    events = cut_lineage(normalized_events(spark, data_dir).select(
        "partition_id", "log_offset", "msg_key", "ts", "user_id", "query"))
    vocabulary = query_vocabulary(events, products(spark, data_dir), min_frequency)
    return correct_queries(events, vocabulary).select(
        "partition_id", "log_offset", "msg_key", "ts", "user_id", "query", "original_query",
        "replaced", "discarded")
