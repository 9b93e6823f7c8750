"""Live search jobs whose lateness follows the clock of each source partition.

Spark's watermark is one clock for a whole stream, so it can't tell an on-time
record of a slow partition from a late one of a fast partition. These jobs note
after every micro-batch how far each source partition has been read, where its
clock stands, and the counts of all windows that some partition may still add
to. The next micro-batch starts from these notes and applies the rule of a stored
log (``flag_late_events``), so any split of the log gives the same counts.

A micro-batch's notes and outputs depend only on the notes before it and on its
records, and each is written once per batch. A restart repeats a half-finished
batch from the same notes, keeps what was already written and adds the rest.

While a micro-batch is worked on, its records lie parsed, without copies and with
cleaned queries in a table of their own. Every output reads the columns it needs from there, so large
micro-batches need neither much memory nor a shuffle of whole records for each output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.codecs import long_bytes, search_event_json, windowed_key
from streamlens.operators.enrich import CatalogIndex, NoProductLookup, ProductLookup, lookup_products
from streamlens.operators.ingest import parse_search_records, rejected_records, valid_events
from streamlens.operators.joins import join_checked
from streamlens.operators.lateness import PARTITION, flag_late_events
from streamlens.operators.search import explode_keywords, normalize
from streamlens.operators.text_jobs import tap_line
from streamlens.settings import CLEANED_SEARCH_TOPIC, SEARCH_TOPIC, TREND_MIN_COUNT, TREND_TOPIC, TREND_WINDOW_MS
from streamlens.sources.topics import RECORD_ID, decode_utf8, distinct_records
from streamlens.streaming.jobs import (ENRICHED_SCHEMA, EVENT_COLUMNS_FOR_CLEANING, REJECT_SCHEMA, StreamRun,
                                       _start_without_empty_batches, _trigger, enrich_batch)
from streamlens.streaming.sinks import BatchFolderSink

CLOCKS = "topic string, partition_id int, last_offset long, clock_ms long"
COUNTS = "keyword string, window_start_ms long, before long, count long"
TREND_UPDATES = "keyword string, window_start timestamp, window_end timestamp, count long, key binary, value binary"
TOPIC_RECORDS = "topic string, key binary, value binary"


@dataclass
class SearchBatch:
    """The records of one micro-batch that were not read before."""
    batch_id: int
    records: DataFrame
    events: DataFrame
    # Every keyword count that changed: keyword, window_start_ms, before, count.
    changed: DataFrame | None


def add_batch_counts(counts: DataFrame, on_time: DataFrame, open_from_ms: int | None) -> DataFrame:
    """Window counts after a micro-batch: those before it that are still open, plus its on-time keywords."""
    new = explode_keywords(on_time.withColumn("window_start_ms", F.unix_millis("window_start")),
                           keep=["window_start_ms"]).groupBy("keyword", "window_start_ms").agg(
        F.lit(0).cast("long").alias("before"), F.count(F.lit(1)).alias("new"))
    old = counts.select("keyword", "window_start_ms", F.col("count").alias("before"), F.lit(0).cast("long").alias("new"))
    if open_from_ms is not None:
        old = old.where(F.col("window_start_ms") >= open_from_ms)
    return old.unionByName(new).groupBy("keyword", "window_start_ms").agg(
        F.sum("before").alias("before"), F.sum(F.col("before") + F.col("new")).alias("count"))


def start_search_job(records: DataFrame, publish: Callable[[SearchBatch], None], notes: str, checkpoint: str,
                     quarantine: str, count_trends: bool = True, source_partitions: int | None = None,
                     window_ms: int = TREND_WINDOW_MS, available_now: bool = True,
                     processing_time: str | None = None) -> StreamRun:
    """Run ``publish`` on every micro-batch of new search records; rejected records go to ``quarantine``.

    ``records`` must bring each partition's records in offset order; one that
    comes again is recognised by its offset. ``source_partitions`` is the number
    of partitions of the topics read. Once so many are known and all clocks have
    passed a window, its counts are dropped; without it they are kept.
    """
    clock_notes, count_notes = BatchFolderSink(f"{notes}/clocks"), BatchFolderSink(f"{notes}/counts")
    record_notes, rejects = BatchFolderSink(f"{notes}/cleaned-records"), BatchFolderSink(quarantine)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # This session is the query's own. Shuffle files would else stay until the JVM collects its garbage.
        spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        clocks = clock_notes.read_batch(spark, batch_id - 1, CLOCKS)
        unread = (distinct_records(batch.repartition(*RECORD_ID))
                  .join(F.broadcast(clocks.select(*PARTITION, "last_offset")), PARTITION, "left")
                  .where("last_offset is null or log_offset > last_offset"))
        parsed = normalize(parse_search_records(unread).drop("hint_present", "hint_product_id", "hint_description"),
                           keep_empty=True)
        record_notes.write(parsed, batch_id)
        new = record_notes.read_batch(spark, batch_id, parsed.schema)
        events = valid_events(new).select(*EVENT_COLUMNS_FOR_CLEANING).where("query is not null")
        counted = F.col("reason").isNull() & F.col("query").isNotNull()
        read = new.groupBy(*PARTITION).agg(F.max("log_offset").alias("last_offset"),
                                           F.max(F.when(counted, F.unix_millis("ts"))).alias("clock_ms"))
        clock_notes.write(clocks.unionByName(read).groupBy(*PARTITION).agg(
            F.max("last_offset").alias("last_offset"), F.max("clock_ms").alias("clock_ms")), batch_id)
        changed = None
        if count_trends:
            slowest = clocks.where("clock_ms is not null").agg(F.count(F.lit(1)), F.min("clock_ms")).first()
            all_known = source_partitions is not None and slowest[0] >= source_partitions
            flagged = flag_late_events(events.select(*PARTITION, "log_offset", "ts", "query"), window_ms,
                                       materialize=False, clocks=clocks)
            count_notes.write(add_batch_counts(
                count_notes.read_batch(spark, batch_id - 1, COUNTS), flagged.where(~F.col("late")),
                slowest[1] - window_ms + 1 if all_known else None), batch_id)
            changed = count_notes.read_batch(spark, batch_id, COUNTS).where("count > before")
        rejects.write(rejected_records(new).drop("topic"), batch_id)
        publish(SearchBatch(batch_id, new, events, changed))
        record_notes.drop_older(spark, batch_id + 1)
        # A restart may repeat this batch, so the notes it started from stay.
        clock_notes.drop_older(spark, batch_id - 1)
        count_notes.drop_older(spark, batch_id - 1)

    writer = records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    query = _start_without_empty_batches(records.sparkSession, _trigger(writer, available_now, processing_time))
    return StreamRun(query, quarantine, checkpoint, lambda spark: rejects.read(spark, REJECT_SCHEMA))


def _windowed(changed: DataFrame, window_ms: int) -> DataFrame:
    """Changed counts with their window's ends and as binary windowed-key records."""
    return changed.select(
        "keyword", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + window_ms).alias("window_end"), "count",
        windowed_key("keyword", "window_start_ms").alias("key"), long_bytes("count").alias("value"))


def _increments(changed: DataFrame, min_count: int) -> DataFrame:
    """One row per count from ``min_count`` that a keyword newly reached in its window."""
    return changed.where(F.col("count") >= min_count).withColumn("count", F.explode(F.sequence(
        F.greatest(F.col("before") + 1, F.lit(min_count).cast("long")), F.col("count"))))


def start_exact_trending(records: DataFrame, output: str, checkpoint: str, source_partitions: int | None = None,
                         window_ms: int = TREND_WINDOW_MS, min_count: int = TREND_MIN_COUNT,
                         every_count: bool = False, available_now: bool = True,
                         processing_time: str | None = None) -> StreamRun:
    """Live trending keywords: the counts of a stored log, emitted as soon as they change.

    Each micro-batch writes its changed counts of ``min_count`` or more (with
    ``every_count``, also all counts passed on the way), as columns and as
    binary windowed-key records. ``read`` gives the last count of each keyword
    and window, or all of them with ``every_count``. Rejected records go to
    ``output``/quarantine.
    """
    updates = BatchFolderSink(f"{output}/trends")

    def publish(batch: SearchBatch) -> None:
        changed = (_increments(batch.changed, min_count) if every_count
                   else batch.changed.where(F.col("count") >= min_count))
        updates.write(_windowed(changed, window_ms), batch.batch_id)

    def read(spark: SparkSession) -> DataFrame:
        rows = updates.read(spark, TREND_UPDATES).select("keyword", "window_start", "window_end", "count")
        return rows if every_count else rows.groupBy("keyword", "window_start", "window_end").agg(
            F.max("count").alias("count"))

    run = start_search_job(records, publish, f"{checkpoint}-notes", checkpoint, f"{output}/quarantine",
                           source_partitions=source_partitions, window_ms=window_ms, available_now=available_now,
                           processing_time=processing_time)
    return StreamRun(run.query, output, checkpoint, read, run)


def start_search_topics(records: DataFrame, catalog: DataFrame | CatalogIndex, output: str, checkpoint: str,
                        source_partitions: int | None = None, window_ms: int = TREND_WINDOW_MS,
                        min_count: int = TREND_MIN_COUNT, kafka: dict | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamRun:
    """Publish enriched searches and trend counts to their two topics, from one read of the search topic.

    Both topics' records of a micro-batch are one write, so readers see all of
    them or none. Trends are published one record per count reached, in the
    micro-batch that reaches it. With ``kafka`` (the connector's options, without a
    topic) the records also go to the topics, at least once. Input and
    output records are kept as labelled lines in ``output``/taps, rejected ones in
    ``output``/quarantine.
    """
    topics, taps = BatchFolderSink(f"{output}/topics"), BatchFolderSink(f"{output}/taps", "text")
    matches = BatchFolderSink(f"{checkpoint}-notes/matches")
    index = catalog if isinstance(catalog, CatalogIndex) else CatalogIndex(catalog)

    def publish(batch: SearchBatch) -> None:
        spark = batch.events.sparkSession
        searches = enrich_batch(batch.events, index, matches, batch.batch_id).select(
            F.lit(CLEANED_SEARCH_TOPIC).alias("topic"), F.encode("msg_key", "UTF-8").alias("key"),
            F.encode("msg_value", "UTF-8").alias("value"))
        trends = _windowed(_increments(batch.changed, min_count), window_ms).select(
            F.lit(TREND_TOPIC).alias("topic"), "key", "value")
        topics.write(searches.unionByName(trends), batch.batch_id)
        matches.drop_older(spark, batch.batch_id + 1)
        written = topics.read_batch(spark, batch.batch_id, TOPIC_RECORDS)
        if kafka:
            written.write.format("kafka").options(**kafka).save()
        inputs = batch.records.select(
            tap_line(SEARCH_TOPIC, F.col("msg_key"), decode_utf8("msg_value")).alias("line"))
        outputs = written.where(F.col("topic") == CLEANED_SEARCH_TOPIC).select(
            tap_line(CLEANED_SEARCH_TOPIC, decode_utf8("key"), decode_utf8("value")).alias("line"))
        taps.write(inputs.unionByName(outputs), batch.batch_id)

    run = start_search_job(records, publish, f"{checkpoint}-notes", checkpoint, f"{output}/quarantine",
                           source_partitions=source_partitions, window_ms=window_ms, available_now=available_now,
                           processing_time=processing_time)
    return StreamRun(run.query, output, checkpoint, lambda spark: topics.read(spark, TOPIC_RECORDS), run)


def start_service_enrich(records: DataFrame, output: str, checkpoint: str,
                         make_lookup: Callable[[], ProductLookup] = NoProductLookup, available_now: bool = True,
                         processing_time: str | None = None) -> StreamRun:
    """Enrich live searches through a lookup service and write them as keyed JSON records.

    Each micro-batch asks once about each of its distinct queries and writes
    the answers down before it uses them. When the batch is repeated after a
    failure it takes those answers, so a service that has changed its mind in
    between can't give one batch two results.
    """
    answers, enriched = BatchFolderSink(f"{checkpoint}-notes/answers"), BatchFolderSink(f"{output}/searches")

    def publish(batch: SearchBatch) -> None:
        found = lookup_products(batch.events, make_lookup)
        answers.write(found, batch.batch_id)
        known = answers.read_batch(batch.events.sparkSession, batch.batch_id, found.schema)
        enriched.write(join_checked(batch.events, known, "query", "left").withColumn("msg_value", search_event_json(
            "payload_ts", "user_id", "query", "product_id", "product_description")).select(
            *ENRICHED_SCHEMA.fieldNames()), batch.batch_id)
        answers.drop_older(batch.events.sparkSession, batch.batch_id)

    run = start_search_job(records, publish, f"{checkpoint}-notes", checkpoint, f"{output}/quarantine",
                           count_trends=False, available_now=available_now, processing_time=processing_time)
    return StreamRun(run.query, output, checkpoint, lambda spark: enriched.read(spark, ENRICHED_SCHEMA), run)
