"""Streaming jobs: text transforms, search enrichment and trending keywords.

Every job reads topic records as a stream (a Kafka topic, or a folder of
capture files replayed in order), keeps its progress in a checkpoint and
writes to a sink that a restart cannot duplicate: the file sink's commit log
for plain appends, ``BatchFolderSink`` for ``foreachBatch`` outputs.

Copies of a record (the same topic, partition and offset delivered twice)
are dropped by a streaming deduplication whose state expires: text jobs key it
on arrival time, so no record is ever too late to pass; trending keys it on
event time with a delay of one window, so it only drops rows the zero-grace
rule drops anyway. Copies are identical rows, so the readers of these outputs
(``StreamRun.read``) also drop any copy that arrived after its key had expired:
the final tables are exact whatever the delivery timing. Enrichment notes how
far it has read each partition instead, and needs neither.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from streamlens.functions.codecs import long_bytes, windowed_key
from streamlens.operators.enrich import CatalogIndex, match_queries
from streamlens.operators.ingest import parse_search_records, rejected_records, valid_events
from streamlens.operators.joins import join_checked
from streamlens.operators.search import explode_keywords, normalize
from streamlens.operators.text_jobs import TEXT_COLUMNS, decode_records
from streamlens.functions.codecs import search_event_json
from streamlens.settings import TREND_MIN_COUNT, TREND_WINDOW_MS
from streamlens.sources.topics import RECORD_ID
from streamlens.streaming.sinks import COMPRESSION, BatchFolderSink

DEDUP_RETENTION = "10 minutes"


def drop_redelivered(stream: DataFrame, retention: str = DEDUP_RETENTION) -> DataFrame:
    """Drop copies of a record that arrive within ``retention`` of the first copy.

    The state expires on arrival (batch) time, which only moves forward, so
    no record is ever dropped as late and state stays bounded.
    """
    return (stream.withColumn("_arrival", F.current_timestamp())
            .withWatermark("_arrival", retention)
            .dropDuplicatesWithinWatermark(RECORD_ID)
            .drop("_arrival"))


def of_topic(records: DataFrame, topic: str | None) -> DataFrame:
    """The records of one topic (all without one), chosen before copies are looked for."""
    return records if topic is None else records.where(F.col("topic") == topic)


@dataclass
class StreamRun:
    """A started streaming job, with where it writes and how to read its output."""
    query: StreamingQuery
    output: str
    checkpoint: str
    read: Callable[[SparkSession], DataFrame] | None = None
    # Where the job puts the records it rejects.
    quarantine: StreamRun | None = None


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def _start_without_empty_batches(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query that runs micro-batches only when data arrives.

    Jobs whose output does not depend on time (text jobs, enrichment,
    quarantine, taps) gain nothing from the empty batches Spark otherwise
    runs when only a watermark moves; expiring deduplication keys can wait
    for the next batch with data. A query keeps the settings it started with.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


# ---------------------------------------------------------------- text jobs

def start_text_job(records: DataFrame, transform, topic: str | None, output: str,
                   checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None, name: str | None = None,
                   kafka: dict | None = None) -> StreamRun:
    """Decode, transform the value and append key/value rows to a folder (or a Kafka topic).

    The file sink's commit log makes each micro-batch visible exactly once,
    also across restarts from the checkpoint. With ``kafka`` (options such as
    ``kafka.bootstrap.servers`` and ``topic``) the records go to a topic
    instead, at least once.
    """
    texts = decode_records(drop_redelivered(of_topic(records, topic)), topic)
    out = texts.withColumn("msg_value", transform(F.col("msg_value"))).select(*TEXT_COLUMNS)
    if kafka:
        writer = (out.select(F.encode("msg_key", "UTF-8").alias("key"),
                             F.encode("msg_value", "UTF-8").alias("value"))
                  .writeStream.format("kafka").options(**kafka)
                  .option("checkpointLocation", checkpoint))
        return StreamRun(_trigger(writer, available_now, processing_time).start(), output,
                         checkpoint)
    writer = (out.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    schema = out.schema
    query = _start_without_empty_batches(out.sparkSession,
                                         _trigger(writer, available_now, processing_time))
    return StreamRun(query, output, checkpoint,
                     lambda spark: spark.read.schema(schema).parquet(output).distinct())


def start_taps(records: DataFrame, transform, topic: str | None, input_label: str,
               output_label: str, checkpoint: str, output: str | None = None,
               available_now: bool = True, processing_time: str | None = None) -> StreamRun:
    """Print a text job's input and output records as labelled lines while it runs.

    Lines go to the console, or to a text folder when ``output`` is given.
    The tap reads the topic on its own and leaves the job's streams as they are.
    """
    from streamlens.operators.text_jobs import labelled_taps
    texts = decode_records(drop_redelivered(of_topic(records, topic)), topic)
    lines = labelled_taps(texts, transform, input_label, output_label).select("line")
    if output is None:
        writer = lines.writeStream.format("console").option("truncate", "false").option("numRows", 2_000_000_000)
    else:
        writer = lines.writeStream.format("text").option("path", output).option("compression", COMPRESSION["text"])
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    reader = (lambda spark: spark.read.text(output)) if output else None
    query = _start_without_empty_batches(lines.sparkSession,
                                         _trigger(writer, available_now, processing_time))
    return StreamRun(query, output or "console", checkpoint, reader)


# ------------------------------------------------------------ search events

def clean_search_stream(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned events, rejected records) of a stream of search records.

    Both are stateless projections of one parse; each consumer drops copies
    in the way its own semantics allow.
    """
    parsed = parse_search_records(records)
    return (normalize(valid_events(parsed).select(*EVENT_COLUMNS_FOR_CLEANING)),
            rejected_records(parsed))


EVENT_COLUMNS_FOR_CLEANING = ["topic", "partition_id", "log_offset", "msg_key", "ts", "user_id",
                              "payload_ts", "query"]


def enrich_batch(events: DataFrame, catalog, matches: BatchFolderSink, batch_id: int) -> DataFrame:
    """Enrich one micro-batch of cleaned events against the catalog (table or CatalogIndex).

    The product of each distinct query is first written to ``matches``: the join
    counts these rows before it uses them, and would else match all queries twice.
    The caller drops them when the enriched events are written.
    """
    found = match_queries(events, catalog, materialize=False).select(
        "query", "product_id", F.col("description").alias("product_description"))
    matches.write(found, batch_id)
    match = matches.read_batch(events.sparkSession, batch_id, found.schema)
    enriched = join_checked(events, match, "query", "left")
    return enriched.select(
        "partition_id", "log_offset", "msg_key", "ts", "user_id", "query", "product_id",
        "product_description",
        search_event_json("payload_ts", "user_id", "query", "product_id",
                          "product_description").alias("msg_value"))


ENRICHED_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

def start_quarantine(rejects: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamRun:
    """Append rejected search records (with their reason) to a quarantine folder."""
    out = drop_redelivered(rejects).drop("topic")
    writer = (out.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    schema = out.schema
    return StreamRun(_trigger(writer, available_now, processing_time).start(), output, checkpoint,
                     lambda spark: spark.read.schema(schema).parquet(output).distinct())


REJECT_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])


def start_search_enrich(records: DataFrame, catalog: DataFrame, output: str, quarantine: str,
                        checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> dict[str, StreamRun]:
    """Clean, enrich and publish search events; rejected records go to a quarantine.

    One query parses each micro-batch once and writes both outputs, each
    idempotent per batch; the catalog is indexed once for all batches.
    ``records`` must bring each partition's records in offset order: one that
    comes again is recognised by its offset, however much later.
    Returns the runs under ``search_enrich`` and ``search_rejects`` (the
    same query, two outputs).
    """
    from streamlens.streaming.live_search import start_search_job
    out_sink, matches = BatchFolderSink(output), BatchFolderSink(f"{checkpoint}-notes/matches")
    index = catalog if isinstance(catalog, CatalogIndex) else CatalogIndex(catalog)

    def publish(batch) -> None:
        out_sink.write(enrich_batch(batch.events, index, matches, batch.batch_id), batch.batch_id)
        matches.drop_older(batch.events.sparkSession, batch.batch_id + 1)

    run = start_search_job(records, publish, f"{checkpoint}-notes", checkpoint, quarantine, count_trends=False,
                           available_now=available_now, processing_time=processing_time)
    return {
        "search_enrich": StreamRun(run.query, output, checkpoint, lambda spark: out_sink.read(spark, ENRICHED_SCHEMA)),
        "search_rejects": run,
    }


# ------------------------------------------------------------------ trending

TREND_SCHEMA = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("count", T.LongType()),
])


# How far one source partition may lag behind the fastest one. The watermark is
# common to all partitions, so windows stay open this long; counts are emitted at once.
PARTITION_LAG_MS = 3_600_000


def keyword_stream(events: DataFrame, window_ms: int = TREND_WINDOW_MS,
                   lag_ms: int = PARTITION_LAG_MS) -> DataFrame:
    """Keyword rows of a cleaned event stream, with an event-time watermark behind all partitions.

    On-time rows of a partition that lags by up to ``lag_ms`` are counted, and
    so are late rows within it. Copies are dropped under the same watermark.
    """
    events = (events.select(*RECORD_ID, "ts", "query")
              .withWatermark("ts", f"{max(window_ms, lag_ms)} milliseconds")
              .dropDuplicatesWithinWatermark(RECORD_ID))
    return explode_keywords(events, keep=["ts"])


def start_trending(events: DataFrame, table: str, analytics: str, checkpoint: str,
                   window_ms: int = TREND_WINDOW_MS, min_count: int = TREND_MIN_COUNT,
                   available_now: bool = True, processing_time: str | None = None) -> StreamRun:
    """Count keywords per window live, emitting changed counts of ``min_count`` or more.

    Window counts live in the checkpointed state store and are dropped once
    the watermark passes the window. Each micro-batch's changed counts are
    upserted into the trend table (idempotent per batch) and written as
    binary windowed-key records to the analytics folder.
    """
    counts = (keyword_stream(events, window_ms)
              .groupBy(F.window("ts", f"{window_ms} milliseconds").alias("w"), "keyword")
              .agg(F.count(F.lit(1)).alias("count")))
    table_sink, wire_sink = BatchFolderSink(table), BatchFolderSink(analytics)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(F.col("count") >= min_count).select(
            "keyword", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "count").persist()
        try:
            table_sink.write(changed, batch_id)
            wire_sink.write(changed.select(
                windowed_key("keyword", F.unix_millis("window_start")).alias("key"),
                long_bytes("count").alias("value")), batch_id)
        finally:
            changed.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    return StreamRun(_trigger(writer, available_now, processing_time).start(), table, checkpoint,
                     lambda spark: read_trend_table(spark, table))


def read_trend_table(spark: SparkSession, table: str) -> DataFrame:
    """The trend table: the last (largest) emitted count per keyword and window."""
    updates = BatchFolderSink(table).read(spark, TREND_SCHEMA)
    return updates.groupBy("keyword", "window_start", "window_end").agg(
        F.max("count").alias("count"))


def read_window_counts_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Window counts held in a trending job's state store (keyword, window, count).

    The aggregation is the stateful operator whose state holds ``count``;
    operators are listed from the checkpoint's state metadata.
    """
    operators = spark.read.format("state-metadata").load(checkpoint).collect()
    for op in sorted(operators, key=lambda r: r.operatorId):
        state = spark.read.format("statestore").option("operatorId", op.operatorId).load(checkpoint)
        if "count" in state.schema["value"].dataType.fieldNames():
            return state.select(
                F.col("key.keyword").alias("keyword"),
                F.col("key.window.start").alias("window_start"),
                F.col("key.window.end").alias("window_end"),
                F.col("value.count").alias("count"),
                "partition_id")
    raise ValueError(f"no window counts in the state of {checkpoint}")


APPROX_OUTPUT = "keyword string, window_start_ms long, count long"
APPROX_STATE = ("cells array<long>, counts array<long>, "
                "candidates array<string>, estimates array<long>")


def _sketch_updates(min_count: int, window_ms: int, depth: int, width: int):
    """State function: a count-min sketch of one window shard, with conservative updates.

    The sketch keeps only the cells it has touched. Keywords get their own
    state only once their estimate reaches ``min_count``; each new estimate
    of such a keyword is emitted. Estimates never fall below the true count.
    """
    import pandas as pd
    import xxhash

    def positions(keyword: str) -> list[int]:
        return [j * width + xxhash.xxh64_intdigest(keyword, seed=j) % width for j in range(depth)]

    def update(key, batches, state):
        start_ms = int(key[0])
        if state.hasTimedOut:
            state.remove()
            return
        if not state.exists and start_ms + window_ms <= state.getCurrentWatermarkMs():
            return
        cells, candidates = {}, {}
        if state.exists:
            stored_cells, stored_counts, names, estimates = state.get
            cells = dict(zip((int(c) for c in stored_cells), (int(n) for n in stored_counts)))
            candidates = dict(zip(list(names), (int(e) for e in estimates)))
        added = None
        for batch in batches:
            chunk = batch["keyword"].value_counts()
            added = chunk if added is None else added.add(chunk, fill_value=0)
        out_keywords, out_counts = [], []
        if added is not None:
            for keyword, n in added.items():
                where = positions(keyword)
                estimate = min(cells.get(c, 0) for c in where) + int(n)
                for c in where:
                    if cells.get(c, 0) < estimate:
                        cells[c] = estimate
                if estimate >= min_count and candidates.get(keyword) != estimate:
                    candidates[keyword] = estimate
                    out_keywords.append(keyword)
                    out_counts.append(estimate)
        state.update((list(cells), list(cells.values()), list(candidates), list(candidates.values())))
        state.setTimeoutTimestamp(start_ms + int(window_ms))
        if out_keywords:
            yield pd.DataFrame({"keyword": out_keywords,
                                "window_start_ms": [start_ms] * len(out_keywords),
                                "count": out_counts})

    return update


def start_trending_approx(events: DataFrame, output: str, checkpoint: str,
                          window_ms: int = TREND_WINDOW_MS, min_count: int = TREND_MIN_COUNT,
                          depth: int = 8, width: int = 1 << 15, shards: int | None = None,
                          available_now: bool = True,
                          processing_time: str | None = None) -> StreamRun:
    """Live trending keywords with count-min estimates, so busy windows need bounded state.

    State per window and keyword-hash shard is the touched cells of a
    ``depth`` x ``width / shards`` sketch plus the keywords whose estimate
    reached ``min_count``; the long tail of rare keywords keeps no state of
    its own. Each new estimate is appended to ``output``; the final estimate
    of a keyword and window is the largest one emitted.
    """
    if shards is None:
        shards = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (keyword_stream(events, window_ms, lag_ms=0)
            .withColumn("window_start_ms",
                        F.unix_millis(F.window("ts", f"{window_ms} milliseconds").start))
            .withColumn("shard", F.pmod(F.xxhash64("keyword"), F.lit(shards))))
    shard_width = max(1, -(-width // shards))
    emitted = rows.select("keyword", "window_start_ms", "shard", "ts").groupBy(
        "window_start_ms", "shard").applyInPandasWithState(
        _sketch_updates(min_count, window_ms, depth, shard_width), APPROX_OUTPUT,
        APPROX_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    emitted = emitted.select(
        "keyword", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + window_ms).alias("window_end"), "count")
    writer = (emitted.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))

    def read(spark: SparkSession) -> DataFrame:
        return (spark.read.schema(TREND_SCHEMA).parquet(output)
                .groupBy("keyword", "window_start", "window_end").agg(F.max("count").alias("count")))

    return StreamRun(_trigger(writer, available_now, processing_time).start(), output, checkpoint,
                     read)
