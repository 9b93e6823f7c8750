"""Records at the edges of the formats; all values are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from streamlens.functions.text import upper_text
from streamlens.operators.ingest import parse_search_records
from streamlens.operators.typos import correct_queries
from streamlens.operators.wire import decodable, decode_trends, latest_per_key
from streamlens.streaming import jobs

NOON = dt.datetime(2026, 3, 2, 12)
RECORD = ("msg_key binary, msg_value binary, topic string, partition_id int, log_offset long, record_ts timestamp")


def test_json_must_be_one_whole_text(spark):
    values = {b'{"query":"a"}] junk': "bad_json", b'{"query":"a"},{"query":"b"}': "bad_json",
              b'{"x":1,"x":2,"query":"a"}': None, b'{"query":"a","timestamp":"123\\n"}': "bad_timestamp",
              b'{"query":"a","timestamp":"123"}': None}
    rows = [(None, v, "t", 0, i, NOON) for i, v in enumerate(values)]
    got = parse_search_records(spark.createDataFrame(rows, RECORD)).orderBy("log_offset").collect()
    assert [r.reason for r in got] == list(values.values())


def test_upper_case_is_the_same_in_every_locale(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        texts = spark.createDataFrame([("title é ß",)], "t string").repartition(1)
        assert texts.select(upper_text("t").alias("u")).first().u == "TITLE É SS"
    finally:
        locale.setDefault(before)


def test_trend_record_beyond_all_times_is_undecodable(spark):
    key = b"shoes" + (2**63 - 1).to_bytes(8, "big")
    good = b"shoes" + (10_000).to_bytes(8, "big")
    records = spark.createDataFrame([(k, (7).to_bytes(8, "big"), "t", 0, i, NOON) for i, k in enumerate([key, good])], RECORD)
    assert [r["count"] for r in decode_trends(records.where(decodable(records))).collect()] == [7]
    assert decode_trends(records).where("window_start is null").count() == 1
    assert latest_per_key(records).count() == 1


def test_short_words_are_corrected(spark):
    events = spark.createDataFrame([(0, 1, "cot")], "partition_id int, log_offset long, query string")
    words = spark.createDataFrame([("cat", 50)], "word string, frequency long")
    assert correct_queries(events, words).first().query == "cat"


def _replay(spark, folder, checkpoint, sink):
    stream = spark.readStream.schema("id long").parquet(folder)
    stream.writeStream.foreachBatch(sink.write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def test_live_trends_count_a_lagging_partition(spark, tmp_path):
    def events(partition, seconds, word):
        return spark.createDataFrame(
            [("t", partition, i, NOON + dt.timedelta(seconds=s), word) for i, s in enumerate(seconds)],
            "topic string, partition_id int, log_offset long, ts timestamp, query string")

    folder = str(tmp_path / "in")
    events(0, [60, 61], "boots").coalesce(1).write.mode("append").parquet(folder)
    schema = spark.read.parquet(folder).schema

    def run():
        stream = spark.readStream.schema(schema).parquet(folder)
        trends = jobs.start_trending(stream, str(tmp_path / "table"), str(tmp_path / "wire"), str(tmp_path / "checkpoint"))
        trends.query.awaitTermination()
        return {(r.keyword, r["count"]) for r in trends.read(spark).collect()}

    assert run() == set()
    events(1, range(6), "shoes").coalesce(1).write.mode("append").parquet(folder)
    assert run() == {("shoes", 6)}
