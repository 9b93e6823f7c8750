"""Record writing, and the latest counts of the trend topic."""

import os

from streamlens.plans import trend_topic as TT
from streamlens.sources.sinks import as_record, write_records
from tests import model
from tests.records import T0_MS, record, write


def _trend(offset, keyword, start_ms, count, ts_ms):
    key = keyword.encode() + start_ms.to_bytes(8, "big", signed=True)
    value = None if count is None else count.to_bytes(8, "big", signed=True)
    row = record(offset, value, ts_ms, topic="search-query-analytics")
    row["msg_key"] = key
    return row


def test_latest_counts_follow_the_changelog_with_deletions(spark, tmp_path):
    first = [_trend(0, "shoes", T0_MS, 5, T0_MS + 1), _trend(1, "shoes", T0_MS, 6, T0_MS + 2),
             _trend(2, "socks", T0_MS, 5, T0_MS + 3)]
    second = [_trend(3, "socks", T0_MS, None, T0_MS + 4), _trend(4, "shoes", T0_MS, 7, T0_MS + 5)]
    for rows, want in [(first, {"shoes": 6, "socks": 5}), (second + first + second, {"shoes": 7})]:
        folder = str(tmp_path / str(len(rows)))
        write(os.path.join(folder, "trend_records.parquet"), rows)
        got = TT.trend_latest(spark, folder).collect()
        assert {r.keyword: r["count"] for r in got} == want
        assert {model.epoch_ms(r.window_start) for r in got} == {T0_MS}


def test_write_records_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("k", "straße"), (None, None)], "msg_key string, msg_value string")
    path = str(tmp_path / "out")
    write_records(df.select(*as_record(df.msg_key, df.msg_value)), path)
    back = {(r.key, r.value) for r in spark.read.parquet(path).collect()}
    assert back == {(b"k", "straße".encode()), (None, None)}


def test_trend_export_then_load_is_the_identity(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from streamlens.operators.wire import decodable, decode_trends
    from streamlens.plans import search as S
    from streamlens.plans.publish import publish_trending
    out = str(tmp_path / "published")
    publish_trending(spark, sf001, out)
    published = spark.read.parquet(out + "/search-query-analytics")
    records = published.select(F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))
    loaded = decode_trends(records.where(decodable(records)), 10_000)
    got = {(r.keyword, r.window_start, r.window_end, r["count"]) for r in loaded.collect()}
    want = {(r.keyword, r.window_start, r.window_end, r["count"])
            for r in S.trending_keywords(spark, sf001).collect()}
    assert got == want and len(got) == published.count()
