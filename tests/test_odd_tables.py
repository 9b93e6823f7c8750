"""Laws of the jobs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamlens.plans import enrich as E
from streamlens.plans import search as S
from streamlens.plans import text as X
from streamlens.plans import trend_topic as TT


def _distinct_ids(path, topic=None):
    rows = pq.read_table(path, columns=["topic", "partition_id", "log_offset"]).to_pylist()
    return {(r["topic"], r["partition_id"], r["log_offset"]) for r in rows
            if topic is None or r["topic"] == topic}


def test_ingest_and_rejects_hold_every_record_once(spark, odd_dir):
    ids = _distinct_ids(os.path.join(odd_dir, "search_records.parquet"))
    good = [(r.partition_id, r.log_offset) for r in S.search_ingest(spark, odd_dir).collect()]
    bad = [(r.partition_id, r.log_offset) for r in S.search_rejects(spark, odd_dir).collect()]
    assert len(good) + len(bad) == len(ids)
    assert not set(good) & set(bad)


def test_cleaning_laws(spark, odd_dir):
    rows = S.search_normalize(spark, odd_dir)
    assert rows.where(~F.col("query").rlike("^[a-z0-9]+( [a-z0-9]+)*$")).count() == 0
    again = rows.select(F.array_join(F.array_distinct(F.split("query", " ")), " ").alias("q"),
                        "query").where(F.col("q") != F.col("query"))
    assert again.count() == 0


def test_trend_laws(spark, odd_dir):
    counts = {(r.keyword, r.window_start): r["count"]
              for r in S.keyword_window_counts(spark, odd_dir).collect()}
    assert sum(counts.values()) == S.search_keywords(spark, odd_dir).count()
    trends = {(r.keyword, r.window_start): r["count"]
              for r in S.trending_keywords(spark, odd_dir).collect()}
    assert all(5 <= c <= counts[k] for k, c in trends.items())
    lenient = {(r.keyword, r.window_start): r["count"]
               for r in S.trending_keywords_lenient(spark, odd_dir).collect()}
    assert lenient == {k: c for k, c in counts.items() if c >= 5}
    assert S.trending_changelog(spark, odd_dir).count() == sum(c - 4 for c in trends.values())


def test_export_load_round_trip(spark, odd_dir):
    from pyspark.sql import Row
    exported = S.trend_export(spark, odd_dir).collect()
    trends = {(r.keyword, r.window_start): r["count"] for r in S.trending_keywords(spark, odd_dir).collect()}
    for r in exported:
        key = bytes.fromhex(r.key_hex)
        assert key[:-8].decode("utf-8") == r.keyword
        assert int.from_bytes(bytes.fromhex(r.value_hex), "big", signed=True) == trends[(r.keyword, r.window_start)]
    assert len(exported) == len(trends)
    assert isinstance(exported[0], Row) if exported else True


def test_enrichment_keeps_rows(spark, odd_dir):
    n = S.search_normalize(spark, odd_dir).count()
    assert E.search_enrich(spark, odd_dir).count() == n
    assert E.search_enrich_service(spark, odd_dir).count() == n
    match = E.search_catalog_match(spark, odd_dir)
    assert match.count() == match.select("query").distinct().count()
    assert match.where(F.col("shared_words") > F.size(F.split("query", " "))).count() == 0


def test_text_jobs_keep_one_row_per_record(spark, odd_dir):
    text = os.path.join(odd_dir, "text_records.parquet")
    orders = os.path.join(odd_dir, "order_records.parquet")
    assert X.uppercase_text(spark, odd_dir).count() == len(_distinct_ids(text, "input-text"))
    assert X.reverse_text(spark, odd_dir).count() == len(_distinct_ids(text, "input-topic"))
    assert X.uppercase_orders(spark, odd_dir).count() == len(_distinct_ids(orders))
    assert X.text_ingest(spark, odd_dir).count() == len(_distinct_ids(text)) + len(_distinct_ids(orders))
    assert X.labelled_tap(spark, odd_dir).count() == 2 * len(_distinct_ids(orders))
    twice = X.reverse_text(spark, odd_dir).select(F.reverse("msg_value").alias("v"))
    decoded = X.texts(spark, odd_dir, "text_records", "input-topic").select(F.col("msg_value").alias("v"))
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, decoded.collect()), key=str)


def test_trend_topic_tables(spark, odd_dir):
    loaded = TT.trend_load(spark, odd_dir).count()
    rejected = TT.trend_load_rejects(spark, odd_dir).count()
    assert loaded + rejected == len(_distinct_ids(os.path.join(odd_dir, "trend_records.parquet")))
    latest = TT.trend_latest(spark, odd_dir)
    assert latest.count() == latest.select("keyword", "window_start").distinct().count()
