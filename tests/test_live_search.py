"""Live search jobs with partition clocks: any split, restart or crash gives the batch results.

All search records here are made up.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from streamlens.plans import enrich as E
from streamlens.plans import search as S
from streamlens.streaming import jobs, live_search
from streamlens.streaming.application import start_application, start_search_analytics
from tests import model
from tests.records import T0_MS, products, record, search, write
from tests.test_streams import _files, _stream

WORDS = ["shoes", "red shoes", "socks", "Red  SHOES!", "hat", "?!"]


def search_log(partitions=3, per_partition=50, seed=1):
    """Partitions whose clocks run apart, with late, early, repeated and invalid records."""
    rng, log = random.Random(seed), []
    for p in range(partitions):
        rows, now = [], T0_MS + 9_000 * p
        for i in range(per_partition):
            now += rng.choice([0, 100, 400, 3_000])
            at = now - rng.choice([0, 0, 0, 8_000, 30_000])
            rows.append(record(i, "{broken", at, partition=p) if rng.random() < 0.05
                        else search(i, rng.choice(WORDS), at, partition=p))
        log.append(rows)
    return log


def split(log, seed):
    """Micro-batches of uneven size that keep each partition's order; the first partition runs ahead."""
    rng, at, chunks = random.Random(seed), [0] * len(log), []
    while any(a < len(rows) for a, rows in zip(at, log)):
        chunk = []
        for p, rows in enumerate(log):
            step = rng.randrange(20, 50) if p == 0 else rng.randrange(5, 30)
            chunk += rows[max(0, at[p] - rng.randrange(3)):at[p] + step]  # some records come twice
            at[p] += step
        chunks.append(chunk)
    return chunks


@pytest.fixture
def capture(tmp_path):
    log = search_log()
    folder = str(tmp_path / "capture")
    write(os.path.join(folder, "search_records.parquet"), [r for rows in log for r in rows])
    products(os.path.join(folder, "products.parquet"), [("prd-2", "Red Shoes"), ("prd-1", "Hat"), ("prd-3", None)])
    return log, folder


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("seed", [0, 1])
def test_trends_equal_the_stored_log_for_any_split(spark, tmp_path, capture, seed):
    log, folder = capture
    chunks, out = split(log, seed), str(tmp_path / "out")
    for upto in (len(chunks) // 2, len(chunks)):  # stopped half-way, then started again
        _files(str(tmp_path), "search_records", chunks[:upto])
        run = live_search.start_exact_trending(_stream(spark, str(tmp_path), "search_records"), out, out + "-ck", 3)
        run.query.awaitTermination()
    assert rows_of(run.read(spark)) == rows_of(S.trending_keywords(spark, folder))
    assert rows_of(run.quarantine.read(spark)) == rows_of(S.search_rejects(spark, folder))


def test_every_count_is_emitted_once(spark, tmp_path, capture):
    log, folder = capture
    _files(str(tmp_path), "search_records", split(log, 5))
    out = str(tmp_path / "out")
    run = live_search.start_exact_trending(_stream(spark, str(tmp_path), "search_records"), out, out + "-ck", 3,
                                           every_count=True)
    run.query.awaitTermination()
    assert rows_of(run.read(spark)) == rows_of(S.trending_changelog(spark, folder))


def test_searches_of_a_slow_partition_count(spark, tmp_path):
    ahead = [search(0, "shoes", T0_MS + 75_000), search(1, "hat", T0_MS + 76_000)]
    behind = [search(i, "shoes", T0_MS + 100 * i, partition=1) for i in range(6)]
    late = [search(6, "hat", T0_MS + 90_000, partition=1), search(7, "shoes", T0_MS + 700, partition=1)]
    _files(str(tmp_path), "search_records", [ahead, behind[:3], behind[3:], late])
    out = str(tmp_path / "out")
    run = live_search.start_exact_trending(_stream(spark, str(tmp_path), "search_records"), out, out + "-ck", 2)
    run.query.awaitTermination()
    assert rows_of(run.read(spark)) == [("shoes", model.to_datetime(T0_MS), model.to_datetime(T0_MS + 10_000), 6)]


def test_counts_are_dropped_once_every_partition_has_passed(spark):
    counts = spark.createDataFrame([("a", 0, 0, 7), ("a", 10_000, 2, 3), ("b", 20_000, 0, 1)], live_search.COUNTS)
    on_time = spark.createDataFrame([("b c", 20)], "query string, at long").select(
        "query", F.timestamp_seconds("at").alias("window_start"))
    got = live_search.add_batch_counts(counts, on_time, 10_000)
    assert rows_of(got.select("keyword", "window_start_ms", "before", "count")) == [
        ("a", 10_000, 3, 3), ("b", 20_000, 1, 2), ("c", 20_000, 0, 1)]


def topic_records(df):
    return rows_of(df.select("topic", F.hex("key"), F.hex("value")))


def bytes_under(folder):
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


@pytest.fixture
def long_description(spark, tmp_path):
    """300 searches that all find one product, described in 6,000 characters."""
    _files(str(tmp_path), "search_records", [[search(i, "shoes", T0_MS + i) for i in range(300)]])
    rng = random.Random(4)
    products(str(tmp_path / "products.parquet"),
             [("prd-1", "shoes " + " ".join(f"{rng.randrange(10**9):09d}" for _ in range(600)))])
    return _stream(spark, str(tmp_path), "search_records"), E.products(spark, str(tmp_path))


def test_topics_and_taps_take_less_space_than_their_texts(spark, tmp_path, long_description):
    out = str(tmp_path / "out")
    run = live_search.start_search_topics(*long_description, out, out + "-ck", 1)
    run.query.awaitTermination()
    texts = run.read(spark).agg(F.sum(F.length("value"))).first()[0]
    assert texts > 1_800_000 and bytes_under(out) < texts / 5
    assert os.path.isdir(out + "-ck-notes/cleaned-records") and bytes_under(out + "-ck-notes/cleaned-records") == 0


def test_analytics_job_takes_less_space_than_its_texts(spark, tmp_path, long_description):
    out = str(tmp_path / "out")
    runs = start_search_analytics(*long_description, out, 1)
    runs["search_enrich"].query.awaitTermination()
    texts = runs["search_enrich"].read(spark).agg(F.sum(F.length("value"))).first()[0]
    assert texts > 1_800_000 and bytes_under(out) < texts / 5


def test_enriched_searches_are_read_without_a_shuffle(spark, tmp_path, long_description):
    out = str(tmp_path / "out")
    runs = jobs.start_search_enrich(*long_description, out, out + "-bad", out + "-ck")
    runs["search_enrich"].query.awaitTermination()
    rows = runs["search_enrich"].read(spark)
    assert rows.count() == 300 and "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_outputs_read_queries_that_are_already_clean(spark, tmp_path):
    queries = ["Red  SHOES!", "?!", "", None, "hat hat"]
    _files(str(tmp_path), "search_records", [[search(i, q, T0_MS + i) for i, q in enumerate(queries)] +
                                             [record(5, "{broken", T0_MS), record(6, None, T0_MS)]])
    seen, out = [], str(tmp_path / "out")

    def publish(batch):
        seen.append((rows_of(batch.events.select("log_offset", "query")), batch.records.count(),
                     batch.events._jdf.queryExecution().optimizedPlan().toString()))

    live_search.start_search_job(_stream(spark, str(tmp_path), "search_records"), publish, out + "-notes", out + "-ck",
                                 out + "-bad").query.awaitTermination()
    [(events, n_records, plan)] = seen
    assert events == [(0, "red shoes"), (4, "hat")] and n_records == 7
    assert "regexp_replace" not in plan


def test_queries_of_a_batch_are_matched_once(spark, tmp_path, monkeypatch):
    rows = [search(i, q, T0_MS + i) for i, q in enumerate(["Shoes", "hat", "shoes", "red shoes", "!!"])]
    _files(str(tmp_path), "search_records", [rows])
    products(str(tmp_path / "products.parquet"), [("prd-1", "shoes")])
    matched, match = spark.sparkContext.accumulator(0), jobs.match_queries

    def counted(batches):
        for batch in batches:
            matched.add(len(batch))
            yield batch

    def match_and_count(*args, **how):
        found = match(*args, **how)
        return found.mapInPandas(counted, found.schema)

    monkeypatch.setattr(jobs, "match_queries", match_and_count)
    out = str(tmp_path / "out")
    runs = jobs.start_search_enrich(_stream(spark, str(tmp_path), "search_records"), E.products(spark, str(tmp_path)),
                                    out, out + "-bad", out + "-ck")
    runs["search_enrich"].query.awaitTermination()
    assert rows_of(runs["search_enrich"].read(spark).select("log_offset", "product_id")) == [
        (0, "prd-1"), (1, None), (2, "prd-1"), (3, "prd-1")]
    assert matched.value == 3
    assert bytes_under(out + "-ck-notes/matches") == 0


class CountingLookup(live_search.ProductLookup):
    """Answers differently each time it is asked, by leaving a mark in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def open(self):
        self.asked = len(os.listdir(self.folder))

    def lookup(self, query):
        return None if query == "hat" else (f"{query} {self.asked}", None)

    def close(self):
        open(os.path.join(self.folder, f"{os.getpid()}-{self.asked}-{id(self)}"), "w").close()


def test_application_starts_all_jobs_with_their_taps(spark, tmp_path):
    orders = [record(0, "a b", T0_MS, key=None, topic="orders")]
    texts = [record(0, "one", T0_MS, topic="input-text"), record(0, "two", T0_MS, topic="input-topic")]
    for name, rows in [("search_records", [search(i, "shoes", T0_MS) for i in range(6)]), ("order_records", orders),
                       ("text_records", texts)]:
        _files(str(tmp_path), name, [rows])
    products(str(tmp_path / "products.parquet"), [("prd-1", "shoes")])
    runs = start_application({t: _stream(spark, str(tmp_path), t) for t in
                              ("search_records", "text_records", "order_records")}, E.products(spark, str(tmp_path)),
                             str(tmp_path / "out"), 1)
    for run in runs.values():
        run.query.awaitTermination()
    assert {name: run.read(spark).count() for name, run in runs.items()} == {
        "search_enrich": 6, "trending_keywords": 2, "search_rejects": 0, "uppercase_text": 1, "uppercase_text_taps": 2,
        "uppercase_orders": 1, "uppercase_orders_taps": 2, "reverse_text": 1, "reverse_text_taps": 2}
