"""Sketch estimates against exact counts, and typo correction on made-up queries."""

from collections import Counter

from pyspark.sql import functions as F

from streamlens.operators.typos import correct_queries
from streamlens.plans import search as S


def test_estimates_bound_the_exact_counts(spark, sf001):
    exact = {(r.keyword, r.window_start): r["count"] for r in S.trending_keywords(spark, sf001).collect()}
    rows = S.flagged_events(spark, sf001).where(~F.col("late"))
    per_window = Counter()
    for r in rows.select("window_start", F.size(F.split("query", " ")).alias("n")).collect():
        per_window[r.window_start] += r.n
    all_counts = {}
    for r in rows.select("window_start", F.explode(F.split("query", " ")).alias("k")).groupBy(
            "k", "window_start").count().collect():
        all_counts[(r.k, r.window_start)] = r["count"]
    approx = {(r.keyword, r.window_start): r["count"]
              for r in S.trending_keywords_approx(spark, sf001).collect()}
    assert set(exact) <= set(approx)
    for key, e in approx.items():
        c = all_counts[key]
        assert e >= 5 and c <= e <= c + 0.001 * per_window[key[1]]


def test_typo_correction(spark):
    # Made-up vocabulary and queries.
    vocab = spark.createDataFrame(
        [("running", 50), ("shoes", 80), ("blue", 30), ("socks", 10), ("shops", 5)],
        "word string, frequency long")
    events = spark.createDataFrame(
        [(0, 1, "runing shoez blu"), (0, 2, "running shoes 42"), (0, 3, "qqqqqq"),
         (0, 4, "shoesz shoes"), (0, 5, "sokcs"), (0, 6, "sock blue"),
         (0, 7, "blueshoes running")],
        "partition_id int, log_offset bigint, query string")
    got = {r.log_offset: (r.query, sorted(r.replaced), sorted(r.discarded))
           for r in correct_queries(events, vocab).collect()}
    assert got[1] == ("running shoes blue", ["blu>blue", "runing>running", "shoez>shoes"], [])
    assert got[2] == ("running shoes 42", [], [])
    assert 3 not in got
    assert got[4] == ("shoes", ["shoesz>shoes"], [])
    # A swap of two letters is distance 2, beyond the limit for a five-letter word.
    assert 5 not in got
    assert got[6] == ("socks blue", ["sock>socks"], [])
    assert got[7] == ("blue shoes running", ["blueshoes>blue shoes"], [])
