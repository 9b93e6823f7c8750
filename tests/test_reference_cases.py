"""Worked examples of the search jobs and the edge cases of the lateness rule, on small made-up logs."""

import os

from streamlens.plans import search as S
from tests import model
from tests.records import T0_MS, search, write

TRENDING_CASE = [
    (T0_MS, "user1", "Running shoes with red laces"),
    (T0_MS + 1000, "user2", "blue shoes"),
    (T0_MS + 2000, "user3", "Running shoes"),
    (T0_MS + 3000, "user4", "red shoes"),
    (T0_MS + 4000, "user5", "Running shoes with laces"),
    (T0_MS + 5000, "user6", "Running shoes with red laces"),
]


def _log(tmp_path, rows):
    folder = str(tmp_path)
    write(os.path.join(folder, "search_records.parquet"), rows)
    return folder


def _counts(df):
    return {(r.keyword, model.epoch_ms(r.window_start)): r["count"] for r in df.collect()}


def test_trending_changelog_emits_every_count(spark, tmp_path):
    folder = _log(tmp_path, [search(i, q, ts, user=u) for i, (ts, u, q) in enumerate(TRENDING_CASE)])
    rows = sorted((r.keyword, model.epoch_ms(r.window_start), model.epoch_ms(r.window_end), r["count"])
                  for r in S.trending_changelog(spark, folder).collect())
    assert rows == [("shoes", T0_MS, T0_MS + 10_000, 5), ("shoes", T0_MS, T0_MS + 10_000, 6)]
    counts = _counts(S.keyword_window_counts(spark, folder))
    assert counts == {("shoes", T0_MS): 6, ("running", T0_MS): 4, ("with", T0_MS): 3,
                      ("red", T0_MS): 3, ("laces", T0_MS): 3, ("blue", T0_MS): 1}


def _late_counts(spark, tmp_path, arrivals):
    """Replay ``(query, ms after T0)`` in arrival order; counts with threshold 1."""
    folder = _log(tmp_path, [search(i, q, T0_MS + ms) for i, (q, ms) in enumerate(arrivals)])
    return _counts(S.trending_keywords_custom(spark, folder, window_ms=10_000, min_count=1))


def test_out_of_order_rows_in_an_open_window_count(spark, tmp_path):
    assert _late_counts(spark, tmp_path, [("a", 9000), ("a", 9500), ("a", 1000)]) == {("a", T0_MS): 3}


def test_a_row_after_a_later_window_is_late(spark, tmp_path):
    got = _late_counts(spark, tmp_path, [("a", 1000), ("b", 10_000), ("a", 2000)])
    assert got == {("a", T0_MS): 1, ("b", T0_MS + 10_000): 1}


def test_window_edges(spark, tmp_path):
    got = _late_counts(spark, tmp_path, [("a", 9999), ("a", 10_000)])
    assert got == {("a", T0_MS): 1, ("a", T0_MS + 10_000): 1}


def test_an_emptied_query_does_not_advance_the_clock(spark, tmp_path):
    got = _late_counts(spark, tmp_path, [("a", 1000), ("!!!", 10_000), ("a", 2000)])
    assert got == {("a", T0_MS): 2}


def test_each_partition_has_its_own_clock(spark, tmp_path):
    rows = [search(0, "a", T0_MS + 1000, partition=0), search(0, "b", T0_MS + 10_000, partition=1),
            search(1, "a", T0_MS + 2000, partition=0)]
    folder = _log(tmp_path, rows)
    got = _counts(S.trending_keywords_custom(spark, folder, window_ms=10_000, min_count=1))
    assert got == {("a", T0_MS): 2, ("b", T0_MS + 10_000): 1}


def test_records_before_1970_fall_into_negative_windows(spark, tmp_path):
    folder = _log(tmp_path, [search(0, "a", -1)])
    got = [(r.keyword, model.epoch_ms(r.window_start), model.epoch_ms(r.window_end))
           for r in S.keyword_window_counts(spark, folder).collect()]
    assert got == [("a", -10_000, 0)]


def test_normalization_cases(spark, tmp_path):
    cases = {
        "Red red RED shoes red": "red shoes",
        "b a b c": "b a c",
        "t-shirt men's": "tshirt mens",
        "a ! b": "a b",
        "café 42": "caf 42",
        "\tred\nshoes\r\n": "red shoes",
        "a\x0bb": "a b",
        "a\xa0b": "ab",
        "a　b": "ab",
        "Running shoes!!  with   red  laces ": "running shoes with red laces",
    }
    dropped = ["!!!", "\t", "", "日本語"]
    rows = [search(i, q, T0_MS) for i, q in enumerate(list(cases) + dropped)]
    folder = _log(tmp_path, rows)
    got = {r.log_offset: r.query for r in S.search_normalize(spark, folder).collect()}
    assert got == {i: want for i, want in enumerate(cases.values())}
