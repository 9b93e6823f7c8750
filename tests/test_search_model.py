"""The search jobs against a record-at-a-time model of their rules, on stored tables."""

import os
from collections import Counter

import pytest

from streamlens.plans import search as S
from tests import model


@pytest.fixture(scope="module")
def path(sf001):
    return os.path.join(sf001, "search_records.parquet")


@pytest.fixture(scope="module")
def events(path):
    return model.events(path)


def test_ingest_and_rejects_partition_the_records(spark, sf001, path, events):
    want_rejects = {}
    for r in model.distinct(model.load(path)):
        reason, _ = model.classify(r["msg_value"])
        if reason:
            want_rejects[(r["partition_id"], r["log_offset"])] = reason
    got_rejects = {(r.partition_id, r.log_offset): r.reason
                   for r in S.search_rejects(spark, sf001).collect()}
    assert got_rejects == want_rejects
    got = {(r.partition_id, r.log_offset): r for r in S.search_ingest(spark, sf001).collect()}
    assert len(got) == len(events)
    for e in events:
        row = got[(e["partition_id"], e["log_offset"])]
        p = e["payload"]
        ts = p.get("timestamp")
        assert row.payload_ts == (int(ts) if ts is not None else 0)
        assert row.query == p["query"]
        assert row.user_id == p.get("userId")
        hint = p.get("productData") if isinstance(p.get("productData"), dict) else {}
        assert row.hint_product_id == hint.get("productID")
        assert row.hint_description == hint.get("description")
        key = e["msg_key"]
        assert row.msg_key == (None if key is None else key.decode("utf-8", "replace"))


def test_normalize_and_keywords(spark, sf001, events):
    want = {(e["partition_id"], e["log_offset"]): e["clean"] for e in events if e["clean"]}
    got = {(r.partition_id, r.log_offset): r.query
           for r in S.search_normalize(spark, sf001).collect()}
    assert got == want
    want_kw = {(p, o, w, i + 1) for (p, o), q in want.items() for i, w in enumerate(q.split(" "))}
    got_kw = {(r.partition_id, r.log_offset, r.keyword, r.position)
              for r in S.search_keywords(spark, sf001).collect()}
    assert got_kw == want_kw


def test_late_replay_and_trends(spark, sf001, events):
    replayed = list(model.replay(events))
    want_late = {(e["partition_id"], e["log_offset"], w): (late, clock)
                 for e, _, clock, late in replayed for w in e["clean"].split(" ")}
    got = {(r.partition_id, r.log_offset, r.keyword): (r.late, model.epoch_ms(r.stream_time))
           for r in S.trending_late_replay(spark, sf001).collect()}
    assert got == want_late
    counts, all_counts = Counter(), Counter()
    for e, start, _, late in replayed:
        for w in e["clean"].split(" "):
            all_counts[(w, start)] += 1
            if not late:
                counts[(w, start)] += 1
    want_trends = {k: c for k, c in counts.items() if c >= 5}
    got_trends = {(r.keyword, model.epoch_ms(r.window_start)): r["count"]
                  for r in S.trending_keywords(spark, sf001).collect()}
    assert got_trends == want_trends
    got_all = {(r.keyword, model.epoch_ms(r.window_start)): r["count"]
               for r in S.keyword_window_counts(spark, sf001).collect()}
    assert got_all == dict(all_counts)
    changelog = Counter((r.keyword, model.epoch_ms(r.window_start))
                        for r in S.trending_changelog(spark, sf001).collect())
    assert changelog == {k: c - 4 for k, c in want_trends.items()}
