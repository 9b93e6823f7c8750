"""Reports against record-at-a-time versions; all records are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamlens.operators.sessions import next_queries, summarize_sessions, with_sessions
from streamlens.plans import reports as R
from streamlens.plans import enrich as E
from streamlens.plans import search as S
from streamlens.plans import trend_topic
from tests import model
from tests.records import T0_MS, products, record, search, write

GAP = 30 * 60_000


def made_up_searches(n=900, seed=2):
    """Half of the searches are one user's; times repeat and pauses lie around the gap."""
    rng, at, rows = random.Random(seed), Counter(), []
    for i in range(n):
        user = rng.choice(["busy", "busy", "busy", "", "u1", "u2", "ü", "u3"])
        at[user] += rng.choice([0, 0, 1_000, 60_000, GAP - 1, GAP, GAP + 1]) if user != "busy" or i % 50 == 0 else 500
        rows.append((user, T0_MS + at[user], rng.randrange(3), i, rng.choice(["boots", "red boots", "hat", "Hat", "tent"])))
    rng.shuffle(rows)
    return rows


def replay(rows):
    """Sessions as lists of searches, one user and search at a time."""
    by_user, sessions = defaultdict(list), []
    for user, ms, partition, offset, query in rows:
        by_user[user].append((ms, partition, offset, query))
    for user, searches in by_user.items():
        last = None
        for s in sorted(searches):
            if last is None or s[0] - last >= GAP:
                sessions.append((user, []))
            sessions[-1][1].append(s)
            last = s[0]
    return sessions


def suggestions(sessions, top=5):
    users = defaultdict(set)
    for user, searches in sessions:
        for a, b in zip(searches, searches[1:]):
            if a[3] != b[3]:
                users[a[3], b[3]].add(user)
    out = []
    for query in {q for q, _ in users}:
        steps = sorted((-len(u), b) for (a, b), u in users.items() if a == query)[:top]
        out += [(query, k, b, -n) for k, (n, b) in enumerate(steps, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_sessions_and_suggestions_equal_a_replay(spark, blocks):
    rows = made_up_searches()
    table = spark.createDataFrame(rows, "user_id string, ms long, partition_id int, log_offset long, query string")
    found = with_sessions(table.withColumn("ts", F.timestamp_millis("ms")), blocks=blocks)
    sessions = replay(rows)
    want = sorted((user, model.to_datetime(s[0][0]), model.to_datetime(s[-1][0]), len(s), len({x[3] for x in s}),
                   s[0][3], s[-1][3]) for user, s in sessions)
    assert sorted(map(tuple, summarize_sessions(found).collect())) == want
    assert sorted(map(tuple, next_queries(found).collect())) == suggestions(sessions)
    assert sorted(map(tuple, next_queries(found, top=1, buckets=2).collect())) == suggestions(sessions, 1)


def test_sessions_of_the_stored_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = [(e["payload"]["userId"], e["ts_ms"], e["partition_id"], e["log_offset"], e["clean"])
                for e in model.events(os.path.join(folder, "search_records.parquet"))
                if e["clean"] and e["payload"].get("userId") is not None]
        sessions = replay([(str(r[0]), *r[1:]) for r in rows])
        got = R.search_sessions(spark, folder).collect()
        assert sorted((r.user_id, r.searches, r.distinct_queries) for r in got) == sorted(
            (user, len(s), len({x[3] for x in s})) for user, s in sessions)
        assert sorted(map(tuple, R.query_suggestions(spark, folder).collect())) == suggestions(sessions)


def test_demand_counts_only_readable_items(spark, tmp_path):
    folder = str(tmp_path)
    orders = ['{"items": [{"sku": "p1", "qty": 2}, {"sku": "p1", "qty": 1}, {"sku": "p9", "qty": 1}]}',
              ' {"items": [{"sku": "p1", "qty": 0}, {"sku": "p2", "qty": 1.5}, {"sku": 3, "qty": 1}, {"qty": 4}, 7, null,'
              ' {"sku": "p2", "qty": "1"}, {"sku": "p2", "qty": 3, "sku2": "x"}]}',
              '{"items": {"sku": "p1", "qty": 5}}', '{"items": [{"sku": "p1", "qty": 5}]} x', '[{"sku": "p1", "qty": 5}]',
              '{"Items": [{"sku": "p1", "qty": 5}]}', '{"items": [{"sku": "p1", "qty": 5}', b'{"items": [], "n": "\xff"}', None, ""]
    rows = [record(i, o, T0_MS, topic="orders") for i, o in enumerate(orders)]
    write(f"{folder}/order_records.parquet", rows + rows[:2])
    write(f"{folder}/search_records.parquet", [search(i, q, T0_MS) for i, q in enumerate(["Boots", "boots", "tent", "?"])])
    products(f"{folder}/products.parquet", [("p1", "Boots"), ("p1", "Boots"), ("p2", "Hat"), ("p3", None)])
    got = sorted(map(tuple, R.product_demand(spark, folder).collect()))
    assert got == [("p1", 2, 1, 3), ("p2", 0, 1, 3), ("p3", 0, 0, 0), ("p9", 0, 1, 1)]


def test_demand_of_the_stored_tables(spark, sf001):
    got = R.product_demand(spark, sf001).collect()
    found = Counter(r.product_id for r in E.search_enrich(spark, sf001).collect() if r.product_id)
    assert {r.product_id: r.searches for r in got if r.searches} == found
    assert all(r.orders <= r.units for r in got) and sum(r.units for r in got) > 0


def trend(offset, keyword, start, count):
    value = None if count is None else count.to_bytes(8, "big")
    row = record(offset, value, T0_MS, topic="search-query-analytics")
    return {**row, "msg_key": keyword.encode() + start.to_bytes(8, "big")}


def test_reconciled_trends(spark, tmp_path, sf001):
    folder = str(tmp_path)
    write(f"{folder}/search_records.parquet", [search(i, q, T0_MS + i) for i, q in enumerate(["a b c"] * 5 + ["b"])])
    write(f"{folder}/trend_records.parquet", [
        trend(0, "a", T0_MS, 5), trend(1, "b", T0_MS, 5), trend(2, "c", T0_MS, 5), trend(3, "c", T0_MS, None),
        trend(4, "d", T0_MS, 3), trend(5, "e", T0_MS, 9), trend(6, "e", T0_MS, None)])
    got = {r.keyword: (r.stored_count, r.recomputed_count, r.status) for r in R.trend_reconcile(spark, folder).collect()}
    assert got == {"a": (5, 5, "same"), "b": (5, 6, "different"), "c": (None, 5, "missing"), "d": (3, None, "extra")}
    rows = Counter(r.status for r in R.trend_reconcile(spark, sf001).collect())
    assert sum(rows.values()) - rows["missing"] == trend_topic.trend_latest(spark, sf001).count()
    assert sum(rows.values()) - rows["extra"] == S.trending_keywords(spark, sf001).count()


def test_quality_by_platform(spark, tmp_path, sf001):
    folder, hour = str(tmp_path), 3_600_000
    write(f"{folder}/search_records.parquet", [
        search(0, "a", T0_MS, platform="ios"), search(1, "??", T0_MS, platform="ios"), search(1, "??", T0_MS, platform="ios"),
        search(2, "a", T0_MS + hour, platform="ios"), search(3, "a", -1, platform="ios"), search(4, "a", T0_MS, platform=7),
        record(5, '{"platform": "ios", "query": null}', T0_MS), record(6, '{"platform": "ios"', T0_MS),
        record(7, '[{"platform": "ios"}]', T0_MS), record(8, None, T0_MS)])
    start = T0_MS - T0_MS % hour
    got = {(r.platform, model.epoch_ms(r.hour_start), r.outcome): (r.records, r.share)
           for r in R.search_quality_by_platform(spark, folder).collect()}
    assert got == {
        ("ios", start, "ok"): (1, 1 / 3), ("ios", start, "empty_query"): (1, 1 / 3), ("ios", start, "missing_query"): (1, 1 / 3),
        ("ios", start + hour, "ok"): (1, 1.0), ("ios", -hour, "ok"): (1, 1.0), ("unknown", start, "ok"): (1, 0.25),
        ("unknown", start, "bad_json"): (1, 0.25), ("unknown", start, "not_object"): (1, 0.25),
        ("unknown", start, "null_value"): (1, 0.25)}
    want = Counter()
    for r in model.distinct(model.load(os.path.join(sf001, "search_records.parquet"))):
        reason, payload = model.classify(r["msg_value"])
        want[reason or ("ok" if model.clean(payload["query"]) else "empty_query")] += 1
    found = Counter()
    for r in R.search_quality_by_platform(spark, sf001).collect():
        found[r.outcome] += r.records
    assert found == want
