"""Streaming jobs: micro-batches of any size and restarts give the batch results."""

import os


from streamlens.functions.text import upper_text
from streamlens.plans import enrich as E
from streamlens.plans import search as S
from streamlens.sources.topics import read_records_stream
from streamlens.streaming import jobs
from tests import model
from tests.records import T0_MS, products, record, search, write


def _files(folder, name, chunks):
    """One capture file per chunk, a second apart: the file source reads them in order of time."""
    for i, rows in enumerate(chunks):
        path = os.path.join(folder, name, f"part-{i:03d}.parquet")
        write(path, rows)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _stream(spark, folder, name):
    return read_records_stream(spark, os.path.join(folder, name), max_files_per_trigger=1)


def test_text_stream_resumes_without_loss_or_duplicates(spark, tmp_path):
    # Made-up text records; offset 1 is delivered twice, in two different files.
    rows = [record(i, f"value {i} straße", T0_MS + i, key=f"key{i}", topic="input-text")
            for i in range(6)]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _files(folder, "text_records", [rows[:2], [rows[1], rows[2]]])
    first = jobs.start_text_job(_stream(spark, folder, "text_records"), upper_text, "input-text",
                                out + "/data", out + "/checkpoint")
    first.query.awaitTermination()
    _files(folder, "text_records", [rows[:2], [rows[1], rows[2]], rows[3:]])
    second = jobs.start_text_job(_stream(spark, folder, "text_records"), upper_text, "input-text",
                                 out + "/data", out + "/checkpoint")
    second.query.awaitTermination()
    got = sorted((r.log_offset, r.msg_key, r.msg_value) for r in second.read(spark).collect())
    assert got == [(i, f"key{i}", f"VALUE {i} STRASSE") for i in range(6)]


def _search_log():
    queries = ["red shoes", "shoes", "blue shoes!!", "shoes for dogs", "shoes", "red shoes",
               "socks", "{bad", "shoes", "shoes"]
    rows = []
    for i, q in enumerate(queries):
        if q == "{bad":
            rows.append(record(i, q, T0_MS + 500 * i))
        else:
            rows.append(search(i, q, T0_MS + 500 * i))
    rows.append(search(len(rows), "shoes", T0_MS + 20_000))
    rows.append(search(len(rows), "shoes", T0_MS + 1_000))  # late: its window has closed
    return rows


def test_search_enrich_stream_equals_batch(spark, tmp_path):
    rows = _search_log()
    folder = str(tmp_path / "in")
    _files(folder, "search_records", [rows[:4], rows[3:8], rows[8:]])
    batch_dir = str(tmp_path / "batch")
    write(os.path.join(batch_dir, "search_records.parquet"), rows)
    products(os.path.join(batch_dir, "products.parquet"),
             [("prd-2", "Red Shoes"), ("prd-1", "shoes for Dogs"), ("prd-3", None)])
    out = str(tmp_path / "out")
    runs = jobs.start_search_enrich(_stream(spark, folder, "search_records"),
                                    E.products(spark, batch_dir), out + "/data", out + "/bad",
                                    out + "/checkpoint")
    for run in runs.values():
        run.query.awaitTermination()
    cols = ["partition_id", "log_offset", "query", "product_id", "msg_value"]
    got = sorted(map(tuple, runs["search_enrich"].read(spark).select(*cols).collect()))
    want = sorted(map(tuple, E.search_enrich(spark, batch_dir).select(*cols).collect()))
    assert got == want
    assert [r.reason for r in runs["search_rejects"].read(spark).collect()] == ["bad_json"]


def test_trending_stream_restart_keeps_counts(spark, tmp_path):
    rows = _search_log()
    batch_dir = str(tmp_path / "batch")
    write(os.path.join(batch_dir, "search_records.parquet"), rows)
    lo = {(r.keyword, r.window_start): r["count"] for r in S.trending_keywords(spark, batch_dir).collect()}
    hi = {(r.keyword, r.window_start): r["count"]
          for r in S.keyword_window_counts(spark, batch_dir).collect()}
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for chunks in ([rows[:5]], [rows[:5], rows[5:]]):
        _files(folder, "search_records", chunks)
        events, _ = jobs.clean_search_stream(_stream(spark, folder, "search_records"))
        run = jobs.start_trending(events, out + "/table", out + "/analytics", out + "/checkpoint")
        run.query.awaitTermination()
    got = {(r.keyword, r.window_start): r["count"] for r in run.read(spark).collect()}
    assert set(lo) <= set(got)
    for key, count in got.items():
        assert max(5, lo.get(key, 0)) <= count <= hi[key]
    assert got[("shoes", model.to_datetime(T0_MS))] in (8, 9)


def test_record_processor_on_a_stream(spark, tmp_path):
    from streamlens.operators.text_jobs import ReversingProcessor, decode_records, run_processor
    # Made-up text records, one of them with invalid UTF-8 and one null.
    rows = [record(0, "hello", T0_MS, key="key1", topic="input-topic"),
            record(1, "123, 953, ABC", T0_MS + 1, key="key2", topic="input-topic"),
            record(2, b"a\xffb", T0_MS + 2, key=None, topic="input-topic"),
            record(3, None, T0_MS + 3, key="key4", topic="input-topic")]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _files(folder, "text_records", [rows[:2], rows[2:]])
    texts = decode_records(jobs.drop_redelivered(_stream(spark, folder, "text_records")), "input-topic")
    query = (run_processor(texts, ReversingProcessor).writeStream.format("parquet")
             .option("path", out + "/data").option("checkpointLocation", out + "/ck")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted((r.log_offset, r.msg_key, r.msg_value) for r in spark.read.parquet(out + "/data").collect())
    assert got == [(0, "key1", "olleh"), (1, "key2", "CBA ,359 ,321"), (2, None, "b�a"),
                   (3, "key4", None)]


def test_taps_on_a_stream(spark, tmp_path):
    # Made-up order records.
    rows = [record(0, "a", T0_MS, key=None, topic="orders"),
            record(1, '{"order_id": "x"}', T0_MS + 1, key="shop-01", topic="orders")]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _files(folder, "order_records", [rows])
    run = jobs.start_taps(_stream(spark, folder, "order_records"), upper_text, "orders",
                          "ordersStream", "analyticsStream", out + "/ck", output=out + "/lines")
    run.query.awaitTermination()
    assert sorted(r.value for r in run.read(spark).collect()) == sorted([
        "[ordersStream]: null, a", "[analyticsStream]: null, A",
        '[ordersStream]: shop-01, {"order_id": "x"}', '[analyticsStream]: shop-01, {"ORDER_ID": "X"}'])


def test_taps_of_text_jobs_are_compressed(spark, tmp_path):
    # Made-up order records.
    rows = [record(i, "a long order " * 100, T0_MS + i, key=None, topic="orders") for i in range(50)]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _files(folder, "order_records", [rows])
    run = jobs.start_taps(_stream(spark, folder, "order_records"), upper_text, "orders",
                          "ordersStream", "analyticsStream", out + "/ck", output=out + "/lines")
    run.query.awaitTermination()
    sizes = [os.path.getsize(os.path.join(out, "lines", f)) for f in os.listdir(out + "/lines") if f.startswith("part-")]
    assert run.read(spark).count() == 100 and sum(sizes) < 130_000 / 5


def test_live_sketch_estimates_bound_the_counts(spark, sf001, tmp_path):
    from collections import Counter

    lo = {(r.keyword, r.window_start): r["count"] for r in S.trending_keywords(spark, sf001).collect()}
    all_counts = {(r.keyword, r.window_start): r["count"]
                  for r in S.keyword_window_counts(spark, sf001).collect()}
    totals = Counter()
    for (keyword, start), c in all_counts.items():
        totals[start] += c
    out = str(tmp_path / "out")
    events, _ = jobs.clean_search_stream(read_records_stream(
        spark, os.path.join(sf001, "search_records.parquet")))
    run = jobs.start_trending_approx(events, out + "/data", out + "/ck")
    run.query.awaitTermination()
    got = {(r.keyword, r.window_start): r["count"] for r in run.read(spark).collect()}
    assert set(lo) <= set(got)
    for key, e in got.items():
        assert 5 <= e and all_counts[key] <= e <= all_counts[key] + 0.001 * totals[key[1]]
    assert got
