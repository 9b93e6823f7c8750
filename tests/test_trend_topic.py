"""Decoding trend records and materializing the latest count per key."""

import os

from streamlens.plans import trend_topic as TT
from tests import model


def _decode(r):
    key, value = r["msg_key"], r["msg_value"]
    if value is None or len(value) != 8 or key is None or len(key) < 8:
        return None
    try:
        keyword = key[:-8].decode("utf-8")
    except UnicodeDecodeError:
        return None
    return keyword, int.from_bytes(key[-8:], "big", signed=True), int.from_bytes(value, "big", signed=True)


def test_trend_load_and_rejects(spark, sf001):
    rows = model.distinct(model.load(os.path.join(sf001, "trend_records.parquet")))
    want = {(r["partition_id"], r["log_offset"]): _decode(r) for r in rows if _decode(r)}
    got = {(r.partition_id, r.log_offset): (r.keyword, model.epoch_ms(r.window_start), r["count"])
           for r in TT.trend_load(spark, sf001).collect()}
    assert got == want
    for r in TT.trend_load(spark, sf001).collect():
        assert model.epoch_ms(r.window_end) - model.epoch_ms(r.window_start) == 10_000
    rejected = {(r.partition_id, r.log_offset) for r in TT.trend_load_rejects(spark, sf001).collect()}
    assert rejected == {(r["partition_id"], r["log_offset"]) for r in rows} - set(want)


def test_trend_latest(spark, sf001):
    rows = model.distinct(model.load(os.path.join(sf001, "trend_records.parquet")))
    latest = {}
    for r in rows:
        key, value = r["msg_key"], r["msg_value"]
        if key is None or len(key) < 8 or (value is not None and len(value) != 8):
            continue
        try:
            key[:-8].decode("utf-8")
        except UnicodeDecodeError:
            continue
        order = (r["record_ts"], r["partition_id"], r["log_offset"])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r)
    want = {}
    for key, (_, r) in latest.items():
        if r["msg_value"] is not None:
            kw, start, count = _decode(r)
            want[(kw, start)] = count
    got = {(r.keyword, model.epoch_ms(r.window_start)): r["count"]
           for r in TT.trend_latest(spark, sf001).collect()}
    assert got == want
