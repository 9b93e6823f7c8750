"""Text jobs: decoding, case mapping and reversal against Python's own rules."""

import os

import pytest

from streamlens.plans import text as X
from tests import model


def _decode(b):
    return None if b is None else b.decode("utf-8", "replace")


@pytest.fixture(scope="module")
def text_rows(sf001):
    return model.distinct(model.load(os.path.join(sf001, "text_records.parquet")))


@pytest.fixture(scope="module")
def order_rows(sf001):
    return model.distinct(model.load(os.path.join(sf001, "order_records.parquet")))


def _by_key(rows):
    return {(r.partition_id, r.log_offset): (r.msg_key, r.msg_value) for r in rows}


def test_uppercase_text(spark, sf001, text_rows):
    want = {(r["partition_id"], r["log_offset"]):
            (_decode(r["msg_key"]), None if r["msg_value"] is None else _decode(r["msg_value"]).upper())
            for r in text_rows if r["topic"] == "input-text"}
    assert _by_key(X.uppercase_text(spark, sf001).collect()) == want


def test_uppercase_orders(spark, sf001, order_rows):
    want = {(r["partition_id"], r["log_offset"]):
            (_decode(r["msg_key"]), None if r["msg_value"] is None else _decode(r["msg_value"]).upper())
            for r in order_rows}
    assert _by_key(X.uppercase_orders(spark, sf001).collect()) == want


def test_reverse_text_and_processor(spark, sf001, text_rows):
    want = {(r["partition_id"], r["log_offset"]):
            (_decode(r["msg_key"]), None if r["msg_value"] is None else _decode(r["msg_value"])[::-1])
            for r in text_rows if r["topic"] == "input-topic"}
    assert _by_key(X.reverse_text(spark, sf001).collect()) == want
    assert _by_key(X.record_processor(spark, sf001).collect()) == want


def test_text_ingest(spark, sf001, text_rows, order_rows):
    want = {(r["topic"], r["partition_id"], r["log_offset"]): (_decode(r["msg_key"]), _decode(r["msg_value"]))
            for r in text_rows + order_rows}
    got = {(r.topic, r.partition_id, r.log_offset): (r.msg_key, r.msg_value)
           for r in X.text_ingest(spark, sf001).collect()}
    assert got == want


def test_labelled_tap(spark, sf001, order_rows):
    got = {(r.label, r.partition_id, r.log_offset): r.line for r in X.labelled_tap(spark, sf001).collect()}
    assert len(got) == 2 * len(order_rows)
    for r in order_rows:
        key = _decode(r["msg_key"]) or "null"
        value = _decode(r["msg_value"])
        k = (r["partition_id"], r["log_offset"])
        assert got[("ordersStream",) + k] == f"[ordersStream]: {key}, {'null' if value is None else value}"
        up = "null" if value is None else value.upper()
        assert got[("analyticsStream",) + k] == f"[analyticsStream]: {key}, {up}"


def test_unicode_cases(spark):
    # Made-up values covering the case-mapping and reversal rules.
    from streamlens.functions.text import reverse_text, upper_text
    values = ["straße", "ﬁ", "ŉ", "ǅ", "ı i İ", "ς", "a\U0001F600b", "éx", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(upper_text("v").alias("u"), reverse_text("v").alias("r")).collect()
    assert [r.u for r in got] == ["STRASSE", "FI", "ʼN", "Ǆ", "I I İ", "Σ", "A\U0001F600B",
                                  "ÉX", "", None]
    assert [r.r for r in got] == [None if v is None else v[::-1] for v in values]
