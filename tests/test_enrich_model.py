"""Catalog matching and enrichment against a brute-force scan of every product."""

import json
import os

import pytest

from streamlens.plans import enrich as E
from tests import model


@pytest.fixture(scope="module")
def catalog(sf001):
    return model.products(os.path.join(sf001, "products.parquet"))


@pytest.fixture(scope="module")
def events(sf001):
    return [e for e in model.events(os.path.join(sf001, "search_records.parquet")) if e["clean"]]


def test_catalog_keywords(spark, sf001, catalog):
    want = set()
    for pid, desc in catalog.items():
        words = model.clean(desc).split(" ") if desc else [""]
        if words != [""]:
            want |= {(pid, w, i + 1, len(words)) for i, w in enumerate(words)}
    got = {(r.product_id, r.word, r.position, r.n_words)
           for r in E.catalog_keywords(spark, sf001).collect()}
    assert got == want


def test_catalog_match(spark, sf001, catalog, events):
    queries = {e["clean"] for e in events}
    got = {r.query: r for r in E.search_catalog_match(spark, sf001).collect()}
    assert set(got) == queries
    for q in queries:
        best = model.best_product(q, catalog)
        row = got[q]
        if best is None:
            assert (row.product_id, row.description, row.shared_words) == (None, None, 0)
        else:
            assert (row.product_id, row.shared_words) == best
            assert row.description == catalog[best[0]]


def test_enrich_rows_and_json(spark, sf001, catalog, events):
    rows = {(r.partition_id, r.log_offset): r for r in E.search_enrich(spark, sf001).collect()}
    assert len(rows) == len(events)
    best_of = {q: model.best_product(q, catalog) for q in {e["clean"] for e in events}}
    for e in events:
        row = rows[(e["partition_id"], e["log_offset"])]
        best = best_of[e["clean"]]
        payload = json.loads(row.msg_value)
        assert list(payload) == ["timestamp", "userId", "query", "productData"]
        ts = e["payload"].get("timestamp")
        assert payload["timestamp"] == (int(ts) if ts is not None else 0)
        assert payload["userId"] == e["payload"].get("userId")
        assert payload["query"] == row.query == e["clean"]
        if best is None:
            assert payload["productData"] is None and row.product_id is None
        else:
            assert payload["productData"] == {"productID": best[0], "description": catalog[best[0]]}


def test_enrich_service_finds_nothing(spark, sf001, events):
    rows = E.search_enrich_service(spark, sf001).collect()
    assert len(rows) == len(events)
    assert all(r.product_id is None and r.product_description is None for r in rows)


def test_event_json_round_trip(spark, sf001):
    from streamlens.plans.search import search_ingest
    ingested = {(r.partition_id, r.log_offset): r for r in search_ingest(spark, sf001).collect()}
    rendered = E.search_event_json_records(spark, sf001).collect()
    assert len(rendered) == len(ingested)
    for r in rendered:
        src = ingested[(r.partition_id, r.log_offset)]
        payload = json.loads(r.msg_value)
        assert list(payload) == ["timestamp", "userId", "query", "productData"]
        assert payload["timestamp"] == src.payload_ts and payload["query"] == src.query
        assert payload["userId"] == src.user_id
        hint = payload["productData"] or {}
        assert hint.get("productID") == src.hint_product_id
        assert hint.get("description") == src.hint_description
