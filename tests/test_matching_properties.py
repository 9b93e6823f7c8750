"""Catalog matching against a brute-force scan, with small word-set limits so every branch runs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.operators import enrich
from tests import model

# A small made-up vocabulary, so random queries and descriptions share words.
WORDS = ["red", "blue", "shoes", "socks", "for", "with", "kids", "mini", "lamp", "oak"]
TEXT = st.lists(st.sampled_from(WORDS + ["Red", "SHOES!", "x-1", "  "]), min_size=0, max_size=7).map(" ".join)


@settings(max_examples=10, deadline=None)
@given(queries=st.lists(TEXT, min_size=1, max_size=12),
       descriptions=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=10),
       limit=st.integers(0, 3))
def test_match_equals_brute_force(spark, queries, descriptions, limit):
    catalog = {f"prd-{i:03d}": d for i, d in enumerate(descriptions)}
    cleaned = {model.clean(q) for q in queries} - {""}
    if not cleaned:
        return
    products = spark.createDataFrame(list(catalog.items()), "product_id string, description string")
    qdf = spark.createDataFrame([(q,) for q in cleaned], "query string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(enrich, "SUBSET_MAX_WORDS", limit)
        got = {r.query: (r.product_id, r.shared_words)
               for r in enrich.match_queries(qdf, products).collect()}
    want = {}
    for q in cleaned:
        best = model.best_product(q, catalog)
        want[q] = best if best else (None, 0)
    assert got == want


def test_queries_are_read_once(spark, tmp_path):
    rows = [("red shoes",), ("lamp",), ("hat",), ("hat",), ("",), (None,)]
    spark.createDataFrame(rows, "query string").write.parquet(str(tmp_path / "queries"))
    products = spark.createDataFrame([("prd-2", "Red shoes"), ("prd-1", "Shoes"), ("prd-3", None), ("prd-4", "Lamp")],
                                     "product_id string, description string")
    found = enrich.match_queries(spark.read.parquet(str(tmp_path / "queries")), products, materialize=False)
    described = found.select("query", "product_id", "description")
    assert len(described.collect()) == 4
    assert sorted(map(tuple, found.collect())) == [
        ("", None, None, 0), ("hat", None, None, 0), ("lamp", "prd-4", "Lamp", 1), ("red shoes", "prd-2", "Red shoes", 2)]
    for df in (found, described):
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("FileScan parquet [query#") == 1
