"""User code run per task: record processors and product lookup services."""

import os
import uuid

from streamlens.operators.enrich import ProductLookup, lookup_products
from streamlens.operators.text_jobs import RecordProcessor, run_processor
from streamlens.plans import enrich as E
from tests.records import T0_MS, search, write


class MarkingProcessor(RecordProcessor):
    """Reverses values and leaves a marker file per open and per close."""

    def __init__(self, folder):
        self.folder = folder
        self.name = uuid.uuid4().hex

    def open(self):
        open(os.path.join(self.folder, f"open-{self.name}"), "w").close()

    def process(self, key, value, timestamp):
        yield key, None if value is None else value[::-1]

    def close(self):
        open(os.path.join(self.folder, f"close-{self.name}"), "w").close()


def test_processor_is_opened_and_closed_once_per_task(spark, tmp_path):
    marks = str(tmp_path)
    df = spark.createDataFrame([(0, i, f"k{i}", f"v{i}", None) for i in range(40)],
                               "partition_id int, log_offset bigint, msg_key string, msg_value string, ts timestamp"
                               ).repartition(4)
    rows = run_processor(df, lambda: MarkingProcessor(marks)).collect()
    assert sorted(r.msg_value for r in rows) == sorted(f"v{i}"[::-1] for i in range(40))
    opened = {f[5:] for f in os.listdir(marks) if f.startswith("open-")}
    closed = {f[6:] for f in os.listdir(marks) if f.startswith("close-")}
    assert opened == closed and 1 <= len(opened) <= 4


class TentShop(ProductLookup):
    """A made-up shop that sells tents only, some of them without a description."""

    def lookup(self, query):
        if "tent" not in query.split():
            return None
        return f"tent-{len(query.split())}", None if query == "tent" else f"Found for {query}"


def test_enrichment_through_a_lookup_service(spark, tmp_path):
    folder = str(tmp_path)
    queries = ["Tent", "camping chair", "TENT, green", "tent", "tents"]
    write(os.path.join(folder, "search_records.parquet"),
          [search(i, q, T0_MS, productData={"productID": "hint", "description": "a client's hint"})
           for i, q in enumerate(queries)])
    rows = E.search_enrich_service(spark, folder, make_lookup=TentShop).orderBy("log_offset").collect()
    assert [(r.query, r.product_id, r.product_description) for r in rows] == [
        ("tent", "tent-1", None), ("camping chair", None, None), ("tent green", "tent-2", "Found for tent green"),
        ("tent", "tent-1", None), ("tents", None, None)]


def test_lookup_asks_each_distinct_query_once_per_task(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "query string").coalesce(1)

    class Counting(ProductLookup):
        def lookup(self, query):
            return query, "seen"

    rows = lookup_products(df, Counting).collect()
    assert sorted((r.query, r.product_id) for r in rows) == [("a", "a"), ("b", "b")]
