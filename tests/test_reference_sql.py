"""The jobs against DuckDB running their reference SQL over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

import streamlens.plans as plans_pkg
from streamlens.plans import enrich as E
from streamlens.plans import search as S
from streamlens.plans import trend_topic as TT

SQL_DIR = os.path.dirname(plans_pkg.__file__)


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _duckdb(sf_dir, sql_name):
    con = duckdb.connect()
    for table in ("trend_records", "products", "search_records"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, table)}.parquet')")
    with open(os.path.join(SQL_DIR, sql_name)) as f:
        return {tuple(_norm(v) for v in row) for row in con.execute(f.read()).fetchall()}


@pytest.mark.parametrize("fn, sql_name", [
    (TT.trend_load, "trend_records_decoded.sql"),
    (TT.trend_latest, "trend_latest_counts.sql"),
    (E.catalog_keywords, "catalog_description_words.sql"),
    (S.trending_late_replay, "keyword_rows_late_flags.sql"),
    (S.search_ingest, "search_events_typed.sql"),
])
def test_matches_reference_sql(spark, sf001, fn, sql_name):
    got = {tuple(_norm(v) for v in row) for row in fn(spark, sf001).collect()}
    assert got == _duckdb(sf001, sql_name)
