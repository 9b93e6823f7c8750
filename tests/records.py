"""Builders of small topic-record tables for tests (all records are made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

# A fixed record time to build windows from: 2024-11-13 01:20:00 UTC.
T0_MS = 1731460800000


def record(offset, value, ts_ms, key="key", topic="raw-search-queries", partition=0):
    raw = value if isinstance(value, (bytes, type(None))) else value.encode("utf-8")
    return {"msg_key": None if key is None else key.encode("utf-8"), "msg_value": raw,
            "topic": topic, "partition_id": partition, "log_offset": offset,
            "record_ts": dt.datetime.fromtimestamp(ts_ms / 1000, dt.timezone.utc)}


def search(offset, query, ts_ms, user="user", partition=0, **extra):
    payload = {"timestamp": 0, "userId": user, "query": query, **extra}
    return record(offset, json.dumps(payload), ts_ms, partition=partition)


def write(path, rows):
    table = pa.table({
        "msg_key": pa.array([r["msg_key"] for r in rows], pa.binary()),
        "msg_value": pa.array([r["msg_value"] for r in rows], pa.binary()),
        "topic": pa.array([r["topic"] for r in rows], pa.string()),
        "partition_id": pa.array([r["partition_id"] for r in rows], pa.int32()),
        "log_offset": pa.array([r["log_offset"] for r in rows], pa.int64()),
        "record_ts": pa.array([r["record_ts"] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def products(path, rows):
    pq.write_table(pa.table({
        "product_id": pa.array([r[0] for r in rows], pa.string()),
        "description": pa.array([r[1] for r in rows], pa.string()),
        "category": pa.array([None] * len(rows), pa.string()),
    }), path)
