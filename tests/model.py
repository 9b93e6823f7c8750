"""A record-at-a-time Python model of the search rules, used as a brute-force check.

It reads the stored tables with pyarrow and applies each rule literally,
row by row, with no Spark involved.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

WS = " \t\n\x0b\f\r"
_DIGITS = re.compile(r"-?[0-9]+")


def load(path):
    return pq.read_table(path).to_pylist()


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        key = (r["topic"], r["partition_id"], r["log_offset"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def _no_constants(name):
    raise ValueError(name)


def _unique_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def classify(value: bytes | None):
    """Return (reason, payload) for a record value; reason is None when valid."""
    if value is None:
        return "null_value", None
    if len(value) == 0:
        return "empty_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        payload = json.loads(text, parse_constant=_no_constants, object_pairs_hook=_unique_keys)
    except ValueError:
        return "bad_json", None
    if not isinstance(payload, dict):
        return "not_object", None
    if "timestamp" in payload and payload["timestamp"] is not None:
        ts = payload["timestamp"]
        ok = (isinstance(ts, int) and not isinstance(ts, bool) and -2**63 <= ts < 2**63) or (
            isinstance(ts, str) and _DIGITS.fullmatch(ts) and -2**63 <= int(ts) < 2**63)
        if not ok:
            return "bad_timestamp", None
    if not isinstance(payload.get("query"), str):
        return "missing_query", None
    return None, payload


def clean(query: str) -> str:
    kept = "".join(ch for ch in query if (ch.isascii() and ch.isalnum()) or ch in WS)
    words = [w for w in re.split(f"[{re.escape(WS)}]+", kept.lower()) if w]
    seen, out = set(), []
    for w in words:
        if w not in seen:
            seen.add(w)
            out.append(w)
    return " ".join(out)


def epoch_ms(ts) -> int:
    """Epoch milliseconds of a datetime; naive values are UTC (tests run with TZ=UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return round((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1000)


def events(path):
    """Distinct valid events with their cleaned query (may be empty)."""
    out = []
    for r in distinct(load(path)):
        reason, payload = classify(r["msg_value"])
        if reason is None:
            out.append({**r, "payload": payload, "clean": clean(payload["query"]),
                        "ts_ms": epoch_ms(r["record_ts"])})
    return out


def replay(events_, size_ms=10_000):
    """Replay each partition in offset order; yield (event, window_start_ms, stream_ms, late)."""
    by_part = {}
    for e in events_:
        if e["clean"]:
            by_part.setdefault((e["topic"], e["partition_id"]), []).append(e)
    for part in by_part.values():
        clock = None
        for e in sorted(part, key=lambda x: x["log_offset"]):
            clock = e["ts_ms"] if clock is None else max(clock, e["ts_ms"])
            start = e["ts_ms"] - e["ts_ms"] % size_ms
            yield e, start, clock, start + size_ms <= clock


def products(path):
    """Distinct products: product_id -> description."""
    return {r["product_id"]: r["description"] for r in load(path) if r["product_id"] is not None}


def best_product(query: str, catalog: dict):
    """(product_id, shared) of the best match, by brute force over every product."""
    words = set(query.split(" "))
    best = None
    for pid, desc in catalog.items():
        pwords = set(clean(desc).split(" ")) - {""} if desc else set()
        shared = len(words & pwords)
        if shared and (best is None or (-shared, pid) < (-best[1], best[0])):
            best = (pid, shared)
    return best


def to_datetime(ms: int):
    """Naive UTC datetime of epoch milliseconds, as collected timestamps come back."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
