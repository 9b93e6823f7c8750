"""The two-level partition clock against a sequential replay, with tiny offset blocks."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.operators.lateness import flag_late_events

EVENT = st.tuples(st.integers(0, 2), st.integers(-30_000, 120_000), st.booleans())


def _replay(events, size_ms):
    """Sequential reference: per partition, in offset order, a running maximum of record times."""
    out, parts = {}, {}
    for partition, offset, ts_ms in sorted(events):
        parts.setdefault(partition, []).append((offset, ts_ms))
    for partition, rows in parts.items():
        clock = None
        for offset, ts_ms in rows:
            clock = ts_ms if clock is None else max(clock, ts_ms)
            start = ts_ms - ts_ms % size_ms
            out[(partition, offset)] = (start, clock, start + size_ms <= clock)
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(EVENT, min_size=1, max_size=60), st.integers(1, 5), st.sampled_from([10_000, 60_000]))
def test_block_clock_equals_sequential_replay(spark, rows, block, size_ms):
    # Made-up events: offsets follow list order per partition; some rows repeat as copies.
    offsets, events = {}, []
    for partition, ts_ms, copy in rows:
        offset = offsets.get(partition, 0)
        offsets[partition] = offset + 1
        events.append((partition, offset, ts_ms))
        if copy:
            events.append((partition, offset, ts_ms))
    epoch = dt.datetime(1970, 1, 1)
    df = spark.createDataFrame(
        [("t", p, o, epoch + dt.timedelta(milliseconds=ts), "q") for p, o, ts in events],
        "topic string, partition_id int, log_offset bigint, ts timestamp, query string")
    got = {}
    for r in flag_late_events(df, size_ms, block_offsets=block, materialize=False).collect():
        start = round((r.window_start - epoch).total_seconds() * 1000)
        clock = round((r.stream_time - epoch).total_seconds() * 1000)
        got[(r.partition_id, r.log_offset)] = (start, clock, r.late)
    assert got == _replay(set(events), size_ms)
