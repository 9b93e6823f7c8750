"""Bounded random samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int, total: int | None = None) -> DataFrame:
    """About ``size`` rows (all, when there are no more), chosen by the hash of ``key``.

    The choice is a filter inside the scan, so nothing is sorted or gathered,
    and reruns choose the same rows.
    """
    total = rows.count() if total is None else total
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.lit(1 << 40)) < int(size / total * (1 << 40)))
