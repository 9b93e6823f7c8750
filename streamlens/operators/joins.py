"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import cut_lineage
from streamlens.settings import BROADCAST_MAX_ROWS


def join_checked(large: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = False) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` when it has at most ``max_rows`` rows.

    Beyond the bound the join is a shuffle join (with AQE skew splitting). With
    ``materialize`` the small side is first checkpointed to the shared folder,
    so counting it does not recompute an expensive plan.
    """
    if materialize:
        small = cut_lineage(small)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return large.join(small, on, how)
