"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import cut_lineage


def _point_to_least(edges: DataFrame) -> DataFrame:
    """For each src, link its neighbours and itself to the least of them (larger id first)."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.select("src", F.least("src", "least").alias("least"))
    pairs = edges.join(least, "src")
    return pairs.select(F.col("dst").alias("src"), F.col("least").alias("dst")).unionByName(
        least.select("src", F.col("least").alias("dst"))).where("src > dst").distinct()


def connected_components(links: DataFrame, max_steps: int = 60) -> DataFrame:
    """Label the nodes of ``links`` (src, dst) with the smallest node they reach.

    Returns id and component for every node that has a link to another one.
    Each step links the larger neighbours of every node, then its smaller
    ones, to the least neighbour. The table never grows beyond the links and
    becomes one star per component after few steps, logarithmic in the longest
    path. Null ends and links of a node to itself count as no link.
    """
    edges = cut_lineage(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                        .where("src > dst").distinct(), "links")
    seen = None
    for _ in range(max_steps):
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = both.join(both.groupBy("src").agg(F.min("dst").alias("least")), "src").where("dst > src").select(
            F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct()
        edges = cut_lineage(_point_to_least(larger), "links")
    else:
        raise RuntimeError(f"components still change after {max_steps} steps")
    roots = edges.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(roots)
