"""Near-duplicate vectors: learned binary codes, multi-index Hamming tables, exact cosine at the end."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.sampling import bounded_sample
from streamlens.session import cut_lineage

FIT_ROWS = 20_000
MIN_COSINE = 0.95
RECALL = 0.995
MOST_FLIPS = 0.25  # beyond, nearly all vectors lie within the threshold of each other


def unit_rows(vectors: pd.Series, dims: int) -> np.ndarray:
    """Stack vectors as unit rows in double precision; unusable ones become rows of zeros.

    A vector is unusable when it is null, zero, of another length, or holds
    null or non-finite components.
    """
    out = np.zeros((len(vectors), dims))
    for i, v in enumerate(vectors):
        if v is not None and len(v) == dims:
            out[i] = np.asarray(v, dtype=np.float64)
    out[~np.isfinite(out).all(axis=1)] = 0.0
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True), np.finfo(float).tiny)
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norm, out=np.zeros_like(out), where=norm > 0)


def fit_rotation(sample: np.ndarray, steps: int = 30, seed: int = 5) -> np.ndarray:
    """Iterative quantisation: a rotation whose signs keep as much of the sample as possible.

    Alternates between the binary codes of the rotated sample and the rotation
    that best maps the sample to those codes (an orthogonal Procrustes problem).
    """
    dims = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]
    for _ in range(steps):
        codes = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ codes)
        rotation = left @ right
    return rotation


def bit_flips(centred: np.ndarray, min_cosine: float) -> float:
    """How often a bit differs between unit vectors at ``min_cosine`` once their mean is taken off.

    Their distance stays as it is while they get shorter, so the angle between
    them grows. Nine in ten of the sample are at least as long as assumed.
    """
    length = np.quantile((centred ** 2).sum(axis=1), 0.1) if len(centred) else 1.0
    return min(math.acos(max(1 - (1 - min_cosine) / max(length, 1e-9), -1.0)) / math.pi, MOST_FLIPS)


def plan_tables(n_rows: int, dims: int, flip: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits per table key and number of tables for the wanted recall of codes that differ in ``flip`` of their bits.

    Keys get about log2(n) bits, so a key holds a few unrelated vectors at any
    size. Two codes meet in a table when their keys differ in at most 2 bits.
    """
    bits = min(max(16, math.ceil(math.log2(max(n_rows, 2)))), 30, dims)
    meet = sum(math.comb(bits, k) * flip**k * (1 - flip) ** (bits - k) for k in range(3))
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(max(1 - meet, 1e-12))))


def commonest_length(vectors: DataFrame, vector_col: str) -> tuple[int, int]:
    """The length that most vectors have, the smaller one of a tie, and how many have it."""
    most = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("dims")).agg(
        F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dims").first()
    return (most.dims, most.n) if most else (1, 0)


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = MIN_COSINE, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Pairs (a, b, cosine) of vectors with a cosine of at least ``min_cosine``, a < b.

    Vectors of another length than the commonest one have no pairs. Rotations
    are fitted on about ``fit_rows`` vectors; every vector is indexed. Each code enters its tables under its key and all keys one bit
    away, so codes whose keys differ in up to 2 bits share a key. The join
    accepts a pair in the first table and under the one key that both sides
    can compute, which makes every pair appear once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    dims, n_rows = commonest_length(rows, "vector")
    sample = bounded_sample(rows.where(F.size("vector") == dims), "id", fit_rows, n_rows).select("vector").toPandas()
    fitted = unit_rows(sample["vector"], dims)
    fitted = fitted[fitted.any(axis=1)]
    # Without their mean the vectors lie around the origin, and each bit splits them about evenly.
    mean = fitted.mean(axis=0) if len(fitted) else np.zeros(dims)
    fitted -= mean
    flip = bit_flips(fitted, min_cosine)
    bits, n_tables = plan_tables(n_rows, dims, flip)
    per_code = max(1, dims // bits)
    rotations = spark.sparkContext.broadcast(
        [fit_rotation(fitted, seed=seed) for seed in range(math.ceil(n_tables / per_code))])

    def encode(batches):
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            unit = unit_rows(batch["vector"], dims)
            signs = [(unit - mean) @ r >= 0 for r in rotations.value]
            keys = [s[:, i * bits:(i + 1) * bits] @ weights for s in signs for i in range(per_code)]
            usable = unit.any(axis=1)
            yield pd.DataFrame({"id": batch["id"], "unit": list(unit)} | {
                f"k{t}": keys[t].astype(np.int32) for t in range(n_tables)})[usable]

    names = [f"k{t}" for t in range(n_tables)]
    id_type = rows.schema["id"].dataType.simpleString()
    codes = cut_lineage(rows.mapInPandas(
        encode, f"id {id_type}, unit array<double>, " + ", ".join(f"{k} int" for k in names)), "codes")

    flips = F.array(F.lit(0), *[F.lit(1 << i) for i in range(bits)])
    tables = codes.select("id", *names, F.posexplode(F.array(*names)).alias("table", "own")).select(
        "id", *names, "table", "own", F.explode(flips).alias("flip")).withColumn("key", F.expr("own ^ flip"))
    a, b = tables.alias("a"), tables.alias("b")
    differ = "(a.own ^ b.own)"
    first_table = " and ".join(["true"] + [f"(a.table <= {t} or bit_count(a.k{t} ^ b.k{t}) > 2)"
                                           for t in range(n_tables - 1)])
    # Linked vectors rarely differ in more bits than this (four standard deviations at the threshold).
    width = bits * n_tables
    most = math.ceil(width * flip + 4 * math.sqrt(width * flip * (1 - flip)))
    distance = " + ".join(f"bit_count(a.{k} ^ b.{k})" for k in names)
    pairs = a.join(b, F.expr(
        f"a.table = b.table and a.key = b.key and a.id < b.id and bit_count({differ}) <= 2 "
        f"and a.key = a.own ^ ({differ} & -{differ}) and {distance} <= {most} and {first_table}")).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"))

    @F.pandas_udf("double")
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", np.stack(x), np.stack(y)) if len(x) else [], dtype=float)

    return (pairs.join(codes.select(F.col("id").alias("a"), F.col("unit").alias("x")), "a")
            .join(codes.select(F.col("id").alias("b"), F.col("unit").alias("y")), "b")
            .select("a", "b", cosine("x", "y").alias("cosine")).where(F.col("cosine") >= min_cosine))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = MIN_COSINE, fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per vector: id, n_links, component_id (smallest id reachable by links) and kept.

    Vectors that are null, zero, of another length than the commonest one, or
    hold null or non-finite components link with nothing and stay, as do rows
    with a null id, whose component is null. Ids are expected to be unique. An
    empty table gives no rows; other columns are ignored.

    Equal vectors are searched for once, whatever their number, and the links of
    each are those of the group.
    """
    vector = F.col(vector_col)
    usable = (F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
              & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull())
    usable = usable & (F.size(vector) == commonest_length(vectors.where(usable), vector_col)[0])
    key = [F.xxhash64(vector), F.xxhash64(F.lit(1), vector)]
    rows = vectors.select(F.col(id_col).alias("id"), *[F.when(usable, k).alias(f"key{i}") for i, k in enumerate(key)])
    groups = cut_lineage(vectors.where(usable).groupBy(key[0].alias("key0"), key[1].alias("key1")).agg(
        F.min(id_col).alias("first"), F.count(F.lit(1)).alias("size"), F.first(vector).alias("vector")), "equal-vectors")
    links = cut_lineage(vector_links(groups, "first", "vector", min_cosine, fit_rows).select("a", "b"), "vector-links")
    both = links.select(F.col("a").alias("first"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("first"), F.col("a").alias("other")))
    others = both.join(groups.select(F.col("first").alias("other"), "size"), "other").groupBy("first").agg(
        F.sum("size").alias("others"))
    parts = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed(
        "id", "first")
    n_links = F.col("size") - 1 + F.coalesce("others", F.lit(0))
    found = groups.join(others, "first", "left").join(parts, "first", "left").select(
        "key0", "key1", n_links.alias("links"), F.coalesce("component", "first").alias("part"))
    return rows.join(found, ["key0", "key1"], "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("part", "id").alias("component_id"),
        F.coalesce(F.col("part") == F.col("id"), F.lit(True)).alias("kept"))
