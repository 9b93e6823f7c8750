"""Compress vectors to a few bytes: one codebook entry per part, found with adaptive distance bounds.

All arithmetic is on whole numbers, so codes and codebooks are the same however
the rows are split over tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.session import cut_lineage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Whole-number components stay within this, so that sums of squares are exact in doubles.
LARGEST = 1 << 22
# Of the parts that keep their bounds, this share may need a search of the whole codebook.
FULL_SEARCHES = 0.02


def whole_components(vector: Column) -> Column:
    """The vector's components times ``SCALE``, rounded down; null if one of them is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")))


def root(squares: np.ndarray) -> np.ndarray:
    """Square roots of whole numbers, rounded down."""
    near = np.sqrt(squares).astype(np.int64)
    return near - (near * near > squares)


def search(points: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` closest entries of every point, ties to lower indexes, and bounds for the others.

    Column 0 of the indexes is the closest entry. The bounds hold the distance
    of the next ones, rounded down, and last the least distance of all entries
    that are not listed.
    """
    x, c = points.astype(np.float64), entries.astype(np.float64)
    squares = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    keys = squares.astype(np.int64) * len(entries) + np.arange(len(entries))
    if width < len(entries):
        keys = np.partition(keys, width, axis=1)[:, :width + 1]
    keys.sort(axis=1)
    bounds = root(keys[:, 1:] // len(entries))
    if width >= len(entries):
        bounds = np.concatenate([bounds, np.full((len(keys), 1), 4 * LARGEST)], axis=1)
    return keys[:, :width] % len(entries), bounds


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray,
             bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closest entries after the codebook moved, from the bounds kept of the round before.

    Every bound falls by how far its entry moved, the last one by the farthest
    move. A point keeps its entry when that is nearer than the first bound.
    Else its listed entries are measured, or all when the last bound is reached
    too. Returns the new lists and bounds, and how many bounds each point reached.
    """
    width = near.shape[1]
    bounds = bounds - np.concatenate([moved[near[:, 1:]], np.full((len(near), 1), moved.max())], axis=1)
    bounds = np.minimum.accumulate(np.maximum(bounds, 0)[:, ::-1], axis=1)[:, ::-1]
    own = ((points - entries[near[:, 0]]) ** 2).sum(1)
    reach = (bounds * bounds <= own[:, None]).sum(1)
    some = np.flatnonzero((reach > 0) & (reach < width))
    if len(some):
        listed = near[some]
        squares = ((points[some, None, :] - entries[listed]) ** 2).sum(2)
        keys = np.sort(squares * len(entries) + listed, axis=1)
        near[some] = keys % len(entries)
        bounds[some, :-1] = root(keys[:, 1:] // len(entries))
        # Listed entries may now lie beyond the others' bound; a lower bound stays valid when lowered.
        bounds[some] = np.minimum.accumulate(bounds[some][:, ::-1], axis=1)[:, ::-1]
    every = np.flatnonzero(reach == width)
    if len(every):
        near[every], bounds[every] = search(points[every], entries, width)
    return near, bounds, reach


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _lists(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * width,
                                    pa.array(np.ascontiguousarray(rows, dtype=np.int32).ravel()))


def assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, width: int, parts: int) -> DataFrame:
    """Assign every part of every point to its closest entry; keeps the lists and bounds for the next round.

    Adds ``near``, ``bound`` and ``reach`` (all parts in one list) and ``error``,
    the squared distances to the chosen entries summed over the parts.
    """
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch, "point").astype(np.int64)
            points = points.reshape(len(points), parts, -1)
            if moved is not None:
                near_then = _matrix(batch, "near").astype(np.int64).reshape(len(points), parts, -1)[:, :, :width]
                # With a shorter list, the first bound left out stands for all that follow.
                bound_then = _matrix(batch, "bound").astype(np.int64).reshape(len(points), parts, -1)[:, :, :width]
            near, bound, reach = [], [], []
            error = np.zeros(len(points), np.int64)
            for p in range(parts):
                if moved is None:
                    n, b = search(points[:, p], books[p], width)
                    r = np.zeros(len(n), np.int64)
                else:
                    n, b, r = reassign(points[:, p], books[p], moved[p], near_then[:, p].copy(), bound_then[:, p])
                near.append(n), bound.append(b), reach.append(r)
                error += ((points[:, p] - books[p][n[:, 0]]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("point"), _lists(np.concatenate(near, axis=1)),
                 _lists(np.concatenate(bound, axis=1)), _lists(np.stack(reach, axis=1)), pa.array(error)],
                names=["row", "point", "near", "bound", "reach", "error"])

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {row}, point array<int>, near array<int>, bound array<int>, "
                                "reach array<int>, error long")


def move_entries(state: DataFrame, books: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The codebooks with every entry at the mean of its parts, how far entries moved, and the next list width.

    Each task sums its own points, so one row per task and entry is shuffled.
    The next lists are as wide as all but a few parts needed them in this round.
    """
    parts, entries, dims = books.shape
    sums = [f"s{i}" for i in range(dims)]

    def run(batches):
        total = np.zeros((parts, entries, dims + 1), np.int64)
        reached = np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch, "point").reshape(batch.num_rows, parts, dims)
            chosen = _matrix(batch, "near").reshape(batch.num_rows, parts, -1)[:, :, 0]
            reach = _matrix(batch, "reach")
            for p in range(parts):
                total[p, :, 0] += np.bincount(chosen[:, p], minlength=entries)
                reached[p] += np.bincount(reach[:, p], minlength=entries + 1)[:entries]
                for i in range(dims):  # sums of whole numbers, exact in doubles within one batch
                    total[p, :, i + 1] += np.bincount(chosen[:, p], points[:, p, i], minlength=entries).astype(np.int64)
        columns = [np.arange(parts * entries), reached.ravel(), *total.reshape(-1, dims + 1).T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                         names=["entry", "reached", "n", *sums])

    longs = ["reached", "n", *sums]
    totals = (state.select("point", "near", "reach")
              .mapInArrow(run, ", ".join(f"{c} long" for c in ["entry", *longs]))
              .groupBy("entry").agg(*[F.sum(c).alias(c) for c in longs]).collect())
    after = books.copy()
    reached = np.zeros(entries, np.int64)
    for row in totals:
        reached[row.entry % entries] += row.reached
        if row.n:
            after[row.entry // entries, row.entry % entries] = [row[s] // row.n for s in sums]
    squares = ((after - books) ** 2).sum(2)
    moved = root(squares)
    moved += moved * moved < squares
    enough = int(np.searchsorted(np.cumsum(reached), (1 - FULL_SEARCHES) * reached.sum())) + 1
    # The first round keeps no bounds and so tells nothing about the width.
    return after, moved, min(width, max(enough, entries // 8, 1)) if reached[1:].any() else width


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> DataFrame:
    """Codes of vectors cut into ``parts`` equal parts, one codebook of ``entries`` entries for each part.

    Returns id, the columns of ``keep``, code (two hex digits for each part),
    error (squared distance between the vector and its code, in units of
    1 / 256) and codebooks_sha256, a digest of the final codebooks.

    A codebook starts as the parts of the vectors with the smallest ids. In each
    round every part goes to its closest entry and every entry to the mean of
    its parts. Between rounds each part keeps its closest entries with lower
    bounds of their distance, so most parts are settled without a search.

    Vectors that are null or hold null or non-finite components have no row, nor
    have those whose length isn't the commonest one. Components beyond 16,384
    count as that. Lengths that ``parts`` doesn't divide are filled up with zeros.
    Repeated rows each count; null ids come last. With fewer vectors than
    entries, codebooks are as long as there are vectors; an empty table gives no rows.
    """
    rows = vectors.select(F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)])
                          .alias("row"), whole_components(F.col(vector_col)).alias("point")).where("size(point) > 0")
    lengths = rows.groupBy(F.size("point").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = lengths.dims if lengths else parts
    padding = -dims % parts
    rows = rows.where(F.size("point") == dims).withColumn(
        "point", F.concat("point", F.array_repeat(F.lit(0), padding)) if padding else F.col("point"))
    first = rows.orderBy(F.col("row.id").asc_nulls_last(), "point").limit(entries).select("point").collect()
    width = max(1, len(first) // 4)
    books = np.array([r.point for r in first], np.int64).reshape(
        len(first), parts, (dims + padding) // parts).transpose(1, 0, 2)
    moved = None
    if first:
        for _ in range(rounds):
            rows = cut_lineage(assign(rows, books, moved, width, parts), "vector-codes")
            books, moved, width = move_entries(rows, books, width)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    out = assign(rows, books, moved, width, parts)
    code = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.lower(F.lpad(F.hex(
        F.element_at("near", (p * width + 1).cast("int"))), 2, "0"))), "")
    return out.select(F.col("row.id").alias(id_col), *[F.col(f"row.keep{i}").alias(c) for i, c in enumerate(keep)],
                      code.alias("code"), "error", F.lit(digest).alias("codebooks_sha256"))


def with_group_error(codes: DataFrame, group_col: str = "label") -> DataFrame:
    """Add ``group_col``_error: the error summed over all rows of the same group, nulls together."""
    sums = codes.groupBy(F.col(group_col).alias("__group")).agg(F.sum("error").alias(f"{group_col}_error"))
    return codes.join(sums, F.col(group_col).eqNullSafe(F.col("__group"))).drop("__group")
