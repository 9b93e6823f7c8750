"""Vector codes against a plain search of every codebook; all vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from streamlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"  # code clashes with a result's name


def table(spark, vectors, ids=None):
    ids = ids if ids is not None else range(len(vectors))
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], i and i % 3, "?")
                                  for i, v in zip(ids, vectors)], SCHEMA)


def plain_codes(vectors, parts, entries, rounds):
    points = np.floor(256 * np.asarray(vectors, np.float32).astype(float)).astype(int).reshape(len(vectors), parts, -1)
    books = [points[:entries, p].copy() for p in range(parts)]

    def closest(p):
        return ((points[:, p, None] - books[p]) ** 2).sum(2).argmin(1)

    for _ in range(rounds):
        for p in range(parts):
            chosen = closest(p)
            for k in set(chosen):
                members = points[chosen == k, p]
                books[p][k] = members.sum(0) // len(members)
    chosen = np.stack([closest(p) for p in range(parts)], 1)
    error = sum(((points[:, p] - books[p][chosen[:, p]]) ** 2).sum(1) for p in range(parts))
    return ["".join(f"{k:02x}" for k in row) for row in chosen], error.tolist(), ",".join(
        str(x) for book in books for x in book.ravel())


@pytest.mark.parametrize("rounds", [0, 2, 6])
def test_codes_equal_a_plain_search(spark, rounds):
    random = np.random.default_rng(rounds)
    centres = random.normal(size=(20, 32))
    vectors = centres[random.integers(0, 20, 900)] + random.normal(size=(900, 32)) * 0.2
    got = vector_codes.compress_vectors(table(spark, vectors).repartition(5), rounds=rounds).orderBy("vec_id").collect()
    codes, errors, books = plain_codes(vectors, 16, 64, rounds)
    assert [r.code for r in got] == codes and [r.error for r in got] == errors
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(books.encode()).hexdigest()}


def test_bounds_settle_most_parts_without_a_search():
    random = np.random.default_rng(1)
    points = random.integers(-500, 500, (2_000, 4))
    before = random.integers(-500, 500, (64, 4))
    near, bounds = vector_codes.search(points, before, 16)
    after = before + random.integers(-5, 6, before.shape)
    moved = np.ceil(np.sqrt(((after - before) ** 2).sum(1))).astype(int)
    found, _, reach = vector_codes.reassign(points, after, moved, near.copy(), bounds)
    assert (found[:, 0] == ((points[:, None] - after) ** 2).sum(2).argmin(1)).all()
    assert (reach == 0).mean() > 0.5 and (reach == 16).mean() < 0.05


def test_odd_vectors(spark):
    good = np.arange(64) / 64
    vectors = [good, None, [], [float("nan")] * 64, [None] * 64, [float("inf")] + [0.0] * 63, good[:5], good, good * 1e6, good]
    got = vector_codes.with_group_error(vector_codes.compress_vectors(
        table(spark, vectors, [0, 1, 2, 3, 4, 5, 6, 7, 8, None]), keep=("label",))).collect()
    assert sorted(r.vec_id for r in got if r.vec_id is not None) == [0, 7, 8] and len(got) == 4
    assert all(r.error == 0 and r.label_error == 0 for r in got)  # fewer vectors than entries
    assert vector_codes.compress_vectors(table(spark, [good]).limit(0)).count() == 0


def test_group_errors_sum_over_equal_labels(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 16))
    rows = vector_codes.with_group_error(vector_codes.compress_vectors(
        table(spark, vectors, [*range(299), None]), keep=("label",), entries=4)).collect()
    for label in (0, 1, 2, None):
        group = [r for r in rows if r.label == label]
        assert {r.label_error for r in group} == {sum(r.error for r in group)}
