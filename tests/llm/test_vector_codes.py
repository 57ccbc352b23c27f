"""Vector codes against a plain restatement of Lloyd's method. All vectors are made up for these tests."""

import math
import random

import numpy as np
import pytest

from transitlens.llm.vector_codes import assigned, compressed, nearest, tree

SCHEMA = "vec_id long, embedding array<float>, label string, code string, error long"  # clashing names


def plain(vectors, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry."""
    x = np.floor(np.array(vectors, float) * 1024).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        far = ((x[:, :, None] - books[None]) ** 2).sum(axis=-1)
        codes = far.argmin(axis=-1)
        if turn < rounds:
            for part, entry in {(p, e) for row in codes for p, e in enumerate(row)}:
                own = x[codes[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    return ["".join(f"{c:02x}" for c in row) for row in codes], far.min(axis=-1).sum(axis=1), books


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    near = lambda centre: [float(np.float32(c + rng.gauss(0, 0.01))) for c in centre]
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    good = [near(rng.choice(centres)) for _ in range(1_500)] + [[0.25] * 8] * 700  # one vector very often
    rng.shuffle(good)
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [1.0] * 3]
    return good, [*enumerate(good), *((10_000 + i, v) for i, v in enumerate(odd))]


def test_codes_equal_plain_comparison(spark, rows):
    good, table = rows
    df = spark.createDataFrame([(i, v, None if i % 3 else "x", "c", 1) for i, v in table], SCHEMA).repartition(3)
    codes, books = compressed(df, parts=4, entries=20, rounds=3)
    want_codes, want_errors, want_books = plain(good, 4, 20, 3)
    got = sorted(tuple(r) for r in codes.select("vec_id", "code", "error").collect())
    assert got == [(i, c, e) for i, (c, e) in enumerate(zip(want_codes, want_errors))]
    assert np.array_equal(books, want_books)


def test_trees_assign_groups_as_a_whole():
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.integers(0, 5, (100, 4)) + 1000 * i for i in range(4)]).astype(float)
    entries = np.array([[1000.0 * i] * 4 for i in range(4)] + [[0.0] * 4])
    order, nodes, radii = tree(points)
    codes, sums = assigned(points, order, nodes, radii, entries)
    assert np.array_equal(codes, nearest(points, entries)[0]) and np.array_equal(sums[1], points[100:200].sum(axis=0))
    for (start, end, centre, _), radius in zip(nodes, radii):
        assert np.sqrt(((points[order[start:end]] - points[centre]) ** 2).sum(axis=1)).max() <= radius + 1e-9


def test_few_repeated_and_no_vectors(spark):
    twice = spark.createDataFrame([(1, [0.5] * 5, "a", "", 0)] * 2 + [(None, [1e30] * 5, None, "", 0)], SCHEMA)
    codes, books = compressed(twice)
    assert sorted(r.error for r in codes.collect()) == [0, 0, 0] and books.shape == (4, 3, 2)
    codes, books = compressed(spark.createDataFrame([], SCHEMA))
    assert codes.collect() == [] and books.shape[1] == 0
