"""Vector compression against a plain form of Lloyd's algorithm.  All vectors are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from staylake.llm import vector_codes


def expected(rows, parts, entries, rounds):
    rows = sorted(rows, key=lambda r: (r[0], r[2]))
    values = np.floor(np.array([r[2] for r in rows]) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = values[:entries].copy()

    def nearest():
        return np.stack([((values[:, p, None] - books[None, :, p]) ** 2).sum(-1).argmin(1) for p in range(parts)], 1)

    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in range(len(books)):
                members = values[codes[:, p] == e, p]
                if len(members):
                    books[e, p] = members.sum(0) // len(members)
    codes, sums = nearest(), defaultdict(int)
    errors = [sum(int(((values[i, p] - books[codes[i, p], p]) ** 2).sum()) for p in range(parts)) for i in range(len(rows))]
    for row, error in zip(rows, errors):
        sums[row[1]] += error
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).reshape(-1).tolist())).encode()).hexdigest()
    return sorted((r[0], bytes(c.tolist()).hex(), e, sums[r[1]], digest) for r, c, e in zip(rows, codes, errors))


@pytest.mark.parametrize(("parts", "entries", "count"), [(4, 64, 700), (2, 5, 90), (8, 256, 300), (4, 64, 20), (1, 1, 9)])
def test_equals_plain_lloyd(spark, parts, entries, count):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 8)).round(2).tolist()
    vectors[count // 3:count // 2] = [vectors[0]] * (count // 2 - count // 3)  # a large group of equal vectors
    rows = [(i, [None, 1, 2][i % 3], v) for i, v in enumerate(vectors)] + [(3, 1, vectors[3])]
    odd = [(1000, 1, None), (1001, 1, [0.5] * 7 + [None]), (1002, 1, [float("nan")] * 8), (1003, 1, [float("inf")] * 8), (1004, 1, []), (1005, 1, [0.5])]
    table = spark.createDataFrame([(i, v, c, "k", 0) for i, c, v in rows + odd], "vec_id long, embedding array<double>, label int, key string, salt int")
    found = vector_codes.compress_vectors(table.repartition(3), parts, entries)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, parts, entries, 2)


def test_tables_without_usable_vectors(spark):
    for rows in [], [(1, None, 1), (2, [float("nan")] * 16, 1)]:
        assert vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect() == []


def test_huge_components_are_bounded(spark):
    rows = [(i, [1e30 * (i % 2), -1e30], None) for i in range(20)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 1, 2).collect()
    assert {r.code for r in found} == {"00", "01"}
    assert {r.error for r in found} == {0}
