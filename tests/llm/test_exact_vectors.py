"""Operators on vectors of whole numbers against plain versions in unbounded integers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tabload.llm import centroids, top_products, vector_codes
from tabload.llm.whole_vectors import exact_products

SCHEMA = "vec_id long, embedding array<double>, label string, id string, vector int"

BAD = [(5000, None), (5001, [math.nan] * 8), (5002, [math.inf] + [0.0] * 7), (5003, [None] + [0.0] * 7), (5004, []), (5005, [1.0, 2.0])]


def table(spark, rows, parts=5):
    """Vectors with columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, v, None if i is None or i % 3 == 0 else str(i % 3), "x", 1) for i, v in rows], SCHEMA).repartition(parts)


def made_up(n: int, seed: int = 1) -> list[tuple[int, list[float]]]:
    """Groups of near vectors, with repeats of one vector and ids out of order."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((7, 8))[rng.integers(0, 7, n)] + rng.standard_normal((n, 8)) * 0.3
    x *= rng.uniform(0.5, 2, (n, 1))
    x[::5] = x[0]
    return list(zip((rng.permutation(n) * 10).tolist(), x.tolist(), strict=True))


def whole(rows, scale):
    return {i: [math.floor(c * scale) for c in v] for i, v in rows}


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def moved(centres, groups):
    return [[sum(c) // len(groups[i]) for c in zip(*groups[i], strict=True)] if i in groups else old for i, old in enumerate(centres)]


def nearest(x, centres):
    return min((distance(x, c), i) for i, c in enumerate(centres))


@pytest.mark.parametrize("largest", [5, 1 << 26])
def test_products_are_exact(largest):
    a, b = np.random.default_rng(2).integers(-largest, largest, (2, 30, 64))
    expected = [[sum(x * y for x, y in zip(p, q, strict=True)) for q in b.tolist()] for p in a.tolist()]
    assert exact_products(a, b).tolist() == expected


@pytest.mark.parametrize("n", [300, 9])
def test_codes_equal_a_plain_version(spark, n):
    rows = made_up(n)
    vectors = whole(rows, 4096)
    books = [[vectors[i][p : p + 4] for i in sorted(vectors)[:16]] for p in (0, 4)]
    for _ in range(6):
        for p in (0, 1):
            groups = defaultdict(list)
            for v in vectors.values():
                groups[nearest(v[4 * p : 4 * p + 4], books[p])[1]].append(v[4 * p : 4 * p + 4])
            books[p] = moved(books[p], groups)
    found = {i: [nearest(v[4 * p : 4 * p + 4], books[p]) for p in (0, 1)] for i, v in vectors.items()}
    errors = {i: sum(d for d, _ in x) for i, x in found.items()}
    by_label = defaultdict(int)
    for i, e in errors.items():
        by_label[i % 3] += e
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    got = vector_codes.compress_vectors(table(spark, rows + BAD), n_parts=2, dimensions=8).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, "".join(f"{c:02x}" for _, c in x), errors[i], by_label[i % 3], digest) for i, x in found.items())


@pytest.mark.parametrize("n", [300, 9])
def test_clusters_equal_a_plain_version(spark, n):
    rows = made_up(n, 3)
    vectors = whole(rows, 256)
    centres = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]]
    for _ in range(5):
        groups = defaultdict(list)
        for v in vectors.values():
            groups[nearest(v, centres)[1]].append(v)
        centres = moved(centres, groups)
    found = {i: nearest(v, centres) for i, v in vectors.items()}
    inertia = defaultdict(int)
    for d, c in found.values():
        inertia[c] += d
    prints = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    got = centroids.cluster_vectors(table(spark, rows + BAD), clusters=12, dimensions=8, leading=3).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, c, d, inertia[c], sum(inertia.values()), prints[c]) for i, (d, c) in found.items())


@pytest.mark.parametrize("block", [50_000, 40])
def test_largest_products_equal_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(top_products, "BLOCK", block)
    rows = made_up(600, 4)
    vectors = whole(rows, 1024)
    asked = [i for i in vectors if i % 50 == 0]
    expected = []
    for q in asked:
        scores = sorted((-sum(x * y for x, y in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    every = table(spark, [*rows, *BAD, (None, [9.0] * 8)])
    got = top_products.largest_products(every.where("vec_id % 50 = 0"), every, dimensions=8, leading=3)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_few_vectors_give_all_results(spark):
    every = table(spark, made_up(4))
    got = top_products.largest_products(every, every, dimensions=8, leading=3).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(a, b) for a in range(0, 40, 10) for b in range(0, 40, 10) if a != b}


def test_tables_without_usable_vectors_give_empty_results(spark):
    for rows in ([], BAD):
        every = table(spark, rows)
        assert vector_codes.compress_vectors(every, n_parts=2, dimensions=8).count() == 0
        assert centroids.cluster_vectors(every, dimensions=8).count() == 0
        assert top_products.largest_products(every, every, dimensions=8).count() == 0


def test_components_too_large_for_exact_sums_are_refused(spark):
    with pytest.raises(Exception, match="too large for exact sums"):
        vector_codes.compress_vectors(table(spark, [(1, [1e30] * 8)]), n_parts=2, dimensions=8)
