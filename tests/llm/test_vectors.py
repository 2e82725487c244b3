"""Embedding groups against the cosine of every pair."""

import math

import numpy as np

from motionlake.llm import vectors


def _expected(rows):
    ok = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    n_links = [0] * len(rows)
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if la is not None and la == lb and ok(a) and ok(b) and len(a) == len(b):
                x, y = np.array(a, float), np.array(b, float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                    n_links[i] += 1
                    n_links[j] += 1
                    parent[root(i)] = root(j)
    least = {}
    for i, row in enumerate(rows):
        least[root(i)] = min(least.get(root(i), row[0]), row[0])
    return sorted((r[0], n_links[i], least[root(i)], r[0] == least[root(i)]) for i, r in enumerate(rows))


def test_groups_equal_a_comparison_of_all_pairs(spark, odd):
    random = np.random.default_rng(1)
    rows = [(i, random.normal(size=16).tolist(), i % 3) for i in range(60)]
    for i in range(60, 160):
        near = np.array(rows[int(random.integers(i))][1]) + random.normal(size=16) * 0.2
        rows.append((i, (near * random.uniform(0.1, 9)).tolist(), i % 2))
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [math.nan] * 16, 0), (205, [None] + [1.0] * 15, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r) for r in vectors.near_duplicate_groups(df).collect()) == _expected(rows)
    assert vectors.near_duplicate_groups(df.where("false")).count() == 0
    table = spark.read.parquet(f"{odd}/embeddings.parquet").where("vec_id IS NOT NULL").select("vec_id", "embedding", "label")
    assert sorted(tuple(r) for r in vectors.near_duplicate_groups(table).collect()) == _expected([tuple(r) for r in table.collect()])


def test_large_bands_are_split(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 7)
    random = np.random.default_rng(2)
    rows = [(i, (np.ones(8) + random.normal(size=8) * 0.3).tolist(), 1) for i in range(80)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r) for r in vectors.near_duplicate_groups(df).collect()) == _expected(rows)
