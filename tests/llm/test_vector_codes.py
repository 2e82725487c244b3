"""Vector codes against plain rounds of Lloyd's method over all distances."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionlake.llm import vector_codes


def _usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def _expected(rows, parts=4, entries=256, rounds=4):
    """``(id, code, error)`` of each usable row, and the codebooks."""
    kept = sorted((r for r in rows if _usable(r[1])), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cells = np.floor(np.array([r[1] for r in kept]) * 1024).astype(np.int64).reshape(len(kept), parts, -1)
    books = cells[:entries].copy()
    assign = lambda: ((cells[:, None] - books[None]) ** 2).sum(3).argmin(1)
    for _ in range(rounds):
        which = assign()
        for p in range(parts):
            for e in set(which[:, p].tolist()):
                mine = cells[which[:, p] == e, p]
                books[e, p] = mine.sum(0) // len(mine)
    which = assign()
    error = sum(((cells[:, p] - books[which[:, p], p]) ** 2).sum(1) for p in range(parts))
    return [(r[0], "".join(f"{i:02x}" for i in w), int(e)) for r, w, e in zip(kept, which, error)], books.transpose(1, 0, 2)


def _rows(n, width, seed, centres=9):
    """Vectors around a few centres, some of them equal."""
    random = np.random.default_rng(seed)
    middle = random.normal(size=(centres, width))
    found = [middle[int(random.integers(centres))] + random.normal(size=width) * random.choice([0, 0.01, 0.4]) for _ in range(n)]
    return [(i, v.tolist(), i % 3) for i, v in enumerate(found)]


def _check(df, rows, **options):
    coded, books = vector_codes.compress(df, **options)
    want, want_books = _expected(rows, **options)
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.vec_id, r.code, r.error) for r in coded.collect()), key=key) == sorted(want, key=key)
    assert books.tolist() == want_books.tolist()


def test_codes_equal_plain_rounds(spark, odd, monkeypatch):
    schema = "vec_id long, embedding array<double>, label int"
    rows = _rows(700, 16, 1)
    _check(spark.createDataFrame(rows, schema).repartition(3), rows)
    monkeypatch.setattr(vector_codes, "TILE", 50)
    _check(spark.createDataFrame(rows, schema).withColumn("code", F.lit("other")), rows, entries=20, rounds=2)
    large = [(i, [x * 9000 for x in v], label) for i, v, label in rows]
    _check(spark.createDataFrame(large, schema), large, parts=2, entries=5)
    table = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label")
    _check(table, [tuple(r) for r in table.collect()])


def test_unusable_vectors_and_empty_tables(spark):
    rows = [
        (3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (None, [0.5, -0.0005], None), (1, None, 1), (0, [], 1),
        (0, [math.nan, 1.0], 1), (0, [math.inf, 1.0], 1), (0, [None, 1.0], 1),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    _check(df, rows, parts=2)
    other_lengths = df.unionByName(spark.createDataFrame([(9, [1.0], 1), (9, [1e9, 1.0], 1)], df.schema))
    _check(other_lengths, rows, parts=2)
    with pytest.raises(ValueError):
        vector_codes.compress(df, parts=4)
    coded, books = vector_codes.compress(df.where("false"))
    assert coded.count() == 0 and books.size == 0 and coded.columns == ["vec_id", "label", "code", "error"]
