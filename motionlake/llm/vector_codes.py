"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

A vector is cut into equal parts, and every part position has a codebook that
Lloyd's method improves in a fixed number of rounds. All arithmetic is on
integers, so the result doesn't depend on how the table is partitioned.

Cover trees save most comparisons where vectors lie in clusters. Each task puts
its vectors into tiles and builds, for each tile and part position, a tree of
balls: the balls of a level are centred on vectors, lie apart from each other
and hold all vectors of the tile; those of the next level have half the size.
Members of a ball stand in a row, so cumulative sums give the total of any ball.
A round compares the centres of the balls with the codebook. If the triangle
inequality leaves only one entry as the nearest of a whole ball, the ball is
assigned at once; otherwise its smaller balls are looked at, down to single
vectors, whose comparison is exact. The trees are built once and stored.

Rows whose vector is null or empty, holds null or non-finite components, or has
components of :data:`LIMIT` or more are left out, and so are vectors of another
length than the one with the smallest id. Ties in ids are broken by the vector.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.scratch import stored

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Greatest size of a component; the squared distances of larger ones don't fit 64 bits.
LIMIT = 1 << 16
#: Vectors in a tile.
TILE = 4096


class CoverTree:
    """Balls over the rows of an integer matrix, halving in size from level to level.

    ``order`` puts the rows of each ball side by side, its centre first.
    ``levels`` lists the balls of each level: ``start``, ``end`` and ``radius``.
    Single vectors and sets of equal ones have radius 0 and no smaller balls.
    """

    def __init__(self, points: np.ndarray):
        exact = points.astype(np.float64)
        order = np.arange(len(points))
        gaps = np.sqrt(((exact - exact[0]) ** 2).sum(1))
        starts, ends, radii = np.zeros(1, np.int64), np.array([len(points)]), np.array([gaps.max()])
        self.levels = [(starts, ends, radii)]
        reach = radii[0] / 2
        while (radii > 0).any():
            inner = radii > 0
            starts, ends = starts[inner], ends[inner]
            size = ends - starts
            ball = np.repeat(np.arange(len(starts)), size)
            place = np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)
            rows = order[place]
            child, distance = self._split(exact[rows], ball, reach)
            # Rows of one ball stay together, those of one smaller ball too, nearest to its centre first.
            rank = np.lexsort((distance, child, ball))
            order[place] = rows[rank]
            ball, child, distance = ball[rank], child[rank], distance[rank]
            heads = np.flatnonzero((np.diff(ball, prepend=-1) != 0) | (np.diff(child, prepend=-1) != 0))
            starts, ends = place[heads], place[np.append(heads[1:], len(place)) - 1] + 1
            radii = np.maximum.reduceat(distance, heads)
            self.levels.append((starts, ends, radii))
            reach /= 2
        self.order = order

    @staticmethod
    def _split(points: np.ndarray, ball: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's smaller ball, and its distance from the centre.

        In turn, each ball's first row without a place becomes a centre and takes all rows in reach.
        """
        child, distance = np.empty(len(points), np.int64), np.zeros(len(points))
        left, turn = np.arange(len(points)), 0
        while len(left):
            heads = np.flatnonzero(np.diff(ball[left], prepend=-1))
            centre = np.repeat(left[heads], np.diff(np.append(heads, len(left))))
            gap = np.sqrt(((points[left] - points[centre]) ** 2).sum(1))
            near = gap <= reach
            child[left[near]], distance[left[near]] = turn, gap[near]
            left, turn = left[~near], turn + 1
        return child, distance


def nearest(points: np.ndarray, levels: list, entries: np.ndarray) -> np.ndarray:
    """Each point's nearest entry, ties to the lower number; ``points`` stand in the order of their tree."""
    kind = np.float64 if max(np.abs(points).max(), np.abs(entries).max()) < 1 << 22 else np.int64
    # Of equal entries only the first can be nearest.
    distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
    entries = entries[distinct].astype(kind)
    norms = (entries**2).sum(1)
    out, open_ = np.empty(len(points), np.int64), np.ones(len(points), bool)
    for starts, ends, radii in levels:
        asked = open_[starts]
        starts, ends, radii = starts[asked], ends[asked], radii[asked]
        if not len(starts):
            continue
        centres = points[starts].astype(kind)
        squares = norms - 2 * (centres @ entries.T) + (centres**2).sum(1)[:, None]
        best = squares.argmin(1)
        sure = radii == 0
        if len(entries) == 1:
            sure[:] = True
        elif not sure.all():
            two = np.sqrt(np.partition(squares[~sure], 1, axis=1)[:, :2].astype(np.float64))
            sure[~sure] = two[:, 0] + 2 * radii[~sure] < two[:, 1] * (1 - 1e-9) - 1e-6
        size = (ends - starts)[sure]
        place = np.arange(size.sum()) + np.repeat(starts[sure] - np.cumsum(size) + size, size)
        out[place], open_[place] = np.repeat(distinct[best[sure]], size), False
    return out


_TREES = "points binary, orders binary, starts binary, ends binary, radii binary, balls array<int>"


def _tiles(vectors: DataFrame, parts: int) -> DataFrame:
    """Tiles of up to :data:`TILE` rows with one tree for each part: ``n``, ``rest`` and the trees as bytes."""
    kind = vectors.schema["rest"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), TILE):
                rows = batch.slice(first, TILE)
                n = len(rows)
                flat = rows.column("cells").flatten().to_numpy()
                cut = flat.reshape(n, parts, -1)
                trees = [CoverTree(cut[:, p]) for p in range(parts)]
                levels = [level for tree in trees for level in tree.levels]
                columns = [
                    np.concatenate([cut[t.order, p] for p, t in enumerate(trees)]).astype(np.int32),
                    np.concatenate([t.order for t in trees]).astype(np.int32),
                    np.concatenate([level[0] for level in levels]).astype(np.int32),
                    np.concatenate([level[1] for level in levels]).astype(np.int32),
                    np.concatenate([level[2] for level in levels]).astype(np.float64),
                ]
                # Balls on each level; a negative number marks the first level of a tree.
                balls = [-len(level[0]) if i == 0 else len(level[0]) for t in trees for i, level in enumerate(t.levels)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n]), pa.ListArray.from_arrays([0, n], rows.column("rest")),
                     *(pa.array([c.tobytes()]) for c in columns), pa.array([balls], pa.list_(pa.int32()))],
                    ["n", "rest", "points", "orders", "starts", "ends", "radii", "balls"],
                )

    return vectors.mapInArrow(build, f"n long, rest array<{kind}>, {_TREES}")


def _trees(row: dict, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Points in tree order, their rows in the tile, and the levels of each part's tree."""
    n = row["n"]
    points = np.frombuffer(row["points"], np.int32).reshape(parts, n, -1)
    orders = np.frombuffer(row["orders"], np.int32).reshape(parts, n)
    starts, ends = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("starts", "ends"))
    radii = np.frombuffer(row["radii"], np.float64)
    levels, at = [], 0
    for count in row["balls"]:
        if count < 0:
            levels.append([])
        to = at + abs(count)
        levels[-1].append((starts[at:to], ends[at:to], radii[at:to]))
        at = to
    return zip(points.astype(np.int64), orders, levels)


def _totals(tiles: DataFrame, books: np.ndarray) -> np.ndarray:
    """Component sums of the vectors nearest to each entry, and their number in the last place."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for p, (points, _, levels) in enumerate(_trees(row, parts)):
                    which = nearest(points, levels, books[p])
                    # Whole balls have one entry, so the runs between changes are few and cumulative sums add each up.
                    heads = np.flatnonzero(np.diff(which, prepend=-1))
                    sums = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points, axis=0)])
                    after = np.append(heads[1:], len(which))
                    np.add.at(total[p], which[heads], np.column_stack([sums[after] - sums[heads], after - heads]))
        flat = total.reshape(-1)
        some = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(flat[some])], ["cell", "total"])

    trees = tiles.select("n", "points", "orders", "starts", "ends", "radii", "balls")
    cells = trees.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(parts * entries * (width + 1), np.int64)
    out[cells["cell"].to_numpy(np.int64)] = cells["total"].to_numpy(np.int64)
    return out.reshape(parts, entries, width + 1)


def _usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows with usable vectors: integer components in ``cells``, the other columns in ``rest``."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))  # false for NaN and infinity too
    cells = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = df.where(F.coalesce(fits & (F.size(vector) > 0), F.lit(False)))
    return kept.select(cells.alias("cells"), F.struct(*[c for c in df.columns if c != vector]).alias("rest"))


def compress(
    df: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """``(coded, codebooks)``: the other columns of each usable row with its ``code`` and ``error``, and all entries.

    Codebooks start as the vectors with the smallest ``key``. In each round every
    entry becomes the mean, rounded down, of the parts nearest to it. ``code`` lists
    the nearest entries as two hexadecimal digits each (more if there are over 256),
    ``error`` is the squared distance to them. A column named like an output is replaced.
    """
    vectors = _usable(df.drop("code", "error"), vector)
    kind = vectors.schema["rest"].dataType

    def first_vectors() -> list[list[int]]:
        return [r.cells for r in vectors.orderBy(F.col(f"rest.{key}").asc_nulls_last(), "cells").select("cells").limit(entries).collect()]

    first = first_vectors()
    if not first:
        return vectors.select("rest.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    vectors = vectors.where(F.size("cells") == length)
    if any(len(cells) != length for cells in first):
        first = first_vectors()
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    tiles = stored(_tiles(vectors, parts))
    for _ in range(rounds):
        totals = _totals(tiles, books)
        count = totals[:, :, -1:]
        books = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books)
    digits = max(2, len(f"{books.shape[1] - 1:x}"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([f"{i:0{digits}x}" for i in range(books.shape[1])], object)
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names if c != "rest"}
                code, error = np.full(row["n"], "", object), np.zeros(row["n"], np.int64)
                for p, (points, order, levels) in enumerate(_trees(row, parts)):
                    which = nearest(points, levels, books[p])
                    there = np.argsort(order)
                    code = code + names[which[there]]
                    error += ((points - books[p][which]) ** 2).sum(1)[there]
                yield pa.RecordBatch.from_arrays([batch.column("rest")[i].values, pa.array(code, pa.string()), pa.array(error)], ["rest", "code", "error"])

    return tiles.mapInArrow(assign, f"rest {kind.simpleString()}, code string, error long").select("rest.*", "code", "error"), books


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of the ``embeddings`` table in four parts of 256 entries, with the summed error of each label."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress(vectors)
    coded = stored(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    joined = coded.join(by_label, coded["label"].eqNullSafe(by_label["_label"]))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
