"""Near-duplicate groups of embeddings by a subspace pigeonhole join.

Two unit vectors with cosine at least ``c`` lie within squared distance
``2 - 2c``. Rotated and cut into blocks of equal width, at least one block then
differs by no more than its proportional share of that. Each block is
range-joined on its own: vectors fall into bands of its first coordinate as wide
as the block's radius, so partners lie in the same band or the next, and only
pairs within the block's radius are checked in full, in double precision. Every
pair within the limit is found, whatever the rotation.

Large bands are dealt over tiles of bounded size that each see all rows asking
for the band. Equal vectors of a label are compared once and counted as often
as they occur.

Only vectors with equal labels are compared. A null label, a null or zero
vector, or one with a null or non-finite component links with nothing and is
its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.operators.components import connected_components
from motionlake.scratch import stored

LEAST_COSINE = 0.93
BLOCKS = 4
TILE_ROWS = 4096
_ASKED_AT_ONCE = 512


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors turned by a fixed random rotation."""
    width = vectors.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ turn


def block_edges(width: int) -> np.ndarray:
    blocks = min(BLOCKS, width)
    return np.arange(blocks + 1) * width // blocks


def radii(width: int, least_cosine: float) -> np.ndarray:
    """Each block's radius for its share of the squared distance, a little widened against rounding."""
    return np.sqrt((2 - 2 * least_cosine) * np.diff(block_edges(width)) / width) + 1e-6


def _compare(least_cosine: float):
    """Range join of the sorted rows of each tile: indexed rows come first, then those that ask."""

    def pairs(own: list, asking: pd.DataFrame) -> pd.DataFrame:
        index, ids, parts = own
        vectors = np.array(asking["vector"].tolist(), dtype=np.float64)
        block = int(asking["block"].iloc[0])
        low, high = block_edges(vectors.shape[1])[block : block + 2]
        asked = rotated(vectors)[:, low:high]
        near = (asked**2).sum(1)[:, None] + (parts**2).sum(1)[None] - 2 * asked @ parts.T
        a, b = np.nonzero(near <= radii(vectors.shape[1], least_cosine)[block] ** 2)
        first, second = asking["id"].to_numpy()[a], ids[b]
        new = (first < second) | asking["next"].to_numpy()[a]
        a, b, first, second = a[new], b[new], first[new], second[new]
        norms = np.linalg.norm(vectors, axis=1)[a] * np.linalg.norm(index, axis=1)[b]
        linked = np.einsum("ij,ij->i", vectors[a], index[b]) / norms >= least_cosine
        return pd.DataFrame({"a": np.minimum(first, second)[linked], "b": np.maximum(first, second)[linked]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, held, own = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(["cell", "tile"], sort=False):
                if key != tile:
                    tile, held, own = key, [], None
                indexed = rows[~rows["asks"]]
                if len(indexed):
                    held.append(indexed)
                asking = rows[rows["asks"]]
                if held and len(asking):
                    if own is None:
                        both = pd.concat(held)
                        vectors = np.array(both["vector"].tolist(), dtype=np.float64)
                        block = int(both["block"].iloc[0])
                        low, high = block_edges(vectors.shape[1])[block : block + 2]
                        own = [vectors, both["id"].to_numpy(), rotated(vectors)[:, low:high]]
                    for start in range(0, len(asking), _ASKED_AT_ONCE):
                        yield pairs(own, asking.iloc[start : start + _ASKED_AT_ONCE])

    return compare


def links(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(a, b)``, a < b, for all pairs of equal label within the limit.

    ``vectors`` has a unique ``id``, ``label`` and ``vector``, an array of finite numbers that aren't all zero.
    """

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].map(len)):
                turned = rotated(np.array(rows["vector"].tolist(), dtype=np.float64))
                for block, (start, radius) in enumerate(zip(block_edges(width), radii(width, least_cosine))):
                    band = np.floor(turned[:, start] / radius).astype(np.int64)
                    yield rows.assign(width=width, block=block, band=band)

    banded = stored(vectors.select("id", "label", "vector").mapInPandas(
        bands, f"id long, label {vectors.schema['label'].dataType.simpleString()}, vector array<double>, width int, block int, band long"))
    cell = ["label", "width", "block", "band"]
    tiles = stored(banded.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles")))
    tiles = tiles.withColumn("cell", F.struct(*cell).cast("string"))
    indexed = banded.join(tiles, cell).select(
        "cell", F.pmod(F.xxhash64("id"), "tiles").cast("int").alias("tile"), F.lit(False).alias("asks"), F.lit(False).alias("next"), "id", "block", "vector"
    )
    asking = banded.withColumn("next", F.explode(F.array(F.lit(False), F.lit(True))))
    asking = asking.withColumn("band", F.col("band") + F.col("next").cast("int")).join(tiles, cell).select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), F.lit(True).alias("asks"), "next", "id", "block", "vector"
    )
    dealt = indexed.unionByName(asking).repartition("cell", "tile").sortWithinPartitions("cell", "tile", "asks")
    return dealt.mapInPandas(_compare(least_cosine), "a long, b long").distinct()


def near_duplicate_groups(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings (vec_id, embedding, label)``."""
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = stored(rows.withColumn("usable", usable).withColumn("row", F.monotonically_increasing_id()))
    same = ["label", "vector"]
    kinds = stored(rows.where("usable").groupBy(*same).agg(F.min("row").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least")))
    found = stored(links(kinds, least_cosine))
    both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(kinds.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    groups = connected_components(found)
    named = kinds.join(groups, kinds["id"] == groups["node"], "left").withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = named.join(least, "component").join(others, F.col("id") == F.col("a"), "left")
    linked = stored(linked.select(*same, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id"))
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    grouped = rows.where("usable").join(linked, same).select("vec_id", "n_links", "component_id").unionByName(alone)
    return grouped.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))
