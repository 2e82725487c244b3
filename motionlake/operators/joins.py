"""Joins of the curation pipeline.

All joins are equi-joins on exact values; NULL keys never match. None of
them forces a broadcast of a data-sized side: the dimension sides
(customers, owners) grow with the data, so the strategy is left to adaptive
execution, which broadcasts a side only once its measured size is under the
threshold and otherwise sort-merges, splitting skewed partitions of hot
keys. A side that comes out of an aggregation would stop that splitting, and
so would a later step that relies on the join's partitioning. So keys are
compared as structs, which keeps the join's shuffles to itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def match_rows(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    where: Column | None = None,
) -> DataFrame:
    """Left rows once per matching right row, with the left columns only.

    This is an inner join, not a semi-join: a left row matching k right rows
    appears k times. Only the right key is carried into the join. Both sides
    reach the join as plain shuffles, so adaptive execution can broadcast the
    right side when it is small and otherwise split a hot left key's
    partition across tasks.
    """
    if where is not None:
        right = right.where(where)
    keys = right.select(F.col(right_key).alias("_key")).where(F.col("_key").isNotNull())
    left = left.where(F.col(left_key).isNotNull())
    joined = left.join(keys, _same_key(left, left_key, keys), "inner")
    return joined.select(*[joined[c] for c in left.columns])


def _same_key(left: DataFrame, left_key: str, keys: DataFrame) -> Column:
    """Equal keys, compared as structs: an aggregation after the join then shuffles anew, so hot keys can be split.

    Otherwise it would take over the join's partitioning, with all rows of a key in one task.
    """
    return F.struct(left[left_key]) == F.struct(keys["_key"])


def keep_matching(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, *, dedupe_right: bool = False
) -> DataFrame:
    """Left rows that have at least one match, each kept once (a semi-join).

    By default the right keys go into the join as they are, so adaptive
    execution can split a hot left key. When the right side is the large one
    (``dedupe_right``), its keys are de-duplicated first by a partial
    aggregation before the shuffle, so a hot right key costs one row.
    """
    keys = right.select(F.col(right_key).alias("_key")).where(F.col("_key").isNotNull())
    if dedupe_right:
        keys = keys.distinct()
    left = left.where(F.col(left_key).isNotNull())
    return left.join(keys, _same_key(left, left_key, keys), "left_semi")


def drop_matching(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows with a non-NULL key that matches nothing on the right (an anti-join)."""
    keys = right.select(F.col(right_key).alias("_key")).where(F.col("_key").isNotNull())
    left = left.where(F.col(left_key).isNotNull())
    return left.join(keys, _same_key(left, left_key, keys), "left_anti")


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a large table to a side that comes out of an aggregation, so that hot keys can be split.

    Adaptive execution splits a skewed partition only where both inputs
    reach the join through shuffles made for that join, and only where no
    later step relies on the join's partitioning. An aggregation by the key
    would pass its own partitioning on, and a later aggregation would reuse
    the join's. Comparing the keys as one struct keeps these shuffles apart:
    both sides are dealt out for the join alone, and a later aggregation
    combines its rows before it shuffles them. NULL keys never match.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` with
    ``big`` on the left. Columns are those of ``big``, then the others of
    ``small``.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    other = small.where(present).select(
        F.struct(*keys).alias("_small_key"), *[c for c in small.columns if c not in keys]
    )
    if how in ("inner", "left_semi"):
        big = big.where(present)
    return big.join(other, F.struct(*[big[k] for k in keys]) == other["_small_key"], how).drop("_small_key")


def enrich(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Facts joined to every matching dimension row by ``key``, one key column kept."""
    out = facts.join(dimension, key, "inner")
    order = [c for c in facts.columns] + [c for c in dimension.columns if c != key]
    return out.select(*order)


def filter_rows(df: DataFrame, fn: Callable[[dict], bool]) -> DataFrame:
    """Keep the rows for which a Python function of the whole row is true.

    This is the user-code hook. It runs as an Arrow-batched Python UDF and
    cannot be pushed into a scan, so the pipeline's own stages use Column
    predicates instead.
    """
    columns = df.columns

    def keep(row) -> bool:
        return bool(fn(row.asDict() if hasattr(row, "asDict") else dict(zip(columns, row))))

    test = F.udf(keep, T.BooleanType(), useArrow=True)
    return df.where(test(F.struct(*[F.col(c) for c in columns])))
