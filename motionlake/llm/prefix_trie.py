"""The trie of conversation openings: which conversations start alike, and how much text they share.

Each distinct sequence of first turns is a node, named by its depth and its
smallest member. The root stands for no turns and has every conversation as a
member. Totals over subtrees are gathered in bands of fixed height: a node adds
its values only to its ancestors within its band. The completed totals of the
nodes on band borders are found before, on the much smaller tree of these
borders, in the same way. So a trie of depth d takes log(d) rounds, and no node
ever meets more ancestors than a band is high.

A turn is known by a 128-bit digest of role and text, and a prefix by the
combination of the digests of its turns and their places. These combine in any
order, so that long conversations can be spread over many tasks. Texts are read
once and never shuffled.

A null role or text is empty. Turns go by ``turn``, null first; equal ones by
their digest. Repeated turns are turns of their own. Rows without a ``conv_id``
belong to no conversation. Without conversations there are no nodes. Columns
other than the four named are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlake.operators.joins import join_splitting_hot_keys
from motionlake.scratch import stored

#: Turns in a band.
HEIGHT = 32
#: Turns are numbered in stretches of this length.
STRETCH = 1024
#: Conversation ids whose decimals are joined into one text.
IDS_AT_ONCE = 4096

NODE = ["a", "b"]


def numbered(turns: DataFrame, then_by: list[str]) -> DataFrame:
    """``turns`` with each turn's place in its conversation as ``depth``, from 1.

    Long conversations are numbered in stretches, so no task sorts a whole one.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 60)))
    rows = turns.withColumn("_stretch", stretch)
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(F.col("turn").asc_nulls_first(), *then_by)
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "_stretch").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("conv_id", "_stretch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_place", F.row_number().over(inside)).join(before, ["conv_id", "_stretch"])
    return placed.select(*turns.columns, (F.col("_before") + F.col("_place")).alias("depth"))


def _band(depth: str, height: int) -> Column:
    """Bands end with the depths that are multiples of the height; the root is a band of its own."""
    return F.floor((F.col(depth) - 1) / height)


def _prefixes(turns: DataFrame, members: DataFrame, height: int) -> DataFrame:
    """One row for each conversation and depth, 0 included.

    ``a`` and ``b`` name the node, ``up_a`` and ``up_b`` its parent; ``bytes`` is the size of its last text.
    """
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    read = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    known = numbered(read.select("conv_id", "turn", F.octet_length("text").cast("long").alias("bytes"), digest.alias("said")), ["said"])
    known = known.select(
        "conv_id", "depth", "bytes", _band("depth", height).alias("band"),
        F.xxhash64("depth", "said").alias("own_a"), F.xxhash64("said", "depth").alias("own_b"),
    )
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    whole = known.groupBy("conv_id", "band").agg(*[F.bit_xor(f"own_{k}").alias(k) for k in NODE])
    before = whole.select("conv_id", "band", *[F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in NODE])
    inside = known.select("*", *[F.bit_xor(f"own_{k}").over(so_far).alias(f"in_{k}") for k in NODE])
    deep = inside.join(before, ["conv_id", "band"]).select(
        "conv_id", "depth", "bytes", *[F.col(f"in_{k}").bitwiseXOR(F.col(f"before_{k}")).alias(k) for k in NODE], "own_a", "own_b"
    )
    deep = deep.select("conv_id", "depth", "bytes", *NODE, *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in NODE])
    zero = F.lit(0).cast("long")
    everyone = read.select("conv_id").unionByName(members.select("conv_id").where("conv_id IS NOT NULL")).distinct()
    root = everyone.select("conv_id", zero.alias("depth"), zero.alias("bytes"), *[zero.alias(c) for c in (*NODE, "up_a", "up_b")])
    return deep.unionByName(root)


def subtree_sums(nodes: DataFrame, prefixes: DataFrame, deepest: int, height: int, values: list[str]) -> DataFrame:
    """``a``, ``b`` and the sum of each value over the node and all below it.

    ``nodes`` has ``a``, ``b``, ``depth``, a member as ``conv_id`` and the values; ``prefixes``
    has the node of each ``conv_id`` and ``depth``.
    """
    if deepest == 0:
        return nodes.select(*NODE, *values)
    sums = [F.sum(v).alias(v) for v in values]
    # Each node adds to the border above its band. These sums are the values of the tree of borders.
    border = prefixes.where(F.col("depth") % height == 0).select("conv_id", (F.col("depth") / height).cast("long").alias("depth"), *NODE)
    below = nodes.where("depth > 0").select("conv_id", _band("depth", height).alias("depth"), *values)
    borders = below.join(border, ["conv_id", "depth"]).groupBy(*NODE, "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    under = subtree_sums(borders, border, (deepest - 1) // height, height, values)
    under = under.select(*NODE, *[F.col(v).alias(f"under_{v}") for v in values])
    complete = nodes.join(under, NODE, "left").select(
        "conv_id", F.col("depth").alias("from"), _band("depth", height).alias("band"),
        *[(F.col(v) + F.coalesce(f"under_{v}", F.lit(0))).alias(v) for v in values],
    )
    above = prefixes.select("conv_id", "depth", _band("depth", height).alias("band"), *NODE)
    return complete.join(above, ["conv_id", "band"]).where("depth <= from").groupBy(*NODE).agg(*sums)


def _ends(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node: decimal, ascending, joined by commas."""
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("node")).select("conv_id", "node.*")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = last.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, text in batch.itertuples(index=False):
                if key == node:
                    running.update(b"," + text.encode())
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return ordered.select(*NODE, "ids").mapInPandas(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``members`` names conversations (``conv_id``) that count even if they have no turns.

    * ``conv_id``, ``depth``: smallest member and number of turns; ``parent_conv_id``: the parent's smallest member;
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, and childless nodes in the subtree;
    * ``saved_tokens``: bytes that needn't be stored or processed again when members share the texts of the subtree;
    * ``ends_sha256``: digest of the ids of the members that end here.
    """
    prefixes = stored(_prefixes(turns, turns if members is None else members, height))
    nodes = stored(
        prefixes.groupBy(*NODE, "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            *[F.min(c).alias(c) for c in ("bytes", "up_a", "up_b")],
        )
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    valued = counted.select(
        *NODE, "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    )
    sums = subtree_sums(valued, prefixes, deepest, height, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    below_root = join_splitting_hot_keys(counted.where("depth > 0"), parents, ["up_a", "up_b"])
    root = counted.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    nothing = hashlib.sha256(b"").hexdigest()
    return (
        below_root.unionByName(root).join(sums, NODE).join(_ends(prefixes), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
        )
    )
