"""SimHash fingerprints and near-duplicate groups within two differing bits.

Each text's word shingles vote on 64 bits. Fingerprints are linked with
deletion-variant signatures: a fingerprint is cut into two halves, and when
two fingerprints differ in at most two bits, one half differs in at most one.
So every half is indexed as it is and once with each of its bits blanked; an
equal index key makes fingerprints candidates. Candidates that share a key
repeat this on the rest of the fingerprint with the bits still allowed, are
joined to one representative of each final key, and that link is verified by
counting differing bits. The work for a group of n near copies grows with n,
not with its pairs, and no link between groups is lost, since all holders of a
final key lie within two bits of each other.

Equal fingerprints count once in all of this, however many documents have them.

A null or empty text has no shingles and fingerprint 0. A null ``doc_id`` is
kept; it names a group only if every id in the group is null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.batches import hand_over_little
from motionlake.operators.components import connected_components
from motionlake.scratch import stored, written

MAX_BITS = 2
#: Shingles whose hashes are held together.
AT_ONCE = 1 << 13


def text_fingerprint(text: str | None, words: int) -> int:
    """Majority vote of the shingles' XXH64 hashes on each bit, as a signed 64-bit number."""
    from xxhash import xxh64_intdigest

    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    votes = np.zeros(64, dtype=np.int64)
    for first in range(0, n, AT_ONCE):
        last = min(first + AT_ONCE, n)
        shingles = (b" ".join(tokens[i : i + words]) for i in range(first, last))
        hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), "<u8", last - first)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text: str = "text", into: str = "bits", words: int = 3) -> DataFrame:
    """``df`` with the SimHash of each whole text's ``words``-word shingles as a long."""

    hand_over_little(df.sparkSession)

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        # One text at a time leaves the Arrow batch; together they would take several times its size.
        return pa.array([text_fingerprint(text.as_py(), words) for text in texts], pa.int64())

    return df.withColumn(into, of(F.col(text)))


def _blank(bits: str, *positions: str) -> str:
    return " & ".join([bits, *(f"~shiftleft(1L, {p})" for p in positions)])


#: Index keys of both halves: the half itself (blank -1), and with each bit blanked.
_HALVES = f"""explode(flatten(transform(array(0, 32), low -> transform(sequence(-1, 31), i ->
    struct(low, IF(i < 0, -1, low + i) AS blank,
           IF(i < 0, bits, {_blank('bits', '(low + i)')}) & shiftleft(4294967295L, low) AS rest)))))"""

#: Final keys of a candidate: its other half with one more bit blanked, or with two if its own half is shared whole.
_FINAL = f"""explode(IF(blank >= 0,
    transform(sequence(32 - low, 63 - low), j -> struct(blank AS p, j AS q, {_blank('bits', 'blank', 'j')} AS rest)),
    flatten(transform(sequence(32 - low, 62 - low), i -> transform(sequence(i + 1, 63 - low), j ->
        struct(i AS p, j AS q, {_blank('bits', 'i', 'j')} AS rest))))))"""


def links(distinct_bits: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within two bits, directly or through others.

    ``distinct_bits`` holds each fingerprint once, in the long column ``bits``.
    """
    # Each fingerprint becomes 66 rows, so the small table is dealt out to all tasks first.
    tasks = int(distinct_bits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = distinct_bits.repartition(tasks, "bits").select("bits", F.expr(_HALVES).alias("key")).select("bits", "key.*")
    key = ["low", "blank", "rest"]
    # Under a blanked bit only holders of both its values are new to each other.
    own_bit: Column = F.expr("IF(blank < 0, bits, bits & shiftleft(1L, greatest(blank, 0)))")
    # Exploded rows look as few to the planner as before, so no join below may choose to broadcast them.
    shared = stored(
        index.groupBy(*key).agg(F.min(own_bit).alias("lo"), F.max(own_bit).alias("hi")).where("lo <> hi").select(*key)
    )
    holders = written(index.join(shared, key, "left_semi").select("bits", "low", "blank"))
    candidates = holders.select("bits", F.expr(_FINAL).alias("final")).select("bits", "final.*")
    final = ["p", "q", "rest"]
    heads = stored(
        candidates.groupBy(*final).agg(F.min("bits").alias("a"), F.max("bits").alias("hi")).where("a <> hi").drop("hi")
    )
    return (
        candidates.hint("merge").join(heads, final)
        .where((F.col("a") != F.col("bits")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("bits"))) <= MAX_BITS))
        .select("a", F.col("bits").alias("b"))
        .distinct()
    )


def components_of(marked: DataFrame) -> DataFrame:
    """``(bits, component)`` for each fingerprint in ``marked``; linked ones share a component."""
    known = written(marked.select("bits").distinct())
    groups = connected_components(links(known)).withColumnRenamed("node", "bits")
    return written(known.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits")))


def near_duplicate_groups(documents: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row; groups are named by their smallest ``doc_id``."""
    marked = written(fingerprints(documents.select("doc_id", "text"), words=words).select("doc_id", "bits"))
    owners = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    grouped = written(owners.join(components_of(marked), "bits"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(grouped.join(names, "component").select("bits", "component_id"))
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Three-word SimHash groups of the ``documents`` table, fingerprints in hexadecimal."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
