"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed left to right into the shortest phrases not met before in it
(LZ78). Texts that a compressor would find alike share many phrases, so the
resemblance of the phrase sets stands for compression distance. Each phrase is
hashed once; the hashes fall into ``BINS`` equal ranges and the least of each
range forms the signature. The share of equal minima estimates the Jaccard
resemblance of the phrase sets.

A null or empty text has no phrases; its signature equals that of every other
empty text (likeness 1) and shares nothing with any other (likeness 0).
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 128
_EMPTY = 0xFFFF
_STARTS = (np.arange(BINS, dtype=np.uint64) << np.uint64(32)) // np.uint64(BINS)


def parse(data: bytes, known: Iterable[bytes] = (), start: int = 0) -> list[bytes]:
    """The phrases of ``data`` in order; ``known`` are those already parsed from before ``start``."""
    phrases = [*known]
    seen = set(phrases)
    end, n = start + 1, len(data)
    while end <= n:
        phrase = data[start:end]
        if phrase not in seen:
            seen.add(phrase)
            phrases.append(phrase)
            start = end
        end += 1
    return phrases


def signature(phrases: list[bytes]) -> np.ndarray:
    """The least hash of each bin, 16 bits each."""
    hashes = np.fromiter(map(crc32, phrases), dtype=np.uint64, count=len(phrases))
    hashes = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = np.sort(hashes >> np.uint64(32))
    first = np.searchsorted(hashes, _STARTS)
    least = np.append(hashes, np.uint64(1 << 33))[first]
    filled = (least * np.uint64(BINS)) >> np.uint64(32) == np.arange(BINS, dtype=np.uint64)
    return np.where(filled, np.minimum(least & np.uint64(0xFFFF), _EMPTY - 1), _EMPTY).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal minima among the bins that either signature fills; 1 for two empty texts."""
    used = (a != _EMPTY) | (b != _EMPTY)
    return float((a == b)[used].mean()) if used.any() else 1.0


def _text(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def fingerprint(df: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``df`` with the signature of each whole text as hexadecimal digits."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_text(signature(parse((t or "").encode()))) for t in texts], dtype=object)

    return df.withColumn(into, of(F.col(text)))


def in_order(df: DataFrame, key: str, tie: str) -> DataFrame:
    """Deal rows into key ranges, each sorted by falling ``key`` and followed by the row that comes after it.

    Adds ``range`` and ``guest``; guest rows belong to a later range and only
    show what follows the last own row. After the very last row comes the very
    first. Rows with equal key and tie must be alike. Only the range limits
    and the first row's key of each range reach the driver.
    """
    spark = df.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = sorted(set(df.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    range_of = F.size(F.filter(F.array(*map(F.lit, limits)).cast("array<double>"), lambda x: x <= F.col(key)))
    dealt = df.withColumn("range", range_of if limits else F.lit(0))
    heads = {r["range"]: r["head"] for r in dealt.groupBy("range").agg(F.max(F.struct(key, tie)).alias("head")).collect()}
    used = sorted(heads)
    #: The first row of a range follows the last row of the next higher range; the highest one's follows the lowest's.
    visits = [(own, used[(i + 1) % len(used)], *heads[own]) for i, own in enumerate(used)]
    guests = spark.createDataFrame(visits, "range int, visited int, head_key long, head_tie long")
    heads_too = dealt.join(F.broadcast(guests), "range")
    first = heads_too.where((F.col(key) == F.col("head_key")) & (F.col(tie) == F.col("head_tie")))
    guest_rows = first.withColumn("range", F.col("visited")).withColumn("guest", F.lit(True)).select(*dealt.columns, "guest")
    return (
        dealt.withColumn("guest", F.lit(False))
        .unionByName(guest_rows)
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.col(key).desc(), F.col(tie).desc())
    )


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each own document, as soon as the document after it is known."""
    import hashlib

    held = None
    for batch in batches:
        rows = []
        for doc_id, text, span, guest in zip(batch["doc_id"], batch["text"], batch["range"], batch["guest"]):
            if guest and (held is None or held[0] != span):
                continue
            data = text.encode()
            phrases = parse(data)
            own = signature(phrases)
            if held is not None and held[0] == span:
                _, before, before_text, before_phrases, before_own = held
                edited_text = splice(before_text, text)
                edited = edited_text.encode()
                same = len(before_text[: len(before_text) - len(before_text) // 2].encode())
                ends = [*accumulate(map(len, before_phrases))]
                kept = bisect_right(ends, same)
                edited_own = signature(parse(edited, before_phrases[:kept], ends[kept - 1] if kept else 0))
                rows.append((
                    before, len(before_text), hashlib.sha256(edited).hexdigest(), _text(before_own), _text(edited_own),
                    likeness(before_own, edited_own), likeness(before_own, own),
                ))
            held = None if guest else (span, doc_id, text, phrases, own)
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in EDITS.split(", ")])


EDITS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def likeness_to_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited form and the document after it, and compare them.

    Documents are taken by falling ``doc_id``, null last, rows of one id by a
    hash of their text. The edited text ends with the start of the next
    document instead of its own last half.
    """
    rows = documents.select(
        F.coalesce("doc_id", F.lit(-sys.maxsize - 1)).alias("_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("_tie", F.xxhash64("text"))
    ordered = in_order(rows, "_id", "_tie").withColumnRenamed("_id", "doc_id").drop("_tie")
    return ordered.mapInPandas(_compare, EDITS).withColumn(
        "doc_id", F.when(F.col("doc_id") > -sys.maxsize - 1, F.col("doc_id"))
    )


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Phrase fingerprints of the ``documents`` table, held against edited and neighbouring texts."""
    return likeness_to_edits(spark.read.parquet(f"{tables}/documents.parquet"))
