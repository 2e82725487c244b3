"""Prepare a training corpus: reject toxic texts, drop near copies, cut repeats, mix sources, encode.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. ``tables`` is
the folder of the ``labels`` table, which the first stage learns from. All
stages but the last return the columns of ``docs``, in which ``n_chars`` follows
changes of the text. Stages accept null fields, repeated rows and empty tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm import byte_bpe, mixing, repeats, simhash, toxicity
from motionlake.llm.batches import hand_over_little
from motionlake.llm.bit_maps import split_by_keys
from motionlake.scratch import stored


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prepared(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a stage on small batches of text, with further columns handed past it as one.

    So their names can't clash with those that the stage works with.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        hand_over_little(spark)
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, tables)
        own = [c for c in docs.columns if c in COLUMNS]
        packed = docs.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others"))
        out = stage(spark, packed, tables)
        if "_others" not in out.columns:  # the last stage has columns of its own
            return out
        return out.select(*[F.col(f"_others.`{c}`") if c in others else c for c in docs.columns])

    return run_stage


@prepared
def reject_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.score(docs, model, into="_score").where("_score < 0.5").select(*docs.columns)


@prepared
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each SimHash group: the one with the group's smallest ``doc_id``.

    Rows that repeat this id count as copies too; of a group without any id one row stays.
    """
    # Written once: a second count of the rows could number them otherwise.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    marked = stored(simhash.fingerprints(rows.select("_row", "doc_id", "text")).select("_row", "doc_id", "bits"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = marked.join(simhash.components_of(marked), "bits").groupBy("component").agg(F.min(order).alias("first"))
    copies = stored(marked.select("_row").join(first.select("first._row"), "_row", "left_anti"))
    # Only texts that may be copies are shuffled to be compared with them.
    suspects, others = split_by_keys(rows, copies, ["_row"])
    return others.unionByName(suspects.join(copies, "_row", "left_anti")).select(*docs.columns)


@prepared
def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without the long strings that stand earlier; documents left without text go.

    A character that is cut in two is dropped. Texts that lose nothing stay as they are, null and empty ones too.
    """
    cut, touched = repeats.removed_spans(docs), F.col("spans").isNotNull()
    rest = F.when(touched, repeats.kept_text("text", "spans")).otherwise(F.col("text"))
    left = cut.withColumn("text", rest).where(~touched | (F.length("text") > 0))
    return left.withColumn("n_chars", F.when(touched, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


@prepared
def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix takes it; the last turn of one document a source may end early."""
    return mixing.repeat_as_taken(docs)


@prepared
def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(docs, ranks).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash near-dedup", drop_near_copies),
    ("long repeats", cut_repeats),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order on the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables))
    return docs
