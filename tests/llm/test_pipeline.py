"""The stages of the corpus pipeline, one after the other, on the odd tables."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary")
def test_stages_keep_columns_and_follow_each_other(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("_extra", docs_note())
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd))
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert corpus_pipeline.encode_tokens(spark, docs, odd).count() == counts[-1]
    empty = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary")
def test_stages_do_not_depend_on_how_rows_are_dealt(spark, sf001):
    """Columns named like those that stages work with come through unchanged."""
    names = ["_row", "_score", "spans", "bits"]
    file = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("*", *[f"doc_id * 7 AS {n}" for n in names])
    for name, stage in corpus_pipeline.STAGES[1:4]:
        rows = [sorted(map(tuple, stage(spark, docs, sf001).collect()), key=str) for docs in (file, file.repartition(7, "doc_id"))]
        assert rows[0] == rows[1], name
        assert len(rows[0]) > 500 and all(row[5:] == (row[0] * 7,) * len(names) for row in rows[0])


def docs_note():
    from pyspark.sql import functions as F

    return F.lit("note")
