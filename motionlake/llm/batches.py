"""How much text a Python worker is handed at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: A worker holds several copies of a batch, as bytes and as strings, so this is a small part of its memory.
TEXT_BATCH = "4m"


def hand_over_little(spark: SparkSession) -> None:
    """Let this session send texts to Python in batches of a few megabytes; a longer text is a batch of its own."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH)
