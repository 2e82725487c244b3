"""Readers for the landing feeds and delivered lines, and the sinks.

``read_landing`` reads one feed stored as a typed table (Parquet) under a
root folder, ``<root>/<name>.parquet``. ``read_json`` reads JSON Lines files
in one of three ways: with a declared schema (bad lines become all-NULL
rows), without a schema (fields inferred, undeclared ones kept), or
skipping lines that are not JSON objects.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlake.schemas import ACCELEROMETER, CUSTOMER, LANDING_LINES, STEP_TRAINER
from motionlake.sources.json_lines import read_lines_declared, read_lines_skip_malformed


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order and types; fail on a missing one.

    Checking names matters: ``user`` is also a SQL function, so a missing
    ``user`` column would otherwise resolve to the session's user name.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}; has {df.columns}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_landing(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(read_parquet(spark, f"{root.rstrip('/')}/{name}.parquet"), schema)


@dataclass(frozen=True)
class Feeds:
    """The three landing feeds, each with its declared schema."""

    customers: DataFrame
    readings: DataFrame
    steps: DataFrame


#: Readings unfold to some ten times their size in files and shuffles, so tasks are planned smaller than by default.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

#: Shuffles start with as many partitions as the input has pieces of this many bytes; adaptive execution merges small ones.
PARTITION_INPUT = 2 << 20
#: More partitions than this cost more to keep track of than they save.
MOST_PARTITIONS = 20_000
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PLANNED = "motionlake.planned.partitions"


def plan_small_tasks(spark: SparkSession, *inputs: DataFrame) -> None:
    """Let this session read and join readings in small tasks, however large ``inputs`` are.

    Adaptive execution can merge the partitions of a shuffle, but an aggregation or a
    sort never gets less than a whole one. So their number must grow with the input.
    Settings that the session already has stay.
    """
    for name, value in SMALL_TASKS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    planned = spark.conf.get(_PLANNED, None)
    if spark.conf.get(_PARTITIONS, None) == planned:
        size = sum(int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) for df in inputs)
        least = int(planned or spark.conf.get("spark.sql.shuffle.partitions"))
        parts = max(least, min(size // PARTITION_INPUT, MOST_PARTITIONS))
        if parts > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(_PARTITIONS, str(parts))
            spark.conf.set(_PLANNED, str(parts))


def landing_feeds(spark: SparkSession, root: str) -> Feeds:
    feeds = Feeds(
        customers=read_landing(spark, root, "customer_landing", CUSTOMER),
        readings=read_landing(spark, root, "accelerometer_landing", ACCELEROMETER),
        steps=read_landing(spark, root, "step_trainer_landing", STEP_TRAINER),
    )
    plan_small_tasks(spark, feeds.customers, feeds.readings, feeds.steps)
    return feeds


def landing_lines(spark: SparkSession, root: str, *tables: str) -> DataFrame:
    """Delivered lines, of ``landing_lines`` unless other tables of lines are named."""
    lines = [read_landing(spark, root, table, LANDING_LINES) for table in tables or ("landing_lines",)]
    return reduce(DataFrame.unionByName, lines)


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    *,
    skip_malformed: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read JSON Lines.

    * ``schema`` given: missing or mistyped fields become NULL (a number in a
      string field too), extra fields vanish, a broken line becomes an
      all-NULL row. With ``multiline`` Spark's own, laxer typing applies.
    * ``skip_malformed``: lines that are not JSON objects yield nothing; the
      fields are typed strictly by exact key.
    * no schema: fields are inferred and undeclared ones are kept.
    """
    if skip_malformed:
        if schema is None:
            raise ValueError("skip_malformed needs a declared schema")
        return read_lines_skip_malformed(spark.read.text(path), schema, line_col="value")
    if schema is not None and not multiline:
        return read_lines_declared(spark.read.text(path), schema, line_col="value")
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "PERMISSIVE")
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """JSON Lines; NULL fields are written explicitly so all-NULL columns survive."""
    writer = df.write.mode(mode).option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Create or replace a managed table."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
