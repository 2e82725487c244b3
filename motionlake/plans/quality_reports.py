"""Data-quality profiles of the three landing feeds: NULLs per column and exact repeats.

Each table is profiled in one pass: one aggregate row per table (row count
and NULL count per column, or row count and distinct-row count), turned into
long form afterwards. No step collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.sources.tables import landing_feeds

LANDING_TABLE_NAMES = ("customer_landing", "accelerometer_landing", "step_trainer_landing")


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    feeds = landing_feeds(spark, root)
    return dict(zip(LANDING_TABLE_NAMES, (feeds.customers, feeds.readings, feeds.steps)))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, rows, nulls)`` for every column of every table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.coalesce(F.sum(F.col(f"`{c}`").isNull().cast("long")), F.lit(0)).alias(c) for c in df.columns
        ]
        long = df.agg(*aggs).unpivot(["_rows"], df.columns, "column_name", "nulls")
        parts.append(
            long.select(F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("rows"), "nulls")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repeat_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows, distinct_rows)``; rows are equal when every column is (NULL equal to NULL)."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def landing_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs for every column of the three landing feeds."""
    return null_profile(_tables(spark, root))


def duplicate_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in each landing feed."""
    return repeat_profile(_tables(spark, root))


# Reference SQL (DuckDB dialect) over views named after the landing tables.

_COLUMNS = {
    "customer_landing": [
        "customerName", "email", "phone", "birthDay", "serialNumber", "registrationDate", "lastUpdateDate",
        "shareWithResearchAsOfDate", "shareWithPublicAsOfDate",
    ],
    "accelerometer_landing": ["user", "timeStamp", "x", "y", "z"],
    "step_trainer_landing": ["sensorReadingTime", "serialNumber", "distanceFromObject"],
}

LANDING_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
    f'count(*) - count("{column}") AS nulls FROM {table}'
    for table, columns in _COLUMNS.items()
    for column in columns
)

DUPLICATE_READING_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS distinct_rows"
    for table in _COLUMNS
)
