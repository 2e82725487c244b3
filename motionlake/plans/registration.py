"""Registering delivered landing folders as named, typed tables, and ad hoc SQL over the lake."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from motionlake.lake import Lake
from motionlake.plans.curation import publish_stages, register_landing_files
from motionlake.schemas import FEEDS

COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)

# Properties recorded on each raw landing table.
LANDING_PROPERTIES = {"format": "json-lines", "malformed": "skip", "has_encrypted_data": "false"}


def register_landing_tables(lake: Lake, folders: Mapping[str, str]) -> DataFrame:
    """Register each feed's folder of JSON Lines files as its landing table.

    ``folders`` maps a feed name (``customer``, ``accelerometer``,
    ``step_trainer``) to a folder. Each becomes a raw text table plus a typed
    view that keeps only lines that are JSON objects (see
    :meth:`Lake.register_landing`). Registration is a no-op for names that
    exist. Returns the row count of each registered table.
    """
    names = []
    for feed, path in folders.items():
        table, schema = FEEDS[feed]
        lake.register_landing(table, schema, path, LANDING_PROPERTIES)
        names.append(table)
    counted = None
    for name in names:
        one = lake.table(name).selectExpr(f"'{name}' AS table_name")
        counted = one if counted is None else counted.unionByName(one)
    rows = {r["table_name"]: r["count"] for r in counted.groupBy("table_name").count().collect()}
    return lake.spark.createDataFrame([(n, rows.get(n, 0)) for n in names], COUNTS_SCHEMA)


# A day-by-day funnel from landing to training rows, the kind of query
# analysts run against the catalog once the zones are published.
DAILY_FUNNEL_SQL = """
WITH landing AS (
  SELECT date_from_unix_date(CAST(floor(timeStamp / 86400000) AS INT)) AS day, count(*) AS landing_readings
  FROM {accelerometer_landing} WHERE timeStamp IS NOT NULL GROUP BY 1),
trusted AS (
  SELECT date_from_unix_date(CAST(floor(timeStamp / 86400000) AS INT)) AS day, count(*) AS trusted_readings,
         count(DISTINCT user) AS trusted_users
  FROM {accelerometer_trusted} WHERE timeStamp IS NOT NULL GROUP BY 1),
training AS (
  SELECT date_from_unix_date(CAST(floor(sensorReadingTime / 86400000) AS INT)) AS day, count(*) AS training_rows,
         count(DISTINCT serialNumber) AS training_devices
  FROM {machine_learning_curated} GROUP BY 1)
SELECT l.day, l.landing_readings, coalesce(t.trusted_readings, 0) AS trusted_readings,
       coalesce(t.trusted_users, 0) AS trusted_users, coalesce(m.training_rows, 0) AS training_rows,
       coalesce(m.training_devices, 0) AS training_devices
FROM landing l LEFT JOIN trusted t USING (day) LEFT JOIN training m USING (day)
"""


def landing_sql_query(spark: SparkSession, root: str) -> DataFrame:
    """Publish the strict zones over the landing tables, then run the daily funnel SQL on the catalog."""
    lake = Lake.from_session(spark)
    landing = register_landing_files(lake, root)
    tables = landing | publish_stages(lake, landing, mode="strict")
    return spark.sql(DAILY_FUNNEL_SQL, **{n: tables[n] for n in ("accelerometer_landing", "accelerometer_trusted", "machine_learning_curated")})
