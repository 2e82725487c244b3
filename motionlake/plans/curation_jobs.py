"""Runnable curation jobs over a folder of landing tables.

Each job takes ``(spark, root)``: ``root`` holds ``customer_landing``,
``accelerometer_landing`` and ``step_trainer_landing`` as Parquet, the feeds
as read with their declared schemas. A job computes its stage, publishes it
under its zone folder and by name in the session's lake
(:meth:`motionlake.lake.Lake.from_session`), and returns a read of the files
just written, which a later job that publishes the same name leaves alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlake.lake import Lake
from motionlake.plans import stages
from motionlake.plans.curation import curate, publish_stage, publish_stages, register_landing_files, type_landing_files
from motionlake.sources.tables import landing_feeds


def _stage(spark: SparkSession, root: str, name: str, mode: str) -> DataFrame:
    feeds = landing_feeds(spark, root)
    out = stages.run_stages(
        feeds.customers, feeds.readings, feeds.steps, mode=mode, with_training=name == "machine_learning_curated"
    )[name]
    return publish_stage(Lake.from_session(spark), name, out)


def customer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Landing customer records whose research consent is not exactly 0 (NULL kept)."""
    return _stage(spark, root, "customer_trusted", "literal")


def customer_trusted_strict(spark: SparkSession, root: str) -> DataFrame:
    """Landing customer records with research consent above 0."""
    return _stage(spark, root, "customer_trusted", "strict")


def accelerometer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Readings once per trusted customer record with the same e-mail and non-NULL consent."""
    return _stage(spark, root, "accelerometer_trusted", "literal")


def accelerometer_trusted_strict(spark: SparkSession, root: str) -> DataFrame:
    """Readings of users with a consenting customer record, each reading once."""
    return _stage(spark, root, "accelerometer_trusted", "strict")


def customers_curated(spark: SparkSession, root: str) -> DataFrame:
    """Landing customer records with non-NULL consent and serial."""
    return _stage(spark, root, "customers_curated", "literal")


def customers_curated_strict(spark: SparkSession, root: str) -> DataFrame:
    """Consenting customer records with a serial and at least one accelerometer reading."""
    return _stage(spark, root, "customers_curated", "strict")


def step_trainer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Step readings once per curated record with the same serial."""
    return _stage(spark, root, "step_trainer_trusted", "literal")


def step_trainer_trusted_strict(spark: SparkSession, root: str) -> DataFrame:
    """Step readings whose serial belongs to a strictly curated customer, each once."""
    return _stage(spark, root, "step_trainer_trusted", "strict")


def _training(spark: SparkSession, root: str, mode: str) -> DataFrame:
    """Publish all five stages and return the training table."""
    lake = Lake.from_session(spark)
    return publish_stages(lake, register_landing_files(lake, root), mode=mode)["machine_learning_curated"]


def machine_learning_curated(spark: SparkSession, root: str) -> DataFrame:
    """Literal training table: time-only pairing, enriched with consenting customers by serial."""
    return _training(spark, root, "literal")


def training_set_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict training table: each device paired with its owner's phone only, sensor columns only."""
    return _training(spark, root, "strict")


def curate_json_folders(spark: SparkSession, root: str) -> DataFrame:
    """Publish all five strict stages from folders of delivered JSON Lines files, one for each landing table.

    Returns the training table.
    """
    lake = Lake.from_session(spark)
    return publish_stages(lake, type_landing_files(lake, root), mode="strict")["machine_learning_curated"]


def curate_all_zones(spark: SparkSession, root: str) -> DataFrame:
    """Run the five literal stages in order, publish each, report eight row counts.

    The counts describe the landing tables alone, whatever was purged from the lake before.
    """
    lake = Lake.from_session(spark)
    return curate(lake, mode="literal", honour_purges=False, landing=register_landing_files(lake, root))


def curate_all_zones_strict(spark: SparkSession, root: str) -> DataFrame:
    """Run the five strict stages in order, publish each, report eight row counts."""
    lake = Lake.from_session(spark)
    return curate(lake, mode="strict", honour_purges=False, landing=register_landing_files(lake, root))


def customers_with_readings(spark: SparkSession, root: str) -> DataFrame:
    """Trusted customer records with at least one trusted reading, each record once."""
    feeds = landing_feeds(spark, root)
    out = stages.run_stages(feeds.customers, feeds.readings, feeds.steps, mode="literal", with_training=False)
    return stages.customers_with_readings(out["customer_trusted"], out["accelerometer_trusted"])


# Reference SQL (DuckDB dialect) stating what each job returns, over views
# named after the landing tables. Tests compare the jobs with it.

CUSTOMER_TRUSTED_SQL = """
SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate IS DISTINCT FROM 0
"""

CUSTOMER_TRUSTED_STRICT_SQL = """
SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate > 0
"""

ACCELEROMETER_TRUSTED_SQL = """
SELECT a.user, a.timeStamp, a.x, a.y, a.z
FROM accelerometer_landing a
JOIN customer_landing c ON a.user = c.email
WHERE c.shareWithResearchAsOfDate IS DISTINCT FROM 0 AND c.shareWithResearchAsOfDate IS NOT NULL
"""

ACCELEROMETER_TRUSTED_STRICT_SQL = """
SELECT a.* FROM accelerometer_landing a
WHERE EXISTS (SELECT 1 FROM customer_landing c WHERE c.email = a.user AND c.shareWithResearchAsOfDate > 0)
"""

CUSTOMERS_CURATED_SQL = """
SELECT * FROM customer_landing
WHERE shareWithResearchAsOfDate IS NOT NULL AND serialNumber IS NOT NULL
"""

CUSTOMERS_CURATED_STRICT_SQL = """
SELECT c.* FROM customer_landing c
WHERE c.shareWithResearchAsOfDate > 0 AND c.serialNumber IS NOT NULL
  AND EXISTS (SELECT 1 FROM accelerometer_landing a WHERE a.user = c.email)
"""

STEP_TRAINER_TRUSTED_SQL = """
SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject
FROM step_trainer_landing s
JOIN customer_landing c ON s.serialNumber = c.serialNumber
WHERE c.shareWithResearchAsOfDate IS NOT NULL
"""

STEP_TRAINER_TRUSTED_STRICT_SQL = """
SELECT s.* FROM step_trainer_landing s
WHERE EXISTS (
  SELECT 1 FROM customer_landing c
  WHERE c.serialNumber = s.serialNumber AND c.shareWithResearchAsOfDate > 0
    AND EXISTS (SELECT 1 FROM accelerometer_landing a WHERE a.user = c.email))
"""

MACHINE_LEARNING_CURATED_SQL = f"""
WITH s AS ({STEP_TRAINER_TRUSTED_SQL}),
     a AS ({ACCELEROMETER_TRUSTED_SQL}),
     c AS ({CUSTOMER_TRUSTED_SQL})
SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject, a.x, a.y, a.z,
       c.customerName, c.email, c.phone, c.birthDay, c.registrationDate, c.lastUpdateDate,
       c.shareWithResearchAsOfDate, c.shareWithPublicAsOfDate
FROM s JOIN a ON s.sensorReadingTime = a.timeStamp
JOIN c ON s.serialNumber = c.serialNumber
WHERE c.shareWithResearchAsOfDate > 0
"""

TRAINING_SET_STRICT_SQL = f"""
WITH s AS ({STEP_TRAINER_TRUSTED_STRICT_SQL}),
     a AS ({ACCELEROMETER_TRUSTED_STRICT_SQL}),
     o AS (SELECT DISTINCT serialNumber, email FROM ({CUSTOMERS_CURATED_STRICT_SQL}) cc)
SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject, a.x, a.y, a.z
FROM s JOIN o ON s.serialNumber = o.serialNumber
JOIN a ON a.user = o.email AND a.timeStamp = s.sensorReadingTime
"""

CUSTOMERS_WITH_READINGS_SQL = f"""
WITH t AS ({CUSTOMER_TRUSTED_SQL}), a AS ({ACCELEROMETER_TRUSTED_SQL})
SELECT t.* FROM t WHERE EXISTS (SELECT 1 FROM a WHERE a.user = t.email)
"""


def _zone_counts_sql(trusted: str, readings: str, curated: str, steps: str, training: str) -> str:
    return f"""
SELECT 'landing' AS zone, 'customer_landing' AS table_name, count(*) AS row_count FROM customer_landing
UNION ALL SELECT 'landing', 'accelerometer_landing', count(*) FROM accelerometer_landing
UNION ALL SELECT 'landing', 'step_trainer_landing', count(*) FROM step_trainer_landing
UNION ALL SELECT 'trusted', 'customer_trusted', count(*) FROM ({trusted}) q
UNION ALL SELECT 'trusted', 'accelerometer_trusted', count(*) FROM ({readings}) q
UNION ALL SELECT 'curated', 'customers_curated', count(*) FROM ({curated}) q
UNION ALL SELECT 'trusted', 'step_trainer_trusted', count(*) FROM ({steps}) q
UNION ALL SELECT 'curated', 'machine_learning_curated', count(*) FROM ({training}) q
"""


CURATE_ALL_ZONES_SQL = _zone_counts_sql(
    CUSTOMER_TRUSTED_SQL,
    ACCELEROMETER_TRUSTED_SQL,
    CUSTOMERS_CURATED_SQL,
    STEP_TRAINER_TRUSTED_SQL,
    MACHINE_LEARNING_CURATED_SQL,
)

CURATE_ALL_ZONES_STRICT_SQL = _zone_counts_sql(
    CUSTOMER_TRUSTED_STRICT_SQL,
    ACCELEROMETER_TRUSTED_STRICT_SQL,
    CUSTOMERS_CURATED_STRICT_SQL,
    STEP_TRAINER_TRUSTED_STRICT_SQL,
    TRAINING_SET_STRICT_SQL,
)
