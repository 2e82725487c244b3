"""Reports over the accelerometer and step-trainer feeds.

Joins against customers use the customer side reduced to one row per key
first (first consent per e-mail, owners per serial), so the sensor side, the
large and skewed one, is joined against unique keys and never multiplied.
Counts of pairings are computed from per-key counts instead of materialized
pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.functions.predicates import positive
from motionlake.functions.time import hour_start, utc_date
from motionlake.lake import Lake
from motionlake.operators.joins import drop_matching, join_splitting_hot_keys
from motionlake.operators.sessions import session_points, sessionize
from motionlake.plans import stages
from motionlake.plans.curation_jobs import (
    ACCELEROMETER_TRUSTED_SQL,
    ACCELEROMETER_TRUSTED_STRICT_SQL,
    CUSTOMER_TRUSTED_SQL,
    CUSTOMER_TRUSTED_STRICT_SQL,
    CUSTOMERS_CURATED_SQL,
    CUSTOMERS_CURATED_STRICT_SQL,
    MACHINE_LEARNING_CURATED_SQL,
    STEP_TRAINER_TRUSTED_SQL,
    STEP_TRAINER_TRUSTED_STRICT_SQL,
    TRAINING_SET_STRICT_SQL,
)
from motionlake.schemas import ACCELEROMETER_COLUMNS, CONSENT
from motionlake.sources.tables import landing_feeds

SESSION_GAP_MS = 60_000
#: Stages before the training table.
UNPAIRED_STAGES = ("customer_trusted", "accelerometer_trusted", "customers_curated", "step_trainer_trusted")


def first_consent(customers: DataFrame) -> DataFrame:
    """``(email, first_consent)``: the smallest positive consent date of each e-mail."""
    return (
        customers.where(positive(CONSENT) & F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min(CONSENT).alias("first_consent"))
    )


def readings_before_consent_of(readings: DataFrame, customers: DataFrame) -> DataFrame:
    consent = first_consent(customers).withColumnRenamed("email", "user")
    joined = join_splitting_hot_keys(readings, consent, ["user"])
    before = (F.col("timeStamp") < F.col("first_consent")).cast("long")
    return (
        joined.groupBy("user", "first_consent")
        .agg(F.sum(F.coalesce(before, F.lit(0))).alias("readings_before"), F.count(F.lit(1)).alias("readings"))
        .where(F.col("readings_before") >= 1)
        .select("user", "first_consent", "readings_before", "readings")
    )


def readings_after_consent(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Readings at or after the user's first positive consent date, each once."""
    consent = first_consent(customers).withColumnRenamed("email", "user")
    joined = join_splitting_hot_keys(readings, consent, ["user"])
    return joined.where(F.col("timeStamp") >= F.col("first_consent")).select(*ACCELEROMETER_COLUMNS)


def orphan_users(readings: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        drop_matching(readings, customers, "user", "email")
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("timeStamp").alias("first_time"),
            F.max("timeStamp").alias("last_time"),
        )
    )


def normalized(column: str) -> F.Column:
    """Lower-cased, without leading and trailing (Unicode) white space."""
    return F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", ""))


def email_gap(readings: DataFrame, customers: DataFrame) -> DataFrame:
    unmatched = (
        drop_matching(readings, customers, "user", "email").groupBy("user").agg(F.count(F.lit(1)).alias("readings"))
    )
    candidates = (
        customers.where(F.col("email").isNotNull())
        .select("email")
        .distinct()
        .groupBy(normalized("email").alias("_norm"))
        .agg(F.count(F.lit(1)).alias("candidate_emails"))
    )
    return unmatched.join(candidates, normalized("user") == candidates["_norm"], "inner").select(
        "user", "readings", "candidate_emails"
    )


def motion_magnitude(readings: DataFrame) -> DataFrame:
    rows = readings.where(
        F.col("user").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    )
    magnitude = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    return rows.withColumn("_m", magnitude).groupBy("user").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("_m").alias("mean_magnitude"),
        F.stddev_samp("_m").alias("std_magnitude"),
        F.max("_m").alias("max_magnitude"),
    )


def hourly_volume(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Readings with a time per feed and hour; those that name no device count as readings only."""
    phone = readings.where(F.col("timeStamp").isNotNull()).select(
        F.lit("accelerometer").alias("feed"), hour_start("timeStamp").alias("hour_start"), F.col("user").alias("device")
    )
    device = steps.where(F.col("sensorReadingTime").isNotNull()).select(
        F.lit("step_trainer").alias("feed"),
        hour_start("sensorReadingTime").alias("hour_start"),
        F.col("serialNumber").alias("device"),
    )
    return (
        phone.unionByName(device)
        .groupBy("feed", "hour_start")
        .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("device").alias("devices"))
    )


def daily_active_users(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day (HyperLogLog++, about 1% standard error)."""
    rows = readings.where(F.col("user").isNotNull() & F.col("timeStamp").isNotNull())
    return rows.groupBy(utc_date("timeStamp").alias("day")).agg(
        F.approx_count_distinct("user", rsd=relative_error).alias("approx_users")
    )


def distance_quantiles(steps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of distance per device.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot device
    costs memory proportional to ``accuracy``, not to its readings; the rank
    error is at most ``n / accuracy``.
    """
    rows = steps.where(F.col("serialNumber").isNotNull())
    quantiles = F.percentile_approx("distanceFromObject", [0.5, 0.95], accuracy)
    return rows.groupBy("serialNumber").agg(
        F.count("distanceFromObject").alias("readings"), quantiles.alias("_q")
    ).select(
        "serialNumber", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def unregistered_devices(steps: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        drop_matching(steps, customers, "serialNumber", "serialNumber")
        .groupBy("serialNumber")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("sensorReadingTime").alias("first_time"),
            F.max("sensorReadingTime").alias("last_time"),
        )
    )


def time_collisions(readings: DataFrame, steps: DataFrame) -> DataFrame:
    shared = (
        readings.where(F.col("timeStamp").isNotNull())
        .groupBy("timeStamp")
        .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("user").alias("users"))
        .where(F.col("users") >= 2)
    )
    step_counts = steps.groupBy(F.col("sensorReadingTime").alias("timeStamp")).agg(F.count(F.lit(1)).alias("step_readings"))
    return shared.join(step_counts, "timeStamp", "left").select(
        "timeStamp", "readings", "users", F.coalesce("step_readings", F.lit(0)).alias("step_readings")
    )


def device_sessions_of(steps: DataFrame) -> DataFrame:
    return sessionize(steps, "serialNumber", "sensorReadingTime", SESSION_GAP_MS).select(
        "serialNumber", "session_start", "session_end", "readings"
    )


def session_features(strict: dict[str, DataFrame]) -> DataFrame:
    """Per session of a consenting owner's device: step readings, distance and paired motion.

    Sessions are those of ``device_sessions`` over the strict step readings.
    Steps and training rows are tied to their session through the session's
    (device, time) points, an equi-join.
    """
    steps = strict["step_trainer_trusted"]
    points = session_points(steps, "serialNumber", "sensorReadingTime", SESSION_GAP_MS).select(
        "serialNumber", "sensorReadingTime", "session_start"
    )
    per_session = (
        steps.join(points, ["serialNumber", "sensorReadingTime"])
        .groupBy("serialNumber", "session_start")
        .agg(
            F.max("sensorReadingTime").alias("session_end"),
            F.count(F.lit(1)).alias("step_readings"),
            F.avg("distanceFromObject").alias("mean_distance"),
            F.min("distanceFromObject").alias("min_distance"),
        )
    )
    magnitude = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    paired = (
        strict["machine_learning_curated"].join(points, ["serialNumber", "sensorReadingTime"])
        .groupBy("serialNumber", "session_start")
        .agg(F.count(F.lit(1)).alias("paired_rows"), F.avg(magnitude).alias("mean_magnitude"))
    )
    return per_session.join(paired, ["serialNumber", "session_start"], "left").select(
        "serialNumber",
        "session_start",
        "session_end",
        (F.col("session_end") - F.col("session_start")).alias("duration_ms"),
        "step_readings",
        "mean_distance",
        "min_distance",
        F.coalesce("paired_rows", F.lit(0)).alias("paired_rows"),
        "mean_magnitude",
    )


def association_audit(steps: DataFrame, customers: DataFrame) -> DataFrame:
    """Step readings by how well their serial identifies one customer."""
    per_serial = (
        customers.where(F.col("serialNumber").isNotNull())
        .groupBy("serialNumber")
        .agg(F.count(F.lit(1)).alias("_rows"), F.countDistinct("email").alias("_emails"))
    )
    counted = steps.groupBy("serialNumber").agg(F.count(F.lit(1)).alias("_readings"))
    joined = counted.join(per_serial, "serialNumber", "left")
    status = (
        F.when(F.col("serialNumber").isNull(), "no_serial")
        .when(F.col("_rows").isNull(), "unregistered")
        .when(F.col("_emails") > 1, "shared")
        .when(F.col("_rows") > 1, "duplicated")
        .otherwise("ok")
    )
    return joined.groupBy(status.alias("status")).agg(F.sum("_readings").alias("readings"))


def cross_pairs(steps: DataFrame, readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Per device, equal-time pairings with its registered users' readings versus anyone else's.

    Nothing is paired row by row: steps are counted per (serial, time) and
    readings per time and per (user, time), and the pair counts are sums of
    products of those counts.
    """
    step_counts = (
        steps.where(F.col("serialNumber").isNotNull() & F.col("sensorReadingTime").isNotNull())
        .groupBy("serialNumber", F.col("sensorReadingTime").alias("t"))
        .agg(F.count(F.lit(1)).alias("ns"))
    )
    phone = readings.where(F.col("user").isNotNull() & F.col("timeStamp").isNotNull()).select(
        "user", F.col("timeStamp").alias("t")
    )
    per_time = phone.groupBy("t").agg(F.count(F.lit(1)).alias("na"))
    per_user_time = phone.groupBy("user", "t").agg(F.count(F.lit(1)).alias("nu"))
    registered = (
        customers.where(F.col("serialNumber").isNotNull() & F.col("email").isNotNull())
        .select("serialNumber", F.col("email").alias("user"))
        .distinct()
    )
    total = (
        step_counts.join(per_time, "t")
        .groupBy("serialNumber")
        .agg(F.sum(F.col("ns") * F.col("na")).alias("_all"))
    )
    own = (
        join_splitting_hot_keys(step_counts, registered, ["serialNumber"])
        .join(per_user_time, ["user", "t"])
        .groupBy("serialNumber")
        .agg(F.sum(F.col("ns") * F.col("nu")).alias("own_pairs"))
    )
    return total.join(own, "serialNumber", "left").select(
        "serialNumber",
        F.coalesce("own_pairs", F.lit(0)).alias("own_pairs"),
        (F.col("_all") - F.coalesce("own_pairs", F.lit(0))).alias("cross_pairs"),
    )


def alignment_coverage(strict: dict[str, DataFrame]) -> DataFrame:
    """Per device, how many strict step readings find the owner's phone reading at the same time."""
    steps = strict["step_trainer_trusted"]
    phone = strict["accelerometer_trusted"]
    pairs = stages.owners(strict["customers_curated"])
    matched = (
        join_splitting_hot_keys(phone.withColumnRenamed("user", "email"), pairs, ["email"])
        .select("serialNumber", F.col("timeStamp").alias("sensorReadingTime"))
        .distinct()
        .withColumn("_paired", F.lit(1))
    )
    flagged = steps.join(matched, ["serialNumber", "sensorReadingTime"], "left")
    return flagged.groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("step_readings"), F.count("_paired").alias("paired")
    )


def training_after_consent(strict: dict[str, DataFrame]) -> DataFrame:
    """Strict training rows whose phone reading is at or after the owner's consent date."""
    pairs = (
        strict["customers_curated"]
        .groupBy("serialNumber", "email")
        .agg(F.min(CONSENT).alias("_consent"))
    )
    owned = join_splitting_hot_keys(strict["step_trainer_trusted"], pairs, ["serialNumber"])
    motion = strict["accelerometer_trusted"].select(
        F.col("user").alias("email"), F.col("timeStamp").alias("sensorReadingTime"), "x", "y", "z"
    )
    paired = owned.join(motion, ["email", "sensorReadingTime"], "inner")
    return paired.where(F.col("sensorReadingTime") >= F.col("_consent")).select(*stages.SENSOR_COLUMNS)


def stage_counts(literal: dict[str, DataFrame], strict: dict[str, DataFrame]) -> DataFrame:
    """Row counts of each stage in both modes.

    The training tables are counted from per-key counts: for literal, the
    sum over trusted steps of (consenting customers of the serial) times
    (trusted readings at that time); for strict, the sum over steps and
    owners of the owner's readings at that time. Neither join is
    materialized.
    """

    def count(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    def literal_training() -> DataFrame:
        steps = literal["step_trainer_trusted"].groupBy("serialNumber", "sensorReadingTime").agg(
            F.count(F.lit(1)).alias("ns")
        )
        owners = (
            literal["customer_trusted"].where(positive(CONSENT))
            .groupBy("serialNumber")
            .agg(F.count(F.lit(1)).alias("nc"))
        )
        motion = literal["accelerometer_trusted"].groupBy(F.col("timeStamp").alias("sensorReadingTime")).agg(
            F.count(F.lit(1)).alias("na")
        )
        product = join_splitting_hot_keys(steps, owners, ["serialNumber"]).join(motion, "sensorReadingTime")
        return product.agg(F.coalesce(F.sum(F.col("ns") * F.col("nc") * F.col("na")), F.lit(0)).alias("n"))

    def strict_training() -> DataFrame:
        steps = strict["step_trainer_trusted"].groupBy("serialNumber", "sensorReadingTime").agg(
            F.count(F.lit(1)).alias("ns")
        )
        motion = strict["accelerometer_trusted"].groupBy(
            F.col("user").alias("email"), F.col("timeStamp").alias("sensorReadingTime")
        ).agg(F.count(F.lit(1)).alias("na"))
        product = join_splitting_hot_keys(steps, stages.owners(strict["customers_curated"]), ["serialNumber"]).join(
            motion, ["email", "sensorReadingTime"]
        )
        return product.agg(F.coalesce(F.sum(F.col("ns") * F.col("na")), F.lit(0)).alias("n"))

    parts = []
    for side, tables, training in (("literal_rows", literal, literal_training()), ("strict_rows", strict, strict_training())):
        counts = {name: count(tables[name]) for name in UNPAIRED_STAGES} | {"machine_learning_curated": training}
        parts += [df.select(F.lit(name).alias("stage"), F.lit(side).alias("side"), "n") for name, df in counts.items()]
    one_side = {side: F.max(F.when(F.col("side") == side, F.col("n"))).cast("long") for side in ("literal_rows", "strict_rows")}
    return reduce(DataFrame.unionByName, parts).groupBy("stage").agg(*[n.alias(side) for side, n in one_side.items()])


# -- jobs over a folder of landing tables ------------------------------------


def _strict(spark: SparkSession, root: str, with_training: bool = False) -> dict[str, DataFrame]:
    feeds = landing_feeds(spark, root)
    return stages.run_stages(feeds.customers, feeds.readings, feeds.steps, mode="strict", with_training=with_training)


def readings_before_consent(spark: SparkSession, root: str) -> DataFrame:
    """Per consenting user, readings taken before their earliest consent date."""
    feeds = landing_feeds(spark, root)
    return readings_before_consent_of(feeds.readings, feeds.customers)


def accelerometer_trusted_after_consent(spark: SparkSession, root: str) -> DataFrame:
    """Readings at or after a positive consent date of their user; published to the trusted zone."""
    feeds = landing_feeds(spark, root)
    out = readings_after_consent(feeds.readings, feeds.customers)
    return Lake.from_session(spark).publish(out, "trusted", "accelerometer_trusted_after_consent")


def orphan_accelerometer_users(spark: SparkSession, root: str) -> DataFrame:
    """App users whose readings match no customer e-mail."""
    feeds = landing_feeds(spark, root)
    return orphan_users(feeds.readings, feeds.customers)


def email_match_gap(spark: SparkSession, root: str) -> DataFrame:
    """Users matching a customer e-mail only after trimming and lower-casing."""
    feeds = landing_feeds(spark, root)
    return email_gap(feeds.readings, feeds.customers)


def motion_magnitude_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user, count, mean, sample deviation and maximum of acceleration magnitude."""
    return motion_magnitude(landing_feeds(spark, root).readings)


def accelerometer_distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with exact repeats removed; published to the trusted zone."""
    out = landing_feeds(spark, root).readings.distinct()
    return Lake.from_session(spark).publish(out, "trusted", "accelerometer_distinct_readings")


def accelerometer_trusted_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Strict trusted readings with their UTC reading day, published one folder per day."""
    out = _strict(spark, root)["accelerometer_trusted"].withColumn("reading_date", utc_date("timeStamp"))
    return Lake.from_session(spark).publish(out, "trusted", "accelerometer_trusted_by_day", partition_by=["reading_date"])


def hourly_reading_volume(spark: SparkSession, root: str) -> DataFrame:
    """Readings and active devices per hour for both sensor feeds."""
    feeds = landing_feeds(spark, root)
    return hourly_volume(feeds.readings, feeds.steps)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct app users per UTC day."""
    return daily_active_users(landing_feeds(spark, root).readings)


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of distance per device."""
    return distance_quantiles(landing_feeds(spark, root).steps)


def unregistered_device_readings(spark: SparkSession, root: str) -> DataFrame:
    """Step-trainer serials that no customer record registers."""
    feeds = landing_feeds(spark, root)
    return unregistered_devices(feeds.steps, feeds.customers)


def time_collision_profile(spark: SparkSession, root: str) -> DataFrame:
    """Reading instants shared by several people."""
    feeds = landing_feeds(spark, root)
    return time_collisions(feeds.readings, feeds.steps)


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Step-trainer readings split into sessions at gaps of more than a minute."""
    return device_sessions_of(landing_feeds(spark, root).steps)


def device_session_features(spark: SparkSession, root: str) -> DataFrame:
    """Per session of a consenting owner's device, step and paired-motion summaries for modelling."""
    return session_features(_strict(spark, root, with_training=True))


def device_association_audit(spark: SparkSession, root: str) -> DataFrame:
    """Step readings by how well their serial identifies exactly one customer."""
    feeds = landing_feeds(spark, root)
    return association_audit(feeds.steps, feeds.customers)


def cross_person_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per device, equal-time pairings with its own users' readings versus others'."""
    feeds = landing_feeds(spark, root)
    return cross_pairs(feeds.steps, feeds.readings, feeds.customers)


def device_alignment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per device, strict step readings that find the owner's phone reading at the same time."""
    return alignment_coverage(_strict(spark, root))


def training_set_after_consent(spark: SparkSession, root: str) -> DataFrame:
    """Strict training table limited to readings at or after consent; published to the curated zone."""
    out = training_after_consent(_strict(spark, root))
    return Lake.from_session(spark).publish(out, "curated", "training_set_after_consent")


def training_set_mode_gap(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each stage in the literal and the strict reading."""
    feeds = landing_feeds(spark, root)
    literal = stages.run_stages(feeds.customers, feeds.readings, feeds.steps, mode="literal", with_training=False)
    strict = stages.run_stages(feeds.customers, feeds.readings, feeds.steps, mode="strict", with_training=False)
    return stage_counts(literal, strict)


# Reference SQL (DuckDB dialect) over views named after the landing tables.
# It is written the direct way (materialized pairs, whole-device windows) to
# check the count-based and bucketed plans above.


_FIRST_CONSENT = """
SELECT email, min(shareWithResearchAsOfDate) AS first_consent FROM customer_landing
WHERE shareWithResearchAsOfDate > 0 AND email IS NOT NULL GROUP BY email
"""

READINGS_BEFORE_CONSENT_SQL = f"""
WITH fc AS ({_FIRST_CONSENT})
SELECT a.user, fc.first_consent,
       count(*) FILTER (WHERE a.timeStamp < fc.first_consent) AS readings_before, count(*) AS readings
FROM accelerometer_landing a JOIN fc ON a.user = fc.email
GROUP BY a.user, fc.first_consent
HAVING count(*) FILTER (WHERE a.timeStamp < fc.first_consent) >= 1
"""

ACCELEROMETER_TRUSTED_AFTER_CONSENT_SQL = """
SELECT a.* FROM accelerometer_landing a
WHERE a.timeStamp IS NOT NULL AND EXISTS (
  SELECT 1 FROM customer_landing c WHERE c.email = a.user AND c.shareWithResearchAsOfDate > 0
    AND c.shareWithResearchAsOfDate <= a.timeStamp)
"""

ORPHAN_ACCELEROMETER_USERS_SQL = """
SELECT user, count(*) AS readings, min(timeStamp) AS first_time, max(timeStamp) AS last_time
FROM accelerometer_landing a
WHERE user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.email = a.user)
GROUP BY user
"""

EMAIL_MATCH_GAP_SQL = """
WITH u AS (
  SELECT user, count(*) AS readings FROM accelerometer_landing a
  WHERE user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.email = a.user)
  GROUP BY user),
n AS (
  SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS k, count(DISTINCT email) AS candidate_emails
  FROM customer_landing WHERE email IS NOT NULL GROUP BY 1)
SELECT u.user, u.readings, n.candidate_emails
FROM u JOIN n ON lower(regexp_replace(u.user, '^\\s+|\\s+$', '', 'g')) = n.k
"""

MOTION_MAGNITUDE_BY_USER_SQL = """
SELECT user, count(*) AS readings, avg(m) AS mean_magnitude, stddev_samp(m) AS std_magnitude,
       max(m) AS max_magnitude
FROM (SELECT user, sqrt(x * x + y * y + z * z) AS m FROM accelerometer_landing
      WHERE user IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL) t
GROUP BY user
"""

ACCELEROMETER_DISTINCT_READINGS_SQL = """
SELECT DISTINCT * FROM accelerometer_landing
"""

ACCELEROMETER_TRUSTED_BY_DAY_SQL = f"""
SELECT a.*, CAST(DATE '1970-01-01' + CAST(floor(a.timeStamp / 86400000.0) AS INTEGER) AS DATE) AS reading_date
FROM ({ACCELEROMETER_TRUSTED_STRICT_SQL}) a
"""

HOURLY_READING_VOLUME_SQL = """
SELECT 'accelerometer' AS feed, timeStamp - ((timeStamp % 3600000) + 3600000) % 3600000 AS hour_start,
       count(*) AS readings, count(DISTINCT user) AS devices
FROM accelerometer_landing WHERE timeStamp IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'step_trainer', sensorReadingTime - ((sensorReadingTime % 3600000) + 3600000) % 3600000,
       count(*), count(DISTINCT serialNumber)
FROM step_trainer_landing WHERE sensorReadingTime IS NOT NULL GROUP BY 1, 2
"""

UNREGISTERED_DEVICE_READINGS_SQL = """
SELECT serialNumber, count(*) AS readings, min(sensorReadingTime) AS first_time,
       max(sensorReadingTime) AS last_time
FROM step_trainer_landing s
WHERE serialNumber IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.serialNumber = s.serialNumber)
GROUP BY serialNumber
"""

TIME_COLLISION_PROFILE_SQL = """
SELECT a.timeStamp, a.readings, a.users,
       (SELECT count(*) FROM step_trainer_landing s WHERE s.sensorReadingTime = a.timeStamp) AS step_readings
FROM (SELECT timeStamp, count(*) AS readings, count(DISTINCT user) AS users FROM accelerometer_landing
      WHERE timeStamp IS NOT NULL GROUP BY timeStamp HAVING count(DISTINCT user) >= 2) a
"""

DEVICE_SESSIONS_SQL = """
WITH p AS (
  SELECT serialNumber, sensorReadingTime AS t, count(*) AS n FROM step_trainer_landing
  WHERE serialNumber IS NOT NULL AND sensorReadingTime IS NOT NULL GROUP BY 1, 2),
f AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 60000 THEN 1 ELSE 0 END AS s
  FROM p WINDOW w AS (PARTITION BY serialNumber ORDER BY t)),
g AS (SELECT *, sum(s) OVER (PARTITION BY serialNumber ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT serialNumber, min(t) AS session_start, max(t) AS session_end, CAST(sum(n) AS BIGINT) AS readings
FROM g GROUP BY serialNumber, sid
"""

DEVICE_SESSION_FEATURES_SQL = f"""
WITH s AS ({STEP_TRAINER_TRUSTED_STRICT_SQL}),
p AS (SELECT DISTINCT serialNumber, sensorReadingTime AS t FROM s WHERE sensorReadingTime IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 60000 THEN t END AS st
      FROM p WINDOW w AS (PARTITION BY serialNumber ORDER BY t)),
g AS (SELECT serialNumber, t, max(st) OVER (PARTITION BY serialNumber ORDER BY t ROWS UNBOUNDED PRECEDING)
             AS session_start FROM f),
steps AS (SELECT g.serialNumber, g.session_start, max(s.sensorReadingTime) AS session_end,
                 count(*) AS step_readings, avg(s.distanceFromObject) AS mean_distance,
                 min(s.distanceFromObject) AS min_distance
          FROM s JOIN g ON s.serialNumber = g.serialNumber AND s.sensorReadingTime = g.t
          GROUP BY 1, 2),
paired AS (SELECT g.serialNumber, g.session_start, count(*) AS paired_rows,
                  avg(sqrt(m.x * m.x + m.y * m.y + m.z * m.z)) AS mean_magnitude
           FROM ({TRAINING_SET_STRICT_SQL}) m
           JOIN g ON m.serialNumber = g.serialNumber AND m.sensorReadingTime = g.t
           GROUP BY 1, 2)
SELECT steps.serialNumber, steps.session_start, steps.session_end,
       steps.session_end - steps.session_start AS duration_ms, steps.step_readings, steps.mean_distance,
       steps.min_distance, coalesce(paired.paired_rows, 0) AS paired_rows, paired.mean_magnitude
FROM steps LEFT JOIN paired USING (serialNumber, session_start)
"""

DEVICE_ASSOCIATION_AUDIT_SQL = """
WITH c AS (SELECT serialNumber, count(*) AS r, count(DISTINCT email) AS e FROM customer_landing
           WHERE serialNumber IS NOT NULL GROUP BY 1)
SELECT CASE WHEN s.serialNumber IS NULL THEN 'no_serial' WHEN c.r IS NULL THEN 'unregistered'
            WHEN c.e > 1 THEN 'shared' WHEN c.r > 1 THEN 'duplicated' ELSE 'ok' END AS status,
       count(*) AS readings
FROM step_trainer_landing s LEFT JOIN c ON s.serialNumber = c.serialNumber
GROUP BY 1
"""

CROSS_PERSON_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT serialNumber, email FROM customer_landing
           WHERE serialNumber IS NOT NULL AND email IS NOT NULL)
SELECT s.serialNumber,
       count(*) FILTER (WHERE r.email IS NOT NULL) AS own_pairs,
       count(*) FILTER (WHERE r.email IS NULL) AS cross_pairs
FROM step_trainer_landing s
JOIN accelerometer_landing a ON s.sensorReadingTime = a.timeStamp
LEFT JOIN r ON r.serialNumber = s.serialNumber AND r.email = a.user
WHERE s.serialNumber IS NOT NULL AND a.user IS NOT NULL
GROUP BY s.serialNumber
"""

DEVICE_ALIGNMENT_COVERAGE_SQL = f"""
WITH s AS ({STEP_TRAINER_TRUSTED_STRICT_SQL}),
     a AS ({ACCELEROMETER_TRUSTED_STRICT_SQL}),
     o AS (SELECT DISTINCT serialNumber, email FROM ({CUSTOMERS_CURATED_STRICT_SQL}) cc)
SELECT s.serialNumber, count(*) AS step_readings,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM o JOIN a ON a.user = o.email
         WHERE o.serialNumber = s.serialNumber AND a.timeStamp = s.sensorReadingTime)) AS paired
FROM s GROUP BY s.serialNumber
"""

TRAINING_SET_AFTER_CONSENT_SQL = f"""
WITH s AS ({STEP_TRAINER_TRUSTED_STRICT_SQL}),
     a AS ({ACCELEROMETER_TRUSTED_STRICT_SQL}),
     cc AS ({CUSTOMERS_CURATED_STRICT_SQL}),
     o AS (SELECT DISTINCT serialNumber, email FROM cc)
SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject, a.x, a.y, a.z
FROM s JOIN o ON s.serialNumber = o.serialNumber
JOIN a ON a.user = o.email AND a.timeStamp = s.sensorReadingTime
WHERE EXISTS (SELECT 1 FROM cc WHERE cc.serialNumber = o.serialNumber AND cc.email = o.email
              AND cc.shareWithResearchAsOfDate <= a.timeStamp)
"""

TRAINING_SET_MODE_GAP_SQL = f"""
SELECT 'customer_trusted' AS stage, (SELECT count(*) FROM ({CUSTOMER_TRUSTED_SQL}) q) AS literal_rows,
       (SELECT count(*) FROM ({CUSTOMER_TRUSTED_STRICT_SQL}) q) AS strict_rows
UNION ALL SELECT 'accelerometer_trusted', (SELECT count(*) FROM ({ACCELEROMETER_TRUSTED_SQL}) q),
       (SELECT count(*) FROM ({ACCELEROMETER_TRUSTED_STRICT_SQL}) q)
UNION ALL SELECT 'customers_curated', (SELECT count(*) FROM ({CUSTOMERS_CURATED_SQL}) q),
       (SELECT count(*) FROM ({CUSTOMERS_CURATED_STRICT_SQL}) q)
UNION ALL SELECT 'step_trainer_trusted', (SELECT count(*) FROM ({STEP_TRAINER_TRUSTED_SQL}) q),
       (SELECT count(*) FROM ({STEP_TRAINER_TRUSTED_STRICT_SQL}) q)
UNION ALL SELECT 'machine_learning_curated', (SELECT count(*) FROM ({MACHINE_LEARNING_CURATED_SQL}) q),
       (SELECT count(*) FROM ({TRAINING_SET_STRICT_SQL}) q)
"""
