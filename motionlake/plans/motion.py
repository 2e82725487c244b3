"""What phone readings tell about the time between and around them.

Both jobs look only at readings up to :data:`REACH_MS` apart. So each person's
time is cut into stretches, and readings near a border are copied to the stretch
beyond it. Tasks then work on single stretches, and a very active person is
spread over many of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlake.functions.predicates import all_present
from motionlake.functions.time import HOUR_MS, utc_date
from motionlake.operators.joins import join_splitting_hot_keys
from motionlake.plans import stages
from motionlake.plans.curation_jobs import (
    ACCELEROMETER_TRUSTED_STRICT_SQL,
    CUSTOMERS_CURATED_STRICT_SQL,
    STEP_TRAINER_TRUSTED_STRICT_SQL,
)
from motionlake.schemas import STEP_TRAINER_COLUMNS
from motionlake.sources.tables import landing_feeds

#: Readings further apart say nothing about the time between them.
REACH_MS = 1000
STRETCH_MS = HOUR_MS
#: A step is a rise of the acceleration's magnitude above this, in g.
STEP_MAGNITUDE = 1.2


def _stretch(time: str, shift: int = 0) -> Column:
    return F.floor((F.col(time) + shift) / STRETCH_MS)


def between_readings(steps: DataFrame, readings: DataFrame, owners: DataFrame) -> DataFrame:
    """Device readings that fall between two phone readings of an owner, with the motion on the line between these.

    An owner's readings of one time count as their mean. Device readings at the
    time of a phone reading are left to the exact pairing.
    """
    points = readings.where(all_present("user", "timeStamp", "x", "y", "z")).groupBy(
        F.col("user").alias("email"), F.col("timeStamp").alias("t")
    ).agg(*[F.avg(axis).alias(axis) for axis in "xyz"])
    near = F.array_distinct(F.array(_stretch("t", -REACH_MS), _stretch("t"), _stretch("t", REACH_MS)))
    points = points.select("email", F.explode(near).alias("stretch"), "t", F.struct("t", *"xyz").alias("point"))
    in_order = Window.partitionBy("email", "stretch").orderBy("t")
    gaps = points.select("email", "stretch", "t", F.struct("point", F.lead("point").over(in_order).alias("next")).alias("gap"))

    device = F.struct(*STEP_TRAINER_COLUMNS).alias("device")
    owned = join_splitting_hot_keys(steps.where("sensorReadingTime IS NOT NULL"), owners, ["serialNumber"])
    asked = owned.select("email", _stretch("sensorReadingTime").alias("stretch"), F.col("sensorReadingTime").alias("t"), device)
    events = gaps.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("email", "stretch").orderBy("t", F.col("device").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("gap", F.last("gap", ignorenulls=True).over(so_far)).where("device IS NOT NULL")
    p, q = F.col("gap.point"), F.col("gap.next")
    placed = placed.where((p["t"] < F.col("t")) & (q["t"] - p["t"] <= REACH_MS))
    share = (F.col("t") - p["t"]) / (q["t"] - p["t"])

    def on_line(axis: str) -> Column:
        low, high = F.least(p[axis], q[axis]), F.greatest(p[axis], q[axis])
        return F.greatest(low, F.least(high, p[axis] + (q[axis] - p[axis]) * share)).alias(axis)

    return placed.select("device.*", *map(on_line, "xyz"))


def steps_per_day(readings: DataFrame) -> DataFrame:
    """Readings and steps of each user and UTC day.

    A step is a reading above :data:`STEP_MAGNITUDE` whose last earlier reading, not
    over :data:`REACH_MS` before, isn't. Of readings of one time the strongest counts.
    """
    magnitude = F.round(F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z")), 6)
    moments = readings.where(all_present("user", "timeStamp", "x", "y", "z")).groupBy("user", "timeStamp").agg(F.max(magnitude).alias("size"))
    near = F.array_distinct(F.array(_stretch("timeStamp"), _stretch("timeStamp", REACH_MS)))
    spread = moments.withColumn("stretch", F.explode(near))
    in_order = Window.partitionBy("user", "stretch").orderBy("timeStamp")
    rises = (
        (F.col("size") > STEP_MAGNITUDE)
        & (F.lag("size").over(in_order) <= STEP_MAGNITUDE)
        & (F.col("timeStamp") - F.lag("timeStamp").over(in_order) <= REACH_MS)
    )
    marked = spread.withColumn("is_step", F.coalesce(rises, F.lit(False))).where(F.col("stretch") == _stretch("timeStamp"))
    return marked.groupBy("user", utc_date("timeStamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("is_step").alias("steps")
    )


def motion_between_readings(spark: SparkSession, root: str) -> DataFrame:
    """Training rows for device readings that no phone reading of the owner meets exactly."""
    feeds = landing_feeds(spark, root)
    tables = stages.run_stages(feeds.customers, feeds.readings, feeds.steps, mode="strict", with_training=False)
    return between_readings(tables["step_trainer_trusted"], tables["accelerometer_trusted"], stages.owners(tables["customers_curated"]))


def daily_steps(spark: SparkSession, root: str) -> DataFrame:
    """Steps per day of everyone who consents to research."""
    feeds = landing_feeds(spark, root)
    trusted = stages.customer_trusted(feeds.customers, mode="strict")
    return steps_per_day(stages.accelerometer_trusted(feeds.readings, trusted, mode="strict"))


MOTION_BETWEEN_READINGS_SQL = f"""
WITH points AS (
  SELECT "user" AS email, "timeStamp" AS t, avg(x) AS x, avg(y) AS y, avg(z) AS z FROM ({ACCELEROMETER_TRUSTED_STRICT_SQL}) AS a
  WHERE "timeStamp" IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL GROUP BY 1, 2),
gaps AS (SELECT *, lead(t) OVER w AS t2, lead(x) OVER w AS x2, lead(y) OVER w AS y2, lead(z) OVER w AS z2
         FROM points WINDOW w AS (PARTITION BY email ORDER BY t)),
owned AS (SELECT s.*, o.email FROM ({STEP_TRAINER_TRUSTED_STRICT_SQL}) AS s
          JOIN (SELECT DISTINCT serialNumber, email FROM ({CUSTOMERS_CURATED_STRICT_SQL}) AS c) AS o USING (serialNumber))
SELECT sensorReadingTime, serialNumber, distanceFromObject, x + (x2 - x) * f AS x, y + (y2 - y) * f AS y, z + (z2 - z) * f AS z
FROM (SELECT *, (sensorReadingTime - t) / (t2 - t) AS f
      FROM owned ASOF JOIN gaps ON owned.email = gaps.email AND owned.sensorReadingTime >= gaps.t) AS placed
WHERE sensorReadingTime > t AND t2 - t <= 1000
"""

DAILY_STEPS_SQL = f"""
WITH moments AS (
  SELECT "user", "timeStamp" AS t, max(round(sqrt(x * x + y * y + z * z), 6)) AS size
  FROM ({ACCELEROMETER_TRUSTED_STRICT_SQL}) AS a
  WHERE "timeStamp" IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL GROUP BY 1, 2),
rises AS (SELECT *, size > 1.2 AND lag(size) OVER w <= 1.2 AND t - lag(t) OVER w <= 1000 AS is_step
          FROM moments WINDOW w AS (PARTITION BY "user" ORDER BY t))
SELECT "user", CAST(make_timestamp(t * 1000) AS DATE) AS day, count(*) AS readings, count(*) FILTER (is_step) AS steps FROM rises GROUP BY 1, 2
"""
