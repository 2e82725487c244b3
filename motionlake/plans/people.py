"""People over time, and their motion as a data set for publication."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlake.functions.predicates import positive
from motionlake.lake import Lake
from motionlake.operators.joins import join_splitting_hot_keys
from motionlake.plans.customer_reports import VERSION_ORDER, latest_customers
from motionlake.plans.line_jobs import _DUCK_CUSTOMER_RECORDS, customer_records, landing_lines
from motionlake.schemas import CONSENT, PUBLIC_CONSENT
from motionlake.sources.tables import landing_feeds


def history_of(records: DataFrame) -> DataFrame:
    """Intervals in which a person's device and research consent stay the same.

    Records without e-mail or update date are left out; of those with one
    date the greatest counts. Repeats are reduced by an aggregation before a
    person's versions are put in order.
    """
    dated = records.where(F.col("email").isNotNull() & F.col("lastUpdateDate").isNotNull())
    version = F.max(F.struct(*(c for c in VERSION_ORDER if c not in ("email", "lastUpdateDate")))).alias("version")
    versions = dated.groupBy("email", "lastUpdateDate").agg(version)
    state = F.struct("version.serialNumber", f"version.{CONSENT}")
    in_time = Window.partitionBy("email").orderBy("lastUpdateDate")
    opening = versions.withColumn("state", state).withColumn("before", F.lag("state").over(in_time))
    opening = opening.where(~F.col("state").eqNullSafe(F.col("before")))
    return opening.select(
        "email",
        F.col("lastUpdateDate").alias("valid_from"),
        F.lead("lastUpdateDate").over(in_time).alias("valid_to"),
        "state.serialNumber",
        f"state.{CONSENT}",
    )


def public_motion(customers: DataFrame, readings: DataFrame, secret: str | None = None) -> DataFrame:
    """Readings of people whose latest record agrees to research and to public sharing, without identity.

    ``person_id`` is a keyed digest of the e-mail. By default its key is drawn
    anew and kept nowhere, so two releases cannot be linked; pass ``secret`` to
    keep the ids of an earlier release. Times count from a person's first reading.
    """
    agreed = latest_customers(customers).where(positive(CONSENT) & positive(PUBLIC_CONSENT)).select(F.col("email").alias("user"))
    first = readings.groupBy("user").agg(F.min("timeStamp").alias("first"))
    people = first.join(agreed, "user", "left_semi")
    key = F.lit(secret or secrets.token_hex(32))
    inner = F.sha2(F.concat(key, F.col("user")), 256)
    return join_splitting_hot_keys(readings, people, ["user"]).select(
        F.sha2(F.concat(key, inner), 256).alias("person_id"), (F.col("timeStamp") - F.col("first")).alias("elapsed_ms"), "x", "y", "z"
    )


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Device and research consent of every person by validity interval, from landing and delivered records."""
    return history_of(customer_records(landing_feeds(spark, root).customers, landing_lines(spark, root)))


def public_motion_release(spark: SparkSession, root: str) -> DataFrame:
    """Write the motion data set for publication to a folder of the public zone and return it."""
    feeds = landing_feeds(spark, root)
    return Lake.from_session(spark).publish(public_motion(feeds.customers, feeds.readings), "public", "public_motion_release")


CUSTOMER_HISTORY_SQL = (
    _DUCK_CUSTOMER_RECORDS
    + """,
one AS (SELECT *, row_number() OVER (PARTITION BY email, lastUpdateDate ORDER BY rn) AS place
        FROM lt WHERE lastUpdateDate IS NOT NULL),
led AS (SELECT *, row_number() OVER w AS k, lag(serialNumber) OVER w AS s, lag(shareWithResearchAsOfDate) OVER w AS c
        FROM one WHERE place = 1 WINDOW w AS (PARTITION BY email ORDER BY lastUpdateDate))
SELECT email, lastUpdateDate AS valid_from, lead(lastUpdateDate) OVER (PARTITION BY email ORDER BY lastUpdateDate) AS valid_to,
       serialNumber, shareWithResearchAsOfDate
FROM led
WHERE k = 1 OR s IS DISTINCT FROM serialNumber OR c IS DISTINCT FROM shareWithResearchAsOfDate
"""
)
