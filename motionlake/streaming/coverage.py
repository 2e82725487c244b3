"""How many streamed device readings find a phone reading of an owner within a day."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from motionlake.functions.time import DAY_MS, HOUR_MS, floor_to, utc_date
from motionlake.lake import Lake
from motionlake.plans import stages
from motionlake.streaming.jobs import _run_to_files, line_stream, typed_stream


def run_pairing_coverage_stream(
    spark: SparkSession, source: str, lake: Lake, checkpoint: str, curated: DataFrame, state_partitions: int | None = None
) -> DataFrame:
    """Per device and UTC day: device readings delivered so far, and the share that is paired.

    A reading is paired once a phone reading of an owner of the device, of exactly
    its time, has landed at most a day before or after it. The state of a device and
    an hour of readings holds the times and landing times of both kinds. A timer drops
    each when a day has passed, since no partner can follow. Every change is appended
    to the table ``pairing_changes`` as it happens, by hour, so readings count before
    their partner comes, and also if it never does.
    """
    limit = DAY_MS * 1000

    # Defined here so that it is shipped to the Python workers by value.
    def pair(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = state.get if state.exists else ([], [], [], [])
        waiting, phone = (pd.DataFrame({"time": t, "landed": at}, dtype="int64") for t, at in (known[:2], known[2:]))
        if not state.hasTimedOut:
            new = pd.concat(batches)
            arrived = new.loc[~new["is_phone"], ["time", "landed"]]
            waiting = pd.concat([waiting, arrived]).sort_values("landed")
            phone = pd.concat([phone, new.loc[new["is_phone"], ["time", "landed"]]]).drop_duplicates().sort_values("landed")
            partners = phone.assign(found=True)
            nearest = pd.merge_asof(waiting, partners, on="landed", by="time", direction="nearest", tolerance=limit)
            alone = nearest["found"].isna().to_numpy()
            if len(arrived) or not alone.all():
                yield pd.DataFrame({"serialNumber": [key[0]], "time": [key[1]], "arrived": [len(arrived)], "paired": [int((~alone).sum())]})
            waiting = waiting[alone]
        now = state.getCurrentWatermarkMs()
        waiting, phone = (rows[(rows["landed"] + limit) // 1000 + 1 > now] for rows in (waiting, phone))
        if len(waiting) or len(phone):
            state.update(tuple(rows[c].tolist() for rows in (waiting, phone) for c in ("time", "landed")))
            first = min(rows["landed"].min() for rows in (waiting, phone) if len(rows))
            state.setTimeoutTimestamp(int(first + limit) // 1000 + 1)
        elif state.exists:
            state.remove()

    def landed(feed: str) -> DataFrame:
        return typed_stream(line_stream(spark, source), feed, "landed_at")

    device = landed("step_trainer").select("serialNumber", F.col("sensorReadingTime").alias("time"), "landed_at", F.lit(False).alias("is_phone"))
    owners = stages.owners(curated).withColumnRenamed("email", "user")
    phone = landed("accelerometer").join(owners, "user").select(
        "serialNumber", F.col("timeStamp").alias("time"), "landed_at", F.lit(True).alias("is_phone")
    )
    events = device.unionByName(phone).dropna(subset=["serialNumber", "time"]).withWatermark("landed_at", "1 minute")
    events = events.withColumns({"landed": F.unix_micros("landed_at"), "hour": floor_to("time", HOUR_MS)})
    changes = events.groupBy("serialNumber", "hour").applyInPandasWithState(
        pair, "serialNumber string, time long, arrived long, paired long",
        "waiting array<long>, waiting_landed array<long>, phone array<long>, phone_landed array<long>",
        "append", GroupStateTimeout.EventTimeTimeout,
    )
    changes = _run_to_files(changes, lake, "curated", "pairing_changes", checkpoint, state_partitions)
    totals = changes.groupBy("serialNumber", utc_date("time").alias("reading_date")).agg(
        F.sum("arrived").alias("step_readings"), F.sum("paired").alias("paired")
    )
    return totals.withColumn("share", F.col("paired") / F.col("step_readings"))
