"""Declared schemas of the three landing feeds and of delivered line files.

Every field is nullable; no column is a key. Times are integer epoch
milliseconds exactly as the feeds deliver them.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER = T.StructType(
    [
        T.StructField("customerName", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("birthDay", T.StringType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("registrationDate", T.LongType()),
        T.StructField("lastUpdateDate", T.LongType()),
        T.StructField("shareWithResearchAsOfDate", T.LongType()),
        T.StructField("shareWithPublicAsOfDate", T.LongType()),
    ]
)

ACCELEROMETER = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("timeStamp", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

STEP_TRAINER = T.StructType(
    [
        T.StructField("sensorReadingTime", T.LongType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("distanceFromObject", T.IntegerType()),
    ]
)

# One row per line of a delivered JSON Lines file.
LANDING_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Feed name in delivered files -> (landing table name, declared schema).
FEEDS = {
    "customer": ("customer_landing", CUSTOMER),
    "accelerometer": ("accelerometer_landing", ACCELEROMETER),
    "step_trainer": ("step_trainer_landing", STEP_TRAINER),
}

# Event-time field of each feed, used for lateness and streaming watermarks.
EVENT_TIME = {
    "customer": "lastUpdateDate",
    "accelerometer": "timeStamp",
    "step_trainer": "sensorReadingTime",
}

CONSENT = "shareWithResearchAsOfDate"
PUBLIC_CONSENT = "shareWithPublicAsOfDate"

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER.fields]
ACCELEROMETER_COLUMNS = [f.name for f in ACCELEROMETER.fields]
STEP_TRAINER_COLUMNS = [f.name for f in STEP_TRAINER.fields]
