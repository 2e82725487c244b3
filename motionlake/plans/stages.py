"""The five curation stages, in two modes.

``literal`` applies each stage's own rule: three different consent tests,
inner joins that multiply rows by duplicate customer records, and a
training table that pairs readings on time alone and carries personal
columns. ``strict`` keeps the research-consent promise end to end: consent above 0
everywhere, semi-joins so that duplicate customer records never multiply
rows, and a training table that pairs a device only with its owner's phone.

Every function takes and returns DataFrames and never collects rows. The
customer feed must be a current snapshot: no stage reads
``lastUpdateDate``, so an old consenting record counts as much as a newer
refusal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.functions.predicates import all_present, not_zero, positive
from motionlake.operators.joins import enrich, join_splitting_hot_keys, keep_matching, match_rows
from motionlake.schemas import (
    ACCELEROMETER_COLUMNS,
    CONSENT,
    CUSTOMER_COLUMNS,
    STEP_TRAINER_COLUMNS,
)

MODES = ("literal", "strict")

SENSOR_COLUMNS = STEP_TRAINER_COLUMNS + ["x", "y", "z"]
TRAINING_LITERAL_COLUMNS = SENSOR_COLUMNS + [c for c in CUSTOMER_COLUMNS if c != "serialNumber"]


def _check(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def customer_trusted(customers: DataFrame, *, mode: str) -> DataFrame:
    """Customer records allowed into the trusted zone.

    literal: consent is not exactly 0 (NULL and negative pass).
    strict: consent above 0.
    """
    _check(mode)
    test = not_zero(CONSENT) if mode == "literal" else positive(CONSENT)
    return customers.where(test).select(*CUSTOMER_COLUMNS)


def accelerometer_trusted(readings: DataFrame, trusted: DataFrame, *, mode: str) -> DataFrame:
    """Readings of trusted customers, matched on ``user`` = ``email``.

    literal: once per trusted record with non-NULL consent (an inner join).
    strict: once per reading whose user has a record with consent above 0.
    """
    _check(mode)
    if mode == "literal":
        out = match_rows(readings, trusted, "user", "email", where=F.col(CONSENT).isNotNull())
    else:
        out = keep_matching(readings, trusted.where(positive(CONSENT)), "user", "email")
    return out.select(*ACCELEROMETER_COLUMNS)


def customers_curated(customers: DataFrame, readings: DataFrame | None = None, *, mode: str) -> DataFrame:
    """Customers with a device, ready to be linked to step readings.

    literal: landing records with non-NULL consent and serial; readings are
    not consulted.
    strict: records with consent above 0, a serial and at least one reading.
    """
    _check(mode)
    if mode == "literal":
        return customers.where(all_present(CONSENT, "serialNumber")).select(*CUSTOMER_COLUMNS)
    if readings is None:
        raise ValueError("strict customers_curated needs the accelerometer readings")
    consenting = customers.where(positive(CONSENT) & F.col("serialNumber").isNotNull())
    return keep_matching(consenting, readings, "email", "user", dedupe_right=True).select(*CUSTOMER_COLUMNS)


def step_trainer_trusted(steps: DataFrame, curated: DataFrame, *, mode: str) -> DataFrame:
    """Step readings of curated devices, matched on ``serialNumber``.

    literal: once per curated record with that serial.
    strict: each reading once.
    """
    _check(mode)
    if mode == "literal":
        out = match_rows(steps, curated, "serialNumber", "serialNumber")
    else:
        out = keep_matching(steps, curated, "serialNumber", "serialNumber")
    return out.select(*STEP_TRAINER_COLUMNS)


def owners(curated: DataFrame) -> DataFrame:
    """Distinct (serialNumber, email) pairs: who owns which device."""
    return (
        curated.where(F.col("serialNumber").isNotNull() & F.col("email").isNotNull())
        .select("serialNumber", "email")
        .distinct()
    )


def machine_learning_curated(
    steps: DataFrame, readings: DataFrame, customers: DataFrame, *, mode: str
) -> DataFrame:
    """The training table.

    literal: every (step, reading, customer) with equal times, the step's
    serial on the customer record and that record's consent above 0; whose
    reading it is plays no part. Sensor columns, then the customer's other
    columns. ``customers`` is the trusted customer table.

    strict: every (step, owner, reading) where the owner holds the step's
    device and the reading is the owner's at the same instant; sensor
    columns only. ``customers`` is the strictly curated customer table.

    In literal mode the consenting customers are attached to the steps
    before the time join, which keeps the many-to-many time pairing of
    steps without a consenting owner out of the plan; the bag of rows is
    the same in either order.
    """
    _check(mode)
    if mode == "literal":
        consenting = customers.where(positive(CONSENT)).select(*CUSTOMER_COLUMNS)
        steps_with_owner = enrich(steps.select(*STEP_TRAINER_COLUMNS), consenting, "serialNumber")
        motion = readings.select(F.col("timeStamp").alias("_t"), "x", "y", "z")
        paired = steps_with_owner.join(motion, steps_with_owner["sensorReadingTime"] == motion["_t"], "inner")
        return paired.select(*TRAINING_LITERAL_COLUMNS)
    pairs = owners(customers)
    owned = join_splitting_hot_keys(steps.select(*STEP_TRAINER_COLUMNS), pairs, ["serialNumber"])
    motion = readings.select(F.col("user").alias("email"), F.col("timeStamp").alias("sensorReadingTime"), "x", "y", "z")
    # Joining on (email, time) hashes on both keys, so one very active user
    # spreads over many partitions instead of landing in one task.
    paired = owned.join(motion, ["email", "sensorReadingTime"], "inner")
    return paired.select(*SENSOR_COLUMNS)


def customers_with_readings(trusted: DataFrame, readings_trusted: DataFrame) -> DataFrame:
    """Trusted customer records with at least one trusted reading, each kept once."""
    return keep_matching(trusted, readings_trusted, "email", "user", dedupe_right=True).select(*CUSTOMER_COLUMNS)


def run_stages(
    customers: DataFrame, readings: DataFrame, steps: DataFrame, *, mode: str, with_training: bool = True
) -> dict[str, DataFrame]:
    """The stages from the landing feeds, by output table name; ``with_training=False`` leaves out the training table."""
    trusted = customer_trusted(customers, mode=mode)
    readings_trusted = accelerometer_trusted(readings, trusted, mode=mode)
    curated = customers_curated(customers, readings, mode=mode)
    steps_trusted = step_trainer_trusted(steps, curated, mode=mode)
    out = {
        "customer_trusted": trusted,
        "accelerometer_trusted": readings_trusted,
        "customers_curated": curated,
        "step_trainer_trusted": steps_trusted,
    }
    if with_training:
        out["machine_learning_curated"] = machine_learning_curated(
            steps_trusted, readings_trusted, trusted if mode == "literal" else curated, mode=mode
        )
    return out
