"""Interpolated motion and steps per day against reference SQL and stated answers."""

import datetime

import pytest

from conftest import assert_same_bag, rows_of, sql_rows
from motionlake.plans import motion
from motionlake.schemas import ACCELEROMETER, STEP_TRAINER

CASES = [(motion.motion_between_readings, motion.MOTION_BETWEEN_READINGS_SQL), (motion.daily_steps, motion.DAILY_STEPS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["between", "steps"])
def test_jobs_match_reference_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        want = sql_rows(root, sql, digits=6)
        assert want
        assert_same_bag(rows_of(job(spark, root), digits=6), want)


def test_motion_lies_on_the_line_between_two_readings(spark):
    hour = motion.STRETCH_MS
    points = [(hour - 400, 0.0), (hour + 600, 10.0), (hour + 600, 30.0), (hour + 1700, 0.0), (5 * hour, 1.0)]
    readings = spark.createDataFrame([("a", t, x, 1.0, -x) for t, x in points] + [("a", hour, None, 0.0, 0.0)], ACCELEROMETER)
    times = [hour - 500, hour - 400, hour - 150, hour - 150, hour + 100, hour + 600, hour + 700, 5 * hour + 1, None]
    steps = spark.createDataFrame([(t, "d", 7) for t in times] + [(hour, "other", 7)], STEP_TRAINER)
    owners = spark.createDataFrame([("d", "a")], "serialNumber string, email string")
    got = rows_of(motion.between_readings(steps, readings, owners))
    assert got == [(hour - 150, "d", 7, 5.0, 1.0, -5.0)] * 2 + [(hour + 100, "d", 7, 10.0, 1.0, -10.0)]


def test_steps_are_rises_within_a_second(spark):
    midnight = 20_000 * 86_400_000
    sizes = [(-900, 1.0), (100, 1.3), (300, 1.4), (500, 1.2), (500, 1.0), (700, 1.3), (1701, 1.0), (2702, 1.5)]
    rows = [("a", midnight + t, size, 0.0, 0.0) for t, size in sizes]
    got = rows_of(motion.steps_per_day(spark.createDataFrame(rows * 2 + [("a", None, 9.0, 0.0, 0.0)], ACCELEROMETER)))
    day = datetime.date(2024, 10, 4)
    assert got == [("a", (day - datetime.timedelta(1)).isoformat(), 1, 0), ("a", day.isoformat(), 6, 2)]
