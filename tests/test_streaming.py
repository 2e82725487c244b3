"""Streaming jobs on made-up deliveries: restarts, the one-day pairing limit and hour closing."""

from datetime import datetime, timedelta

from motionlake.lake import Lake
from motionlake.schemas import LANDING_LINES
from motionlake.streaming import coverage

T0 = datetime(2026, 2, 1, 0, 0, 0)
MS0 = int((T0 - datetime(1970, 1, 1)).total_seconds() * 1000)


def _fresh(spark, name):
    base = Lake.from_session(spark)
    root = base.scratch(name)
    return Lake(spark, root, f"{name}_{abs(hash(root)) % 10**9}"), f"{root}/drops", f"{root}/ck"


def _drop(spark, path, rows):
    spark.createDataFrame(rows, LANDING_LINES).coalesce(1).write.mode("append").parquet(path)


def _line(feed, landed, text, n=[0]):
    n[0] += 1
    return (f"landing/{feed}/f{n[0]}.json", 1, feed, landed, text)


def _customers(spark):
    # Made-up customer: owner of device d1, consenting.
    return spark.createDataFrame(
        [("Ann", "ann@example.com", "1", "1990-01-01", "d1", 1, 1, 5, None)],
        "customerName string, email string, phone string, birthDay string, serialNumber string, "
        "registrationDate long, lastUpdateDate long, shareWithResearchAsOfDate long, shareWithPublicAsOfDate long",
    )


def test_coverage_stream_keeps_one_state_for_an_hour_of_a_device(spark):
    lake, drops, ck = _fresh(spark, "coverage")
    # Made-up readings of one hour: the phone meets the first at once, the second after 23 hours, the third after two days.
    step = lambda ms, landed: _line("step_trainer", landed, f'{{"sensorReadingTime":{ms},"serialNumber":"d1","distanceFromObject":1}}')
    phone = lambda ms, landed: _line("accelerometer", landed, f'{{"user":"ann@example.com","timeStamp":{ms},"x":0,"y":0,"z":0}}')
    times = [MS0 + 200 * i for i in range(5)]
    _drop(spark, drops, [*(step(t, T0) for t in times), step(times[0], T0), phone(times[0], T0 + timedelta(minutes=5))])
    coverage.run_pairing_coverage_stream(spark, drops, lake, ck, _customers(spark), 2)
    assert [(r.arrived, r.paired) for r in lake.table("pairing_changes").collect()] == [(6, 2)]
    _drop(spark, drops, [phone(times[1], T0 + timedelta(hours=23))])
    coverage.run_pairing_coverage_stream(spark, drops, lake, ck, _customers(spark), 2)
    _drop(spark, drops, [phone(times[2], T0 + timedelta(days=2))])
    out = coverage.run_pairing_coverage_stream(spark, drops, lake, ck, _customers(spark), 2)
    assert [(r.serialNumber, r.step_readings, r.paired, r.share) for r in out.collect()] == [("d1", 6, 3, 0.5)]
