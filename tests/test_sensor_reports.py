"""Sensor and device reports against reference SQL; approximate ones against exact answers."""

import math

import pytest

from conftest import assert_same_bag, duck, rows_of, sql_rows
from motionlake.plans import sensor_reports as reports

CASES = [
    ("readings_before_consent", reports.READINGS_BEFORE_CONSENT_SQL),
    ("accelerometer_trusted_after_consent", reports.ACCELEROMETER_TRUSTED_AFTER_CONSENT_SQL),
    ("orphan_accelerometer_users", reports.ORPHAN_ACCELEROMETER_USERS_SQL),
    ("email_match_gap", reports.EMAIL_MATCH_GAP_SQL),
    ("accelerometer_distinct_readings", reports.ACCELEROMETER_DISTINCT_READINGS_SQL),
    ("accelerometer_trusted_by_day", reports.ACCELEROMETER_TRUSTED_BY_DAY_SQL),
    ("hourly_reading_volume", reports.HOURLY_READING_VOLUME_SQL),
    ("unregistered_device_readings", reports.UNREGISTERED_DEVICE_READINGS_SQL),
    ("time_collision_profile", reports.TIME_COLLISION_PROFILE_SQL),
    ("device_sessions", reports.DEVICE_SESSIONS_SQL),
    ("device_session_features", reports.DEVICE_SESSION_FEATURES_SQL),
    ("device_association_audit", reports.DEVICE_ASSOCIATION_AUDIT_SQL),
    ("cross_person_pairs", reports.CROSS_PERSON_PAIRS_SQL),
    ("device_alignment_coverage", reports.DEVICE_ALIGNMENT_COVERAGE_SQL),
    ("training_set_after_consent", reports.TRAINING_SET_AFTER_CONSENT_SQL),
    ("training_set_mode_gap", reports.TRAINING_SET_MODE_GAP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(rows_of(getattr(reports, name)(spark, root)), sql_rows(root, sql))


def test_motion_magnitude_within_tolerance(spark, sf001):
    got = {r[0]: r[1:] for r in reports.motion_magnitude_by_user(spark, sf001).collect()}
    want = {r[0]: r[1:] for r in duck(sf001).execute(reports.MOTION_MAGNITUDE_BY_USER_SQL).fetchall()}
    assert got.keys() == want.keys()
    for user, (n, mean, std, top) in want.items():
        g = got[user]
        assert g[0] == n
        for a, b in zip(g[1:], (mean, std, top)):
            assert (a is None) == (b is None)
            if a is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_daily_active_users_within_five_percent(spark, sf001):
    got = dict(reports.approx_daily_active_users(spark, sf001).collect())
    exact = dict(
        duck(sf001).execute(
            "SELECT CAST(DATE '1970-01-01' + CAST(floor(timeStamp / 86400000.0) AS INTEGER) AS DATE), "
            "count(DISTINCT user) FROM accelerometer_landing "
            "WHERE user IS NOT NULL AND timeStamp IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert got[day] >= 1 and abs(got[day] - n) <= 0.05 * n


def test_distance_quantiles_within_rank_error(spark, sf001):
    got = {r[0]: r[1:] for r in reports.approx_distance_quantiles(spark, sf001).collect()}
    values = {}
    for serial, d in duck(sf001).execute(
        "SELECT serialNumber, distanceFromObject FROM step_trainer_landing WHERE serialNumber IS NOT NULL"
    ).fetchall():
        values.setdefault(serial, [])
        if d is not None:
            values[serial].append(d)
    assert got.keys() == values.keys()
    for serial, vals in values.items():
        vals.sort()
        n, p50, p95 = got[serial]
        assert n == len(vals)
        for q, v in ((0.5, p50), (0.95, p95)):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            window = vals[max(0, int(target - slack) - 1): int(target + slack)]
            assert v in window


def test_by_day_rewrite_replaces_only_its_days(spark, sf0001):
    from pyspark.sql import functions as F

    from motionlake.lake import Lake

    base = Lake.from_session(spark)
    lake = Lake(spark, base.scratch("by-day"), "by_day_test")
    full = reports.accelerometer_trusted_by_day(spark, sf0001)
    days = sorted({r.reading_date for r in full.select("reading_date").distinct().collect() if r.reading_date})
    assert len(days) >= 2
    lake.publish_partitions(full, "trusted", "accelerometer_trusted_by_day", ["reading_date"])
    assert lake.table("accelerometer_trusted_by_day").count() == full.count()
    one_day = full.where(F.col("reading_date") == days[0]).limit(1)
    lake.publish_partitions(one_day, "trusted", "accelerometer_trusted_by_day", ["reading_date"])
    after = lake.table("accelerometer_trusted_by_day")
    assert after.where(F.col("reading_date") == days[0]).count() == 1
    kept = full.where((F.col("reading_date") != days[0]) | F.col("reading_date").isNull()).count()
    assert after.where((F.col("reading_date") != days[0]) | F.col("reading_date").isNull()).count() == kept


def test_hourly_volume_counts_readings_without_a_device(spark):
    from motionlake.plans.sensor_reports import hourly_volume

    readings = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 3_600_000), ("b", None)], "user string, timeStamp long")
    steps = spark.createDataFrame([(5, "s"), (6, None)], "sensorReadingTime long, serialNumber string")
    assert sorted(tuple(r) for r in hourly_volume(readings, steps).collect()) == [
        ("accelerometer", 0, 3, 1), ("accelerometer", 3_600_000, 1, 0), ("step_trainer", 0, 2, 1)
    ]
