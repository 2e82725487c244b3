"""The stages on a hand-built fixture of edge cases, with the expected rows of each mode.

All rows are made up for the test. E-mail ``a`` stands for ``a@example.com``.
"""

from collections import Counter

import pytest

from motionlake.plans import stages
from motionlake.plans.sensor_reports import association_audit

CUSTOMERS = [
    # name, e-mail, serial, consent
    ("c1", "a", "S1", 1000),
    ("c2", "b", "S2", 0),
    ("c3", "c", "S3", None),
    ("c4", "d", "S4", -1),
    ("c5", "e", None, 1000),
    ("c6", "f", "S6", 1000),
    ("c7", "g", "S7", 1000),
    ("c8", "g", "S7", 1000),
    ("c9", "h", "S1", 0),
    ("c10", None, "S10", 1000),
]
READINGS = [
    # x identifies the row; user, time
    (1, "a", 2000), (2, "a", 500), (3, "b", 3000), (4, "c", 4000), (5, "d", 5000),
    (6, "e", 2000), (7, "g", 7000), (8, "z", 2000), (9, None, 2000), (10, "a", None),
]
STEPS = [
    # distance identifies the row; serial, time
    (1, "S1", 2000), (2, "S1", 500), (3, "S2", 3000), (4, "S3", 4000), (5, "S4", 5000), (6, "S6", 2001),
    (7, "S7", 7000), (8, "S99", 2000), (9, None, 2000), (10, "S1", None), (11, "S6", 5000),
]


def _email(e):
    return None if e is None else f"{e}@example.com"


@pytest.fixture(scope="module")
def feeds(spark):
    customers = spark.createDataFrame(
        [(n, _email(e), "5550000000", "1990-01-01", s, 100, 100 + i, c, None)
         for i, (n, e, s, c) in enumerate(CUSTOMERS, start=1)],
        "customerName string, email string, phone string, birthDay string, serialNumber string, "
        "registrationDate long, lastUpdateDate long, shareWithResearchAsOfDate long, shareWithPublicAsOfDate long",
    )
    readings = spark.createDataFrame(
        [(_email(u), t, float(x), 0.5, -0.5) for x, u, t in READINGS],
        "user string, timeStamp long, x double, y double, z double",
    )
    steps = spark.createDataFrame(
        [(t, s, d) for d, s, t in STEPS], "sensorReadingTime long, serialNumber string, distanceFromObject int"
    )
    return customers, readings, steps


def _names(df):
    return Counter(r.customerName for r in df.collect())


EXPECTED = {
    "literal": {
        "customer_trusted": ["c1", "c3", "c4", "c5", "c6", "c7", "c8", "c10"],
        "accelerometer_trusted": [1, 2, 5, 6, 7, 7, 10],
        "customers_curated": ["c1", "c2", "c4", "c6", "c7", "c8", "c9", "c10"],
        "step_trainer_trusted": [1, 1, 2, 2, 3, 5, 6, 7, 7, 10, 10, 11],
        "machine_learning_curated": [(1, 1)] * 2 + [(1, 6)] * 2 + [(2, 2)] * 2 + [(7, 7)] * 8 + [(11, 5)],
    },
    "strict": {
        "customer_trusted": ["c1", "c5", "c6", "c7", "c8", "c10"],
        "accelerometer_trusted": [1, 2, 6, 7, 10],
        "customers_curated": ["c1", "c7", "c8"],
        "step_trainer_trusted": [1, 2, 7, 10],
        "machine_learning_curated": [(1, 1), (2, 2), (7, 7)],
    },
}


@pytest.mark.parametrize("mode", ["literal", "strict"])
def test_stage_rows(feeds, mode):
    out = stages.run_stages(*feeds, mode=mode)
    want = EXPECTED[mode]
    assert _names(out["customer_trusted"]) == Counter(want["customer_trusted"])
    assert Counter(int(r.x) for r in out["accelerometer_trusted"].collect()) == Counter(want["accelerometer_trusted"])
    assert _names(out["customers_curated"]) == Counter(want["customers_curated"])
    assert Counter(r.distanceFromObject for r in out["step_trainer_trusted"].collect()) == Counter(
        want["step_trainer_trusted"]
    )
    pairs = Counter((r.distanceFromObject, int(r.x)) for r in out["machine_learning_curated"].collect())
    assert pairs == Counter(want["machine_learning_curated"])


def test_literal_training_columns(feeds):
    out = stages.run_stages(*feeds, mode="literal")["machine_learning_curated"]
    assert out.columns == stages.TRAINING_LITERAL_COLUMNS
    assert len(out.columns) == 14


def test_customers_with_readings(feeds):
    out = stages.run_stages(*feeds, mode="literal")
    kept = stages.customers_with_readings(out["customer_trusted"], out["accelerometer_trusted"])
    assert _names(kept) == Counter(["c1", "c4", "c5", "c7", "c8"])


def test_association_audit(feeds):
    customers, _, steps = feeds
    got = {r.status: r.readings for r in association_audit(steps, customers).collect()}
    assert got == {"ok": 5, "shared": 3, "duplicated": 1, "unregistered": 1, "no_serial": 1}


def test_duplicating_a_customer_leaves_strict_tables_unchanged(feeds):
    customers, readings, steps = feeds
    base = stages.run_stages(customers, readings, steps, mode="strict")
    doubled = stages.run_stages(customers.unionByName(customers.limit(3)), readings, steps, mode="strict")
    for name in ("accelerometer_trusted", "step_trainer_trusted", "machine_learning_curated"):
        assert Counter(map(tuple, base[name].collect())) == Counter(map(tuple, doubled[name].collect()))


def test_strict_rows_trace_to_a_consenting_owner(feeds):
    customers, readings, steps = feeds
    out = stages.run_stages(customers, readings, steps, mode="strict")["machine_learning_curated"]
    owners = {(c[2], c[1]) for c in CUSTOMERS if c[3] is not None and c[3] > 0 and c[1] and c[2]}
    by_x = {float(x): u for x, u, _ in READINGS}
    for row in out.collect():
        assert (row.serialNumber, by_x[row.x]) in owners


def test_plans_push_consent_and_avoid_python_and_products(feeds):
    customers, readings, steps = feeds
    for mode in ("literal", "strict"):
        for name, df in stages.run_stages(customers, readings, steps, mode=mode).items():
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
            assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_consent_filter_reaches_the_parquet_scan(spark, sf0001):
    from motionlake.sources.tables import landing_feeds

    feeds = landing_feeds(spark, sf0001)
    df = stages.customer_trusted(feeds.customers, mode="strict")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(shareWithResearchAsOfDate), GreaterThan(shareWithResearchAsOfDate,0)]" in plan
