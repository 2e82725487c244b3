"""Jobs over delivered lines against reference SQL, and the strict line typing on made-up lines."""

import pytest

from conftest import assert_same_bag, rows_of, sql_rows
from motionlake.plans import line_jobs as jobs

CASES = [
    ("accelerometer_lines_declared_read", jobs.ACCELEROMETER_LINES_DECLARED_READ_SQL),
    ("accelerometer_lines_skip_malformed", jobs.ACCELEROMETER_LINES_SKIP_MALFORMED_SQL),
    ("step_trainer_lines_skip_malformed", jobs.STEP_TRAINER_LINES_SKIP_MALFORMED_SQL),
    ("landing_quarantine", jobs.LANDING_QUARANTINE_SQL),
    ("landing_schema_drift", jobs.LANDING_SCHEMA_DRIFT_SQL),
    ("late_delivery_report", jobs.LATE_DELIVERY_REPORT_SQL),
    ("redelivered_files", jobs.REDELIVERED_FILES_SQL),
    ("customer_trusted_merge", jobs.CUSTOMER_TRUSTED_MERGE_SQL),
    ("consent_withdrawal_purge", jobs.CONSENT_WITHDRAWAL_PURGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_line_job_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(rows_of(getattr(jobs, name)(spark, root)), sql_rows(root, sql))


# Made-up delivered lines covering each way a line can be bad.
DIRTY = [
    '{"user":"ok","timeStamp":1,"x":1.0,"y":0.0,"z":0.0}',
    '{"user":"case","timestamp":2,"x":1.0,"y":0.0,"z":0.0}',
    '{"user":"type","timeStamp":"abc","x":1.0,"y":0.0,"z":0.0}',
    '{"user":"quoted","timeStamp":"4","x":1.0,"y":0.0,"z":0.0}',
    '{"user":"extra","timeStamp":5,"x":1.0,"y":0.0,"z":0.0,"w":9}',
    '{"user":"sparse"}',
    "not json",
    '{"user":"cut","timeStamp":8,',
    "",
    "   ",
    '{"user":"two"} {"user":"objects"}',
    '{"user":"bracket"}]',
    "[1, 2]",
    '  {"user":"padded","timeStamp":9,"x":1,"y":2,"z":3}  ',
    '{"user":"fraction","timeStamp":10.5}',
]


def test_declared_read_and_skip_malformed(spark):
    from motionlake.schemas import ACCELEROMETER
    from motionlake.sources.json_lines import read_lines_declared, read_lines_skip_malformed

    lines = spark.createDataFrame([(line,) for line in DIRTY], "line string")
    declared = read_lines_declared(lines, ACCELEROMETER).collect()
    assert len(declared) == len(DIRTY) - 2
    skipped = read_lines_skip_malformed(lines, ACCELEROMETER)
    users = sorted(r.user for r in skipped.collect())
    assert users == sorted(["ok", "case", "type", "quoted", "extra", "sparse", "padded", "fraction"])
    assert skipped.count() == skipped.select("user").count() == 8
    times = {r.user: r.timeStamp for r in skipped.collect()}
    assert times == {"ok": 1, "case": None, "type": None, "quoted": None, "extra": 5, "sparse": None,
                     "padded": 9, "fraction": None}
    padded = [r for r in skipped.collect() if r.user == "padded"][0]
    assert (padded.x, padded.y, padded.z) == (1.0, 2.0, 3.0)


def test_merge_is_order_independent_and_idempotent(spark):
    from motionlake.lake import Lake

    lake = Lake(spark, Lake.from_session(spark).scratch("merge-order"), "merge_order_test")
    merge = jobs.customer_merge(lake)
    cols = "customerName string, email string, phone string, birthDay string, serialNumber string, " \
           "registrationDate long, lastUpdateDate long, shareWithResearchAsOfDate long, shareWithPublicAsOfDate long"
    # Made-up customer versions: p consents then withdraws; q only consents.
    v1 = spark.createDataFrame([("P", "p", "1", "d", "s1", 1, 10, 5, None)], cols)
    v2 = spark.createDataFrame([("P", "p", "1", "d", "s1", 1, 20, 0, None), ("Q", "q", "2", "d", "s2", 1, 5, 3, None)], cols)
    merge.initialize(v1)
    merge.apply(v2)
    forward = sorted(r.email for r in lake.table("customer_trusted_current").collect())
    merge.initialize(v2)
    merge.apply(v1)
    merge.apply(v1)
    backward = sorted(r.email for r in lake.table("customer_trusted_current").collect())
    assert forward == backward == ["q"]


def test_purge_removes_withdrawn_people_and_survives_rerun(spark, sf001):
    from pyspark.sql import functions as F

    from motionlake.lake import Lake
    from motionlake.plans import curation_jobs

    lake = Lake.from_session(spark)
    curation_jobs.curate_all_zones(spark, sf001)
    purged = jobs.consent_withdrawal_purge(spark, sf001)
    emails = [r.email for r in purged.collect()]
    assert emails
    for _ in range(2):
        for table, column in [("customer_trusted", "email"), ("accelerometer_trusted", "user")]:
            assert lake.table(table).where(F.col(column).isin(emails)).count() == 0
        jobs.consent_withdrawal_purge(spark, sf001)
    logged = {r.email for r in lake.table(jobs.PURGE_LOG).select("email").distinct().collect()}
    assert set(emails) <= logged


def test_curation_honours_the_purge_log(spark, sf0001):
    from pyspark.sql import functions as F

    from motionlake.lake import Lake
    from motionlake.plans.curation import curate, register_landing_files

    base = Lake.from_session(spark)
    lake = Lake(spark, base.scratch("purge-aware"), "purge_aware_test")
    register_landing_files(lake, sf0001)
    before = {r.table_name: r.row_count for r in curate(lake, mode="literal").collect()}
    from motionlake.sources.tables import landing_feeds, landing_lines

    feeds = landing_feeds(spark, sf0001)
    records = jobs.customer_records(feeds.customers, landing_lines(spark, sf0001))
    purged = jobs.withdrawals(records, feeds.readings, feeds.steps)
    emails = [r.email for r in purged.collect()]
    assert emails
    devices = records.where(F.col("serialNumber").isNotNull()).select("email", "serialNumber").distinct()
    jobs.apply_purge(lake, purged, devices)
    after = {r.table_name: r.row_count for r in curate(lake, mode="literal").collect()}
    assert lake.table("customer_trusted").where(F.col("email").isin(emails)).count() == 0
    assert lake.table("accelerometer_trusted").where(F.col("user").isin(emails)).count() == 0
    assert after["customer_trusted"] < before["customer_trusted"]
    all_landed = {r.table_name: r.row_count for r in curate(lake, mode="literal", honour_purges=False).collect()}
    assert all_landed == before


def test_purge_spares_people_who_consent_again_and_keeps_only_tombstones(spark):
    from motionlake.lake import Lake
    from motionlake.schemas import CONSENT, CUSTOMER

    lake = Lake(spark, Lake.from_session(spark).scratch("renewed-consent"), "renewed_consent_test")
    # Made-up people: both withdrew at 10; b consented again at 20.
    person = {"phone": "1", "serialNumber": None, "lastUpdateDate": 10, CONSENT: 0}
    rows = [{f.name: None for f in CUSTOMER.fields} | person | {"email": e} for e in ("a@example.com", "b@example.com")]
    published = spark.createDataFrame(rows, CUSTOMER)
    for table in ("customers_curated", "customer_versions"):
        lake.publish(published, "trusted", table)
    gone = spark.createDataFrame([("a@example.com", 10), ("b@example.com", 10)], "email string, withdrawn_at long")
    devices = spark.createDataFrame([], "email string, serialNumber string")
    again = spark.createDataFrame([("b@example.com", 20)], "email string, renewed_at long")
    jobs.apply_purge(lake, gone, devices, again)
    assert [r.email for r in lake.table("customers_curated").collect()] == ["b@example.com"]
    state = {r.email: (r.phone, r.lastUpdateDate) for r in lake.table("customer_versions").collect()}
    assert state == {"a@example.com": (None, 10), "b@example.com": ("1", 10)}
    # Older and equally old records of a purged person, delivered again, restore nobody; a later one does.
    merge = jobs.customer_merge(lake)
    again = person | {"email": "a@example.com", "customerName": "Z", CONSENT: 5}
    for date, people in ((None, []), (9, []), (10, []), (11, ["a@example.com"])):
        row = {f.name: None for f in CUSTOMER.fields} | again | {"lastUpdateDate": date}
        merged = merge.apply(spark.createDataFrame([row], CUSTOMER))
        assert [r.email for r in merged.collect()] == people and merged.columns == CUSTOMER.names


def test_quarantine_leaves_the_landing_tables_alone(spark, sf0001):
    from motionlake.lake import Lake
    from motionlake.plans.curation import register_landing_files

    lake = Lake(spark, Lake.from_session(spark).scratch("accepted"), "accepted_lines_test")
    register_landing_files(lake, sf0001)
    before = lake.table("accelerometer_landing").count()
    status = jobs.publish_quarantine(lake, jobs.landing_lines(spark, sf0001))
    assert lake.table("accelerometer_landing").count() == before
    assert lake.table("accelerometer_accepted").count() == status.where("feed = 'accelerometer' AND status = 'ok'").count()
