"""The ten stage jobs and both curation runs against their reference SQL."""

import pytest

from conftest import assert_same_bag, rows_of, sql_rows
from motionlake.plans import curation_jobs as jobs

CASES = [
    ("customer_trusted", jobs.CUSTOMER_TRUSTED_SQL),
    ("customer_trusted_strict", jobs.CUSTOMER_TRUSTED_STRICT_SQL),
    ("accelerometer_trusted", jobs.ACCELEROMETER_TRUSTED_SQL),
    ("accelerometer_trusted_strict", jobs.ACCELEROMETER_TRUSTED_STRICT_SQL),
    ("customers_curated", jobs.CUSTOMERS_CURATED_SQL),
    ("customers_curated_strict", jobs.CUSTOMERS_CURATED_STRICT_SQL),
    ("step_trainer_trusted", jobs.STEP_TRAINER_TRUSTED_SQL),
    ("step_trainer_trusted_strict", jobs.STEP_TRAINER_TRUSTED_STRICT_SQL),
    ("machine_learning_curated", jobs.MACHINE_LEARNING_CURATED_SQL),
    ("training_set_strict", jobs.TRAINING_SET_STRICT_SQL),
    ("customers_with_readings", jobs.CUSTOMERS_WITH_READINGS_SQL),
    ("curate_all_zones", jobs.CURATE_ALL_ZONES_SQL),
    ("curate_all_zones_strict", jobs.CURATE_ALL_ZONES_STRICT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_bag(rows_of(df), sql_rows(sf001, sql))


@pytest.mark.parametrize("name,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_job_on_odd_tables(spark, odd, name, sql):
    df = getattr(jobs, name)(spark, odd)
    assert_same_bag(rows_of(df), sql_rows(odd, sql))


def test_published_tables_readable_by_name_and_path(spark, sf0001):
    from motionlake.lake import Lake

    jobs.curate_all_zones(spark, sf0001)
    lake = Lake.from_session(spark)
    for name, zone in [("customer_trusted", "trusted"), ("machine_learning_curated", "curated")]:
        by_name = lake.table(name).count()
        fmt = "json" if name == "customer_trusted" else "parquet"
        by_path = spark.read.format(fmt).load(lake.location(name)).count()
        assert f"/{zone}/{name}/" in lake.location(name)
        assert by_name == by_path


def test_rerun_gives_same_tables(spark, sf0001):
    first = rows_of(jobs.curate_all_zones(spark, sf0001))
    second = rows_of(jobs.curate_all_zones(spark, sf0001))
    assert first == second


@pytest.mark.parametrize("mode", ["literal", "strict"])
def test_published_tables_equal_the_stages(spark, sf0001, mode):
    """Stages chained through published tables (JSON for trusted customers) equal the direct computation."""
    from collections import Counter

    from motionlake.lake import Lake
    from motionlake.plans import stages
    from motionlake.plans.curation import curate, register_landing_files
    from motionlake.sources.tables import landing_feeds

    base = Lake.from_session(spark)
    lake = Lake(spark, base.scratch(f"fidelity-{mode}"), f"fidelity_{mode}")
    register_landing_files(lake, sf0001)
    curate(lake, mode=mode)
    feeds = landing_feeds(spark, sf0001)
    direct = stages.run_stages(feeds.customers, feeds.readings, feeds.steps, mode=mode)
    for name, df in direct.items():
        published = lake.table(name).select(*df.columns)
        assert published.schema == df.schema or [f.dataType for f in published.schema] == [f.dataType for f in df.schema]
        assert Counter(map(tuple, published.collect())) == Counter(map(tuple, df.collect())), name


def test_both_modes_at_the_same_time(spark, sf0001):
    """Literal and strict runs share table names but never each other's rows."""
    from concurrent.futures import ThreadPoolExecutor

    runs = [jobs.curate_all_zones, jobs.curate_all_zones_strict, jobs.machine_learning_curated, jobs.training_set_strict] * 2
    alone = [rows_of(run(spark, sf0001)) for run in runs[:4]]
    with ThreadPoolExecutor(4) as pool:
        together = [*pool.map(lambda run: rows_of(run(spark, sf0001)), runs)]
    assert together == alone * 2


def test_failed_write_keeps_the_old_table(spark, sf0001):
    from motionlake.lake import Lake

    lake = Lake.from_session(spark)
    lake.publish(spark.range(5), "trusted", "kept_table")
    with pytest.raises(Exception, match="made up"):
        lake.publish(spark.range(3).selectExpr("CASE WHEN id < 9 THEN raise_error('made up') ELSE id END AS id"), "trusted", "kept_table")
    assert lake.table("kept_table").count() == 5
