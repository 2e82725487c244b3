"""Readers, sinks, landing registration and the row-callable filter, on files the tests write."""

import tempfile

from pyspark.sql import functions as F

from motionlake.lake import Lake
from motionlake.operators.joins import filter_rows
from motionlake.schemas import ACCELEROMETER
from motionlake.sources.tables import read_json, write_json

# Made-up dirty delivery: one good line, a case-variant key, mistyped and quoted
# numbers, an extra field, a sparse record, text, a truncated object, a blank line.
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
]


def _folder(lines):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    import os

    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_declared_schema_read(spark):
    rows = read_json(spark, _folder(DIRTY), ACCELEROMETER).collect()
    assert len(rows) == 8
    assert [r.user for r in rows[-2:]] == [None, None]
    assert sorted(r.user for r in rows if r.timeStamp is not None) == ["extra", "ok"]


def test_skip_malformed_read_is_stable_under_projection(spark):
    df = read_json(spark, _folder(DIRTY), ACCELEROMETER, skip_malformed=True)
    assert df.count() == df.select("user").count() == df.select("x").count() == 6
    assert sorted(r.user for r in df.collect()) == ["case", "extra", "ok", "quoted", "sparse", "type"]


def test_inferred_read_keeps_undeclared_fields(spark):
    df = read_json(spark, _folder(DIRTY[:6]))
    assert "w" in df.columns
    # Inference resolves names case-insensitively, so the key "timestamp" folds into "timeStamp".
    assert [c for c in df.columns if c.lower() == "timestamp"] == ["timeStamp"]


def test_register_landing_is_a_noop_when_present(spark):
    lake = Lake.from_session(spark)
    path = _folder(DIRTY)
    name = "probe_accelerometer_landing"
    assert lake.register_landing(name, ACCELEROMETER, path).count() == 6
    assert lake.register_landing(name, ACCELEROMETER, _folder(DIRTY[:1])).count() == 6


def test_json_sink_round_trip_keeps_nulls_and_types(spark):
    df = read_json(spark, _folder(DIRTY), ACCELEROMETER)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    write_json(df, out)
    back = read_json(spark, out, ACCELEROMETER)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    write_json(df.limit(2), out)
    assert read_json(spark, out, ACCELEROMETER).count() == 2


def test_filter_rows_with_python_callable(spark):
    df = spark.createDataFrame([(1, None), (0, 5), (None, 3)], "a long, b long")
    kept = filter_rows(df, lambda row: row["a"] != 0)
    assert sorted(kept.collect(), key=str) == sorted([r for r in df.collect() if r.a != 0], key=str)


def test_inferred_customer_job_carries_undeclared_fields(spark, sf001):
    from motionlake.plans.line_jobs import customer_trusted_inferred

    df = customer_trusted_inferred(spark, sf001)
    assert {"email", "shareWithResearchAsOfDate"} <= set(df.columns)
    assert set(df.columns) - {"customerName", "email", "phone", "birthDay", "serialNumber", "registrationDate",
                              "lastUpdateDate", "shareWithResearchAsOfDate", "shareWithPublicAsOfDate"}
    assert df.where(F.col("shareWithResearchAsOfDate").cast("string") == "0").count() == 0


def test_landing_sql_query_funnel(spark, sf0001):
    from motionlake.plans.registration import landing_sql_query

    rows = landing_sql_query(spark, sf0001).collect()
    assert rows
    assert all(r.trusted_readings <= r.landing_readings for r in rows)


def test_parquet_and_catalog_sinks_replace_earlier_rows(spark, tmp_path):
    from motionlake.sources.tables import save_table, write_parquet

    path, name = str(tmp_path / "sink"), "sink_replace_test"
    for rows in ([("a", 1), ("b", 2)], [("c", 3)]):
        df = spark.createDataFrame(rows, "k string, v long")
        write_parquet(df, path, partition_by=("k",))
        save_table(df, name)
    assert [(r.k, r.v) for r in spark.read.parquet(path).collect()] == [("c", 3)]
    assert [tuple(r) for r in spark.table(name).collect()] == [("c", 3)]


def test_shuffles_start_with_partitions_in_proportion_to_the_input(spark, sf001, monkeypatch):
    from motionlake.sources import tables

    other = spark.newSession()
    monkeypatch.setattr(tables, "PARTITION_INPUT", 1 << 10)
    readings = tables.landing_feeds(other, sf001).readings
    parts = int(other.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    assert parts > int(other.conf.get("spark.sql.shuffle.partitions"))
    tables.plan_small_tasks(other, *[readings] * 20)
    assert int(other.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) > parts

    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "7")
    tables.landing_feeds(own, sf001)
    assert own.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "7"
