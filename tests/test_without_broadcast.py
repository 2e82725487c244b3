"""With broadcasts disabled, as when every side is too large, the jobs give the same rows.

At large scale the customer-side inputs exceed the broadcast threshold and
the joins run as sort-merge joins with adaptive skew splitting; this checks
that path on the small tables.
"""

import pytest

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def no_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


SKEW_SETTINGS = {
    **SETTINGS,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_key_partitions_are_split(skew_session):
    from pyspark.sql import functions as F

    from motionlake.operators.joins import keep_matching, match_rows

    spark = skew_session
    # Made-up readings: one user holds a third of the rows; the customer side
    # has every user once and the hot user twice.
    readings = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), F.col("id").cast("string"))).alias("user"),
        F.col("id").alias("t"),
    )
    customers = spark.range(600_000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("email")).unionByName(
        spark.createDataFrame([("hot",), ("hot",)], "email string")
    )
    for df, expected in [
        (match_rows(readings, customers, "user", "email"), 200_000 * 2 + 400_000),
        (keep_matching(readings, customers, "user", "email"), 600_000),
    ]:
        rows = df.agg(F.count(F.lit(1)).alias("n")).collect()[0].n
        assert rows == expected
        joined = df.select("user", "t")
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan


def test_hot_keys_are_split_before_an_aggregation(skew_session):
    from pyspark.sql import functions as F

    from motionlake.operators.joins import drop_matching, keep_matching, match_rows

    # Made-up readings: one user holds a third of the rows, and each match is counted by user and time.
    readings = skew_session.range(600_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), F.col("id").cast("string"))).alias("user"),
        F.col("id").alias("t"),
    )
    known = skew_session.range(600_000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("email"))
    with_hot = known.unionByName(skew_session.createDataFrame([("hot",)], "email string"))
    for match, others, expected in [(keep_matching, with_hot, 600_000), (match_rows, with_hot, 600_000), (drop_matching, known, 200_000)]:
        counts = match(readings, others, "user", "email").groupBy("user", "t").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
        assert len(counts.collect()) == expected
        assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString(), match.__name__


def test_hot_keys_are_split_against_an_aggregated_side(skew_session):
    from pyspark.sql import functions as F

    from motionlake.operators.joins import join_splitting_hot_keys

    # Made-up readings: one user holds a third of the rows. The other side is aggregated by the
    # key before the join, and the result is aggregated by it again.
    readings = skew_session.range(600_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), F.col("id").cast("string"))).alias("user"),
        F.col("id").alias("t"),
    )
    first = readings.groupBy("user").agg(F.min("t").alias("first"))
    counts = join_splitting_hot_keys(readings, first, ["user"]).groupBy("user").agg(F.count_if(F.col("t") > F.col("first")).alias("n"))
    rows = counts.where("n > 0").collect()
    assert [tuple(r) for r in rows] == [("hot", 199_999)]
    counts.collect()
    assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString()


def test_splitting_hot_keys_is_exact_for_every_join_type(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    from motionlake.operators.joins import join_splitting_hot_keys

    # Made-up rows: key "h" holds a third of the big side, repeated copies and many NULL keys included.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("h")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        (F.col("id") % 7).alias("v"),
    ).unionByName(spark.createDataFrame([(None, 1), ("h", 1), ("h", 1)] + [(None, 2)] * 120, "k string, v long"))
    small = spark.createDataFrame(
        [("h", "x"), ("h", "y"), ("k1", "z"), ("k2", "w"), ("nobody", "q"), (None, "n")], "k string, s string"
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = join_splitting_hot_keys(big, small, ["k"], how)
        plain = big.join(small, ["k"], how)
        assert split.columns == plain.columns
        assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect())), how
