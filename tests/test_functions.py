"""Consent predicates and exact time helpers."""

import datetime as dt

from pyspark.sql import functions as F

from motionlake.functions import consent_status, not_positive, not_zero, positive
from motionlake.functions.predicates import all_present


def test_consent_truth_table(spark):
    df = spark.createDataFrame([(None,), (0,), (-1,), (5,)], "c long")
    rows = df.select(
        "c",
        F.coalesce(not_zero("c"), F.lit(False)).alias("nz"),
        all_present("c").alias("ap"),
        F.coalesce(positive("c"), F.lit(False)).alias("pos"),
        not_positive("c").alias("np"),
        consent_status("c").alias("status"),
    ).collect()
    got = {r.c: (r.nz, r.ap, r.pos, r.np, r.status) for r in rows}
    assert got == {
        None: (True, False, False, True, "missing"),
        0: (False, True, False, True, "zero"),
        -1: (True, True, False, True, "negative"),
        5: (True, True, True, False, "positive"),
    }
    assert df.where(not_zero("c")).count() == 3
    assert df.where(positive("c")).count() == 1
