"""Customer history against SQL and stated answers; the public data set against its source."""

import pytest

from conftest import assert_same_bag, rows_of, sql_rows
from motionlake.plans import people
from motionlake.schemas import CUSTOMER


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_bag(rows_of(people.customer_history(spark, root)), sql_rows(root, people.CUSTOMER_HISTORY_SQL))


def _customer(email, updated, serial, research, public=None):
    # Made-up people.
    return ("n", email, "1", "2000-01-01", serial, 1, updated, research, public)


def test_intervals_of_made_up_people(spark):
    rows = [
        _customer("a", 10, "s", 5), _customer("a", 10, "s", 5), _customer("a", 20, "s", 5), _customer("a", 30, None, 5),
        _customer("a", 40, None, None), _customer("a", 40, "r", 1), _customer("b", None, "s", 5), _customer(None, 1, "s", 5),
        _customer("c", 7, None, None),
    ]
    got = people.history_of(spark.createDataFrame(rows, CUSTOMER)).collect()
    assert sorted(map(tuple, got)) == [("a", 10, 30, "s", 5), ("a", 30, 40, None, 5), ("a", 40, None, "r", 1), ("c", 7, None, None, None)]


def test_public_motion_hides_people_and_keeps_repeats(spark):
    customers = [_customer("a", 1, "s", 5, 5), _customer("b", 1, "s", 5, 5), _customer("b", 2, "s", 5, 0), _customer("c", 1, "s", 0, 5), _customer("d", 1, "s", 9, 9)]
    readings = [("a", 100, 1.0, 0.0, None), ("a", 100, 1.0, 0.0, None), ("a", None, 2.0, 0.0, 0.0), ("A", 1, 9.0, 0.0, 0.0),
                ("b", 5, 9.0, 0.0, 0.0), ("c", 5, 9.0, 0.0, 0.0), ("d", 70, 3.0, 0.0, 0.0), ("d", 90, 4.0, 0.0, 0.0), (None, 1, 9.0, 0.0, 0.0)]
    frames = spark.createDataFrame(customers, CUSTOMER), spark.createDataFrame(readings, "user string, timeStamp long, x double, y double, z double")
    got = people.public_motion(*frames).collect()
    assert sorted((r.elapsed_ms is None, r.elapsed_ms, r.x) for r in got if r.x != 2.0) == [(False, 0, 1.0), (False, 0, 1.0), (False, 0, 3.0), (False, 20, 4.0)]
    owner = {x: {r.person_id for r in got if r.x in xs} for x, xs in {"a": (1.0, 2.0), "d": (3.0, 4.0)}.items()}
    assert len(got) == 5 and len(owner["a"]) == len(owner["d"]) == 1 and owner["a"] != owner["d"]
    assert not owner["a"] & {r.person_id for r in people.public_motion(*frames).collect()}


def test_public_release_is_published(spark, sf0001):
    released = people.public_motion_release(spark, sf0001)
    assert released.columns == ["person_id", "elapsed_ms", "x", "y", "z"] and "/public/" in released.inputFiles()[0]
