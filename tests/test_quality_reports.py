"""Landing data-quality profiles against reference SQL."""

import pytest

from conftest import assert_same_bag, rows_of, sql_rows
from motionlake.plans import quality_reports as reports

CASES = [
    ("landing_null_profile", reports.LANDING_NULL_PROFILE_SQL),
    ("duplicate_reading_report", reports.DUPLICATE_READING_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(rows_of(getattr(reports, name)(spark, root)), sql_rows(root, sql))


def test_null_profile_has_every_column(spark, sf0001):
    rows = reports.landing_null_profile(spark, sf0001).collect()
    assert len(rows) == 17
    assert all(0 <= r.nulls <= r.rows for r in rows)
