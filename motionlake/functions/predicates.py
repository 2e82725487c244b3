"""Consent tests.

The three tests agree only on positive values:

============== ========== ============= ==========
consent        not_zero   all_present   positive
============== ========== ============= ==========
NULL           keep       drop          drop
0              drop       keep          drop
negative       keep       keep          drop
positive       keep       keep          keep
============== ========== ============= ==========
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_zero(column: str | Column) -> Column:
    """True unless the value is exactly 0; NULL passes (a plain ``!= 0`` would drop it)."""
    return ~_col(column).eqNullSafe(F.lit(0))


def all_present(*columns: str | Column) -> Column:
    """True when every named column is non-NULL; zero and empty strings pass."""
    if not columns:
        raise ValueError("all_present needs at least one column")
    return reduce(lambda a, b: a & b, [_col(c).isNotNull() for c in columns])


def positive(column: str | Column) -> Column:
    """True when the value is above 0; NULL fails.

    A plain comparison, so that as a filter it is pushed into Parquet scans;
    it yields NULL for NULL, which a filter drops. Negate with
    :func:`not_positive`, not ``~``.
    """
    return _col(column) > 0


def not_positive(column: str | Column) -> Column:
    """True when the value is NULL, 0 or negative."""
    c = _col(column)
    return c.isNull() | (c <= 0)


def consent_status(column: str | Column) -> Column:
    """``missing``, ``zero``, ``negative`` or ``positive``."""
    c = _col(column)
    return (
        F.when(c.isNull(), "missing")
        .when(c == 0, "zero")
        .when(c < 0, "negative")
        .otherwise("positive")
    )
