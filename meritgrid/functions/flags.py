"""Membership flags built from raw codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col


def is_code(c, code: str) -> Column:
    """True exactly when the value equals ``code``; NULL and other values are False."""
    return F.coalesce(col(c) == code, F.lit(False))


def any_code(columns, code: str) -> Column:
    """True when any of the columns equals ``code`` exactly."""
    return reduce(lambda a, b: a | b, [is_code(c, code) for c in columns])


def in_list(c, values) -> Column:
    """Membership that is never NULL (a NULL value is simply not in the list)."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))
