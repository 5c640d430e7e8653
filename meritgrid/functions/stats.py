"""Confidence bounds and pooled estimates as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col, round_half_up


def wilson_bound(n, pct, upper: bool, z: float = 1.96) -> Column:
    """Wilson score interval bound of a percentage, on the percent scale.

    ``100 * (p + z^2/2n +/- z * sqrt(p(1-p)/n + z^2/4n^2)) / (1 + z^2/n)`` with
    ``p = pct / 100``, rounded to one decimal. NULL when ``n`` is 0 or the
    percentage is NULL. The 95% interval uses ``z = 1.96``.
    """
    n = col(n).cast("double")
    p = col(pct) / 100.0
    z2 = z * z
    centre = p + z2 / (2.0 * n)
    spread = F.lit(z) * F.sqrt(p * (1.0 - p) / n + z2 / (4.0 * n * n))
    bound = (centre + spread) if upper else (centre - spread)
    value = 100.0 * bound / (1.0 + z2 / n)
    return F.when((n > 0) & col(pct).isNotNull(), round_half_up(value, 1))


def wilson_upper(n, pct, z: float = 1.96) -> Column:
    """Upper Wilson bound, percent scale, one decimal."""
    return wilson_bound(n, pct, True, z)


def wilson_lower(n, pct, z: float = 1.96) -> Column:
    """Lower Wilson bound, percent scale, one decimal."""
    return wilson_bound(n, pct, False, z)
