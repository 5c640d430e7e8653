"""Exact rounding, rates and shares as Spark Column expressions.

Grades hinge on values that sit exactly on a rounding boundary (12.25 ->
12.3), so these helpers avoid binary floating-point drift:

* rates of whole counts are rounded with integer arithmetic, which is exact;
* values already on a 0.1 grid are handled as integer tenths;
* other doubles (averages of small integers) are rounded with a 1e-9 nudge,
  far below the smallest gap between a true value and a rounding boundary
  for such inputs and far above double-precision error.

All rounding is half away from zero, and NULL in gives NULL out.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """A Column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x, digits: int = 1) -> Column:
    """Round a double half away from zero (``-0.0`` becomes ``0.0``)."""
    x = col(x)
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5 + 1e-9) / scale + 0.0


def ratio_rounded(num, den, scale: int, digits: int = 1) -> Column:
    """``scale * num / den`` for non-negative integers, rounded exactly.

    Uses ``floor((2 * scale * 10^d * num + den) / (2 * den)) / 10^d``, which
    is exact integer arithmetic; NULL when ``den`` is 0 or NULL.
    """
    num, den = col(num), col(den)
    unit = 10 ** digits
    q = F.floor((F.lit(2 * scale * unit) * num + den) / (F.lit(2) * den))
    return F.when(den > 0, q / float(unit))


def pct(num, den, digits: int = 1) -> Column:
    """Percent ``100 * num / den`` rounded half up to ``digits`` decimals."""
    return ratio_rounded(num, den, 100, digits)


def tenths(x) -> Column:
    """A value on the 0.1 grid as an exact integer count of tenths."""
    return F.round(col(x) * 10).cast("long")


def from_tenths(t) -> Column:
    """Integer tenths back to a one-decimal double."""
    return col(t) / 10.0


def diff_tenths(a, b) -> Column:
    """``a - b`` for two values on the 0.1 grid, exact."""
    return from_tenths(tenths(a) - tenths(b))


def ceil_share(n, share: Fraction) -> Column:
    """Smallest integer not below ``share * n``, computed exactly."""
    n = col(n)
    num, den = share.numerator, share.denominator
    return F.floor((n * num + (den - 1)) / den).cast("long")


def step_up(prior, step: Fraction) -> Column:
    """``prior + (100 - prior) * step`` at one decimal, exact for a 0.1-grid prior."""
    p10 = tenths(prior)
    num, den = step.numerator, step.denominator
    scaled = p10 * (den - num) + 1000 * num  # den * result in tenths
    return F.floor((F.lit(2) * scaled + den) / (2 * den)) / 10.0


def step_down(prior, step: Fraction) -> Column:
    """``prior * (1 - step)`` at one decimal, exact for a 0.1-grid prior."""
    p10 = tenths(prior)
    num, den = step.numerator, step.denominator
    scaled = p10 * (den - num)
    return F.floor((F.lit(2) * scaled + den) / (2 * den)) / 10.0


def product_pct(a, b) -> Column:
    """``a * b / 100`` for two one-decimal percentages, rounded exactly to one decimal."""
    t = tenths(a) * tenths(b)  # 1000 * result in tenths
    return F.floor((F.lit(2) * t + 1000) / 2000) / 10.0


def weighted_average_tenths(weighted_sum, weight_sum) -> Column:
    """``weighted_sum / weight_sum`` for integers, rounded exactly to one decimal."""
    return ratio_rounded(weighted_sum, weight_sum, 1, 1)
