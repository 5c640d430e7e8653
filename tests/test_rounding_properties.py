"""Exact-rounding helpers agree with rational arithmetic on many generated inputs."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from meritgrid.functions import pct, step_down, step_up, weighted_average_tenths


def half_up(x: Fraction, digits: int = 1) -> float:
    q = Decimal(1).scaleb(-digits)
    return float((Decimal(x.numerator) / Decimal(x.denominator)).quantize(q, ROUND_HALF_UP))


counts = st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=1, max_size=200)
tenths = st.lists(st.integers(0, 1000), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(counts)
def test_percent_of_counts(spark, pairs):
    rows = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [half_up(Fraction(100 * n, d)) for n, d in rows]


@settings(max_examples=5, deadline=None)
@given(tenths)
def test_targets_from_one_decimal_priors(spark, values):
    df = spark.createDataFrame([(v / 10.0,) for v in values], "p double")
    up = [r[0] for r in df.select(step_up("p", Fraction(1, 16))).collect()]
    down = [r[0] for r in df.select(step_down("p", Fraction(1, 8))).collect()]
    assert up == [half_up(Fraction(v, 10) + (100 - Fraction(v, 10)) / 16) for v in values]
    assert down == [half_up(Fraction(v, 10) * Fraction(7, 8)) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(1, 100)), min_size=1, max_size=200))
def test_weighted_averages(spark, pairs):
    df = spark.createDataFrame(pairs, "wx long, w long")
    got = [r[0] for r in df.select(weighted_average_tenths("wx", "w")).collect()]
    assert got == [half_up(Fraction(wx, w)) for wx, w in pairs]
