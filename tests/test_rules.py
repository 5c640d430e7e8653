"""Hand-worked cases for the column rules: rounding, rates, bounds, targets and letters."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meritgrid import policy as P
from meritgrid.functions import (band_letter, best_letter, ceil_share, letter_points, pct,
                                 product_pct, round_half_up, score_letter, step_down, step_up,
                                 target_letter_down, target_letter_up, vs_prior_letter,
                                 weighted_average_tenths, wilson_lower, wilson_upper)


def one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_round_half_away_from_zero(spark):
    rows = [(94.5, 0), (2.25, 1), (-2.05, 1), (-0.04, 1), (None, 1)]
    df = spark.createDataFrame(rows, "v double, d int")
    out = [r[0] for r in df.select(
        F.when(F.col("d") == 0, round_half_up("v", 0)).otherwise(round_half_up("v", 1))).collect()]
    assert out == [95.0, 2.3, -2.1, 0.0, None]
    assert str(out[3]) == "0.0"


def test_rates_are_exact_on_halves(spark):
    # 283 / 2000 = 14.15% exactly; 1 / 8 = 12.5%; 0 of 0 has no rate.
    out = one(spark, pct("n", "d"), "n long, d long", [(283, 2000), (1, 8), (0, 0), (26, 70), (189, 200)])
    assert out == [14.2, 12.5, None, 37.1, 94.5]
    whole = one(spark, pct("n", "d", 0), "n long, d long", [(189, 200), (188, 200)])
    assert whole == [95.0, 94.0]


def test_quota_is_exact(spark):
    out = one(spark, ceil_share("n", Fraction(1, 20)), "n long", [(20,), (21,), (0,), (1,), (40,)])
    assert out == [1, 2, 0, 1, 2]


def test_targets(spark):
    up = one(spark, step_up("p", Fraction(1, 16)), "p double", [(36.0,), (None,)])
    up2 = one(spark, step_up("p", Fraction(1, 8)), "p double", [(36.0,)])
    down = one(spark, step_down("p", Fraction(1, 16)), "p double", [(16.0,)])
    down2 = one(spark, step_down("p", Fraction(1, 8)), "p double", [(16.0,)])
    assert up == [40.0, None] and up2 == [44.0] and down == [15.0] and down2 == [14.0]
    # 10.2 * 15/16 = 9.5625 -> 9.6; 33.3 + 66.7/16 = 37.46875 -> 37.5
    assert one(spark, step_down("p", Fraction(1, 16)), "p double", [(10.2,)]) == [9.6]
    assert one(spark, step_up("p", Fraction(1, 16)), "p double", [(33.3,)]) == [37.5]


def test_wilson_bounds(spark):
    rows = [(100, 50.0), (30, 0.0), (30, 100.0), (0, None)]
    lo = one(spark, wilson_lower("n", "p"), "n long, p double", rows)
    hi = one(spark, wilson_upper("n", "p"), "n long, p double", rows)
    assert lo == [40.4, 0.0, 88.6, None]
    assert hi == [59.6, 11.4, 100.0, None]


def test_product_of_percentages(spark):
    # 80.0% of 45.5% = 36.4%; 50.5 * 50.5 / 100 = 25.5025 -> 25.5; 25.0 * 50.2 / 100 = 12.55 -> 12.6
    out = one(spark, product_pct("a", "b"), "a double, b double",
              [(80.0, 45.5), (50.5, 50.5), (25.0, 50.2), (None, 3.0)])
    assert out == [36.4, 25.5, 12.6, None]


def test_bands_in_both_directions(spark):
    up = one(spark, band_letter("x", P.PREVIEW.graduation), "x double",
             [(95.0,), (94.9,), (90.0,), (80.0,), (67.0,), (66.9,), (None,)])
    assert up == ["A", "B", "B", "C", "D", "F", None]
    down = one(spark, band_letter("x", P.PREVIEW.absence[P.K8]), "x double",
               [(6.0,), (6.1,), (9.0,), (13.0,), (20.0,), (20.1,)])
    assert down == ["A", "B", "B", "C", "D", "F"]


def test_improvement_letters(spark):
    # n = 100, prior 36: targets 40.0 and 44.0; upper bounds computed from each rate.
    schema = "x double, t double, t2 double, u double, p double"
    rows = [(44.0, 40.0, 44.0, 53.7, 36.0), (41.0, 40.0, 44.0, 50.7, 36.0),
            (40.0, 40.0, 44.0, 49.8, 36.0), (30.0, 40.0, 44.0, 39.5, 36.0),
            (25.0, 40.0, 44.0, 34.2, 36.0), (30.0, None, None, 39.5, None)]
    assert one(spark, target_letter_up("x", "t", "t2", "u", "p"), schema, rows) == \
        ["A", "B", "C", "D", "F", None]
    down = [(14.0, 15.0, 14.0, 9.0, 16.0), (14.5, 15.0, 14.0, 9.0, 16.0),
            (16.0, 15.0, 14.0, 15.0, 16.0), (17.0, 15.0, 14.0, 15.5, 16.0),
            (20.0, 15.0, 14.0, 16.0, 16.0)]
    assert one(spark, target_letter_down("x", "t", "t2", "u", "p"), schema, down) == \
        ["A", "B", "C", "D", "F"]
    vs = [(44.0, 40.0, 44.0, 0.0, 36.0), (40.0, 40.0, 44.0, 0.0, 36.0), (37.0, 40.0, 44.0, 0.0, 36.0),
          (36.0, 40.0, 44.0, 0.0, 36.0), (35.0, 40.0, 44.0, 0.0, 36.0), (35.0, None, None, 0.0, None)]
    assert one(spark, vs_prior_letter("x", "t", "t2", "p"), schema, vs) == ["A", "B", "C", "D", "F", None]


def test_best_letter_and_points(spark):
    out = one(spark, best_letter("a", "b"), "a string, b string", [("C", "A"), ("A", None), ("F", "D")])
    assert out == ["A", None, "D"]
    pts = one(spark, letter_points("a"), "a string", [("A",), ("B",), ("C",), ("D",), ("F",), ("A-",), (None,)])
    assert pts == [4, 3, 2, 1, 0, None, None]


def test_weighted_average(spark):
    # weights 100 and 60 with 3 and 2: 420 / 160 = 2.625 -> 2.6; a D weighted 5 among 100: 0.05 -> 0.1
    out = one(spark, weighted_average_tenths("wx", "w"), "wx long, w long", [(420, 160), (5, 100), (0, 0)])
    assert out == [2.6, 0.1, None]


@pytest.mark.parametrize("zero, expected", [("F", ["A", "B", "C", "D", "F", None]),
                                            ("D", ["A", "B", "C", "D", "D", None])])
def test_score_letters(spark, zero, expected):
    out = one(spark, score_letter("s", P.MODEL.score, zero), "s double",
              [(3.1,), (3.0,), (1.5,), (0.1,), (0.0,), (None,)])
    assert out == expected
