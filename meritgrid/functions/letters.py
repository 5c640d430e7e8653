"""Letter-grade rules as Column expressions.

Letters compare alphabetically (A best), so the better of two letters is
their minimum. Every rule returns NULL for a NULL measure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..policy import LETTER_POINTS, LETTERS, LEVEL_LETTERS, Bands
from .numeric import col


def band_letter(x, bands: Bands) -> Column:
    """A-D by cut points, F beyond the last cut; NULL when ``x`` is NULL."""
    x = col(x)
    if bands.higher_is_better:
        test = (lambda c: x > c) if bands.strict else (lambda c: x >= c)
    else:
        test = (lambda c: x < c) if bands.strict else (lambda c: x <= c)
    expr = None
    for letter, cut in zip(LETTERS, bands.cuts):
        expr = F.when(test(cut), letter) if expr is None else expr.when(test(cut), letter)
    return F.when(x.isNotNull(), expr.otherwise("F"))


def best_letter(a, b) -> Column:
    """The better of two letters; NULL unless both exist."""
    a, b = col(a), col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def letter_points(letter) -> Column:
    """A..F to 4..0; anything else is NULL."""
    letter = col(letter)
    expr = None
    for value, points in LETTER_POINTS:
        expr = F.when(letter == value, points) if expr is None else expr.when(letter == value, points)
    return expr.cast("int")


def level_letter(level) -> Column:
    """Value-added Level 5..1 to A..F (exact text); NULL otherwise."""
    level = col(level)
    expr = None
    for value, letter in LEVEL_LETTERS:
        expr = F.when(level == value, letter) if expr is None else expr.when(level == value, letter)
    return expr


def target_letter_up(x, target, target_double, bound, prior) -> Column:
    """Improvement letter for a rate that should rise.

    A: at or above the doubled target; B: above the target; C: the upper
    bound reaches the target; D: the upper bound is above the prior rate;
    F: it is not. A comparison with a NULL operand fails and the next rung
    is tried; NULL when no rung holds.
    """
    x, target, target_double = col(x), col(target), col(target_double)
    bound, prior = col(bound), col(prior)
    return (F.when(x >= target_double, "A").when(x > target, "B").when(bound >= target, "C")
            .when(bound > prior, "D").when(bound <= prior, "F"))


def target_letter_down(x, target, target_double, bound, prior) -> Column:
    """Improvement letter for a rate that should fall (bound is the lower bound)."""
    x, target, target_double = col(x), col(target), col(target_double)
    bound, prior = col(bound), col(prior)
    return (F.when(x <= target_double, "A").when(x < target, "B").when(bound <= target, "C")
            .when(bound < prior, "D").when(bound >= prior, "F"))


def vs_prior_letter(x, target, target_double, prior) -> Column:
    """Improvement letter without an interval: targets, then the prior rate."""
    x, target, target_double, prior = col(x), col(target), col(target_double), col(prior)
    return (F.when(x >= target_double, "A").when(x >= target, "B").when(x > prior, "C")
            .when(x == prior, "D").when(x < prior, "F"))


def score_letter(score, bands: Bands, zero_letter: str = "D") -> Column:
    """Letter of a 0-4 weighted score: above each cut, and ``zero_letter`` at 0."""
    score = col(score)
    expr = None
    for letter, cut in zip(LETTERS[:3], bands.cuts[:3]):
        expr = F.when(score > cut, letter) if expr is None else expr.when(score > cut, letter)
    return expr.when(score > bands.cuts[3], "D").when(score == bands.cuts[3], zero_letter)
