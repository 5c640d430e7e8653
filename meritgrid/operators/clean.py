"""Cleaning operators: collapsing repeats, label harmonisation, subject rules."""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import policy as P
from ..functions import col


def snake_case(name: str) -> str:
    """``'School Number'`` -> ``'school_number'``; ``'TCAP/EOC: Composite'`` -> ``'tcap_eoc_composite'``."""
    spaced = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    return re.sub(r"[^0-9a-zA-Z]+", "_", spaced).strip("_").lower()


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake case (headers of delivered files vary in style)."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def collapse_repeats(df: DataFrame, keys, counts) -> DataFrame:
    """One row per key; each count is its largest non-NULL value among the repeats.

    A repeat that lost a count to NULL therefore never hides the value of its
    original. Counts that are NULL in every repeat stay NULL.
    """
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in counts])


def label_map(mapping: dict) -> Column:
    """A literal map Column from a Python dict of labels."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def harmonize(df: DataFrame, column: str, mapping: dict, keep_unmapped: bool = False) -> DataFrame:
    """Replace source labels by canonical ones (exact match).

    Rows whose label is not in ``mapping`` are dropped, or kept unchanged when
    ``keep_unmapped`` is set.
    """
    mapped = F.try_element_at(label_map(mapping), F.col(column))
    if keep_unmapped:
        return df.withColumn(column, F.coalesce(mapped, F.col(column)))
    return df.withColumn(column, mapped).where(F.col(column).isNotNull())


def subject_area(subject, grade, high_school_areas: bool = True, rla_as_ela: bool = True) -> Column:
    """Content area of a test.

    End-of-course exams taken in grades 3-8 count as Math, ELA or Science. In
    grades 9-12 they roll up to HS Math / HS English / HS Science, or keep
    their own names when ``high_school_areas`` is False. RLA is ELA.
    """
    subject, grade = col(subject), col(grade)
    middle = grade.isin(list(P.MIDDLE_GRADES))
    expr = None
    for courses, area, hs_area in P.EOC_AREAS:
        is_course = subject.isin(list(courses))
        step_mid = (is_course & middle, F.lit(area))
        step_hs = (is_course, F.lit(hs_area) if high_school_areas else subject)
        for cond, value in (step_mid, step_hs):
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if rla_as_ela:
        expr = expr.when(subject == "RLA", F.lit("ELA"))
    return expr.otherwise(subject)
