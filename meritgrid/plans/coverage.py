"""Which inputs hold which schools, to see before a run who would drop out of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .achievement import SCHOOL
from .elpa import district_number
from .scoring import title_one_codes

COUNTED = ("school_base", "growth_estimates", "attendance_spells", "elpa_results")


def input_coverage(tables: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """One row per school with its rows of ``year`` in each input, and whether roster, calendar and Title I list name it.

    ``tables`` are the raw inputs by name. All of them go through one union and one
    aggregate that combines before it moves rows, so no chain of joins decides who is seen.
    """
    spells, calendars = tables["attendance_spells"], tables["school_calendars"]
    found = {
        "roster": tables["roster"].select(*SCHOOL),
        "title_one_schools": title_one_codes(tables["title_one_schools"]),
        "elpa_results": tables["elpa_results"].where(F.col("test_year") == year).select(
            district_number().alias("system"), F.col("school_code").alias("school")),
        **{name: tables[name].where(F.col("year") == year).select(*SCHOOL) for name in ("school_base", "growth_estimates")},
        **{name: df.where(F.col("school_year") == year).select(F.col("district_no").alias("system"), F.col("school_no").alias("school"))
           for name, df in (("attendance_spells", spells), ("school_calendars", calendars))},
    }
    rows = None
    for name, df in found.items():
        df = df.withColumn("source", F.lit(name))
        rows = df if rows is None else rows.unionByName(df)
    counts = rows.where("system is not null and school is not null").groupBy(*SCHOOL).agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in found])
    return counts.select(*SCHOOL, (F.col("roster") > 0).alias("in_roster"), *[F.col(name).alias(f"n_{name}") for name in COUNTED],
                         (F.col("school_calendars") > 0).alias("has_calendar"), (F.col("title_one_schools") > 0).alias("title_one"))
