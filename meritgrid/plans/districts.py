"""The preview rating with whole districts as the rated entities.

A district is rated like one large school: every count is summed over its schools
first, and the school jobs then run on the sums, with ``school`` set to DISTRICT. So
minimum sizes, pools, ranks and quotas all hold for districts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import policy as P
from ..functions import band_letter, pct
from ..operators import sum_counts
from ..sources.tables import COUNT_COLUMNS, Inputs
from ..sources.writers import write_csv
from . import absence, achievement, elpa, graduation, participation, scoring
from .achievement import BASE_KEYS, SCHOOL
from .growth import pool_estimates
from .pipelines import Run, preview_matrix, preview_scores

#: The school number that stands for a whole district.
DISTRICT = 0
#: Counts whose gaps must show: a rate from an incomplete sum would be wrong.
GRADUATION_COUNTS = ("grad_cohort", "grad_count", "n_ready_grad")


def as_district() -> F.Column:
    return F.lit(DISTRICT).cast("long").alias("school")


def district_roster(roster: DataFrame) -> DataFrame:
    """One row per system; it may be designated if any of its schools may."""
    return roster.groupBy("system").agg(F.min("designation_ineligible").alias("designation_ineligible")).select(
        "system", as_district(), "designation_ineligible")


def district_base(base_c: DataFrame, roster: DataFrame, complete: bool) -> DataFrame:
    """Test counts summed over the schools of each roster system.

    With ``complete`` a graduation count that one school lacks is missing for the
    district as well; without it the others' sum stands.
    """
    keys = [c for c in BASE_KEYS if c != "school"]

    def total(c: str) -> F.Column:
        known = F.count(c) == F.count(F.lit(1)) if complete and c in GRADUATION_COUNTS else F.lit(True)
        return F.when(known, F.sum(c)).cast("long").alias(c)

    rows = base_c.join(roster.select("system"), "system", "left_semi")
    return rows.groupBy(*keys).agg(*[total(c) for c in COUNT_COLUMNS]).withColumn("school", as_district())


def district_growth(growth: DataFrame, pools: DataFrame, year: int, policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Pooled value-added index of each district: end-of-course tests for HS districts, grades 4-8 for the others."""
    usable = growth.where((F.col("year") == year) & (F.col("subject") != P.US_HISTORY) & F.col("test").isin("EOC", "EOG")).dropna(
        subset=["number_of_students", "growth_measure", "standard_error"])
    index = pool_estimates(usable, ["system", "test"], "number_of_students", "growth_measure", "standard_error")
    rows = pools.withColumn("test", F.when(F.col("pool") == P.HS, "EOC").otherwise("EOG")).join(index, ["system", "test"])
    return rows.select(*SCHOOL, "pool", "growth_index", band_letter("growth_index", policy.growth_index).alias("grade_growth"))


def run_district_preview(spark: SparkSession, inputs: Inputs, out_dir: str, year: int = 2017,
                         policy: P.Policy = P.PREVIEW) -> DataFrame:
    """One final grade per district of the roster; every table of the run is written to ``out_dir``."""
    run = Run(spark, out_dir)
    base_c = achievement.collapsed_base(inputs.school_base)
    roster = run.save("roster", district_roster(inputs.roster))
    base = district_base(base_c, roster, complete=False).persist(StorageLevel.MEMORY_AND_DISK)
    complete = district_base(base_c, roster, complete=True)
    spells, calendars, demographics = inputs.attendance_spells, inputs.school_calendars, inputs.student_demographics

    def absence_rates(_) -> DataFrame:
        rates = absence.chronic_absence_rates_by_year(spells, calendars, demographics, [year - 1, year])
        sums = sum_counts(rates, ["school_year", "system", "subgroup"], ["n_students", "n_chronically_absent"])
        return _of_roster(sums, roster).withColumn("pct_chronically_absent", pct("n_chronically_absent", "n_students"))

    def proficiency(_) -> DataFrame:
        sums = sum_counts(elpa.growth_counts(inputs.elpa_results, demographics, year, policy), ["system", "subgroup"], ["growth_denom", "met_growth"])
        share = F.when(F.col("growth_denom") >= policy.elpa_min_n, pct("met_growth", "growth_denom"))
        return _of_roster(sums, roster).withColumn("grade_elpa", band_letter(share, policy.elpa_growth))

    try:
        run.save_graph({
            "pools": lambda _: achievement.assign_pools(roster, base, year, policy),
            "chronic_absence_rates": absence_rates,
            "elpa_grades": proficiency,
            "graduation_grades": lambda _: graduation.graduation_grades(complete, year, policy),
            "ready_graduate_grades": lambda _: graduation.ready_graduate_grades_preview(complete, year, policy),
            "participation_rates": lambda _: participation.participation_rates(base, roster, year, policy),
            "participation_school": lambda get: participation.participation_preview(get("participation_rates")),
            "achievement_grades": lambda get: achievement.achievement_grades_preview(base, get("pools"), year, policy),
            "growth_grades": lambda get: district_growth(inputs.growth_estimates, get("pools"), year, policy),
            "absenteeism_grades": lambda get: absence.absenteeism_grades(get("chronic_absence_rates"), get("pools"), year, policy)[1],
            "bottom_five": lambda get: achievement.bottom_five_preview(base, get("pools"), year, policy),
            "priority_graduation": lambda get: graduation.priority_graduation(get("pools"), get("graduation_grades")),
        })
    finally:
        base.unpersist()
    preview_matrix(run, policy)
    preview_scores(run, policy)
    t = run.tables
    card = scoring.preview_scorecard(t["blended_scores"], t["participation_school"], t["bottom_five"], t["targeted_support"],
                                     t["pools"], t["priority_graduation"])
    # a district without any data is listed too
    facts = t["pools"].select("system", "pool", "designation_ineligible").join(t["priority_graduation"].select("system", "priority_grad"), "system", "left")
    card = facts.join(card.drop("school", "pool", "designation_ineligible", "priority_grad"), "system", "left").fillna(0, subset=["targeted_support"])
    card = run.save("district_scorecard", card)
    write_csv(card, run.path("district_scorecard_csv"), sort_by=["system"])
    return card


def _of_roster(sums: DataFrame, roster: DataFrame) -> DataFrame:
    return sums.join(roster.select("system"), "system", "left_semi").withColumn("school", as_district())
