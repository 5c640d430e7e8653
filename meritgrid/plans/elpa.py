"""English-proficiency indicators from student test records.

Repeated records collapse map-side before the per-student window
(``keep_max_ties``); the prior-year lookup and the demographic flags are
per-student aggregates joined on the student id, and per-school counts are
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import policy as P
from ..functions import band_letter, best_letter, is_code
from ..operators import fan_out, keep_max_ties, large_join
from .absence import student_flags

SCORE = "decimal(18,6)"


def years_in_program(time_code, grade) -> F.Column:
    """Irregular time-in-program codes to whole years; two blanks fall back to the grade."""
    code = F.col(time_code) if isinstance(time_code, str) else time_code
    expr = None
    for codes, years in P.TIME_IN_PROGRAM_YEARS:
        cond = code.isin(list(codes))
        expr = F.when(cond, F.lit(float(years))) if expr is None else expr.when(cond, float(years))
    grade = F.col(grade) if isinstance(grade, str) else grade
    return expr.when(code == P.TIME_IN_PROGRAM_USE_GRADE, grade.cast("double"))


def decode_time_in_program(elpa: DataFrame, year: int = 2017) -> DataFrame:
    """Records of ``year`` with their decoded years in the program."""
    rows = elpa.where(F.col("test_year") == year)
    return rows.select("test_year", "student_id", "school_code", "grade", "time_in_program",
                       years_in_program("time_in_program", "grade").alias("years"))


def score(c: str) -> F.Column:
    """A score read as an exact decimal after trimming blanks; non-numeric text is NULL."""
    return F.trim(F.col(c)).try_cast(SCORE)


def district_number() -> F.Column:
    """The system in a district code, which has two letters before it."""
    return F.expr("try_cast(substring(district_code, 3) AS BIGINT)")


def typed_records(elpa: DataFrame) -> DataFrame:
    """Typed records: numeric system (district code after two letters), scores and flags."""
    return elpa.select(
        "test_year", district_number().alias("system"),
        F.col("school_code").alias("school"), "student_id", "grade", "time_in_program",
        is_code("race_black", "Y").alias("black"), is_code("ethnicity_hispanic", "H").alias("hispanic"),
        is_code("race_native", "Y").alias("native"), is_code("race_pacific", "Y").alias("pacific"),
        is_code("race_asian", "Y").alias("asian"), is_code("race_white", "Y").alias("white"),
        is_code("iep_status", "Y").alias("swd"),
        score("literacy_level").alias("literacy_dec"), score("composite_level").alias("composite_dec"))


def current_records(elpa: DataFrame, year: int = 2017) -> DataFrame:
    """Year's records with a student id and a score; per student and school only the top composite.

    If any of a student's composites at a school is missing, all of the
    student's records there are kept.
    """
    rows = typed_records(elpa.where((F.col("test_year") == year) & F.col("student_id").isNotNull()))
    rows = rows.where(F.col("literacy_dec").isNotNull() | F.col("composite_dec").isNotNull())
    return keep_max_ties(rows, ["system", "school", "student_id"],
                         "composite_dec", on_null="keep")


def prior_scores(elpa: DataFrame, year: int = 2017) -> DataFrame:
    """Prior-year top composite per student; none when any prior composite is missing."""
    rows = typed_records(elpa.where((F.col("test_year") == year - 1) & F.col("student_id").isNotNull()))
    return rows.groupBy("student_id").agg(
        F.when(F.count_if(F.col("composite_dec").isNull()) == 0, F.max("composite_dec"))
        .alias("composite_prior_dec"))


def matched_records(elpa: DataFrame, year: int = 2017) -> DataFrame:
    """Kept current-year records with the student's prior-year composite."""
    return large_join(current_records(elpa, year), prior_scores(elpa, year), "student_id", "left")


def elpa_student_dedup(elpa: DataFrame, year: int = 2017) -> DataFrame:
    """Kept current-year records with literacy, composite and prior composite as doubles."""
    rows = matched_records(elpa, year)
    return rows.select("system", "school", "student_id",
                       F.col("literacy_dec").cast("double").alias("literacy"),
                       F.col("composite_dec").cast("double").alias("composite"),
                       F.col("composite_prior_dec").cast("double").alias("composite_prior"))


def elpa_subgroups():
    """(label, predicate) pairs; every record is an English learner."""
    bhn = F.col("black") | F.col("hispanic") | F.col("native")
    return [(P.ALL, F.lit(True)), (P.EL, F.lit(True)), (P.ED, F.col("ed")),
            (P.SWD, F.col("swd")), (P.BHN, bhn), (P.BLACK, F.col("black")),
            (P.HISPANIC, F.col("hispanic")), (P.NATIVE, F.col("native")),
            (P.HPI, F.col("pacific")), (P.ASIAN, F.col("asian")), (P.WHITE, F.col("white"))]


def fanned_records(elpa: DataFrame, demographics: DataFrame, year: int = 2017) -> DataFrame:
    """Kept records, one copy per subgroup the student belongs to."""
    rows = matched_records(elpa, year)
    econ = student_flags(demographics).select(F.col("student_key").alias("student_id"), "ed")
    rows = large_join(rows, econ, "student_id", "left").fillna(False, subset=["ed"])
    return fan_out(rows, elpa_subgroups())


def exit_weight_tenths(years) -> F.Column:
    """Denominator weight in tenths by years in the program (5+ or unknown: the longest)."""
    y = F.col(years) if isinstance(years, str) else years
    expr = None
    for limit, weight in enumerate(P.EXIT_WEIGHT_TENTHS, start=1):
        expr = F.when(y < limit, weight) if expr is None else expr.when(y < limit, weight)
    return expr.otherwise(P.EXIT_WEIGHT_TENTHS_LONG)


def elpa_counts(elpa: DataFrame, demographics: DataFrame, year: int = 2017,
                policy: P.Policy = P.MODEL) -> DataFrame:
    """Exit and growth-standard counts per school and subgroup, in one aggregate.

    Exit: valid records (both scores), records at the exit level on both
    scores, and the tenure-weighted denominator (every record carries a
    weight). Growth: records with both this year's and last year's composite,
    and those whose composite rose by the growth standard (difference rounded
    to one decimal, exactly). Percentages need ``elpa_min_n`` valid records
    or matched students.
    """
    rows = fanned_records(elpa, demographics, year)
    valid = F.col("literacy_dec").isNotNull() & F.col("composite_dec").isNotNull()
    level = policy.elpa_exit_level
    exited = valid & (F.col("literacy_dec") >= level) & (F.col("composite_dec") >= level)
    both = F.col("composite_dec").isNotNull() & F.col("composite_prior_dec").isNotNull()
    gain = F.round(F.col("composite_dec") - F.col("composite_prior_dec"), 1)
    met = both & (gain >= F.lit(policy.elpa_growth_gain).cast(SCORE))
    weight = exit_weight_tenths(years_in_program("time_in_program", "grade"))
    agg = rows.groupBy("system", "school", "subgroup").agg(
        F.count_if(valid).alias("valid_tests"), F.count_if(exited).alias("exit_count"),
        F.sum(weight).alias("_w10"), F.count_if(both).alias("growth_denom"),
        F.count_if(met).alias("met_growth"))
    exit_pct = F.floor((F.lit(20000) * F.col("exit_count") + F.col("_w10")) / (F.lit(2) * F.col("_w10"))) / 10.0
    growth_pct = F.floor((F.lit(2000) * F.col("met_growth") + F.col("growth_denom"))
                         / (F.lit(2) * F.col("growth_denom"))) / 10.0
    return agg.withColumns({
        "exit_denom": F.col("_w10") / 10.0,
        "exit_percent": F.when((F.col("valid_tests") >= policy.elpa_min_n) & (F.col("_w10") > 0), exit_pct),
        "met_growth_percent": F.when(F.col("growth_denom") >= policy.elpa_min_n, growth_pct),
    })


def elpa_exit_rate(elpa: DataFrame, demographics: DataFrame, year: int = 2017,
                   policy: P.Policy = P.MODEL) -> DataFrame:
    """Tenure-weighted share of English learners reaching the exit level on both scores."""
    rows = elpa_counts(elpa, demographics, year, policy)
    return rows.select("system", "school", "subgroup", "valid_tests", "exit_count", "exit_denom",
                       "exit_percent", band_letter("exit_percent", policy.elpa_exit).alias("grade_exit"))


def growth_counts(elpa: DataFrame, demographics: DataFrame, year: int = 2017,
                  policy: P.Policy = P.MODEL) -> DataFrame:
    """Students with both scores and those whose composite rose by the growth standard."""
    return elpa_counts(elpa, demographics, year, policy)


def elpa_growth_rate(elpa, demographics, year: int = 2017, policy: P.Policy = P.MODEL) -> DataFrame:
    """Growth-standard counts, percent and the model's letter per school and subgroup."""
    rows = growth_counts(elpa, demographics, year, policy)
    return rows.select("system", "school", "subgroup", "growth_denom", "met_growth",
                       "met_growth_percent",
                       band_letter("met_growth_percent", policy.elpa_growth)
                       .alias("grade_growth_standard"))


def elpa_grades_preview(elpa, demographics, year: int = 2017,
                        policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Growth-standard percent and the preview's letter per school and subgroup."""
    rows = growth_counts(elpa, demographics, year, policy)
    return rows.select("system", "school", "subgroup", "growth_denom", "met_growth_percent",
                       band_letter("met_growth_percent", policy.elpa_growth).alias("grade_elpa"))


def elpa_indicator_model(elpa, demographics, year: int = 2017,
                         policy: P.Policy = P.MODEL) -> DataFrame:
    """Exit and growth-standard results per school and subgroup with the better letter."""
    rows = elpa_counts(elpa, demographics, year, policy).withColumns({
        "grade_exit": band_letter("exit_percent", policy.elpa_exit),
        "grade_growth_standard": band_letter("met_growth_percent", policy.elpa_growth),
    })
    return rows.select("system", "school", "subgroup", "exit_percent", "grade_exit",
                       "met_growth_percent", "grade_growth_standard",
                       best_letter("grade_exit", "grade_growth_standard").alias("grade_elpa"))
