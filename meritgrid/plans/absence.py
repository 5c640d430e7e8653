"""Chronic absence from enrollment spells.

Flow: spells in scope -> one record per spell (source preference order) ->
per student, school and grade totals -> enrolled at least half the school's
calendar -> chronic when absent at least 10% of enrolled days -> rate per
school and overlapping subgroup -> reduction targets and letters.

Partitioning and skew: the spell table is the largest input, one school (the
statewide virtual school) holds about a tenth of it, and any one key or group
of copies may be far hotter. Every step that reduces rows is an aggregate
that combines map-side before its shuffle: the spell deduplication is a
``max`` over the preference order, so repeated records collapse before they move; per-student totals, per-school counts and per-district audits are
partial aggregates too. The one join keyed by school (the calendar) is salted
by student, so the hot school spreads over many tasks; the demographic join
is keyed by student.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import policy as P
from ..functions import (band_letter, best_letter, is_code, pct, step_down, step_up,
                         target_letter_down, wilson_lower)
from ..operators import fan_out, keep_best, large_join, salted_join

SPELL_KEYS = ["school_year", "district_no", "school_no", "student_key", "grade", "begin_date",
              "end_date"]
STUDENT_KEYS = ["school_year", "district_no", "school_no", "grade", "student_key"]


def spells_in_scope(spells: DataFrame) -> DataFrame:
    """Spells of a known student in a counted grade (K, 01-12; exact text)."""
    return spells.where(F.col("student_key").isNotNull() & F.col("grade").isin(list(P.SPELL_GRADES)))


def spell_preference():
    """The source's preference among repeated records of one spell, strongest first."""
    return [F.col("isp_days"), F.coalesce(F.col("cnt_total"), F.lit(0)).alias("n_absences"),
            F.col("instructional_program_num")]


def dedup_spells(spells: DataFrame, with_codes: bool = False) -> DataFrame:
    """One record per spell: most enrolled days, then most absences, then highest program.

    With ``with_codes`` each kept spell also gets one flag per ethnic-origin code.
    Among records tied on the preference order the alphabetically last exact code
    counts; other values count only if no tied record has a code. One ``max`` over
    the whole order combines repeated records before they move, so the table is
    read and shuffled once.
    """
    codes = [code for _, code in P.ETHNIC_CODES]
    code = F.when(F.col("ethnic_origin").isin(codes), F.col("ethnic_origin")).alias("_code")
    kept = keep_best(spells_in_scope(spells), SPELL_KEYS, spell_preference(), [code] if with_codes else [])
    flags = [is_code("_code", c).alias(f"eth_{c}") for c in codes] if with_codes else []
    return kept.select(*SPELL_KEYS, "isp_days", F.col("n_absences").cast("long").alias("n_absences"),
                       "instructional_program_num", *flags)


def spell_dedup(spells: DataFrame) -> DataFrame:
    """The surviving record of every spell."""
    return dedup_spells(spells).select(
        "school_year", "district_no", "school_no", "student_key", "grade", "begin_date",
        "end_date", "isp_days", F.col("n_absences").cast("long").alias("n_absences"),
        "instructional_program_num")


def calendar_days(calendars: DataFrame) -> DataFrame:
    """Instructional days per school and year (repeated calendar rows are copies)."""
    return (calendars.groupBy("school_year", "district_no", "school_no")
            .agg(F.max("instructional_days").alias("instructional_days")))


def student_totals(spells: DataFrame, years=None, with_ethnicity: bool = False) -> DataFrame:
    """Absences and enrolled days per year, school, grade and student over kept spells.

    With ``with_ethnicity`` the rows also carry one flag per ethnic-origin code
    (true when a kept spell of the student at that school and grade has the
    exact upper-case code).
    """
    scoped = spells if years is None else spells.where(F.col("school_year").isin(list(years)))
    kept = dedup_spells(scoped, with_codes=with_ethnicity)
    aggs = [F.sum("n_absences").cast("long").alias("n_absences"),
            F.sum("isp_days").cast("long").alias("isp_days"),
            F.count(F.lit(1)).alias("n_spells")]
    if with_ethnicity:
        aggs += [F.bool_or(f"eth_{code}").alias(f"eth_{code}") for _, code in P.ETHNIC_CODES]
    return kept.groupBy(*STUDENT_KEYS).agg(*aggs)


def with_calendar(students: DataFrame, calendars: DataFrame) -> DataFrame:
    """Attach the school calendar (schools without one drop out) and the two flags."""
    joined = salted_join(students, calendar_days(calendars),
                         ["school_year", "district_no", "school_no"], "student_key")
    return joined.withColumns({
        "counted": F.lit(2) * F.col("isp_days") >= F.col("instructional_days"),
        "chronic": F.when(F.col("isp_days") > 0,
                          F.lit(10) * F.col("n_absences") >= F.col("isp_days")),
    })


def student_absence_rollup(spells: DataFrame, calendars: DataFrame) -> DataFrame:
    """Per student, school and grade: totals, calendar days, enrolled-share and chronic flags."""
    rows = with_calendar(student_totals(spells), calendars)
    return rows.select("school_year", F.col("district_no").alias("system"),
                       F.col("school_no").alias("school"), "grade", "student_key", "n_absences",
                       "isp_days", "instructional_days", "counted", "chronic")


def student_flags(demographics: DataFrame) -> DataFrame:
    """Per student: economically disadvantaged, English learner, disability.

    A flag holds when any record of the student has exactly ``Y``.
    """
    return demographics.groupBy("student_key").agg(
        F.bool_or(is_code("direct_cert_econ_dis", "Y")).alias("ed"),
        F.bool_or(_any_y(P.EL_COLUMNS)).alias("el"),
        F.bool_or(_any_y(P.DISABILITY_COLUMNS)).alias("swd"))


def _any_y(columns):
    out = None
    for c in columns:
        out = is_code(c, "Y") if out is None else out | is_code(c, "Y")
    return out


def absence_subgroups(super_subgroup: bool = False):
    """(label, predicate) pairs for the overlapping absence subgroups."""
    eth = {label: F.col(f"eth_{code}") for label, code in P.ETHNIC_CODES}
    bhn = eth[P.BLACK] | eth[P.HISPANIC] | eth[P.NATIVE]
    groups = [(P.ALL, F.lit(True))] + list(eth.items()) + [
        (P.BHN, bhn), (P.ED, F.col("ed")), (P.EL, F.col("el")), (P.SWD, F.col("swd"))]
    if super_subgroup:
        groups.append((P.SUPER, bhn | F.col("ed") | F.col("el") | F.col("swd")))
    return groups


def counted_from_kept(kept: DataFrame, calendars: DataFrame, demographics: DataFrame) -> DataFrame:
    """Counted student rows (with ethnicity and demographic flags) from kept spells."""
    students = kept.groupBy(*STUDENT_KEYS).agg(
        F.sum("n_absences").cast("long").alias("n_absences"),
        F.sum("isp_days").cast("long").alias("isp_days"),
        *[F.bool_or(f"eth_{code}").alias(f"eth_{code}") for _, code in P.ETHNIC_CODES])
    flagged = large_join(students, student_flags(demographics), "student_key", "left").fillna(
        False, subset=["ed", "el", "swd"])
    return with_calendar(flagged, calendars).where("counted")


def counted_students(spells: DataFrame, calendars: DataFrame, demographics: DataFrame,
                     years) -> DataFrame:
    """Counted student rows of the given years with ethnicity and demographic flags."""
    scoped = spells.where(F.col("school_year").isin(list(years)))
    return counted_from_kept(dedup_spells(scoped, with_codes=True), calendars, demographics)


def rates_from_students(students: DataFrame, super_subgroup: bool = False) -> DataFrame:
    """Chronic-absence rate per year, school and subgroup from counted student rows."""
    fanned = fan_out(students, absence_subgroups(super_subgroup))
    rates = fanned.groupBy("school_year", "district_no", "school_no", "subgroup").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if(F.col("chronic")).alias("n_chronically_absent"))
    return rates.select("school_year", F.col("district_no").alias("system"),
                        F.col("school_no").alias("school"), "subgroup", "n_students",
                        "n_chronically_absent",
                        pct("n_chronically_absent", "n_students").alias("pct_chronically_absent"))


def rates_from_kept(kept: DataFrame, calendars: DataFrame, demographics: DataFrame) -> DataFrame:
    """Chronic-absence rates per year, school and subgroup from already kept spells."""
    return rates_from_students(counted_from_kept(kept, calendars, demographics))


def chronic_absence_rates_by_year(spells, calendars, demographics, years,
                                  super_subgroup: bool = False) -> DataFrame:
    """Chronic-absence rate per year, school and subgroup for several years in one pass."""
    students = counted_students(spells, calendars, demographics, years)
    return rates_from_students(students, super_subgroup)


def chronic_absence_rates(spells, calendars, demographics, school_year: int = 2017) -> DataFrame:
    """Share of chronically absent students per school and overlapping subgroup for one year."""
    return chronic_absence_rates_by_year(spells, calendars, demographics, [school_year])


def reduction_targets(prior_rates: DataFrame, policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Prior-year rate lowered by the target step (and by the doubled step); NULL under min n."""
    big = F.col("n_prior") >= policy.min_n
    prior = F.col("pct_prior")
    lower = policy.absence_targets_reduce
    target = step_down(prior, policy.target_step) if lower else step_up(prior, policy.target_step)
    target2 = (step_down(prior, policy.target_step_double) if lower
               else step_up(prior, policy.target_step_double))
    return prior_rates.withColumns({
        "AMO_reduction_target": F.when(big, target),
        "AMO_reduction_target_double": F.when(big, target2),
    })


def amo_reduction_targets(spells, calendars, demographics, school_year: int = 2017,
                          policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Chronic-absence reduction targets per school and subgroup from the prior year."""
    prior = chronic_absence_rates(spells, calendars, demographics, school_year - 1)
    prior = prior.select("system", "school", "subgroup", F.col("n_students").alias("n_prior"),
                         F.col("pct_chronically_absent").alias("pct_prior"))
    return reduction_targets(prior, policy)


def absence_letters(df: DataFrame, pools_col: str, policy: P.Policy, n: str, rate: str) -> DataFrame:
    """Absolute (per-pool bands) and reduction letters, and the better of the two."""
    big = F.col(n) >= policy.min_n
    absolute = None
    for pool, bands in policy.absence.items():
        letter = band_letter(rate, bands)
        absolute = (F.when(F.col(pools_col) == pool, letter) if absolute is None
                    else absolute.when(F.col(pools_col) == pool, letter))
    reduction = target_letter_down(rate, "AMO_reduction_target", "AMO_reduction_target_double",
                                   "lower_bound_ci", "pct_prior")
    return df.withColumns({
        "grade_absolute": F.when(big, absolute),
        "grade_reduction": F.when(big, reduction),
    }).withColumn("grade_absenteeism", best_letter("grade_absolute", "grade_reduction"))


def absenteeism_grades(rates_by_year: DataFrame, pools: DataFrame, school_year: int = 2017,
                       policy: P.Policy = P.PREVIEW) -> tuple[DataFrame, DataFrame]:
    """Targets table (from the prior year) and grades table (for ``school_year``)."""
    prior = (rates_by_year.where(F.col("school_year") == school_year - 1)
             .select("system", "school", "subgroup", F.col("n_students").alias("n_prior"),
                     F.col("pct_chronically_absent").alias("pct_prior")))
    targets = reduction_targets(prior, policy)
    current = rates_by_year.where(F.col("school_year") == school_year).drop("school_year")
    graded = (large_join(current, targets.drop("n_prior"), ["system", "school", "subgroup"], "left")
              .join(pools.select("system", "school", "pool"), ["system", "school"], "left")
              .withColumn("lower_bound_ci", wilson_lower("n_students", "pct_chronically_absent",
                                                         policy.z)))
    graded = absence_letters(graded, "pool", policy, "n_students", "pct_chronically_absent")
    grades = graded.select("system", "school", "subgroup", "pool", "n_students",
                           "pct_chronically_absent", "pct_prior", "lower_bound_ci",
                           "grade_absolute", "grade_reduction", "grade_absenteeism")
    return targets, grades


def late_spell_audit(spells: DataFrame) -> DataFrame:
    """Records extracted on or after July 1 of their school year, per year and district."""
    close = F.make_timestamp_ntz(F.col("school_year"), F.lit(7), F.lit(1), F.lit(0), F.lit(0),
                                 F.lit(0))
    agg = spells.groupBy("school_year", "district_no").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("extract_ts") >= close).alias("n_late"),
        F.max("extract_ts").alias("last_extract"))
    return agg.select("school_year", "district_no", "n_records", "n_late",
                      pct("n_late", "n_records").alias("pct_late"), "last_extract")


def subgroup_membership_counts(spells: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct enrolled students per school, year and overlapping subgroup (any grade)."""
    known = spells.where(F.col("student_key").isNotNull())
    students = known.groupBy("school_year", "district_no", "school_no", "student_key").agg(
        *[F.bool_or(is_code("ethnic_origin", code)).alias(f"eth_{code}") for _, code in P.ETHNIC_CODES])
    students = large_join(students, student_flags(demographics), "student_key", "left").fillna(
        False, subset=["ed", "el", "swd"])
    fanned = fan_out(students, absence_subgroups())
    counts = fanned.groupBy("school_year", "district_no", "school_no", "subgroup").agg(
        F.count(F.lit(1)).alias("n_students"))
    return counts.select("school_year", F.col("district_no").alias("system"),
                         F.col("school_no").alias("school"), "subgroup", "n_students")


def approx_distinct_students(spells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct students (HyperLogLog sketches) and exact record count per school and year.

    A sketch starts small and grows with the students it has seen, so a task may meet many schools.
    """
    precision = math.ceil(2 * math.log2(1.04 / rsd))  # the standard error is 1.04 / sqrt(2 ** precision)
    agg = spells.groupBy("school_year", "district_no", "school_no").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("student_key", precision)).cast("double").alias("n_students"),
        F.count(F.lit(1)).alias("n_records"))
    return agg


def rekey_schools(df: DataFrame, system: str = "system", school: str = "school",
                  successors=P.DISTRICT_SUCCESSORS) -> DataFrame:
    """Move schools of dissolved districts to their successor districts.

    The crosswalk is a short policy list, applied as a CASE expression (no
    join): ``system`` becomes the successor district where the school moved.
    """
    expr = None
    for old, new, schools in successors:
        cond = (F.col(system) == old) & F.col(school).isin(list(schools))
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return df.withColumn(system, F.coalesce(expr, F.col(system)).cast("long"))


MODEL_ABSENCE_SUBGROUPS = (P.ALL, P.BHN, P.ED, P.EL, P.SWD, P.SUPER)


def model_absence_counts(spells, calendars, demographics, years,
                         severe_share: Fraction = Fraction(1, 5)) -> DataFrame:
    """School counts of chronic (10% to under 20% absent) and severe (20%+) absence.

    Subgroups are those of the model: All Students, BHN, ED, EL, SWD and the
    Super Subgroup (a student in any of the other four).
    """
    students = counted_students(spells, calendars, demographics, years)
    num, den = severe_share.numerator, severe_share.denominator
    severe = F.lit(den) * F.col("n_absences") >= F.lit(num) * F.col("isp_days")
    students = students.withColumns({
        "is_severe": F.coalesce(F.col("chronic") & severe, F.lit(False)),
        "is_chronic": F.coalesce(F.col("chronic") & ~severe, F.lit(False)),
    })
    groups = [g for g in absence_subgroups(super_subgroup=True) if g[0] in MODEL_ABSENCE_SUBGROUPS]
    fanned = fan_out(students, groups)
    return fanned.groupBy("school_year", F.col("district_no").alias("system"),
                          F.col("school_no").alias("school"), "subgroup").agg(
        F.count(F.lit(1)).alias("total_students_w_abs"),
        F.count_if("is_chronic").alias("num_chronic"),
        F.count_if("is_severe").alias("num_severe"))


def absenteeism_indicator_model(spells, calendars, demographics, school_year: int = 2017,
                                policy: P.Policy = P.MODEL) -> DataFrame:
    """The model's absenteeism indicator per school and subgroup.

    Rate = chronic plus severe over students; the prior year is re-keyed to
    successor districts; targets lower the prior rate (the reduction
    direction is a policy setting); letters by the model's bands and by the
    lower confidence bound against the targets.
    """
    counts = model_absence_counts(spells, calendars, demographics, [school_year - 1, school_year])
    share = pct(F.col("num_chronic") + F.col("num_severe"), "total_students_w_abs")
    # Prior schools that meet on one key after the move add up.
    keys = ["system", "school", "subgroup"]
    prior = rekey_schools(counts.where(F.col("school_year") == school_year - 1)).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("total_students_w_abs", "num_chronic", "num_severe")])
    prior = prior.select(*keys, F.col("total_students_w_abs").alias("n_prior"), share.alias("pct_prior"))
    counts = counts.withColumn("pct_chronically_absent", share)
    targets = reduction_targets(prior, policy)
    current = counts.where(F.col("school_year") == school_year).drop("school_year")
    graded = (large_join(current, targets.drop("n_prior"), ["system", "school", "subgroup"], "left")
              .withColumn("lower_bound_ci", wilson_lower("total_students_w_abs",
                                                         "pct_chronically_absent", policy.z))
              .withColumn("_pool", F.lit(P.K8)))
    graded = absence_letters(graded, "_pool", policy, "total_students_w_abs",
                             "pct_chronically_absent")
    return graded.select(
        "system", "school", "subgroup", F.col("total_students_w_abs").alias("n_students"),
        "num_chronic", "num_severe", "pct_chronically_absent", "pct_prior",
        F.col("AMO_reduction_target").alias("AMO_target"),
        F.col("AMO_reduction_target_double").alias("AMO_target_4"), "lower_bound_ci",
        F.col("grade_absolute").alias("grade_absenteeism_abs"),
        F.col("grade_reduction").alias("grade_absenteeism_reduction"), "grade_absenteeism")
