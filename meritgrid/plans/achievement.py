"""Success rates and achievement indicators from school-level test counts.

The test file has one row per year x school x subject x grade x subgroup,
with repeats. Every job starts from ``collapsed_base``, an aggregate that
combines repeated rows map-side before its shuffle, so even a key whose
copies were a large share of the file moves as one row. The later rollups
(over grades, then over subjects) work on collapsed rows, which are bounded
per school by the subject, grade and subgroup labels; cross-school steps
(peer ranks, district totals) work on one row per school.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import policy as P
from ..functions import (band_letter, best_letter, diff_tenths, in_list, pct, step_up,
                         target_letter_up, wilson_bound, wilson_upper)
from ..operators import (collapse_repeats, flag_bottom, harmonize, percentile_rank, period_rollup,
                         quota, subject_area, sum_counts, suppress)
from ..sources.tables import COUNT_COLUMNS

BASE_KEYS = ["year", "system", "school", "subject", "grade", "subgroup"]
SCHOOL = ["system", "school"]
SUCCESS_RATE = "Success Rate"
POOLED = "3 Year"


def collapsed_base(base: DataFrame) -> DataFrame:
    """One row per year, school, subject, grade and subgroup; counts at their largest non-NULL value."""
    return collapse_repeats(base, BASE_KEYS, COUNT_COLUMNS)


def roster_schools(roster: DataFrame) -> DataFrame:
    """The school keys of the roster."""
    return roster.select(*SCHOOL)


def assign_pools(roster: DataFrame, base_c: DataFrame, year: int = 2017,
                 policy: P.Policy = P.PREVIEW) -> DataFrame:
    """HS when the school's All Students graduating cohort is at least ``min_n``, else K8."""
    hs = (base_c.where((F.col("year") == year) & (F.col("subject") == P.GRADUATION)
                       & (F.col("subgroup") == P.ALL) & (F.col("grad_cohort") >= policy.min_n))
          .select(*SCHOOL).distinct().withColumn("_hs", F.lit(True)))
    return (roster.join(hs, SCHOOL, "left")
            .select(*SCHOOL, F.when(F.col("_hs"), F.lit(P.HS)).otherwise(F.lit(P.K8)).alias("pool"),
                    "designation_ineligible"))


def pools_from_tests(base_c: DataFrame, year: int = 2017, policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Pool of every school in the test file (HS by graduating cohort, else K8), without a roster."""
    cohort = F.max(F.when((F.col("year") == year) & (F.col("subject") == P.GRADUATION)
                          & (F.col("subgroup") == P.ALL), F.col("grad_cohort")))
    schools = base_c.groupBy(*SCHOOL).agg(cohort.alias("_cohort"))
    return schools.select(*SCHOOL, F.when(F.col("_cohort") >= policy.min_n, F.lit(P.HS))
                          .otherwise(F.lit(P.K8)).alias("pool"))


def pool_quotas(pools: DataFrame, policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Schools per pool (ineligible included) and the bottom-share quota."""
    counts = pools.groupBy("pool").agg(F.count(F.lit(1)).alias("n_schools"))
    return quota(counts, "n_schools", policy.bottom_share)


def harmonized(base: DataFrame) -> DataFrame:
    """Test-file rows with canonical subgroup labels; rows of unused labels dropped."""
    return harmonize(base, "subgroup", P.TEST_FILE_SUBGROUPS)


def reclassified(base: DataFrame) -> DataFrame:
    """Rows of grades 3-12 with the subject's content area."""
    rows = base.where(F.col("grade").isin(list(P.TEST_GRADES)))
    return rows.select("year", "system", "school", "grade", "subgroup", "subject",
                       subject_area("subject", "grade").alias("subject_area"))


def _prof(*cols):
    out = None
    for c in cols:
        term = F.coalesce(F.col(c), F.lit(0))
        out = term if out is None else out + term
    return out


def success_cells(base_c: DataFrame, roster: DataFrame | None, years,
                  policy: P.Policy = P.MODEL, by_school: bool = True) -> DataFrame:
    """Suppressed counts per year, entity, subgroup and subject for the success rate.

    Test rows of grades 3-12 (every subject but ACT and graduation) give
    ``n_on_track + n_mastered`` proficient; ACT rows give takers and 21-or-higher
    scores. End-of-course exams in grades 3-8 count as the grade-level
    subject. A subject with fewer than ``min_n`` valid tests counts 0.
    """
    rows = harmonized(base_c.where(F.col("year").isin(list(years))))
    if roster is not None:
        rows = rows.join(roster_schools(roster), SCHOOL, "left_semi")
    is_act = F.col("subject") == P.ACT
    is_test = F.col("grade").isin(list(P.TEST_GRADES)) & ~F.col("subject").isin([P.ACT, P.GRADUATION])
    # One pass over the rows (no union): ACT rows and test rows differ only in their columns.
    cells = rows.where(is_act | is_test).select(
        "year", "system", "school", "subgroup",
        F.when(is_act, F.lit(P.ACT)).otherwise(
            subject_area("subject", "grade", high_school_areas=False, rla_as_ela=False)).alias("subject"),
        F.coalesce(F.col("valid_tests"), F.lit(0)).alias("valid_tests"),
        F.when(is_act, _prof("n_21_and_above")).otherwise(_prof("n_on_track", "n_mastered"))
        .alias("n_prof"))
    entity = SCHOOL if by_school else ["system"]
    cells = sum_counts(cells, ["year", *entity, "subgroup", "subject"], ["valid_tests", "n_prof"])
    return suppress(cells, "valid_tests", ["valid_tests", "n_prof"], policy.min_n)


def _rate(df: DataFrame, keys) -> DataFrame:
    totals = sum_counts(df, keys, ["valid_tests", "n_prof"])
    return totals.withColumn("pct_prof_adv", pct("n_prof", "valid_tests"))


def success_rates(base_c: DataFrame, roster: DataFrame, year: int = 2017,
                  policy: P.Policy = P.MODEL) -> DataFrame:
    """Yearly success rate per school and subgroup for ``year - 1`` and ``year``."""
    cells = success_cells(base_c, roster, [year - 1, year], policy)
    return _rate(cells, ["year", *SCHOOL, "subgroup"]).select(
        "year", "system", "school", "subgroup", "valid_tests", "n_prof", "pct_prof_adv")


def pooled_success_rate(base_c: DataFrame, roster: DataFrame, year: int = 2017,
                        policy: P.Policy = P.MODEL) -> DataFrame:
    """Success rate over the suppressed subject counts of ``year - 1`` and ``year`` together."""
    cells = success_cells(base_c, roster, [year - 1, year], policy)
    return _rate(cells, [*SCHOOL, "subgroup"]).select(
        F.lit(POOLED).alias("period"), "system", "school", "subgroup", "valid_tests", "n_prof",
        "pct_prof_adv")


def district_success_rates(base_c: DataFrame, year: int = 2017,
                           policy: P.Policy = P.MODEL) -> DataFrame:
    """Success rates with the district as the rated entity (schools pooled before suppression)."""
    cells = success_cells(base_c, None, [year - 1, year], policy, by_school=False)
    return _rate(cells, ["year", "system", "subgroup"]).select(
        "year", "system", "subgroup", "valid_tests", "n_prof", "pct_prof_adv")


def with_prior(rates: DataFrame, year: int, keys=("system", "school", "subgroup")) -> DataFrame:
    """Current-year rows with the prior year's count and rate beside them (NULL when absent)."""
    keys = list(keys)
    cur = rates.where(F.col("year") == year).drop("year")
    prior = rates.where(F.col("year") == year - 1).select(
        *keys, F.col("valid_tests").alias("valid_tests_prior"),
        F.col("pct_prof_adv").alias("pct_prof_adv_prior"))
    return cur.join(prior, keys, "left")


def attach_prior_year(base_c, roster, year: int = 2017, policy: P.Policy = P.MODEL) -> DataFrame:
    """This year's success rates with last year's rate and count beside them."""
    rates = success_rates(base_c, roster, year, policy)
    return with_prior(rates, year).select("system", "school", "subgroup", "valid_tests",
                                          "pct_prof_adv", "valid_tests_prior", "pct_prof_adv_prior")


def improvement_targets(df: DataFrame, n_prior: str, prior: str, policy: P.Policy,
                        names=("AMO_target_PA", "AMO_target_PA_4")) -> DataFrame:
    """Prior rate raised by the step and the doubled step of the distance to 100."""
    ok = (F.col(n_prior) >= policy.min_n) & F.col(prior).isNotNull()
    return df.withColumns({
        names[0]: F.when(ok, step_up(prior, policy.target_step)),
        names[1]: F.when(ok, step_up(prior, policy.target_step_double)),
    })


def amo_targets_up(base_c, roster, year: int = 2017, policy: P.Policy = P.MODEL) -> DataFrame:
    """Improvement targets per school and subgroup from last year's success rate."""
    rows = attach_prior_year(base_c, roster, year, policy)
    return improvement_targets(rows, "valid_tests_prior", "pct_prof_adv_prior", policy).select(
        "system", "school", "subgroup", "valid_tests_prior", "pct_prof_adv_prior", "AMO_target_PA",
        "AMO_target_PA_4")


def wilson_bounds(base_c, roster, year: int = 2017, policy: P.Policy = P.MODEL) -> DataFrame:
    """Wilson score bounds of this year's success rates."""
    rates = success_rates(base_c, roster, year, policy).where(F.col("year") == year)
    return rates.select(
        "system", "school", "subgroup", "valid_tests", "pct_prof_adv",
        wilson_bound("valid_tests", "pct_prof_adv", False, policy.z).alias("lower_bound_ci"),
        wilson_bound("valid_tests", "pct_prof_adv", True, policy.z).alias("upper_bound_ci"))


def peer_percentiles(df: DataFrame, peer_keys, policy: P.Policy, value: str = "pct_prof_adv",
                     n: str = "valid_tests", out: str = "pctile_rank_PA") -> DataFrame:
    """Percentile among peers with at least ``min_n`` tests; NULL if small or ineligible."""
    ranked = percentile_rank(df, peer_keys, value, F.col(n) >= policy.min_n, "_pctile")
    masked = F.when((F.col(n) >= policy.min_n) & (F.col("designation_ineligible") != 1),
                    F.col("_pctile"))
    return ranked.withColumn(out, masked).drop("_pctile")


def percentile_rank_success(base_c, roster, pools, year: int = 2017,
                            policy: P.Policy = P.MODEL) -> DataFrame:
    """Percentile of this year's success rates among peers (pool, subgroup, eligibility)."""
    rates = success_rates(base_c, roster, year, policy).where(F.col("year") == year)
    rows = rates.join(pools, SCHOOL)
    ranked = peer_percentiles(rows, ["subgroup", "pool", "designation_ineligible"], policy)
    return ranked.select("system", "school", "subgroup", "pool", "designation_ineligible",
                         "valid_tests", "pct_prof_adv", "pctile_rank_PA")


def school_wide_levels(growth: DataFrame, year: int) -> DataFrame:
    """The published School-Wide Composite value-added level per school for ``year``."""
    return (growth.where((F.col("year") == year) & (F.col("test") == "School-Wide")
                         & (F.col("subject") == "Composite"))
            .groupBy(*SCHOOL).agg(F.max("level").alias("level")))


def measure_rows(base_c: DataFrame, roster: DataFrame, years) -> DataFrame:
    """Unsuppressed ACT and graduation counts per year, school and subgroup."""
    rows = harmonized(base_c.where(F.col("year").isin(list(years)) &
                                   F.col("subject").isin([P.ACT, P.GRADUATION])))
    rows = rows.join(roster_schools(roster), SCHOOL, "left_semi")
    is_act = F.col("subject") == P.ACT
    rows = rows.select("year", "system", "school", "subgroup", "subject",
                       F.coalesce(F.when(is_act, F.col("valid_tests")).otherwise(F.col("grad_cohort")),
                                  F.lit(0)).alias("valid_tests"),
                       F.coalesce(F.when(is_act, F.col("n_21_and_above")).otherwise(F.col("grad_count")),
                                  F.lit(0)).alias("n_prof"))
    return _rate(rows, ["year", *SCHOOL, "subgroup", "subject"])


def accountability_rows(base_c, roster, pools, year: int = 2017,
                        policy: P.Policy = P.MODEL) -> DataFrame:
    """The accountability file's rate rows: rates, prior, targets, bound and percentile.

    Rows: the yearly success rate, the pooled two-year success rate, and ACT
    and graduation rates (unsuppressed), per school and subgroup.
    """
    # Yearly and pooled success rates come from one grouping-sets aggregate over the same cells.
    cells = success_cells(base_c, roster, [year - 1, year], policy)
    rolled = period_rollup(cells, [*SCHOOL, "subgroup"], "year", ["valid_tests", "n_prof"], POOLED)
    rolled = rolled.withColumns({"pct_prof_adv": pct("n_prof", "valid_tests"),
                                 "subject": F.lit(SUCCESS_RATE)})
    yearly = rolled.where(F.col("year") != POOLED).withColumn("year", F.col("year").cast("int"))
    measures = measure_rows(base_c, roster, [year - 1, year])
    both = yearly.unionByName(measures)
    current = with_prior(both, year, ["system", "school", "subgroup", "subject"])
    current = improvement_targets(current, "valid_tests_prior", "pct_prof_adv_prior", policy)
    current = current.withColumn("year", F.lit(str(year)))
    pooled = rolled.where(F.col("year") == POOLED).select(
        "year", "system", "school", "subgroup", "subject", "valid_tests", "n_prof", "pct_prof_adv")
    rows = current.unionByName(pooled, allowMissingColumns=True)
    rows = rows.withColumn("upper_bound_ci_PA", wilson_upper("valid_tests", "pct_prof_adv", policy.z))
    rows = rows.join(pools, SCHOOL)
    rows = peer_percentiles(rows, ["year", "subject", "subgroup", "pool", "designation_ineligible"],
                            policy)
    return rows


def school_accountability_file(base_c, roster, growth, pools, year: int = 2017,
                               policy: P.Policy = P.MODEL) -> DataFrame:
    """The accountability file: rate rows plus this and last year's school-wide growth level.

    The growth levels sit only on All Students success-rate rows of ``year``.
    """
    rows = accountability_rows(base_c, roster, pools, year, policy)
    levels = (school_wide_levels(growth, year).withColumnRenamed("level", "growth_level")
              .join(school_wide_levels(growth, year - 1).withColumnRenamed("level",
                                                                            "growth_level_prior"),
                    SCHOOL, "full"))
    on_growth = ((F.col("year") == str(year)) & (F.col("subject") == SUCCESS_RATE)
                 & (F.col("subgroup") == P.ALL))
    rows = rows.join(levels, SCHOOL, "left").withColumns({
        "growth_level": F.when(on_growth, F.col("growth_level")),
        "growth_level_prior": F.when(on_growth, F.col("growth_level_prior")),
    })
    return rows.select(
        "year", "system", "school", "pool", "subject", "subgroup", "designation_ineligible",
        "valid_tests_prior", "valid_tests", "pct_prof_adv_prior", "pct_prof_adv",
        "upper_bound_ci_PA", "AMO_target_PA", "AMO_target_PA_4", "pctile_rank_PA",
        "growth_level", "growth_level_prior")


def achievement_relative_model(acct_file: DataFrame, year: int = 2017,
                               policy: P.Policy = P.MODEL) -> DataFrame:
    """Better of the peer-percentile quintile and the improvement-target letter."""
    rows = acct_file.where((F.col("year") == str(year)) & (F.col("subject") == SUCCESS_RATE))
    amo = target_letter_up("pct_prof_adv", "AMO_target_PA", "AMO_target_PA_4", "upper_bound_ci_PA",
                           "pct_prof_adv_prior")
    rows = rows.withColumns({
        "grade_relative": band_letter("pctile_rank_PA", policy.achievement_percentile),
        "grade_amo": F.when(F.col("valid_tests") >= policy.min_n, amo),
    })
    return rows.select("system", "school", "subgroup", "pool", "grade_relative", "grade_amo",
                       best_letter("grade_relative", "grade_amo").alias("grade_achievement"))


ROLLUP_SUBJECTS = P.GRADE_LEVEL_SUBJECTS + P.EOC_MATH + P.EOC_ENGLISH + P.EOC_SCIENCE


def subject_rollup(base_c: DataFrame, years=None, rla_as_ela: bool = False,
                   policy: P.Policy = P.PREVIEW) -> DataFrame:
    """On-track-or-mastered counts per year, school and raw subgroup after subject suppression.

    Rows of grades 3-12 in Math, ELA, Science and the end-of-course exams
    (not US History); exams in grades 3-8 count as the grade-level subject.
    Subjects with fewer than ``min_n`` valid tests count 0.
    """
    subjects = list(ROLLUP_SUBJECTS) + (["RLA"] if rla_as_ela else [])
    rows = base_c.where(F.col("grade").isin(list(P.TEST_GRADES)) & F.col("subject").isin(subjects))
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    rows = rows.select("year", "system", "school", "subgroup",
                       subject_area("subject", "grade", high_school_areas=False,
                                    rla_as_ela=rla_as_ela).alias("area"),
                       F.col("valid_tests"), _prof("n_on_track", "n_mastered").alias("n_on_mastered"))
    cells = suppress(sum_counts(rows, ["year", *SCHOOL, "subgroup", "area"],
                                ["valid_tests", "n_on_mastered"]),
                     "valid_tests", ["valid_tests", "n_on_mastered"], policy.min_n)
    totals = sum_counts(cells, ["year", *SCHOOL, "subgroup"], ["valid_tests", "n_on_mastered"])
    return totals.withColumn("pct_on_mastered", pct("n_on_mastered", "valid_tests"))


def suppressed_subject_rollup(base_c, policy: P.Policy = P.PREVIEW) -> DataFrame:
    """On-track-or-mastered counts per year, school and raw subgroup, all years."""
    return subject_rollup(base_c, policy=policy).select(
        "year", "system", "school", "subgroup", "valid_tests", "n_on_mastered", "pct_on_mastered")


def bottom_five_preview(base_c, pools, year: int = 2017, policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Bottom share of each pool by the two-year All Students success rate; ties may exceed the quota."""
    rolled = subject_rollup(base_c, [year - 1, year], policy=policy).where(F.col("subgroup") == P.ALL)
    school = sum_counts(rolled, SCHOOL, ["valid_tests", "n_on_mastered"])
    school = school.withColumn("pct_on_mastered", pct("n_on_mastered", "valid_tests"))
    rows = school.join(pools, SCHOOL).join(F.broadcast(pool_quotas(pools, policy)), "pool")
    big = F.col("valid_tests") >= policy.min_n
    rows = flag_bottom(rows, ["pool", "designation_ineligible"], "pct_on_mastered", "quota", big,
                       "_flag")
    eligible = F.col("designation_ineligible") != 1
    flag = (F.when(eligible & big, F.col("_flag")).when(eligible, F.lit(None))
            .otherwise(F.lit(0)))
    return rows.select("system", "school", "pool", "designation_ineligible", "valid_tests",
                       "pct_on_mastered", flag.cast("int").alias("bottom_five"))


def lowest_performers_model(base_c, roster, growth, pools, year: int = 2017,
                            policy: P.Policy = P.MODEL) -> DataFrame:
    """Bottom share per pool on the pooled All Students rate, exempting top growth in both years."""
    pooled = pooled_success_rate(base_c, roster, year, policy).where(F.col("subgroup") == P.ALL)
    top = ["Level 4", "Level 5"]
    harbor = (school_wide_levels(growth, year).withColumnRenamed("level", "_l")
              .join(school_wide_levels(growth, year - 1).withColumnRenamed("level", "_lp"), SCHOOL)
              .select(*SCHOOL, (in_list("_l", top) & in_list("_lp", top)).alias("_sh")))
    yearly = (success_rates(base_c, roster, year, policy)
              .where((F.col("year") == year) & (F.col("subgroup") == P.ALL))
              .join(pools, SCHOOL).groupBy("pool").agg(F.count(F.lit(1)).alias("_n")))
    quotas = quota(yearly, "_n", policy.bottom_share).drop("_n")
    rows = (pooled.join(pools, SCHOOL).join(harbor, SCHOOL, "left")
            .withColumn("safe_harbor", F.coalesce(F.col("_sh"), F.lit(False)))
            .join(F.broadcast(quotas), "pool", "left"))
    ranked = flag_bottom(rows, ["pool", "designation_ineligible", "safe_harbor"], "pct_prof_adv",
                         "quota", F.lit(True), "_flag")
    flag = F.when((F.col("designation_ineligible") != 1) & ~F.col("safe_harbor")
                  & F.col("pct_prof_adv").isNotNull(), F.coalesce(F.col("_flag"), F.lit(0)))
    return ranked.select("system", "school", "pool", "designation_ineligible", "safe_harbor",
                         "pct_prof_adv", F.coalesce(flag, F.lit(0)).cast("int").alias("bottom_five"))


def percentile_change_k8(base_c, pools, year: int = 2017, base_year: int = 2015,
                         policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Change in success-rate percentile among K-8 schools between ``base_year`` and ``year``."""
    rolled = harmonized(subject_rollup(base_c, [base_year, year], rla_as_ela=True, policy=policy))
    k8 = pools.where(F.col("pool") == P.K8).select(*SCHOOL)
    cur = rolled.where(F.col("year") == year).select(*SCHOOL, "subgroup",
                                                     F.col("pct_on_mastered").alias("pct_current"))
    pri = rolled.where(F.col("year") == base_year).select(
        *SCHOOL, "subgroup", F.col("pct_on_mastered").alias("pct_prior"))
    peers = (cur.join(pri, [*SCHOOL, "subgroup"]).join(k8, SCHOOL, "left_semi")
             .where(F.col("pct_current").isNotNull() & F.col("pct_prior").isNotNull()))
    peers = percentile_rank(peers, ["subgroup"], "pct_current", None, "pctile_current")
    peers = percentile_rank(peers, ["subgroup"], "pct_prior", None, "pctile_prior")
    change = diff_tenths("pctile_current", "pctile_prior")
    peers = peers.withColumn("pctile_change", change)
    c = F.col("pctile_change")
    letter = (F.when((F.col("pctile_current") >= 95) & (F.col("pctile_prior") >= 95), "B")
              .when(c >= 10, "A").when(c > 0, "B").when(c >= -2, "C").when(c >= -10, "D")
              .otherwise("F"))
    return peers.select("system", "school", "subgroup", "pct_prior", "pct_current", "pctile_prior",
                        "pctile_current", "pctile_change", letter.alias("grade_change"))


def achievement_grades_preview(base_c, pools, year: int = 2017,
                               policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Best of the absolute band and improvement (HS targets, K-8 percentile change), full grid."""
    rolled = harmonized(subject_rollup(base_c, [year - 1, year], policy=policy))
    cur = rolled.where(F.col("year") == year).select(*SCHOOL, "subgroup", "valid_tests",
                                                     "pct_on_mastered")
    pri = rolled.where(F.col("year") == year - 1).select(
        *SCHOOL, "subgroup", F.col("valid_tests").alias("_n_prior"),
        F.col("pct_on_mastered").alias("_prior"))
    rows = cur.join(pri, [*SCHOOL, "subgroup"], "left")
    rows = improvement_targets(rows, "_n_prior", "_prior", policy, ("_target", "_target2"))
    rows = rows.withColumn("_upper", wilson_upper("valid_tests", "pct_on_mastered", policy.z))
    change = percentile_change_k8(base_c, pools, year, year - 2, policy).select(
        *SCHOOL, "subgroup", "grade_change")
    rows = rows.join(pools.select(*SCHOOL, "pool"), SCHOOL, "left").join(
        change, [*SCHOOL, "subgroup"], "left")
    hs_target = target_letter_up("pct_on_mastered", "_target", "_target2", "_upper", "_prior")
    rows = rows.withColumns({
        "grade_abs": band_letter("pct_on_mastered", policy.achievement_rate),
        "grade_target": F.when(F.col("pool") == P.HS, hs_target)
                         .when(F.col("pool") == P.K8, F.col("grade_change")),
    }).withColumn("grade_achievement", best_letter("grade_abs", "grade_target"))
    # Absent school-subgroup pairs carry NULL in every other column, the pool included.
    grid = (cur.select(*SCHOOL).distinct()
            .withColumn("subgroup", F.explode(F.array(*[F.lit(s) for s in P.SUBGROUPS]))))
    out = grid.join(rows, [*SCHOOL, "subgroup"], "left")
    return out.select("system", "school", "subgroup", "pool", "valid_tests", "pct_on_mastered",
                      "grade_abs", "grade_target", "grade_achievement")


def success_rate_trend(base_c, years=(2015, 2016, 2017), policy: P.Policy = P.PREVIEW) -> DataFrame:
    """All Students on-track-or-mastered rate per school for three years and the change."""
    rolled = subject_rollup(base_c, years, rla_as_ela=True, policy=policy).where(
        F.col("subgroup") == P.ALL)
    names = {y: f"pct_{y}" for y in years}
    wide = rolled.groupBy(*SCHOOL).agg(
        *[F.max(F.when(F.col("year") == y, F.col("pct_on_mastered"))).alias(n) for y, n in names.items()])
    first, last = names[years[0]], names[years[-1]]
    return wide.withColumn("change", diff_tenths(last, first)).select(
        *SCHOOL, *names.values(), "change")


WIDE_COLUMNS = {
    P.ALL: "all_students", P.BHN: "bhn", P.ED: "ed", P.SWD: "swd", P.EL: "el",
    P.SUPER: "super_subgroup", P.BLACK: "black", P.HISPANIC: "hispanic", P.NATIVE: "native",
    P.HPI: "hpi", P.ASIAN: "asian", P.WHITE: "white",
}


def subgroup_wide_view(base_c, roster, year: int = 2017, policy: P.Policy = P.MODEL) -> DataFrame:
    """One row per school, one success-rate column per subgroup."""
    from ..operators import to_wide
    rates = success_rates(base_c, roster, year, policy).where(F.col("year") == year)
    wide = to_wide(rates, SCHOOL, "subgroup", "pct_prof_adv", WIDE_COLUMNS)
    return wide.select(*SCHOOL, *WIDE_COLUMNS.values())


def school_base_quality_report(base: DataFrame) -> DataFrame:
    """Per school and year: repeated rows, missing counts, unknown labels, impossible counts."""
    test_counts = ["enrolled", "tested", "valid_tests", "n_below", "n_approaching", "n_on_track",
                   "n_mastered"]
    levels = ["n_below", "n_approaching", "n_on_track", "n_mastered"]
    any_null = None
    for c in test_counts:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    null_row = any_null & ~F.col("subject").isin([P.ACT, P.GRADUATION])
    level_sum = F.col(levels[0]) + F.col(levels[1]) + F.col(levels[2]) + F.col(levels[3])
    impossible = (F.coalesce(F.col("tested") > F.col("enrolled"), F.lit(False))
                  | F.coalesce(F.col("valid_tests") > F.col("tested"), F.lit(False))
                  | F.coalesce(level_sum != F.col("valid_tests"), F.lit(False)))
    unknown = ~in_list("subgroup", P.KNOWN_TEST_FILE_LABELS)
    per_key = (base.groupBy("year", *SCHOOL, "subject", "grade", "subgroup").agg(
                   F.count(F.lit(1)).alias("_rows"), F.count_if(null_row).alias("_null"),
                   F.count_if(unknown).alias("_unknown"), F.count_if(impossible).alias("_bad")))
    report = per_key.groupBy("year", *SCHOOL).agg(
        F.sum("_rows").alias("n_rows"), (F.sum("_rows") - F.count(F.lit(1))).alias("n_repeated"),
        F.sum("_null").alias("n_null_counts"), F.sum("_unknown").alias("n_unknown_subgroup"),
        F.sum("_bad").alias("n_impossible"))
    return report.select("year", *SCHOOL, *[F.col(c).cast("long").alias(c) for c in
                                            ("n_rows", "n_repeated", "n_null_counts",
                                             "n_unknown_subgroup", "n_impossible")])


def rekey_prior_districts(base_c: DataFrame, year: int = 2017) -> DataFrame:
    """Prior-year schools with the district they belong to in the current year."""
    from .absence import rekey_schools
    prior = base_c.where(F.col("year") == year - 1).select("year", *SCHOOL).distinct()
    moved = rekey_schools(prior.withColumn("prior_system", F.col("system")))
    return moved.select("year", "prior_system", "system", "school",
                        (F.col("system") != F.col("prior_system")).alias("rekeyed"))


BANDS = ("n_below", "n_approaching", "n_on_track", "n_mastered")


def band_movement_growth(base_c: DataFrame, pools: DataFrame, year: int = 2017,
                         policy: P.Policy = P.MODEL) -> DataFrame:
    """Share of students moving to a higher proficiency band, graded by peer quintile.

    The test file has no student-level matches, so movement is estimated from
    cohorts: grade ``g`` in ``year - 1`` becomes grade ``g + 1`` in ``year``
    (same school, subject and subgroup, grades 3-8, grade-level subjects).
    With ``S(b)`` the cohort share at or above band ``b``, at least
    ``max_b (S_now(b) - S_before(b))`` of the students must have moved up a band;
    that lower bound, pooled over subjects and grades weighted by the current
    cohort size, is the movement rate. Schools with at least ``min_n`` matched
    students are ranked within pool and subgroup; the percentile quintile
    gives the letter.
    """
    rows = harmonized(base_c.where(F.col("year").isin([year - 1, year])
                                   & F.col("subject").isin(list(P.GRADE_LEVEL_SUBJECTS))
                                   & F.col("grade").isin(list(P.MIDDLE_GRADES))))
    rows = rows.select("year", *SCHOOL, "subject", F.col("grade").cast("int").alias("g"),
                       "subgroup", *[F.coalesce(F.col(b), F.lit(0)).alias(b) for b in BANDS])
    total = F.col("n_below") + F.col("n_approaching") + F.col("n_on_track") + F.col("n_mastered")
    rows = rows.withColumn("_n", total).where(F.col("_n") > 0)
    before = rows.where(F.col("year") == year - 1).select(
        *SCHOOL, "subject", (F.col("g") + 1).alias("g"), "subgroup",
        *[F.col(b).alias(f"{b}_0") for b in BANDS], F.col("_n").alias("_n0"))
    now = rows.where(F.col("year") == year)
    pair = now.join(before, [*SCHOOL, "subject", "g", "subgroup"])
    at_least = []
    for i in range(1, 4):
        upper_now = sum((F.col(b) for b in BANDS[i:]), F.lit(0))
        upper_before = sum((F.col(f"{b}_0") for b in BANDS[i:]), F.lit(0))
        at_least.append(upper_now / F.col("_n") - upper_before / F.col("_n0"))
    moved_share = F.greatest(F.lit(0.0), *at_least)
    pair = pair.withColumn("_moved", moved_share * F.col("_n"))
    school = pair.groupBy(*SCHOOL, "subgroup").agg(F.sum("_n").alias("n_matched"),
                                                   F.sum("_moved").alias("_moved"))
    school = school.withColumn("pct_moved_up", F.round(100.0 * F.col("_moved") / F.col("n_matched"), 1))
    rows = school.join(pools, SCHOOL)
    ranked = percentile_rank(rows, ["pool", "subgroup"], "pct_moved_up",
                             F.col("n_matched") >= policy.min_n, "pctile")
    ranked = ranked.withColumn("pctile", F.when(F.col("n_matched") >= policy.min_n, F.col("pctile")))
    return ranked.select("system", "school", "subgroup", "pool", "n_matched", "pct_moved_up",
                         "pctile", band_letter("pctile", policy.achievement_percentile)
                         .alias("grade_growth"))


def achievement_gap_report(base_c: DataFrame, roster: DataFrame, year: int = 2017,
                           policy: P.Policy = P.MODEL) -> DataFrame:
    """Gap between All Students and each subgroup's success rate at the same school.

    One row per school and subgroup (other than All Students) with a rate in
    ``year``: the subgroup's tests and rate, the All Students rate, and
    ``gap`` = All Students rate minus subgroup rate (exact, one decimal; NULL
    unless both rates exist). Positive gaps are the ones gap-closure work
    targets.
    """
    rates = success_rates(base_c, roster, year, policy).where(F.col("year") == year)
    overall = rates.where(F.col("subgroup") == P.ALL).select(
        *SCHOOL, F.col("pct_prof_adv").alias("all_students_pct"))
    rows = rates.where(F.col("subgroup") != P.ALL).join(overall, SCHOOL, "left")
    return rows.select("system", "school", "subgroup", "valid_tests", "pct_prof_adv",
                       "all_students_pct",
                       diff_tenths("all_students_pct", "pct_prof_adv").alias("gap"))
