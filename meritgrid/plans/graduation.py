"""Graduation and ready-graduate indicators from the test file's graduation and ACT rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import policy as P
from ..functions import (band_letter, best_letter, pct, product_pct, step_up, target_letter_up,
                         vs_prior_letter, wilson_upper)
from .achievement import SCHOOL, harmonized

KEYS = ["system", "school", "subgroup"]


def measure_counts(base_c: DataFrame, subject: str, counts, years) -> DataFrame:
    """Counts of one measure per year, school and canonical subgroup (NULL if no row has the count)."""
    rows = harmonized(base_c.where((F.col("subject") == subject) & F.col("year").isin(list(years))))
    return rows.groupBy("year", *KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in counts])


def graduation_grades(base_c: DataFrame, year: int = 2017, policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Better of the absolute graduation band and improvement against targets."""
    counts = measure_counts(base_c, P.GRADUATION, ["grad_cohort", "grad_count"], [year - 1, year])
    counts = counts.withColumn("grad_rate", pct("grad_count", "grad_cohort"))
    cur = counts.where(F.col("year") == year).drop("year")
    prior = counts.where(F.col("year") == year - 1).select(
        *KEYS, F.when(F.col("grad_cohort") >= policy.min_n, F.col("grad_rate")).alias("grad_rate_prior"))
    rows = cur.join(prior, KEYS, "left")
    p = F.col("grad_rate_prior")
    big = F.col("grad_cohort") >= policy.min_n
    rows = rows.withColumns({
        "AMO_target": step_up(p, policy.target_step),
        "AMO_target_double": step_up(p, policy.target_step_double),
        "upper_bound_ci": wilson_upper("grad_cohort", "grad_rate", policy.z),
    })
    rows = rows.withColumns({
        "grade_grad_abs": F.when(big, band_letter("grad_rate", policy.graduation)),
        "grade_grad_target": F.when(big, target_letter_up("grad_rate", "AMO_target",
                                                          "AMO_target_double", "upper_bound_ci",
                                                          "grad_rate_prior")),
    }).withColumn("grade_graduation", best_letter("grade_grad_abs", "grade_grad_target"))
    return rows.select(*KEYS, "grad_cohort", "grad_rate", "grad_rate_prior", "AMO_target",
                       "AMO_target_double", "upper_bound_ci", "grade_grad_abs", "grade_grad_target",
                       "grade_graduation")


def _ready_letters(rows: DataFrame, bands) -> DataFrame:
    rows = rows.withColumns({
        "grade_ready_abs": band_letter("ready_grad", bands),
        "grade_ready_target": vs_prior_letter("ready_grad", "AMO_target", "AMO_target_4",
                                              "ready_grad_prior"),
    })
    return rows.withColumn("grade_ready_grad", best_letter("grade_ready_abs", "grade_ready_target"))


READY_COLUMNS = ["system", "school", "subgroup", "ready_grad_prior", "ready_grad", "AMO_target",
                 "AMO_target_4", "grade_ready_abs", "grade_ready_target", "grade_ready_grad"]


def ready_graduate_model(base_c: DataFrame, year: int = 2017, policy: P.Policy = P.MODEL) -> DataFrame:
    """Graduation rate times ACT 21-or-higher rate, with targets and letters."""
    years = [year - 1, year]
    grad = measure_counts(base_c, P.GRADUATION, ["grad_cohort", "grad_count"], years)
    act = measure_counts(base_c, P.ACT, ["valid_tests", "n_21_and_above"], years)
    rows = grad.join(act, ["year", *KEYS], "full").withColumns({
        "grad_rate": F.when(F.col("grad_cohort") >= policy.min_n, pct("grad_count", "grad_cohort")),
        "act_rate": F.when(F.col("valid_tests") >= policy.min_n,
                           pct("n_21_and_above", "valid_tests")),
    }).withColumn("ready_grad", product_pct("grad_rate", "act_rate"))
    cur = rows.where(F.col("year") == year)
    prior = rows.where(F.col("year") == year - 1).select(
        *KEYS, F.col("ready_grad").alias("ready_grad_prior"))
    rows = cur.join(prior, KEYS, "left")
    ok = F.col("grad_cohort") >= policy.min_n
    p = F.col("ready_grad_prior")
    rows = rows.withColumns({
        "AMO_target": F.when(ok, step_up(p, policy.target_step)),
        "AMO_target_4": F.when(ok, step_up(p, policy.target_step_double)),
    })
    return _ready_letters(rows, policy.ready_graduate).select(*READY_COLUMNS)


def ready_graduate_grades_preview(base_c: DataFrame, year: int = 2017,
                                  policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Ready-graduate share of the cohort, preview bands and prior-year targets."""
    counts = measure_counts(base_c, P.GRADUATION, ["grad_cohort", "n_ready_grad"], [year - 1, year])
    counts = counts.withColumn("ready_grad", pct("n_ready_grad", "grad_cohort"))
    cur = counts.where(F.col("year") == year)
    prior = counts.where(F.col("year") == year - 1).select(
        *KEYS, F.when(F.col("grad_cohort") >= policy.min_n, F.col("ready_grad")).alias("ready_grad_prior"))
    rows = cur.join(prior, KEYS, "left")
    p = F.col("ready_grad_prior")
    rows = rows.withColumns({
        "AMO_target": step_up(p, policy.target_step),
        "AMO_target_4": step_up(p, policy.target_step_double),
    })
    return _ready_letters(rows, policy.ready_graduate).select(*READY_COLUMNS)


def priority_graduation(pools: DataFrame, grad_grades: DataFrame) -> DataFrame:
    """Eligible high schools whose All Students graduation rate is in the absolute F band."""
    abs_grade = grad_grades.where(F.col("subgroup") == P.ALL).select(*SCHOOL, "grade_grad_abs")
    rows = pools.join(abs_grade, SCHOOL, "left")
    flag = (F.when(F.col("pool") != P.HS, F.lit(None))
            .when(F.col("designation_ineligible") == 1, F.lit(0))
            .when(F.col("grade_grad_abs") == "F", F.lit(1))
            .when(F.col("grade_grad_abs").isNotNull(), F.lit(0)))
    return rows.select(*SCHOOL, "pool", "designation_ineligible",
                       flag.cast("int").alias("priority_grad"))
