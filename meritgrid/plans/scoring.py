"""Indicator matrix, weighted scores, designations and final grades.

All tables here have one row per school or per school and subgroup, so they
are small next to the raw inputs; joins are on the school key (and subgroup)
and chain without reshuffling the spine. Cross-school steps (bottom-share
ranks per subgroup) use the histogram ranking in ``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import policy as P
from ..functions import (ceil_share, letter_points, ratio_rounded, round_half_up,
                         score_letter, tenths, weighted_average_tenths)
from ..operators import flag_bottom, large_join, to_long
from .achievement import SCHOOL

KEYS = ["system", "school", "subgroup"]
POINTS = {ind: f"points_{ind}" for ind in P.INDICATORS}


def _weight(policy: P.Policy, indicator: str, present) -> F.Column:
    """Weight (whole percent) of an indicator by pool and by whether ELPA is present."""
    has_elpa = F.col("_has_elpa")
    expr = None
    for pool in (P.K8, P.HS):
        w_with = policy.weights.weight(pool, indicator, True)
        w_without = policy.weights.weight(pool, indicator, False)
        value = F.when(has_elpa, F.lit(w_with)).otherwise(F.lit(w_without))
        cond = F.col("pool") == pool
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(present, expr).cast("int")


def weighted(df: DataFrame, values: dict, policy: P.Policy, exact_points: bool) -> DataFrame:
    """Add ``_w_<ind>`` weights, ``_wsum`` (percent), ``total_weight`` and the weighted average.

    ``values`` maps each indicator to its value column (points or blended
    points). With integer points the average is rounded with exact integer
    arithmetic; blended values are rounded from doubles (see ``numeric``).
    """
    df = df.withColumn("_has_elpa", F.col(values["elpa"]).isNotNull())
    weights = {ind: _weight(policy, ind, F.col(v).isNotNull()) for ind, v in values.items()}
    df = df.withColumns({f"_w_{ind}": w for ind, w in weights.items()})
    wsum = sum((F.coalesce(F.col(f"_w_{ind}"), F.lit(0)) for ind in values), F.lit(0))
    wx = sum((F.coalesce(F.col(f"_w_{ind}") * F.col(v), F.lit(0)) for ind, v in values.items()),
             F.lit(0))
    df = df.withColumns({"_wsum": wsum, "_wx": wx})
    if exact_points:
        avg = F.when(F.col("_wsum") > 0, weighted_average_tenths("_wx", "_wsum"))
    else:
        avg = F.when(F.col("_wsum") > 0, round_half_up(F.col("_wx") / F.col("_wsum"), 1))
    return df.withColumns({"total_weight": F.col("_wsum") / 100.0, "_avg": avg})


def indicator_matrix(spine: DataFrame, pools: DataFrame, letters: dict,
                     policy: P.Policy = P.PREVIEW) -> DataFrame:
    """One row per school and subgroup with points for six indicators, weights and average.

    ``spine`` has ``system, school, subgroup`` and ``grade_achievement``;
    ``letters`` maps the other indicators to DataFrames with ``system, school,
    subgroup`` and one letter column named ``grade``.
    """
    rows = spine.select(*KEYS, F.col("grade_achievement").alias("_l_achievement"))
    rows = rows.join(pools.select(*SCHOOL, "pool", "designation_ineligible"), SCHOOL, "left")
    for ind, frame in letters.items():
        rows = large_join(rows, frame.select(*KEYS, F.col("grade").alias(f"_l_{ind}")), KEYS, "left")
    rows = rows.withColumns({POINTS[ind]: letter_points(f"_l_{ind}") for ind in P.INDICATORS})
    rows = weighted(rows, POINTS, policy, exact_points=True)
    return rows.select(*KEYS, "pool", "designation_ineligible", *POINTS.values(), "total_weight",
                       F.col("_avg").alias("subgroup_average"))


MEANS = {ind: f"mean_{ind}" for ind in P.INDICATORS}


def subgroup_means(matrix: DataFrame) -> DataFrame:
    """Mean points of each indicator over the underserved subgroups of a school.

    The Super Subgroup row is dropped when more than one of the five rows has
    a subgroup average. The sums and counts behind each mean are kept (as
    ``_s_*`` / ``_c_*``) so blended scores can be computed exactly.
    """
    rows = matrix.where(F.col("subgroup").isin(list(P.GAP_SUBGROUPS)))
    scored = rows.groupBy(*SCHOOL).agg(F.count("subgroup_average").alias("_scored"))
    rows = large_join(rows, scored, SCHOOL).where(~((F.col("subgroup") == P.SUPER) & (F.col("_scored") > 1)))
    aggs = []
    for ind in P.INDICATORS:
        aggs += [F.sum(POINTS[ind]).alias(f"_s_{ind}"), F.count(POINTS[ind]).alias(f"_c_{ind}")]
    agg = rows.groupBy(*SCHOOL, "pool").agg(*aggs)
    return agg.withColumns({MEANS[ind]: F.try_divide(F.col(f"_s_{ind}").cast("double"),
                                                     F.col(f"_c_{ind}"))
                            for ind in P.INDICATORS})


BLENDED = {ind: f"grade_{ind}" for ind in P.INDICATORS}


def blended_scores(matrix: DataFrame, means: DataFrame, policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Blend All Students points with the subgroup mean (60/40) and weight the result."""
    overall = policy.blend_overall
    a_num, den = overall.numerator, overall.denominator
    rows = matrix.where(F.col("subgroup") == P.ALL).select(*SCHOOL, "pool", *POINTS.values())
    rows = rows.join(means.drop("pool"), SCHOOL, "left")
    blended = {}
    for ind in P.INDICATORS:
        a, s, c = F.col(POINTS[ind]), F.col(f"_s_{ind}"), F.col(f"_c_{ind}")
        # (a_num * a * c + (den - a_num) * s) / (den * c): one division, exact to the last bit.
        mix = (F.lit(a_num) * a * c + F.lit(den - a_num) * s) / (F.lit(den) * c)
        blended[BLENDED[ind]] = F.when(c > 0, mix).otherwise(a.cast("double"))
    rows = rows.withColumns(blended)
    rows = weighted(rows, BLENDED, policy, exact_points=False)
    return rows.select(*SCHOOL, "pool", *BLENDED.values(), "total_weight",
                       F.col("_avg").alias("final_average"))


def targeted_support(matrix: DataFrame, bottom_five: DataFrame,
                     policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Bottom share of each targeted subgroup by subgroup average, among eligible schools.

    An average counts only with the pool's minimum total weight. The quota
    base is every counted average of the subgroup; only eligible schools not
    already designated are ranked.
    """
    labels = [label for label, _ in P.TARGETED_SUBGROUPS]
    rows = matrix.where(F.col("subgroup").isin(labels))
    min_weight = None
    for pool, w in policy.targeted_min_weight.items():
        cond = F.col("pool") == pool
        min_weight = F.when(cond, F.lit(w)) if min_weight is None else min_weight.when(cond, F.lit(w))
    wsum = F.round(F.col("total_weight") * 100).cast("int")
    rows = rows.withColumn("_counted", F.col("subgroup_average").isNotNull()
                           & F.coalesce(wsum >= min_weight, F.lit(False)))
    bf = bottom_five.select(*SCHOOL, F.col("bottom_five").alias("_bf"))
    rows = rows.join(bf, SCHOOL, "left")
    quotas = (rows.groupBy("subgroup").agg(F.count_if("_counted").alias("_n"))
              .withColumn("_quota", ceil_share(F.col("_n"), policy.bottom_share)))
    rows = rows.join(F.broadcast(quotas), "subgroup")
    excluded = (F.col("designation_ineligible") == 1) | (F.coalesce(F.col("_bf"), F.lit(0)) == 1)
    rankable = F.col("_counted") & ~F.coalesce(excluded, F.lit(False))
    rows = flag_bottom(rows, ["subgroup"], "subgroup_average", "_quota", rankable, "_flag")
    flag = F.when(~F.coalesce(excluded, F.lit(False)), F.coalesce(F.col("_flag"), F.lit(0)))
    rows = rows.withColumn("_ts", flag)
    schools = matrix.select(*SCHOOL).distinct()
    flags = rows.groupBy(*SCHOOL).agg(*[F.max(F.when(F.col("subgroup") == label, F.col("_ts")))
                                        .cast("int").alias(name)
                                        for label, name in P.TARGETED_SUBGROUPS])
    out = schools.join(flags, SCHOOL, "left")
    names = [name for _, name in P.TARGETED_SUBGROUPS]
    return out.select(*SCHOOL, *names, F.greatest(*[F.col(n) for n in names]).cast("int")
                      .alias("targeted_support"))


def preview_scorecard(blended: DataFrame, participation: DataFrame, bottom_five: DataFrame,
                      support: DataFrame, pools: DataFrame, priority: DataFrame) -> DataFrame:
    """Final grade per school with overrides, support flags and minus grades."""
    parts = [blended.drop("pool", "total_weight"),
             participation.select(*SCHOOL, "meet_all_participation"),
             bottom_five.select(*SCHOOL, "bottom_five"),
             support.select(*SCHOOL, F.col("targeted_support").alias("_ts"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.join(part, SCHOOL, "full")
    rows = (rows.join(pools.select(*SCHOOL, "pool", "designation_ineligible"), SCHOOL, "left")
            .join(priority.select(*SCHOOL, "priority_grad"), SCHOOL, "left"))
    avg = F.col("final_average")
    grade = (F.when(F.col("designation_ineligible") == 1, F.lit(None))
             .when(F.col("bottom_five") == 1, "F")
             .when(F.col("meet_all_participation") == 0, "F")
             .when(F.col("priority_grad") == 1, "F")
             .when(avg > 3, "A").when(avg > 2, "B").when(avg > 1, "C").when(avg >= 0, "D"))
    rows = rows.withColumn("_grade", grade)
    ts = (F.when(F.col("_grade") == "D", F.lit(1)).otherwise(F.col("_ts")))
    ts = F.when((F.col("designation_ineligible") == 1) | (F.col("priority_grad") == 1),
                F.lit(None)).otherwise(ts)
    rows = rows.withColumn("targeted_support", F.coalesce(ts, F.lit(0)).cast("int"))
    minus = (F.col("targeted_support") == 1) & F.col("_grade").isin("A", "B", "C")
    rows = rows.withColumn("final_grade", F.when(minus, F.concat(F.col("_grade"), F.lit("-")))
                           .otherwise(F.col("_grade")))
    return rows.select(*SCHOOL, "pool", "designation_ineligible", "priority_grad",
                       *BLENDED.values(), "final_average", "targeted_support", "final_grade")


def grade_distribution_by_pool(scorecard: DataFrame) -> DataFrame:
    """Schools per pool and final grade, with the share of the pool."""
    counts = scorecard.groupBy("pool", "final_grade").agg(F.count(F.lit(1)).alias("n_schools"))
    totals = counts.groupBy(F.col("pool").alias("_pool")).agg(F.sum("n_schools").alias("_pool_n"))
    rows = counts.join(F.broadcast(totals), F.col("pool").eqNullSafe(F.col("_pool")))
    return rows.select("pool", "final_grade", "n_schools",
                       ratio_rounded(F.col("n_schools"), F.col("_pool_n"), 100, 1).alias("pct_of_pool"))


def indicator_letters_long(matrix: DataFrame) -> DataFrame:
    """Six rows per matrix row, one per indicator, with its points (NULL kept)."""
    return to_long(matrix, KEYS, {ind: POINTS[ind] for ind in P.INDICATORS}, "indicator", "points")


#: The two letters behind each indicator of the metrics report: the indicator table, its absolute and its improvement letter.
LETTER_PAIRS = {
    "achievement": ("achievement_grades", "grade_abs", "grade_target"),
    "grad": ("graduation_grades", "grade_grad_abs", "grade_grad_target"),
    "ready_grad": ("ready_graduate_grades", "grade_ready_abs", "grade_ready_target"),
    "absenteeism": ("absenteeism_grades", "grade_absolute", "grade_reduction"),
}


def metrics_report(matrix: DataFrame, means: DataFrame, letters: dict[str, DataFrame],
                   policy: P.Policy = P.PREVIEW) -> DataFrame:
    """Everything behind a school's grade: the matrix with weights and letters, and a row of subgroup means.

    ``letters`` holds the indicator tables named in ``LETTER_PAIRS``. The extra row of each
    school is called "Subgroups" and has only the means of its subgroups' points.
    """
    rows = weighted(matrix.drop("total_weight"), POINTS, policy, exact_points=True)
    for ind, (table, absolute, target) in LETTER_PAIRS.items():
        rows = large_join(rows, letters[table].select(*KEYS, letter_points(absolute).alias(f"{ind}_abs"),
                                                      letter_points(target).alias(f"{ind}_target")), KEYS, "left")
    rows = rows.withColumns({f"weight_{ind}": F.col(f"_w_{ind}") / 100.0 for ind in P.INDICATORS})
    pairs = [f"{ind}_{kind}" for ind in LETTER_PAIRS for kind in ("abs", "target")]
    rows = rows.select(*KEYS, "pool", "designation_ineligible", *[F.col(c).cast("double") for c in POINTS.values()], *pairs,
                       *[f"weight_{ind}" for ind in P.INDICATORS], "total_weight", "subgroup_average")
    extra = means.select(*SCHOOL, F.lit("Subgroups").alias("subgroup"), "pool",
                         *[F.col(MEANS[ind]).alias(POINTS[ind]) for ind in P.INDICATORS])
    return rows.unionByName(extra, allowMissingColumns=True)


def compare_scorecards(preview: DataFrame, model: DataFrame) -> DataFrame:
    """Both final grades of every school, and how many schools of its pool share this pair of grades.

    A school that only one of the ratings covers has NULL for the other. ``differs``
    ignores the minus of a preview grade, which marks targeted support.
    """
    both = preview.select(*SCHOOL, "pool", F.col("final_grade").alias("preview_grade"), F.col("final_average").alias("preview_average")).join(
        model.select(*SCHOOL, F.col("pool").alias("_pool"), F.col("final_grade").alias("model_grade"),
                     F.col("overall_average").alias("model_average")), SCHOOL, "full")
    both = both.withColumn("pool", F.coalesce("pool", "_pool")).drop("_pool")
    pair = ["pool", "preview_grade", "model_grade"]
    moves = both.groupBy(*[F.col(c).alias(f"_{c}") for c in pair]).agg(F.count(F.lit(1)).alias("n_schools_alike"))
    # one row per pool and pair of grades
    rows = both.join(F.broadcast(moves), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pair])
    letter = F.rtrim(F.col("preview_grade"), F.lit("-"))
    return rows.select(*SCHOOL, "pool", "preview_grade", "preview_average", "model_grade", "model_average",
                       (~letter.eqNullSafe(F.col("model_grade"))).alias("differs"), "n_schools_alike")


def title_one_codes(title_one: DataFrame) -> DataFrame:
    """The system and school of every row of the Title I list whose composite code can be read."""
    code = F.trim(F.col("school_code"))
    return (title_one.where(code.rlike(r"^\d+-\d+$"))
            .select(F.regexp_extract(code, r"^(\d+)-(\d+)$", 1).try_cast("long").alias("system"),
                    F.regexp_extract(code, r"^(\d+)-(\d+)$", 2).try_cast("long").alias("school")))


def title_one_flags(roster: DataFrame, title_one: DataFrame) -> DataFrame:
    """1 when the school's system-school code is on the Title I list, else 0."""
    listed = title_one_codes(title_one).distinct().withColumn("_listed", F.lit(1))
    rows = roster.select(*SCHOOL).join(listed, SCHOOL, "left")
    return rows.select(*SCHOOL, F.coalesce(F.col("_listed"), F.lit(0)).cast("int").alias("title_1"))


# --- the model preset -------------------------------------------------------

def model_matrix(achievement: DataFrame, pools: DataFrame, letters: dict, priority_letters: DataFrame,
                 policy: P.Policy = P.MODEL) -> DataFrame:
    """The model's matrix: six indicators in points, weights and subgroup average.

    ``priority_letters`` gives each school's All Students absolute graduation
    letter; an eligible school with an F there is a priority school.
    """
    matrix = indicator_matrix(achievement, pools, letters, policy)
    prio = priority_letters.select(*SCHOOL, F.col("grade_grad_abs").alias("_abs"))
    matrix = matrix.join(prio, SCHOOL, "left")
    flag = F.when(F.col("subgroup") == P.ALL,
                  (F.col("designation_ineligible") != 1) & F.coalesce(F.col("_abs") == "F", F.lit(False)))
    return matrix.withColumn("priority_grad", flag).drop("_abs")


def gap_score(matrix: DataFrame, policy: P.Policy = P.MODEL) -> DataFrame:
    """Mean of the rounded subgroup averages weighted by total weight, rounded and banded."""
    rows = matrix.where(F.col("subgroup").isin(list(P.GAP_SUBGROUPS)))
    scored = rows.groupBy(*SCHOOL).agg(F.count("subgroup_average").alias("_scored"))
    rows = large_join(rows, scored, SCHOOL).where(~((F.col("subgroup") == P.SUPER) & (F.col("_scored") > 1)))
    w = F.round(F.col("total_weight") * 100).cast("long")
    rows = rows.where(F.col("subgroup_average").isNotNull()).withColumns(
        {"_w": w, "_wx": w * tenths("subgroup_average")})
    agg = rows.groupBy(*SCHOOL).agg(F.sum("_w").alias("_w"), F.sum("_wx").alias("_wx"))
    avg = F.when(F.col("_w") > 0, ratio_rounded(F.col("_wx"), F.col("_w") * 10, 1, 1))
    agg = agg.withColumn("gap_closure_average", avg)
    return agg.select(*SCHOOL, "gap_closure_average",
                      score_letter("gap_closure_average", policy.score, zero_letter="F")
                      .alias("gap_closure_grade"))


def model_targeted_support(matrix: DataFrame, lowest: DataFrame, policy: P.Policy = P.MODEL) -> DataFrame:
    """Targeted support under the model's rules (full weight required)."""
    return targeted_support(matrix, lowest, policy)


def model_scorecard(matrix: DataFrame, gap: DataFrame, lowest: DataFrame, support: DataFrame,
                    roster: DataFrame, title_one: DataFrame, policy: P.Policy = P.MODEL) -> DataFrame:
    """The model's final grade per school.

    The overall score blends the achievement (All Students) average with the
    gap score 60/40, or is the achievement average alone. Overrides, in
    order: ineligible -> no grade; bottom five -> F; priority school -> F;
    then the score bands, with a score of exactly 0 a D.
    """
    overall = (matrix.where(F.col("subgroup") == P.ALL)
               .select(*SCHOOL, "pool", "designation_ineligible", "priority_grad",
                       F.col("subgroup_average").alias("achievement_average")))
    overall = overall.withColumn("achievement_grade",
                                 score_letter("achievement_average", policy.score, zero_letter="F"))
    rows = (overall.join(gap, SCHOOL, "full")
            .join(lowest.select(*SCHOOL, "bottom_five"), SCHOOL, "full")
            .join(support.withColumnRenamed("targeted_support", "_ts"), SCHOOL, "full"))
    rows = rows.join(roster.select(*SCHOOL, "system_name", "school_name",
                                   F.col("designation_ineligible").alias("_inel")), SCHOOL, "left")
    rows = rows.withColumn("designation_ineligible",
                           F.coalesce(F.col("designation_ineligible"), F.col("_inel")))
    a10, g10 = tenths("achievement_average"), tenths("gap_closure_average")
    blend = F.floor((F.lit(2) * (F.lit(6) * a10 + F.lit(4) * g10) + 10) / 20) / 10.0
    rows = rows.withColumn("overall_average", F.coalesce(blend, F.col("achievement_average")))
    avg = F.col("overall_average")
    grade = (F.when(F.col("designation_ineligible") == 1, F.lit(None))
             .when(F.col("bottom_five") == 1, "F")
             .when(F.col("priority_grad"), "F")
             .when(avg > 3, "A").when(avg > 2, "B").when(avg > 1, "C").when(avg >= 0, "D"))
    rows = rows.withColumn("final_grade", grade)
    ts = F.when(F.col("final_grade") == "D", F.lit(1)).otherwise(F.col("_ts"))
    ts = F.when((F.col("designation_ineligible") == 1) | F.coalesce(F.col("priority_grad"), F.lit(False)),
                F.lit(None)).otherwise(ts)
    rows = rows.withColumns({"targeted_support": F.coalesce(ts, F.lit(0)).cast("int"),
                             "priority_grad": F.coalesce(F.col("priority_grad"), F.lit(False))})
    rows = rows.join(title_one_flags(roster, title_one), SCHOOL, "left").withColumn(
        "title_1", F.coalesce(F.col("title_1"), F.lit(0)))
    names = [name for _, name in P.TARGETED_SUBGROUPS]
    return rows.select(*SCHOOL, "system_name", "school_name", "pool", "designation_ineligible",
                       "priority_grad", "achievement_average", "achievement_grade",
                       "gap_closure_average", "gap_closure_grade", "overall_average", *names,
                       "targeted_support", "final_grade", "title_1")

