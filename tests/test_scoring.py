"""Scoring checked against a brute-force recomputation in plain Python.

The preview run writes every indicator table; the matrix, subgroup means,
blended scores, targeted support and final grades are recomputed here row by
row with exact fractions from those tables and compared with the stored
results.
"""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from meritgrid import policy as P
from meritgrid.plans import pipelines
from meritgrid.sources.tables import load_inputs

POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}
IND = ["achievement", "growth", "grad", "ready_grad", "absenteeism", "elpa"]


def r1(x: Fraction) -> float:
    """Round an exact fraction half away from zero to one decimal (values here are >= 0)."""
    return float((Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.1"), ROUND_HALF_UP))


def weights(pool, present):
    table = P.WEIGHTS.with_elpa if present["elpa"] else P.WEIGHTS.without_elpa
    return {i: table.get(pool, {}).get(i) if present[i] else None for i in IND}


@pytest.fixture(scope="module")
def run(spark, sf_small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("preview"))
    tables = pipelines.run_preview(spark, load_inputs(spark, sf_small), out)
    return {k: [r.asDict() for r in v.collect()] for k, v in tables.items()}


def by_key(rows, keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_matrix_matches_brute_force(run):
    pools = by_key(run["pools"], ["system", "school"])
    letters = {
        "growth": {(r["system"], r["school"], P.ALL): r["grade_growth"] for r in run["growth_grades"]},
        "grad": {(r["system"], r["school"], r["subgroup"]): r["grade_graduation"] for r in run["graduation_grades"]},
        "ready_grad": {(r["system"], r["school"], r["subgroup"]): r["grade_ready_grad"]
                       for r in run["ready_graduate_grades"]},
        "absenteeism": {(r["system"], r["school"], r["subgroup"]): r["grade_absenteeism"]
                        for r in run["absenteeism_grades"]},
        "elpa": {(r["system"], r["school"], r["subgroup"]): r["grade_elpa"] for r in run["elpa_grades"]},
    }
    matrix = by_key(run["indicator_matrix"], ["system", "school", "subgroup"])
    assert len(matrix) == len(run["achievement_grades"])
    for spine in run["achievement_grades"]:
        key = (spine["system"], spine["school"], spine["subgroup"])
        pts = {"achievement": POINTS.get(spine["grade_achievement"])}
        for ind, table in letters.items():
            pts[ind] = POINTS.get(table.get(key))
        pool = pools.get(key[:2], {}).get("pool")
        w = weights(pool, {i: pts[i] is not None for i in IND})
        wsum = sum(v for v in w.values() if v)
        got = matrix[key]
        assert [got[f"points_{i}"] for i in IND] == [pts[i] for i in IND]
        assert math.isclose(got["total_weight"], wsum / 100)
        expected = r1(Fraction(sum(w[i] * pts[i] for i in IND if w[i]), wsum)) if wsum else None
        assert got["subgroup_average"] == expected, key


def test_means_blend_and_support_match_brute_force(run):
    matrix = run["indicator_matrix"]
    per_school = defaultdict(list)
    for r in matrix:
        if r["subgroup"] in P.GAP_SUBGROUPS:
            per_school[(r["system"], r["school"])].append(r)
    means = {}
    for key, rows in per_school.items():
        scored = sum(1 for r in rows if r["subgroup_average"] is not None)
        rows = [r for r in rows if not (r["subgroup"] == P.SUPER and scored > 1)]
        means[key] = {}
        for i in IND:
            vals = [r[f"points_{i}"] for r in rows if r[f"points_{i}"] is not None]
            means[key][i] = Fraction(sum(vals), len(vals)) if vals else None
    stored_means = by_key(run["subgroup_means"], ["system", "school"])
    for key, m in means.items():
        for i in IND:
            got = stored_means[key][f"mean_{i}"]
            assert (got is None) == (m[i] is None) and (got is None or math.isclose(got, float(m[i])))
    blended = by_key(run["blended_scores"], ["system", "school"])
    for r in matrix:
        if r["subgroup"] != P.ALL:
            continue
        key = (r["system"], r["school"])
        m = means.get(key, {})
        b = {}
        for i in IND:
            a = r[f"points_{i}"]
            b[i] = None if a is None else (Fraction(3, 5) * a + Fraction(2, 5) * m[i] if m.get(i) is not None
                                           else Fraction(a))
        w = weights(r["pool"], {i: b[i] is not None for i in IND})
        wsum = sum(v for v in w.values() if v)
        expected = r1(sum(w[i] * b[i] for i in IND if w[i]) / wsum) if wsum else None
        got = blended[key]
        assert got["final_average"] == expected, key
        for i in IND:
            assert (got[f"grade_{i}"] is None) == (b[i] is None)
            assert b[i] is None or math.isclose(got[f"grade_{i}"], float(b[i]))
    # Targeted support: brute-force ranks per subgroup.
    bottom = {(r["system"], r["school"]): r["bottom_five"] for r in run["bottom_five"]}
    flags = by_key(run["targeted_support"], ["system", "school"])
    for label, col in P.TARGETED_SUBGROUPS:
        rows = [r for r in matrix if r["subgroup"] == label]
        counted = [r for r in rows if r["subgroup_average"] is not None and r["pool"] in P.PREVIEW.targeted_min_weight
                   and round(r["total_weight"] * 100) >= P.PREVIEW.targeted_min_weight[r["pool"]]]
        quota = -(-len(counted) // 20)
        rankable = [r for r in counted if r["designation_ineligible"] != 1
                    and bottom.get((r["system"], r["school"])) != 1]
        for r in rows:
            key = (r["system"], r["school"])
            excluded = r["designation_ineligible"] == 1 or bottom.get(key) == 1
            if excluded:
                expected = None
            elif r in rankable:
                rank = 1 + sum(1 for o in rankable if o["subgroup_average"] < r["subgroup_average"])
                expected = int(rank <= quota)
            else:
                expected = 0
            assert flags[key][col] == expected, (label, key)


def test_scorecard_overrides(run):
    card = by_key(run["scorecard"], ["system", "school"])
    bottom = by_key(run["bottom_five"], ["system", "school"])
    part = by_key(run["participation_school"], ["system", "school"])
    prio = by_key(run["priority_graduation"], ["system", "school"])
    support = by_key(run["targeted_support"], ["system", "school"])
    blended = by_key(run["blended_scores"], ["system", "school"])
    for key, row in card.items():
        inel = row["designation_ineligible"]
        avg = blended.get(key, {}).get("final_average")
        if inel == 1:
            grade = None
        elif bottom.get(key, {}).get("bottom_five") == 1 or part.get(key, {}).get("meet_all_participation") == 0 \
                or prio.get(key, {}).get("priority_grad") == 1:
            grade = "F"
        elif avg is None:
            grade = None
        else:
            grade = "A" if avg > 3 else "B" if avg > 2 else "C" if avg > 1 else "D" if avg >= 0 else None
        ts = 1 if grade == "D" else support.get(key, {}).get("targeted_support")
        if inel == 1 or prio.get(key, {}).get("priority_grad") == 1:
            ts = None
        ts = 0 if ts is None else ts
        if ts == 1 and grade in ("A", "B", "C"):
            grade += "-"
        assert (row["final_grade"], row["targeted_support"]) == (grade, ts), key


def test_hand_worked_scores(spark):
    from meritgrid.plans.scoring import blended_scores, indicator_matrix, subgroup_means
    # K8 with achievement A, growth C, absenteeism B and no ELPA: (50*4 + 40*2 + 10*3) / 100 = 3.1.
    # HS with graduation D and the other five F: 5 / 100 = 0.05 -> 0.1.
    spine = spark.createDataFrame([(1, 1, P.ALL, "A"), (1, 2, P.ALL, "F")],
                                  "system long, school long, subgroup string, grade_achievement string")
    pools = spark.createDataFrame([(1, 1, "K8", 0), (1, 2, "HS", 0)],
                                  "system long, school long, pool string, designation_ineligible int")
    schema = "system long, school long, subgroup string, grade string"
    letters = {
        "growth": spark.createDataFrame([(1, 1, P.ALL, "C"), (1, 2, P.ALL, "F")], schema),
        "grad": spark.createDataFrame([(1, 2, P.ALL, "D")], schema),
        "ready_grad": spark.createDataFrame([(1, 2, P.ALL, "F")], schema),
        "absenteeism": spark.createDataFrame([(1, 1, P.ALL, "B"), (1, 2, P.ALL, "F")], schema),
        "elpa": spark.createDataFrame([(1, 2, P.ALL, "F")], schema),
    }
    matrix = indicator_matrix(spine, pools, letters)
    got = {r.school: r.subgroup_average for r in matrix.collect()}
    assert got == {1: 3.1, 2: 0.1}
    # Blending: (4, 2.5) -> 3.4; (4, no mean) -> 4.
    rows = spark.createDataFrame(
        [(1, 1, P.ALL, "K8", 0, 4, None, None, None, None, None, 1.0, 4.0),
         (1, 1, P.ED, "K8", 0, 3, None, None, None, None, None, 1.0, 3.0),
         (1, 1, P.SWD, "K8", 0, 2, None, None, None, None, None, 1.0, 2.0),
         (1, 2, P.ALL, "K8", 0, 4, None, None, None, None, None, 1.0, 4.0)],
        "system long, school long, subgroup string, pool string, designation_ineligible int, "
        "points_achievement int, points_growth int, points_grad int, points_ready_grad int, "
        "points_absenteeism int, points_elpa int, total_weight double, subgroup_average double")
    blended = {r.school: r.grade_achievement for r in blended_scores(rows, subgroup_means(rows)).collect()}
    assert blended == {1: 3.4, 2: 4.0}


def test_grade_distribution_counts_every_school(spark):
    from meritgrid.plans.scoring import grade_distribution_by_pool
    card = spark.createDataFrame(
        [(1, "K8", "A"), (2, "K8", "A-"), (3, "K8", None), (4, "HS", "F"), (5, None, None), (6, "K8", "A")],
        "school long, pool string, final_grade string")
    out = {(r.pool, r.final_grade): (r.n_schools, r.pct_of_pool)
           for r in grade_distribution_by_pool(card).collect()}
    assert out == {("K8", "A"): (2, 50.0), ("K8", "A-"): (1, 25.0), ("K8", None): (1, 25.0),
                   ("HS", "F"): (1, 100.0), (None, None): (1, 100.0)}
    assert sum(n for n, _ in out.values()) == card.count()


def test_long_view_has_six_rows_per_matrix_row(spark):
    from meritgrid.plans.scoring import indicator_letters_long
    matrix = spark.createDataFrame(
        [(1, 2, P.ALL, 4, None, 1, None, 0, 3)],
        "system long, school long, subgroup string, points_achievement int, points_growth int, "
        "points_grad int, points_ready_grad int, points_absenteeism int, points_elpa int")
    rows = {r.indicator: r.points for r in indicator_letters_long(matrix).collect()}
    assert rows == {"achievement": 4, "growth": None, "grad": 1, "ready_grad": None,
                    "absenteeism": 0, "elpa": 3}


def test_final_grade_overrides_by_hand(spark):
    from meritgrid.plans.scoring import preview_scorecard
    blended = spark.createDataFrame(
        [(1, 1, "K8", 3.0), (1, 2, "K8", 3.5), (1, 3, "K8", 3.9), (1, 4, "HS", 0.5), (1, 5, "HS", 2.5)],
        "system long, school long, pool string, final_average double")
    for col in ["grade_achievement", "grade_growth", "grade_grad", "grade_ready_grad", "grade_absenteeism",
                "grade_elpa", "total_weight"]:
        blended = blended.withColumn(col, blended.final_average * 0)
    part = spark.createDataFrame([(1, 1, 1), (1, 5, 0)], "system long, school long, meet_all_participation int")
    bottom = spark.createDataFrame([(1, 2, 1), (1, 1, 0)], "system long, school long, bottom_five int")
    support = spark.createDataFrame([(1, 1, 1), (1, 3, None)], "system long, school long, targeted_support int")
    pools = spark.createDataFrame([(1, 1, "K8", 0), (1, 2, "K8", 0), (1, 3, "K8", 1), (1, 4, "HS", 0),
                                   (1, 5, "HS", 0)],
                                  "system long, school long, pool string, designation_ineligible int")
    prio = spark.createDataFrame([(1, 4, 0), (1, 5, 0)], "system long, school long, priority_grad int")
    out = {r.school: (r.final_grade, r.targeted_support)
           for r in preview_scorecard(blended, part, bottom, support, pools, prio).collect()}
    assert out == {1: ("B-", 1), 2: ("F", 0), 3: (None, 0), 4: ("D", 1), 5: ("F", 0)}


def test_title_one_codes(spark):
    from meritgrid.plans.scoring import title_one_flags
    roster = spark.createDataFrame([(1, 265), (2, 4442), (1001, 7), (3, 3), (4, 4)],
                                   "system long, school long")
    codes = spark.createDataFrame(
        [("001-0265", 2015), ("001-0265", 2016), ("002-4442 ", 2015), ("1001-0007", 2016),
         ("003-x3", 2015), ("0040004", 2015)],
        "school_code string, fiscal_year int")
    out = {(r.system, r.school): r.title_1 for r in title_one_flags(roster, codes).collect()}
    assert out == {(1, 265): 1, (2, 4442): 1, (1001, 7): 1, (3, 3): 0, (4, 4): 0}
