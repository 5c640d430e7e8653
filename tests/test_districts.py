"""Districts as rated entities, and the reports on both ratings."""

import csv
from pathlib import Path

import pytest

from meritgrid import jobs
from meritgrid import policy as P
from meritgrid.plans import achievement, districts, graduation
from meritgrid.plans.scoring import POINTS, compare_scorecards
from meritgrid.session import work_dir
from meritgrid.sources.tables import SCHEMAS, load_inputs

COLUMNS = ["year", "system", "school", "subject", "grade", "subgroup", "grad_cohort", "grad_count"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_roster_system_has_one_row(spark, data_root, folder):
    card = jobs.district_scorecard(spark, f"{data_root}/{folder}")
    systems = load_inputs(spark, f"{data_root}/{folder}").roster.select("system").distinct()
    assert card.columns[:4] == ["system", "pool", "designation_ineligible", "priority_grad"]
    assert sorted(r.system for r in card.collect()) == sorted(r.system for r in systems.collect())
    assert card.where("targeted_support is null").count() == 0


def test_one_school_per_district_gives_the_school_grades(spark, data_root):
    """Where a system has one school, its rating inputs are the school's."""
    base = achievement.collapsed_base(load_inputs(spark, f"{data_root}/sf0.001").school_base)
    alone = base.groupBy("system").agg({"school": "max"}).withColumnRenamed("max(school)", "school")
    base = base.join(alone, ["system", "school"], "left_semi")
    roster = alone.selectExpr("system", "0 as designation_ineligible", "school")
    ours = achievement.achievement_grades_preview(districts.district_base(base, roster, False), achievement.assign_pools(districts.district_roster(roster), districts.district_base(base, roster, False)))
    theirs = achievement.achievement_grades_preview(base, achievement.assign_pools(roster, base))
    assert sorted(map(str, ours.drop("school").collect())) == sorted(map(str, theirs.drop("school").collect()))


def test_metrics_report(spark, data_root):
    report = jobs.metrics_report(spark, f"{data_root}/sf0.001")
    rows = [r.asDict() for r in report.collect()]
    extra = [r for r in rows if r["subgroup"] == "Subgroups"]
    school = {(r["system"], r["school"]) for r in extra}
    assert extra and len(school) == len(extra)
    for r in rows:
        weights = [r[f"weight_{ind}"] for ind in P.INDICATORS]
        if r["subgroup"] == "Subgroups":
            filled = {"system", "school", "subgroup", "pool", *POINTS.values()}
            assert all(v is None for k, v in r.items() if k not in filled)
        else:
            assert abs(sum(w or 0 for w in weights) - r["total_weight"]) < 1e-9
            assert [w is None for w in weights][:2] == [r["points_achievement"] is None, r["points_growth"] is None]
            if r["points_achievement"] is not None:
                assert r["points_achievement"] == max(r["achievement_abs"], r["achievement_target"])
    one = extra[0]
    own = [r for r in rows if (r["system"], r["school"]) == (one["system"], one["school"]) and r["subgroup"] in P.GAP_SUBGROUPS]
    if sum(r["subgroup_average"] is not None for r in own) > 1:
        own = [r for r in own if r["subgroup"] != P.SUPER]
    points = [r["points_achievement"] for r in own if r["points_achievement"] is not None]
    assert one["points_achievement"] == (sum(points) / len(points) if points else None)
    written = sorted(Path(work_dir(spark).removeprefix("file:")).glob("preview-*/metrics_report_csv"), key=lambda p: p.stat().st_mtime)[-1]
    lines = [x for part in sorted(written.glob("part-*")) for x in csv.DictReader(part.open())]
    assert len(lines) == len(rows) and list(lines[0]) == report.columns
    assert {x["weight_elpa"] for x in lines if x["subgroup"] == "Subgroups"} == {""}


def test_both_ratings_side_by_side(spark):
    preview = spark.createDataFrame([(1, 1, "K8", "A-", 3.2), (1, 2, "K8", "A", 3.5), (1, 3, "HS", None, None), (1, 4, "K8", "A-", 3.1)],
                                    "system long, school long, pool string, final_grade string, final_average double")
    model = spark.createDataFrame([(1, 1, "K8", "B", 2.2), (1, 2, "K8", "A", 3.1), (1, 3, "HS", None, None), (1, 4, "K8", "B", 2.1), (1, 5, "HS", "C", 1.5)],
                                  "system long, school long, pool string, final_grade string, overall_average double")
    found = {r.school: (r.pool, r.preview_grade, r.model_grade, r.differs, r.n_schools_alike) for r in compare_scorecards(preview, model).collect()}
    assert found == {1: ("K8", "A-", "B", True, 2), 2: ("K8", "A", "A", False, 1), 3: ("HS", None, None, False, 1),
                     4: ("K8", "A-", "B", True, 2), 5: ("HS", None, "C", True, 1)}
