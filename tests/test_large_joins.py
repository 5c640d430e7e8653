"""Tables with a row per student, or per school and subgroup, never travel whole through the driver, however small their files are."""

import re

import pytest
from meritgrid.plans import absence, scoring
from meritgrid.sources.tables import SCHEMAS, read_table

JOBS = [
    "elpa_exit_rate",
    "subgroup_growth_students",
    "subgroup_membership_counts",
    "chronic_absence_rates",
    "absenteeism_indicator_model",
    "amo_reduction_targets",
    "blended_scores",
    "district_scorecard",
    "elpa_growth_rate",
    "elpa_indicator_model",
    "grade_distribution_by_pool",
    "scorecard_history_upsert",
    "indicator_letters_long",
    "indicator_matrix",
    "indicator_matrix_model",
    "metrics_report",
    "model_preview_comparison",
    "model_scorecard",
    "preview_scorecard",
    "subgroup_grid_completion",
    "subgroup_means",
    "absenteeism_grades_preview",
    "elpa_grades_preview",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A few invented rows of every table as files, which Spark takes for small."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name, schema in SCHEMAS.items():
        columns = [f"CAST({'NULL' if f.dataType.typeName() in ('date', 'timestamp_ntz') else 'id'} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
        spark.range(3).selectExpr(*columns).write.parquet(f"{root}/{name}.parquet")
    return root


def by_subgroup(spark, **columns):
    """Three invented rows with the keys of a table by school and subgroup."""
    keys = {"system": "id", "school": "id", "subgroup": "CAST(id AS STRING)"}
    return spark.range(3).selectExpr(*[f"{value} AS {name}" for name, value in (keys | columns).items()])


def joins_on(key, df):
    return re.findall(rf"(\w+Join) \[[^]]*{key}#", df._jdf.queryExecution().sparkPlan().toString())


def test_absence_targets_are_not_broadcast(spark, tables):
    rates = by_subgroup(spark, school_year="2016 + id % 2", n_students="40L", pct_chronically_absent="10.0D")
    pools = by_subgroup(spark, pool="'K8'").drop("subgroup")
    assert joins_on("subgroup", absence.absenteeism_grades(rates, pools)[1]) == ["SortMergeJoin"]
    spells = [read_table(spark, tables, name) for name in ("attendance_spells", "school_calendars", "student_demographics")]
    assert joins_on("subgroup", absence.absenteeism_indicator_model(*spells)) == ["SortMergeJoin"]


def test_indicator_tables_are_not_broadcast(spark):
    """A matrix reads one stored table per indicator, so copies of all of them would meet in the driver."""
    pools = by_subgroup(spark, pool="'K8'", designation_ineligible="0").drop("subgroup")
    letters = {ind: by_subgroup(spark, grade="'A'") for ind in ("growth", "grad", "ready_grad", "absenteeism", "elpa")}
    matrix = scoring.indicator_matrix(by_subgroup(spark, grade_achievement="'B'"), pools, letters)
    assert joins_on("subgroup", matrix) == ["SortMergeJoin"] * 5
    pairs = {name: by_subgroup(spark, **{absolute: "'A'", target: "'B'"}) for name, absolute, target in scoring.LETTER_PAIRS.values()}
    means = pools.selectExpr("*", *[f"1.0D AS {column}" for column in scoring.MEANS.values()])
    report = scoring.metrics_report(spark.createDataFrame([], matrix.schema), means, pairs)
    assert joins_on("subgroup", report) == ["SortMergeJoin"] * 4


@pytest.mark.parametrize("scores", [scoring.subgroup_means, scoring.gap_score])
def test_matrix_is_not_broadcast(spark, scores):
    points = {column: "CAST(id % 5 AS INT)" for column in scoring.POINTS.values()}
    matrix = by_subgroup(spark, pool="'K8'", total_weight="1.0D", subgroup_average="2.0D", **points)
    assert joins_on("school", scores(matrix)) == ["SortMergeJoin"]
