"""Physical-plan checks: JVM-only evaluation, no all-pairs joins, pruned and filtered scans."""

import pytest

from meritgrid import jobs

PLAN_JOBS = ["spell_dedup", "student_absence_rollup", "chronic_absence_rates", "amo_reduction_targets",
             "late_spell_audit", "subgroup_membership_counts", "decode_time_in_program",
             "elpa_exit_rate", "elpa_growth_rate", "assign_pools", "suppressed_subject_rollup",
             "success_rates", "pooled_success_rate", "wilson_bounds", "percentile_rank_success",
             "lowest_performers_model", "percentile_change_k8", "hs_growth_composite",
             "growth_grades_preview", "graduation_grades", "participation_rates", "title_one_flags",
             "school_base_quality_report", "district_success_rates", "band_movement_growth"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_stays_in_the_jvm(spark, sf_small, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_spell_scan_is_pruned_and_filtered(spark, sf_small):
    df = jobs.chronic_absence_rates(spark, sf_small)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().toString()
    spell_scans = [line for line in text.splitlines() if "attendance_spells" in line and "ReadSchema" in line]
    assert spell_scans, "no spell scan found"
    for line in spell_scans:
        read_schema = line[line.index("ReadSchema"):]
        assert "extract_ts" not in read_schema
        assert "PushedFilters" in line and "school_year" in line


def test_school_base_scan_reads_only_needed_columns(spark, sf_small):
    text = jobs.participation_rates(spark, sf_small)._jdf.queryExecution().toString()
    scans = [line for line in text.splitlines() if "school_base" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        read_schema = line[line.index("ReadSchema"):]
        assert "grad_cohort" not in read_schema and "n_21_and_above" not in read_schema
