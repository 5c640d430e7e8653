"""Jobs: one function per rating table, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw input tables as Parquet files
(``roster.parquet``, ``school_base.parquet``, ...). Jobs that must store
tables write them under a fresh folder in the session's shared work folder
(``spark.checkpoint.dir``) and return a DataFrame over the stored result.
Jobs that rate one year take it as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import policy as P
from .plans import absence, achievement, coverage, districts, elpa, graduation, growth, participation, pipelines, scoring, student_tests
from .session import new_run_dir
from .sources import ingest
from .sources.tables import load_inputs, read_table
from .sources.writers import write_and_reload, write_csv

YEAR = 2017


def _base(spark, data_dir):
    return achievement.collapsed_base(read_table(spark, data_dir, "school_base"))


def _pools(spark, data_dir, year, base_c=None, policy=P.PREVIEW):
    base_c = base_c if base_c is not None else _base(spark, data_dir)
    return achievement.assign_pools(read_table(spark, data_dir, "roster"), base_c, year, policy)


def _spells(spark, data_dir):
    return (read_table(spark, data_dir, "attendance_spells"),
            read_table(spark, data_dir, "school_calendars"),
            read_table(spark, data_dir, "student_demographics"))


# --- enrollment spells and absence ------------------------------------------

def spell_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving record per enrollment spell."""
    return absence.spell_dedup(read_table(spark, data_dir, "attendance_spells"))


def student_absence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student, school and grade absence totals with calendar flags."""
    spells, calendars, _ = _spells(spark, data_dir)
    return absence.student_absence_rollup(spells, calendars)


def chronic_absence_rates(spark: SparkSession, data_dir: str, school_year: int = YEAR) -> DataFrame:
    """Chronic-absence rate per school and overlapping subgroup."""
    return absence.chronic_absence_rates(*_spells(spark, data_dir), school_year)


def amo_reduction_targets(spark: SparkSession, data_dir: str, school_year: int = YEAR) -> DataFrame:
    """Chronic-absence reduction targets from the prior year's rates."""
    return absence.amo_reduction_targets(*_spells(spark, data_dir), school_year).select(
        "system", "school", "subgroup", "n_prior", "pct_prior", "AMO_reduction_target",
        "AMO_reduction_target_double")


def absenteeism_grades_preview(spark: SparkSession, data_dir: str, school_year: int = YEAR) -> DataFrame:
    """Preview absenteeism letters; writes the targets and the grades tables."""
    run = pipelines.Run(spark, new_run_dir(spark, "absenteeism"))
    pools = _pools(spark, data_dir, school_year)
    tables = run.save_graph({
        "chronic_absence_rates": lambda get: absence.chronic_absence_rates_by_year(
            *_spells(spark, data_dir), [school_year - 1, school_year]),
        "absenteeism_targets": lambda get: absence.absenteeism_grades(
            get("chronic_absence_rates"), pools, school_year)[0],
        "absenteeism_grades": lambda get: absence.absenteeism_grades(
            get("chronic_absence_rates"), pools, school_year)[1],
    })
    return tables["absenteeism_grades"]


def absenteeism_indicator_model(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Model absenteeism indicator (chronic and severe absence together, re-keyed prior year)."""
    rows = absence.absenteeism_indicator_model(*_spells(spark, data_dir), year)
    table = rows.selectExpr(
        "system", "school", "subgroup", "n_students AS enrolled", "pct_chronically_absent",
        "pct_prior AS pct_chronically_absent_prior", "AMO_target", "AMO_target_4", "lower_bound_ci",
        "grade_absenteeism_abs AS grade_absenteeism", "grade_absenteeism_reduction")
    path = f"{new_run_dir(spark, 'absenteeism-indicator')}/table"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def late_spell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records extracted after the year's close, per year and district."""
    return absence.late_spell_audit(read_table(spark, data_dir, "attendance_spells"))


def subgroup_membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct enrolled students per school, year and subgroup."""
    return absence.subgroup_membership_counts(read_table(spark, data_dir, "attendance_spells"),
                                              read_table(spark, data_dir, "student_demographics"))


def student_subgroup_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-student ED, EL and disability flags."""
    return absence.student_flags(read_table(spark, data_dir, "student_demographics"))


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct students per school and year."""
    return absence.approx_distinct_students(read_table(spark, data_dir, "attendance_spells"))


def subgroup_grid_completion(spark: SparkSession, data_dir: str, school_year: int = YEAR) -> DataFrame:
    """Chronic-absence rates on the full observed school x subgroup grid."""
    from .operators import complete_grid
    rates = absence.chronic_absence_rates(*_spells(spark, data_dir), school_year)
    return complete_grid(rates, ["system", "school"], "subgroup",
                         ["n_students", "n_chronically_absent", "pct_chronically_absent"])


# --- English proficiency ----------------------------------------------------

def decode_time_in_program(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Whole years in the English-learner program decoded from the irregular time codes."""
    return elpa.decode_time_in_program(read_table(spark, data_dir, "elpa_results"), year)


def elpa_student_dedup(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Current-year proficiency records at each student's top composite, with the prior-year score."""
    return elpa.elpa_student_dedup(read_table(spark, data_dir, "elpa_results"), year)


def elpa_exit_rate(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Tenure-weighted share of English learners reaching the exit level, per school and subgroup."""
    return elpa.elpa_exit_rate(read_table(spark, data_dir, "elpa_results"),
                               read_table(spark, data_dir, "student_demographics"), year)


def elpa_growth_rate(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Share of English learners whose composite rose by the growth standard, with the model's letter."""
    return elpa.elpa_growth_rate(read_table(spark, data_dir, "elpa_results"),
                                 read_table(spark, data_dir, "student_demographics"), year)


def elpa_grades_preview(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """English-proficiency letter per school and subgroup with the preview's cut points."""
    return elpa.elpa_grades_preview(read_table(spark, data_dir, "elpa_results"),
                                    read_table(spark, data_dir, "student_demographics"), year)


def elpa_indicator_model(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Model ELPA indicator; writes the indicator table."""
    table = elpa.elpa_indicator_model(read_table(spark, data_dir, "elpa_results"),
                                      read_table(spark, data_dir, "student_demographics"), year)
    return write_and_reload(spark, table, f"{new_run_dir(spark, 'elpa')}/elpa_indicator")


# --- test counts --------------------------------------------------------------

def assign_pools(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """High-school or K-8 peer pool of every roster school, with its designation eligibility."""
    return _pools(spark, data_dir, year)


def harmonize_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-file rows with canonical subgroup labels; rows of unused labels dropped."""
    rows = achievement.harmonized(read_table(spark, data_dir, "school_base"))
    return rows.select("year", "system", "school", "subject", "grade", "subgroup", "valid_tests",
                       "n_on_track", "n_mastered")


def reclassify_eoc_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content area of every grade 3-12 test row (courses in grades 3-8 count as the grade subject)."""
    return achievement.reclassified(read_table(spark, data_dir, "school_base"))


def suppressed_subject_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-track-or-mastered counts per school, year and raw subgroup after subject suppression."""
    return achievement.suppressed_subject_rollup(_base(spark, data_dir))


def success_rates(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Yearly success rate per roster school and subgroup (proficient tests plus ACT 21+)."""
    return achievement.success_rates(_base(spark, data_dir), read_table(spark, data_dir, "roster"), year)


def pooled_success_rate(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Success rate of the two most recent years pooled per school and subgroup."""
    return achievement.pooled_success_rate(_base(spark, data_dir),
                                           read_table(spark, data_dir, "roster"), year)


def attach_prior_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """This year's success rate with last year's rate and count beside it."""
    return achievement.attach_prior_year(_base(spark, data_dir),
                                         read_table(spark, data_dir, "roster"), year)


def amo_targets_up(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Annual improvement targets from last year's success rate."""
    return achievement.amo_targets_up(_base(spark, data_dir), read_table(spark, data_dir, "roster"), year)


def wilson_bounds(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """95% Wilson score bounds of each school subgroup's success rate."""
    return achievement.wilson_bounds(_base(spark, data_dir), read_table(spark, data_dir, "roster"), year)


def percentile_rank_success(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Percentile of each success rate among peers of its pool, subgroup and eligibility."""
    base_c = _base(spark, data_dir)
    return achievement.percentile_rank_success(base_c, read_table(spark, data_dir, "roster"),
                                               _pools(spark, data_dir, year, base_c), year)


def approx_percentile_rank_success(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Peer percentiles for very large peer groups, with bounded memory per group.

    The histogram method ranks by counting peers per distinct rate; rates are
    on a 0.1 grid, so each peer group costs at most 1,001 histogram rows no
    matter how many schools it has, and the percentile is exact (well inside
    any stated error).
    """
    return percentile_rank_success(spark, data_dir, year)


def school_accountability_file(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The accountability file; written as a dated, sorted header CSV."""
    base_c = _base(spark, data_dir)
    table = achievement.school_accountability_file(
        base_c, read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "growth_estimates"),
        _pools(spark, data_dir, year, base_c, P.MODEL), year)
    out = new_run_dir(spark, "accountability")
    stored = write_and_reload(spark, table, f"{out}/school_accountability")
    write_csv(stored, f"{out}/school_accountability_file.csv",
              sort_by=["system", "school", "subject", "subgroup"], dated=True)
    return stored


def bottom_five_quota(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Number of schools each peer pool designates as its lowest five percent."""
    return achievement.pool_quotas(_pools(spark, data_dir, year)).select("pool", "n_schools", "quota")


def bottom_five_preview(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Preview bottom five percent; writes the bottom-five table."""
    base_c = _base(spark, data_dir)
    table = achievement.bottom_five_preview(base_c, _pools(spark, data_dir, year, base_c), year)
    return write_and_reload(spark, table, f"{new_run_dir(spark, 'bottom-five')}/bottom_five")


def lowest_performers_model(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The model's bottom five percent per pool, with the top-growth safe harbor."""
    base_c = _base(spark, data_dir)
    return achievement.lowest_performers_model(
        base_c, read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "growth_estimates"),
        _pools(spark, data_dir, year, base_c, P.MODEL), year)


def percentile_change_k8(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Change in K-8 success-rate percentile over two years, and its letter."""
    base_c = _base(spark, data_dir)
    return achievement.percentile_change_k8(base_c, _pools(spark, data_dir, year, base_c), year, year - 2)


def achievement_grades_preview(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Preview achievement letters over the full grid; writes the table."""
    base_c = _base(spark, data_dir)
    table = achievement.achievement_grades_preview(base_c, _pools(spark, data_dir, year, base_c), year)
    return write_and_reload(spark, table, f"{new_run_dir(spark, 'achievement')}/achievement_grades")


def achievement_relative_model(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The model's achievement letter: better of the percentile quintile and the target letter."""
    base_c = _base(spark, data_dir)
    rows = achievement.accountability_rows(base_c, read_table(spark, data_dir, "roster"),
                                           _pools(spark, data_dir, year, base_c, P.MODEL), year)
    return achievement.achievement_relative_model(rows, year)


def district_success_rates(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Success rates with the district as the rated entity."""
    return achievement.district_success_rates(_base(spark, data_dir), year)


def success_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year All Students on-track-or-mastered rate per school and its change."""
    return achievement.success_rate_trend(_base(spark, data_dir))


def subgroup_wide_view(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """One row per school with a success-rate column per subgroup."""
    return achievement.subgroup_wide_view(_base(spark, data_dir),
                                          read_table(spark, data_dir, "roster"), year)


def school_base_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the test count file per school and year."""
    return achievement.school_base_quality_report(read_table(spark, data_dir, "school_base"))


def rekey_prior_districts(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Prior-year schools with the district they belong to in the current year."""
    return achievement.rekey_prior_districts(_base(spark, data_dir), year)


def achievement_gap_report(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Gap between All Students and each subgroup's success rate per school."""
    return achievement.achievement_gap_report(_base(spark, data_dir),
                                              read_table(spark, data_dir, "roster"), year)


def band_movement_growth(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Subgroup growth from the share of students moving up a proficiency band, by quintile."""
    base_c = _base(spark, data_dir)
    return achievement.band_movement_growth(base_c, achievement.pools_from_tests(base_c, year, P.MODEL),
                                            year)


# --- student-level test records ------------------------------------------------

def school_base_from_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The school-level test count file, counted from student records; writes it."""
    table = student_tests.school_base_from_students(read_table(spark, data_dir, "student_tests"),
                                                    read_table(spark, data_dir, "student_demographics"))
    return write_and_reload(spark, table, f"{new_run_dir(spark, 'student-counts')}/school_base")


def subgroup_growth_students(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Subgroup growth from the matched test records of single students; writes the table."""
    table = student_tests.subgroup_growth(read_table(spark, data_dir, "student_tests"),
                                          read_table(spark, data_dir, "student_demographics"),
                                          _pools(spark, data_dir, year), year)
    return write_and_reload(spark, table, f"{new_run_dir(spark, 'subgroup-growth')}/subgroup_growth")


def chronic_absence_proficiency(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Test proficiency of chronically absent students and of the others, per school and subject."""
    spells, calendars, _ = _spells(spark, data_dir)
    return student_tests.chronic_absence_proficiency(spells, calendars,
                                                     read_table(spark, data_dir, "student_tests"), year)


def untested_students(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Enrolled students of grades 3-8 without a test record in Math, ELA or Science."""
    return student_tests.untested_students(read_table(spark, data_dir, "attendance_spells"),
                                           read_table(spark, data_dir, "student_tests"), year)


def input_coverage_report(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """For every school, which inputs of the year hold it."""
    names = ("roster", "title_one_schools", "school_calendars", *coverage.COUNTED)
    return coverage.input_coverage({name: read_table(spark, data_dir, name) for name in names}, year)


# --- growth, graduation, participation ---------------------------------------

def hs_growth_composite(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Pooled end-of-course value-added estimate, error, index and level per high school."""
    return growth.hs_growth_composite(read_table(spark, data_dir, "growth_estimates"), year)


def growth_grades_preview(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Preview growth letter per school from the pooled or school-wide index."""
    return growth.growth_grades_preview(read_table(spark, data_dir, "growth_estimates"),
                                        _pools(spark, data_dir, year), year)


def growth_levels_model(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The model's growth letter from the published school-wide level, with last year's level."""
    return growth.growth_levels_model(read_table(spark, data_dir, "growth_estimates"), year)


def graduation_grades(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Graduation letter per school and subgroup: absolute band and improvement against targets."""
    return graduation.graduation_grades(_base(spark, data_dir), year)


def ready_graduate_model(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Model ready-graduate indicator; writes it with the graduation grades beside it."""
    base_c = _base(spark, data_dir)
    ready = graduation.ready_graduate_model(base_c, year)
    grad = graduation.graduation_grades(base_c, year, P.MODEL)
    out = new_run_dir(spark, "ready-graduate")
    stored = write_and_reload(spark, ready, f"{out}/ready_graduate")
    grad = grad.select("system", "school", "subgroup", "grad_cohort", "grad_rate",
                       "grade_grad_abs", "grade_grad_target", "grade_graduation")
    write_and_reload(spark, stored.join(grad, ["system", "school", "subgroup"], "full"),
                     f"{out}/ready_graduate_with_graduation")
    return stored


def ready_graduate_grades_preview(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Preview ready-graduate letter per school and subgroup."""
    return graduation.ready_graduate_grades_preview(_base(spark, data_dir), year)


def priority_graduation(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Eligible high schools whose All Students graduation rate is in the absolute F band."""
    base_c = _base(spark, data_dir)
    return graduation.priority_graduation(_pools(spark, data_dir, year, base_c),
                                          graduation.graduation_grades(base_c, year))


def participation_rates(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Test participation rate per school and subgroup after suppression, and the 95% test."""
    return participation.participation_rates(_base(spark, data_dir),
                                             read_table(spark, data_dir, "roster"), year)


def participation_preview(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """School participation test; writes the subgroup and the school tables."""
    out = new_run_dir(spark, "participation")
    rates = write_and_reload(spark, participation_rates(spark, data_dir, year), f"{out}/participation_rates")
    return write_and_reload(spark, participation.participation_preview(rates),
                            f"{out}/participation_school")


def title_one_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for roster schools on the Title I list, else 0."""
    return scoring.title_one_flags(read_table(spark, data_dir, "roster"),
                                   read_table(spark, data_dir, "title_one_schools"))


# --- scoring ------------------------------------------------------------------

def _preview_run(spark, data_dir, year, stop: str):
    run = pipelines.Run(spark, new_run_dir(spark, "preview"))
    inputs = load_inputs(spark, data_dir)
    pipelines.preview_indicators(run, inputs, year)
    pipelines.preview_matrix(run)
    if stop == "matrix":
        return run
    pipelines.preview_scores(run)
    return run


def indicator_matrix(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Preview indicator matrix; writes every indicator table and the matrix."""
    return _preview_run(spark, data_dir, year, "matrix").tables["indicator_matrix"]


def indicator_letters_long(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The preview indicator matrix as one row per school, subgroup and indicator."""
    return scoring.indicator_letters_long(indicator_matrix(spark, data_dir, year))


def subgroup_means(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Mean indicator points over the underserved subgroups of each school."""
    means = _preview_run(spark, data_dir, year, "scores").tables["subgroup_means"]
    return means.select("system", "school", "pool", *scoring.MEANS.values())


def blended_scores(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Blended indicator points and the weighted final average per school."""
    return _preview_run(spark, data_dir, year, "scores").tables["blended_scores"]


def targeted_support(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Targeted-support flags: bottom five percent of each subgroup among eligible schools."""
    return _preview_run(spark, data_dir, year, "scores").tables["targeted_support"]


def preview_scorecard(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The preview rating end to end; writes every table and the scorecard CSV."""
    tables = pipelines.run_preview(spark, load_inputs(spark, data_dir),
                                   new_run_dir(spark, "preview"), year)
    return tables["scorecard"]


def metrics_report(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The preview's matrix with weights and letters and a row of subgroup means; also written as CSV."""
    run = _preview_run(spark, data_dir, year, "scores")
    t = run.tables
    report = run.save("metrics_report", scoring.metrics_report(t["indicator_matrix"], t["subgroup_means"], t))
    write_csv(report, run.path("metrics_report_csv"), sort_by=["system", "school", "subgroup"])
    return report


def district_scorecard(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The preview rating with whole districts as the rated entities; also written as CSV."""
    return districts.run_district_preview(spark, load_inputs(spark, data_dir), new_run_dir(spark, "districts"), year)


def model_preview_comparison(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The final grades of both ratings side by side, with how many schools moved alike."""
    return scoring.compare_scorecards(preview_scorecard(spark, data_dir, year), model_scorecard(spark, data_dir, year))


def grade_distribution_by_pool(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Schools per pool and final grade in the preview scorecard, with shares."""
    return scoring.grade_distribution_by_pool(preview_scorecard(spark, data_dir, year))


def _model_run(spark, data_dir, year):
    return pipelines.run_model(spark, load_inputs(spark, data_dir), new_run_dir(spark, "model"), year)


def model_scorecard(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The model rating end to end; writes every table and the scorecard CSV."""
    return _model_run(spark, data_dir, year)["scorecard"]


def indicator_matrix_model(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The model's indicator matrix; writes every model indicator table and the matrix."""
    run = pipelines.Run(spark, new_run_dir(spark, "model"))
    pipelines.model_indicators(run, load_inputs(spark, data_dir), year)
    return pipelines.model_matrix(run)


def gap_score(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The model's gap score and letter per school."""
    return scoring.gap_score(indicator_matrix_model(spark, data_dir, year))


# --- incremental tables -------------------------------------------------------

def scorecard_history_upsert(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The preview scorecard as the year's part of a history table."""
    from .streaming.history import upsert_history
    return upsert_history(spark, f"{new_run_dir(spark, 'scorecard-history')}/history",
                          preview_scorecard(spark, data_dir, year), year)


# --- ingest -------------------------------------------------------------------

def ingest_attendance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid enrollment spells (partitioned by year); the rest quarantined with a reason."""
    out = new_run_dir(spark, "ingest-spells")
    return ingest.ingest_attendance_spells(spark, read_table(spark, data_dir, "attendance_spells"),
                                           out).valid


def ingest_elpa_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed English-proficiency records; records without a student id quarantined."""
    out = new_run_dir(spark, "ingest-elpa")
    return ingest.ingest_elpa_results(spark, read_table(spark, data_dir, "elpa_results"), out).valid


def ingest_school_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed, validated test-count rows; inconsistent rows quarantined."""
    out = new_run_dir(spark, "ingest-base")
    return ingest.ingest_school_base(spark, read_table(spark, data_dir, "school_base"), out).valid


def ingest_growth_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed value-added rows with the published level as a number."""
    out = new_run_dir(spark, "ingest-growth")
    return ingest.ingest_growth_estimates(spark, read_table(spark, data_dir, "growth_estimates"), out)


__all__ = [name for name, value in list(globals().items())
           if callable(value) and not name.startswith("_") and value.__module__ == __name__]
