"""End-to-end rating runs for the two presets.

Each run reads the raw inputs, writes every indicator table to the run
folder, builds the indicator matrix from the written tables, writes it, and
derives the school scores and the scorecard from the stored matrix. Writing
the intermediate tables cuts the lineage (a lost executor re-reads a table
instead of recomputing the raw inputs) and lets the matrix feed its three
consumers without recomputation. The cleaned test file, which almost every
indicator reads, is persisted once and shared by the indicator jobs.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import policy as P
from ..sources.tables import Inputs
from ..sources.writers import write_and_reload, write_csv
from . import absence, achievement, elpa, graduation, growth, participation, scoring


class Run:
    """Writes named tables under one run folder and reads them back."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        stored = write_and_reload(self.spark, df, self.path(name))
        self.tables[name] = stored
        return stored

    def save_all(self, builders: dict, workers: int = 8) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, one Spark job per table.

        ``builders`` maps a table name to a function returning its DataFrame.
        The tables of one stage do not depend on each other, so their jobs run
        side by side and share the cluster instead of queueing.
        """
        with ThreadPoolExecutor(max_workers=min(workers, len(builders))) as pool:
            futures = {name: pool.submit(lambda n=name, b=build: self.save(n, b()))
                       for name, build in builders.items()}
            return {name: f.result() for name, f in futures.items()}

    def save_graph(self, builders: dict) -> dict[str, DataFrame]:
        """Write a set of tables that depend on each other, each as soon as its inputs exist.

        ``builders`` maps a table name to a function of ``get``; ``get(name)``
        returns another table of the set once it is written. Every table gets
        its own thread, so a table waits only for the tables it reads, not
        for a whole stage.
        """
        futures = {}

        def get(name: str) -> DataFrame:
            return futures[name].result()

        with ThreadPoolExecutor(max_workers=len(builders)) as pool:
            for name, build in builders.items():
                futures[name] = pool.submit(lambda n=name, b=build: self.save(n, b(get)))
            return {name: f.result() for name, f in futures.items()}


def _letters(df: DataFrame, column: str, subgroup: str | None = None) -> DataFrame:
    cols = [F.col("system"), F.col("school"),
            F.lit(subgroup).alias("subgroup") if subgroup else F.col("subgroup"),
            F.col(column).alias("grade")]
    return df.select(*cols)


def preview_indicators(run: Run, inputs: Inputs, year: int = 2017,
                       policy: P.Policy = P.PREVIEW) -> dict[str, DataFrame]:
    """Every preview indicator table, written to the run folder."""
    base_c = achievement.collapsed_base(inputs.school_base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        roster, growth_in = inputs.roster, inputs.growth_estimates
        spells, calendars, demo = (inputs.attendance_spells, inputs.school_calendars,
                                   inputs.student_demographics)
        run.save_graph({
            "pools": lambda get: achievement.assign_pools(roster, base_c, year, policy),
            "graduation_grades": lambda get: graduation.graduation_grades(base_c, year, policy),
            "ready_graduate_grades": lambda get: graduation.ready_graduate_grades_preview(
                base_c, year, policy),
            "chronic_absence_rates": lambda get: absence.chronic_absence_rates_by_year(
                spells, calendars, demo, [year - 1, year]),
            "elpa_grades": lambda get: elpa.elpa_grades_preview(inputs.elpa_results, demo, year,
                                                                policy),
            "participation_rates": lambda get: participation.participation_rates(base_c, roster,
                                                                                 year, policy),
            "achievement_grades": lambda get: achievement.achievement_grades_preview(
                base_c, get("pools"), year, policy),
            "growth_grades": lambda get: growth.growth_grades_preview(growth_in, get("pools"), year,
                                                                      policy),
            "absenteeism_targets": lambda get: absence.absenteeism_grades(
                get("chronic_absence_rates"), get("pools"), year, policy)[0],
            "absenteeism_grades": lambda get: absence.absenteeism_grades(
                get("chronic_absence_rates"), get("pools"), year, policy)[1],
            "participation_school": lambda get: participation.participation_preview(
                get("participation_rates")),
            "bottom_five": lambda get: achievement.bottom_five_preview(base_c, get("pools"), year,
                                                                       policy),
            "priority_graduation": lambda get: graduation.priority_graduation(
                get("pools"), get("graduation_grades")),
        })
    finally:
        base_c.unpersist()
    return run.tables


def preview_matrix(run: Run, policy: P.Policy = P.PREVIEW) -> DataFrame:
    """The preview indicator matrix from the run's indicator tables, written to the run."""
    t = run.tables
    letters = {
        "growth": _letters(t["growth_grades"], "grade_growth", P.ALL),
        "grad": _letters(t["graduation_grades"], "grade_graduation"),
        "ready_grad": _letters(t["ready_graduate_grades"], "grade_ready_grad"),
        "absenteeism": _letters(t["absenteeism_grades"], "grade_absenteeism"),
        "elpa": _letters(t["elpa_grades"], "grade_elpa"),
    }
    matrix = scoring.indicator_matrix(t["achievement_grades"], t["pools"], letters, policy)
    return run.save("indicator_matrix", matrix)


def preview_scores(run: Run, policy: P.Policy = P.PREVIEW) -> dict[str, DataFrame]:
    """Subgroup means, targeted support and blended scores from the stored matrix."""
    t = run.tables
    matrix = t["indicator_matrix"]
    scores = run.save_all({
        "subgroup_means": lambda: scoring.subgroup_means(matrix),
        "targeted_support": lambda: scoring.targeted_support(matrix, t["bottom_five"], policy),
    })
    run.save("blended_scores", scoring.blended_scores(matrix, scores["subgroup_means"], policy))
    return run.tables


def run_preview(spark: SparkSession, inputs: Inputs, out_dir: str, year: int = 2017,
                policy: P.Policy = P.PREVIEW, run_date: dt.date | None = None) -> dict[str, DataFrame]:
    """The preview rating: indicators -> matrix -> blended scores -> final grade per school."""
    run = Run(spark, out_dir)
    preview_indicators(run, inputs, year, policy)
    preview_matrix(run, policy)
    preview_scores(run, policy)
    t = run.tables
    card = scoring.preview_scorecard(t["blended_scores"], t["participation_school"], t["bottom_five"],
                                     t["targeted_support"], t["pools"], t["priority_graduation"])
    card = run.save("scorecard", card)
    write_csv(card, run.path("scorecard_csv"), run_date, sort_by=["system", "school"])
    return run.tables


def model_indicators(run: Run, inputs: Inputs, year: int = 2017,
                     policy: P.Policy = P.MODEL, run_date: dt.date | None = None) -> dict[str, DataFrame]:
    """Every model indicator table, written to the run folder (the accountability file also as CSV)."""
    base_c = achievement.collapsed_base(inputs.school_base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        roster, growth_in = inputs.roster, inputs.growth_estimates

        def accountability(get):
            return achievement.school_accountability_file(base_c, roster, growth_in, get("pools"),
                                                          year, policy)

        def achievement_letters(get):
            acct = get("school_accountability")
            write_csv(acct, run.path("school_accountability_csv"), run_date,
                      sort_by=["system", "school", "subject", "subgroup"], dated=True)
            return achievement.achievement_relative_model(acct, year, policy)

        run.save_graph({
            "pools": lambda get: achievement.assign_pools(roster, base_c, year, policy),
            "school_accountability": accountability,
            "achievement": achievement_letters,
            "lowest_performers": lambda get: achievement.lowest_performers_model(
                base_c, roster, growth_in, get("pools"), year, policy),
            "growth_levels": lambda get: growth.growth_levels_model(growth_in, year),
            "band_movement": lambda get: achievement.band_movement_growth(base_c, get("pools"), year,
                                                                          policy),
            "graduation_grades": lambda get: graduation.graduation_grades(base_c, year, policy),
            "ready_graduate": lambda get: graduation.ready_graduate_model(base_c, year, policy),
            "absenteeism_indicator": lambda get: absence.absenteeism_indicator_model(
                inputs.attendance_spells, inputs.school_calendars, inputs.student_demographics, year,
                policy),
            "elpa_indicator": lambda get: elpa.elpa_indicator_model(inputs.elpa_results,
                                                                    inputs.student_demographics,
                                                                    year, policy),
        })
    finally:
        base_c.unpersist()
    return run.tables


def model_matrix(run: Run, policy: P.Policy = P.MODEL) -> DataFrame:
    """The model indicator matrix from the run's indicator tables, written to the run."""
    t = run.tables
    growth_all = _letters(t["growth_levels"], "grade_growth", P.ALL)
    growth_sub = _letters(t["band_movement"].where(F.col("subgroup") != P.ALL), "grade_growth")
    letters = {
        "growth": growth_all.unionByName(growth_sub),
        "grad": _letters(t["graduation_grades"], "grade_graduation"),
        "ready_grad": _letters(t["ready_graduate"], "grade_ready_grad"),
        "absenteeism": _letters(t["absenteeism_indicator"], "grade_absenteeism"),
        "elpa": _letters(t["elpa_indicator"], "grade_elpa"),
    }
    priority = t["graduation_grades"].where(F.col("subgroup") == P.ALL)
    matrix = scoring.model_matrix(t["achievement"], t["pools"], letters, priority, policy)
    return run.save("indicator_matrix", matrix)


def run_model(spark: SparkSession, inputs: Inputs, out_dir: str, year: int = 2017,
              policy: P.Policy = P.MODEL, run_date: dt.date | None = None) -> dict[str, DataFrame]:
    """The model rating: accountability file -> indicators -> matrix -> achievement and gap scores."""
    run = Run(spark, out_dir)
    model_indicators(run, inputs, year, policy, run_date)
    matrix = model_matrix(run, policy)
    t = run.tables
    scores = run.save_all({
        "gap_score": lambda: scoring.gap_score(matrix, policy),
        "targeted_support": lambda: scoring.targeted_support(matrix, t["lowest_performers"], policy),
    })
    gap, support = scores["gap_score"], scores["targeted_support"]
    card = scoring.model_scorecard(matrix, gap, t["lowest_performers"], support, inputs.roster,
                                   inputs.title_one_schools, policy)
    card = run.save("scorecard", card)
    write_csv(card, run.path("scorecard_csv"), run_date, sort_by=["system", "school"], dated=True)
    return run.tables
