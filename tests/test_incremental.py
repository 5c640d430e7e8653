"""Incremental tables: only touched years are rewritten, and interrupted runs converge."""

import datetime as dt
from pathlib import Path

import pytest

from meritgrid.plans import absence
from meritgrid.streaming.history import upsert_history

COLUMNS = ["school_year", "district_no", "school_no", "student_key", "grade", "begin_date", "end_date", "isp_days", "cnt_total", "instructional_program_num", "ethnic_origin"]


def files(root, year):
    return {p.name for p in Path(root).rglob(f"school_year={year}/part-*")}


def summary(df):
    return sorted((r.school_year, r.student_key, r.n_absences, r.isp_days, r.n_spells) for r in df.collect())


def test_a_rerun_replaces_its_year(spark, tmp_path):
    card = lambda grade, n: spark.createDataFrame([(1, s, grade) for s in range(n)], "system long, school long, final_grade string")
    path = f"{tmp_path}/history"
    for year, grade, n in ((2016, "B", 2), (2017, "C", 3), (2017, "A", 3)):
        history = upsert_history(spark, path, card(grade, n), year)
    assert sorted(map(tuple, history.collect())) == [(2016, 1, 0, "B"), (2016, 1, 1, "B"), *[(2017, 1, s, "A") for s in range(3)]]
