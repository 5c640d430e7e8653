"""Hand-built cases for the DataFrame operators, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from meritgrid.operators import (complete_grid, fan_out, flag_bottom, keep_max_ties, peer_rank,
                                 percentile_rank, suppressed_rollup, to_long, to_wide)
from meritgrid.plans import absence
from meritgrid.plans.growth import pool_estimates


def test_rank_ties_and_percentiles(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 40.0), (5, None)],
                               "id int, v double").withColumn("g", F.lit("x"))
    lo = {r.id: r["rank"] for r in peer_rank(df, ["g"], "v", ties="min").collect()}
    hi = {r.id: r["rank"] for r in peer_rank(df, ["g"], "v", ties="max").collect()}
    pc = {r.id: r.p for r in percentile_rank(df, ["g"], "v", None, "p").collect()}
    assert lo == {1: 1, 2: 2, 3: 2, 4: 4, 5: None}
    assert hi == {1: 1, 2: 3, 3: 3, 4: 4, 5: None}
    assert pc == {1: 25.0, 2: 75.0, 3: 75.0, 4: 100.0, 5: None}


def test_null_peer_keys_form_their_own_group(spark):
    df = spark.createDataFrame([(1, None, 5.0), (2, None, 7.0), (3, "a", 1.0)], "id int, g string, v double")
    got = {r.id: (r["rank"], r.n_peers) for r in peer_rank(df, ["g"], "v").collect()}
    assert got == {1: (1, 2), 2: (2, 2), 3: (1, 1)}


def test_flag_bottom_ties_exceed_quota(spark):
    # Quota 1; scores 10, 10, 30; the exempt school at 5 is ranked apart.
    df = spark.createDataFrame([(1, 10.0, False), (2, 10.0, False), (3, 30.0, False), (4, 5.0, True)],
                               "id int, v double, exempt boolean").withColumn("q", F.lit(1))
    out = flag_bottom(df, ["exempt"], "v", "q", ~F.col("exempt"), "flag")
    assert {r.id: r.flag for r in out.collect()} == {1: 1, 2: 1, 3: 0, 4: None}


def test_suppressed_rollup(spark):
    # 20 of 40, 29 of 29 (suppressed) and 6 of 30: 26 of 70.
    df = spark.createDataFrame([("s", "Math", 40, 20), ("s", "ELA", 29, 29), ("s", "Sci", 30, 6)],
                               "school string, subject string, n long, k long")
    out = suppressed_rollup(df, ["school", "subject"], ["school"], "n", ["n", "k"]).collect()[0]
    assert (out.n, out.k) == (70, 26)


def test_keep_max_ties(spark):
    df = spark.createDataFrame([(1, 3.0), (1, None), (2, 4.0), (2, 4.0), (2, 1.0)], "s int, v double")
    kept_prior = keep_max_ties(df, ["s"], "v", on_null="drop").collect()
    kept_current = keep_max_ties(df, ["s"], "v", on_null="keep").collect()
    assert sorted((r.s, r.v) for r in kept_prior) == [(2, 4.0), (2, 4.0)]
    assert sorted((r.s, r.v if r.v is not None else -1) for r in kept_current) == \
        [(1, -1), (1, 3.0), (2, 4.0), (2, 4.0)]


SPELL_SCHEMA = ("school_year int, instructional_program_num int, district_no long, school_no long, "
                "grade string, student_key long, ethnic_origin string, begin_date date, end_date date, "
                "isp_days long, cnt_total long, extract_ts timestamp_ntz")


def spells(spark, rows):
    day = dt.date(2016, 8, 1)
    ts = dt.datetime(2017, 6, 20)
    full = [(2017, prog, 1, 2, grade, 9, eth, day, dt.date(2017, 5, 30), days, absn, ts)
            for prog, grade, eth, days, absn in rows]
    return spark.createDataFrame(full, SPELL_SCHEMA)


def test_spell_preference_order(spark):
    # (days, absences, program): (90, 9, 1), (180, 2, 1), (180, 5, 1), (180, 5, 2) twice -> (180, 5, 2)
    df = spells(spark, [(1, "05", "B", 90, 9), (1, "05", "B", 180, 2), (1, "05", "B", 180, 5),
                        (2, "05", "B", 180, 5), (2, "05", "B", 180, 5)])
    out = absence.spell_dedup(df).collect()
    assert [(r.isp_days, r.n_absences, r.instructional_program_num) for r in out] == [(180, 5, 2)]


def test_spell_dedup_is_idempotent_and_ignores_other_grades(spark):
    df = spells(spark, [(1, "05", "B", 100, None), (1, "PK", "B", 100, 3), (1, None, "B", 100, 3),
                        (1, " 5", "B", 100, 3)])
    once = absence.spell_dedup(df)
    assert [(r.grade, r.n_absences) for r in once.collect()] == [("05", 0)]
    again = absence.spell_dedup(once.withColumnRenamed("n_absences", "cnt_total"))
    assert sorted(again.collect()) == sorted(once.collect())


def test_chronic_flag_and_calendar_share(spark):
    # 180-day calendar: 9 absences in 90 days is counted and chronic; 20 in 89 days is not counted.
    df = spark.createDataFrame(
        [(2017, 1, 1, 2, "03", 1, "W", dt.date(2016, 8, 1), dt.date(2017, 1, 1), 90, 9, dt.datetime(2017, 6, 20)),
         (2017, 1, 1, 2, "03", 2, "W", dt.date(2016, 8, 1), dt.date(2017, 1, 1), 89, 20, dt.datetime(2017, 6, 20))],
        SPELL_SCHEMA)
    cal = spark.createDataFrame([(2017, 1, "D", 2, "S", 180)],
                                "school_year int, district_no long, district_name string, school_no long, "
                                "school_name string, instructional_days long")
    rows = {r.student_key: (r.counted, r.chronic) for r in absence.student_absence_rollup(df, cal).collect()}
    assert rows == {1: (True, True), 2: (False, True)}


def test_fan_out_overlapping_groups(spark):
    df = spark.createDataFrame([(1, True, False), (2, None, True)], "id int, a boolean, b boolean")
    out = fan_out(df, [("all", F.lit(True)), ("a", F.col("a")), ("b", F.col("b"))])
    assert sorted((r.id, r.subgroup) for r in out.collect()) == [(1, "a"), (1, "all"), (2, "all"), (2, "b")]


def test_complete_grid(spark):
    df = spark.createDataFrame([(1, "x", 5), (2, "y", 6)], "s int, g string, m int")
    out = complete_grid(df, ["s"], "g", ["m"]).collect()
    assert sorted((r.s, r.g, r.m) for r in out) == [(1, "x", 5), (1, "y", None), (2, "x", None), (2, "y", 6)]


def test_long_and_wide_round_trip(spark):
    df = spark.createDataFrame([(1, 4, None)], "s int, a int, b int")
    long = to_long(df, ["s"], {"a": "a", "b": "b"}, "k", "v")
    assert sorted((r.k, r.v) for r in long.collect()) == [("a", 4), ("b", None)]
    wide = to_wide(long, ["s"], "k", "v", {"a": "a", "b": "b"})
    assert wide.collect()[0].asDict() == {"s": 1, "a": 4, "b": None}


def test_pooled_estimates(spark):
    df = spark.createDataFrame([(1, 60, 2.0, 1.0), (1, 40, -1.0, 1.0), (2, 10, 1.0, None)],
                               "s int, n long, est double, se double")
    out = {r.s: r for r in pool_estimates(df, ["s"], "n", "est", "se").collect()}
    assert round(out[1].estimate, 4) == 0.8 and round(out[1].standard_error, 4) == 0.7211
    assert round(out[1].growth_index, 4) == 1.1094
    assert out[2].estimate is None and out[2].growth_index is None and out[2].n_students == 10


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from meritgrid import jobs
    a = jobs.chronic_absence_rates(spark, sf_small)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = jobs.chronic_absence_rates(spark, sf_small)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_hot_group_of_copies(spark):
    # One spell repeated 5,000 times next to an ordinary spell: both keep one record.
    hot = [(1, "05", "B", 180, 4)] * 5000 + [(2, "05", "B", 170, 9)]
    df = spells(spark, hot).unionByName(
        spells(spark, [(1, "06", "W", 100, 1)]))
    out = sorted((r.grade, r.isp_days, r.n_absences) for r in absence.spell_dedup(df).collect())
    assert out == [("05", 180, 4), ("06", 100, 1)]
    ties = spark.createDataFrame([(1, 3.0)] * 3000 + [(1, 2.0), (2, None), (2, 1.0)], "s int, v double")
    kept = keep_max_ties(ties, ["s"], "v", on_null="keep")
    assert kept.where("s = 1").count() == 3000 and kept.where("s = 2").count() == 2


def test_spell_dedup_combines_before_the_shuffle(spark, sf_small):
    from meritgrid import jobs
    plan = jobs.chronic_absence_rates(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    partial = [line for line in plan.splitlines() if "Aggregate(key=[school_year" in line
               and "begin_date" in line and "partial_max(" in line]
    assert len(partial) == 1 and plan.count("attendance_spells") == 1
    assert "xxhash64(student_key" in plan


def test_large_values_and_tied_codes(spark):
    # Day counts of any size dedup by the same order; of tied codes the last counts.
    big = 1 << 21
    df = spells(spark, [(1, "05", None, big, 3), (1, "05", "B", big, 3), (1, "05", "W", 10, 99),
                        (1, "07", "A", 30, 2), (2, "07", None, 30, 2)])
    out = sorted((r.grade, r.isp_days, r.n_absences, r.instructional_program_num)
                 for r in absence.spell_dedup(df).collect())
    assert out == [("05", big, 3, 1), ("07", 30, 2, 2)]
    codes = {r.grade: (r.eth_B, r.eth_W, r.eth_A)
             for r in absence.dedup_spells(df, with_codes=True).collect()}
    assert codes == {"05": (True, False, False), "07": (False, False, False)}
    tied = absence.dedup_spells(spells(spark, [(1, "05", c, 90, 3) for c in ("B", "W", "w", None)]), with_codes=True)
    assert [(r.eth_B, r.eth_W) for r in tied.collect()] == [(False, True)]


def test_approximate_distinct_students_within_five_percent(spark, sf_small):
    from meritgrid import jobs
    from meritgrid.sources.tables import read_table
    approx = {(r.school_year, r.district_no, r.school_no): (r.n_students, r.n_records)
              for r in jobs.approx_distinct_students(spark, sf_small).collect()}
    spells = read_table(spark, sf_small, "attendance_spells")
    exact = spells.groupBy("school_year", "district_no", "school_no").agg(
        F.countDistinct("student_key").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        est, rows = approx[(r.school_year, r.district_no, r.school_no)]
        assert rows == r.rows
        assert abs(est - r.n) <= 0.05 * r.n


def test_clean_names(spark):
    from meritgrid.operators import clean_names
    df = spark.createDataFrame([(1, 2, 3)], "`District Number` int, `TCAP/EOC: Composite` int, schoolNumber int")
    assert clean_names(df).columns == ["district_number", "tcap_eoc_composite", "school_number"]


def test_period_rollup_adds_a_pooled_row(spark):
    from meritgrid.operators import period_rollup
    df = spark.createDataFrame([(1, 2016, 10, 4), (1, 2017, 20, None), (2, 2017, 5, 1)],
                               "school int, year int, n long, k long")
    out = sorted((r.school, r.year, r.n, r.k) for r in
                 period_rollup(df, ["school"], "year", ["n", "k"], "3 Year").collect())
    assert out == [(1, "2016", 10, 4), (1, "2017", 20, 0), (1, "3 Year", 30, 4),
                   (2, "2017", 5, 1), (2, "3 Year", 5, 1)]


def test_prior_schools_that_meet_after_the_move_add_up(spark, monkeypatch):
    # Made-up counts: school 116 of district 792 moves to 797, where a school 116 exists already.
    rows = [(2016, 792, 116, "All Students", 100, 10, 0), (2016, 797, 116, "All Students", 300, 60, 30),
            (2017, 797, 116, "All Students", 400, 40, 20)]
    counts = spark.createDataFrame(rows, "school_year int, system long, school long, subgroup string, "
                                         "total_students_w_abs long, num_chronic long, num_severe long")
    monkeypatch.setattr(absence, "model_absence_counts", lambda *_: counts)
    row = absence.absenteeism_indicator_model(None, None, None).first()
    assert (row.n_students, row.pct_chronically_absent, row.pct_prior) == (400, 15.0, 25.0)
    assert (row.AMO_target, row.AMO_target_4, row.grade_absenteeism_abs) == (23.4, 21.9, "C")


def test_distinct_students_are_estimated_in_buffers_that_grow(spark):
    spells = spark.range(30000).selectExpr("2017 AS school_year", "1L AS district_no", "id % 3 AS school_no", "id DIV 6 AS student_key")
    found = absence.approx_distinct_students(spells)
    assert all(abs(r.n_students - 5000) < 250 and r.n_records == 10000 for r in found.collect())
    assert "ObjectHashAggregate" in found._jdf.queryExecution().sparkPlan().toString()
