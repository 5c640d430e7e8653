"""Hand-built English-proficiency records (invented ids and scores, made up for the test)."""

from meritgrid.plans import elpa

ELPA_SCHEMA = ("test_year int, district_code string, school_code long, student_id long, grade double, "
               "time_in_program string, race_black string, ethnicity_hispanic string, race_native string, "
               "race_pacific string, race_asian string, race_white string, iep_status string, "
               "literacy_level string, composite_level string")
DEMO_SCHEMA = ("student_key long, direct_cert_econ_dis string, english_learner string, transitional_1 string, "
               "transitional_2 string, p01 string, p02 string, p04 string, p05 string, p06 string, p07 string, "
               "p08 string, p09 string, p10 string, p11 string, p12 string, p13 string, p14 string, p15 string, "
               "p17 string, p18 string")


def record(student, literacy, composite, year=2017, time="<1", black=None):
    return (year, "XX7", 10, student, 3.0, time, black, None, None, None, None, None, None, literacy, composite)


def test_exit_rate_can_exceed_100(spark):
    # Ten valid first-year learners (weight 0.2 each, denominator 2.0), three exit: 3 / 2.0 = 150.0.
    rows = [record(i, "5.0", "5.1") for i in range(3)] + [record(i, "3.0", "4.0") for i in range(3, 10)]
    rows.append(record(99, "*", "NA"))  # no numeric score at all: dropped
    df = spark.createDataFrame(rows, ELPA_SCHEMA)
    demo = spark.createDataFrame([], DEMO_SCHEMA)
    out = {r.subgroup: r for r in elpa.elpa_exit_rate(df, demo).collect()}
    assert (out["All Students"].valid_tests, out["All Students"].exit_count) == (10, 3)
    assert out["All Students"].exit_denom == 2.0
    assert (out["All Students"].exit_percent, out["All Students"].grade_exit) == (150.0, "A")


def test_growth_standard_uses_the_rounded_gain(spark):
    # 3.4 -> 4.1 meets 0.7 (binary doubles would say 0.6999...); 3.4 -> 4.0 does not.
    current = [record(i, "3.0", "4.1", black="Y") for i in range(6)] + \
              [record(i, "3.0", "4.0") for i in range(6, 12)]
    prior = [record(i, None, "3.4", year=2016) for i in range(12)]
    df = spark.createDataFrame(current + prior, ELPA_SCHEMA)
    demo = spark.createDataFrame([], DEMO_SCHEMA)
    out = {r.subgroup: r for r in elpa.elpa_growth_rate(df, demo).collect()}
    assert (out["All Students"].growth_denom, out["All Students"].met_growth) == (12, 6)
    assert out["All Students"].met_growth_percent == 50.0
    assert out["Black"].growth_denom == 6 and out["Black"].met_growth_percent is None


def test_prior_score_missing_means_no_prior(spark):
    rows = [record(1, "3.0", "4.1"), record(1, None, "3.4", year=2016), record(1, None, "NA", year=2016),
            record(2, "3.0", "4.1"), record(2, None, "2.0", year=2016), record(2, None, "3.0", year=2016)]
    df = spark.createDataFrame(rows, ELPA_SCHEMA)
    got = {r.student_id: r.composite_prior for r in elpa.elpa_student_dedup(df).collect()}
    assert got == {1: None, 2: 3.0}
