"""Declared schemas of the raw inputs and a loader for a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COUNT_COLUMNS = ("enrolled", "tested", "valid_tests", "n_below", "n_approaching", "n_on_track",
                 "n_mastered", "grad_cohort", "grad_count", "n_ready_grad", "n_21_and_above")

SCHEMAS: dict[str, T.StructType] = {
    "roster": _schema(("school_id", L), ("system", L), ("school", L), ("system_name", S),
                      ("school_name", S), ("designation_ineligible", I)),
    "school_base": _schema(("year", I), ("system", L), ("school", L), ("subject", S), ("grade", S),
                           ("subgroup", S), *[(c, L) for c in COUNT_COLUMNS]),
    "growth_estimates": _schema(("year", I), ("system", L), ("school", L), ("test", S),
                                ("subject", S), ("number_of_students", L),
                                ("growth_measure", D), ("standard_error", D),
                                ("composite_index", D), ("level", S)),
    "school_calendars": _schema(("school_year", I), ("district_no", L), ("district_name", S),
                                ("school_no", L), ("school_name", S),
                                ("instructional_days", L)),
    "title_one_schools": _schema(("school_code", S), ("fiscal_year", I)),
    "student_demographics": _schema(
        ("student_key", L), ("direct_cert_econ_dis", S), ("english_learner", S),
        ("transitional_1", S), ("transitional_2", S),
        *[(c, S) for c in ("p01", "p02", "p04", "p05", "p06", "p07", "p08", "p09", "p10",
                           "p11", "p12", "p13", "p14", "p15", "p17", "p18")]),
    "attendance_spells": _schema(("school_year", I), ("instructional_program_num", I),
                                 ("district_no", L), ("school_no", L), ("grade", S),
                                 ("student_key", L), ("ethnic_origin", S),
                                 ("begin_date", T.DateType()), ("end_date", T.DateType()),
                                 ("isp_days", L), ("cnt_total", L),
                                 ("extract_ts", T.TimestampNTZType())),
    "elpa_results": _schema(("test_year", I), ("district_code", S), ("school_code", L),
                            ("student_id", L), ("grade", D), ("time_in_program", S),
                            ("race_black", S), ("ethnicity_hispanic", S), ("race_native", S),
                            ("race_pacific", S), ("race_asian", S), ("race_white", S),
                            ("iep_status", S), ("literacy_level", S), ("composite_level", S)),
    "student_tests": _schema(("test_year", I), ("system", L), ("school", L), ("student_key", L),
                             ("ethnic_origin", S), ("grade", S), ("subject", S),
                             ("performance_level", S)),
}

TABLES = tuple(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of a rating run, as DataFrames."""

    roster: DataFrame
    school_base: DataFrame
    growth_estimates: DataFrame
    school_calendars: DataFrame
    title_one_schools: DataFrame
    student_demographics: DataFrame
    attendance_spells: DataFrame
    elpa_results: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Load the raw inputs of a rating run from a folder of Parquet files."""
    return Inputs(**{f.name: read_table(spark, data_dir, f.name) for f in fields(Inputs)})
