"""Every job that has reference SQL returns the same rows as that SQL.

Run on the sf0.01 tables and on the small copy with NULLs, repeated rows and
repeated keys.
"""

import os

import pytest

from meritgrid import jobs
from meritgrid.plans.reference_sql import reference_sql

from .compare import diff, duckdb_rows, spark_rows

REFERENCE = reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, data_dir)
    columns = df.columns
    ours = spark_rows(df, columns)
    theirs = duckdb_rows(REFERENCE[name], data_dir, columns)
    only_ours, only_theirs = diff(ours, theirs)
    assert len(ours) == len(theirs) and not only_ours, (
        f"{name}: {len(ours)} vs {len(theirs)} rows\nonly spark: {only_ours}\nonly sql: {only_theirs}")
