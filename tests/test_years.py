"""The rating runs give the same grades when all records move to another year."""

import pytest
from pyspark.sql import functions as F

from meritgrid import jobs
from meritgrid.sources.tables import TABLES

YEAR_COLUMNS = {"year", "school_year", "test_year", "fiscal_year"}


@pytest.fixture(scope="module")
def next_year(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("next-year"))
    for name in TABLES:
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        moved = {c: (F.col(c) + 1).cast(table.schema[c].dataType) for c in YEAR_COLUMNS & set(table.columns)}
        table.withColumns(moved).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.preview_scorecard, jobs.model_scorecard])
def test_scorecards_rate_any_year(spark, data_root, next_year, job):
    now, later = job(spark, f"{data_root}/sf0.001"), job(spark, next_year, 2018)
    columns = [c for c in now.columns if c != "year"]
    assert now.count() > 0
    assert now.select(columns).exceptAll(later.select(columns)).isEmpty()
    assert later.select(columns).exceptAll(now.select(columns)).isEmpty()
