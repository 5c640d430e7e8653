"""A scorecard history table partitioned by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import replace_partitions

HISTORY_KEYS = ["year", "system", "school"]


def upsert_history(spark: SparkSession, path: str, scorecard: DataFrame, year: int) -> DataFrame:
    """Put one run's scorecard in place of the year's earlier one; other years keep their files.

    So the history has one row per year and school however often a year is rated.
    Returns the history table.
    """
    rows = scorecard.withColumn("year", F.lit(year).cast("int"))
    replace_partitions(rows, path, "year")
    return spark.read.parquet(path).select(*HISTORY_KEYS, *[c for c in rows.columns if c not in HISTORY_KEYS])
