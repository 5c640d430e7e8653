"""Writers: Parquet tables and header CSV reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> str:
    """Write a Parquet table, optionally partitioned, and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write a table and return a DataFrame that reads it back.

    Downstream steps then start from the stored table, which cuts the lineage
    (a lost executor re-reads the table instead of recomputing the inputs)
    and lets several consumers share one computation.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def dated_path(path: str, run_date: dt.date | None = None) -> str:
    """Append a month-day suffix such as ``_Sep06`` to a report path."""
    run_date = run_date or dt.date.today()
    stem, dot, ext = path.rpartition(".")
    suffix = run_date.strftime("%b%d")
    return f"{stem}_{suffix}.{ext}" if dot else f"{path}_{suffix}"


def write_csv(df: DataFrame, path: str, run_date: dt.date | None = None, sort_by=None,
              dated: bool = False) -> str:
    """Write a header CSV with missing values as empty fields.

    The output is a folder of part files written in parallel. With
    ``sort_by`` the rows are range-partitioned and sorted, so the part files
    read in name order give the sorted report. ``dated`` appends the run date
    to the folder name.
    """
    target = dated_path(path, run_date) if dated else path
    out = df.orderBy(*sort_by) if sort_by else df
    (out.write.mode("overwrite").option("header", "true").option("nullValue", "")
     .option("emptyValue", "").csv(target))
    return target
