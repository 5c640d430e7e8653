"""Tables that a job writes for itself, on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meritgrid.session import work_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under the cluster's shared work folder, with its scheme."""
    folder = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    return folder if ":/" in folder else f"file://{folder}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that later steps depend on files, not on lost executors."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    """A column's name as Spark reads it, whatever it holds."""
    return "`" + name.replace("`", "``") + "`"
