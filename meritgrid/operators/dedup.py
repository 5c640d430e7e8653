"""Deduplication operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_best(df: DataFrame, keys, order: list[Column], carry: list[Column] = ()) -> DataFrame:
    """One row per key: the row that is largest by ``order``, compared left to right.

    An aggregate of ``max(struct(order..., carry...))``: it combines partially
    before the shuffle, so repeated rows collapse early. Rows tied on
    every ``order`` field are resolved by the ``carry`` fields, so the result
    is deterministic. The output has ``keys`` and the struct's fields.
    """
    best = F.max(F.struct(*order, *carry)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def keep_max_ties(df: DataFrame, keys, value: str, on_null: str = "keep") -> DataFrame:
    """Keep the rows at their group's maximum of ``value``, ties included.

    When any row of a group has a NULL ``value``, ``on_null="keep"`` keeps the
    whole group and ``on_null="drop"`` drops it. Identical rows are first
    collapsed into one row with a copy count (an aggregate that combines
    map-side), so the window only sees distinct rows however many copies a
    key has; kept rows are then expanded back to their copies.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*keys)
    v = F.col(value)
    marked = counted.select("*", F.max(v).over(w).alias("_max"),
                            F.count_if(v.isNull()).over(w).alias("_nulls"))
    at_max = v == F.col("_max")
    cond = (F.col("_nulls") > 0) | at_max if on_null == "keep" else (F.col("_nulls") == 0) & at_max
    kept = marked.where(cond)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int")))
    return kept.select(*df.columns, copies.alias("_copy")).drop("_copy")
