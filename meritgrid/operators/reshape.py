"""Reshaping operators: subgroup fan-out, grid completion, long and wide views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fan_out(df: DataFrame, groups, out: str = "subgroup") -> DataFrame:
    """One copy of each row for every group it belongs to, in a single pass.

    ``groups`` is a sequence of ``(label, predicate)``; a NULL predicate
    means "not a member". Groups may overlap, so the copies do not add up.
    """
    labels = F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(label)) for label, pred in groups])
    return df.withColumn(out, F.explode(F.array_compact(labels)))


def complete_with_labels(entities: DataFrame, labels, out: str = "subgroup") -> DataFrame:
    """Every entity row once per label of a fixed label list."""
    return entities.withColumn(out, F.explode(F.array(*[F.lit(x) for x in labels])))


def complete_grid(df: DataFrame, entity_keys, dim: str, measures) -> DataFrame:
    """Exactly one row per observed entity and observed ``dim`` value.

    The observed values (a small label set) are gathered into one array by a
    scalar subquery and exploded onto the distinct entities; each pair then
    takes its measures from the matching row, NULL if none.
    """
    labels = df.select(F.array_sort(F.collect_set(dim))).scalar()
    grid = df.select(*entity_keys).distinct().select(*entity_keys, F.explode(labels).alias(dim))
    return grid.join(df.select(*entity_keys, dim, *measures), [*entity_keys, dim], "left")


def to_long(df: DataFrame, ids, columns: dict, name: str, value: str) -> DataFrame:
    """Wide to long, NULLs kept: one row per id and entry of ``columns`` (label -> column)."""
    pairs = F.array(*[F.struct(F.lit(label).alias(name), F.col(c).alias(value))
                      for label, c in columns.items()])
    return df.select(*ids, F.explode(pairs).alias("_p")).select(*ids, f"_p.{name}", f"_p.{value}")


def to_wide(df: DataFrame, ids, key: str, value: str, columns: dict) -> DataFrame:
    """Long to wide: one column per key label (label -> output column), one row per id."""
    return df.groupBy(*ids).agg(*[F.max(F.when(F.col(key) == label, F.col(value))).alias(c)
                                  for label, c in columns.items()])


def large_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the data, such as one row per student or per school and subgroup.

    Spark judges a table by the size of its Parquet files, which may be a small
    part of its size in memory, and would copy such a table to every executor
    by way of the driver. Here both sides are shuffled and merged instead.
    """
    return left.join(right.hint("merge"), keys, how)


def salted_join(facts: DataFrame, dim: DataFrame, keys, salt_source, buckets: int = 16,
                how: str = "inner") -> DataFrame:
    """Join a large table to a keyed table whose keys may be hot in the large one.

    Each fact row gets a salt from ``salt_source`` (a high-cardinality column
    such as a student id) and the keyed table is copied once per salt value,
    so one hot key spreads over ``buckets`` join partitions instead of one.
    The keyed table grows ``buckets``-fold, which is small beside the facts.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_source) if isinstance(salt_source, str) else salt_source),
                  F.lit(buckets))
    salted_facts = facts.withColumn("_salt", salt)
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return large_join(salted_facts, salted_dim, [*keys, "_salt"], how).drop("_salt")


def where_any(cols) -> Column:
    """The OR of several boolean Columns."""
    out = None
    for c in cols:
        out = c if out is None else out | c
    return out
