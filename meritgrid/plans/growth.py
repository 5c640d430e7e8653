"""Value-added growth indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import policy as P
from ..functions import band_letter, level_letter
from .achievement import SCHOOL, school_wide_levels


def index_level(index) -> F.Column:
    """Value-added level from an index: below -2, -1, 1, 2 give Levels 1-4, else Level 5."""
    i = F.col(index) if isinstance(index, str) else index
    return (F.when(i < -2, "Level 1").when(i < -1, "Level 2").when(i < 1, "Level 3")
            .when(i < 2, "Level 4").when(i.isNotNull(), "Level 5"))


def pool_estimates(df: DataFrame, keys, n: str, est: str, se: str) -> DataFrame:
    """Student-weighted pooled estimate, its standard error and index, in one aggregate.

    With ``w = n / sum(n)``: estimate ``sum(w * est)``, error
    ``sqrt(sum(w^2 * se^2))``, index = estimate / error. Any row with a NULL
    component makes the three results NULL.
    """
    complete = F.col(n).isNotNull() & F.col(est).isNotNull() & F.col(se).isNotNull()
    agg = df.groupBy(*keys).agg(
        F.sum(n).alias("n_students"),
        F.sum(F.col(n) * F.col(est)).alias("_sw"),
        F.sum((F.col(n) * F.col(se)) ** 2).alias("_sse"),
        F.count_if(~complete).alias("_gaps"))
    ok = (F.col("_gaps") == 0) & (F.col("n_students") > 0)
    estimate = F.when(ok, F.col("_sw") / F.col("n_students"))
    error = F.when(ok, F.sqrt(F.col("_sse")) / F.col("n_students"))
    agg = agg.withColumns({"estimate": estimate, "standard_error": error})
    agg = agg.withColumn("growth_index", F.try_divide(F.col("estimate"), F.col("standard_error")))
    return agg.drop("_sw", "_sse", "_gaps")


def hs_growth_composite(growth: DataFrame, year: int = 2017) -> DataFrame:
    """Pooled end-of-course estimate (US History excluded) per high school."""
    rows = growth.where((F.col("test") == "EOC") & (F.col("year") == year)
                        & (F.col("subject") != P.US_HISTORY))
    pooled = pool_estimates(rows, SCHOOL, "number_of_students", "growth_measure", "standard_error")
    return pooled.select(*SCHOOL, "n_students", "estimate", "standard_error", "growth_index",
                         index_level("growth_index").alias("level"))


def growth_grades_preview(growth: DataFrame, pools: DataFrame, year: int = 2017,
                          policy: P.Policy = P.PREVIEW) -> DataFrame:
    """HS: pooled end-of-course index; K-8: published school-wide composite index."""
    hs = hs_growth_composite(growth, year).select(*SCHOOL, "growth_index").withColumn(
        "_pool", F.lit(P.HS))
    k8 = (growth.where((F.col("year") == year) & (F.col("test") == "School-Wide")
                       & (F.col("subject") == "Composite"))
          .groupBy(*SCHOOL).agg(F.max("composite_index").alias("growth_index"))
          .withColumn("_pool", F.lit(P.K8)))
    index = hs.unionByName(k8)
    rows = pools.join(index, [pools.system == index.system, pools.school == index.school,
                              pools.pool == index._pool])
    return rows.select(pools.system, pools.school, pools.pool, index.growth_index,
                       band_letter(index.growth_index, policy.growth_index).alias("grade_growth"))


def growth_levels_model(growth: DataFrame, year: int = 2017) -> DataFrame:
    """Published school-wide level this year and last year, and the level's letter."""
    cur = school_wide_levels(growth, year)
    prior = school_wide_levels(growth, year - 1).withColumnRenamed("level", "level_prior")
    rows = cur.join(prior, SCHOOL, "left")
    return rows.select(*SCHOOL, "level", "level_prior", level_letter("level").alias("grade_growth"))
