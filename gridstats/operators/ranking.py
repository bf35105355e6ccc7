"""Top-k months by a mean, in one series or per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranked blocks of the extremes report: (block, mean column, highest first?).
EXTREME_BLOCKS = ((1, "carbon_mean", True), (2, "carbon_mean", False), (3, "cfe_mean", True), (4, "cfe_mean", False))


def _order(by: str, descending: bool, tie: str):
    primary = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return [primary, F.col(tie).asc()]


def top_k(df: DataFrame, by: str, k: int = 5, descending: bool = False, tie: str = "period",
          per: tuple[str, ...] = ()) -> DataFrame:
    """The k rows with the highest or lowest `by`, ties to the smaller `tie`, ranked 1..k.

    With `per`, ranking restarts in each group and Spark limits each window
    group to k rows before the final sort.  Without it, a distributed
    take-ordered step keeps only k rows before they are numbered.
    """
    order = _order(by, descending, tie)
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def extremes(monthly: DataFrame, k: int = 5, per: tuple[str, ...] = ()) -> DataFrame:
    """Four blocks of top-k months: highest carbon, lowest carbon, highest CFE, lowest CFE.

    Each monthly row is copied once per block with a block-specific sort key,
    then ranked per block (and per group) in a single window pass.
    """
    keyed = monthly.withColumn(
        "_b",
        F.explode(F.array(*[
            F.struct(F.lit(b).alias("block"), (-F.col(col) if desc else F.col(col)).alias("sort_key"))
            for b, col, desc in EXTREME_BLOCKS
        ])),
    ).select("*", "_b.block", "_b.sort_key").drop("_b")
    w = Window.partitionBy(*per, "block").orderBy(F.col("sort_key").asc_nulls_last(), F.col("period").asc())
    ranked = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*per, "block", "rank", "period", "carbon_mean", "cfe_mean")
