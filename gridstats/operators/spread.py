"""How values are spread within groups: exact percentiles, whatever a group's size.

Values are counted first, each task for its own rows.  The distinct values are
then sorted over all tasks; each slice of a group adds up its own counts, and only one sum for each slice
is carried over to the next.  So no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.session import materialise

# Two measures as rows of (measure, value).
MEASURE_ROWS = "stack(2, 'carbon_direct', carbon_direct, 'cfe_pct', cfe_pct) AS (measure, value)"


def spread(values: DataFrame, keys: list[str], percents: tuple[int, ...]) -> DataFrame:
    """Per group: row_count, mean, min, max and p<n> of `value` for each percentage n.

    A percentile is the smallest value for which at least n percent of the rows are less than or equal to
    it.  Keys and values must not be null.
    """
    counts = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    slices = materialise(counts.repartitionByRange(*keys, "value").withColumn("slice", F.spark_partition_id()))
    sums = slices.groupBy(*keys, "slice").agg(F.sum("n").alias("own"))
    group = Window.partitionBy(*keys)
    before = sums.select(*keys, "slice", (F.sum("own").over(group.orderBy("slice")) - F.col("own")).alias("before"),
                         F.sum("own").over(group).alias("total"))
    within = Window.partitionBy(*keys, "slice").orderBy("value")
    ranked = slices.withColumn("upto", F.sum("n").over(within)).join(before, [*keys, "slice"])
    share = 100 * (F.col("before") + F.col("upto"))
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("row_count"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        *(F.min(F.when(share >= p * F.col("total"), F.col("value"))).alias(f"p{p}") for p in percents))
