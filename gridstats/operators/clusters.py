"""Optimal clusters of numbers along a line.

Numbers are counted in bins, and dynamic programming over the bins finds the division
with the least squared distance to the clusters' means.  A bin counts with its
own mean and squared distance, so a division along bins is priced exactly.  Bins whose numbers still differ
too much are split and counted again, until what lies within bins can't matter; numbers that are all
distinct enough end in bins of their own, and the result is then the best of all divisions.
The driver sees bins only, never the numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Squared distances within bins, as a share of those within clusters, that change a division's cost by 2 % at most.
WITHIN_BINS = 1e-5
SPLIT = 16


def divide(n: np.ndarray, mean: np.ndarray, within: np.ndarray, k: int) -> tuple[list[int], float]:
    """First bins of the k clusters (fewer if there are fewer bins) with the least squared distance, and that distance."""
    size, k = len(n), min(k, len(n))
    x = mean.astype(np.longdouble) - np.longdouble((n * mean).sum() / n.sum())
    count, first, second = (np.concatenate([[0], np.cumsum(v)]) for v in (n.astype(np.longdouble), n * x, n * x * x + within))

    def cost(starts: np.ndarray, end: int) -> np.ndarray:
        """Squared distance within a cluster of bins from each start up to `end`."""
        total = first[end] - first[starts]
        return np.maximum(second[end] - second[starts] - total * total / (count[end] - count[starts]), 0)

    best = np.concatenate([[0], [cost(np.array([0]), end)[0] for end in range(1, size + 1)]])
    cuts = []
    for clusters in range(2, k + 1):
        found, cut = np.full(size + 1, np.inf, np.longdouble), np.zeros(size + 1, int)
        for end in range(clusters, size + 1):
            starts = np.arange(clusters - 1, end)
            sums = best[starts] + cost(starts, end)
            at = int(sums.argmin())
            found[end], cut[end] = sums[at], starts[at]
        best = found
        cuts.append(cut)
    starts, end = [], size
    for cut in reversed(cuts):
        end = int(cut[end])
        starts.append(end)
    return [0, *reversed(starts)], float(best[size])


def in_bins(rows: DataFrame, column: str, edges: np.ndarray) -> DataFrame:
    """`rows` with bin: how many of the edges are less than or equal to the column."""
    def placed(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(bin=np.searchsorted(edges, part[column], "right"))

    return rows.mapInPandas(placed, rows.withColumn("bin", F.lit(0)).schema)


def cluster_line(rows: DataFrame, column: str, k: int) -> DataFrame:
    """`rows` with cluster (from 1, ascending) and center, the mean of the cluster's numbers; `column` must not be null.

    Fewer than k distinct numbers are clusters of their own.  Equal numbers share a cluster.
    """
    edges = np.array([])
    while True:
        bins = in_bins(rows, column, edges).groupBy("bin").agg(
            F.count(column).alias("n"), F.avg(column).alias("mean"), (F.var_pop(column) * F.count(column)).alias("within"),
            F.min(column).alias("low"), F.max(column).alias("high")).orderBy("bin").toPandas()
        if bins.empty:
            return rows.withColumns({"cluster": F.lit(0), "center": F.lit(0.0)})
        wide = bins["low"] < bins["high"]
        bins["within"] = bins["within"].where(wide, 0.0)
        starts, cost = divide(*(bins[c].to_numpy() for c in ("n", "mean", "within")), k)
        coarse = wide & ((bins["within"] > WITHIN_BINS * cost / len(bins)) | (len(bins) < k))
        if bins["within"].sum() <= WITHIN_BINS * cost and len(bins) >= k or not coarse.any():
            break
        finer = [np.append(np.linspace(low, high, SPLIT + 1)[1:-1], high) for low, high in bins.loc[coarse, ["low", "high"]].to_numpy()]
        edges = np.unique(np.concatenate([edges, bins["low"], *finer]))
    clustered = in_bins(rows, column, bins["low"].to_numpy()[starts]).withColumnRenamed("bin", "cluster")
    centers = clustered.groupBy("cluster").agg(F.avg(column).alias("center"))
    return clustered.join(F.broadcast(centers), "cluster")    # k rows
