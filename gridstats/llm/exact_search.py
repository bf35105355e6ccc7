"""Exact nearest neighbours by inner product, in tiles.

Queries and vectors are cut into blocks of bounded size.  Each pair of a query
block and a vector block is one matrix product, which keeps its k best scores per
query; these short lists are merged in levels, a few tiles at a time, so no task
sees more than a bounded part of the vectors or of a query's candidates.

Components are scaled and rounded down to whole numbers, which makes scores exact
and independent of the order of summation.  Equal scores go to the smaller id.
Vectors that are null or hold a null, NaN or infinite component take no part; a
query meets only vectors of its own length, and never its own id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MERGED_AT_ONCE = 16


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """id and v: the components times `scale`, rounded down, of the rows that take part."""
    x = F.transform(vector_col, lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    rounded = F.transform(x, lambda c: F.floor(c * scale).cast("double"))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).alias("id"), rounded.alias("v"))


def tile_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles, exact at any size that fits a long."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return queries @ vectors.T
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, -(2**63), 2**63 - 1)


def best_in_tile(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each query's k best scores; `ids` ascend, so the first of equal scores has the smaller id."""
    own = query_ids[:, None] == ids[None, :]
    scores = np.where(own, -math.inf, scores)
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k][:, None]
    above, level = scores > least, (scores == least) & ~own
    level &= level.cumsum(1) <= k - above.sum(1, keepdims=True)
    return np.nonzero(above | level)


def top_k(queries: DataFrame, vectors: DataFrame, k: int, block: int = 1024, tile: int = 4096) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors; both inputs come from `whole_vectors`."""
    blocks = max(1, math.ceil(queries.count() / block))
    tiles = max(1, math.ceil(vectors.count() / tile))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ("dims", "block", "tile")
    left = queries.select(F.col("id").alias("query_id"), F.col("v").alias("q"), F.size("v").alias("dims"),
                          dealt(blocks).alias("block"), all_of(tiles).alias("tile"))
    right = vectors.select(F.col("id").alias("vec_id"), F.col("v").alias("v"), F.size("v").alias("dims"),
                           dealt(tiles).alias("tile"), all_of(blocks).alias("block"))

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"query_id": [], "tile": [], "vec_id": [], "score": []}, dtype="int64")
        v = v.sort_values("vec_id")
        ids, query_ids = v["vec_id"].to_numpy(), q["query_id"].to_numpy()
        scores = tile_scores(np.vstack(q["q"]), np.vstack(v["v"]))
        row, column = best_in_tile(query_ids, ids, scores, k)
        return pd.DataFrame({"query_id": query_ids[row], "tile": v["tile"].iloc[0], "vec_id": ids[column],
                             "score": scores[row, column].astype("int64")})

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, tile int, vec_id bigint, score bigint")
    order = [F.desc("score"), F.asc("vec_id")]
    while tiles > MERGED_AT_ONCE:
        tiles = math.ceil(tiles / MERGED_AT_ONCE)
        some = Window.partitionBy("query_id", "tile").orderBy(*order)
        found = (found.withColumn("tile", (F.col("tile") / MERGED_AT_ONCE).cast("int"))
                 .withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k).drop("rank"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
