"""Connected components of links between documents, and the keys that documents share."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.session import new_work_dir
from gridstats.sinks.fs import remove_own_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("folders of the tables that the running step has settled")


def settled(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept as a table in the cluster's shared checkpoint folder, which outlives any executor.

    Spark knows the size of such a table, so a small one is broadcast where it is joined.  What was shuffled
    to compute it is not read again and leaves the executors' disks at once.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, "settled")
    _made.get([]).append((spark, path))
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def result_only(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Settles what `step` returns, and removes the tables that it settled on the way there."""

    @wraps(step)
    def run(*args, **kwargs) -> DataFrame:
        own: list[tuple[SparkSession, str]] = []
        outer = _made.set(own)
        try:
            result = settled(step(*args, **kwargs))
            kept = own.pop()
        finally:
            _made.reset(outer)
            for folder in own:
                remove_own_folder(*folder)
        _made.get([]).append(kept)
        return result

    return run


def shared_keys(rows: DataFrame) -> DataFrame:
    """Rows (key, doc_id) whose key another document has too, with `first`, the smallest doc_id that has it.

    Counting happens before the shuffle.  Two rows of a key are told by their smallest and largest
    id; only keys with more are joined back to the rows, which splits those that very many
    documents have, so no task holds all documents of a key.
    """
    shared = settled(rows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
                     .where("first < last"))
    pairs = shared.where("n = 2").select("key", F.explode(F.array("first", "last")).alias("doc_id"), "first")
    many = shared.where("n > 2").select(F.col("key").alias("shared_key"), "first")
    return pairs.union(rows.join(many, F.col("key") == F.col("shared_key")).select("key", "doc_id", "first"))


@result_only
def component_ids(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every document in `links` (a, b): the smallest id that links lead to.

    Each round, every component that touches a smaller one joins it, and so do those that joined
    it; the links left between components are fewer each time, until there are none.
    """
    links = settled(links.where("a <> b").select("a", "b").distinct())
    labels = settled(links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().withColumn("component_id", F.col("doc_id")))
    between = links
    while not between.isEmpty():
        joins = between.groupBy(F.greatest("a", "b").alias("root")).agg(F.min(F.least("a", "b")).alias("to"))
        further = joins.select(F.col("root").alias("to"), F.col("to").alias("beyond"))
        joins = joins.join(further, "to", "left").select("root", F.coalesce("beyond", "to").alias("to"))
        labels = settled(labels.join(joins, F.col("component_id") == F.col("root"), "left").select(
            "doc_id", F.coalesce("to", "component_id").alias("component_id")))
        end = lambda name: labels.select(F.col("doc_id").alias(name), F.col("component_id").alias(f"{name}_root"))
        between = settled(links.join(end("a"), "a").join(end("b"), "b").where("a_root <> b_root")
                          .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct())
    return labels
