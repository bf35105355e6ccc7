"""The time-series point store.

Buckets are registered with a retention period; points are merged by
identity (the latest write wins) and expired by retention relative to an
explicit as-of time.  Points lie in partitions by bucket and year, and a change
rewrites only the partitions it touches.  Lines for an external store are produced on the
executors and written as text files per bucket, or handed per partition
to a caller-supplied sender.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstats.functions.keys import NANOS_PER_DAY
from gridstats.operators.joins import broadcast_if_small
from gridstats.operators.points import IDENTITY, POINT_SCHEMA, latest_points, line_protocol, retention_limit
from gridstats.session import materialise
from gridstats.sinks.partitioned import PartitionedTable
from gridstats.sinks.versioned import VersionedTable

BUCKET_SCHEMA = T.StructType(
    [T.StructField("bucket", T.StringType()), T.StructField("retention_days", T.IntegerType())]
)


# The last line sent for each point.
SENT_SCHEMA = T.StructType([f for f in POINT_SCHEMA.fields if f.name in IDENTITY] + [T.StructField("line", T.StringType())])


def bucket_and_year() -> Column:
    """The bucket and the UTC year of a point, in any session time zone."""
    return F.expr(f"concat_ws(' ', bucket, year(date_add(DATE '1970-01-01', int(time_ns div {NANOS_PER_DAY}))))")


class PointStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.points = PartitionedTable(spark, f"{self.root}/points", POINT_SCHEMA, bucket_and_year())
        self.sent = PartitionedTable(spark, f"{self.root}/sent", SENT_SCHEMA, bucket_and_year())
        self.buckets = VersionedTable(spark, f"{self.root}/buckets", BUCKET_SCHEMA)

    def ensure_bucket(self, name: str, retention_days: int = 0) -> None:
        """Register a bucket if missing; 0 days means no expiry."""
        current = self.buckets.read()
        if current.where(F.col("bucket") == name).limit(1).count():
            return
        new = self.spark.createDataFrame([(name, int(retention_days))], BUCKET_SCHEMA)
        self.buckets.write(current.unionByName(new))

    def read(self) -> DataFrame:
        return self.points.read()

    def merge(self, writes: DataFrame) -> None:
        """Merge point writes into the stored points; merging the same writes again changes nothing."""
        writes = writes.select(*POINT_SCHEMA.names).persist()
        try:
            parts = self.points.parts_of(writes)
            self.points.replace(latest_points(self.points.read(parts).unionByName(writes)), parts)
        finally:
            writes.unpersist()

    def expire(self, as_of, days: int) -> None:
        """Delete points older than as_of minus days (0 keeps all)."""
        if days:
            self._keep(self.read(), F.col("time_ns") >= retention_limit(as_of, days))

    def expire_by_bucket(self, as_of: str) -> None:
        """Delete points older than as_of (UTC) minus their bucket's own retention.

        Buckets created with 0 days, or never created, keep every point.
        """
        days = self.buckets.read().select("bucket", "retention_days")
        self._keep(self.read().join(broadcast_if_small(days), "bucket", "left"),
                   (F.coalesce("retention_days", F.lit(0)) == 0)
                   | (F.col("time_ns") >= retention_limit(as_of, F.col("retention_days"))))

    def _keep(self, stored: DataFrame, fresh: Column) -> None:
        parts = self.points.parts_of(stored.where(~fresh))
        if parts:
            self.points.replace(stored.where(fresh & self.points.part.isin(parts)), parts)

    def deliver(self, points: DataFrame, sender: Callable[[str, Iterable[str]], None]) -> None:
        """Send the lines of these points, except those whose last sent line says the same.

        What was sent is recorded after all of it has arrived.  A task or run that fails before
        then sends its lines again, which an external store takes as the same points.
        """
        lines = line_protocol(points).select(*SENT_SCHEMA.names)
        parts = self.sent.parts_of(lines)
        sent = self.sent.read(parts)
        due = materialise(lines.exceptAll(sent))
        send_lines(due, sender)
        others = sent.alias("s").join(due.alias("d"), same_point("s", "d"), "left_anti")
        self.sent.replace(others.unionByName(due), parts)


def same_point(a: str, b: str) -> Column:
    """Whether the rows of two aliased tables are the same point; a missing tag equals a missing tag."""
    return reduce(and_, (F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in IDENTITY))


def send_lines(lines: DataFrame, sender: Callable[[str, Iterable[str]], None], chunk: int = 5000) -> None:
    """Call sender(bucket, lines) on the executors, with chunks of each partition's lines."""
    def send_partition(rows):
        pending: dict[str, list[str]] = {}
        for r in rows:
            buf = pending.setdefault(r["bucket"], [])
            buf.append(r["line"])
            if len(buf) >= chunk:
                sender(r["bucket"], buf)
                pending[r["bucket"]] = []
        for bucket, buf in pending.items():
            if buf:
                sender(bucket, buf)

    lines.select("bucket", "line").foreachPartition(send_partition)


def export_lines(points: DataFrame, folder: str | None = None,
                 sender: Callable[[str, Iterable[str]], None] | None = None) -> DataFrame:
    """Line protocol of stored points, written per bucket and/or sent from executors.

    With `folder`, lines are written as text files under bucket=<name>/.
    With `sender`, they are handed over as by `send_lines`; nothing passes through the driver.
    """
    lines = line_protocol(points)
    if folder is not None:
        lines.select("bucket", "line").write.partitionBy("bucket").mode("overwrite").text(folder)
    if sender is not None:
        send_lines(lines, sender)
    return lines
