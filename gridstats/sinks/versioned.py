"""A table kept as numbered Parquet snapshots in one folder.

Each change writes a complete new snapshot `v=<n>`; Spark's success marker
makes a snapshot visible, so a reader never sees a half-written one and
an interrupted write is simply redone.  Writing snapshot n from snapshot
n-1 is deterministic, which makes a replayed streaming batch harmless.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridstats.sinks import fs

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:010d}"

    def _newest_first(self, below: int | None = None) -> Iterator[int]:
        """The complete snapshots; each is looked at only when it is asked for."""
        numbers = [int(n[len(_PREFIX):]) for n in fs.list_names(self.spark, self.root) if n.startswith(_PREFIX)]
        for version in sorted((v for v in numbers if below is None or v < below), reverse=True):
            if fs.exists(self.spark, f"{self._path(version)}/_SUCCESS"):
                yield version

    def versions(self) -> list[int]:
        return sorted(self._newest_first())

    def latest(self, below: int | None = None) -> int | None:
        return next(self._newest_first(below), None)

    def read_before(self, version: int) -> DataFrame:
        """The latest snapshot numbered below `version`; empty when there is none."""
        v = self.latest(below=version)
        return self.spark.createDataFrame([], self.schema) if v is None else self.read(v)

    def read(self, version: int | None = None) -> DataFrame:
        """A snapshot (the latest by default); an empty table before the first write."""
        v = self.latest() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(v))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write df as a snapshot (the next number by default) and return its number."""
        if version is None:
            last = self.latest()
            version = 0 if last is None else last + 1
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self._path(version))
        return version
