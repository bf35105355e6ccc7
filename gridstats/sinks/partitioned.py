"""A Parquet table that changes by replacing whole partitions.

Each change is first written complete to `pending/`, next to the names of the
partitions it replaces, and only then copied over them; other partitions' files stay
as they are.  A change that was interrupted while it was copied is finished by the next
reader or writer, so a partition is never lost.  Nothing else keeps old rows: what a change
leaves out is gone from the disk when the next change is written.  One writer at a time.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstats.sinks import fs

PART = "part"


class PartitionedTable:
    """Rows of `schema`, kept in folders by the text that the column expression `part` gives."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column):
        self.spark, self.schema, self.part = spark, schema, part.cast("string")
        root = root.rstrip("/")
        self.rows, self.pending, self.names = f"{root}/rows", f"{root}/pending/rows", f"{root}/pending/parts.json"

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The partitions that hold or would hold these rows."""
        return [r[0] for r in rows.select(self.part.alias(PART)).distinct().collect()]

    def _load(self, path: str) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(PART, T.StringType())])
        return self.spark.read.schema(schema).parquet(path) if fs.exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """All rows, or those of the named partitions."""
        self.finish()
        rows = self._load(self.rows)
        return (rows if parts is None else rows.where(F.col(PART).isin(parts))).drop(PART)

    def replace(self, rows: DataFrame, parts: list[str]) -> None:
        """Make `rows` the whole content of the named partitions; none may lie in another."""
        self.finish()
        rows.select(*self.schema.names).withColumn(PART, self.part).write.mode("overwrite").parquet(self.pending)
        self._name(parts)
        self.finish()

    def _name(self, parts: list[str]) -> None:
        fs.write_text(self.spark, self.names, json.dumps(parts))

    def finish(self) -> None:
        """Copy a complete pending change over its partitions."""
        parts = set(json.loads(fs.read_text(self.spark, self.names) or "[]"))
        if not parts:
            return
        pending = self._load(self.pending)
        (pending.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART).parquet(self.rows))
        emptied = parts - {r[0] for r in pending.select(PART).distinct().collect()}
        folders = {unquote(name.partition("=")[2]): name for name in fs.list_names(self.spark, self.rows)}
        for part in emptied & folders.keys():
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.rows}/{folders[part]}")
        self._name([])
