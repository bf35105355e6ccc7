"""Point writes merged into the point store as they are logged.

Each micro-batch of logged writes is merged into the partitions it touches; the
merge keeps the latest write per point, so an older write never replaces a
newer one, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridstats.sinks.point_store import PointStore


def start_point_upsert(log_stream: DataFrame, checkpoint: str, store: PointStore,
                       available_now: bool = True) -> StreamingQuery:
    writer = log_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _: store.merge(df)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
