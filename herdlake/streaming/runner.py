"""Starting streaming queries against checkpointed sinks, and bounded replays.

Every sink has a checkpoint folder, so a restarted query resumes from the
last committed offsets: file sinks are exactly-once, and ``foreachBatch``
writers here key their output by batch id so a replayed batch rewrites
the same output instead of adding to it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


LOG = logging.getLogger(__name__)


@dataclass
class StreamTarget:
    """Where a streaming job writes: its output folder and its checkpoint folder.

    With an ``interval`` the job keeps running and looks for new input that often.
    """

    path: str
    checkpoint: str
    interval: str | None = None

    @classmethod
    def under(cls, folder: str, interval: str | None = None) -> "StreamTarget":
        folder = folder.rstrip("/")
        return cls(f"{folder}/table", f"{folder}/checkpoint", interval)


def start(df: DataFrame, target: StreamTarget, mode: str = "append", fmt: str = "parquet",
          query_name: str | None = None, foreach_batch=None, options: dict | None = None) -> StreamingQuery:
    """Start ``df`` into ``target``.

    Without an interval the query processes everything available and stops
    (a bounded replay or a scheduled catch-up).
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", target.checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=target.interval) if target.interval else writer.trigger(availableNow=True)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if fmt == "kafka":
        return writer.format(fmt).options(**(options or {})).start()
    return writer.format(fmt).option("path", target.path).start()


def run(df: DataFrame, target: StreamTarget, **kwargs) -> StreamingQuery:
    """Start, wait until the query ends (by itself, or stopped if it has an interval), and surface any failure."""
    return finished(start(df, target, **kwargs))


def finished(query: StreamingQuery) -> StreamingQuery:
    """Wait until a started query ends and surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    late = sum(op.get("numRowsDroppedByWatermark", 0) for progress in query.recentProgress for op in progress["stateOperators"])
    if late:
        LOG.warning("%d rows came later than the stream's delay and were dropped", late)
    return query


def written(df: DataFrame, path: str) -> DataFrame:
    """What the streaming DataFrame ``df`` has written to ``path``; no rows if it has had no input yet."""
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(df.schema).parquet(path) if exists else spark.createDataFrame([], df.schema)


def last_watermark(query: StreamingQuery) -> str | None:
    """The event-time watermark after the last batch (ISO text), if the query has one."""
    for progress in reversed(query.recentProgress or []):
        wm = (progress.get("eventTime") or {}).get("watermark")
        if wm:
            return wm
    return None
