"""Message topics: read a log as a batch or a stream, and publish rows to it.

A topic has the columns of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType).  With ``fmt="kafka"`` the
reader and writer use Spark's Kafka connector (options such as
``kafka.bootstrap.servers`` and ``subscribe`` pass through); with
``fmt="parquet"`` a folder of topic-shaped parquet files stands in for the
log, which is how captured logs are replayed and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def read_topic(spark: SparkSession, folder: str, name: str = "herd_topic", fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """The whole log as a batch DataFrame."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **(options or {})}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_topic(spark: SparkSession, folder: str, name: str = "herd_topic", fmt: str = "parquet",
                 options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a streaming DataFrame, read from its first offset.

    The parquet stand-in streams ``<folder>/<name>*.parquet``: single files, or
    tables that Spark wrote as folders of part files.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load()
    return stream_tables(spark, folder, name, TOPIC_DDL, max_files_per_trigger)


def stream_tables(spark: SparkSession, folder: str, name: str, ddl: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of ``<folder>/<name>*.parquet`` as a stream, new files as they arrive."""
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def as_messages(df: DataFrame, value: str, topic: str, key: str | None = None) -> DataFrame:
    """Topic-shaped rows: UTF-8 ``value`` (and optional ``key``) as binary plus the topic name."""
    key_col = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(
        key_col.alias("key"),
        F.encode(F.col(value), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish topic-shaped rows in bulk (no pacing).

    Kafka assigns partitions and offsets itself; the parquet stand-in
    appends the rows to ``target``.
    """
    if fmt == "kafka":
        messages.write.format("kafka").options(**(options or {})).save()
    else:
        messages.write.mode("append").parquet(target)
