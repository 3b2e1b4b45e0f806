"""Numbering all rows of a table, and adding records that have no id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def with_ordinal(df: DataFrame, order: list[str | Column], name: str = "order_id",
                 partitions: int | None = None, checkpoint: bool = True) -> DataFrame:
    """Add a gap-free zero-based number following ``order`` over the whole table.

    No single-partition window: rows are range-partitioned on ``order``
    (a hot key value is split across partitions by the sampler's bounds
    only if it spans several; equal keys stay together), numbered inside
    each partition, and shifted by the running total of the partition sizes.
    That small table of per-partition counts is the only global step.  The
    numbered rows are checkpointed so the counts and the numbering come from
    one evaluation of the partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n, *order)
             .sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    if checkpoint:
        ensure_checkpoint_dir(spark)
        local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: a proven bound, so broadcasting it is safe.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def insert_records(stored: DataFrame, new: DataFrame, fields: list[str], order: str) -> DataFrame:
    """The stored rows and the first row, by ``order``, of each new record that no stored row equals.

    Records are equal when all ``fields`` are, NULL to NULL.  They meet by a digest and are then
    compared.  Adds ``inserted``; stored rows stay as they are, repeated ones included.
    """
    digest = F.xxhash64(*fields, *(F.col(f).isNull() for f in fields)).alias("_digest")
    record = F.struct(*fields)
    first = new.groupBy(digest, record.alias("_record")).agg(F.min_by(F.struct(*new.columns), order).alias("_row"))
    known = stored.select(digest.alias("_known"), record.alias("_stored"))
    absent = first.join(known, (F.col("_digest") == F.col("_known")) & F.col("_record").eqNullSafe(F.col("_stored")), "left_anti")
    return stored.withColumn("inserted", F.lit(False)).unionByName(absent.select("_row.*", F.lit(True).alias("inserted")))
