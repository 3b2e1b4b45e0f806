"""Versioned tables: every change is written as a new version folder.

A job never overwrites the table it reads (that would destroy the input
while it is still being read).  Version ``n`` lives in ``<root>/v=<n>``;
writers name the version explicitly, so re-running a step rewrites the
same version and a replay is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.operators.nested import rows_as_json


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={int(version):012d}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``; return its path."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def write_next_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the version after the newest at ``root`` and return it as stored."""
    newest = latest_version(df.sparkSession, root)
    return df.sparkSession.read.parquet(write_version(df, root, 1 if newest is None else newest + 1))


def list_versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest complete version number (below ``before`` if given), or None."""
    versions = [v for v in list_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


#: Folders into which the rows of a comparable version are dealt by their key.
BUCKETS = 256


def write_comparable(df: DataFrame, root: str, version: int, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Write a version whose rows lie in folders by their ``key``, with a digest of each folder beside it; return it as stored."""
    rows = df.withColumns({"_bucket": F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"), "_digest": F.xxhash64(rows_as_json(df))})
    path = version_path(root, version)
    rows.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(path)
    stored = df.sparkSession.read.schema(rows.schema).parquet(path)
    digests = stored.groupBy("_bucket").agg(F.count("*").alias("n"), F.sum(F.col("_digest").cast("decimal(38,0)")).alias("total"), F.bit_xor("_digest").alias("parity"))
    write_version(digests, f"{root.rstrip('/')}/digests", version)
    return stored.select(df.columns)


def compare_versions(spark: SparkSession, root: str, earlier: int, later: int, key: str) -> DataFrame:
    """What changed between two comparable versions: ``key``, ``change`` and the later version's other columns.

    ``change`` is inserted, deleted or modified.  Only folders whose digests differ are read.
    """
    digests = [read_version(spark, f"{root.rstrip('/')}/digests", v).select("_bucket", F.struct("n", "total", "parity").alias(name)) for v, name in ((earlier, "a"), (later, "b"))]
    changed = [r._bucket for r in digests[0].join(digests[1], "_bucket", "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).select("_bucket").collect()]
    before, after = (read_version(spark, root, v).where(F.col("_bucket").isin(changed)).drop("_bucket", "_digest") for v in (earlier, later))
    others = [c for c in after.columns if c != key]
    both = before.select(key, F.struct(*others).alias("_old")).join(after.select(key, F.struct(*others).alias("_new")), key, "full_outer")
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").when(~F.col("_old").eqNullSafe(F.col("_new")), "modified")
    return both.select(key, change.alias("change"), *(F.col(f"_new.{c}").alias(c) for c in others)).where("change IS NOT NULL")
