"""Tables with one row per key, kept current from a stream.

Every batch adds its changed rows under its own number, so it costs no more than them and a
replayed batch rewrites itself.  From time to time the changes are folded into a new version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herdlake.sources.versions import latest_version, list_versions, read_version, version_path, write_version

FOLD_EVERY = 100


def change_rows(batch: DataFrame, folder: str, number: int, keys: list[str], fold_every: int = FOLD_EVERY) -> None:
    """Add the new rows of some keys, one each; they replace what the table holds for them."""
    write_version(batch, f"{folder}/changes", number)
    if (number + 1) % fold_every == 0:
        write_version(current_rows(batch.sparkSession, folder, keys, batch.schema), f"{folder}/rows", number + 1)


def current_rows(spark: SparkSession, folder: str, keys: list[str], schema: StructType) -> DataFrame:
    """The newest row of every key; version n of the folded table holds the changes of all batches before n."""
    folded = latest_version(spark, f"{folder}/rows")
    rows = read_version(spark, f"{folder}/rows", folded) if folded is not None else spark.createDataFrame([], schema)
    newer = [v for v in list_versions(spark, f"{folder}/changes") if v >= (folded or 0)]
    if not newer:
        return rows
    number = F.regexp_extract(F.col("_metadata.file_path"), "/v=([0-9]+)/", 1)
    changes = spark.read.schema(schema).parquet(*(version_path(f"{folder}/changes", v) for v in newer)).select("*", number.alias("_number"))
    both = rows.withColumn("_number", F.lit("")).unionByName(changes)
    return both.groupBy(*keys).agg(F.max_by(F.struct(*schema.names), "_number").alias("_row")).select("_row.*")
