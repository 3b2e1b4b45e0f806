"""Delimited files: daily classification exports and text tables.

Classification files are ``;`` separated with a defective header (its last
cell also holds ``,milk_yield,milk_composition``), so they are read by a
fixed schema applied by position and the header line is skipped.  Line
positions come from the scan itself: the order within a split of the file,
shifted by the lines of the splits before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdlake.functions.payloads import MEASURES, parse_ddl, split_cells

# The eleven fields of a classification file line, in file order.
CLASSIFICATION_DDL = (
    "day STRING, animal STRING, lie DOUBLE, stand DOUBLE, walk DOUBLE, ruminate DOUBLE, grazing DOUBLE, "
    "nothing DOUBLE, inactive DOUBLE, active DOUBLE, highActive DOUBLE"
)
_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"


def file_lines(spark: SparkSession, folder: str, glob: str = "*.csv", depth: int = 2) -> DataFrame:
    """Every line of the matching files under ``folder`` with ``src_file`` and 1-based ``line``.

    ``src_file`` is the last ``depth`` components of the file path.  A first scan
    counts the lines of each split; text is neither sorted nor shuffled.
    """
    return _with_lines(_scanned(spark, folder, glob), depth)


def _scanned(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """The text of every line with its file, its split and its place in the scan."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .option("lineSep", "\n").text(folder)
            .select(F.regexp_replace("value", "\r$", "").alias("value"), F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_mid")))


def _with_lines(raw: DataFrame, depth: int) -> DataFrame:
    """Scanned rows with ``src_file`` and ``line`` instead of their place in the scan."""
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("_path", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    splits = splits.select("_path", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    rel = "((?:[^/]+/){%d}[^/]+)$" % (depth - 1)
    line = (F.col("_mid") + F.col("_shift") + 1).alias("line")
    others = [c for c in raw.columns if c not in ("_path", "_block", "_mid")]
    return raw.join(splits, ["_path", "_block"]).select(F.regexp_extract("_path", rel, 1).alias("src_file"), line, *others)


def read_classification_files(spark: SparkSession, folder: str, ddl: str = CLASSIFICATION_DDL,
                              sep: str = ";", glob: str = "*_classification.csv",
                              depth: int = 2, parsed_at: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of the classification files under ``folder``.

    The schema is applied by position; the header is not consulted.  Typed
    rows carry ``src_file`` and ``pos`` (1-based data line).  A line with the
    wrong number of cells or a non-numeric measure goes to quarantine with
    its file, position, text and reason.  Empty cells read as NULL.

    With ``parsed_at``, a new folder, the files are read and parsed only once and their lines stored there.
    """
    fields = parse_ddl(ddl)
    parsed = _scanned(spark, folder, glob).withColumn("p", split_cells(F.col("value"), len(fields), sep))
    type_ok = F.lit(True)
    values = []
    for i, (name, kind) in enumerate(fields):
        cell = F.col(f"p.c{i}")
        if kind == "STRING":
            values.append(cell.alias(name))
        else:
            type_ok = type_ok & (cell.isNull() | cell.rlike(_DECIMAL))
            values.append(cell.try_cast(kind).alias(name))
    width_ok = F.col("p").isNotNull() & (F.length("value") > 0)
    reason = F.when(~width_ok, F.lit("wrong_width")).when(~type_ok, F.lit("not_numeric"))
    checked = parsed.select("_path", "_block", "_mid", F.when(reason.isNotNull(), F.col("value")).alias("value"), reason.alias("reason"), *values)
    if parsed_at:
        write_table(checked, parsed_at)
        checked = spark.read.parquet(parsed_at)
    checked = _with_lines(checked, depth).where(F.col("line") > 1).withColumn("pos", (F.col("line") - 1).cast("bigint"))
    good = checked.where(F.col("reason").isNull()).select("src_file", "pos", *(name for name, _ in fields))
    bad = checked.where(F.col("reason").isNotNull()).select("src_file", "pos", F.col("value").alias("line"), "reason")
    return good, bad


def read_text_table(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """A CSV table with a header, every cell kept as its exact text and empty cells as ''.

    Without ``line_breaks`` in any cell a large file is read by many tasks, otherwise by one.
    """
    df = (spark.read.option("header", "true").option("inferSchema", "false")
          .option("multiLine", str(line_breaks).lower()).option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return df.fillna("")


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


__all__ = ["CLASSIFICATION_DDL", "MEASURES", "file_lines", "read_classification_files", "read_text_table",
           "write_table"]
