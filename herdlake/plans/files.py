"""Jobs that read delimited files: classification exports and the summary as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.session import fresh_dir
from herdlake.sources.files import read_classification_files, read_text_table, write_table


def load_classification_files(spark: SparkSession, folder: str, target: str | None = None,
                              quarantine: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of the classification files under ``folder``.

    Both are written as parquet tables, the rejected lines with their file, position, text and reason.
    """
    target, quarantine = target or fresh_dir(spark, "classification"), quarantine or fresh_dir(spark, "rejected_lines")
    for rows, path in zip(read_classification_files(spark, folder, parsed_at=fresh_dir(spark, "parsed_lines")), (target, quarantine)):
        write_table(rows, path)
    return spark.read.parquet(target), spark.read.parquet(quarantine)


def read_summary_text(spark: SparkSession, folder: str, line_breaks: bool = True) -> DataFrame:
    """Health summary CSV files with every cell as exact text and empty cells as ''."""
    return read_text_table(spark, folder, line_breaks)
