"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id") -> DataFrame:
    """The texts and 0/1 labels of at most ``limit`` labelled documents, chosen by a hash of their id.

    Null ids and labels other than 0 and 1 are left out; of documents that share an id the first text in
    order counts.  The sample is the same in every run.
    """
    picked = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = picked.groupBy("id").agg(F.min("label").alias("label")).join(docs.select(F.col(id_col).alias("id")), "id", "left_semi").orderBy(F.xxhash64("id"), "id", "label").limit(limit)
    return docs.select(F.col(id_col).alias("id"), "text").join(F.broadcast(picked), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
