"""From crawled documents to training sequences, one stage after another.

Each stage takes the documents that the one before kept.  ``run`` writes every stage's result as
Parquet under the session's checkpoint folder and reads it back, so a lost executor or a restart of a
stage never repeats the stages before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.llm import decontamination, packing, pii, quality_rules, simhash_dedup
from herdlake.session import fresh_dir
from herdlake.sources.tables import read_table


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key, which is never null: the document's id, a missing one last in order, and the digest of its text.

    Rows with equal keys have the same id and text, so every decision about one holds for the other.  The
    key's name is one that no column has.
    """
    name = "_".join(["key", *docs.columns])
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.withColumn(name, F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), digest.alias("digest"))), name


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trees = quality_rules.fit_quality_trees(docs, read_table(spark, root, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality_rules.document_counts(rows, trees).where(quality_rules.keeps()).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, or one without an id if none has any."""
    keyed, key = _with_key(docs)
    firsts = simhash_dedup.simhash_components(keyed, key).where("id = component").select(F.col("id").alias(key)).distinct()
    return keyed.join(firsts, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    keyed, key = _with_key(docs)
    leaks = decontamination.contamination(keyed, read_table(spark, root, "benchmark"), key).where("n_hit > 0").select(F.col("id").alias(key))
    return keyed.join(leaks, key, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    masked = pii.mask_personal_data(docs, pii.learn_context(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
