"""Quality rules: fixed limits on a text's own counts, then boosted trees over those counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.llm import boosted_trees
from herdlake.llm.labelled import labelled_sample
from herdlake.llm.textarrays import blocks
from herdlake.llm.textstats import COUNTS, FEATURES, features, text_counts

#: Labelled documents that the trees are fitted on, at most.
TRAINING_DOCS = 10_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
KEEP_FROM = 0.5
#: Features of which more can only make a text look worse.
FALLING = ("symbol_share", "dup_line_share", "repeat_share", "stutter_share")


def document_counts(docs: DataFrame, trees: boosted_trees.Trees | None = None, text_col: str = "text") -> DataFrame:
    """All columns but the text, with the text's ``COUNTS`` and the trees' ``quality`` (1 without trees).

    New columns take the place of old ones with the same name.
    """
    kept = docs.select(F.col(text_col).cast("string").alias("_text"), *(c for c in docs.columns if c not in (text_col, *COUNTS, "quality")))
    names = [*kept.columns[1:], *COUNTS, "quality"]
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                counts = text_counts(block)
                quality = model.value.probability(features(counts)) if model.value else np.ones(len(block.bounds) - 1)
                others = [c.slice(block.first, len(quality)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*others, *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(quality)], names=names)

    schema = kept.drop("_text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return kept.mapInArrow(mapped, schema.add("quality", "double"))


def fit_quality_trees(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> boosted_trees.Trees | None:
    """Trees that tell documents labelled quality 1 from 0; None if the labels do not hold both."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", limit)
    rows = document_counts(sample).toPandas()
    if rows["label"].nunique() < 2:
        return None
    x = features({c: rows[c].to_numpy() for c in COUNTS})
    return boosted_trees.fit(x, rows["label"].to_numpy(float), np.array([-(f in FALLING) for f in FEATURES]))


def judge_quality(docs: DataFrame, trees: boosted_trees.Trees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, counts, ``quality``, ``base_failed`` and ``kept`` of every document.

    A text fails the base rules with fewer than 20 words or with over 30 % of its words in repeated
    runs; a null text has no words and fails.  Others are kept if the trees find them good.
    """
    counts = document_counts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), trees)
    return counts.withColumns({"base_failed": base_failed(), "kept": keeps()})


def base_failed() -> Column:
    """Whether a text's counts break the fixed limits."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def keeps() -> Column:
    """Whether to keep a text, from its counts and its ``quality``."""
    return ~base_failed() & (F.col("quality") >= KEEP_FROM)
