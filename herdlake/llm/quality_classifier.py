"""Document quality from a random field that labels every line good or bad."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm import line_field
from herdlake.llm.labelled import labelled_sample
from herdlake.llm.textarrays import BLOCK_BYTES, Block, blocks
from herdlake.llm.textstats import FEATURES, features, line_block, text_counts

#: Labelled documents that the field is fitted on, at most.
TRAINING_DOCS = 4_000


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its neighbours' included; the text it lies in; its length in characters.

    A line at either end of a text has itself for the missing neighbour.
    """
    lines, texts = line_block(block)
    counts = text_counts(lines)
    own, at = features(counts), np.arange(len(texts))
    before = np.where(np.append(True, texts[1:] != texts[:-1]), at, at - 1)
    after = np.where(np.append(texts[1:] != texts[:-1], True), at, at + 1)
    return np.hstack((own, own[before], own[after])), texts, counts["n_chars"]


def long_text_features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features and lengths of a long text's lines, about a megabyte at a time, each part read with a line on either side."""
    lines, _ = line_block(block)
    starts, ends = lines.bounds[:-1], lines.bounds[1:]
    first = 0
    while first < len(starts):
        stop = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES)))
        a, b = max(first - 1, 0), min(stop, len(starts) - 1)
        part = block.data[starts[a] : ends[b]]
        x, _, length = line_features(Block(0, part, np.array([0, len(part)])))
        yield x[first - a : stop - a], length[first - a : stop - a]
        first = stop


def _judged_lines(block: Block, field: line_field.LineField) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How much every line speaks for good, the text it lies in, and its length."""
    if len(block.bounds) == 2 and len(block.data) > BLOCK_BYTES:
        potential, length = (np.concatenate(x) for x in zip(*((field.potential(x), n) for x, n in long_text_features(block)), strict=True))
        return potential, np.zeros(len(length), np.int64), length
    x, texts, length = line_features(block)
    return field.potential(x), texts, length


def fit_line_field(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> line_field.LineField | None:
    """A field learned from documents labelled as a whole; None if the labels do not hold both kinds."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", limit).select("text", "label")

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                x, texts, _ = line_features(block)
                per_text = np.bincount(texts, minlength=len(block.bounds) - 1)
                ends = pa.array(np.concatenate(([0], np.cumsum(per_text))) * x.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(block.first, len(per_text)), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], names=["label", "x"])

    rows = sample.mapInArrow(mapped, "label int, x array<double>").toPandas()
    if rows["label"].nunique() < 2:
        return None
    width = 3 * len(FEATURES)
    x = np.concatenate(rows["x"].to_numpy()).reshape(-1, width)
    lengths = rows["x"].map(len).to_numpy() // width
    return line_field.fit(x, np.repeat(np.arange(len(rows)), lengths), np.repeat(rows["label"].to_numpy(), lengths))


def score_quality(docs: DataFrame, field: line_field.LineField | None, text_col: str = "text") -> DataFrame:
    """All columns but the text, with ``score``: the share of the text's length that lies in good lines.

    Each line counts by its length times the probability that it is good.  An empty or null text is
    one empty line.  Without a field every score is 0.5.
    """
    kept = docs.select(F.col(text_col).cast("string").alias("_text"), *(c for c in docs.columns if c not in (text_col, "score")))
    names = [*kept.columns[1:], "score"]
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                n = len(block.bounds) - 1
                score = np.full(n, 0.5)
                if shared.value:
                    potential, texts, length = _judged_lines(block, shared.value)
                    weight = length + 1e-6
                    score = np.bincount(texts, weight * shared.value.marginals(potential, texts), n) / np.bincount(texts, weight, n)
                yield pa.RecordBatch.from_arrays([*(c.slice(block.first, n) for c in batch.columns[1:]), pa.array(np.clip(score, 0, 1))], names=names)

    return kept.mapInArrow(mapped, kept.drop("_text").schema.add("score", "double"))
