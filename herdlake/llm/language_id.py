"""Language of whole texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.textarrays import Block, blocks
from herdlake.llm.textstats import BEGINS_CHAR

ORDERS = (1, 2, 3)
BUCKET_BITS = 15
#: The bucket of n-grams that would reach into the next text; it has no weight.
NO_GRAM = 1 << BUCKET_BITS
SMOOTHING = 0.5
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Log probabilities by bucket (rows) and language (columns), and each language's prior."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


@cache
def _lower_case() -> np.ndarray:
    lowered = (chr(c).lower() for c in range(1 << 16))
    return np.array([ord(low) if len(low) == 1 else c for c, low in enumerate(lowered)], np.uint32)


def gram_buckets(block: Block) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order, the bucket of the n-gram beginning at each character; and the texts' bounds in characters."""
    chars = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum(BEGINS_CHAR[block.data])))[block.bounds]
    chars = np.where(chars < 1 << 16, _lower_case()[np.minimum(chars, (1 << 16) - 1)], chars)
    found, key = [], np.zeros(len(chars), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        key = key * np.uint32(0x01000193)
        key[: len(chars) - order + 1] += chars[order - 1 :] + np.uint32(order)
        if order in ORDERS:
            spread = (key ^ (key >> np.uint32(15))) * np.uint32(0x9E3779B1)
            bucket = (spread >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
            for back in range(1, order):
                bucket[bounds[1:][bounds[1:] - back >= bounds[:-1]] - back] = NO_GRAM
            found.append(bucket)
    return found, bounds


#: Languages that a model may tell apart; its size grows with them.
MOST_LANGUAGES = 500


def _gram_counts(docs: DataFrame) -> DataFrame:
    """Per task and language: how often each bucket occurs; bucket -1 counts texts."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for block in blocks(batch.column(0)):
                grams, bounds = gram_buckets(block)
                own = codes[block.first : block.first + len(bounds) - 1]
                at = np.repeat(own, np.diff(bounds)) * (NO_GRAM + 1)
                counts = sum(np.bincount(at + g, minlength=len(names) * (NO_GRAM + 1)) for g in grams).reshape(len(names), -1)
                counts[:, NO_GRAM] = np.bincount(own, minlength=len(names))
                for name, row in zip(names, counts, strict=True):
                    total[name] = total.get(name, 0) + row
        for name, row in total.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used, pa.int32()), pa.array(row[used], pa.int64())], names=["lang", "bucket", "n"])

    return docs.mapInArrow(mapped, "lang string, bucket int, n long")


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every text with a language; the counts are summed by Spark, one row per bucket and language."""
    texts = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = _gram_counts(texts.select(F.make_valid_utf8(text_col).alias("text"), F.col(lang_col).alias("lang"))).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{len(languages)} languages are more than a task's table of weights may hold ({MOST_LANGUAGES})")
    table = np.zeros((NO_GRAM + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    n_texts, grams = table[NO_GRAM].copy(), table[:NO_GRAM] + SMOOTHING
    table[:NO_GRAM] = np.log(grams / grams.sum(axis=0))
    table[NO_GRAM] = 0
    return LanguageModel(languages, table.astype(np.float32), np.log(n_texts / max(n_texts.sum(), 1)))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns but the text, with ``lang_pred`` and its posterior probability ``score``.

    A null text, one without a letter, and any text if no language was learned is ``und`` with score 0.
    """
    kept = docs.select(F.make_valid_utf8(text_col).alias("_text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"), *(c for c in docs.columns if c not in (text_col, "lang_pred", "score")))
    names = [*kept.columns[2:], "lang_pred", "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, prior = shared.value
        labels = np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            letters = batch.column(1).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(0)):
                n = len(block.bounds) - 1
                usable = letters[block.first : block.first + n] & bool(languages)
                best, share = np.full(n, len(languages)), np.zeros(n)
                if usable.any():
                    grams, bounds = gram_buckets(block)
                    full = np.flatnonzero(np.diff(bounds))
                    score = np.tile(prior, (n, 1))
                    for g in grams:
                        score[full] += np.add.reduceat(weights[g], bounds[full], axis=0, dtype=np.float64)
                    odds = np.exp(score - score.max(axis=1, keepdims=True))
                    best[usable] = score.argmax(axis=1)[usable]
                    share[usable] = (odds.max(axis=1) / odds.sum(axis=1))[usable]
                others = [c.slice(block.first, n) for c in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays([*others, pa.array(labels[best], pa.string()), pa.array(share)], names=names)

    return kept.mapInArrow(mapped, kept.drop("_text", "_letters").schema.add("lang_pred", "string").add("score", "double"))
