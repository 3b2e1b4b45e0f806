"""Spelling variants: words of a corpus that are one letter away from another one.

The words' letters are held as bits: for every position and letter, a row of bits says which words
have that letter there.  One pass over the letters of a searched word then keeps, for all words at
once, those equal so far and those with one letter replaced, added or left out so far.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.session import ensure_checkpoint_dir

SHORTEST_WORD = 7
LEAST_OCCURRENCES = 2
#: How many times as frequent as a word its form must be.
FORM_RATIO = 10
#: Rows of one shard of the vocabulary; in a larger one, the searched words are dealt to several tasks.
SHARD_ROWS = 1 << 14
#: Bits, in units of 64, that one step handles at a time.
STEP_UNITS = 1 << 17


def letter_runs(text: Column) -> Column:
    """The longest runs of ASCII and Latin-1 letters in a text, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, string.ascii_uppercase, string.ascii_lowercase))


def count_words(words: DataFrame, word_col: str = "word", shortest: int = SHORTEST_WORD, least: int = LEAST_OCCURRENCES) -> DataFrame:
    """The vocabulary of a table of word occurrences: ``word`` and its number ``n``, without short and rare ones."""
    long_enough = words.select(F.col(word_col).alias("word")).where(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of letter numbers from 1, padded with 0, and their lengths."""
    text = words.to_pylist()
    size = np.array([len(w) for w in text])
    points = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32)
    _, numbers = np.unique(points, return_inverse=True)
    out = np.zeros((len(text), size.max() + 1), np.int32)
    out[np.arange(out.shape[1]) < size[:, None]] = numbers + 1
    return out, size


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit units."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def one_letter_apart(letters: np.ndarray, size: np.ndarray, searched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a ``searched`` row and another row that differ by one letter replaced, added or left out."""
    has = np.zeros((letters.shape[1], letters.max() + 1, -(-len(letters) // 64)), np.uint64)
    for place in range(letters.shape[1]):
        has[place] = _packed(letters[:, place] == np.arange(has.shape[1])[:, None])
    found = []
    for length in np.unique(size[searched]):
        same_size, longer_size, shorter_size = (_packed(size == length + d) for d in (0, 1, -1))
        rows = searched[size[searched] == length]
        step = max(1, STEP_UNITS // has.shape[2])
        for some in np.split(rows, range(step, len(rows), step)):
            equal = np.full((len(some), has.shape[2]), ~np.uint64(0))
            replaced, added, left_out = (np.zeros_like(equal) for _ in range(3))
            for place in range(length):
                letter = letters[some, place]
                here = has[place][letter]
                replaced = replaced & here | equal & ~here
                added = (added | equal) & has[place + 1][letter]
                left_out = (left_out & has[place - 1][letter] if place else left_out) | equal
                equal &= here
            near = replaced & same_size | (added | equal) & longer_size | left_out & shorter_size
            row, unit = np.nonzero(near)
            hit, bit = np.nonzero(np.unpackbits(near[row, unit][:, None].view(np.uint8), axis=1, bitorder="little"))
            found.append((some[row[hit]], unit[hit] * 64 + bit))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _sharded(vocabulary: DataFrame) -> DataFrame:
    """Deal words to shards in which any two that are one letter apart meet exactly once.

    With m letters in the shorter of the two, either their first or their last m/2 letters are equal.
    So each word goes by both halves, once as a shorter and once as a longer word.  ``asks`` marks the rows
    searched for in a shard: where very many words share a half, each task searches all of them for some.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    sides = F.array(F.struct(F.lit(False).alias("is_end"), F.left("word", half).alias("half")), F.struct(F.lit(True).alias("is_end"), F.right("word", half).alias("half")))
    keyed = vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")).where("size > 0")
    keyed = keyed.select("word", "n", "size", F.inline(sides))
    slots = max(1, keyed.count() // SHARD_ROWS)
    slot = F.pmod(F.xxhash64("is_end", "half"), F.lit(slots)).alias("slot")
    keyed = keyed.select("word", "n", "size", "is_end", slot)
    shares = F.ceil(F.col("rows") / SHARD_ROWS).cast("int")
    sizes = keyed.groupBy("size", "is_end", "slot").agg(F.count("*").alias("rows"))
    dealt = keyed.join(sizes.select("size", "is_end", "slot", shares.alias("shares")), ["size", "is_end", "slot"])
    dealt = dealt.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    return dealt.withColumn("asks", F.pmod(F.xxhash64("word"), F.col("shares")) == F.col("share")).drop("shares")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ``word`` of a vocabulary (``word``, ``n``) with each ``near`` one and its ``near_n``."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        words, n = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        shorter, at_end = table.column("size")[0].as_py(), table.column("is_end")[0].as_py()
        letters, size = _letters(words)
        a, b = one_letter_apart(letters, size, np.flatnonzero(table.column("asks").to_numpy()))
        half = shorter // 2
        begins_alike = (letters[a, :half] == letters[b, :half]).all(axis=1)
        last = np.arange(half)
        ends_alike = (letters[a[:, None], size[a, None] - half + last] == letters[b[:, None], size[b, None] - half + last]).all(axis=1)
        keep = (np.minimum(size[a], size[b]) == shorter) & (ends_alike & ~begins_alike if at_end else begins_alike)
        yield pa.RecordBatch.from_arrays([words.take(pa.array(a[keep])), words.take(pa.array(b[keep])), n.take(pa.array(b[keep]))], names=["word", "near", "near_n"])

    return _sharded(vocabulary).groupBy("size", "is_end", "slot", "share").applyInArrow(searched, "word string, near string, near_n long")


def group_variants(vocabulary: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Lead every word of a vocabulary (``word``, ``n``) to the form it is a variant of.

    Returns ``word``, ``n``, ``n_near`` (words one letter away), ``form`` with its ``form_n``, and ``root``.  The form is
    the most frequent near word, the first in code-point order among equals, if it is at least ``ratio``
    times as frequent; else null.  The root is where following forms ends, the word itself without one.
    Words must be distinct and not null.
    """
    ensure_checkpoint_dir(vocabulary.sparkSession)
    vocabulary = vocabulary.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = F.col("best.form_n") >= ratio * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, F.col("best.form_n")).alias("form_n")).checkpoint()
    return found.join(_roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame) -> DataFrame:
    """``root`` of every word with a form; each round doubles the steps taken, and frequencies bound the steps."""
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = stepped.drop("next")
        if stepped.where("next IS NOT NULL").isEmpty():
            return roots
