"""Finding benchmark passages inside training documents by winnowed fingerprints.

Texts are reduced to words and every run of ``K_GRAM`` words is hashed.  Of the runs in each window,
winnowing selects the one with the smallest hash, so two texts that share a whole window have selected
the same run in it.  Selected runs of documents and benchmark are joined, and every match is extended
word by word to both sides; what reaches the length of a window is a hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.llm.hash_filter import build_filter, passes
from herdlake.llm.textarrays import LOWER, Block, blocks, span_hashes, split_words, window_hashes, word_hashes
from herdlake.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
K_GRAM = 5

#: Letters, digits and every byte of a non-ASCII character.
WORD_BYTE = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])

#: Words on either side of a selected run by which a hit can be longer within one window.
REACH = WINDOW_WORDS - K_GRAM
#: Stand for words before the first and after the last one of a text; never equal between a document and an item.
OUTSIDE_DOCUMENT, OUTSIDE_ITEM = 0, 1

TEXT_SCHEMA = "start array<int>, fingerprint array<long>, around array<long>, short_start array<int>, short_length array<int>, short_hash array<long>"


def winnow(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the runs that are the smallest, the first among equals, in some window of one text."""
    first, _ = window_hashes(hashes, rows, WINDOW_WORDS)
    if not len(first):
        return first, np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - K_GRAM + 1)
    grams = span_hashes(hashes, at, at + K_GRAM)
    least, place = grams[first], first.copy()
    for shift in range(1, REACH + 1):
        smaller = grams[first + shift] < least
        least, place = np.where(smaller, grams[first + shift], least), np.where(smaller, first + shift, place)
    place = np.unique(place)
    return place, grams[place]


def _around(hashes: np.ndarray, rows: np.ndarray, place: np.ndarray, outside: int) -> np.ndarray:
    """Per selected run, the words before it, nearest first, and those after it; ``outside`` beyond the text's ends."""
    steps = np.concatenate((-np.arange(1, REACH + 1), np.arange(K_GRAM, WINDOW_WORDS)))
    at = place[:, None] + steps
    known = np.clip(at, 0, max(len(hashes) - 1, 0))
    inside = (at == known) & (rows[known] == rows[place][:, None])
    return np.where(inside, hashes[known], np.uint64(outside))


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    lowered = block._replace(data=LOWER[block.data])
    words = split_words(lowered, WORD_BYTE)
    return word_hashes(lowered, words), words.row


def _lists(values: list[np.ndarray], counts: np.ndarray, kinds: list[pa.DataType]) -> list[pa.Array]:
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    return [pa.ListArray.from_arrays(offsets, pa.array(v.view(np.int64) if v.dtype == np.uint64 else v, k)) for v, k in zip(values, kinds, strict=True)]


def fingerprinted(docs: DataFrame, short_lengths: list[int], known: tuple[np.ndarray, np.ndarray] | None, id_col: str, text_col: str) -> DataFrame:
    """One row per text: ``id``, ``n_words``, its selected runs and what may be a short item.

    Of a benchmark (``known`` is None), all selected runs are kept, and a text shorter than a window as a
    whole.  Of documents, only runs and spans of ``short_lengths`` words whose hashes pass the filters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                n = len(block.bounds) - 1
                hashes, rows = _words(block)
                n_words = np.bincount(rows, minlength=n)
                before = np.concatenate(([0], np.cumsum(n_words)))
                place, prints = winnow(hashes, rows)
                if filters:
                    keep = passes(filters[0], prints)
                    place, prints = place[keep], prints[keep]
                around = _around(hashes, rows, place, OUTSIDE_DOCUMENT if filters else OUTSIDE_ITEM)
                shorts = []
                for length in short_lengths:
                    first, whole = window_hashes(hashes, rows, length)
                    keep = passes(filters[1], whole) if filters else n_words[rows[first]] == length
                    shorts.append((first[keep], np.full(keep.sum(), length), whole[keep]))
                first, length, whole = (np.concatenate(x) for x in zip(*shorts, strict=True)) if shorts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
                order = np.argsort(rows[first], kind="stable")
                first, length, whole = first[order], length[order], whole[order]
                runs, spans = np.bincount(rows[place], minlength=n), np.bincount(rows[first], minlength=n)
                lists = [*_lists([place - before[rows[place]], prints], runs, kinds[:2]), *_lists([around.ravel()], 2 * REACH * runs, kinds[2:3]),
                         *_lists([first - before[rows[first]], length, whole], spans, kinds[3:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, n), pa.array(n_words, pa.int64()), *lists], names=columns)

    columns = ["id", "n_words", "start", "fingerprint", "around", "short_start", "short_length", "short_hash"]
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(mapped, f"id {picked.schema['id'].dataType.simpleString()}, n_words long, {TEXT_SCHEMA}")


def _runs(texts: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per selected run, with the words ``before`` and ``after`` it."""
    runs = texts.select(*keep, "around", F.posexplode(F.arrays_zip("start", "fingerprint")).alias("at", "run"))
    side = lambda half: F.slice("around", F.col("at") * (2 * REACH) + half * REACH + 1, F.lit(REACH))
    names = [c for c in runs.columns if c not in ("around", "at", "run")]
    return runs.select(*names, "run.start", "run.fingerprint", side(0).alias("before"), side(1).alias("after"))


def _equal_words(side: str) -> Column:
    """How far the words on one side of a run are equal."""
    first_other = F.array_position(F.zip_with(f"a.{side}", f"b.{side}", lambda x, y: x == y), False)
    return F.when(first_other == 0, REACH).otherwise(first_other - 1).cast("int")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: ``id``, ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items``.

    A benchmark item's windows are its runs of ten words, or its whole text if that is shorter.
    Null or empty texts have no words and hit nothing; an item without words has no window, a null
    item id counts words but is not listed.  Repeated document rows each keep a row of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = fingerprinted(benchmark, [*range(1, WINDOW_WORDS)], None, item_col, item_text_col).withColumn("item", F.col("id").cast("string")).checkpoint()
    sought = _runs(items, "item").drop("start").distinct().checkpoint()
    short = items.select("item", F.inline(F.arrays_zip("short_length", "short_hash"))).distinct().checkpoint()
    lengths = sorted(r.short_length for r in short.select("short_length").distinct().collect())
    texts = fingerprinted(docs, lengths, (build_filter(sought, "fingerprint"), build_filter(short, "short_hash")), id_col, text_col)
    texts = texts.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    met = _runs(texts.where(F.size("start") > 0), "row").alias("a").join(sought.alias("b"), "fingerprint")
    hits = met.select("row", "item", "a.start", _equal_words("before").alias("back"), _equal_words("after").alias("ahead"))
    hits = hits.select("row", "item", (F.col("start") - F.col("back")).alias("start"), (K_GRAM + F.col("back") + F.col("ahead")).alias("length")).where(F.col("length") >= WINDOW_WORDS)
    spans = texts.where(F.size("short_start") > 0).select("row", F.inline(F.arrays_zip("short_start", "short_length", "short_hash")))
    hits = hits.unionByName(spans.join(short, ["short_length", "short_hash"]).select("row", "item", F.col("short_start").alias("start"), F.col("short_length").alias("length")))
    hits = hits.groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    found = hits.select("row", _union_length("spans").alias("n_hit"), "items")
    return texts.join(found, "row", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _union_length(spans: str) -> Column:
    """How many positions a set of (start, length) spans covers."""
    def add(state: Column, span: Column) -> Column:
        end = (span["start"] + span["length"]).cast("long")
        return F.struct((state["n"] + F.greatest(F.lit(0).cast("long"), end - F.greatest(state["end"], span["start"].cast("long")))).alias("n"), F.greatest(state["end"], end).alias("end"))

    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(spans), zero, add, lambda s: s["n"])
