"""Removing long word passages that occur anywhere else, found with compressed text indexes.

Every window of ``WINDOW_WORDS`` words is sent to the index shard of its anchor, the smallest hash of
the ``ANCHOR_WORDS``-word runs in it, so all places where a window occurs meet in one shard.
Neighbouring windows that have their anchor at the same place travel as one stretch of text.  Each shard builds
a compressed index of its stretches and streams them through it by backward search; what the index
holds twice is repeated.  Anchors seen once cannot belong to a repeat and are dropped beforehand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.fm_index import BARRIER, WordIndex, repeated_spans
from herdlake.llm.hash_filter import build_filter, passes
from herdlake.llm.textarrays import Block, blocks, covered, span_hashes, split_words, window_hashes, word_hashes
from herdlake.session import ensure_checkpoint_dir

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: Windows of an anchor with more stretches than this are dealt out one by one, by their own words.
BUSY_ANCHOR = 5_000
#: Words in the index of a shard, about.
SHARD_WORDS = 1_000_000


def _stretches(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """First word, number of windows and anchor of each stretch in the block, with the block's words."""
    words = split_words(block)
    hashes = word_hashes(block, words)
    first, _ = window_hashes(hashes, words.row, window)
    if not len(first):
        return first, first, np.zeros(0, np.uint64), (words, hashes)
    at = np.arange(len(hashes) - ANCHOR_WORDS + 1)
    grams = span_hashes(hashes, at, at + ANCHOR_WORDS)
    least, place, width, spread = grams, at, 1, window - ANCHOR_WORDS + 1
    while 2 * width <= spread:
        least, place = _smaller(least[:-width], place[:-width], least[width:], place[width:])
        width *= 2
    late = first + spread - width
    anchor, place = _smaller(least[first], place[first], least[late], place[late])
    begin = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return first[begin], np.diff(np.append(begin, len(first))), anchor[begin], (words, hashes)


def _smaller(a: np.ndarray, a_at: np.ndarray, b: np.ndarray, b_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smaller of each two hashes and its place; of equal ones the first."""
    later = b < a
    return np.where(later, b, a), np.where(later, b_at, a_at)


def _candidates(block: Block, window: int, repeated: np.ndarray, busy: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last word, route and content hash of each stretch whose anchor may be repeated; and the words."""
    first, count, anchor, (words, hashes) = _stretches(block, window)
    keep = passes(repeated, anchor)
    first, count, anchor = first[keep], count[keep], anchor[keep]
    split = passes(busy, anchor)
    singles = np.repeat(first[split], count[split]) + np.arange(count[split].sum()) - np.repeat(np.cumsum(count[split]) - count[split], count[split])
    first, last = np.concatenate((first[~split], singles)), np.concatenate(((first + count)[~split], singles + 1)) + window - 1
    content = span_hashes(hashes, first, last)
    route = np.concatenate((anchor[~split], content[len(first) - len(singles) :]))
    return first, last, route, content, words


def _anchors(texts: DataFrame, window: int) -> DataFrame:
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                anchors, n = np.unique(_stretches(block, window)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n, pa.int64())], names=["anchor", "n"])

    return texts.select("text").mapInArrow(mapped, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")


def _index_shard(batches: Iterator[pa.RecordBatch], window: int) -> pa.Table:
    """For each distinct stretch of a shard: where in it repeated passages begin and end."""
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    hashed = table.column("content").to_numpy()
    order = np.argsort(hashed, kind="stable")
    nth = np.arange(len(order)) - np.searchsorted(hashed[order], hashed[order])
    chosen = order[nth < 2]  # a third copy would tell no more than the second
    texts = table.column("words").take(pa.array(chosen)).combine_chunks()
    parts, rows, seen = [], [], 0
    for block in blocks(texts):
        words = split_words(block)
        parts.append(word_hashes(block, words))
        rows.append(words.row + seen)
        seen += len(block.bounds) - 1
    row = np.concatenate(rows)
    _, symbols, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    common = counts > 1
    symbols = np.where(common, np.cumsum(common), BARRIER)[symbols]
    lengths = np.bincount(row, minlength=len(chosen))
    text = np.full(len(row) + len(chosen), BARRIER)
    text[np.arange(len(row)) + row] = symbols
    end = np.cumsum(lengths + 1) - 1
    start = end - lengths
    sought = nth[nth < 2] == 0
    index = WordIndex(text, 2 * window)
    which, a, b = repeated_spans(index, text, start[sought], end[sought], window)
    origin = start[sought][which]
    return pa.table([pa.array(hashed[chosen][sought][which], pa.int64()), pa.array(a - origin, pa.int32()), pa.array(b - origin, pa.int32())], names=["content", "from", "to"])


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``key`` and ``spans`` (first and last word, the latter exclusive) of each text with repeats.

    ``docs`` has a ``key`` for each text, equal for equal rows only, and a ``text``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    anchors = _anchors(docs, window).checkpoint()
    stretches = anchors.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = 1 + stretches * (window + 15) // SHARD_WORDS
    shared = context.broadcast((build_filter(anchors, "anchor"), build_filter(anchors.where(F.col("n") > BUSY_ANCHOR), "anchor")))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies: dict[int, int] = {}
        for batch in batches:
            for block in blocks(batch.column(0)):
                first, last, route, content, words = _candidates(block, window, *shared.value)
                fresh = []
                for i, c in enumerate(content.tolist()):
                    if (n := copies.get(c, 0)) < 2:
                        copies[c] = n + 1
                        fresh.append(i)
                fresh = np.array(fresh, np.int64)
                raw = block.data.tobytes()
                spans = zip(words.start[first[fresh]].tolist(), words.end[last[fresh] - 1].tolist())
                yield pa.RecordBatch.from_arrays([
                    pa.array((route[fresh] % np.uint64(shards)).astype(np.int64)), pa.array(content[fresh].view(np.int64)), pa.array([raw[a:b] for a, b in spans], pa.binary())],
                    names=["shard", "content", "words"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                first, _, _, content, words = _candidates(block, window, *shared.value)
                row = words.row[first]
                before = np.searchsorted(words.row, row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(block.first).take(pa.array(row)), pa.array(first - before, pa.int32()), pa.array(content.view(np.int64))], names=["key", "at", "content"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _index_shard(batches, window).to_batches()

    found = docs.select("text").mapInArrow(sent, "shard long, content long, words binary").groupBy("shard").applyInArrow(searched, "content long, from int, to int")
    places = docs.select("text", "key").mapInArrow(placed, f"key {docs.schema['key'].dataType.simpleString()}, at int, content long")
    spans = places.join(found, "content").select("key", (F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to")).alias("to"))
    return spans.groupBy("key").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``id``, ``n_words``, ``n_removed``, ``kept`` (the other words, joined by spaces) and its ``kept_sha256``.

    A word goes if a window of ``window`` words around it occurs at another place, in the same text or
    another.  All copies go, the first as well.  A null text has no words; two equal rows repeat each other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("key", F.struct(F.xxhash64("id", "text"), F.hash("id", "text")).cast("struct<a:long,b:int>"))
    texts = texts.withColumn("key", F.concat(F.hex("key.a"), F.hex("key.b")))
    joined = texts.join(repeated_passages(texts.select("key", "text"), window), "key", "left").select("text", F.col("spans.from").alias("from"), F.col("spans.to").alias("to"), "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begin, end in zip(*(batch.column(i) for i in range(3)), strict=True):
                words = (text.as_py() or "").encode().split()
                kept = words
                if begin.is_valid:
                    begin, end = begin.values.to_numpy(), end.values.to_numpy()
                    gone = covered(len(words), begin, end - begin)
                    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                joined = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), joined.decode(), hashlib.sha256(joined).hexdigest()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(3), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True))],
                                             names=["id", "n_words", "n_removed", "kept", "kept_sha256"])

    return joined.mapInArrow(cut, f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, kept string, kept_sha256 string")
