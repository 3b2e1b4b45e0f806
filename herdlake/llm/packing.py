"""Packing tokenised documents into training sequences of fixed length by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.textarrays import blocks
from herdlake.llm.wordwise import ByteLevelEncoder
from herdlake.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces packed together; more groups, not larger ones, take in more documents.
GROUP_PIECES = 50_000
#: Strings that the vocabulary reads as one token of their own, and its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@cache
def _encoder(ranks_path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(ranks_path, SPECIAL_TOKENS)


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens and a closing ``END_ID``, as pieces of at most ``capacity`` tokens.

    Only a document longer than ``capacity`` is cut, and only its first piece is then shorter.
    A null text is an empty one: a single piece that holds the closing id.
    """
    names = ["id", "piece", "start", "length", "ids_crc32"]
    closing = np.array([END_ID], "<u4").tobytes()

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks_path)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, bounds = encode(block)
                rows = []
                for at, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                    own = ids[a:b].astype("<u4").tobytes() + closing
                    first = (b - a) % capacity + 1
                    cuts = [0, *range(first, b - a + 2, capacity)]
                    rows += [(at, piece, c, d - c, zlib.crc32(own[4 * c : 4 * d])) for piece, (c, d) in enumerate(zip(cuts, cuts[1:]))]
                at, *values = zip(*rows, strict=True)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first).take(pa.array(at, pa.int64())),
                                                  *(pa.array(v, k) for v, k in zip(values, kinds, strict=True))], names=names)

    picked = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    return picked.mapInArrow(mapped, f"id {picked.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece; longest pieces are placed first.

    With n(g) open bins of gap g, a piece goes where the sum of n(g) squared becomes smallest, and
    among equals into the tightest gap.  A full bin no longer counts; a new one is opened only when
    no open bin has room.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts, by_gap, used = np.zeros(capacity + 1, np.int64), defaultdict(list), 0
    for piece in np.argsort(-lengths, kind="stable"):
        size = int(lengths[piece])
        gaps = counts[size:capacity]
        change = np.where(gaps > 0, 2 * (counts[: capacity - size] - gaps + 1), np.iinfo(np.int64).max)
        if len(change) and gaps[0]:
            change[0] -= 1
        best = int(change.argmin()) if len(change) else 0
        rest = capacity - size
        if len(change) and gaps[best]:
            gap = size + best
            bins[piece], offsets[piece] = by_gap[gap].pop(), capacity - gap
            counts[gap] -= 1
            rest = best
        else:
            bins[piece], used = used, used + 1
        if rest:
            by_gap[rest].append(bins[piece])
            counts[rest] += 1
    return bins, offsets


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document with the ``sequence_id`` and ``offset`` where each is placed.

    Pieces are dealt at random to groups of about ``GROUP_PIECES``, each packed by one task; a
    group leaves a few sequences partly empty, whatever the number of groups.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, ranks_path, capacity, id_col, text_col).checkpoint()
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    names = [*pieces.columns, "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        bins, offsets = sum_of_squares_packing(table.column("length").to_numpy(), capacity)
        sequence = (table.column("group").to_numpy() << 32) + bins
        columns = [*(table.column(c) for c in names[:-2]), pa.array(sequence, pa.int64()), pa.array(offsets, pa.int64())]
        yield from pa.table(columns, names=names).to_batches()

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(packed, pieces.schema.add("sequence_id", "long").add("offset", "long"))
