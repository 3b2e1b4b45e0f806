"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Links are found through an inverted index over the eight byte positions of a fingerprint.
Fingerprints that differ in at most three bits agree in at least five bytes, and fourteen sets of
four positions suffice for every such pair to share the bytes of a whole set.  Fingerprints are
posted under the bytes of each set, pairs within a posting list are counted by the bytes they
share, those with fewer than five are dropped, and the rest are compared bit by bit.  A list that
a great many near copies fill is first split by further bytes, then by parts of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.components import connected_components
from herdlake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
MAX_BITS = 3
MIN_BYTES = 8 - MAX_BITS
#: Posting lists are split until they are no longer than this.
PAIRWISE_LIST = 1000
#: Pairs that are compared at once.
PAIRS_AT_ONCE = 1 << 21


def _position_sets() -> list[tuple[int, ...]]:
    """Fourteen sets of four byte positions: any three positions lie wholly outside one of them."""
    parity = [(p, *(p >> i & 1 for i in range(3))) for p in range(8)]
    planes = [{p for p, *bits in parity if sum(b for b, used in zip(bits, mask) if used) % 2 == odd}
              for mask in ((1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (1, 0, 1), (0, 1, 1), (1, 1, 1)) for odd in (0, 1)]
    return [tuple(sorted(x)) for x in planes]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


POSITION_MASKS = [sum(0xFF << 8 * p for p in positions) for positions in _position_sets()]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = SHINGLE_SEED) -> int:
    """The signed 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and signed 64-bit ``fp`` of every row; a null text has no words, so its fp is zero."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["id", "fp"])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(mapped, f"id {picked.schema['id'].dataType.simpleString()}, fp long")


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, pairwise_list: int = PAIRWISE_LIST) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints within ``max_bits`` (3 at most), which join all that are so near.

    A posting list longer than ``pairwise_list`` is split: its fingerprints are posted again under
    each quarter of the bits that the list leaves free.  Two that differ in three bits agree in one
    of four quarters, so no pair is lost, and lists end up short because their fingerprints are
    distinct.  Of the near pairs in a list only as many are given as it takes to join them, so the
    links grow with the length of the lists rather than its square.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    ensure_checkpoint_dir(fps.sparkSession)
    longest = max(pairwise_list, 1 << MAX_BITS)
    masks, links = POSITION_MASKS, []
    posted = fps.select("fp").distinct().withColumn("mask", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))))
    while True:
        posted = posted.withColumn("bits", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = posted.groupBy("mask", "bits").count().where("count > 1")
        listed = posted.join(sizes, ["mask", "bits"]).checkpoint()
        links.append(_links_in_lists(listed.where(F.col("count") <= longest), max_bits))
        long = listed.where(F.col("count") > longest)
        if long.isEmpty():
            return reduce(DataFrame.unionByName, links).distinct()
        parts = [(m, part) for m in masks for part in _quarters(m)]
        masks = sorted({part for _, part in parts})
        splits = fps.sparkSession.createDataFrame([(_signed(m), _signed(part)) for m, part in parts], "mask long, part long")
        # Four rows for each mask, some thousands at most.
        posted = long.join(F.broadcast(splits), "mask").select("fp", F.col("part").alias("mask")).distinct()


def _quarters(mask: int) -> list[int]:
    """``mask`` with each quarter of the bits that it leaves free: whole bytes of four, parts of fewer."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    return [mask | sum(free[start:end]) for start, end in pairwise(len(free) * i // 4 for i in range(5))]


def _links_in_lists(listed: DataFrame, max_bits: int) -> DataFrame:
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            lengths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            for length in np.unique(lengths):
                alike, step = starts[lengths == length], max(1, PAIRS_AT_ONCE // int(length) ** 2)
                for at in range(0, len(alike), step):
                    block = values[alike[at : at + step, None] + np.arange(length)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in spanning_links(block, max_bits)], names=["a", "b"])

    return listed.groupBy("mask", "bits").agg(F.collect_list("fp").alias("fps")).select("fps").mapInArrow(mapped, "a long, b long")


def spanning_links(lists: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of each row of ``lists``, one for every fingerprint but the first of a group.

    Counts the byte positions in which each pair agrees, keeps pairs with enough of them and checks their bits.
    """
    lists = np.sort(lists, axis=1)
    shared = np.zeros((*lists.shape, lists.shape[1]), np.uint8)
    for place in np.moveaxis(lists.view(np.uint8).reshape(*lists.shape, 8), 2, 0):
        shared += place[:, :, None] == place[:, None, :]
    differ = (lists[:, :, None] ^ lists[:, None, :]).view(np.uint64)
    near = (shared >= MIN_BYTES) & (np.bitwise_count(differ) <= max_bits)
    group = np.tile(np.arange(lists.shape[1], dtype=np.int32), (len(lists), 1))
    link = group.copy()
    while True:
        # Whoever hears of a smaller group joins it through the neighbour that told of it.
        heard = np.where(near, group[:, None, :], lists.shape[1])
        teller = heard.argmin(axis=2)
        least = np.take_along_axis(group, teller, axis=1)
        moved = least < group
        if not moved.any():
            break
        group, link = least, np.where(moved, teller, link)
    other = np.take_along_axis(lists, link, axis=1)
    return lists[other != lists], other[other != lists]


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``id``, ``fp`` and ``component``: the smallest id that near-duplicate links reach.

    Equal fingerprints are one node of the graph, so thousands of copies cost no more than one.
    Rows without words share fingerprint zero and are linked like any others; a null id keeps its
    row and takes the component of its fingerprint.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fps = fingerprints(docs, id_col, text_col).checkpoint()
    groups = connected_components(near_links(fps, max_bits))
    nodes = fps.groupBy("fp").agg(F.min("id").alias("least")).join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "fp"))
    ids = nodes.groupBy("component").agg(F.min("least").alias("smallest"))
    return fps.join(nodes.join(ids, "component").select("fp", "smallest"), "fp").select("id", "fp", F.col("smallest").alias("component"))
