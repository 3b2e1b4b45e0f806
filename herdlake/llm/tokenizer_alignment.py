"""Aligning the tokens that two tokenizers cut the same texts into.

Wherever a token of A and one of B end at the same byte, both tokenizers have read the same text, so
these common ends cut the two token sequences into groups that spell the same bytes.  Finding them is a
merge of two sorted lists of ends.  It is divided by diagonals of the merge path into pieces of equal
work, which numpy then merges in lockstep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.textarrays import Block, blocks, row_sums
from herdlake.llm.wordwise import ByteLevelEncoder, PieceEncoder, WordwiseEncoder

#: Steps of the merge in one piece.
PIECE_STEPS = 64
#: Counts of linked ids that a task gathers before it adds up equal ones.
HELD_COUNTS = 1 << 21


def common_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places in two strictly rising arrays of the values that both hold, in order.

    A diagonal of the merge path joins all ways to have taken a given number of values from both
    arrays; a binary search on it finds how many of them come from ``a``.  So every piece knows where
    it begins without merging what lies before it, and all take one step at a time together.  A value
    of ``a`` goes before its equal in ``b``; where a border of pieces parts the two, the second piece
    looks back at the last value of the first.
    """
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.arange(0, len(a) + len(b), steps)
    low, high = np.maximum(0, begin - len(b)), np.minimum(begin, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(begin - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    i, j = low, begin - low
    beyond = max(a[-1], b[-1]) + 1
    a_next, b_next, a_last = np.append(a, [beyond, beyond]), np.append(b, [beyond + 1, beyond + 1]), np.concatenate(([-1], a, [beyond]))
    met, at_a, at_b = (np.zeros((len(begin), steps), kind) for kind in (bool, np.int64, np.int64))
    for step in range(steps):
        x, y = a_next[i], b_next[j]
        from_a = x <= y
        met[:, step] = a_last[i] == y
        at_a[:, step], at_b[:, step] = i - 1, j
        i, j = np.minimum(i + from_a, len(a)), np.minimum(j + ~from_a, len(b))
    return at_a[met], at_b[met]


class Aligned(NamedTuple):
    """The tokens of a block's texts by both tokenizers, and where they end together.

    Bounds give each text's share of the arrays; texts that either tokenizer does not reproduce have no tokens.
    """

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def _reproduced(tokens: WordwiseEncoder, ids: np.ndarray, bounds: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Which texts the joined bytes of their tokens equal, and the length of each token."""
    flat, size, begin = _token_bytes(tokens)
    lengths = size[ids]
    before = np.concatenate(([0], np.cumsum(lengths)))
    same_size = before[bounds[1:]] - before[bounds[:-1]] == np.diff(block.bounds)
    if same_size.all():
        spelled = flat[np.repeat(begin[ids] - before[:-1], lengths) + np.arange(before[-1])]
        return row_sums(spelled != block.data, block.bounds) == 0, lengths
    out = same_size.copy()
    for i in np.flatnonzero(same_size):
        text = b"".join([tokens.tokens[t] for t in ids[bounds[i] : bounds[i + 1]].tolist()])
        out[i] = text == block.data[block.bounds[i] : block.bounds[i + 1]].tobytes()
    return out, lengths


def _token_bytes(tokens: WordwiseEncoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not hasattr(tokens, "flat"):
        size = np.array([len(t) for t in tokens.tokens])
        tokens.flat = np.frombuffer(b"".join(tokens.tokens), np.uint8), size, np.cumsum(size) - size
    return tokens.flat


def _kept(ids: np.ndarray, lengths: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = np.diff(bounds)
    own = np.repeat(keep, n)
    return ids[own], lengths[own], np.concatenate(([0], np.cumsum(n * keep)))


def align(block: Block, tokens_a: WordwiseEncoder, tokens_b: WordwiseEncoder) -> Aligned:
    """Align a block of texts, each beginning with a space; one of only that space counts as empty."""
    a, a_bounds = tokens_a(block)
    b, b_bounds = tokens_b(block)
    (good_a, size_a), (good_b, size_b) = _reproduced(tokens_a, a, a_bounds, block), _reproduced(tokens_b, b, b_bounds, block)
    keep = good_a & good_b & (np.diff(block.bounds) > 1)
    a, size_a, a_bounds = _kept(a, size_a, a_bounds, keep)
    b, size_b, b_bounds = _kept(b, size_b, b_bounds, keep)
    return Aligned(a, b, a_bounds, b_bounds, *common_ends(np.cumsum(size_a), np.cumsum(size_b)))


def _written_groups(found: Aligned, names: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of A and B in order."""
    a_end, b_end = found.link_a + 1, found.link_b + 1
    size_a, size_b = np.diff(a_end, prepend=0), np.diff(b_end, prepend=0)
    code = np.zeros(len(found.a) + len(found.b), np.int64)
    at_a = np.arange(len(found.a)) + np.repeat(b_end - size_b, size_a)
    at_b = np.arange(len(found.b)) + np.repeat(a_end, size_b)
    sign_a, sign_b = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    sign_a[found.link_a], sign_b[found.link_b] = 1, 2
    sign_b[found.b_bounds[1:][np.diff(found.b_bounds) > 0] - 1] = 3
    code[at_a], code[at_b] = 4 * found.a.astype(np.int64) + sign_a, 4 * found.b.astype(np.int64) + sign_b
    parts, bounds = names[code].tolist(), found.a_bounds + found.b_bounds
    return ["".join(parts[x:y]) for x, y in zip(bounds.tolist(), bounds[1:].tolist())]


@cache
def _encoders(ranks_path: str, pieces_path: str) -> tuple[ByteLevelEncoder, PieceEncoder, np.ndarray]:
    a, b = ByteLevelEncoder(ranks_path), PieceEncoder(pieces_path)
    most = max(len(a.tokens), len(b.tokens))
    return a, b, np.array([f"{i}{sign}" for i in range(most) for sign in (",", "|", ";", "")], object)


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, back = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(back, np.concatenate(counts)).astype(np.int64)


def align_tokenizers(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of A (byte-level BPE ranks) and B (SentencePiece) line up in every text.

    Per row: ``id``, numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens that
    end together), ``n_best`` (links to the id of A that the id of B is linked to most often in all
    texts, ties included), ``count_sum`` (how often each link's ids are linked in all texts, added up) and
    ``groups_sha256``.  Texts are read with a space before them.  One that is null or empty, or that a
    tokenizer does not reproduce, has no tokens: all numbers are zero and the digest is ''.

    Of two tokens that end together one is the end of the other, so there are never more linked pairs
    of ids than bytes in both vocabularies, about half a million: their counts reach every task whole.
    Both passes over the texts are maps; nothing but those counts is shuffled.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.concat(F.lit(" "), F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))).alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Aligned, np.ndarray]]:
        tokens_a, tokens_b, _ = _encoders(ranks_path, pieces_path)
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = align(block, tokens_a, tokens_b)
                yield batch.column(0).slice(block.first, len(block.bounds) - 1), found, found.b[found.link_b].astype(np.int64) << 32 | found.a[found.link_a]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for _, _, links in aligned(batches):
            key, n = np.unique(links, return_counts=True)
            keys.append(key)
            counts.append(n)
            if sum(map(len, keys)) > HELD_COUNTS:
                keys, counts = ([x] for x in _added_up(keys, counts))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _added_up(keys, counts)], names=["ids", "n"])

    linked = picked.mapInArrow(counted, "ids long, n long").groupBy("ids").agg(F.sum("n").alias("n")).orderBy("ids").toArrow()
    ids, n = (linked.column(c).to_numpy() for c in ("ids", "n"))
    _, of_b = np.unique(ids >> 32, return_inverse=True)
    most = np.zeros(of_b.max(initial=-1) + 1, np.int64)
    np.maximum.at(most, of_b, n)
    known = docs.sparkSession.sparkContext.broadcast((ids, n, n == most[of_b]))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, is_best = known.value
        names = _encoders(ranks_path, pieces_path)[2]
        for rows, found, links in aligned(batches):
            at = np.searchsorted(ids, links)
            bounds = np.searchsorted(found.link_a, found.a_bounds)
            n_links = np.diff(bounds)
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in _written_groups(found, names)]
            numbers = [np.diff(found.a_bounds), np.diff(found.b_bounds), n_links, n_links, row_sums(is_best[at], bounds), row_sums(counts[at], bounds)]
            yield pa.RecordBatch.from_arrays([rows, *(pa.array(x, pa.int64()) for x in numbers), pa.array(digests, pa.string())], names=columns)

    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return picked.mapInArrow(mapped, f"id {picked.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in columns[1:-1]) + ", groups_sha256 string")
