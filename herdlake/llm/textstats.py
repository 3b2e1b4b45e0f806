"""Counts over whole texts that tell prose from junk, computed for a block of texts at once."""

from __future__ import annotations

import numpy as np

from herdlake.llm.textarrays import Block, covered, mix, repeated, row_sums, span_hashes, split_words, window_hashes, word_hashes

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
NEWLINE = 10

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_chars", "n_capitals", "n_digits", "n_marks", "n_stutters")


def _table(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars.encode("ascii"), np.uint8))


IS_SYMBOL = _table(SYMBOLS)
IS_CAPITAL = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
IS_DIGIT = _table("0123456789")
IS_MARK = _table("!?;:\"'()[]{}=_~^\\/@+")
BEGINS_CHAR = (np.arange(256) & 0xC0) != 0x80


def line_block(block: Block) -> tuple[Block, np.ndarray]:
    """The block's lines as rows of their own, and the row of each; an empty text is one empty line."""
    cuts = np.flatnonzero(block.data == NEWLINE) + 1
    row_of_cut = np.searchsorted(block.bounds, cuts - 1, side="right") - 1
    inner = cuts < block.bounds[row_of_cut + 1]
    start = np.concatenate((block.bounds[:-1], cuts[inner]))
    row = np.concatenate((np.arange(len(block.bounds) - 1), row_of_cut[inner]))
    order = np.lexsort((start, row))
    return Block(block.first, block.data, np.append(start[order], len(block.data))), row[order]


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text in the block.

    n_dup_lines counts lines holding a word that equal an earlier line of the text; n_repeat_words
    the words inside any run of eight words that the text has twice or more, the first included;
    n_stutters the words equal to the one before.
    """
    n = len(block.bounds) - 1
    words = split_words(block)
    hashes = word_hashes(block, words)
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    chars = np.concatenate(([0], np.cumsum(BEGINS_CHAR[block.data])))

    lines, line_row = line_block(block)
    start, end = lines.bounds[:-1], lines.bounds[1:].copy()
    end -= (end > start) & (lines.data[np.maximum(end, 1) - 1] == NEWLINE) if len(lines.data) else 0
    full = np.unique(np.searchsorted(lines.bounds, words.start, side="right") - 1)
    line_keys = span_hashes(lines.data, start[full], end[full]) ^ salt[line_row[full]]
    _, kept = np.unique(line_keys, return_index=True)
    copies = np.ones(len(full), bool)
    copies[kept] = False

    first, windows = window_hashes(hashes, words.row, REPEAT_WINDOW)
    again = repeated(windows ^ salt[words.row[first]])
    in_repeat = covered(len(hashes), first[again], REPEAT_WINDOW)
    stutter = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])) + 1

    def per_row(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, minlength=n).astype(np.int64)

    return {
        "n_words": per_row(words.row),
        "word_chars": per_row(words.row, chars[words.end] - chars[words.start]),
        "n_symbols": row_sums(IS_SYMBOL[block.data], block.bounds),
        "n_dup_lines": per_row(line_row[full[copies]]),
        "n_repeat_words": per_row(words.row[in_repeat]),
        "n_lines": per_row(line_row[full]),
        "n_chars": chars[block.bounds[1:]] - chars[block.bounds[:-1]],
        "n_capitals": row_sums(IS_CAPITAL[block.data], block.bounds),
        "n_digits": row_sums(IS_DIGIT[block.data], block.bounds),
        "n_marks": row_sums(IS_MARK[block.data], block.bounds),
        "n_stutters": per_row(words.row[stutter]),
    }


FEATURES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "capital_share", "digit_share", "mark_share", "stutter_share", "words_per_line")


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per text; every share is zero for a text without words."""
    c = {k: v.astype(np.float64) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "n_chars", "n_lines"))
    return np.column_stack((
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        c["n_capitals"] / chars, c["n_digits"] / chars, c["n_marks"] / words, c["n_stutters"] / words, np.log1p(c["n_words"] / lines)))
