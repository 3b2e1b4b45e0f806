"""Token ids of whole texts from those of their distinct words, each merged only once."""

from __future__ import annotations

import base64
import re

import numpy as np

from herdlake.llm.textarrays import Block, row_sums, span_hashes

#: Slots in a worker's table of words already encoded, and token ids it may hold before it starts afresh.
KNOWN_SLOTS = 1 << 21
KNOWN_IDS = 1 << 24

#: How the byte-level vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = 32
SPACE_MARK = "\u2581"
ENDS_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
BEGINS_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])


class WordwiseEncoder:
    """Cuts texts before words, encodes each distinct word once and looks the others up.

    A space before a word belongs to that word's tokens.  Subclasses say where a text may be cut so
    that the ids equal those of encoding it whole, and encode what is new.
    """

    def __init__(self, tokens: list[bytes]):
        #: The bytes that each id stands for.
        self.tokens = tokens
        self.spaced = np.array([token[:1] == b" " for token in tokens])
        self._forget()

    def whole(self, text: str) -> list[int]:
        """The ids of a text by the library itself."""
        raise NotImplementedError

    def marks(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marks of the bytes before which texts may be cut, of those that stand for a space, and of those that may end white space."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.keys, self.at, self.size = np.zeros(KNOWN_SLOTS, np.uint64), np.zeros(KNOWN_SLOTS, np.int64), np.zeros(KNOWN_SLOTS, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts in order, and the bounds of each text in them."""
        if self.used > KNOWN_IDS:
            self._forget()
        data = block.data
        is_cut, space, blank = self.marks(block)
        is_cut[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
        start = np.flatnonzero(is_cut)
        end = np.append(start[1:], len(data)) if len(start) else start
        keys = span_hashes(data, start, end) | np.uint64(1)
        slot = (keys >> np.uint64(40)).astype(np.int64) & (KNOWN_SLOTS - 1)
        at, size = self.at[slot], self.size[slot]
        missing = np.flatnonzero(self.keys[slot] != keys)
        if len(missing):
            _, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            chosen = missing[first]
            new_at, new_size = self._encode(data, space, blank, start[chosen], end[chosen])
            at[missing], size[missing] = new_at[back], new_size[back]
            self.keys[slot[chosen]], self.at[slot[chosen]], self.size[slot[chosen]] = keys[chosen], new_at, new_size
        before = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(at - before[:-1], size) + np.arange(before[-1])]
        return ids, before[np.searchsorted(start, block.bounds)]

    def _encode(self, data: np.ndarray, space: np.ndarray, blank: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new words and return where their ids lie; plain words go through the library in one text."""
        plain = (data[start] == SPACE) & (end - start > 1) & ~blank[end - 1] & (row_sums(space, np.stack((start, end), 1)) == 1)
        raw = data.tobytes()
        joined = b"".join([raw[a:b] for a, b in zip(start[plain].tolist(), end[plain].tolist())]).decode("utf-8")
        ids = np.array(self.whole(joined) if joined else [], np.uint32)
        at, size = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        begins = np.flatnonzero(self.spaced[ids])
        at[plain], size[plain] = begins, np.diff(np.append(begins, len(ids)))
        parts, total = [ids], len(ids)
        for i in np.flatnonzero(~plain):
            own = np.array(self.whole(raw[start[i] : end[i]].decode("utf-8")), np.uint32)
            at[i], size[i] = total, len(own)
            parts.append(own)
            total += len(own)
        while self.used + total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used : self.used + total] = np.concatenate(parts)
        at += self.used
        self.used += total
        return at, size


class ByteLevelEncoder(WordwiseEncoder):
    """A byte-level BPE vocabulary given as a file of ranks.

    ``special`` maps the strings that stand for one token of their own to its id; without them
    such strings are ordinary text.
    """

    def __init__(self, ranks_path: str, special: dict[str, int] | None = None):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = special or {}
        tokens = [b""] * (max(*ranks.values(), *special.values(), 0) + 1)
        for token, rank in [*ranks.items(), *((name.encode(), rank) for name, rank in special.items())]:
            tokens[rank] = token
        super().__init__(tokens)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile(b"|".join(re.escape(name.encode()) for name in special)) if special else None

    def whole(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all") if self.special else self.encoding.encode_ordinary(text)

    def marks(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A space inside a longer run of white space is no cut, since both sides of it may form one token.

        A text that holds a special string stays whole: what lies around it is split on its own.
        """
        data = block.data
        cut = data == SPACE
        cut[1:] &= ~(ENDS_BLANK[data[:-1]] & np.append(BEGINS_BLANK[data[2:]], True)[: len(data) - 1])
        last = block.bounds[1:][np.diff(block.bounds) > 1] - 1
        cut[last] &= ~ENDS_BLANK[data[last - 1]]
        if self.special:
            for found in {int(np.searchsorted(block.bounds, m.start(), side="right")) - 1 for m in self.special.finditer(data.tobytes())}:
                cut[block.bounds[found] : block.bounds[found + 1]] = False
        return cut, data == SPACE, ENDS_BLANK[data]


class PieceEncoder(WordwiseEncoder):
    """A SentencePiece BPE vocabulary with byte fallback, for texts that begin with a space.

    No piece holds a space after another character, so a text may be cut before any run of spaces.
    """

    def __init__(self, model_path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach over the start of a word")
        super().__init__([bytes([int(piece[1:-1], 16)]) if self.library.is_byte(i) else piece.replace(SPACE_MARK, " ").encode() for i, piece in zip(ids, pieces)])

    def whole(self, text: str) -> list[int]:
        """The library puts a space before a text itself, except before an empty one."""
        return self.library.encode(text[1:], num_threads=1) if len(text) > 1 else [self.library.piece_to_id(SPACE_MARK)]

    def marks(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vocabulary's own mark for a space reads as one, too."""
        data = block.data
        space = data == SPACE
        space[2:] |= (data[2:] == 0x81) & (data[1:-1] == 0x96) & (data[:-2] == 0xE2)
        cut = data == SPACE
        cut[1:] &= ~space[:-1]
        return cut, space, space
