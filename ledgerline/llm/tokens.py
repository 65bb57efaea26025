"""Token ids of whole texts, with the work on repeated words done once.

The byte-level tokenizer splits a text before it merges bytes, and in some places
it does so whatever stands around them (see ``cuts``).  So a text can be cut there,
every distinct piece encoded once, and the ids put together again: they are the
ids of the whole text.  A text that spells out an added token, such as an end mark,
gets that token's id, as the library has it.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgerline.llm.spans import SPACE, blocks, byte_table, span_hashes

VOCABULARY = "byte_bpe_50k.json"
# Pieces whose ids a worker remembers, and about how many ids; beyond it, the memory starts
# afresh.  In writing without spaces, a piece can be as long as its text.
MAX_REMEMBERED = 1_000_000
MAX_IDS = 4 * MAX_REMEMBERED

LETTER = byte_table(bytes([*range(65, 91), *range(97, 123)]))
MARK = byte_table(bytes(b for b in range(33, 127) if not chr(b).isalnum()))


def _byte_signs() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_SIGNS = _byte_signs()


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file: ``path``, or the default file in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Memory:
    """A hash table from 64-bit keys to runs of ids, probed for many keys at once."""

    def __init__(self, size: int = MAX_REMEMBERED):
        self.bits = max(8, (2 * size - 1).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.keys = np.zeros(size, np.uint64)
        self.starts = np.zeros(size, np.int64)
        self.sizes = np.zeros(size, np.int64)
        self.ids = np.zeros(4 * size, np.uint32)
        self.used = self.n_ids = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key, or -1."""
        at = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        found = self.slots[at]
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.slots) - 1)
            found[open_] = self.slots[at[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[found[open_]] != keys[open_])]
        return found

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Remember distinct new keys; there must be room for them."""
        entries = np.arange(self.used, self.used + len(keys), dtype=np.int32)
        self.keys[entries], self.sizes[entries] = keys, sizes
        self.starts[entries] = self.n_ids + np.cumsum(sizes) - sizes
        if self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(ids) + len(self.ids) // 2, np.uint32)])
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.used, self.n_ids = self.used + len(keys), self.n_ids + len(ids)
        at = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(entries):
            free = self.slots[at] < 0
            self.slots[at[free]] = entries[free]
            left = self.slots[at] != entries
            entries, at = entries[left], (at[left] + 1) & (len(self.slots) - 1)


class Encoder:
    """Encodes batches of texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()),
                       key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)).encode()) if added else None
        self.memory = Memory()

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> None:
        """Encode distinct pieces.  A single word needs only the merges of the model."""
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        others = np.concatenate([[0], np.cumsum(~letters(data))])
        words = others[ends] == others[starts + (data[starts] == 32)]
        ids = []
        for piece, word in zip(pieces, words.tolist()):
            ids.append([t.id for t in self.tokenizer.model.tokenize(
                piece.decode("latin1").translate(BYTE_SIGNS))] if word and len(piece) > 1 else None)
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast(
                [pieces[i].decode("utf-8", "replace") for i in rest], add_special_tokens=False)):
            ids[i] = e.ids
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.memory.add(keys, sizes, np.fromiter((i for x in ids for i in x), np.uint32,
                                                 int(sizes.sum())))

    def _apart(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The starts of pieces, with each added token that a text spells out as one piece.

        The tokenizer takes these out before it splits the rest.
        """
        found = [m.span() for m in self.added.finditer(data)] if self.added else []
        # A name put together from the end of one text and the start of the next is none.
        found = [(a, b) for a, b in found if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b)]
        if not found:
            return starts
        cut = np.zeros(len(data) + 1, bool)
        cut[starts] = True
        for a, b in found:
            cut[a:b + 1] = False
        for a, b in found:
            cut[a] = cut[b] = True
        return np.flatnonzero(cut[:-1])

    def encode(self, texts: pa.Array):
        """Yield ``(first row, ids, offsets)`` for runs of texts; NULL has no ids."""
        for row, data, offsets in blocks(texts):
            if not len(data):
                yield row, np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
                continue
            starts = self._apart(data, offsets, cuts(data, offsets))
            ends = np.append(starts[1:], len(data))
            keys = span_hashes(data, starts, ends)
            at = self.memory.find(keys)
            new = np.flatnonzero(at < 0)
            if len(new):
                if (self.memory.used + len(new) > len(self.memory.keys)
                        or self.memory.n_ids > MAX_IDS):
                    self.memory, new = Memory(max(MAX_REMEMBERED, len(keys))), np.arange(len(keys))
                distinct, first = np.unique(keys[new], return_index=True)
                self._learn(data, distinct, starts[new[first]], ends[new[first]])
                at = self.memory.find(keys)
            sizes = self.memory.sizes[at]
            done = np.cumsum(sizes)
            ids = self.memory.ids[np.repeat(self.memory.starts[at] - (done - sizes), sizes)
                                  + np.arange(done[-1])]
            # Texts start at cuts: their first id follows the ids of all pieces before.
            before = np.concatenate([[0], done])
            yield row, ids, before[np.searchsorted(starts, offsets)]


def letters(data: np.ndarray) -> np.ndarray:
    """Bytes of letters: ASCII ones, and those of two bytes from U+00C0 to U+00FF."""
    found = LETTER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    follows = data[lead + 1]
    lead = lead[(follows >= 0x80) & (follows < 0xC0) & (follows != 0x97) & (follows != 0xB7)]
    found[lead] = found[lead + 1] = True
    return found


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start; the tokenizer splits at each of these places in any text.

    They are: every text; a white space after something else; a word after one
    line break or tab; ASCII punctuation after a letter.
    """
    n = len(data)
    space, letter = SPACE[data], letters(data)
    # Not white space, nor a byte that may end U+0085, U+00A0, U+1680, U+20xx or U+3000.
    solid = ~space & (data > 31)
    solid[1:] &= (data[1:] < 128) | ~np.isin(data[:-1], [0xC2, 0x9A, 0x80, 0x81])
    cut = np.zeros(n, bool)
    cut[1:] = solid[:-1] & space[1:] | letter[:-1] & MARK[data[1:]]
    cut[2:] |= solid[:-2] & space[1:-1] & (data[1:-1] != 32) & letter[2:]
    cut[offsets[:-1][offsets[:-1] < n]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This worker's encoder, kept between batches."""
    return Encoder(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and offsets with the id ``end`` put after each text."""
    return (np.insert(ids, offsets[1:], np.uint32(end)).astype("<u4"),
            offsets + np.arange(len(offsets)))
