"""Token ids of whole texts by a public tokenizer file, each distinct piece of text encoded once.

Byte-level tokenizers never join a word to the white space after it, so a text splits into pieces of
white space with the word behind it.  Most pieces recur.  A Python worker keeps the ids of the pieces
that it has met, by fingerprint, and passes only new ones to the tokenizer.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from innkeep.llm.words import pieces_of, slices, text_bytes

#: White space beyond ASCII can join a run of spaces, so texts that hold any are encoded whole.
_WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Pieces that a worker remembers; beyond that it forgets those that it met once.  Each takes about 30 bytes.
MOST_PIECES = 600_000
#: Bytes of text encoded together, and pieces: the tokenizer's own record of a piece takes far more room than its ids.
_CHUNK_BYTES, _TOGETHER = 1 << 20, 4096


@cache
def tokenizer(path: str):
    """The tokenizer of a file; a special token's name inside a text is ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already keep the cores busy
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


def _encoded(path: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and how many each has."""
    ids, size = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(texts), _TOGETHER):
        found = [one.ids for one in tokenizer(path).encode_batch_fast(texts[at:at + _TOGETHER], add_special_tokens=False)]
        size.append(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(size[-1].sum())))
    return np.concatenate(ids), np.concatenate(size)


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for size[0] numbers, then the same for the others."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


class _Known:
    """Ids of the pieces met so far: piece i, by sorted fingerprint, has ids[start[i]:][:size[i]]."""

    def __init__(self) -> None:
        self.pieces = np.zeros(0, dtype=np.uint64)
        self.start = self.size = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.int32)
        self.again = np.zeros(0, dtype=bool)

    def find(self, pieces: np.ndarray) -> np.ndarray:
        """Where each piece stands, or -1."""
        if not len(self.pieces):
            return np.full(len(pieces), -1)
        at = np.minimum(np.searchsorted(self.pieces, pieces), len(self.pieces) - 1)
        return np.where(self.pieces[at] == pieces, at, -1)

    def add(self, pieces: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        """Add new pieces, in order of their fingerprints."""
        at = np.searchsorted(self.pieces, pieces)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.pieces = np.insert(self.pieces, at, pieces)
        self.again = np.insert(self.again, at, False)
        self.ids = np.concatenate([self.ids, ids])

    def forget(self) -> None:
        """Drop the pieces that haven't been met again."""
        stay = self.again
        self.ids = self.ids[_runs(self.start[stay], self.size[stay])]
        self.pieces, self.size = self.pieces[stay], self.size[stay]
        self.start = (np.cumsum(self.size) - self.size).astype(np.int32)
        self.again = np.zeros(len(self.pieces), dtype=bool)


_KNOWN: dict[str, _Known] = {}


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and how many each text has; a null text has none."""
    data, offsets = text_bytes(texts)
    pieces, start, stop, first = pieces_of(data, offsets)
    distinct, example, which = np.unique(pieces, return_index=True, return_inverse=True)
    known = _KNOWN.setdefault(path, _Known())
    found = known.find(distinct)
    known.again[found[found >= 0]] = True
    if len(known.pieces) + len(distinct) > MOST_PIECES:
        known.forget()
        found = known.find(distinct)
    new = np.flatnonzero(found < 0)
    if len(new):
        spans = zip(start[example[new]].tolist(), stop[example[new]].tolist(), strict=True)
        known.add(distinct[new], *_encoded(path, [data[a:b].decode() for a, b in spans]))
    at = known.find(distinct)[which]
    size = known.size[at].astype(np.int64)
    ids = known.ids[_runs(known.start[at], size)]
    counts = np.diff(np.r_[0, np.cumsum(size)][first])
    whole = pc.match_substring_regex(texts, _WIDE_SPACE).fill_null(False)
    if pc.any(whole).as_py():
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            parts[i] = _encoded(path, [texts[i].as_py()])[0]
        ids, counts = np.concatenate(parts), np.array([len(part) for part in parts])
    return ids, counts


def encoded(batches: Iterator[pa.RecordBatch], path: str, end: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the ids of their texts, each text's followed by `end`, and the number of those."""
    for rows in batches:
        for part in slices(rows, _CHUNK_BYTES):
            ids, counts = encode(part["text"], path)
            yield part, np.insert(ids, np.cumsum(counts), end), counts + 1


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
