"""Words of whole texts as 64-bit fingerprints, computed from an Arrow batch's bytes at once.

No Python string is made for a word: a batch's UTF-8 bytes are mapped through a 256-byte table that
lower-cases A-Z and turns separators into spaces, and each word's fingerprint is a polynomial over
its bytes, mixed at the end.  Fingerprints depend only on the word, so they compare across tasks.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if sys.platform == "linux" and hasattr(ctypes.CDLL(None), "mallopt"):
    # Arrays of 1 MB or more go back to the system once freed; Spark keeps its Python workers for later stages.
    ctypes.CDLL(None).mallopt(-3, 1 << 20)  # M_MMAP_THRESHOLD

SPACES = bytes([0x20, *range(0x09, 0x0E)])
AS_WRITTEN = bytes(0x20 if b in SPACES else b for b in range(256))
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else AS_WRITTEN[b] for b in range(256))
#: Only digits, letters and everything beyond ASCII belong to a word.
ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)

#: Bytes of text hashed together; bounds a task's memory whatever the batch holds.
CHUNK_BYTES = 2 << 20
#: Bytes whose sums are held at once; arrays this small stay in the processor's cache and are used again.
_SUMMED_BYTES = 60_000

#: Odd multipliers of the polynomials over bytes and over words, and of a second one for checks.
BYTE_BASE, WORD_BASE, CHECK_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """Words of some texts: `hashes` of all words in order; text i holds words first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: each bit of the input reaches all bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            table = np.full(max(n, 1 << 16), b, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _POWERS[base] = tables[0], tables[1]
    return _POWERS[base]


def _sums(values: np.ndarray, base: int) -> np.ndarray:
    """Running sums of values[i] * base**i; differences of them are fingerprints of runs."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values))[0][:len(values)], out=out[1:])
    return out


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's byte offsets; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return b"", np.zeros(len(texts) + 1, dtype=np.int64)
    return texts.buffers()[2][offsets[0]:offsets[-1]].to_pybytes(), offsets - offsets[0]


def spans_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in bytes whose separators are spaces; no word runs on into the next text."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    np.not_equal(raw, 0x20, out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = inside[1:-1][edges]
    ends = inside[1:-1] & ~inside[2:]
    ends[edges - 1] = inside[1:-1][edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hashes_of(raw: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Fingerprints of words, some bytes at a time: a long text takes little more room than a short one."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(stop, low + _SUMMED_BYTES, side="right")))
        sums = _sums(_BYTE_VALUES[raw[low:stop[to - 1]]], BYTE_BASE)
        first = start[at:to] - low
        out[at:to] = mix((sums[stop[at:to] - low] - sums[first]) * _powers(BYTE_BASE, len(sums))[1][first])
        at = to
    return out


def words_of(texts: pa.Array, table: bytes = LOWER) -> Words:
    """Fingerprints of the words of each text, in order."""
    data, offsets = text_bytes(texts)
    raw = np.frombuffer(data.translate(table), dtype=np.uint8)
    start, stop = spans_of(raw, offsets)
    return Words(hashes_of(raw, start, stop), np.searchsorted(start, offsets))


def pieces_of(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts as pieces, each a word with the white space before it, or white space that ends a text.

    Returns the pieces' fingerprints, where each begins and ends in `data`, and each text's first piece.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    space = np.frombuffer(data.translate(AS_WRITTEN), dtype=np.uint8) == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    stop = np.r_[start[1:], len(raw)][:len(start)]
    sums = _sums(_BYTE_VALUES[raw], BYTE_BASE)
    return (mix((sums[stop] - sums[start]) * _powers(BYTE_BASE, len(raw) + 1)[1][start]), start, stop,
            np.searchsorted(start, offsets))


def column(rows: pa.RecordBatch | pa.Table, name: str) -> pa.Array:
    """A column as one array."""
    found = rows.column(name)
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found


def slices(rows: pa.RecordBatch | pa.Table, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """The rows in runs whose texts hold `most` bytes or fewer; a longer text comes alone."""
    totals = np.cumsum(pc.binary_length(column(rows, "text")).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < rows.num_rows:
        done = totals[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(totals, done + most, side="right")))
        yield rows.slice(at, stop - at)
        at = stop


def words_in(rows: pa.RecordBatch | pa.Table, table: bytes = LOWER) -> Words:
    """Fingerprints of the words in a column `text`, worked out a slice at a time."""
    parts = [words_of(column(part, "text"), table) for part in slices(rows)]
    if not parts:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64))
    counts = np.concatenate([part.counts for part in parts])
    return Words(np.concatenate([part.hashes for part in parts]), np.r_[0, np.cumsum(counts)])


@dataclass(frozen=True)
class Windows:
    """Runs of words: their fingerprints, the text each lies in, and its first word in that text."""

    hashes: np.ndarray
    text: np.ndarray
    at: np.ndarray


def windows(words: Words, size: int, short: bool = False, base: int = WORD_BASE) -> Windows:
    """Every run of `size` words within a text.

    With `short`, a text of fewer words, but not none, gives one run of all its words.
    """
    counts = words.counts
    length = np.minimum(size, np.maximum(counts, 1)) if short else np.full(len(counts), size)
    runs = np.maximum(counts - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    start = words.first[text] + at
    sums = _sums(words.hashes, base)
    total = (sums[start + length[text]] - sums[start]) * _powers(base, len(words.hashes) + 1)[1][start]
    return Windows(mix(total), text, at)
