"""Count-min sketches over fingerprints: which may occur at least so many times in a whole table.

Each task counts its own fingerprints in a sparse sketch, cut into slices of cells.  Equal slices of
all tasks are added up, and only one bit a cell is kept: whether its total reaches the count asked
for.  A cell's total is never below the count of a fingerprint that falls into it, so no frequent
fingerprint is ever missed; a rare one may pass, and what follows must count exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innkeep.llm.tables import batch
from innkeep.llm.words import mix

ROWS = 2
SLICE_BITS = 22
#: Cells for each expected fingerprint, and the bounds of a row's cells as powers of two.  The upper
#: bound limits what each task holds to 64 MB; beyond it the sketch lets more rare fingerprints pass.
CELLS_EACH = 2
MOST_BITS = 28

_PART = pa.schema([("part", pa.int32()), ("cells", pa.binary()), ("counts", pa.binary())])
_BITS = pa.schema([("part", pa.int32()), ("bits", pa.binary())])
_SEEDS = np.array([0x2545F4914F6CDD1D, 0x9FB21C651E98DF25], dtype=np.uint64)
#: Fingerprints that a task gathers before it hands over a part of its sketch.
_GATHER = 3_000_000


@dataclass(frozen=True)
class Frequent:
    """Bits of the cells whose total reaches the count asked for, a row of cells after another."""

    bits: np.ndarray
    width_bits: int

    def may_contain(self, fingerprints: np.ndarray) -> np.ndarray:
        """True for every frequent fingerprint, and for a few others."""
        found = np.ones(len(fingerprints), dtype=bool)
        for row in range(ROWS):
            cell = cells(fingerprints, row, self.width_bits)
            byte = self.bits[row, cell >> np.uint64(3)]
            found &= (byte >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & np.uint8(1) > 0
        return found


def cells(fingerprints: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    """The cell of each fingerprint in a row."""
    return mix(fingerprints ^ _SEEDS[row]) >> np.uint64(64 - width_bits)


def width_for(expected: float) -> int:
    """Bits that number the cells of a row for so many expected fingerprints."""
    return int(np.clip(np.ceil(np.log2(max(expected * CELLS_EACH, 1))), SLICE_BITS, MOST_BITS))


def _partial(gathered: list[np.ndarray], width_bits: int, most: int) -> Iterator[pa.RecordBatch]:
    fingerprints = np.concatenate(gathered)
    for row in range(ROWS):
        cell, count = np.unique(cells(fingerprints, row, width_bits).astype(np.uint32), return_counts=True)
        count = np.minimum(count, most).astype(np.uint8)
        slices = np.arange((1 << width_bits - SLICE_BITS) + 1, dtype=np.uint64) << np.uint64(SLICE_BITS)
        cuts = np.searchsorted(cell, slices)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                gaps = np.diff(cell[a:b] - np.uint32(i << SLICE_BITS), prepend=np.uint32(0))
                small = np.minimum(gaps, 255).astype(np.uint8)
                packed = pa.compress(small.tobytes() + gaps[small == 255].tobytes(), "zstd", asbytes=True)
                yield batch(_PART, [row << 16 | i], [packed],
                            [pa.compress(count[a:b].tobytes(), "zstd", asbytes=True)])


def _unpacked(packed: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    count = np.frombuffer(_inflated(counts), np.uint8)
    raw = _inflated(packed)
    gaps = np.frombuffer(raw[:len(count)], np.uint8).astype(np.uint32)
    gaps[gaps == 255] = np.frombuffer(raw[len(count):], np.uint32)
    return np.cumsum(gaps, dtype=np.uint32), count


def _inflated(data: bytes) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()


def frequent(df: DataFrame, fingerprints: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
             expected: float, at_least: int) -> Frequent:
    """What may occur `at_least` times among the fingerprints that a function draws from `df`'s batches.

    An empty table gives a sketch that contains nothing.
    """
    width_bits = width_for(expected)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for rows in batches:
            for found in fingerprints(rows):
                gathered.append(found)
                n += len(found)
                if n >= _GATHER:
                    yield from _partial(gathered, width_bits, at_least)
                    gathered, n = [], 0
        if n:
            yield from _partial(gathered, width_bits, at_least)

    def merge(parts: pa.Table) -> pa.Table:
        total = np.zeros(1 << SLICE_BITS, dtype=np.uint8)
        for packed, counts in zip(parts["cells"].to_pylist(), parts["counts"].to_pylist(), strict=True):
            cell, more = _unpacked(packed, counts)
            total[cell] = np.minimum(total[cell] + more, at_least)
        return pa.Table.from_batches([batch(_BITS, parts["part"].slice(0, 1).combine_chunks(),
                                            [np.packbits(total >= at_least).tobytes()])])

    bits = np.zeros((ROWS, 1 << width_bits - 3), dtype=np.uint8)
    merged = (df.mapInArrow(count, "part int, cells binary, counts binary")
              .groupBy("part").applyInArrow(merge, "part int, bits binary"))
    size = 1 << SLICE_BITS - 3
    for part, found in merged.toLocalIterator():
        i = part & 0xFFFF
        bits[part >> 16, i * size:(i + 1) * size] = np.frombuffer(found, np.uint8)
    return Frequent(bits, width_bits)
