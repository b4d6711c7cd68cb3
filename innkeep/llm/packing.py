"""Packs documents of all lengths into training sequences of one size, with little room left over.

Sequences follow patterns of up to three lengths that fill a sequence exactly.  Non-negative least
squares fits how often each pattern recurs to the histogram of lengths; counts are rounded down, and
what remains goes where it fits best, longest first.  All of this works on counts of lengths, so its
size depends on the sequence size and not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from innkeep.llm.tables import batch, keep
from innkeep.llm.tokens import checksum, encoded

#: Passes of the least-squares fit over all patterns.
PASSES = 30
#: Patterns of three lengths for each middle length.
TRIPLES = 4

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())])
_PLACED = pa.schema([*list(_PIECES)[:5], ("sequence_id", pa.int64()), ("offset", pa.int64())])


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go: the nth piece of a length has key length << 40 | nth.

    Keys from key[i] on go to sequences sequence[i], sequence[i] + 1, ... at offset[i].
    """

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def patterns(size: int) -> list[tuple[int, ...]]:
    """Few lengths that fill a sequence exactly, longest first in each pattern and over all."""
    found = {(size,), *((size - a, a) for a in range(1, size // 2 + 1))}
    for middle in range(1, size // 2 + 1):
        for k in range(1, TRIPLES + 1):
            short = max(1, middle * k // TRIPLES)
            if size - middle - short >= middle:
                found.add((size - middle - short, middle, short))
    return sorted(found, reverse=True)


def fit(counts: np.ndarray, of: list[tuple[int, ...]]) -> np.ndarray:
    """How often each pattern recurs: non-negative least squares, one pattern at a time."""
    left = counts.astype(float).tolist()
    times = [0.0] * len(of)
    for _ in range(PASSES):
        for i, lengths in enumerate(of):
            step = sum(left[n] for n in lengths) / sum(lengths.count(n) for n in lengths)
            step = max(step, -times[i])
            if step:
                times[i] += step
                for n in lengths:
                    left[n] -= step
    return np.array(times)


def _best_fit(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fill sequences with the longest pieces first, each where the least room is left that takes it."""
    room: dict[int, list[list]] = defaultdict(list)  # by free tokens: [sequences, their lengths]
    free: list[int] = []

    def put(space: int, n: int, lengths: tuple[int, ...]) -> None:
        if not room[space]:
            insort(free, space)
        room[space].append([n, lengths])

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                each = size // length
                full, rest = divmod(left, each)
                for n, times in ((full, each), (1 if rest else 0, rest)):
                    if n:
                        put(size - length * times, n, (length,) * times)
                break
            space = free[at]
            group = room[space][-1]
            n = min(left, group[0])
            group[0] -= n
            left -= n
            if not group[0]:
                room[space].pop()
                if not room[space]:
                    free.pop(at)
            put(space - length, n, (*group[1], length))
    return [(n, lengths) for groups in room.values() for n, lengths in groups]


def plan(histogram: dict[int, int], size: int) -> Places:
    """Places for all pieces of a histogram of lengths."""
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] = n
    packed = []
    of = patterns(size)
    for lengths, times in zip(of, np.floor(fit(counts, of)).astype(int).tolist(), strict=True):
        times = min([times, *(counts[n] // lengths.count(n) for n in lengths)])
        if times > 0:
            packed.append((int(times), lengths))
            for n in lengths:
                counts[n] -= times
    packed += _best_fit({n: int(c) for n, c in enumerate(counts) if c}, size)
    used, sequence, rows = defaultdict(int), 0, []
    for n, lengths in packed:
        offset = 0
        for length in lengths:
            rows.append((length << 40 | used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    rows.sort()
    return Places(*(np.array(column, dtype=np.int64) for column in zip(*rows, strict=True))) if rows else Places(
        *[np.zeros(0, dtype=np.int64)] * 3)


def cut(documents: DataFrame, size: int, tokenizer_file: str, end: int) -> DataFrame:
    """Every document's ids with `end` behind them, in pieces of at most `size`; the first may be shorter.

    Also numbers the pieces of one length within a part of the table.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for found, ids, counts in encoded(batches, tokenizer_file, end):
            pieces = -(-counts // size)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = counts - (pieces - 1) * size
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * size)
            length = np.where(piece == 0, first[doc], size)
            at = (np.cumsum(counts) - counts)[doc] + start
            sums = [checksum(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            new = np.r_[0, np.flatnonzero(np.diff(length[order])) + 1]
            nth = np.empty(len(doc), dtype=np.int64)
            run = np.diff(np.r_[new, len(doc)])
            nth[order] = np.arange(len(doc)) - np.repeat(new, run) + seen[length[order]]
            seen += np.bincount(length, minlength=size + 1)
            ids_of = found["doc_id"].take(pa.array(doc))
            yield batch(_PIECES, ids_of, piece, start, length, sums, np.full(len(doc), part), nth)

    return documents.select("doc_id", "text").mapInArrow(rows, f"{_PIECE}, part int, nth long")


def pack(documents: DataFrame, tokenizer_file: str, size: int = 2048, end: int = 0) -> DataFrame:
    """Where each piece of each document goes: sequence_id, and its offset there, without gaps from 0.

    Returns a row per piece: doc_id, piece, start (the document's ids before it), length and
    ids_crc32 as well.  A null text is empty and gives one piece with only the end.
    """
    pieces = keep(cut(documents, size, tokenizer_file, end), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = dict(pieces.groupBy("length").count().collect())  # at most `size` rows
    places = documents.sparkSession.sparkContext.broadcast(plan(histogram, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to = places.value
        for rows in batches:
            key = rows["length"].to_numpy() << 40 | (rows["nth"].to_numpy() + rows["earlier"].to_numpy())
            at = np.searchsorted(to.key, key, side="right") - 1
            yield batch(_PLACED, *(rows[name] for name in _PLACED.names[:5]),
                        to.sequence[at] + key - to.key[at], to.offset[at])

    return pieces.join(earlier, ["part", "length"]).mapInArrow(place, f"{_PIECE}, sequence_id long, offset long")
