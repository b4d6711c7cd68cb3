"""Draws documents whose phrases are spread like those of a target collection.

Every run of one to three words falls into one of a fixed number of buckets.  A bucket's gain is the
logarithm of how much more often the target uses it than the corpus; a document's weight is the sum
of the gains of its runs.  Adding random noise of the right shape to the weights and taking the highest
makes a random draw in which each document's chance follows its weight.

Weights are summed bit by bit.  The counts of a document's buckets become planes: plane j holds bit j of
every count, one bit for each bucket.  Gains become planes in the same way, positive and negative ones
apart.  ANDing two planes and counting the bits left gives one power of two's share of the sum, so the
result is exact whatever the order of work.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.ranking import ranked
from innkeep.llm.tables import batch, keep, without
from innkeep.llm.words import ALPHANUMERIC, column, slices, spans_of, text_bytes

BUCKETS = 10_000
LONGEST_RUN = 3
#: Bits of a plane, filled up to whole 64-bit words.
_PLANE = -(-BUCKETS // 64) * 64
#: Documents whose counts are held at once, and words whose runs are.
_DOCUMENTS, _WORDS = 64, 1 << 18
#: Longer words are left to zlib, which takes one word at a time.
_SHORT = 48
_ALL_ONES = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    """How CRC-32 changes with one byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _fed(register: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC[(register ^ byte) & np.uint32(255)] ^ (register >> np.uint32(8))


def _run_buckets(raw: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Iterator[np.ndarray]:
    """For runs of one word, two words and so on: the bucket of the run that ends at each word.

    A run's checksum is that of the run before its last word, carried on over a space and that word.
    Runs that begin before the first word given are meaningless.
    """
    size = stop - start
    order = np.argsort(-size, kind="stable")
    at, sizes = start[order], size[order]
    n_long = int(np.searchsorted(-sizes, -_SHORT, side="left"))
    live = [int(np.searchsorted(-sizes, -k, side="left")) for k in range(int(min(sizes[0], _SHORT)) if len(sizes) else 0)]
    register = np.full(len(start), _ALL_ONES)
    for length in range(LONGEST_RUN):
        if length:
            register = _fed(np.r_[_ALL_ONES, register[:-1]], np.uint32(0x20))
        moving = register[order]
        for i in range(n_long):
            word = raw[at[i]:at[i] + sizes[i]]
            moving[i] = zlib.crc32(word, int(moving[i] ^ _ALL_ONES)) ^ 0xFFFFFFFF
        for k, n in enumerate(live):
            moving[n_long:n] = _fed(moving[n_long:n], raw[at[n_long:n] + k])
        register = np.empty_like(moving)
        register[order] = moving
        yield (register ^ _ALL_ONES) % np.uint32(BUCKETS)


def bucket_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """How many words each of some texts has and how many of its runs fall into each bucket, some texts at a time."""
    data, offsets = text_bytes(texts)
    raw = np.frombuffer(data.translate(ALPHANUMERIC), dtype=np.uint8)
    start, stop = spans_of(raw, offsets)
    first = np.searchsorted(start, offsets)
    for text in range(0, len(texts), _DOCUMENTS):
        edges = first[text:text + _DOCUMENTS + 1]
        n = len(edges) - 1
        counts = np.zeros(n * _PLANE, dtype=np.int64)
        for low in range(edges[0], edges[-1], _WORDS):
            high = min(low + _WORDS, edges[-1])
            before = min(LONGEST_RUN - 1, low - edges[0])
            which = np.searchsorted(edges, np.arange(low, high), side="right") - 1
            place = np.arange(low, high) - edges[which]
            for length, bucket in enumerate(_run_buckets(raw, start[low - before:high], stop[low - before:high])):
                whole = place >= length
                counts += np.bincount(which[whole] * _PLANE + bucket[before:][whole], minlength=len(counts))
        yield np.diff(edges), counts.reshape(n, _PLANE)


def corpus_counts(documents: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PLANE, dtype=np.int64)
        for rows in batches:
            for part in slices(rows):
                for _, counts in bucket_counts(column(part, "text")):
                    total += counts.sum(axis=0)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = (documents.select("text").mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most a row for each bucket
    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in found:
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of numbers from 0: axis 0 is the bit, the last axis the numbers, 64 to a word."""
    bits = int(values.max(initial=0)).bit_length()
    return np.stack([np.packbits((values >> j) & 1, axis=-1).view(np.uint64) for j in range(bits)]) if bits else \
        np.zeros((0, *values.shape[:-1], values.shape[-1] // 64), dtype=np.uint64)


def summed_gains(counts: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """The sum of count times gain for each row of counts, from bit planes."""
    gain = np.pad(gain, (0, counts.shape[1] - len(gain)))
    total = np.zeros(len(counts), dtype=np.int64)
    planes = _planes(counts)
    for sign, part in ((1, np.maximum(gain, 0)), (-1, np.maximum(-gain, 0))):
        for k, mask in enumerate(_planes(part)):
            for j, plane in enumerate(planes):
                total += sign * (np.bitwise_count(plane & mask).sum(axis=1, dtype=np.int64) << (j + k))
    return total


_WEIGHTS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])


def weigh(documents: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_words, n_features (runs of one to three words) and weight of each document.

    Both tables need a column `text`.  A null or empty text has no words and the weight 0; each of several
    equal rows has a row of its own.  An empty target gives every bucket the same share.
    """
    gain = gains(corpus_counts(documents), corpus_counts(target))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            for part in slices(found):
                done = [(n, summed_gains(counts, gain)) for n, counts in bucket_counts(column(part, "text"))]
                n = np.concatenate([words for words, _ in done])
                features = sum(np.maximum(n - k, 0) for k in range(LONGEST_RUN))
                yield batch(_WEIGHTS, part["doc_id"], n, features, np.concatenate([weight for _, weight in done]))

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def draw(weighted: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weighed documents with a score and, for those drawn, a rank from 1.

    Of the documents with `least_words` or more, `percent` in a hundred are drawn: those with the highest
    score, of equal ones the smaller doc_id.  Other rows have a null rank.  A row without an id has no score
    and comes last.
    """
    scored = without(weighted, ["score", "rank"]).withColumn("score", F.col("weight") + _noise(seed))
    fit = F.col("n_words") >= least_words
    placed, _ = ranked(keep(scored, "weights"), F.when(fit, 0).otherwise(1), F.desc_nulls_last("score"), F.col("doc_id"))
    n_fit = placed.where(fit).count()
    return placed.withColumn("rank", F.when(F.col("rank") <= n_fit * percent // 100, F.col("rank")))
