"""Sorted fingerprints and small counts as bytes, which take half the room of arrays of numbers.

A fingerprint has 53 bits here.  The first 21 tell its bucket and are kept as steps from one
fingerprint to the next, about two bits each; the next 24 are kept as they are, and the last 8 as a
small count, because most n-grams have few different values there.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

BITS = 53
_REST = np.uint64(32)
_PREFIXES = 1 << 21


def _first_prefix(bucket: int | np.ndarray, buckets: int) -> int | np.ndarray:
    return -(-bucket * _PREFIXES // buckets)


def edges(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted fingerprints, and where the last one ends."""
    first = _first_prefix(np.arange(buckets + 1), buckets).astype(np.uint64)
    return np.searchsorted(fingerprints, first << _REST)


def pack(fingerprints: np.ndarray, bucket: int, buckets: int) -> tuple[bytes, bytes]:
    """The sorted fingerprints of one bucket; it may hold none."""
    low, high = _first_prefix(bucket, buckets), _first_prefix(bucket + 1, buckets)
    steps = np.zeros(len(fingerprints) + high - low, dtype=bool)
    steps[(fingerprints >> _REST).astype(np.int64) - low + np.arange(len(fingerprints))] = True
    rest = fingerprints.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(steps).tobytes(), rest[:, 1:].tobytes() + pack_counts(rest[:, 0])


def unpack(steps: bytes, rest: bytes, bucket: int, buckets: int) -> np.ndarray:
    """The fingerprints that `pack` was given."""
    at = np.flatnonzero(np.unpackbits(np.frombuffer(steps, dtype=np.uint8)))
    prefix = (at - np.arange(len(at)) + _first_prefix(bucket, buckets)).astype(np.uint64)
    low = np.empty((len(at), 4), dtype=np.uint8)
    low[:, 1:] = np.frombuffer(rest, dtype=np.uint8, count=3 * len(at)).reshape(-1, 3)
    low[:, 0] = unpack_counts(rest[3 * len(at):], len(at))
    return prefix << _REST | low.view("<u4").ravel().astype(np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Whole numbers from 0, two bits each; those from 3 follow as a byte, and those from 255 in full."""
    more = counts[counts >= 3]
    bits = np.packbits(np.concatenate([(counts == 1) | (counts >= 3), counts >= 2]))
    return bits.tobytes() + np.minimum(more, 255).astype(np.uint8).tobytes() + more[more >= 255].astype("<i8").tobytes()


def unpack_counts(data: bytes, size: int) -> np.ndarray:
    """The `size` numbers that `pack_counts` was given."""
    used = -(-size // 4)
    bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8, count=used), count=2 * size)
    counts = (bits[:size] + 2 * bits[size:]).astype(np.int64)
    large = np.flatnonzero(counts == 3)
    more = np.frombuffer(data, dtype=np.uint8, count=len(large), offset=used).astype(np.int64)
    more[more == 255] = np.frombuffer(data, dtype="<i8", offset=used + len(large))
    counts[large] = more
    return counts


def messages(keys: Sequence[int], senders: Sequence[int], *columns: Sequence[bytes]) -> pa.Table:
    """A row for each message: to whom, from whom, and its bytes."""
    return pa.table([pa.array(keys, pa.int32()), pa.array(senders, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                    names=["key", "sender", *(f"v{i}" for i in range(len(columns)))])
