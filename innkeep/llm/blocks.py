"""Documents in blocks of bounded text, so that each task holds one block and what concerns it.

A job that looks up corpus-wide statistics for every word cannot hold those statistics in one place.
Instead each block asks for the fingerprints that it holds, each once, and gets the answers back.
Questions and answers travel as arrays, one for each block and bucket of fingerprints, which takes half
the room of a row for each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.tables import text_megabytes

BLOCK_MEGABYTES = 8
#: Two underscores keep the names of working columns apart from those of the data.
BLOCK = "__block"


def blocks_for(megabytes: float) -> int:
    """How many blocks so much text takes."""
    return max(1, math.ceil(megabytes / BLOCK_MEGABYTES))


def in_blocks(documents: DataFrame) -> tuple[DataFrame, float]:
    """The rows of `documents`, dealt into blocks by a column BLOCK, and the megabytes of their text.

    The deal depends only on a row's id and text, so a repeated task makes the same blocks.
    """
    megabytes = text_megabytes(documents)
    n = blocks_for(megabytes)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")
    return documents.withColumn(BLOCK, block).repartition(n, BLOCK), megabytes


def bucket_of(buckets: int, fingerprints: np.ndarray) -> np.ndarray:
    """The bucket that each fingerprint belongs to."""
    return ((fingerprints >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)


def by_bucket(buckets: int, sender: int, fingerprints: np.ndarray, *values: np.ndarray) -> pa.Table:
    """A row for each bucket that holds any of the fingerprints: bucket, sender and an array of each kind."""
    bucket = bucket_of(buckets, fingerprints)
    order = np.argsort(bucket, kind="stable")
    return _rows(bucket[order], np.full(len(order), sender), [a[order] for a in (fingerprints.view(np.int64), *values)])


def by_block(block: np.ndarray, *values: np.ndarray) -> pa.Table:
    """A row for each block: the block, a zero and an array of each kind."""
    order = np.argsort(block, kind="stable")
    return _rows(block[order], np.zeros(len(order), dtype=np.int64), [a[order] for a in values])


def _rows(key: np.ndarray, sender: np.ndarray, values: list[np.ndarray]) -> pa.Table:
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    edges = np.r_[start, len(key)].astype(np.int32)
    lists = [pa.ListArray.from_arrays(edges, pa.array(a)) for a in values]
    return pa.table([pa.array(key[start].astype(np.int32)), pa.array(sender[start].astype(np.int32)), *lists],
                    names=["key", "sender", *(f"v{i}" for i in range(len(lists)))])


def unpacked(rows: pa.Table) -> list[np.ndarray]:
    """The sender of each value in rows made above, then the values of each kind."""
    lists = [rows[name].combine_chunks() for name in rows.column_names[2:]]
    sizes = np.diff(lists[0].offsets.to_numpy()) if rows.num_rows else []
    return [np.repeat(rows["sender"].to_numpy(), sizes), *(found.flatten().to_numpy() for found in lists)]
