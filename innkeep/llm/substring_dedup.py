"""Removes long passages that an earlier document already holds.

A count-min sketch of the windows of all documents, merged from one sketch a partition, tells which
windows may repeat.  Its counts are never too low, so the second pass needs to group only those
windows, exactly, and loses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.blocks import BLOCK, blocks_for, by_block, by_bucket, in_blocks, unpacked
from innkeep.llm.sketch import frequent
from innkeep.llm.tables import without
from innkeep.llm.words import AS_WRITTEN, CHECK_BASE, Words, column, slices, windows, words_in, words_of

#: Stands for a missing document id: such a document is later than all others.
LAST = 2**63 - 1
#: Bytes of text that a word takes with the space after it, to size the sketch.
_BYTES_A_WORD = 6



def _first_docs(window: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct window, the smallest id of its documents, and where that one stands."""
    order = np.lexsort((doc, window))
    order = order[np.r_[True, np.diff(window[order]) != 0][:len(order)]]
    return window[order], doc[order], order


def covered(words: Words, start: np.ndarray, size: int) -> np.ndarray:
    """Which of all words lie in one of the windows of `size` words that begin at word `start`."""
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + size, -1)
    return np.cumsum(edges)[:-1] > 0


def remove_repeated_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """All rows and columns of `documents`, their text less every repeated window of `size` words.

    Also adds n_words, the words of the whole text, and n_removed; columns of these names give way.  A
    word goes if any window over it also starts in a document of a smaller id.  Windows are judged
    on the input.  Where words go, the rest are joined by one space; other texts stay as they are.
    A null text stays null and has no words.  Rows without an id come after all others, and rows of
    one id don't count against each other.
    """
    documents = without(documents, ["n_words", "n_removed"])
    blocks, megabytes = in_blocks(documents)
    buckets = blocks_for(megabytes)

    def all_windows(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(rows):
            yield windows(words_of(part["text"], AS_WRITTEN), size).hashes

    sketch = frequent(documents.select("text"), all_windows, megabytes * 1e6 / _BYTES_A_WORD, 2)
    shared = documents.sparkSession.sparkContext.broadcast(sketch)

    def seen(rows: pa.Table) -> pa.Table:
        words = words_in(rows, AS_WRITTEN)
        found = windows(words, size)
        maybe = np.flatnonzero(shared.value.may_contain(found.hashes))
        ids = column(rows, "doc_id").fill_null(LAST).to_numpy()
        window, doc, at = _first_docs(found.hashes[maybe], ids[found.text[maybe]])
        check = windows(words, size, base=CHECK_BASE).hashes[maybe[at]] >> np.uint64(48)
        return by_bucket(buckets, column(rows, BLOCK)[0].as_py(), window, check.astype(np.uint16).view(np.int16), doc)

    def answer(rows: pa.Table) -> pa.Table:
        block, window, check, doc = unpacked(rows)
        order = np.lexsort((doc, check, window))
        block, window, check, doc = block[order], window[order], check[order], doc[order]
        new = np.r_[True, (np.diff(window) != 0) | (np.diff(check) != 0)][:len(window)]
        first = doc[new][np.cumsum(new) - 1] if len(doc) else doc
        later = first < doc
        return by_block(block[later], window[later], first[later])

    def strip(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        words = words_in(rows, AS_WRITTEN)
        found = windows(words, size)
        ids = column(rows, "doc_id").fill_null(LAST).to_numpy()
        _, elsewhere, first_elsewhere = unpacked(earlier)
        window = np.r_[found.hashes, elsewhere.view(np.uint64)]
        doc = np.r_[ids[found.text], first_elsewhere]
        known, first, _ = _first_docs(window, doc)
        repeated = first[np.searchsorted(known, found.hashes)] < ids[found.text]
        gone = covered(words, words.first[found.text[repeated]] + found.at[repeated], size)
        removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
        texts = column(rows, "text").to_pylist()
        for i in np.flatnonzero(removed):
            stay = ~gone[words.first[i]:words.first[i + 1]]
            texts[i] = b" ".join(compress(texts[i].encode().split(), stay)).decode()
        kept = rows.drop_columns([BLOCK])
        at = kept.schema.get_field_index("text")
        return (kept.set_column(at, kept.schema.field(at), pa.array(texts, kept.schema.field(at).type))
                .append_column("n_words", pa.array(words.counts, pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64())))

    asked = blocks.groupBy(BLOCK).applyInArrow(seen, "key int, sender int, v0 array<long>, v1 array<short>, v2 array<long>")
    earlier = asked.groupBy("key").applyInArrow(answer, "key int, sender int, v0 array<long>, v1 array<long>")
    schema = blocks.drop(BLOCK).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return blocks.groupBy(BLOCK).cogroup(earlier.groupBy("key")).applyInArrow(strip, schema)
