"""Finds benchmark items, whole or in part, inside documents.

An item is a set of shingles, runs of words.  A document holds it where a window as long as the item
has enough of them.  Shingles are ordered by how rare they are in the documents; a document that lacks
all of an item's few rarest ones cannot hold it, so only documents with one of those are examined.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.tables import batch, text_megabytes, without
from innkeep.llm.words import ALPHANUMERIC, Words, column, slices, windows, words_of

#: Megabytes of items that are looked for in one pass over the documents.
ITEM_MEGABYTES = 32
_COUNTS = pa.schema([("shingle", pa.int64()), ("n", pa.int64())])
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


@dataclass(frozen=True)
class Items:
    """Items by number, with the shingles of all of them in one sorted array.

    Shingle i belongs to the items owner[first[i]:first[i + 1]], and `rare` marks those that one of
    its items needs to be examined for.  `needed` shingles in a window of `size` make up an item.
    """

    lengths: tuple[int, ...]
    shingles: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    rare: np.ndarray
    ids: list[int | None]
    size: np.ndarray
    needed: np.ndarray


def _shingles(words: Words, lengths: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Fingerprint, text and first word of each run of each length, in order of place."""
    for length in lengths:
        found = windows(words, length)
        yield found.hashes, found.text, found.at, length


def prepare(items: pa.Table, shingle: int, threshold: float, frequency) -> Items:
    """Items to look for; `frequency` counts given fingerprints of given lengths in the documents."""
    words = words_of(column(items, "text"), ALPHANUMERIC)
    runs = windows(words, shingle, short=True)
    n_items = items.num_rows
    pairs = np.unique(np.stack([runs.hashes, runs.text.astype(np.uint64)]), axis=1)
    shingles, first = np.unique(pairs[0], return_index=True)
    owner = pairs[1].astype(np.int64)
    distinct = np.bincount(owner, minlength=n_items)
    needed = np.maximum(1, np.ceil(threshold * distinct - 1e-9)).astype(np.int64)
    lengths = tuple(sorted({min(shingle, n) for n in words.counts.tolist() if n}))
    number = np.repeat(np.arange(len(shingles)), np.diff(np.r_[first, len(owner)]))
    order = np.lexsort((number, frequency(shingles, lengths)[number], owner))
    rank = np.empty(len(owner), dtype=np.int64)
    rank[order] = np.arange(len(owner)) - (np.cumsum(distinct) - distinct)[owner[order]]
    prefix = rank < (distinct - needed + 1)[owner]
    rare = np.zeros(len(shingles), dtype=bool)
    rare[number[prefix]] = True
    return Items(lengths, shingles, np.r_[first, len(owner)], owner, rare,
                 column(items, "item_id").to_pylist(), np.bincount(runs.text, minlength=n_items), needed)


def _known(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each fingerprint stands in a sorted array, or -1."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == hashes, at, -1)


def _enough(at: list[int], shingle: list[int], size: int, needed: int) -> list[int]:
    """The places among `at` that lie in a window of `size` places with `needed` distinct shingles."""
    if needed == 1:
        return at
    held: dict[int, int] = defaultdict(int)
    out, begin, done = [], 0, 0
    for end, place in enumerate(at):
        held[shingle[end]] += 1
        while at[begin] <= place - size:
            held[shingle[begin]] -= 1
            if not held[shingle[begin]]:
                del held[shingle[begin]]
            begin += 1
        if len(held) >= needed:
            out += at[max(begin, done):end + 1]
            done = end + 1
    return out


def search(texts: pa.Array, items: Items) -> tuple[np.ndarray, dict[int, tuple[list[tuple[int, int]], list[int]]]]:
    """Each text's number of words, and for texts that hold items: spans of words, and item numbers."""
    words = words_of(texts, ALPHANUMERIC)
    hits: dict[int, dict[int, list[tuple[int, int, int]]]] = defaultdict(lambda: defaultdict(list))
    for hashes, text, at, length in _shingles(words, items.lengths):
        number = _known(items.shingles, hashes)
        here = np.flatnonzero(number >= 0)
        examined = np.zeros(len(texts), dtype=bool)
        examined[text[here[items.rare[number[here]]]]] = True
        here = here[examined[text[here]]]
        for t, a, n in zip(text[here].tolist(), at[here].tolist(), number[here].tolist(), strict=True):
            for item in items.owner[items.first[n]:items.first[n + 1]].tolist():
                hits[t][item].append((a, n, length))
    found = {}
    for t, by_item in hits.items():
        spans, held = set(), []
        for item, places in by_item.items():
            passed = _enough([p[0] for p in places], [p[1] for p in places], int(items.size[item]), int(items.needed[item]))
            if passed:
                held.append(item)
                spans.update((a, a + places[0][2]) for a in passed)
        if held:
            found[t] = merged(sorted(spans)), held
    return words.counts, found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, stop in spans:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], stop)
        else:
            out.append((start, stop))
    return out


def _frequencies(documents: DataFrame, shingles: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    """How often each of the sorted shingles occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), dtype=np.int64)
        for rows in batches:
            for part in slices(rows):
                for hashes, *_ in _shingles(words_of(part["text"], ALPHANUMERIC), lengths):
                    number = _known(shared.value, hashes)
                    total += np.bincount(number[number >= 0], minlength=len(total))
        some = np.flatnonzero(total)
        yield batch(_COUNTS, some, total[some])

    out = np.zeros(len(shingles), dtype=np.int64)
    counts = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n"))
    for number, n in counts.toLocalIterator():  # at most a row for each shingle of these items
        out[number] = n
    return out


def find_items(documents: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """All rows and columns of `documents`, with what they hold of `items` (item_id, text) behind them.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.  An item
    is held where a window of its length has a share of `threshold` of its distinct shingles, and at
    least one.  An item of fewer words than a shingle, but not none, is one shingle.  Adds n_words,
    spans (ranges of words that found shingles cover, in order and apart) and items (ids of the
    items held, each once).  A null text has no words.  Columns of these names, in any case, give way.
    """
    return _found(documents, items, search, lambda some: prepare(
        some, shingle, threshold, lambda known, lengths: _frequencies(documents, known, lengths)))


def _found(documents: DataFrame, items: DataFrame, search: Callable, prepare: Callable) -> DataFrame:
    """`documents` with n_words, spans and items behind them, as `search` finds them for prepared items."""
    items = items.select("item_id", "text").where("text IS NOT NULL")
    parts = max(1, math.ceil(text_megabytes(items) / ITEM_MEGABYTES))
    found = without(documents, ["n_words", "spans", "items"]).withColumns(
        {"n_words": F.lit(0).cast("long"), "spans": F.lit(None).cast("array<struct<start:long,stop:long>>"),
         "items": F.lit(None).cast("array<long>")})
    for i in range(parts):  # one, unless there are very many items
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i).toArrow()
        found = _look_for(found, prepare(some), search)
    return found.withColumns({"spans": F.coalesce("spans", F.array().cast("array<struct<start:long,stop:long>>")),
                              "items": F.coalesce("items", F.array().cast("array<long>"))})


def _look_for(documents: DataFrame, items: Items | Passages, search: Callable) -> DataFrame:
    """Add these items to n_words, spans and items, the last three columns of `documents`."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in slices(rows):
                counts, found = search(column(part, "text"), shared.value)
                spans, held = part["spans"], part["items"]
                if found:
                    spans, held = spans.to_pylist(), held.to_pylist()
                    for t, (more, numbers) in found.items():
                        before = [(s["start"], s["stop"]) for s in spans[t] or []]
                        spans[t] = [{"start": a, "stop": b} for a, b in merged(sorted(before + more))]
                        ids = {shared.value.ids[n] for n in numbers} - {None}
                        held[t] = sorted(ids.union(held[t] or []))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-3], pa.array(counts, pa.int64()), pa.array(spans, _SPANS),
                     pa.array(held, pa.list_(pa.int64()))], names=part.schema.names)

    return documents.mapInArrow(look, documents.schema)


@dataclass(frozen=True)
class Passages:
    """Windows of items, each filed under its rarest word: word i has the windows first[i]:first[i + 1].

    A window is a fingerprint with its length and the place of that word in it; items hold[i]:hold[i + 1] of
    `owner` hold the window of distinct fingerprint i.
    """

    words: np.ndarray
    first: np.ndarray
    window: np.ndarray
    place: np.ndarray
    length: np.ndarray
    distinct: np.ndarray
    hold: np.ndarray
    owner: np.ndarray
    ids: list[int | None]


def prepare_passages(items: pa.Table, size: int, frequency) -> Passages:
    """All windows of `size` words of all items; `frequency` counts given words in the documents.

    A document that holds a window holds all its words, so the rarest one is enough to find it by.
    """
    words = words_of(column(items, "text"), ALPHANUMERIC)
    runs = windows(words, size, short=True)
    length = np.minimum(size, words.counts)[runs.text]
    one = windows(Words(words.hashes, np.arange(len(words.hashes) + 1)), 1).hashes  # of each word by itself
    known, number = np.unique(one, return_inverse=True)
    rarity = np.lexsort((known, frequency(known, (1,))))
    rank = np.empty(len(known), dtype=np.int64)
    rank[rarity] = np.arange(len(known))
    start = words.first[runs.text] + runs.at
    place, least = np.zeros(len(start), dtype=np.int64), rank[number[start]] if len(start) else np.zeros(0, dtype=np.int64)
    for i in range(1, size):
        inside = np.flatnonzero(i < length)
        here = rank[number[start[inside] + i]]
        rarer = here < least[inside]
        place[inside[rarer]], least[inside[rarer]] = i, here[rarer]
    owners = np.unique(np.stack([runs.hashes, runs.text.astype(np.uint64)]), axis=1)
    distinct, hold = np.unique(owners[0], return_index=True)
    _, once = np.unique(runs.hashes, return_index=True)
    once = once[np.argsort(one[start[once] + place[once]], kind="stable")]
    by_word, first = np.unique(one[start[once] + place[once]], return_index=True)
    return Passages(by_word, np.r_[first, len(once)], runs.hashes[once], place[once], length[once],
                    distinct, np.r_[hold, owners.shape[1]], owners[1].astype(np.int64), column(items, "item_id").to_pylist())


def search_passages(texts: pa.Array, wanted: Passages) -> tuple[np.ndarray, dict[int, tuple[list[tuple[int, int]], list[int]]]]:
    """Each text's number of words, and for texts that hold windows: spans of words, and item numbers."""
    words = words_of(texts, ALPHANUMERIC)
    one = windows(Words(words.hashes, np.arange(len(words.hashes) + 1)), 1).hashes
    number = _known(wanted.words, one)
    at = np.flatnonzero(number >= 0)
    many = wanted.first[number[at] + 1] - wanted.first[number[at]]
    which = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - wanted.first[number[at]], many)
    start = np.repeat(at, many) - wanted.place[which]
    text = np.searchsorted(words.first, np.repeat(at, many), side="right") - 1
    inside = (start >= words.first[text]) & (start + wanted.length[which] <= words.first[text + 1])
    which, start, text = which[inside], start[inside], text[inside]
    same = np.zeros(len(which), dtype=bool)
    for length in np.unique(wanted.length[which]).tolist():
        found = windows(words, length)
        hashes = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
        hashes[words.first[found.text] + found.at] = found.hashes
        here = np.flatnonzero(wanted.length[which] == length)
        same[here] = hashes[start[here]] == wanted.window[which[here]]
    spans, held = defaultdict(set), defaultdict(set)
    for t, a, n in zip(text[same].tolist(), (start - words.first[text])[same].tolist(), which[same].tolist(), strict=True):
        spans[t].add((a, a + int(wanted.length[n])))
        i = np.searchsorted(wanted.distinct, wanted.window[n])
        held[t].update(wanted.owner[wanted.hold[i]:wanted.hold[i + 1]].tolist())
    return words.counts, {t: (merged(sorted(found)), sorted(held[t])) for t, found in spans.items()}


def find_passages(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """All rows and columns of `documents`, with the runs of `size` words that they share with `items`.

    Words, and the columns n_words, spans and items, are those of `find_items`; an item is listed if any
    run of `size` of its words occurs in the document.  An item of fewer words, but not none, is one run.
    """
    return _found(documents, items, search_passages, lambda some: prepare_passages(
        some, size, lambda known, lengths: _frequencies(documents, known, lengths)))
