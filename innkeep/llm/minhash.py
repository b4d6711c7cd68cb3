"""Groups documents whose sets of shingles are nearly equal.

Circulant MinHash needs two permutations only: one shuffles the shingles, the other is shifted round by
one place for each coordinate of a signature.  Documents that agree in a band of coordinates are
candidates.  Whole signatures sort out most of them, and full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.graph import EDGES, components, connections, parents, together, whole_runs
from innkeep.llm.sketch import frequent
from innkeep.llm.tables import batch, keep
from innkeep.llm.words import LOWER, column, mix, slices, windows, words_of

#: Coordinates in a band, and bands.  Sets of similarity 0.8 share no band once in 20,000 times.
BAND, BANDS = 5, 25
#: Standard errors by which a signature's estimate may fall short of the threshold.
SLACK = 4.5
#: Members of a group that are compared with each other in a task, or with as many others.
CHUNK = 64

_SIGNED = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                     ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])
_SETS = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])


def _shuffled(x: np.ndarray) -> np.ndarray:
    """A permutation of all 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of BAND * BANDS coordinates for each non-empty set; set i begins at shingle first[i]."""
    place = (mix(shingles) >> np.uint64(32)).astype(np.uint32)  # the first permutation
    return np.stack([np.minimum.reduceat(_shuffled(place + np.uint32(shift)), first)
                     for shift in range(BAND * BANDS)], axis=1)


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts one after another, how many each text has, and each set's fingerprint."""
    found = windows(words_of(texts, LOWER), size, short=True)
    order = np.lexsort((found.hashes, found.text))
    text, hashes = found.text[order], found.hashes[order]
    new = np.r_[True, (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])][:len(text)]
    text, hashes = text[new], hashes[new]
    counts = np.bincount(text, minlength=len(texts))
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
    ends = np.cumsum(counts)
    return hashes, counts, mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))


def _sign(documents: DataFrame, size: int) -> DataFrame:
    """A row for each document; `node` stands for its set and is null without words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            for part in slices(found):
                shingles, counts, node = _sets(part["text"], size)
                some = np.flatnonzero(counts)
                bands = np.zeros((len(counts), BANDS), dtype=np.int64)
                short = np.full(len(counts), None, dtype=object)
                if len(some):
                    signed = signatures(shingles, (np.cumsum(counts) - counts)[some])
                    keys = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    for i in range(BAND):
                        keys = mix(keys ^ signed[:, i::BAND])
                    bands[some] = keys.view(np.int64)
                    short[some] = [row.tobytes() for row in signed.astype(np.uint8)]
                edges = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
                yield batch(_SIGNED, part["doc_id"], part["text_key"], counts, pa.array(node.view(np.int64), mask=counts == 0),
                            pa.ListArray.from_arrays(edges, bands.ravel()), pa.array(short, pa.binary()))

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        rows, "doc_id long, text_key long, n_shingles long, node long, bands array<long>, signature binary")


def _plausible(nodes: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all sets whose signatures may belong to similar sets."""
    least = percent / 100 - SLACK * np.sqrt(percent / 100 * (1 - percent / 100) / (BAND * BANDS))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches):
            rows = rows.sort_by([("meeting", "ascending"), ("node", "ascending")])
            meeting, own, node, size = (column(rows, c).to_numpy() for c in ("meeting", "own", "node", "n_shingles"))
            signed = np.frombuffer(b"".join(column(rows, "signature").to_pylist()), np.uint8).reshape(len(node), -1)
            pairs = [np.zeros((2, 0), dtype=np.int64)]
            for apart in range(1, len(node)):
                a = np.flatnonzero(meeting[apart:] == meeting[:-apart])
                if not len(a):
                    break
                b = a + apart
                fits = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
                a, b = a[fits], b[fits]
                alike = (signed[a] == signed[b]).mean(axis=1) >= least
                pairs.append(np.stack([a[alike], b[alike]]))
            a, b = np.concatenate(pairs, axis=1)
            label = parents(len(node), own, a, b)
            linked = np.flatnonzero(label != np.arange(len(node)))
            yield batch(EDGES, node[linked], node[label[linked]])

    def compare(meetings: DataFrame) -> DataFrame:
        signed = meetings.join(nodes.select("node", "n_shingles", "signature"), "node")
        return together(signed.select("meeting", "own", "node", "n_shingles", "signature")).mapInArrow(edges, "a long, b long")

    return connections(nodes.select("node", F.explode("bands").alias("band")), "band", CHUNK, compare)


def _similar(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection is at least `percent` of their union."""
    size = np.array([len(s) for s in sets])
    shingle, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = times[number] > 1
    column_of = (np.cumsum(times > 1) - 1)[number[shared]]
    owner, common = owner[shared], np.zeros((len(sets), len(sets)))
    for start in range(0, int((times > 1).sum()), 1 << 14):
        here = (column_of >= start) & (column_of < start + (1 << 14))
        held = np.zeros((len(sets), 1 << 14), dtype=np.float32)
        held[owner[here], column_of[here] - start] = 1
        common += held @ held.T
    union = size[:, None] + size - common
    return np.nonzero(np.triu(100 * common >= percent * union, 1))


def _links(groups: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that connect all truly similar sets within groups (node, component) of plausible ones."""

    def fingerprints(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield rows["node"].to_numpy().view(np.uint64)

    wanted = documents.sparkSession.sparkContext.broadcast(
        frequent(groups.select("node"), fingerprints, groups.count(), 1))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in slices(rows):
                shingles, counts, node = _sets(part["text"], size)
                ends = np.cumsum(counts)
                some = np.flatnonzero((counts > 0) & wanted.value.may_contain(node))
                some = some[np.unique(node[some], return_index=True)[1]]
                yield batch(_SETS, node[some].view(np.int64), [shingles[ends[i] - counts[i]:ends[i]].tobytes() for i in some])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches):
            rows = rows.sort_by([("meeting", "ascending"), ("node", "ascending")])
            meeting, own, node = (column(rows, c).to_numpy() for c in ("meeting", "own", "node"))
            found = [np.frombuffer(s, np.uint64) for s in column(rows, "shingles").to_pylist()]
            cuts = np.flatnonzero(np.r_[True, np.diff(meeting) != 0, True])
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                label = parents(stop - start, own[start:stop], *_similar(found[start:stop], percent)) + start
                linked = np.flatnonzero(label != np.arange(start, stop)) + start
                if len(linked):
                    yield batch(EDGES, node[linked], node[label[linked - start]])

    full = (documents.select("text").mapInArrow(sets, "node long, shingles binary")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))

    def compare(meetings: DataFrame) -> DataFrame:
        return together(meetings.join(full, "node").select("meeting", "own", "node", "shingles")).mapInArrow(edges, "a long, b long")

    return connections(groups, "component", CHUNK, compare)


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, kept, text_key and group for each row of `documents`.

    Two documents are linked if their sets of word shingles have an intersection of at least `percent`
    of the union.  A text of fewer words than a shingle is one shingle; one without words, or null, has
    none and links with nothing.  component_id is the smallest doc_id that links reach, and kept marks
    the document of that id.  A row without an id is kept only if no linked row has one.  text_key is a
    hash of the text, and group is the same for linked documents, whatever their ids; null without words.
    """
    signed = keep(_sign(documents, shingle), "signatures")
    nodes = keep(signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("low"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature"), F.count("*").alias("copies")), "sets")
    groups = keep(components(_plausible(nodes, percent)), "groups")
    linked = keep(components(_links(groups, documents, shingle, percent)), "linked")
    low = nodes.select("node", "low").join(linked, "node").groupBy("component").agg(F.min("low").alias("low"))
    of_node = linked.join(low, "component").select("node", "low", "component").union(
        nodes.where("copies > 1").join(linked, "node", "left_anti").select("node", "low", "node"))
    component = F.coalesce("low", "doc_id")
    return signed.join(of_node, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_key", F.coalesce("component", "node").alias("group"))


def drop_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `documents`, one of each group of near duplicates: that of the smallest doc_id.

    Rows without words all stay, but for exact repeats of a row's id and text.
    """
    found = near_duplicates(documents, shingle, percent)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    chosen = found.groupBy("group", F.when(F.col("group").isNull(), rank).alias("alone")).agg(F.min(rank).alias("one"))
    stay = chosen.select(F.col("one.doc_id").alias("__id"), F.col("one.text_key").alias("__key")).distinct()
    keyed = documents.withColumn("__key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(stay["__id"]) & (keyed["__key"] == stay["__key"])
    return keyed.join(stay, same, "left_semi").dropDuplicates(["doc_id", "__key"]).drop("__key")
