"""Groups embeddings that point almost the same way.

An inverted multi-index cuts each vector in halves and quantises each half with its own codebook; the
pairs of codewords form a grid of cells, finer for larger tables.  A vector looks for others in the cells
nearest to it, visited in order of distance.  It visits as many as a sample needs to find its share of
neighbours: true ones from the whole table, and made ones that are as far away as a link can be, so that
tables with few neighbours are measured too.  Exact cosines decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.graph import components, forest, together, whole_runs
from innkeep.llm.tables import batch, keep
from innkeep.llm.words import column

#: Vectors that codebooks and the number of visits are fitted on, and the share of their neighbours that
#: visits must find.  Both vectors of a pair look for each other, so hardly any pair is missed by both.
SAMPLE = 6_000
RECALL = 0.99
#: Partners made for the sampled vectors, several for each where the sample is small.
PARTNERS = 20_000
#: Vectors for each cell of the grid, and the fewest and most codewords of a half.
OCCUPANCY = 200
CODEWORDS = 4, 256
#: Vectors of a cell, and vectors looking into it, that one task compares.
CHUNK = 512

_PROBES = pa.schema([("node", pa.int64()), ("label", pa.int64()), ("cell", pa.int32()), ("home", pa.int32())])
_NEEDED = pa.schema([("width", pa.int32()), ("node", pa.int64()), ("visits", pa.int32()), ("n", pa.int64())])
_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1."""
    rows = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means."""
    words = rows[np.random.default_rng(7).choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(rows, words).argmin(axis=1)
        for i in np.unique(nearest):
            words[i] = rows[nearest == i].mean(axis=0)
    return words


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(axis=1)[:, None] - 2 * rows @ words.T + (words ** 2).sum(axis=1)


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves, and how many cells each vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances of each vector's halves from all codewords."""
        half = rows.shape[1] // 2
        return _distances(rows[:, :half], self.first), _distances(rows[:, half:], self.second)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """The cells that each vector visits, its own first and then the next nearest.

        Codewords of each half are put in order.  The cell at places i and j of the two orders comes after all
        those at lower places, so only cells with (i + 1) * (j + 1) <= visits can be among the first.
        """
        first, second = self.halves(rows)
        i, j = np.indices((first.shape[1], second.shape[1])).reshape(2, -1)
        early = (i + 1) * (j + 1) <= self.visits
        i, j = i[early], j[early]
        one, two = first.argsort(axis=1, kind="stable")[:, i], second.argsort(axis=1, kind="stable")[:, j]
        total = np.take_along_axis(first, one, axis=1) + np.take_along_axis(second, two, axis=1)
        nearest = total.argsort(axis=1, kind="stable")[:, :self.visits]
        return np.take_along_axis(one * second.shape[1] + two, nearest, axis=1).astype(np.int32)

    def home(self, rows: np.ndarray) -> np.ndarray:
        """Each vector's own cell."""
        first, second = self.halves(rows)
        return first.argmin(axis=1) * second.shape[1] + second.argmin(axis=1)

    def place(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells each vector visits until it reaches the given one."""
        found = [np.zeros(0, np.int64)]
        step = max(1, (1 << 22) // (len(self.first) * len(self.second)))
        for at in range(0, len(rows), step):
            first, second = self.halves(rows[at:at + step])
            total = (first[:, :, None] + second[:, None, :]).reshape(len(first), -1)
            found.append((total < np.take_along_axis(total, cells[at:at + step, None], axis=1)).sum(axis=1) + 1)
        return np.concatenate(found)


def fit(rows: np.ndarray, total: int, least: float) -> MultiIndex:
    """Codebooks for a table of `total` vectors, and the visits that find partners made at a cosine of `least`.

    Every other vector is for the codebooks; the rest, which they don't know, get the partners.
    """
    half = rows.shape[1] // 2
    size = int(np.clip(np.ceil(np.sqrt(total / OCCUPANCY)), *CODEWORDS))
    index = MultiIndex(codebook(rows[::2, :half].copy(), size), codebook(rows[::2, half:].copy(), size), 1)
    rows = np.resize(rows[1::2] if len(rows) > 1 else rows, (PARTNERS, rows.shape[1]))
    aside = np.random.default_rng(3).normal(size=rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    partners = least * rows + np.sqrt(max(0.0, 1 - least ** 2)) * aside
    return replace(index, visits=int(np.quantile(index.place(rows, index.home(partners)), RECALL, method="higher")))


def with_visits(nodes: DataFrame, indexes: dict[int, MultiIndex], samples: dict[int, pa.Table], least: float) -> dict[int, MultiIndex]:
    """The indexes, with more visits where a sample's true neighbours need them.

    The sampled vectors are compared with all of `nodes` that have their label.  Each one counts alike,
    however many neighbours it has, so large groups don't hide what small ones miss.
    """
    asking = {}
    for width, sample in samples.items():
        node, label, rows = column(sample, "node").to_numpy(), column(sample, "label").to_numpy(), _matrix(column(sample, "embedding"))
        asking |= {one: (width, node[label == one], rows[label == one]) for one in np.unique(label)}
    shared = nodes.sparkSession.sparkContext.broadcast((indexes, asking))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes, asking = shared.value
        for found in (part.slice(at, 1000) for part in batches for at in range(0, part.num_rows, 1000)):
            labels = found["label"].to_numpy()
            for label in np.unique(labels):
                if label not in asking:
                    continue
                width, node, rows = asking[label]
                some = found.filter(pa.array(labels == label))
                others = _matrix(some["embedding"])
                a, b = np.nonzero((rows @ others.T >= least) & (node[:, None] != some["node"].to_numpy()))
                if len(a):
                    pairs, n = np.unique(np.stack([a, indexes[width].home(others)[b]]), axis=1, return_counts=True)
                    yield batch(_NEEDED, np.full(len(n), width), node[pairs[0]], indexes[width].place(rows[pairs[0]], pairs[1]), n)

    each = nodes.select("node", "label", "embedding").mapInArrow(compare, "width int, node long, visits int, n long")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("width", "node"))
    needed = each.withColumn("share", share).groupBy("width", "visits").agg(F.sum("share").alias("share")).orderBy("visits").collect()
    found = {}
    for width, index in indexes.items():
        visits, shares = np.array([(r.visits, r.share) for r in needed if r.width == width] or [(1, 1.0)]).T
        enough = visits[np.searchsorted(np.cumsum(shares), RECALL * shares.sum())]
        found[width] = replace(index, visits=max(index.visits, int(enough)))
    return found


def near_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of `embeddings` (vec_id, embedding, label).

    Two vectors of one label are linked if their cosine is at least `least`.  A vector that is null,
    empty, zero or holds a null or non-finite number links with nothing, and neither does a row without
    a label; vectors of different lengths never link.  component_id is the smallest vec_id that links
    reach, and kept marks the row of that id.
    """
    spark = embeddings.sparkSession
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    group = F.when(F.coalesce(usable, F.lit(False)) & F.col("label").isNotNull(), F.xxhash64("label", F.size("embedding")))
    rows = embeddings.select("vec_id", "embedding", group.alias("label"))
    rows = rows.withColumn("node", F.when(F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    nodes = keep(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("low"),
        F.count("*").alias("copies")), "vectors")

    samples, indexes = {}, {}
    for width, total in nodes.groupBy(F.size("embedding")).count().collect():
        sample = nodes.where(F.size("embedding") == width).select("node", "label", "embedding")
        sample = sample.where(F.rand(11) < 2 * SAMPLE / total).limit(SAMPLE) if total > SAMPLE else sample
        samples[width] = sample.toArrow()
        indexes[width] = fit(_matrix(column(samples[width], "embedding")), total, least)
    shared = spark.sparkContext.broadcast(with_visits(nodes, indexes, samples, least))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            widths_ = np.diff(found["embedding"].offsets.to_numpy())
            for width in np.unique(widths_):
                some = found.filter(pa.array(widths_ == width))
                cells = shared.value[width].cells(_matrix(some["embedding"]))
                visits = cells.shape[1]
                at = pa.array(np.repeat(np.arange(len(cells)), visits))
                yield batch(_PROBES, some["node"].take(at), some["label"].take(at), cells.ravel(), np.repeat(cells[:, 0], visits))

    probes = nodes.select("node", "label", "embedding").mapInArrow(probe, "node long, label long, cell int, home int")
    visits = probes.withColumn("cell_key", F.xxhash64("label", "cell"))
    at_home = F.col("cell") == F.col("home")
    sizes = visits.groupBy("cell_key").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("lookers"),
                                           F.ceil(F.count(F.when(at_home, 1)) / CHUNK).cast("int").alias("homes")).where("homes > 0")
    visits = visits.join(sizes, "cell_key")
    chunk = {name: F.pmod(F.xxhash64(F.lit(name), "node"), F.col(name)).cast("int") for name in ("lookers", "homes")}
    looking = visits.select("*", F.explode(F.sequence(F.lit(0), F.col("homes") - 1)).alias("other"), F.lit(False).alias("housed")
                            ).withColumn("meeting", F.xxhash64("cell_key", chunk["lookers"], "other"))
    housed = visits.where(at_home).select("*", F.explode(F.sequence(F.lit(0), F.col("lookers") - 1)).alias("other"), F.lit(True).alias("housed")
                                          ).withColumn("meeting", F.xxhash64("cell_key", "other", chunk["homes"]))
    met = looking.union(housed).select("meeting", "housed", "node", "home").join(
        nodes.select("node", "embedding", "copies"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in whole_runs(batches):
            meeting, node, copies, home = (column(found, c).to_numpy() for c in ("meeting", "node", "copies", "home"))
            is_home = column(found, "housed").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, np.diff(meeting) != 0, True])
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                homes, lookers = (np.flatnonzero(is_home[start:stop] == side) + start for side in (True, False))
                if not len(homes) or not len(lookers):
                    continue
                vectors = _matrix(column(found.slice(start, stop - start), "embedding"))
                close = vectors[lookers - start] @ vectors[homes - start].T >= least
                close &= node[lookers][:, None] != node[homes]
                a, b = np.nonzero(close)
                # A home whose own visits miss the looker's cell would never count this link itself.
                linked, which = np.unique(b, return_inverse=True)
                seen = shared.value[vectors.shape[1]].cells(vectors[homes[linked] - start])
                missed = ~(seen[which] == home[lookers][a][:, None]).any(axis=1)
                links = np.bincount(lookers[a] - start, copies[homes][b], stop - start) + np.bincount(
                    homes[b][missed] - start, copies[lookers][a][missed], stop - start)
                reached = forest(stop - start, lookers[a] - start, homes[b] - start)
                some = np.flatnonzero((links > 0) | (reached != np.arange(stop - start)))
                yield batch(_FOUND, node[start + some], node[start + reached[some]], links[some].astype(np.int64))

    found = keep(together(met).mapInArrow(compare, "a long, b long, links long"), "links")
    linked = keep(components(found.select("a", "b")), "linked")
    low = nodes.select("node", "low").join(linked, "node").groupBy("component").agg(F.min("low").alias("low"))
    lowest = linked.join(low, "component").select("node", F.col("low").alias("reached"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    of_node = nodes.select("node", "low", "copies").join(lowest, "node", "left").join(links, "node", "left").select(
        "node", F.coalesce("reached", "low").alias("low"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("low", "vec_id")
    return rows.select("vec_id", "node").join(of_node, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
