"""Links between records: comparing the members of groups of any size, and who reaches whom.

A large group is cut into chunks.  Members first meet those of their own chunk, which joins most near
copies.  After that, only members outside the group's main component meet the other chunks.  So the work
grows with a group's size, unless the group really falls apart, and no link is lost.  A task holds two chunks
at most and passes on only what connects its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.tables import keep

EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def connections(members: DataFrame, group: str, size: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Edges that connect all nodes which `compare` links and which share a group.

    `members` has the columns `group` and `node`.  `compare` gets rows of `meeting`, `own` and `node`, in chunks of
    at most `size` nodes, and returns edges that connect what is linked within a meeting.
    """
    counted = keep(with_members(members.select(F.col(group).alias("group"), "node"), "group"), "members")
    chunk = F.pmod(F.xxhash64(F.lit("chunk"), "node"), F.ceil(F.col("members") / size)).cast("int")
    near = keep(compare(counted.select(F.xxhash64("group", chunk).alias("meeting"), F.lit(0).alias("own"), "node")), "near")
    large = counted.where(F.col("members") > size)
    if large.isEmpty():
        return near
    label = large.join(components(near), "node", "left").withColumn("component", F.coalesce("component", "node"))
    by_component = label.groupBy("group", "component").agg(F.count("*").alias("n"))
    main = by_component.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                           (F.sum("n") - F.max("n")).alias("outside")).where("outside > 0")
    rest = label.join(main, "group").withColumns({
        "all": chunk, "out": F.pmod(F.xxhash64(F.lit("outside"), "node"), F.ceil(F.col("outside") / size)).cast("int")})

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(n) / size).cast("int") - 1))

    meet = F.xxhash64("group", "all", "out").alias("meeting")
    everyone = rest.withColumn("out", each("outside")).select(meet, F.lit(0).alias("own"), "node")
    outside = rest.where("component <> main").withColumn("all", each("members")).select(meet, F.lit(1).alias("own"), "node")
    return near.union(compare(everyone.union(outside)))


def together(rows: DataFrame, column: str = "meeting") -> DataFrame:
    """Rows dealt and sorted so that equal values of a column follow each other in one partition."""
    return rows.repartition(column).sortWithinPartitions(column)


def whole_runs(batches: Iterator[pa.RecordBatch], column: str = "meeting") -> Iterator[pa.Table]:
    """The sorted rows of a partition in tables that never cut through rows of equal value."""
    held: list[pa.RecordBatch] = []
    for rows in batches:
        if not rows.num_rows:
            continue
        values = rows[column].to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if last:
            held.append(rows.slice(0, last))
            yield pa.Table.from_batches(held)
            held = []
        elif held and held[-1][column][0] != rows[column][0]:
            yield pa.Table.from_batches(held)
            held = []
        held.append(rows.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that it reaches over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def parents(n: int, own: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, one that it is connected to over the links a-b, or itself; together a forest.

    Nodes are first joined within their own chunk.  If nodes are in the same order wherever the chunk
    meets others, those edges are the same each time, so a large group does not pile up new ones.
    """
    same = own[a] == own[b]
    near = forest(n, a[same], b[same])
    return np.where(near != np.arange(n), near, forest(n, near[a], near[b]))


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it reaches, for every node on an edge a-b.

    Alternates two steps until nothing changes: link each node's larger neighbours, then its smaller
    ones, to its smallest neighbour.  Each round is written to the shared folder.
    """
    edges = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                 .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = keep(small, "edges")
        state, before = _state(edges), state
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def with_members(rows: DataFrame, group: str) -> DataFrame:
    """Rows of groups of two or more, with their number in a column `members`."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    return rows.join(sizes, group)

