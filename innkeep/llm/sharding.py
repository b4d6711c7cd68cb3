"""Deals documents into shards of nearly equal size.

Documents are ordered by a key made from the text and, after it, the id, so that equal texts lie side by
side and a text with very many copies can still be cut anywhere.  A sample in which a document's chance
follows its size gives the quantiles that split the keys into ranges, a few dozen for each shard.  The
exact sizes of all ranges then show which of them would overfill a shard; only those are subdivided.

All of this runs on Spark's own expressions.  Once found, the edges of the shards turn any document's key
into its shard without a join.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.tables import keep, without

#: Ranges for each shard and sampled documents for each range.
RANGES, SAMPLES = 25, 20
#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Copies of one text that take a smaller share of a shard than this stay together.
TOGETHER = 0.01
#: The lower bits of a key come from the id, the others from the text.
_ID_BITS = 24
_KEY = "__key"


def _key() -> Column:
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    return (F.shiftleft(F.shiftright(text, _ID_BITS), _ID_BITS)
            .bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << _ID_BITS) - 1))))


def _measured(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit("")).cast("binary")
    return documents.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), _key().alias(_KEY))


def _numbers(values: list[int]) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _place(edges: list[int], key: str = _KEY) -> Column:
    """How many of the sorted edges are at or below the key, by halving."""
    if not edges:
        return F.lit(0)
    steps = [1 << bit for bit in reversed(range(len(edges).bit_length()))]
    bounds = _numbers(edges)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) <= F.col(key), at + step).otherwise(at))


def _group(key: int) -> int:
    return key >> _ID_BITS << _ID_BITS


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that split the rows into ranges of about equal size, from a sample weighted by size."""
    step = total / ranges / SAMPLES
    chance = F.pmod(F.xxhash64(_KEY, F.lit("sample")), F.lit(1 << 52)) / float(1 << 52)
    sample = rows.where(chance * step < F.col("size")).select(_KEY, F.greatest("size", F.lit(step)).alias("weight"))
    # The sample has a bounded number of rows, whatever the table holds.
    through = F.floor(F.sum("weight").over(Window.orderBy(_KEY)) / (step * SAMPLES))
    found = sorted(r["first"] for r in sample.withColumn("through", through).groupBy("through").agg(F.min(_KEY).alias("first")).collect())
    # A splitter inside a text's copies moves before them, unless they fill a range or more.
    alone = [key for i, key in enumerate(found) if _group(key) not in map(_group, found[max(0, i - 1):i] + found[i + 1:i + 2])]
    return sorted({_group(key) if key in set(alone) else key for key in found[1:]})


def _edges(rows: DataFrame, splitters: list[int], sizes: list[int], shards: int) -> list[int]:
    """The first key of each shard but the first."""
    before = list(accumulate(sizes, initial=0))
    total = before[-1]
    cut = [i for i, size in enumerate(sizes) if size and before[i] * shards // total != (before[i + 1] - 1) * shards // total]
    within = Window.partitionBy("range").orderBy("group", _KEY)
    keys = (rows.where(F.col("range").isin(cut)).groupBy("range", _KEY).agg(F.sum("size").alias("size"))
            .withColumn("group", F.shiftright(_KEY, _ID_BITS))
            .withColumn("before", F.get(_numbers(before), F.col("range")) + F.sum("size").over(within) - F.col("size")))
    copies = Window.partitionBy("range", "group")
    light = F.sum("size").over(copies) <= int(total * TOGETHER / shards)
    middle = (F.when(light, F.min("before").over(copies) + F.sum("size").over(copies) / 2)
              .otherwise(F.col("before") + F.col("size") / 2))
    parts = (keys.select(F.when(light, F.shiftleft("group", _ID_BITS)).otherwise(F.col(_KEY)).alias("first"),
                         F.floor(middle * shards / total).alias("shard"))
             .groupBy("shard").agg(F.min("first").alias("first")).collect())  # two rows at most for each edge
    starts = [(r["shard"], r["first"]) for r in parts]
    starts += [(before[i + 1] * shards / total, key) for i, key in enumerate(splitters)]
    last = (1 << 63) - 1
    return [min((first for at, first in starts if at >= shard), default=last) for shard in range(1, shards)]


def _plan(rows: DataFrame, shards: int) -> tuple[DataFrame, list[int], list[int]]:
    """The rows with their range, the number of rows in each range, and the edges of the shards."""
    total = rows.agg(F.sum("size")).first()[0] or 1
    splitters = _splitters(rows, total, shards * RANGES)
    rows = rows.withColumn("range", _place(splitters))
    found = {r["range"]: r for r in rows.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    sizes, counts = ([found[i][name] if i in found else 0 for i in range(len(splitters) + 1)] for name in ("size", "n"))
    return rows, counts, _edges(rows, splitters, sizes, shards) if sum(sizes) else []


def assign(documents: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (its place in the shard, from 0) of each document.

    The size is the text's UTF-8 bytes plus 16; a null text counts as empty.  Shards differ by little more
    than their largest document.  Each of several equal rows has a slot of its own, in one shard.  Other
    columns of `documents` are not looked at.
    """
    rows, counts, edges = _plan(keep(_measured(documents), "sizes"), shards)
    rows = rows.withColumn("shard", _place(edges))
    held = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    first = list(accumulate((held.get(i, 0) for i in range(shards)), initial=0))
    at = F.row_number().over(Window.partitionBy("range").orderBy(_KEY, "doc_id")) - 1
    slot = F.get(_numbers(list(accumulate(counts, initial=0))), F.col("range")) + at - F.get(_numbers(first), F.col("shard"))
    return rows.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = 40) -> None:
    """Write whole documents as Parquet into one folder for each shard, `shard=0` and so on.

    A column of the documents named `shard` gives way to the new one.
    """
    rows, _, edges = _plan(keep(_measured(documents), "sizes"), shards)
    keyed = without(documents, ["shard"]).withColumn(_KEY, _key())
    (keyed.withColumn("shard", _place(edges)).repartitionByRange("shard", _KEY).sortWithinPartitions("shard", _KEY)
     .drop(_KEY).write.partitionBy("shard").parquet(path))
