"""Numbering the rows of a large table in a given order."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.tables import keep

_PART, _AT = "__part", "__at"


def ranked(df: DataFrame, *order: Column) -> tuple[DataFrame, int]:
    """Rows with a column `rank`, 1 for the first in the order, and the number of rows.

    Rows are dealt out by ranges of the order and numbered within each; the sizes of the ranges before it
    give where each starts.  Equal rows get different ranks, in any order.
    """
    in_order = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this id count the rows of a partition.
    at = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = keep(in_order.withColumn(_PART, F.spark_partition_id()).withColumn(_AT, at), "ranked")
    sizes = sorted((r[_PART], r["count"]) for r in placed.groupBy(_PART).count().collect())  # a row for each partition
    starts = list(accumulate((n for _, n in sizes), initial=0))
    spark = df.sparkSession
    before = spark.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts, strict=False)],
                                   f"{_PART} int, __before long")
    rows = placed.join(F.broadcast(before), _PART)
    return rows.withColumn("rank", F.col(_AT) + F.col("__before") + 1).drop(_PART, _AT, "__before"), starts[-1]
