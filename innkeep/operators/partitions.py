"""Tasks of bounded size for grouping rows that are nearly all different.

Such rows don't shrink before the shuffle, so each task holds its whole part of the table.  With
a fixed number of partitions that part grows with the table; here their number grows instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Whole booking rows that one task groups: about 100 MB.
ROWS_PER_TASK = 250_000


def partitions_for(rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many partitions hold so many rows."""
    return max(1, math.ceil(rows / rows_per_task))


def spread(df: DataFrame, columns: Sequence[str], partitions: int) -> DataFrame:
    """``df`` dealt by ``columns``, so that grouping by these and any others needs no other shuffle.

    Rows of a table that fits one partition are left where they are.
    """
    return df if partitions == 1 else df.repartition(partitions, *columns)
