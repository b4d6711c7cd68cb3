"""Looking forward and back along each key's events in time.

Both operators here put a key's rows in time order and walk them once, so a key with many
events never multiplies rows as a join on time ranges would.  All rows of one key would meet in one
task; keys with more than ``rows_per_task`` rows are therefore cut into hours.  What one hour
must know of its neighbours is added to it as a single extra row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.skew import ROWS_PER_TASK, hot_keys

_HOUR, _KIND = "_hour", "_kind"


def _in_hours(df: DataFrame, hot: DataFrame, key: str, at: str) -> DataFrame:
    """Rows with the hour they fall in if their key is a hot one or missing, else null."""
    hour = F.when(F.col("_salts").isNotNull() | F.col(key).isNull(), F.date_trunc("hour", F.col(at)))
    return df.join(F.broadcast(hot), key, "left").withColumn(_HOUR, hour).drop("_salts")


def with_next_time(events: DataFrame, key: str, at: str, ties: Sequence[str], name: str,
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Events with the time of their key's next event, null for the last, as column ``name``.

    A key's events are ordered by ``at``, then by the ``ties`` columns.
    """
    cut = _in_hours(events, hot_keys(events.select(key), key, rows_per_task), key, at)
    hours = cut.where(F.col(_HOUR).isNotNull()).groupBy(key, _HOUR).agg(F.min(at).alias(at))
    following = F.lead(at).over(Window.partitionBy(key).orderBy(_HOUR))
    ends = hours.withColumn(at, following).where(F.col(at).isNotNull()).withColumn(_KIND, F.lit(1))
    rows = cut.withColumn(_KIND, F.lit(0)).unionByName(ends, allowMissingColumns=True)
    order = Window.partitionBy(key, _HOUR).orderBy(_KIND, at, *ties)
    return rows.withColumn(name, F.lead(at).over(order)).where(F.col(_KIND) == 0).select(*events.columns, name)


def as_of(rows: DataFrame, events: DataFrame, key: str, at: str, event_at: str, ties: Sequence[str],
          name: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each row with its key's latest event at or before the row's time, as a struct ``name``.

    The struct is null before the key's first event, for a key without events and for a row without a
    key or time.  As many rows come out as went in.
    """
    hot = hot_keys(rows.select(key).unionByName(events.select(key)), key, rows_per_task)
    order: list[Column | str] = ["_at", _KIND, *[f"_event.{c}" for c in ties]]
    left = _in_hours(rows, hot, key, at).select(
        key, _HOUR, F.col(at).alias("_at"), F.lit(2).alias(_KIND), F.struct(*rows.columns).alias("_row"))
    told = _in_hours(events, hot, key, event_at).where(F.col(event_at).isNotNull()).select(
        key, _HOUR, F.col(event_at).alias("_at"), F.lit(1).alias(_KIND), F.struct(*events.columns).alias("_event"))
    # Each hour of a hot key opens with the last event of the hours before it.
    latest = F.max_by("_event", F.struct("_at", *[f"_event.{c}" for c in ties]))
    hours = (told.where(F.col(_HOUR).isNotNull()).groupBy(key, _HOUR).agg(latest.alias("_event"))
             .unionByName(left.where(F.col(_HOUR).isNotNull()).select(key, _HOUR).distinct(), allowMissingColumns=True)
             .groupBy(key, _HOUR).agg(F.first("_event", ignorenulls=True).alias("_event")))
    earlier = Window.partitionBy(key).orderBy(_HOUR).rowsBetween(Window.unboundedPreceding, -1)
    opening = (hours.withColumn("_event", F.last("_event", ignorenulls=True).over(earlier)).where(F.col("_event").isNotNull())
               .withColumn("_at", F.col(_HOUR)).withColumn(_KIND, F.lit(0)))
    both = (left.unionByName(told, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True))
    so_far = Window.partitionBy(key, _HOUR).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_event", F.last("_event", ignorenulls=True).over(so_far)).where(F.col(_KIND) == 2)
    known = F.when(F.col(key).isNotNull() & F.col("_at").isNotNull(), F.col("_event"))
    return found.select("_row.*", known.alias(name))
