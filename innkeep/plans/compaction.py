"""Rewriting a store's many small files into few, while others go on reading it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.plans import snapshots
from innkeep.plans.storage import IncompleteTableError, is_committed

TARGET_MB = 128


class RowsChangedError(RuntimeError):
    """Raised when a rewritten year does not hold exactly the rows it held before."""


def _content(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """The number of rows in each year and a sum over their hashes, whatever their order."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    found = rows.groupBy(snapshots.partition_name("year").alias("name")).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest"))
    return {r["name"]: (r["n"], int(r["digest"])) for r in found.collect()}  # a row for each check-in year


def compact_year_store_job(spark: SparkSession, store: str, schema: T.StructType, target_mb: float = TARGET_MB,
                           fmt: str = "avro") -> DataFrame:
    """Give every year one file, or files of about ``target_mb`` if it takes more; return what was done.

    Years that already have no more files than that are left alone.  The new files come into force in
    one step, after a check that each year still holds the same rows.  Until then, and for readers
    that started before, the old files remain the table.  One row per year comes back, a null year included: year,
    stored_rows, files_before and files_after.
    """
    now = snapshots.latest(spark, store)
    if now is None:
        if not is_committed(spark, store):
            raise IncompleteTableError(f"no committed table at {store}")
        now = snapshots.plain(spark, store)
    before = snapshots.sizes(spark, store, now)
    wanted = {name: max(1, math.ceil(size / (target_mb * 1_000_000))) for name, (_, size) in before.items()}
    many = [name for name, (files, _) in before.items() if files > wanted[name]]
    content = _content(snapshots.read(spark, store, now, schema, fmt))
    then = now
    if many:
        new = {}
        small = [name for name in many if wanted[name] == 1]
        if small:  # all rows of such a year fit one task
            rows = snapshots.read(spark, store, now, schema, fmt, small)
            new |= snapshots.write(rows.repartition("year"), store, "year", fmt)
        for name in set(many) - set(small):
            rows = snapshots.read(spark, store, now, schema, fmt, [name])
            new |= snapshots.write(rows.repartition(wanted[name]), store, "year", fmt)
        then = snapshots.replaced(now, many, new)
        if _content(snapshots.read(spark, store, then, schema, fmt)) != content:
            raise RowsChangedError(f"the rewritten files of {store} don't hold the rows of the old ones")
        snapshots.publish(spark, store, then)
    after = snapshots.sizes(spark, store, then)
    year = lambda name: None if name.endswith(snapshots.NULL_PARTITION) else int(name.removeprefix("year="))
    return spark.createDataFrame([(year(name), content.get(name, (0, 0))[0], before[name][0], after[name][0]) for name in after],
                                 "year int, stored_rows long, files_before long, files_after long")
