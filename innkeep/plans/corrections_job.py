"""Keeping the store of valid bookings right while corrected bookings arrive in numbered batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions import dates
from innkeep.operators.corrections import latest_deliveries
from innkeep.operators.stays import with_idle_days
from innkeep.operators.validation import valid_bookings_all
from innkeep.plans import snapshots
from innkeep.plans.validate_job import STORED_SCHEMA
from innkeep.schemas import STORED_COLUMNS


def revalidate_corrections_job(spark: SparkSession, deliveries: DataFrame, store: str,
                               min_days: int = dates.MIN_DAYS, max_days: int = dates.MAX_DAYS,
                               fmt: str = "avro") -> DataFrame:
    """Merge the batches that the store does not hold yet; return the store, one row per valid booking.

    A booking's latest record counts: the one with the largest batch, then position.  It takes the
    place of what the store holds of the booking, in whatever check-in year, and only if it is valid
    (as in the validation job) does it come in.  Only the years that lose or gain a booking are rewritten.  The
    new version of the store and the number of its last batch come into force together, so a run
    that stops half-way changes nothing, and merging a batch again changes nothing either.
    """
    now = snapshots.latest(spark, store)
    if now is not None:
        deliveries = deliveries.where(F.col("batch") > now.notes["batch"])
    last = deliveries.agg(F.max("batch")).first()[0]
    if last is None:
        return snapshots.read(spark, store, now or snapshots.Snapshot(), STORED_SCHEMA, fmt)
    current = latest_deliveries(deliveries.where(F.col("batch") <= last)).persist()
    try:
        valid = (valid_bookings_all(with_idle_days(current), min_days, max_days)
                 .withColumn("year", dates.checkin_year()).select(*STORED_COLUMNS))
        year, changed = snapshots.partition_name("year"), current.select("id")
        years = valid.select(year)
        if now is not None:
            held = snapshots.read(spark, store, now, STORED_SCHEMA, fmt)
            years = years.union(held.join(changed, "id", "left_semi").select(year))
        touched = {row[0] for row in years.distinct().collect()}  # a row for each check-in year
        rows = valid
        if now is not None:
            stay = snapshots.read(spark, store, now, STORED_SCHEMA, fmt, touched).join(changed, "id", "left_anti")
            rows = stay.select(*STORED_COLUMNS).union(valid)
        new = snapshots.write(rows.hint("rebalance", "year"), store, "year", fmt)
    finally:
        current.unpersist()
    then = snapshots.replaced(now, touched, new, batch=last)
    snapshots.publish(spark, store, then)
    return snapshots.read(spark, store, then, STORED_SCHEMA, fmt)
