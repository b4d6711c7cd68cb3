"""Data-quality checks on bookings and on how they match the directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import MAX_DAYS, MIN_DAYS, idle_days, is_invalid_stay
from innkeep.operators.partitions import ROWS_PER_TASK, partitions_for, spread
from innkeep.schemas import BOOKING_COLUMNS


def duplicate_bookings(bookings: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Distinct rows delivered two or more times, with their number of copies."""
    rows = spread(bookings, BOOKING_COLUMNS, partitions_for(bookings.count(), rows_per_task))
    return (rows.groupBy(*BOOKING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def conflicting_booking_ids(bookings: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Ids that occur in two or more distinct rows: distinct versions and all copies."""
    by_id = spread(bookings, ["id"], partitions_for(bookings.count(), rows_per_task))
    rows = by_id.groupBy(*BOOKING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (rows.groupBy("id").agg(F.count(F.lit(1)).alias("versions"),
                                   F.sum("n").alias("copies"))
            .where(F.col("versions") > 1))


def orphan_bookings(bookings: DataFrame, directory: DataFrame) -> DataFrame:
    """Booked hotel ids that match no directory id, with their booking rows.

    Bookings are counted per hotel before the anti-join, so the join sees one
    row per hotel id.
    """
    per_hotel = bookings.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings"))
    known = directory.select(F.col("id").alias("hotel_id")).distinct()
    return per_hotel.join(known, "hotel_id", "left_anti")


def unbooked_hotels(bookings: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct directory ids that no booking refers to."""
    booked = bookings.select(F.col("hotel_id").alias("id")).distinct()
    return directory.select("id").distinct().join(booked, "id", "left_anti")


def invalid_rate_by_hotel(stays: DataFrame, min_days: int = MIN_DAYS,
                          max_days: int = MAX_DAYS) -> DataFrame:
    """Per hotel: stays, invalid stays and their share."""
    inv = is_invalid_stay("idle_days", min_days, max_days)
    out = stays.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("stays"),
                                        F.count_if(inv).alias("invalid"))
    return out.withColumn("rate", F.col("invalid") / F.col("stays"))


#: What can become of a booking row in a validation run.
OUTCOMES = ("no_checkout", "invalid", "repeat", "stored")


def reconcile_validation_run(bookings: DataFrame, directory: DataFrame, min_days: int = MIN_DAYS,
                             max_days: int = MAX_DAYS) -> DataFrame:
    """How many booking rows each outcome of a validation run takes, and how many have a known hotel.

    A row without a check-out is dropped, an invalid one is reported, and of equal valid rows
    one is stored and the others are repeats.  Every row has one of the four outcomes, and all four are
    listed even when no row has them.  The bookings are read once: valid rows are grouped
    whole to tell repeats apart, the others by hotel only.
    """
    state = (F.when(F.col("srch_co").isNull(), F.lit("no_checkout"))
             .when(is_invalid_stay(idle_days(), min_days, max_days), F.lit("invalid")).otherwise(F.lit("valid")))
    kinds = (bookings.withColumn("_state", state)
             .groupBy("hotel_id", "_state", F.when(F.col("_state") == "valid", F.struct(*BOOKING_COLUMNS)).alias("_row"))
             .agg(F.count(F.lit(1)).alias("n")))
    valid = F.col("_state") == "valid"
    counts = {"repeat": F.when(valid, F.col("n") - 1), "stored": F.when(valid, F.lit(1)),
              **{name: F.when(F.col("_state") == name, F.col("n")) for name in ("no_checkout", "invalid")}}
    per_hotel = kinds.groupBy("hotel_id").agg(*[F.sum(counts[name]).alias(name) for name in OUTCOMES])
    known = directory.select(F.col("id").alias("hotel_id")).distinct().withColumn("_known", F.lit(True))
    total = per_hotel.join(known, "hotel_id", "left").agg(*[
        F.struct(F.lit(name).alias("outcome"), F.coalesce(F.sum(name), F.lit(0)).alias("booking_rows"),
                 F.coalesce(F.sum(F.when(F.col("_known"), F.col(name))), F.lit(0)).alias("with_hotel")).alias(name)
        for name in OUTCOMES])
    return total.select(F.inline(F.array(*OUTCOMES)))
