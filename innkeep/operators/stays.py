"""Stay lengths and the date-derived columns of a booking.

All of these are narrow: a projection or a filter per row, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import dates
from innkeep.schemas import BOOKING_COLUMNS, STAY_COLUMNS


def drop_missing_checkout(bookings: DataFrame) -> DataFrame:
    """Bookings that have a check-out date; the check-in is not checked."""
    return bookings.where(F.col("srch_co").isNotNull())


def check_strict_dates(bookings: DataFrame) -> None:
    """Fail unless every booking with a check-out has two exact ``yyyy-MM-dd`` dates.

    Reads only the two date columns, so it costs a small fraction of a pass
    over whole rows, and stops at the first bad date.
    """
    (drop_missing_checkout(bookings.select("srch_ci", "srch_co"))
     .where(dates.strict_dates_guard()).select(F.lit(1).alias("ok"))
     .write.format("noop").mode("overwrite").save())


def with_idle_days(bookings: DataFrame) -> DataFrame:
    """Bookings that have a check-out, with ``idle_days`` (lenient dates) added.

    The check-in is not checked: an unreadable check-in gives null days.
    """
    return (drop_missing_checkout(bookings)
            .select(*BOOKING_COLUMNS, dates.idle_days().alias("idle_days")))


def with_idle_days_strict(bookings: DataFrame) -> DataFrame:
    """Bookings that have a check-out, with strict ``idle_days`` (bigint).

    Any remaining check-in or check-out that is not exactly ``yyyy-MM-dd``
    (null check-in included) fails the query when the rows are computed.
    """
    return (bookings.where(F.col("srch_co").isNotNull())
            .where(dates.strict_dates_guard())
            .select(*BOOKING_COLUMNS, dates.idle_days_strict().alias("idle_days")))


def idle_days_report(bookings: DataFrame) -> DataFrame:
    """Per booking row: id, the two dates as given, and the lenient stay length."""
    return bookings.select("id", "srch_ci", "srch_co", dates.idle_days().alias("idle_days"))


def idle_days_strict_report(bookings: DataFrame) -> DataFrame:
    """Per booking row with a check-out: id, dates and the strict stay length."""
    return (bookings.where(F.col("srch_co").isNotNull())
            .where(dates.strict_dates_guard())
            .select("id", "srch_ci", "srch_co", dates.idle_days_strict().alias("idle_days")))


def normalize_bookings(stays: DataFrame) -> DataFrame:
    """Typed form of stays: null distance is 0.0, hotel id a double, days a bigint."""
    exprs = []
    for name in STAY_COLUMNS:
        if name == "orig_destination_distance":
            exprs.append(F.coalesce(F.col(name), F.lit(0.0)).alias(name))
        elif name == "hotel_id":
            exprs.append(F.col(name).cast("double").alias(name))
        elif name == "idle_days":
            exprs.append(F.col(name).cast("bigint").alias(name))
        else:
            exprs.append(F.col(name))
    return stays.select(*exprs)


def checkin_years(bookings: DataFrame) -> DataFrame:
    """Per booking row: id, check-in as given and its lenient year."""
    return bookings.select("id", "srch_ci", dates.checkin_year().alias("year"))


def year_buckets(bookings: DataFrame, bucket_years: Sequence[int] = dates.BUCKET_YEARS) -> DataFrame:
    """Per booking row: id, check-in year and the year's text-output bucket."""
    year = dates.checkin_year()
    return bookings.select("id", year.alias("year"),
                           dates.year_bucket(year, bucket_years).alias("year_bucket"))


def booking_lead_days(bookings: DataFrame) -> DataFrame:
    """Days from the search date to the check-in date, both read leniently."""
    lead = F.datediff(dates.lenient_date("srch_ci"), dates.lenient_date("date_time"))
    return bookings.select("id", "date_time", "srch_ci", lead.alias("lead_days"))


def quarantine_booking_dates(bookings: DataFrame) -> DataFrame:
    """Rows whose dates stop a stay length from being computed, with the reason.

    ``no_checkout`` for a null check-out, else ``bad_checkin``,
    ``bad_checkout`` or ``bad_both`` for unreadable dates.
    """
    ci_ok = dates.lenient_date("srch_ci").isNotNull()
    co_ok = dates.lenient_date("srch_co").isNotNull()
    reason = (F.when(F.col("srch_co").isNull(), F.lit("no_checkout"))
              .when(~ci_ok & ~co_ok, F.lit("bad_both"))
              .when(~ci_ok, F.lit("bad_checkin"))
              .when(~co_ok, F.lit("bad_checkout")))
    return (bookings.select("id", "srch_ci", "srch_co", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
