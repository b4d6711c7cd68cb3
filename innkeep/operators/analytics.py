"""Summaries of bookings and stays for dashboards and planning.

Every summary is an aggregate with partial (map-side) aggregation, so a hot
user, hotel or destination is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions import dates
from innkeep.functions.dates import MAX_DAYS, MIN_DAYS, is_invalid_stay
from innkeep.operators.partitions import ROWS_PER_TASK, partitions_for, spread


def stay_length_histogram(stays: DataFrame, min_days: int = MIN_DAYS,
                          max_days: int = MAX_DAYS) -> DataFrame:
    """Stays per length in days (null its own row), marking the invalid lengths."""
    return (stays.groupBy("idle_days").agg(F.count(F.lit(1)).alias("stays"))
            .withColumn("invalid", is_invalid_stay("idle_days", min_days, max_days)))


def checkin_month_counts(stays: DataFrame, min_days: int = MIN_DAYS,
                         max_days: int = MAX_DAYS) -> DataFrame:
    """Stays and invalid stays per check-in month (``yyyy-MM``, null when unreadable)."""
    month = F.date_format(dates.lenient_date("srch_ci"), "yyyy-MM")
    return (stays.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.count_if(is_invalid_stay("idle_days", min_days, max_days)).alias("invalid")))


def checkin_weekday_counts(stays: DataFrame) -> DataFrame:
    """Stays per ISO day of week of check-in (1 Monday .. 7 Sunday, null unreadable)."""
    weekday = F.weekday(dates.lenient_date("srch_ci")) + 1
    return stays.groupBy(weekday.alias("weekday")).agg(F.count(F.lit(1)).alias("stays"))


def channel_mix_by_country(bookings: DataFrame) -> DataFrame:
    """Per user country: bookings and the shares on mobile and as packages."""
    return (bookings.groupBy("user_location_country")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.avg((F.col("is_mobile") == 1).cast("double")).alias("mobile_share"),
                 F.avg((F.col("is_package") == 1).cast("double")).alias("package_share")))


def repeat_users(bookings: DataFrame) -> DataFrame:
    """Users with two or more distinct booking ids, with first and last search time.

    Distinct ids are counted by first reducing to (user, id) rows, so a very
    active user costs one row per booking id, never a list of ids in memory.
    """
    per_id = (bookings.groupBy("user_id", "id")
              .agg(F.min("date_time").alias("_first"), F.max("date_time").alias("_last")))
    return (per_id.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("bookings"), F.min("_first").alias("first_search"),
                 F.max("_last").alias("last_search"))
            .where(F.col("bookings") > 1))


def destination_popularity(bookings: DataFrame) -> DataFrame:
    """Per searched destination: distinct booking ids and distinct hotels."""
    return (bookings.groupBy("srch_destination_id")
            .agg(F.count_distinct("id").alias("bookings"),
                 F.count_distinct("hotel_id").alias("hotels")))


def approx_distinct_users_by_country(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per user country (HyperLogLog++, relative error ``rsd``).

    Each task builds a small sketch per country and only sketches are
    shuffled, so the cost does not grow with the number of users.
    """
    return (bookings.groupBy("user_location_country")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users")))


def year_bucket_counts(valid_all: DataFrame,
                       bucket_years: Sequence[int] = dates.BUCKET_YEARS) -> DataFrame:
    """Valid rows per text-output year bucket, repeats kept."""
    bucket = dates.year_bucket(dates.checkin_year(), bucket_years)
    return valid_all.groupBy(bucket.alias("year_bucket")).agg(F.count(F.lit(1)).alias("rows"))


def count_years(valid_all: DataFrame) -> DataFrame:
    """Number of distinct non-null check-in years among valid rows."""
    return valid_all.agg(F.count_distinct(dates.checkin_year()).alias("years"))


def sample_by_year(valid_with_year: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``, in every year.

    Whether a row is kept is a hash of the seed and the row's own values, so
    the sample does not depend on how rows are partitioned, is the same when
    a lost task is recomputed, and is the same for the same seed.  Every
    year, null included, is sampled at the same rate.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in valid_with_year.columns])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return valid_with_year.where(u < F.lit(fraction))


def hotel_night_occupancy(stays: DataFrame, max_nights: int = 366, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """For each hotel and night, the number of distinct stays covering it.

    A stay of 1 to ``max_nights`` nights covers its check-in night up to the
    night before check-out.  Distinct stays are first reduced to counts per
    (hotel, check-in date, nights), and only those groups are expanded into
    nights, so repeated and similar stays are expanded once.  Rows are dealt by
    hotel and check-in date, which serves both steps, and the groups by hotel.
    """
    partitions = partitions_for(stays.count(), rows_per_task)
    covering = (stays.where((F.col("idle_days") >= 1) & (F.col("idle_days") <= max_nights))
                .withColumn("_ci", dates.lenient_date("srch_ci")))
    starts = (spread(covering, ["hotel_id", "_ci"], partitions).distinct()
              .groupBy("hotel_id", "_ci", "idle_days").agg(F.count(F.lit(1)).alias("_n")))
    nights = spread(starts, ["hotel_id"], partitions).select("hotel_id", "_n", F.explode(
        F.sequence(F.col("_ci"), F.date_add(F.col("_ci"), F.col("idle_days") - 1))).alias("night"))
    return nights.groupBy("hotel_id", "night").agg(F.sum("_n").alias("stays"))


def hotel_idle_periods(stays: DataFrame, max_nights: int = 366) -> DataFrame:
    """Periods without a stay between two stays of a hotel: first and last night, and their number.

    A stay of 1 to ``max_nights`` nights covers its check-in night up to the night before
    check-out.  Stays are walked in order of check-in against the latest check-out so far, never spread
    into nights.  Only the longest stay of each hotel and check-in date matters, so a hotel
    has at most one row per calendar day there, however many bookings it has.
    """
    longest = (stays.where((F.col("idle_days") >= 1) & (F.col("idle_days") <= max_nights))
               .groupBy("hotel_id", dates.lenient_date("srch_ci").alias("ci")).agg(F.max("idle_days").alias("days")))
    before = Window.partitionBy("hotel_id").orderBy("ci").rowsBetween(Window.unboundedPreceding, -1)
    empty_from = F.max(F.date_add("ci", F.col("days"))).over(before)
    return (longest.withColumn("first_night", empty_from).where(F.col("ci") > F.col("first_night"))
            .select("hotel_id", "first_night", F.date_sub("ci", 1).alias("last_night"),
                    F.datediff("ci", "first_night").alias("nights")))


def valid_count_by_hotel_year(valid: DataFrame) -> DataFrame:
    """Distinct valid stays per hotel and check-in year (null year its own group).

    Sizes the stored year folders per hotel: a hotel whose count in one
    year is far above the rest is the one to split when writing or joining.
    """
    return (valid.groupBy("hotel_id", dates.checkin_year().alias("year"))
            .agg(F.count(F.lit(1)).alias("bookings")))
