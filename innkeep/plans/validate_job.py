"""The booking validation job in its three variants.

``validate_bookings_job`` is the main one: it reads the hotel topic and the
bookings, computes stay lengths with lenient dates, reports the invalid
stays with their hotel's details, counts the valid stays by hotel country
and by city, and stores the distinct valid stays partitioned by check-in
year, replacing the target.

``validate_bookings_strict_job`` reads dates strictly, failing the whole job
(before anything is stored) on an unreadable date, and normalises rows first.
``validate_bookings_text_job`` reads the directory from one topic partition,
keeps repeated valid rows and writes them as text lines by year bucket.

Plan shape of the main job: one scan of bookings feeds the stored table,
and the counts are computed from the stored table read back (its hotel ids
only), which cuts the lineage and avoids computing the valid set twice.  The
invalid report needs only the bookings and the directory, so it runs as a
second job beside them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions import dates
from innkeep.functions.lines import record_line
from innkeep.operators import directory as hotels
from innkeep.operators import reports, stays, validation
from innkeep.plans.storage import read_stored, write_by_year, write_text_by_bucket
from innkeep.schemas import BOOKING_SCHEMA, STAY_COLUMNS, STORED_COLUMNS
from innkeep.sources.topic import read_topic

STORED_SCHEMA = T.StructType(
    list(BOOKING_SCHEMA.fields)
    + [T.StructField("idle_days", T.IntegerType()), T.StructField("year", T.IntegerType())])

STRICT_STORED_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DoubleType()) if f.name == "hotel_id" else f for f in BOOKING_SCHEMA.fields]
    + [T.StructField("idle_days", T.LongType()), T.StructField("year", T.IntegerType())])


@dataclass
class ValidationResult:
    """What a validation run leaves: the stored table read back and its reports."""

    stored: DataFrame
    invalid_report: DataFrame
    country_counts: DataFrame
    city_counts: DataFrame


def _with_year(df: DataFrame, strict: bool = False) -> DataFrame:
    return df.withColumn("year", F.year(dates.strict_date("srch_ci")) if strict else dates.checkin_year())


def _write_report(spark: SparkSession, df: DataFrame, reports_dir: str, name: str) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{reports_dir}/{name}")
    return spark.read.parquet(f"{reports_dir}/{name}")


def _run(spark: SparkSession, valid: DataFrame, invalid: DataFrame, directory: DataFrame,
         target: str, stored_schema: T.StructType, fmt: str, reports_dir: str | None,
         bookings: DataFrame, records_per_file: int | None = None, strict: bool = False) -> ValidationResult:
    """Store the valid rows and build the three reports.

    The invalid report does not depend on the stored table, so when reports
    are written it runs as a second Spark job from its own thread, beside
    the write of the valid rows and the counts that read them back.  The
    directory is kept in memory (spilling to disk) while both use it and is
    released afterwards; a lost block is recomputed from its lineage.
    """
    invalid_report = reports.invalid_with_hotels(invalid, directory, count_keys_on=bookings)
    if reports_dir is None:
        write_by_year(_with_year(valid, strict).select(*STORED_COLUMNS), target, fmt,
                      records_per_file=records_per_file)
        stored = read_stored(spark, target, stored_schema, fmt)
        valid_back = stored.select(*STAY_COLUMNS)
        return ValidationResult(stored, invalid_report, reports.count_by_country(valid_back, directory),
                                reports.count_by_city(valid_back, directory))
    directory = directory.persist()
    try:
        with ThreadPoolExecutor(max_workers=1) as pool:
            pending = pool.submit(_write_report, spark, invalid_report, reports_dir, "invalid_with_hotels")
            write_by_year(_with_year(valid, strict).select(*STORED_COLUMNS), target, fmt,
                          records_per_file=records_per_file)
            stored = read_stored(spark, target, stored_schema, fmt)
            hotel_ids = stored.select("hotel_id").persist()
            try:
                by_country = _write_report(spark, reports.count_by_country(hotel_ids, directory),
                                           reports_dir, "count_by_country")
                by_city = _write_report(spark, reports.count_by_city(hotel_ids, directory),
                                        reports_dir, "count_by_city")
            finally:
                hotel_ids.unpersist()
            invalid_back = pending.result()
    finally:
        directory.unpersist()
    return ValidationResult(stored, invalid_back, by_country, by_city)


def validate_bookings_job(spark: SparkSession, bookings: DataFrame, messages: DataFrame,
                          target: str, reports_dir: str | None = None,
                          topic: str = hotels.DIRECTORY_TOPIC,
                          min_days: int = dates.MIN_DAYS, max_days: int = dates.MAX_DAYS,
                          fmt: str = "avro", records_per_file: int | None = None) -> ValidationResult:
    """Run the whole job; returns the stored table read back and the reports.

    ``bookings`` are bound to the declared schema; ``messages`` are the topic's
    records (all partitions of ``topic`` are read).  With ``reports_dir`` the
    reports are written there as Parquet and read back.  ``records_per_file``
    bounds the rows of each stored file.
    """
    directory = hotels.hotel_directory(messages, topic)
    all_stays = stays.with_idle_days(bookings)
    valid = validation.valid_bookings(all_stays, min_days, max_days)
    invalid = validation.invalid_bookings(all_stays, min_days, max_days)
    return _run(spark, valid, invalid, directory, target, STORED_SCHEMA, fmt, reports_dir, bookings,
                records_per_file)


def validate_bookings_strict_job(spark: SparkSession, bookings: DataFrame, messages: DataFrame,
                                 target: str, reports_dir: str | None = None,
                                 topic: str = hotels.DIRECTORY_TOPIC,
                                 min_days: int = dates.MIN_DAYS, max_days: int = dates.MAX_DAYS,
                                 fmt: str = "avro",
                                 records_per_file: int | None = None) -> ValidationResult:
    """The strict variant: any unreadable date fails the job before anything is stored.

    Rows are normalised (null distance 0.0, hotel id double, days bigint)
    before the split, so rows that differ only in a null versus a zero
    distance are one valid row.  A first pass reads only the two date
    columns and fails on the first bad date, so the target is never touched
    by a run that must fail; the write itself keeps the same checks.
    """
    stays.check_strict_dates(bookings)
    directory = hotels.hotel_directory(messages, topic).withColumn("id", F.col("id").cast("double"))
    all_stays = stays.normalize_bookings(stays.with_idle_days_strict(bookings))
    valid = validation.valid_bookings(all_stays, min_days, max_days)
    invalid = validation.invalid_bookings(all_stays, min_days, max_days)
    keys = bookings.withColumn("hotel_id", F.col("hotel_id").cast("double"))
    return _run(spark, valid, invalid, directory, target, STRICT_STORED_SCHEMA, fmt, reports_dir, keys,
                records_per_file, strict=True)


@dataclass
class TextJobResult:
    """What the text variant leaves: its lines and its three reports."""

    lines: DataFrame
    bookings_with_hotels: DataFrame
    members_by_country: DataFrame
    members_by_city: DataFrame


def validate_bookings_text_job(spark: SparkSession, bookings: DataFrame, messages: DataFrame,
                               target: str, topic: str = hotels.DIRECTORY_TOPIC,
                               start: int = 0, end: int = 200000,
                               min_days: int = dates.MIN_DAYS, max_days: int = dates.MAX_DAYS,
                               label: str = "Booking") -> TextJobResult:
    """The text variant: partition 0 only, strict dates, repeated valid rows kept.

    Valid rows are written as ``(year,label(...))`` lines in one folder per
    year bucket (2016, 2017, other).  The target must not exist.  As in the
    strict job, the dates are checked in a first, narrow pass.
    """
    stays.check_strict_dates(bookings)
    part0 = read_topic(messages, topic, starting={0: start}, ending={0: end}, partitions=[0])
    directory = hotels.hotel_directory(part0, topic).withColumn("id", F.col("id").cast("double"))
    all_stays = stays.normalize_bookings(stays.with_idle_days_strict(bookings))
    valid_all = validation.valid_bookings_all(all_stays, min_days, max_days)
    year = F.year(dates.strict_date("srch_ci"))
    lines = valid_all.select(dates.year_bucket(year).alias("year_bucket"), year.alias("year"),
                             record_line(year, STAY_COLUMNS, label).alias("line"))
    write_text_by_bucket(lines, target)
    stored = (lines.sparkSession.read.text(target)
              .select(F.col("year_bucket").cast("int"), F.col("value").alias("line"))
              .select("year_bucket", F.regexp_extract("line", r"^\((-?\d+|null),", 1)
                      .try_cast("int").alias("year"), "line"))
    keys = bookings.select(F.col("hotel_id").cast("double").alias("hotel_id"))
    pairs = reports.valid_with_hotels(valid_all, directory, count_keys_on=keys)
    return TextJobResult(stored, reports.bookings_with_hotels(all_stays, directory, count_keys_on=keys),
                         reports.members_by(pairs, "country"), reports.members_by(pairs, "city"))
