"""Named queries over a folder of source tables.

Each function takes a session and the folder holding ``bookings``,
``booking_deliveries``, ``hotel_messages`` and ``offset_commits`` and returns a DataFrame.  Queries
that run a job write under the session's shared folder
(``spark.checkpoint.dir``) and return what the job stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep import tables
from innkeep.functions import dates
from innkeep.operators import (analytics, clusters, corrections, directory, quality, reports, stays,
                                validation)
from innkeep.plans import corrections_job, ingest, validate_job
from innkeep.schemas import BOOKING_SCHEMA, TOPIC_RECORD_SCHEMA
from innkeep.session import work_path
from innkeep.sources import json_schema, topic
from innkeep.sources.bookings import read_bookings_as_stored as stored_bookings
from innkeep.streaming import jobs
from innkeep.streaming.sources import table_stream

TOPIC = directory.DIRECTORY_TOPIC


def _stays(spark: SparkSession, folder: str) -> DataFrame:
    return stays.with_idle_days(tables.bookings(spark, folder))


def _directory(spark: SparkSession, folder: str) -> DataFrame:
    return directory.hotel_directory(tables.hotel_messages(spark, folder), TOPIC)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return validation.valid_bookings(_stays(spark, folder))


def _invalid(spark: SparkSession, folder: str) -> DataFrame:
    return validation.invalid_bookings(_stays(spark, folder))


# Sources and parsing -------------------------------------------------------

def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the hotel topic, every partition, unchanged, null keys and values included."""
    return topic.read_topic(tables.hotel_messages(spark, folder), TOPIC)


def read_offset_range(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets 0 to 200000 of topic partition 0 as (offset, value text); nothing is committed."""
    return topic.read_offset_range(tables.hotel_messages(spark, folder), TOPIC, 0, 200000)


def read_bookings_as_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows with the schema the files carry."""
    return stored_bookings(spark, f"{folder}/bookings.parquet")


def infer_hotel_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level JSON key of the hotel messages: the Spark type covering all its values."""
    recs = topic.read_topic(tables.hotel_messages(spark, folder), TOPIC)
    return json_schema.infer_json_schema(recs.select(F.col("value").cast("string").alias("value")))


def parse_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """One directory row per non-tombstone message: partition, offset, exact id and seven fields."""
    return directory.parse_hotels(tables.hotel_messages(spark, folder), TOPIC)


def normalize_hotel_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSON-object message: the Id text, its exact integer and its nearest double."""
    return directory.normalize_hotel_id(tables.hotel_messages(spark, folder), TOPIC)


def quarantine_hotel_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a strict reader rejects, with the first reason: not_json, bad_id, missing_key."""
    return directory.quarantine_hotel_messages(tables.hotel_messages(spark, folder), TOPIC)


def latest_hotel_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current directory: each id's latest publication, removed hotels left out."""
    return directory.latest_hotel_versions(tables.hotel_messages(spark, folder), TOPIC)


def conflicting_hotel_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel ids whose publications differ in any field, with versions and messages."""
    return directory.conflicting_hotel_versions(_directory(spark, folder))


def city_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """City names used by hotels of two or more countries, with those countries."""
    return directory.city_name_conflicts(_directory(spark, folder))


def hotels_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Number of current hotels per country."""
    return directory.hotels_per_country(latest_hotel_versions(spark, folder))


def topic_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offset and time range, tombstones and unkeyed records."""
    return directory.topic_offset_summary(tables.hotel_messages(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and partition: its committed offset and the records waiting for it."""
    return topic.consumer_lag(tables.hotel_messages(spark, folder), tables.offset_commits(spark, folder))


def hotel_details_at_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking with the hotel's name, country and city as they were when the user searched."""
    return directory.details_at_search(tables.bookings(spark, folder), tables.hotel_messages(spark, folder), TOPIC)


# Stays ---------------------------------------------------------------------

def idle_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking: id, check-in, check-out and the lenient stay length."""
    return stays.idle_days_report(tables.bookings(spark, folder))


def idle_days_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking with a check-out: the strict stay length; any unreadable date fails the query."""
    return stays.idle_days_strict_report(tables.bookings(spark, folder))


def with_idle_days(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with a check-out and their lenient stay length as a 21st column."""
    return _stays(spark, folder)


def normalize_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Stays in typed form: null distance 0.0, hotel id double, stay length bigint."""
    return stays.normalize_bookings(_stays(spark, folder))


def checkin_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking: id, check-in and the lenient check-in year."""
    return stays.checkin_years(tables.bookings(spark, folder))


def year_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking: id, check-in year and its text-output bucket (2016: 0, 2017: 1, else 2)."""
    return stays.year_buckets(tables.bookings(spark, folder))


def booking_lead_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking: days from the search date to the check-in date."""
    return stays.booking_lead_days(tables.bookings(spark, folder))


def quarantine_booking_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose dates stop a stay length, with the reason."""
    return stays.quarantine_booking_dates(tables.bookings(spark, folder))


# Validation ----------------------------------------------------------------

def invalid_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Stays of 2 to 29 days, repeats kept."""
    return _invalid(spark, folder)


def valid_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stays that are not invalid, whole rows compared."""
    return _valid(spark, folder)


def valid_bookings_all(spark: SparkSession, folder: str) -> DataFrame:
    """Stays that are not invalid, repeats kept."""
    return validation.valid_bookings_all(_stays(spark, folder))


# Reports -------------------------------------------------------------------

def invalid_with_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid stays with their hotel's details, one row per (stay, publication) pair."""
    return reports.invalid_with_hotels(_invalid(spark, folder), _directory(spark, folder),
                                       count_keys_on=tables.bookings(spark, folder))


def valid_with_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid stays with their hotel's details."""
    return reports.valid_with_hotels(_valid(spark, folder), _directory(spark, folder),
                                     count_keys_on=tables.bookings(spark, folder))


def bookings_with_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay joined to its hotel: hotel id, name, country, city, stay length."""
    return reports.bookings_with_hotels(_stays(spark, folder), _directory(spark, folder),
                                        count_keys_on=tables.bookings(spark, folder))


def format_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled report line of every (stay, hotel) pair."""
    return reports.format_lines(bookings_with_hotels(spark, folder))


def members_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stays, repeats kept, with their hotel, one row for each member of a hotel country."""
    pairs = reports.valid_with_hotels(valid_bookings_all(spark, folder), _directory(spark, folder),
                                      count_keys_on=tables.bookings(spark, folder))
    return pairs.select("country", *[c for c in pairs.columns if c != "country"])


def count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid stays per hotel country."""
    return reports.count_by_country(_valid(spark, folder), _directory(spark, folder))


def count_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid stays per hotel city name, whatever the country."""
    return reports.count_by_city(_valid(spark, folder), _directory(spark, folder))


def count_by_country_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid stays per hotel country and city."""
    return reports.count_by_country_city(_valid(spark, folder), _directory(spark, folder))


def invalid_count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid stays per hotel country."""
    return reports.invalid_count_by_country(_invalid(spark, folder), _directory(spark, folder))


def guest_counts_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Adults, children and rooms of distinct valid stays per hotel country and city."""
    return reports.guest_counts_by_city(_valid(spark, folder), _directory(spark, folder))


def user_to_hotel_country_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid stays per user country code and hotel country."""
    return reports.user_to_hotel_country_flows(_valid(spark, folder), _directory(spark, folder))


def valid_count_by_year_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid stays per check-in year and hotel country."""
    valid = _valid(spark, folder).withColumn("year", dates.checkin_year())
    return reports.valid_count_by_year_country(valid, _directory(spark, folder))


def distance_stats_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel country: valid stays with a distance and its mean, smallest and largest."""
    return reports.distance_stats_by_country(_valid(spark, folder), _directory(spark, folder))


def approx_stay_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile stay length per hotel country (nearest rank)."""
    return reports.stay_quantiles_by_country(_stays(spark, folder), _directory(spark, folder))


def top_hotels_by_valid_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 hotels with the most distinct valid stays."""
    return reports.top_hotels_by_valid_bookings(_valid(spark, folder), 50)


def top_cities_by_invalid_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 (country, city) pairs with the most invalid stays."""
    return reports.top_cities_by_invalid_bookings(_invalid(spark, folder), _directory(spark, folder), 20)


def preview_invalid_report(spark: SparkSession, folder: str) -> DataFrame:
    """The first 50 rows of the invalid report in a fixed total order, ranked."""
    return reports.preview(invalid_with_hotels(spark, folder), 50)


# Quality and analytics -----------------------------------------------------

def orphan_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booked hotel ids that match no directory id, with their booking rows."""
    return quality.orphan_bookings(tables.bookings(spark, folder), _directory(spark, folder))


def unbooked_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Directory ids that no booking refers to."""
    return quality.unbooked_hotels(tables.bookings(spark, folder), _directory(spark, folder))


def reconcile_validation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows dropped, invalid, repeated and stored by a validation run, and those with a known hotel."""
    return quality.reconcile_validation_run(tables.bookings(spark, folder), _directory(spark, folder))


def duplicate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows delivered two or more times, with their copies."""
    return quality.duplicate_bookings(tables.bookings(spark, folder))


def conflicting_booking_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Booking ids that occur in two or more different rows."""
    return quality.conflicting_booking_ids(tables.bookings(spark, folder))


def invalid_rate_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel: stays, invalid stays and their share."""
    return quality.invalid_rate_by_hotel(_stays(spark, folder))


def stay_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per stay length, marking the invalid lengths."""
    return analytics.stay_length_histogram(_stays(spark, folder))


def checkin_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stays and invalid stays per check-in month."""
    return analytics.checkin_month_counts(_stays(spark, folder))


def checkin_weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per ISO day of week of check-in."""
    return analytics.checkin_weekday_counts(_stays(spark, folder))


def channel_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per user country: bookings and the shares on mobile and as packages."""
    return analytics.channel_mix_by_country(tables.bookings(spark, folder))


def repeat_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with two or more distinct booking ids, with first and last search time."""
    return analytics.repeat_users(tables.bookings(spark, folder))


def destination_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched destination: distinct booking ids and distinct hotels."""
    return analytics.destination_popularity(tables.bookings(spark, folder))


def approx_distinct_users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per user country (HyperLogLog++)."""
    return analytics.approx_distinct_users_by_country(tables.bookings(spark, folder))


def year_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows, repeats kept, per text-output year bucket."""
    return analytics.year_bucket_counts(valid_bookings_all(spark, folder))


def count_years(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct check-in years among valid rows."""
    return analytics.count_years(valid_bookings_all(spark, folder))


def sample_bookings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """About one percent of the distinct valid stays of every check-in year, by seeded hash."""
    valid = _valid(spark, folder).withColumn("year", dates.checkin_year())
    return analytics.sample_by_year(valid, 0.01, seed=17)


def valid_count_by_hotel_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid stays per hotel and check-in year."""
    return analytics.valid_count_by_hotel_year(_valid(spark, folder))


def hotel_night_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel and night: distinct stays covering it."""
    return analytics.hotel_night_occupancy(_stays(spark, folder), 366)


def hotel_idle_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a hotel stood empty between two stays."""
    return analytics.hotel_idle_periods(_stays(spark, folder), 366)


# Jobs ----------------------------------------------------------------------

def validate_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation job and return the stored table of distinct valid stays by year."""
    run = work_path(spark, "validate_bookings_job")
    result = validate_job.validate_bookings_job(
        spark, tables.bookings(spark, folder), tables.hotel_messages(spark, folder),
        f"{run}/valid", reports_dir=f"{run}/reports")
    return result.stored


def validate_bookings_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the strict validation job; unreadable dates fail it before anything is stored."""
    run = work_path(spark, "validate_bookings_strict_job")
    result = validate_job.validate_bookings_strict_job(
        spark, tables.bookings(spark, folder), tables.hotel_messages(spark, folder),
        f"{run}/valid", reports_dir=f"{run}/reports")
    return result.stored


def validate_bookings_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the text variant and return its (year_bucket, year, line) rows."""
    run = work_path(spark, "validate_bookings_text_job")
    result = validate_job.validate_bookings_text_job(
        spark, tables.bookings(spark, folder), tables.hotel_messages(spark, folder),
        f"{run}/lines")
    return result.lines


def hotel_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hotel topic into the directory table, quarantining non-objects; return the directory."""
    run = work_path(spark, "hotel_directory_job")
    result = ingest.hotel_directory_job(spark, tables.hotel_messages(spark, folder),
                                        f"{run}/directory", f"{run}/quarantine")
    return result.directory


def hotel_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every published hotel version with the period in which it was in force; return the table."""
    run = work_path(spark, "hotel_history_job")
    return ingest.hotel_history_job(spark, tables.hotel_messages(spark, folder), f"{run}/history", TOPIC)


def booking_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bookings bound to the declared schema and return them read back."""
    run = work_path(spark, "booking_ingest_job")
    raw = spark.read.parquet(f"{folder}/bookings.parquet")
    return ingest.booking_ingest_job(spark, raw, f"{run}/bookings")


def restart_hotel_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the hotel topic from the loader group's commits, store, commit; return the rows read."""
    run = work_path(spark, "restart_hotel_ingest_job")
    return ingest.restart_hotel_ingest_job(
        spark, tables.hotel_messages(spark, folder), tables.offset_commits(spark, folder),
        f"{run}/directory", f"{run}/commits")


# Streams -------------------------------------------------------------------
# Each query streams the table's files with an available-now trigger, which
# processes everything present and stops, then returns the sink read back.

def _booking_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, f"{folder}/bookings.parquet", BOOKING_SCHEMA)


def _message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, f"{folder}/hotel_messages.parquet", TOPIC_RECORD_SCHEMA)


def stream_dedupe_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bookings, passing each distinct row once; return what passed."""
    run = work_path(spark, "stream_dedupe_bookings")
    jobs.run_to_end(jobs.stream_dedupe_bookings(_booking_stream(spark, folder),
                                                f"{run}/rows", f"{run}/checkpoint"))
    return spark.read.schema(BOOKING_SCHEMA).parquet(f"{run}/rows")


def stream_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bookings and keep distinct valid stays per hotel country; return the counts."""
    run = work_path(spark, "stream_country_counts")
    jobs.run_to_end(jobs.stream_country_counts(_booking_stream(spark, folder),
                                               _directory(spark, folder),
                                               f"{run}/counts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/counts")


def stream_hotel_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the hotel topic from the loader group's commits into the directory; return the current hotels.

    Records before the commits are merged first, as the run that committed them did.
    """
    target = f"{work_path(spark, 'stream_hotel_upserts')}/directory"
    commits = topic.committed_offsets(tables.offset_commits(spark, folder), "hotel-loader", TOPIC)
    earlier = topic.read_topic(tables.hotel_messages(spark, folder), TOPIC, ending=commits, partitions=sorted(commits))
    jobs.merge_hotels(directory.hotel_events(earlier, TOPIC), target)
    jobs.run_to_end(jobs.stream_hotel_upserts(_message_stream(spark, folder), target, f"{target}_checkpoint",
                                              TOPIC, starting=commits))
    return jobs.read_directory(spark, target)


def stream_hourly_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bookings into counts per search hour, late rows included; return the counts."""
    run = work_path(spark, "stream_hourly_searches")
    jobs.run_to_end(jobs.stream_hourly_searches(_booking_stream(spark, folder),
                                                f"{run}/hours", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/hours")


def stream_hourly_searches_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly search counts with a two-hour watermark; return the final hours."""
    run = work_path(spark, "stream_hourly_searches_watermarked")
    jobs.run_to_end(jobs.stream_hourly_searches_watermarked(_booking_stream(spark, folder),
                                                            f"{run}/hours", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/hours")


# Stored tables, corrections and clusters -----------------------------------


def upsert_booking_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the bookings delivery into an empty store by id; the latest row of each id wins."""
    delivery = corrections.read_delivery(spark, f"{folder}/bookings.parquet", batch=1)
    return corrections.upsert_by_id(corrections.empty_current(spark), delivery)


def revalidate_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all delivery batches into a store of valid bookings by year; return the store."""
    store = f"{work_path(spark, 'revalidate_corrections_job')}/valid"
    return corrections_job.revalidate_corrections_job(spark, tables.booking_deliveries(spark, folder), store)


def hotel_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per directory id: the smallest id of its duplicate cluster and the cluster's size."""
    return clusters.hotel_duplicate_clusters(_directory(spark, folder))


def hotel_location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Current hotels assigned to 50 location clusters with their centres."""
    return clusters.hotel_location_clusters(latest_hotel_versions(spark, folder), k=50)
