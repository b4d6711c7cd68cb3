"""Loading the sources from a folder of Parquet tables.

``bookings.parquet`` holds booking records, ``booking_deliveries.parquet`` those
that a partner delivers and corrects in numbered batches, ``hotel_messages.parquet`` the
records of the hotel topic and ``offset_commits.parquet`` the consumer
groups' commit log.  Each is bound to its declared record type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.schemas import DELIVERY_SCHEMA, OFFSET_COMMIT_SCHEMA, conform
from innkeep.sources.bookings import read_bookings
from innkeep.sources.topic import records


def bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_bookings(spark, f"{folder}/bookings.parquet")


def booking_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return conform(spark.read.parquet(f"{folder}/booking_deliveries.parquet"), DELIVERY_SCHEMA)


def hotel_messages(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark.read.parquet(f"{folder}/hotel_messages.parquet"))


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    return conform(spark.read.parquet(f"{folder}/offset_commits.parquet"), OFFSET_COMMIT_SCHEMA)
