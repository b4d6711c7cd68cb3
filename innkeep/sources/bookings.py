"""Booking files.

Bookings are delivered as Avro or Parquet files.  ``read_bookings`` binds them
to the declared 20-column record, failing when a declared column is missing;
``read_bookings_as_stored`` uses the schema the files carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.schemas import BOOKING_SCHEMA, conform

# Spark's Avro file format, addressed by class name so that it resolves
# whether or not the short name "avro" is registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def _format(fmt: str) -> str:
    return AVRO if fmt == "avro" else fmt


def read_bookings_as_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan booking files with the schema stored in them."""
    return spark.read.format(_format(fmt)).load(path)


def read_bookings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan booking files bound by name, ignoring case, to the declared schema.

    A missing declared column raises ``MissingColumnsError`` before any job
    runs; extra columns are dropped.  The binding is a projection, so later
    column pruning and filters still reach the file scan.
    """
    return conform(read_bookings_as_stored(spark, path, fmt), BOOKING_SCHEMA)


def bookings_from(df: DataFrame) -> DataFrame:
    """Bind any DataFrame of bookings to the declared schema."""
    return conform(df, BOOKING_SCHEMA)
