"""Record types of the job and binding of input columns to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 20 columns of a booking record, in order.
BOOKING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("site_name", T.IntegerType()),
    T.StructField("posa_continent", T.IntegerType()),
    T.StructField("user_location_country", T.IntegerType()),
    T.StructField("user_location_region", T.IntegerType()),
    T.StructField("user_location_city", T.IntegerType()),
    T.StructField("orig_destination_distance", T.DoubleType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("is_mobile", T.IntegerType()),
    T.StructField("is_package", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("srch_ci", T.StringType()),
    T.StructField("srch_co", T.StringType()),
    T.StructField("srch_adults_cnt", T.IntegerType()),
    T.StructField("srch_children_cnt", T.IntegerType()),
    T.StructField("srch_rm_cnt", T.IntegerType()),
    T.StructField("srch_destination_id", T.IntegerType()),
    T.StructField("srch_destination_type_id", T.IntegerType()),
    T.StructField("hotel_id", T.LongType()),
])

BOOKING_COLUMNS = [f.name for f in BOOKING_SCHEMA.fields]

# A booking as one record of a numbered delivery batch states it.
DELIVERY_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("position", T.LongType()),
                                *BOOKING_SCHEMA.fields])

# A booking with its stay length: the 20 columns plus idle_days.
STAY_COLUMNS = BOOKING_COLUMNS + ["idle_days"]

# Stored valid bookings: stay columns plus the check-in year of the folder.
STORED_COLUMNS = STAY_COLUMNS + ["year"]

# One hotel of the directory.  The JSON keys of a message are the capitalised
# names (Id, Name, Country, City, Address, Latitude, Longitude, Geohash).
HOTEL_FIELDS = ["name", "country", "city", "address", "latitude", "longitude", "geohash"]
HOTEL_JSON_KEYS = {
    "id": "Id",
    "name": "Name",
    "country": "Country",
    "city": "City",
    "address": "Address",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "geohash": "Geohash",
}
HOTEL_COLUMNS = ["id"] + HOTEL_FIELDS

# A record of a message topic, as the topic source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]

# A consumer group's commit of its next offset for one topic partition.
OFFSET_COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])


class MissingColumnsError(ValueError):
    """Raised when input lacks columns the declared record type needs."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns by name, ignoring case, to ``schema``.

    Every declared column must be present; extra columns are dropped and each
    declared column is cast to its declared type.  This is a projection, so it
    costs nothing beyond the casts and lets the scan prune unused columns.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(f"missing declared columns: {', '.join(missing)}")
    return df.select([
        df[f"`{by_lower[f.name.lower()]}`"].cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
