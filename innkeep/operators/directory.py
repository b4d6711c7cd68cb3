"""The hotel directory built from topic messages, and checks on it.

Messages are records of a topic (see ``innkeep.sources.topic``); the value of
each is one hotel as a JSON object.  The directory keeps every publication of
a hotel, as the topic holds them; ``latest_hotel_versions`` compacts it to one
current row per hotel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.hotels import (
    REQUIRED_HOTEL_KEYS,
    double_id,
    exact_id,
    hotel_json,
    is_json_object,
    message_text,
    parse_hotel_messages,
)
from innkeep.operators.skew import ROWS_PER_TASK
from innkeep.operators.timeline import as_of, with_next_time
from innkeep.schemas import HOTEL_COLUMNS, HOTEL_FIELDS, HOTEL_JSON_KEYS
from innkeep.sources.topic import read_topic

DIRECTORY_TOPIC = "hotel-directory"


def parse_hotels(messages: DataFrame, topic: str = DIRECTORY_TOPIC) -> DataFrame:
    """One directory row per non-tombstone record of ``topic``, any partition.

    Columns: partition, offset, id (exact bigint or null), then name, country,
    city, address, latitude, longitude and geohash as the message's text.  A
    value that is not a JSON object gives null in all eight fields.
    """
    recs = (read_topic(messages, topic).where(F.col("value").isNotNull())
            .select("partition", "offset", message_text("value").alias("text")))
    return parse_hotel_messages(recs, "text", ["partition", "offset"])


def hotel_directory(messages: DataFrame, topic: str = DIRECTORY_TOPIC) -> DataFrame:
    """Directory rows with a usable id: every publication, repeats kept."""
    return parse_hotels(messages, topic).where(F.col("id").isNotNull()).select(*HOTEL_COLUMNS)


def normalize_hotel_id(messages: DataFrame, topic: str = DIRECTORY_TOPIC) -> DataFrame:
    """How each JSON-object message's Id text maps to an exact id and to a double."""
    text = message_text("value")
    recs = (read_topic(messages, topic).where(F.col("value").isNotNull())
            .select("partition", "offset", text.alias("text"))
            .where(is_json_object("text")))
    raw = hotel_json("text")[HOTEL_JSON_KEYS["id"]]
    return recs.select("partition", "offset", raw.alias("raw_id"),
                       exact_id(raw).alias("id"), double_id(raw).alias("id_double"))


def quarantine_hotel_messages(messages: DataFrame, topic: str = DIRECTORY_TOPIC) -> DataFrame:
    """Messages a strict reader rejects, with the first reason that applies.

    ``not_json`` when the value is not a JSON object; ``bad_id`` when Id is
    missing, null or not a whole number; ``missing_key`` when a required field
    other than Address is missing or null.  Tombstones are not quarantined.
    """
    recs = (read_topic(messages, topic).where(F.col("value").isNotNull())
            .select("partition", "offset", message_text("value").alias("value")))
    parsed = hotel_json("value")
    missing = None
    for key in REQUIRED_HOTEL_KEYS:
        test = parsed[key].isNull()
        missing = test if missing is None else missing | test
    reason = (F.when(~is_json_object("value"), F.lit("not_json"))
              .when(exact_id(parsed[HOTEL_JSON_KEYS["id"]]).isNull(), F.lit("bad_id"))
              .when(missing, F.lit("missing_key")))
    return (recs.select("partition", "offset", reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def hotel_events(messages: DataFrame, topic: str = DIRECTORY_TOPIC) -> DataFrame:
    """Versions and keyed removals of hotels from topic records (batch or stream).

    A version is a message with a usable id.  A tombstone removes the hotel whose id
    is its key read as a number; one with a null key removes nothing.
    """
    keep = ["partition", "offset", "timestamp", "removed", "removal_id"]
    recs = messages.where(F.col("topic") == topic).select(
        "partition", "offset", "timestamp", F.col("value").isNull().alias("removed"),
        exact_id(F.col("key").cast("string")).alias("removal_id"),
        message_text("value").alias("text"))
    parsed = parse_hotel_messages(recs, "text", keep)
    removed = F.col("removed")
    return (parsed.select(F.when(removed, F.col("removal_id")).otherwise(F.col("id")).alias("id"),
                          *[F.when(~removed, F.col(n)).alias(n) for n in HOTEL_FIELDS],
                          "partition", "offset", "timestamp", "removed")
            .where(F.col("id").isNotNull()))


def latest_hotel_versions(messages: DataFrame, topic: str = DIRECTORY_TOPIC) -> DataFrame:
    """The current directory: the latest record of each id, removals left out.

    The latest record has the largest timestamp, then partition, then offset.  This is
    one aggregate keyed by id with partial aggregation, the batch form of a compacted topic.
    """
    return latest_by_id(hotel_events(read_topic(messages, topic), topic))


def hotel_history(messages: DataFrame, topic: str = DIRECTORY_TOPIC,
                  rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each published version with the period in which it was in force.

    A version is in force from its own timestamp until that of the id's next record,
    version or removal; ``valid_to`` is null for the current one.  Of two records with one
    timestamp, the earlier was never in force and has an empty period.
    """
    events = hotel_events(read_topic(messages, topic), topic)
    periods = with_next_time(events, "id", "timestamp", ["partition", "offset"], "valid_to", rows_per_task)
    return (periods.where(~F.col("removed"))
            .select("partition", "offset", *HOTEL_COLUMNS, F.col("timestamp").alias("valid_from"), "valid_to"))


def details_at_search(bookings: DataFrame, messages: DataFrame, topic: str = DIRECTORY_TOPIC,
                      rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each booking row with the hotel details in force when the user searched.

    One row per booking row, repeats kept, however often its hotel was published.  The
    details are null where no version was in force at the search time (read as UTC) or the
    time is unreadable.
    """
    searched = F.try_to_timestamp(F.concat("date_time", F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    searches = bookings.select("id", "date_time", "hotel_id", searched.alias("searched"))
    details = ["name", "country", "city", "partition", "offset"]
    events = (hotel_events(read_topic(messages, topic), topic)
              .select(F.col("id").alias("hotel_id"), "timestamp", *details, "removed"))
    found = as_of(searches, events, "hotel_id", "searched", "timestamp", ["partition", "offset"], "version", rows_per_task)
    version = F.when(~F.col("version.removed"), F.col("version"))
    return found.select("id", "date_time", "hotel_id", *[version[c].alias(c) for c in details])


def latest_events(events: DataFrame) -> DataFrame:
    """Per id, the event with the largest (timestamp, partition, offset), as struct ``r``.

    ``max_by`` aggregates partially in each task, so an id published many
    times is reduced before the shuffle; in a stream the same aggregate keeps
    one event per id in state.
    """
    payload = F.struct(*HOTEL_FIELDS, "partition", "offset", "timestamp", "removed")
    order = F.struct("timestamp", "partition", "offset")
    return events.groupBy("id").agg(F.max_by(payload, order).alias("r"))


def current_hotels(latest: DataFrame) -> DataFrame:
    """Directory rows of the ids whose latest event is a version, not a removal."""
    return latest.where(~F.col("r.removed")).select(
        "id", *[F.col(f"r.{f}").alias(f) for f in HOTEL_FIELDS],
        F.col("r.partition").alias("partition"), F.col("r.offset").alias("offset"),
        F.col("r.timestamp").alias("timestamp"))


def latest_by_id(events: DataFrame) -> DataFrame:
    """Keep, per id, the latest event if it is a version."""
    return current_hotels(latest_events(events))


def conflicting_hotel_versions(directory: DataFrame) -> DataFrame:
    """Ids whose publications differ in any field (nulls equal, text exact)."""
    per_version = directory.groupBy("id", *HOTEL_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("messages"))
            .where(F.col("versions") > 1))


def city_name_conflicts(directory: DataFrame) -> DataFrame:
    """City names used by hotels of two or more countries, with those countries.

    The list per city is bounded by the number of countries in the world.
    """
    pairs = (directory.where(F.col("city").isNotNull() & F.col("country").isNotNull())
             .select("city", "country").distinct())
    return (pairs.groupBy("city")
            .agg(F.count(F.lit(1)).alias("countries"),
                 F.sort_array(F.collect_list("country")).alias("country_list"))
            .where(F.col("countries") > 1))


def hotels_per_country(current: DataFrame) -> DataFrame:
    """Number of current hotels per country (null a group)."""
    return current.groupBy("country").agg(F.count(F.lit(1)).alias("hotels"))


def topic_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset and time range, tombstones, unkeyed records."""
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_if(F.col("value").isNull()).alias("tombstones"),
                 F.count_if(F.col("key").isNull()).alias("unkeyed"),
                 F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp")))
