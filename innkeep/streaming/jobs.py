"""Streaming jobs over bookings and hotel messages.

Each function takes a streaming DataFrame, a sink folder and a checkpoint
folder, and starts a query.  The checkpoint holds source progress and
operator state, so a query stopped at any point restarts from it without
losing or repeating rows.  Deduplication that must hold "however late a copy
arrives" keeps every key seen in state; ``use_rocksdb_state`` moves that
state to disk.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innkeep.functions import dates
from innkeep.operators import stays, validation
from innkeep.operators.directory import DIRECTORY_TOPIC, hotel_events, latest_events
from innkeep.plans import snapshots
from innkeep.schemas import BOOKING_COLUMNS, HOTEL_FIELDS, STAY_COLUMNS, STORED_COLUMNS
from innkeep.sources.bookings import AVRO
from innkeep.sources.topic import read_topic
from innkeep.streaming.sources import use_rocksdb_state

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, trigger: Mapping | None):
    return writer.trigger(**dict(trigger or AVAILABLE_NOW)).start()


def stream_validate_bookings(bookings: DataFrame, target: str, checkpoint: str,
                             min_days: int = dates.MIN_DAYS, max_days: int = dates.MAX_DAYS,
                             fmt: str = "avro", trigger: Mapping | None = None) -> StreamingQuery:
    """Keep the year-partitioned store of distinct valid bookings up to date.

    Rules as in the batch job: null check-outs dropped, lenient stay length,
    stays of ``min_days`` to under ``max_days`` days invalid.  A valid row
    already stored is not stored again, however far apart its copies arrive.
    The file sink commits each batch in its own log, so readers of the store
    see only whole batches.
    """
    use_rocksdb_state(bookings.sparkSession)
    valid = validation.valid_bookings_all(stays.with_idle_days(bookings), min_days, max_days)
    rows = valid.dropDuplicates(STAY_COLUMNS).withColumn("year", dates.checkin_year())
    writer = (rows.select(*STORED_COLUMNS).writeStream.format(AVRO if fmt == "avro" else fmt)
              .partitionBy("year").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def stream_dedupe_bookings(bookings: DataFrame, target: str, checkpoint: str,
                           fmt: str = "parquet", trigger: Mapping | None = None) -> StreamingQuery:
    """Pass each distinct booking row on once; re-delivered copies are dropped."""
    use_rocksdb_state(bookings.sparkSession)
    writer = (bookings.select(*BOOKING_COLUMNS).dropDuplicates(BOOKING_COLUMNS)
              .writeStream.format(fmt).outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def stream_country_counts(bookings: DataFrame, directory: DataFrame, target: str,
                          checkpoint: str, min_days: int = dates.MIN_DAYS,
                          max_days: int = dates.MAX_DAYS,
                          trigger: Mapping | None = None,
                          directory_copies: str | None = None) -> StreamingQuery:
    """Running count of distinct valid bookings per hotel country.

    The stream keeps, in state, the distinct valid rows and a count per hotel;
    each batch joins the per-hotel counts with the directory's rows per hotel
    and country and replaces the result table.  The state grows with hotels,
    not with the pairs of the join.  The directory's counts per hotel and
    country are written once, when the query starts, to ``directory_copies``
    (next to the target by default), so batches read a small table instead
    of parsing the directory again.
    """
    spark = bookings.sparkSession
    use_rocksdb_state(spark)
    valid = validation.valid_bookings_all(stays.with_idle_days(bookings), min_days, max_days)
    per_hotel = (valid.dropDuplicates(STAY_COLUMNS).groupBy("hotel_id")
                 .agg(F.count(F.lit(1)).alias("_n")))
    copies_path = directory_copies or f"{target}_directory_copies"
    (directory.groupBy(F.col("id").alias("hotel_id"), "country")
     .agg(F.count(F.lit(1)).alias("_h")).write.mode("overwrite").parquet(copies_path))
    copies = spark.read.parquet(copies_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.join(copies, "hotel_id", "inner").groupBy("country")
                  .agg(F.sum(F.col("_n") * F.col("_h")).alias("bookings")))
        counts.write.mode("overwrite").parquet(target)

    writer = (per_hotel.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


DIRECTORY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(name, T.StringType()) for name in HOTEL_FIELDS]
    + [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
       T.StructField("timestamp", T.TimestampType()), T.StructField("removed", T.BooleanType()),
       T.StructField("bucket", T.IntegerType())])


def merge_hotels(events: DataFrame, target: str, buckets: int = 16) -> None:
    """Merge versions and removals of hotels into the directory kept at ``target``.

    The directory holds the latest event of each id, removals too, so that an older version
    arriving afterwards doesn't bring a hotel back.  It lies in ``buckets`` parts by id; only the parts of
    changed ids are rewritten.  Merging the same events again changes nothing.
    """
    spark = events.sparkSession
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    new = latest_events(events).select("id", "r.*", bucket.alias("bucket")).select(*DIRECTORY_SCHEMA.names).persist()
    try:
        touched = {r[0] for r in new.select(snapshots.partition_name("bucket")).distinct().collect()}
        if not touched:
            return
        now = snapshots.latest(spark, target)
        rows = new
        if now is not None:
            held = snapshots.read(spark, target, now, DIRECTORY_SCHEMA, "parquet", touched)
            rows = latest_events(held.union(new)).select("id", "r.*", bucket.alias("bucket"))
        written = snapshots.write(rows.repartition("bucket"), target, "bucket", "parquet")
        snapshots.publish(spark, target, snapshots.replaced(now, touched, written))
    finally:
        new.unpersist()


def read_directory(spark: SparkSession, target: str) -> DataFrame:
    """The current hotels of a directory that ``merge_hotels`` keeps."""
    rows = snapshots.read(spark, target, snapshots.latest(spark, target) or snapshots.Snapshot(), DIRECTORY_SCHEMA, "parquet")
    return rows.where(~F.col("removed")).drop("removed", "bucket")


def stream_hotel_upserts(messages: DataFrame, target: str, checkpoint: str,
                         topic: str = DIRECTORY_TOPIC, trigger: Mapping | None = None,
                         starting: Mapping[int, int] | None = None) -> StreamingQuery:
    """Keep the current directory: later versions replace earlier ones, tombstones delete.

    Each batch is merged into the directory by id, whatever order records arrive in.  ``starting`` maps
    partitions to the offsets that a consumer group committed: earlier records are taken to
    be in the directory already.  From then on the checkpoint holds the offsets, and a batch repeated after a
    stop changes nothing.  Read the result with ``read_directory``.
    """
    writer = (hotel_events(read_topic(messages, topic, starting=starting), topic).writeStream
              .foreachBatch(lambda batch, _: merge_hotels(batch, target)).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def search_time(bookings: DataFrame) -> DataFrame:
    """Bookings with their search time as a timestamp; unreadable times dropped."""
    ts = F.try_to_timestamp(F.col("date_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return bookings.withColumn("search_ts", ts).where(F.col("search_ts").isNotNull())


def _hourly(df: DataFrame) -> DataFrame:
    return (df.groupBy(F.window("search_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("bookings"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "bookings"))


def stream_hourly_searches(bookings: DataFrame, target: str, checkpoint: str,
                           trigger: Mapping | None = None) -> StreamingQuery:
    """Bookings per search hour, updated by late rows too; the result table is replaced per batch."""
    counts = _hourly(search_time(bookings))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def stream_hourly_searches_watermarked(bookings: DataFrame, target: str, checkpoint: str,
                                       delay: str = "2 hours",
                                       trigger: Mapping | None = None) -> StreamingQuery:
    """Hourly counts with a watermark: an hour is final once the watermark passes it.

    Rows later than ``delay`` behind the latest search time seen are dropped,
    so state holds only the open hours; each final hour is appended once.
    """
    counts = _hourly(search_time(bookings).withWatermark("search_ts", delay))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
