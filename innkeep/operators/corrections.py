"""Merging later corrections of a booking into a stored table, one current row per id.

A correction is a booking row delivered again later with the same id and a
changed field.  "Later" is the delivery order: the delivery batch, then the
file, then the row's position in its file, which Spark exposes for Parquet
files as ``_metadata.row_index``.  The merge is one aggregate keyed by id, so
it shuffles rows by id once, into parts of bounded size, and keeps the latest row of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.operators.partitions import ROWS_PER_TASK, partitions_for, spread
from innkeep.schemas import BOOKING_COLUMNS, BOOKING_SCHEMA, conform

ORDER_FIELDS = ["batch", "file", "row"]
VERSION_TYPE = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("row", T.LongType()),
])
CURRENT_SCHEMA = T.StructType(list(BOOKING_SCHEMA.fields) + [T.StructField("version", VERSION_TYPE)])


def read_delivery(spark: SparkSession, path: str, batch: int) -> DataFrame:
    """A delivery of booking files with each row's place in it as ``version``."""
    raw = spark.read.parquet(path)
    order = F.struct(F.lit(batch).cast("bigint").alias("batch"),
                     F.col("_metadata.file_name").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    with_order = raw.withColumn("version", order)
    return conform(with_order, CURRENT_SCHEMA)


def upsert_by_id(current: DataFrame, incoming: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The stored rows with incoming rows merged in: per id, the latest version wins."""
    both = current.select(*BOOKING_COLUMNS, "version").unionByName(
        incoming.select(*BOOKING_COLUMNS, "version"))
    payload = F.struct(*BOOKING_COLUMNS, "version")
    by_id = spread(both, ["id"], partitions_for(both.count(), rows_per_task))
    latest = by_id.groupBy("id").agg(F.max_by(payload, F.col("version")).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in BOOKING_COLUMNS],
                         F.col("r.version").alias("version"))


def empty_current(spark: SparkSession) -> DataFrame:
    """An empty stored table of current bookings."""
    return spark.createDataFrame([], CURRENT_SCHEMA)


def latest_deliveries(deliveries: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The latest record of each booking in numbered batches: largest batch, then largest position."""
    latest = F.max_by(F.struct(*BOOKING_COLUMNS), F.struct("batch", "position"))
    by_id = spread(deliveries, ["id"], partitions_for(deliveries.count(), rows_per_task))
    return by_id.groupBy("id").agg(latest.alias("r")).select("r.*")
