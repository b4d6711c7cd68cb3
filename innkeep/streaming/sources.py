"""Streaming sources: files arriving in a folder, or the hotel topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from innkeep.sources.bookings import AVRO
from innkeep.sources.topic import KAFKA_FORMAT, kafka_options

# State store kept on local disk of each executor and snapshotted to the
# checkpoint folder, so state larger than memory (every distinct booking seen)
# is supported.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of files as they arrive in ``folder`` (only names matching ``glob``)."""
    reader = spark.readStream.schema(schema).format(AVRO if fmt == "avro" else fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a Parquet table as a stream, whether ``path`` is one file or a folder of files."""
    folder, _, name = path.rpartition("/")
    # Spark streams a single file only when a pattern finds it; this one matches nothing but the name.
    return file_stream(spark, f"{folder}/{{{name}}}", schema)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting: Mapping[int, int] | None = None, partitions: list[int] | None = None,
                 extra: Mapping[str, str] | None = None) -> DataFrame:
    """Records of a topic as a stream, from the given per-partition offsets onward."""
    opts = kafka_options(bootstrap_servers, topic, starting=starting, partitions=partitions, extra=extra)
    opts.pop("endingOffsets", None)
    return spark.readStream.format(KAFKA_FORMAT).options(**opts).load()


def hotel_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       commits: DataFrame, group: str, partitions: list[int],
                       extra: Mapping[str, str] | None = None) -> DataFrame:
    """The hotel topic as a stream, resuming each partition at the group's committed offset.

    ``partitions`` lists all partitions of the topic.  Those without a commit start at their earliest offset; offsets lost
    to retention are skipped.
    """
    from innkeep.sources.topic import committed_offsets
    return kafka_stream(spark, bootstrap_servers, topic,
                        starting=committed_offsets(commits, group, topic) or None, partitions=partitions, extra=extra)
