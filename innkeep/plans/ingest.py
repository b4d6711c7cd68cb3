"""Ingest jobs: the hotel directory from its topic, booking files into a table."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.hotels import is_json_object, message_text, parse_hotel_messages
from innkeep.operators.directory import DIRECTORY_TOPIC, hotel_history
from innkeep.sources.bookings import AVRO, bookings_from
from innkeep.sources.topic import committed_offsets, next_commits, read_from_commits, read_topic


@dataclass
class DirectoryResult:
    """The directory table and the quarantined messages, both read back."""

    directory: DataFrame
    quarantine: DataFrame


def _split_messages(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    texts = (recs.where(F.col("value").isNotNull())
             .select("partition", "offset", message_text("value").alias("value"))
             .withColumn("_obj", is_json_object("value")))
    directory = parse_hotel_messages(texts.where("_obj"), "value", ["partition", "offset"])
    quarantine = texts.where(~F.col("_obj")).select("partition", "offset", "value")
    return directory, quarantine


def hotel_directory_job(spark: SparkSession, messages: DataFrame, target: str,
                        quarantine_target: str, topic: str = DIRECTORY_TOPIC) -> DirectoryResult:
    """Read every partition of ``topic`` and store its JSON messages as the directory.

    Every publication of a hotel is kept.  Values that are not JSON objects
    go to the quarantine table with their partition and offset; tombstones
    are skipped.  Both tables are Parquet, replaced on each run.
    """
    directory, quarantine = _split_messages(read_topic(messages, topic))
    directory.write.mode("overwrite").parquet(target)
    quarantine.write.mode("overwrite").parquet(quarantine_target)
    return DirectoryResult(spark.read.parquet(target), spark.read.parquet(quarantine_target))


def hotel_history_job(spark: SparkSession, messages: DataFrame, target: str,
                      topic: str = DIRECTORY_TOPIC) -> DataFrame:
    """Store every published version of every hotel with the period in which it was in force."""
    hotel_history(messages, topic).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def booking_ingest_job(spark: SparkSession, bookings: DataFrame, target: str,
                       fmt: str = "parquet") -> DataFrame:
    """Bind bookings to the declared schema (failing on a missing column) and store them."""
    table = bookings_from(bookings)
    table.write.mode("overwrite").format(AVRO if fmt == "avro" else fmt).save(target)
    return spark.read.format(AVRO if fmt == "avro" else fmt).schema(table.schema).load(target)


def restart_hotel_ingest_job(spark: SparkSession, messages: DataFrame, commits: DataFrame,
                             target: str, commit_log: str, group: str = "hotel-loader",
                             topic: str = DIRECTORY_TOPIC) -> DataFrame:
    """Resume the topic from the group's committed offsets, store, then commit.

    Each partition starts at its latest commit (largest ``committed_at``,
    then offset), or at its earliest record without one; a commit before the
    earliest retained record starts there.  Where each partition ends is settled
    first, so that records arriving meanwhile are left to the next run.  The rows
    go to a folder of ``target`` named by a digest of the offsets read from, beside those of
    earlier runs: a repeated run replaces only its own.  Then one new commit per
    partition, one past its last offset, is appended to ``commit_log``.  Returns
    the rows of this run; ``spark.read.parquet(target)`` has those of all runs.
    """
    recs = read_from_commits(messages, commits, group, topic)
    # A row for each partition of the topic.
    ends = {r["partition"]: r["committed_offset"]
            for r in next_commits(recs.select("partition", "offset"), group, topic).collect()}
    starts = committed_offsets(commits, group, topic)
    settled = read_topic(recs, topic, ending=ends, partitions=sorted(ends))
    directory, _ = _split_messages(settled)
    read_from = json.dumps(sorted(starts.items()))  # as long as the topic has partitions, so only its digest is a name
    run = f"{target}/from={hashlib.sha256(read_from.encode()).hexdigest()[:16]}"
    directory.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(run)
    new = spark.createDataFrame(sorted(ends.items()), "partition int, last bigint")
    next_commits(new.select("partition", (F.col("last") - 1).alias("offset")), group, topic,
                 metadata="restart").write.mode("append").parquet(commit_log)
    return spark.read.parquet(run)
