"""Bounded reads of a message topic.

On a cluster the topic is read with Spark's Kafka source; ``kafka_options``
builds its options.  Every reader here also accepts the topic's records as a
DataFrame with the Kafka source's columns (key, value, topic, partition,
offset, timestamp, timestampType), such as a replayed or archived copy of the
topic, and applies the same topic, partition and offset bounds to it.  Offsets
that no longer exist inside a range (gaps, retention) are simply absent.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.schemas import TOPIC_COLUMNS, TOPIC_RECORD_SCHEMA, conform

KAFKA_FORMAT = "kafka"
EARLIEST = -2
LATEST = -1


def _offsets_json(topic: str, offsets: Mapping[int, int] | None, partitions: list[int] | None,
                  default: str, unbounded: int) -> str:
    """Offsets of every partition: the source refuses a map that leaves one out."""
    if not offsets:
        return default
    if partitions is None or not set(offsets) <= set(partitions):
        raise ValueError("offsets need the list of all partitions to read")
    return json.dumps({topic: {str(p): int(offsets.get(p, unbounded)) for p in sorted(partitions)}})


def kafka_options(bootstrap_servers: str, topic: str,
                  starting: Mapping[int, int] | None = None,
                  ending: Mapping[int, int] | None = None,
                  partitions: list[int] | None = None,
                  extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a bounded Kafka batch read.

    ``starting`` and ``ending`` map a partition to an offset (ending is
    exclusive); absent means earliest and latest.  With ``partitions`` the read
    is assigned to those partitions only, otherwise it subscribes to the whole
    topic.  Offsets need ``partitions``, because Kafka wants one for each.  Lost offsets are tolerated.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "failOnDataLoss": "false"}
    if partitions is None:
        opts["subscribe"] = topic
    else:
        opts["assign"] = json.dumps({topic: sorted(int(p) for p in partitions)})
    opts["startingOffsets"] = _offsets_json(topic, starting, partitions, "earliest", EARLIEST)
    opts["endingOffsets"] = _offsets_json(topic, ending, partitions, "latest", LATEST)
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a topic with Spark's Kafka source (needs the connector on the classpath)."""
    return spark.read.format(KAFKA_FORMAT).options(**options).load()


def records(df: DataFrame) -> DataFrame:
    """Bind a table of topic records to the Kafka source's columns and types."""
    return conform(df, TOPIC_RECORD_SCHEMA)


def _bound(offsets: Mapping[int, int] | None, compare) -> Column:
    if not offsets:
        return F.lit(True)
    cond = None
    for p, o in sorted(offsets.items()):
        case = (F.col("partition") == p) & compare(F.col("offset"), F.lit(int(o)))
        cond = case if cond is None else cond | case
    known = F.col("partition").isin([int(p) for p in offsets])
    return cond | ~known


def read_topic(source: DataFrame, topic: str,
               starting: Mapping[int, int] | None = None,
               ending: Mapping[int, int] | None = None,
               partitions: list[int] | None = None) -> DataFrame:
    """Records of one topic, every partition (or only ``partitions``), within bounds.

    ``starting`` (inclusive) and ``ending`` (exclusive) map partitions to
    offsets; a partition without a bound is read from its earliest record to
    past its last.  All columns come back unchanged, null keys and values
    included.  The topic and partition tests are simple comparisons, so they
    reach the scan of a file-backed source as pushed filters.
    """
    df = records(source).where(F.col("topic") == topic)
    if partitions is not None:
        df = df.where(F.col("partition").isin([int(p) for p in partitions]))
    df = df.where(_bound(starting, lambda c, o: c >= o))
    df = df.where(_bound(ending, lambda c, o: c < o))
    return df.select(*TOPIC_COLUMNS)


def read_offset_range(source: DataFrame, topic: str, start: int = 0, end: int = 200000,
                      partition: int = 0) -> DataFrame:
    """Offsets ``[start, end)`` of one partition as (offset, value text); nothing is committed."""
    df = read_topic(source, topic, starting={partition: start}, ending={partition: end},
                    partitions=[partition])
    return df.select("offset", F.col("value").cast("string").alias("value"))


def latest_commits(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Per partition, the next offset of a group's latest commit for a topic.

    The latest commit has the largest ``committed_at``; ties go to the larger
    offset.  One small aggregate per partition, never a sort of the log.
    """
    latest = F.max_by(F.col("committed_offset"),
                      F.struct(F.col("committed_at"), F.col("committed_offset")))
    return (commits
            .where((F.col("group_id") == group) & (F.col("topic") == topic))
            .groupBy("partition")
            .agg(latest.alias("start")))


def read_from_commits(source: DataFrame, commits: DataFrame, group: str,
                      topic: str) -> DataFrame:
    """Records of a topic from each partition's committed offset onward.

    A partition without a commit is read from its earliest record; a commit
    that points before the earliest retained record starts there.  The commit
    table holds one row per partition at most after aggregation, so the join
    with it is planned as a broadcast by adaptive execution.
    """
    recs = read_topic(source, topic)
    starts = latest_commits(commits, group, topic)
    joined = recs.join(starts, "partition", "left")
    return (joined.where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
            .select(*TOPIC_COLUMNS))


def next_commits(read: DataFrame, group: str, topic: str, committed_at: Column | None = None,
                 metadata: str | None = None) -> DataFrame:
    """New commits after a read: one per partition, one past its last offset read."""
    at = committed_at if committed_at is not None else F.current_timestamp()
    return (read.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"),
                    F.col("partition").cast("int"), F.col("committed_offset"),
                    at.alias("committed_at"), F.lit(metadata).cast("string").alias("metadata")))


def committed_offsets(commits: DataFrame, group: str, topic: str) -> dict[int, int]:
    """Next offset per partition from a group's latest commits, for a source's starting offsets.

    One row per partition of the topic reaches the driver, a number fixed by
    the topic's configuration, not by the data.
    """
    return {int(r["partition"]): int(r["start"])
            for r in latest_commits(commits, group, topic).collect()}


def consumer_lag(source: DataFrame, commits: DataFrame) -> DataFrame:
    """How many records wait for each consumer group on every partition of the topics it reads.

    A group reads the topics it has a commit for, on all their partitions; one it never
    committed has a null ``committed_offset`` and all its records waiting.  Only a group's latest
    commit counts.  ``oldest_waiting`` is the earliest timestamp among the waiting records.

    The topic is read once for all groups: each record is counted under the largest of its partition's
    committed offsets that it has reached, and a group adds up the counts from its own offset on.
    """
    place = ["topic", "partition"]
    latest = (commits.groupBy("group_id", *place)
              .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset")))
    edges = latest.groupBy(*place).agg(F.collect_set("committed_offset").alias("_edges"))  # one for each group at most
    reached = F.array_max(F.filter("_edges", lambda edge: edge <= F.col("offset")))
    counts = (records(source).select(*place, "offset", "timestamp").join(edges, place, "left")
              .groupBy(*place, reached.alias("_from")).agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first")))
    partitions = counts.select(*place).distinct()
    read = (latest.select("group_id", "topic").distinct().join(partitions, "topic").select("group_id", *place)
            .union(latest.select("group_id", *place)).distinct())
    waits = F.col("committed_offset").isNull() | (F.col("_from") >= F.col("committed_offset"))
    return (read.join(latest, ["group_id", *place], "left").join(counts, place, "left")
            .groupBy("group_id", *place, "committed_offset")
            .agg(F.coalesce(F.sum(F.when(waits, F.col("n"))), F.lit(0)).alias("waiting"),
                 F.min(F.when(waits, F.col("first"))).alias("oldest_waiting")))
