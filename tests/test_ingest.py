"""Ingest jobs: the directory with its quarantine, booking files, restart from commits."""

from __future__ import annotations

import datetime as dt

import pytest

from innkeep.plans import ingest
from innkeep.schemas import BOOKING_SCHEMA, MissingColumnsError
from innkeep.sources.bookings import AVRO, read_bookings, read_bookings_as_stored
from tests.rows import ROW_A, ROW_B, bookings_df, hotel_json, messages_df, record

COMMIT_DDL = ("group_id string, topic string, partition int, committed_offset bigint, "
              "committed_at timestamp, metadata string")


def test_directory_job_quarantines_non_objects(spark, scratch):
    # Made-up messages, two of them deliberately not JSON objects.
    recs = [record(hotel_json("1"), offset=0), record("[1, 2]", offset=1),
            record('{"Id": "2", "Na', offset=2), record(None, offset=3, key="1"),
            record(hotel_json("1", name="Again"), offset=4),
            record(hotel_json("9"), topic="hotel-directory-staging", offset=5)]
    out = ingest.hotel_directory_job(spark, messages_df(spark, recs), f"{scratch}/dir", f"{scratch}/q")
    assert sorted((r["offset"], r["id"], r["name"]) for r in out.directory.collect()) == \
        [(0, 1, "Quay House"), (4, 1, "Again")]
    assert sorted((r["offset"], r["value"]) for r in out.quarantine.collect()) == \
        [(1, "[1, 2]"), (2, '{"Id": "2", "Na')]


def test_booking_ingest_round_trip_and_missing_column(spark, scratch):
    df = bookings_df(spark, [ROW_A, ROW_B, ROW_B])
    stored = ingest.booking_ingest_job(spark, df, f"{scratch}/b", fmt="avro")
    assert sorted(map(tuple, stored.collect())) == sorted([ROW_A, ROW_B, ROW_B])
    assert stored.schema == BOOKING_SCHEMA
    back = read_bookings(spark, f"{scratch}/b", "avro")
    assert sorted(map(tuple, back.collect())) == sorted([ROW_A, ROW_B, ROW_B])
    assert read_bookings_as_stored(spark, f"{scratch}/b", "avro").count() == 3
    with pytest.raises(MissingColumnsError, match="srch_co"):
        ingest.booking_ingest_job(spark, df.drop("srch_co"), f"{scratch}/c")


def test_avro_files_read_with_declared_schema(spark, scratch):
    df = bookings_df(spark, [ROW_A])
    df.withColumnRenamed("hotel_id", "Hotel_Id").write.format(AVRO).save(f"{scratch}/a")
    assert [tuple(r) for r in read_bookings(spark, f"{scratch}/a", "avro").collect()] == [ROW_A]


def test_restart_reads_from_commits_and_appends_new_ones(spark, scratch):
    recs = [record(hotel_json(str(i)), partition=p, offset=o)
            for i, (p, o) in enumerate([(0, 3), (0, 4), (0, 8), (1, 0), (1, 1), (2, 6)])]
    recs.append(record("not json", partition=1, offset=2))
    commits = spark.createDataFrame([
        ("hotel-loader", "hotel-directory", 0, 4, dt.datetime(2017, 1, 1), None),
        ("hotel-loader", "hotel-directory", 1, 1, dt.datetime(2017, 1, 2), None),
        ("hotel-loader", "hotel-directory", 1, 0, dt.datetime(2017, 1, 2), None),
        ("legacy", "hotel-directory", 2, 0, dt.datetime(2017, 1, 1), None),
    ], COMMIT_DDL)
    msgs = messages_df(spark, recs)
    first = ingest.restart_hotel_ingest_job(spark, msgs, commits, f"{scratch}/d1", f"{scratch}/log")
    got = sorted((r["partition"], r["offset"]) for r in first.collect())
    assert got == [(0, 4), (0, 8), (1, 1), (2, 6)]
    log = {r["partition"]: r["committed_offset"] for r in spark.read.parquet(f"{scratch}/log").collect()}
    assert log == {0: 9, 1: 3, 2: 7}
    again = ingest.restart_hotel_ingest_job(spark, msgs, commits, f"{scratch}/d2", f"{scratch}/log2")
    assert sorted((r["partition"], r["offset"]) for r in again.collect()) == got
    resumed = commits.unionByName(spark.read.parquet(f"{scratch}/log"))
    after = ingest.restart_hotel_ingest_job(spark, msgs, resumed, f"{scratch}/d3", f"{scratch}/log3")
    assert after.count() == 0


def test_restarts_on_one_target_keep_earlier_hotels(spark, scratch):
    """A later run adds its hotels, and a repeated run replaces only its own."""
    none = spark.createDataFrame([], COMMIT_DDL)
    early, late = record(hotel_json("1"), offset=0), record(hotel_json("2"), offset=1)
    for _ in range(2):
        ingest.restart_hotel_ingest_job(spark, messages_df(spark, [early]), none, f"{scratch}/d", f"{scratch}/log")
    ingest.restart_hotel_ingest_job(spark, messages_df(spark, [early, late]), spark.read.parquet(f"{scratch}/log"),
                                    f"{scratch}/d", f"{scratch}/log2")
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/d").select("id").collect()) == [1, 2]


def test_restart_with_many_partitions(spark, scratch):
    recs = [record(hotel_json(str(p)), partition=p, offset=o) for p in range(200) for o in (10**12, 10**12 + 1)]
    commits = spark.createDataFrame(
        [("hotel-loader", "hotel-directory", p, 10**12 + 1, dt.datetime(2017, 1, 1), None) for p in range(200)], COMMIT_DDL)
    out = ingest.restart_hotel_ingest_job(spark, messages_df(spark, recs), commits, f"{scratch}/d", f"{scratch}/log")
    assert out.count() == 200 and spark.read.parquet(f"{scratch}/log").count() == 200
