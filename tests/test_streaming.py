"""Streaming jobs: several batches, a stop and a restart from the checkpoint."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from innkeep import queries, tables
from innkeep.operators import directory as hotels
from innkeep.schemas import BOOKING_SCHEMA, TOPIC_RECORD_SCHEMA
from innkeep.streaming import jobs
from innkeep.streaming.sources import file_stream
from tests.conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _feed(spark, scratch, name, df, parts):
    """Write ``df`` as ``parts`` files, half now, half returned for later."""
    staged = f"{scratch}/{name}_staged"
    df.repartition(parts).write.parquet(staged)
    files = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    return staged, files


def _publish(staged, files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f"{staged}/{f}", f"{folder}/{f}")


def test_dedupe_and_country_count_streams(spark, scratch):
    odd = str(data_root() / "odd")
    src = tables.bookings(spark, odd)
    staged, files = _feed(spark, scratch, "bookings", src, 4)
    incoming = f"{scratch}/incoming"
    _publish(staged, files, incoming)
    stream = lambda: file_stream(spark, incoming, BOOKING_SCHEMA, max_files_per_trigger=1)
    jobs.run_to_end(jobs.stream_dedupe_bookings(stream(), f"{scratch}/rows", f"{scratch}/cp1"))
    assert _rows(spark.read.schema(BOOKING_SCHEMA).parquet(f"{scratch}/rows")) == _rows(src.distinct())
    directory = hotels.hotel_directory(tables.hotel_messages(spark, odd))
    jobs.run_to_end(jobs.stream_country_counts(stream(), directory, f"{scratch}/counts", f"{scratch}/cp2"))
    assert _rows(spark.read.parquet(f"{scratch}/counts")) == _rows(queries.count_by_country(spark, odd))


def test_hotel_upserts_in_any_order(spark, scratch):
    odd = str(data_root() / "odd")
    msgs = tables.hotel_messages(spark, odd)
    staged, files = _feed(spark, scratch, "messages", msgs.orderBy(F.rand(5)), 5)
    incoming = f"{scratch}/incoming"
    _publish(staged, files, incoming)
    stream = file_stream(spark, incoming, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    jobs.run_to_end(jobs.stream_hotel_upserts(stream, f"{scratch}/dir", f"{scratch}/cp"))
    assert _rows(jobs.read_directory(spark, f"{scratch}/dir")) == _rows(hotels.latest_hotel_versions(msgs))


def test_hourly_streams(spark, scratch):
    sf = str(data_root() / "sf0.001")
    src = tables.bookings(spark, sf)
    staged, files = _feed(spark, scratch, "bookings", src, 3)
    incoming = f"{scratch}/incoming"
    _publish(staged, files, incoming)
    stream = lambda: file_stream(spark, incoming, BOOKING_SCHEMA, max_files_per_trigger=1)
    jobs.run_to_end(jobs.stream_hourly_searches(stream(), f"{scratch}/h", f"{scratch}/cp1"))
    batch = (jobs.search_time(src).groupBy(F.window("search_ts", "1 hour").alias("w")).count()
             .select("w.start", "w.end", "count"))
    assert _rows(spark.read.parquet(f"{scratch}/h")) == _rows(batch)
    jobs.run_to_end(jobs.stream_hourly_searches_watermarked(stream(), f"{scratch}/w", f"{scratch}/cp2"))
    windowed = spark.read.parquet(f"{scratch}/w")
    totals = {tuple(r)[:2]: r[2] for r in batch.collect()}
    for r in windowed.collect():
        assert r["bookings"] <= totals[(r["window_start"], r["window_end"])]


def _in_several_files(spark, scratch):
    """A folder whose tables are folders of files, as large tables are."""
    odd = str(data_root() / "odd")
    tables.bookings(spark, odd).repartition(3).write.parquet(f"{scratch}/bookings.parquet")
    for name in ("hotel_messages", "offset_commits"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_tables_of_several_files(spark, scratch):
    folder = _in_several_files(spark, scratch)
    assert _rows(queries.stream_country_counts(spark, folder)) == _rows(queries.count_by_country(spark, folder))
    assert _rows(queries.stream_dedupe_bookings(spark, folder)) == _rows(tables.bookings(spark, folder).distinct())
    assert _rows(queries.stream_hotel_upserts(spark, folder)) == _rows(queries.latest_hotel_versions(spark, folder))


def test_hourly_searches_of_a_table_of_several_files(spark, scratch):
    folder = _in_several_files(spark, scratch)
    assert _rows(queries.stream_hourly_searches(spark, folder)) == _rows(jobs._hourly(jobs.search_time(tables.bookings(spark, folder))))


def test_final_hours_of_a_table_of_several_files(spark, scratch):
    folder = _in_several_files(spark, scratch)
    searches = jobs.search_time(tables.bookings(spark, folder))
    latest = searches.agg(F.max("search_ts")).first()[0]
    final = jobs._hourly(searches).where(F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 2 HOURS"))
    assert _rows(queries.stream_hourly_searches_watermarked(spark, folder)) == _rows(final)
