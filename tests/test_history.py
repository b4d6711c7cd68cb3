"""Hotel history, details at search time, idle periods, run accounting and consumer lag, on made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from innkeep.operators import analytics, directory, quality, stays
from innkeep.sources import topic
from tests.rows import booking, bookings_df, hotel_json, messages_df, record

DAY = [dt.datetime(2017, 1, d) for d in range(1, 20)]
COMMIT_DDL = ("group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, "
              "metadata string")


@pytest.fixture(scope="module")
def messages(spark):
    """Hotel 1: a version, a tie of two, a removal, a return.  Hotel 2: one version.  Hotel 3: removed only."""
    return messages_df(spark, [
        record(hotel_json("1", name="a"), offset=0, timestamp=DAY[0]),
        record(hotel_json("1", name="b"), offset=1, timestamp=DAY[2]),
        record(hotel_json("1", name="c"), partition=1, offset=0, timestamp=DAY[2]),
        record(None, key="1", offset=9, timestamp=DAY[4]),
        record(hotel_json("1", name="d"), offset=3, timestamp=DAY[6]),
        record(hotel_json("2", name="e"), offset=4, timestamp=DAY[3]),
        record(None, key="3", offset=5, timestamp=DAY[3]), record(None, offset=6, timestamp=DAY[3]),
        record(hotel_json("1", name="test copy"), topic="hotel-directory-staging", timestamp=DAY[1]),
    ])


@pytest.mark.parametrize("rows_per_task", [1, 10**6])
def test_history(messages, rows_per_task):
    found = directory.hotel_history(messages, rows_per_task=rows_per_task)
    assert sorted((r.name, r.valid_from, r.valid_to) for r in found.collect()) == [
        ("a", DAY[0], DAY[2]), ("b", DAY[2], DAY[2]), ("c", DAY[2], DAY[4]), ("d", DAY[6], None), ("e", DAY[3], None)]


@pytest.mark.parametrize("rows_per_task", [1, 10**6])
def test_details_at_search(spark, messages, rows_per_task):
    at = {1: ("2016-12-31 23:59:59", 1, None), 2: ("2017-01-01 00:00:00", 1, "a"), 3: ("2017-01-02 23:59:59", 1, "a"),
          4: ("2017-01-03 00:00:00", 1, "c"), 5: ("2017-01-05 00:00:00", 1, None), 6: ("2017-01-07 12:00:00", 1, "d"),
          7: ("2017-02-01 00:00:00", 2, "e"), 8: ("2017-02-01 00:00:00", 3, None), 9: ("2017-02-01 00:00:00", 99, None),
          10: ("soon", 1, None), 11: (None, 1, None), 12: ("2017-02-01 00:00:00", None, None)}
    rows = [booking(i, "2017-03-01", "2017-03-02", hotel, date_time=time) for i, (time, hotel, _) in at.items()]
    found = directory.details_at_search(bookings_df(spark, rows + rows[:4]), messages, rows_per_task=rows_per_task)
    assert Counter((r.id, r.name) for r in found.collect()) == Counter(
        [(i, name) for i, (*_, name) in at.items()] + [(i, at[i][2]) for i in (1, 2, 3, 4)])
    assert found.where("id = 4").select("partition", "offset", "country", "city").first() == (1, 0, "ES", "Barcelona")


def test_idle_periods(spark):
    rows = [booking(1, "2017-01-01", "2017-01-10", 7), booking(2, "2017-01-02", "2017-01-04", 7),  # nested
            booking(3, "2017-01-10", "2017-01-11", 7),                                             # adjoining
            booking(4, "2017-01-13", "2017-01-14", 7), booking(4, "2017-01-13", "2017-01-14", 7),  # after two empty nights
            booking(5, "2017-01-15", "2017-01-15", 7), booking(6, "2017-01-17", "2017-01-16", 7),  # cover no night
            booking(7, "2017-01-16", None, 7), booking(8, "2017-02-01", "2019-02-01", 7),          # no or too long a stay
            booking(9, "2017-1-20", "2017-01-21 10:00", 7), booking(10, "2017-01-01", "2017-01-03", 8)]
    found = analytics.hotel_idle_periods(stays.with_idle_days(bookings_df(spark, rows)))
    day = lambda n: dt.date(2017, 1, n)
    assert sorted(map(tuple, found.collect())) == [(7, day(11), day(12), 2), (7, day(14), day(19), 6)]


def test_every_booking_row_has_one_outcome(spark, messages):
    valid = booking(1, "2017-01-01", "2017-01-02", 1)
    rows = [valid, valid, valid, booking(1, "2017-01-01", "2017-01-02", 1, orig_destination_distance=None),
            booking(2, "2017-01-01", None, 2), booking(3, "2017-01-01", "2017-01-05", 99),
            booking(3, "2017-01-01", "2017-01-05", 99), booking(4, "soon", "2017-01-05", 99)]
    known = directory.hotel_directory(messages)
    found = quality.reconcile_validation_run(bookings_df(spark, rows), known)
    assert sorted(map(tuple, found.collect())) == [("invalid", 2, 0), ("no_checkout", 1, 1), ("repeat", 2, 2), ("stored", 3, 2)]
    nothing = quality.reconcile_validation_run(bookings_df(spark, []), known)
    assert sorted(map(tuple, nothing.collect())) == [(o, 0, 0) for o in ("invalid", "no_checkout", "repeat", "stored")]


def test_consumer_lag(spark, messages):
    name = "hotel-directory"
    commits = spark.createDataFrame([
        ("behind", name, 0, 9, DAY[0], None), ("behind", name, 0, 3, DAY[1], None),  # the later commit counts
        ("done", name, 0, 10, DAY[0], None), ("done", name, 1, 1, DAY[0], None), ("done", name, 5, 0, DAY[0], None),
        ("tied", name, 0, 4, DAY[0], None), ("tied", name, 0, 5, DAY[0], None)], COMMIT_DDL)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in topic.consumer_lag(messages, commits).collect()}
    assert found == {
        ("behind", name, 0): (3, 5, DAY[3]), ("behind", name, 1): (None, 1, DAY[2]),
        ("done", name, 0): (10, 0, None), ("done", name, 1): (1, 0, None), ("done", name, 5): (0, 0, None),
        ("tied", name, 0): (5, 3, DAY[3]), ("tied", name, 1): (None, 1, DAY[2])}
