"""Salted joins give exactly the rows of a plain join, hot keys included."""

from __future__ import annotations

from collections import Counter

from innkeep.operators import reports, stays, validation
from innkeep.operators import directory as hotels
from tests.rows import booking, bookings_df, hotel_json, messages_df, record


def test_reports_with_a_hot_hotel(spark):
    rows = [booking(i, "2016-01-01", "2016-01-0" + str(2 + i % 5), 7 if i % 3 else 8) for i in range(60)]
    rows += [booking(99, "2016-01-01", "2016-01-04", 7)] * 20
    d = hotels.hotel_directory(messages_df(spark, [record(hotel_json("7"), offset=0),
                                                  record(hotel_json("7", name="Again"), offset=1),
                                                  record(hotel_json("8"), offset=2)]))
    s = stays.with_idle_days(bookings_df(spark, rows))
    inv = validation.invalid_bookings(s)
    plain = Counter(map(tuple, inv.join(d.withColumnRenamed("id", "hotel_id"), "hotel_id")
                        .select(*reports.REPORT_COLUMNS).collect()))
    salted = Counter(map(tuple, reports.invalid_with_hotels(inv, d, rows_per_task=5).collect()))
    assert salted == plain and sum(salted.values()) > 0


def test_hot_keys_counted_on_the_raw_table(spark):
    rows = [booking(i, "2016-01-01", "2016-01-0" + str(1 + i % 6), 7 if i % 4 else 8) for i in range(48)]
    raw = bookings_df(spark, rows)
    d = hotels.hotel_directory(messages_df(spark, [record(hotel_json("7"), offset=0),
                                                  record(hotel_json("8"), offset=1)]))
    inv = validation.invalid_bookings(stays.with_idle_days(raw))
    plain = Counter(map(tuple, reports.invalid_with_hotels(inv, d, rows_per_task=10 ** 9).collect()))
    from_raw = Counter(map(tuple, reports.invalid_with_hotels(inv, d, rows_per_task=3,
                                                              count_keys_on=raw).collect()))
    assert from_raw == plain and sum(plain.values()) > 0
