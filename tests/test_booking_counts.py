"""Counts over a few made-up bookings, against values worked out by hand."""

from __future__ import annotations

import pytest

from innkeep.functions import dates
from innkeep.operators import analytics, directory, reports, stays, validation
from tests.rows import booking, bookings_df, hotel_json, messages_df, record

FIRST = booking(1, "2017-05-02", "2017-05-03", 10, user_id=1, is_mobile=1, orig_destination_distance=100.0)
ROWS = [
    FIRST, FIRST,  # delivered twice
    booking(2, "2017-05-03", "2017-05-04", 10, user_id=1, date_time="2016-01-02 03:04:05", is_package=1,
            srch_adults_cnt=3, orig_destination_distance=None),
    booking(3, "2016-03-08", "2016-03-11", 11, user_id=2, user_location_country=21, srch_destination_id=9),  # too long
    booking(4, "soon", "2016-03-11", 99, user_id=None),  # no such date, no such hotel
]


@pytest.fixture(scope="module")
def found(spark):
    """The bookings, their stays, and a directory of hotel 10 in Spain and 11 in France."""
    rows = bookings_df(spark, ROWS)
    hotels = [hotel_json("10"), hotel_json("11", country="FR", city="Paris")]
    return rows, stays.with_idle_days(rows), directory.hotel_directory(messages_df(spark, [record(h, offset=i) for i, h in enumerate(hotels)]))


def values(frame, *columns):
    return {tuple(r[c] for c in columns) for r in frame.collect()}


def test_counts_of_stays(found):
    _, all_stays, _ = found
    assert {(r.idle_days, r.stays, bool(r.invalid)) for r in analytics.stay_length_histogram(all_stays).collect()} == {
        (1, 3, False), (3, 1, True), (None, 1, False)}
    assert values(analytics.checkin_month_counts(all_stays), "month", "stays", "invalid") == {("2017-05", 3, 0), ("2016-03", 1, 1), (None, 1, 0)}
    assert values(analytics.checkin_weekday_counts(all_stays), "weekday", "stays") == {(2, 3), (3, 1), (None, 1)}
    assert values(analytics.count_years(validation.valid_bookings_all(all_stays)), "years") == {(1,)}


def test_counts_of_bookings(found):
    rows, _, _ = found
    assert values(analytics.channel_mix_by_country(rows), "user_location_country", "bookings", "mobile_share", "package_share") == {
        (12, 4, 0.5, 0.25), (21, 1, 0.0, 0.0)}
    assert values(analytics.repeat_users(rows), "user_id", "bookings", "first_search", "last_search") == {
        (1, 2, "2015-06-04 09:15:00", "2016-01-02 03:04:05")}
    assert values(analytics.destination_popularity(rows), "srch_destination_id", "bookings", "hotels") == {(314, 3, 2), (9, 1, 1)}


def test_counts_through_the_directory(found):
    _, all_stays, hotels = found
    valid = validation.valid_bookings(all_stays)
    assert values(reports.invalid_count_by_country(validation.invalid_bookings(all_stays), hotels), "country", "invalid") == {("FR", 1)}
    assert values(reports.guest_counts_by_city(valid, hotels), "country", "city", "adults", "children", "rooms") == {("ES", "Barcelona", 5, 2, 2)}
    assert values(reports.user_to_hotel_country_flows(valid, hotels), "user_location_country", "country", "bookings") == {(12, "ES", 2)}
    by_year = reports.valid_count_by_year_country(valid.withColumn("year", dates.checkin_year()), hotels)
    assert values(by_year, "year", "country", "bookings") == {(2017, "ES", 2)}
    assert values(reports.distance_stats_by_country(valid, hotels), "country", "with_distance", "mean", "min", "max") == {("ES", 1, 100.0, 100.0, 100.0)}
