"""Reports through the directory, the stored table and the whole jobs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

from innkeep.functions import dates
from innkeep.operators import quality, reports, stays, validation
from innkeep.operators import directory as hotels
from innkeep.plans import validate_job
from tests.rows import ROW_A, ROW_B, booking, bookings_df, hotel_json, messages_df, record

H = hotel_json("7100200300401", name="Quay House by the Old Lock")


def _directory(spark, *texts):
    recs = [record(t, offset=i) for i, t in enumerate(texts)]
    return hotels.hotel_directory(messages_df(spark, recs))


def test_validation_of_two_bookings(spark):
    s = stays.with_idle_days(bookings_df(spark, [ROW_A, ROW_B]))
    d = _directory(spark, H)
    valid = validation.valid_bookings(s)
    assert [r["id"] for r in valid.collect()] == [900101]
    assert [tuple(r) for r in reports.count_by_country(valid, d).collect()] == [("ES", 1)]
    assert [tuple(r) for r in reports.count_by_city(valid, d).collect()] == [("Barcelona", 1)]
    assert reports.invalid_with_hotels(validation.invalid_bookings(s), d).count() == 0


def test_counts_follow_directory_copies_and_city_names(spark):
    rows = [booking(i, "2016-01-01", "2016-01-02", 100 + i % 3) for i in range(9)]
    rows.append(booking(50, "2016-01-01", "2016-01-02", 999))
    d = _directory(spark, hotel_json("100", city="Paris", country="FR"),
                   hotel_json("100", city="Paris", country="FR"),
                   hotel_json("101", city="Paris", country="US"),
                   hotel_json("102", city=None, country="US"))
    valid = validation.valid_bookings(stays.with_idle_days(bookings_df(spark, rows)))
    pairs = reports.valid_with_hotels(valid, d)
    assert pairs.count() == 12
    brute = lambda keys: Counter(tuple(r[k] for k in keys) for r in pairs.collect())
    assert {(r["country"],): r["bookings"] for r in reports.count_by_country(valid, d).collect()} == brute(["country"])
    assert {(r["city"],): r["bookings"] for r in reports.count_by_city(valid, d).collect()} == brute(["city"])
    assert {(r["country"], r["city"]): r["bookings"] for r in reports.count_by_country_city(valid, d).collect()} \
        == brute(["country", "city"])
    orphans = {r["hotel_id"]: r["bookings"] for r in quality.orphan_bookings(bookings_df(spark, rows), d).collect()}
    assert orphans == {999: 1}


def test_quantiles_are_nearest_rank(spark):
    lengths = [1, 1, 1, 2, 3, 5, 8, 13, 21, 40, -2, 0]
    rows = [booking(i, "2016-01-01", str(dt.date(2016, 1, 1) + dt.timedelta(days=d)), 7)
            for i, d in enumerate(lengths)]
    d = _directory(spark, hotel_json("7", country="PT"))
    out = reports.stay_quantiles_by_country(stays.with_idle_days(bookings_df(spark, rows)), d).first()
    srt = sorted(lengths)
    rank = lambda q: srt[max(0, math.ceil(q * len(srt)) - 1)]
    assert (out["p50"], out["p90"], out["p99"]) == (rank(0.5), rank(0.9), rank(0.99))


def test_top_hotels_order_and_ties(spark):
    rows = [booking(i, "2016-01-01", "2016-01-02", h) for i, h in enumerate([5, 5, 6, 6, 7, 8, 8, 8])]
    top = reports.top_hotels_by_valid_bookings(
        validation.valid_bookings(stays.with_idle_days(bookings_df(spark, rows))), 3)
    assert [tuple(r) for r in top.collect()] == [(1, 8, 3), (2, 5, 2), (3, 6, 2)]


def test_whole_job_on_small_tables(spark, sf0001, scratch):
    from innkeep import queries, tables
    result = validate_job.validate_bookings_job(
        spark, tables.bookings(spark, sf0001), tables.hotel_messages(spark, sf0001),
        f"{scratch}/valid", reports_dir=f"{scratch}/reports")
    expected = queries.valid_bookings(spark, sf0001).withColumn("year", dates.checkin_year())
    assert sorted(map(tuple, result.stored.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, result.country_counts.collect())) == \
        sorted(map(tuple, queries.count_by_country(spark, sf0001).collect()))
    assert sorted(map(tuple, result.city_counts.collect())) == \
        sorted(map(tuple, queries.count_by_city(spark, sf0001).collect()))
    assert result.invalid_report.count() == queries.invalid_with_hotels(spark, sf0001).count()
    first = sorted(map(tuple, result.stored.collect()))
    again = validate_job.validate_bookings_job(
        spark, tables.bookings(spark, sf0001), tables.hotel_messages(spark, sf0001), f"{scratch}/valid")
    assert sorted(map(tuple, again.stored.collect())) == first


def test_strict_job_fails_before_storing(spark, scratch):
    rows = [ROW_A, booking(9, "2016-1-5", "2016-01-09", 1)]
    msgs = messages_df(spark, [record(H)])
    with pytest.raises(Exception, match="unreadable date"):
        validate_job.validate_bookings_strict_job(spark, bookings_df(spark, rows), msgs, f"{scratch}/valid")
    assert not os.path.exists(f"{scratch}/valid")


def test_strict_job_merges_null_and_zero_distance(spark, scratch):
    a = booking(1, "2016-01-01", "2016-01-02", 7100200300401, orig_destination_distance=None)
    b = booking(1, "2016-01-01", "2016-01-02", 7100200300401, orig_destination_distance=0.0)
    msgs = messages_df(spark, [record(H)])
    result = validate_job.validate_bookings_strict_job(spark, bookings_df(spark, [a, b]), msgs, f"{scratch}/v")
    rows = result.stored.collect()
    assert len(rows) == 1 and rows[0]["hotel_id"] == 7100200300401.0 and rows[0]["idle_days"] == 1
    assert [tuple(r) for r in result.country_counts.collect()] == [("ES", 1)]


def test_text_job_buckets(spark, scratch):
    a = booking(900101, "2017-05-02", "2017-05-03", 7100200300401)
    b = booking(900202, "2016-03-08", "2016-03-09", 7100200300502)
    c = booking(5, "2019-01-01", "2019-01-01", 1)
    msgs = messages_df(spark, [record(H, partition=0), record(hotel_json("5"), partition=1)])
    target = f"{scratch}/lines"
    result = validate_job.validate_bookings_text_job(spark, bookings_df(spark, [a, b, c, c]), msgs, target)
    got = sorted((r["year_bucket"], r["year"], r["line"].split(",")[1][len("Booking("):]) for r in result.lines.collect())
    assert got == [(0, 2016, "900202"), (1, 2017, "900101"), (2, 2019, "5"), (2, 2019, "5")]
    assert all(r["line"].startswith("(") for r in result.lines.collect())
    back = spark.read.text(target).collect()
    assert len(back) == 4 and sorted(os.listdir(target))[-3:] == ["year_bucket=0", "year_bucket=1", "year_bucket=2"]
    with pytest.raises(Exception):
        validate_job.validate_bookings_text_job(spark, bookings_df(spark, [a]), msgs, target)
    assert result.bookings_with_hotels.count() == 1


def test_format_lines(spark):
    pairs = spark.createDataFrame([(1, "N%s", "ES", None, -3)],
                                  "hotel_id bigint, name string, country string, city string, idle_days int")
    assert reports.format_lines(pairs).first()["line"] == (
        "Booking data for invalid rows: hotel_id: 1hotel_name: N%shotel_country: ES"
        "hotel_city: nullinvalid_idle_days: -3")


def test_validate_returns_the_three_reports(spark):
    s = stays.with_idle_days(bookings_df(spark, [ROW_A, ROW_A, ROW_B]))
    d = _directory(spark, H)
    kept = reports.validate(s, d)
    assert kept.valid.count() == 1
    assert [tuple(r) for r in kept.country_counts.collect()] == [("ES", 1)]
    assert [tuple(r) for r in kept.city_counts.collect()] == [("Barcelona", 1)]
    assert kept.invalid_report.count() == 0
    assert reports.validate(s, d, dedupe=False).valid.count() == 2


def test_members_by_lists_one_row_per_member(spark):
    rows = [booking(1, "2016-01-01", "2016-01-02", 7100200300401), booking(2, "2016-01-01", "2016-01-02", 7100200300401)]
    d = _directory(spark, H, hotel_json("7100200300401", country="PT", city="Lisbon"))
    pairs = reports.valid_with_hotels(validation.valid_bookings(stays.with_idle_days(bookings_df(spark, rows))), d)
    members = reports.members_by(pairs, "country")
    got = sorted((r["group"], r["member"]["id"]) for r in members.collect())
    assert got == [("ES", 1), ("ES", 2), ("PT", 1), ("PT", 2)]
    assert members.columns == ["group", "member"]
