"""Stay lengths, the invalid/valid split and the date readings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innkeep.functions import dates
from innkeep.operators import stays, validation
from innkeep.schemas import STAY_COLUMNS
from tests.rows import ROW_A, ROW_B, booking, bookings_df


def test_idle_days_of_one_booking(spark):
    out = stays.with_idle_days(bookings_df(spark, [ROW_B])).collect()
    assert len(out) == 1
    assert out[0]["idle_days"] == 3
    assert tuple(out[0])[:20] == ROW_B


@pytest.mark.parametrize("ci,co,days", [
    ("2016-02-28", "2016-03-01", 2),
    ("2016-12-31", "2017-01-01", 1),
    ("2016-1-5", "2016-1-7", 2),
    ("2016-03-08 10:00:00", "2016-03-11", 3),
    ("2016-1 -01", "2016-01-04", 3),
    (" 2016-03-08 ", "2016-03-11T08:00", 3),
    ("2016", "2016-01-03", 2),
    ("2017-02-30", "2017-03-02", None),
    ("junk", "2016-01-01", None),
    (None, "2016-01-01", None),
    ("2016/01/01", "2016-01-02", None),
    ("01.01.2016", "2016-01-02", None),
    ("2016-13-01", "2016-12-02", None),
    ("2116-01-01", "2116-01-03", 2),
    ("2016-01-05", "2016-01-01", -4),
])
def test_lenient_idle_days(spark, ci, co, days):
    df = spark.createDataFrame([(ci, co)], "srch_ci string, srch_co string")
    assert df.select(dates.idle_days()).first()[0] == days


def test_null_checkout_is_dropped(spark):
    rows = [booking(1, "2016-01-01", None, 7), booking(2, None, "2016-01-03", 7)]
    out = stays.with_idle_days(bookings_df(spark, rows)).collect()
    assert [(r["id"], r["idle_days"]) for r in out] == [(2, None)]


def _split(spark, rows):
    s = stays.with_idle_days(bookings_df(spark, rows))
    inv = sorted(r["id"] for r in validation.invalid_bookings(s).collect())
    val = sorted(r["id"] for r in validation.valid_bookings_all(s).collect())
    return inv, val


def test_boundaries_of_the_invalid_range(spark):
    lengths = {-1: 1, 0: 2, 1: 3, 2: 4, 29: 5, 30: 6, 31: 7}
    rows = [booking(i, "2016-01-01", str(dt.date(2016, 1, 1) + dt.timedelta(days=d)), 9)
            for d, i in lengths.items()]
    rows.append(booking(8, "junk", "2016-01-02", 9))
    inv, val = _split(spark, rows)
    assert inv == [4, 5]
    assert val == [1, 2, 3, 6, 7, 8]


def test_valid_distinct_and_all(spark):
    a = booking(1, "2016-01-01", "2016-01-02", 9)
    b = booking(2, "2016-01-01", "2016-01-02", 9, orig_destination_distance=None)
    c = booking(3, "2016-01-01", "2016-01-05", 9)
    s = stays.with_idle_days(bookings_df(spark, [a, a, b, b, c]))
    assert validation.valid_bookings(s).count() == 2
    assert validation.valid_bookings_all(s).count() == 4
    distinct_all = validation.valid_bookings_all(s).distinct().collect()
    assert sorted(map(tuple, distinct_all)) == sorted(map(tuple, validation.valid_bookings(s).collect()))


def test_valid_plus_invalid_is_every_stay(spark, sf0001):
    from innkeep import tables
    s = stays.with_idle_days(tables.bookings(spark, sf0001))
    total = s.count()
    assert validation.valid_bookings_all(s).count() + validation.invalid_bookings(s).count() == total


def test_valid_plan_has_no_anti_join(spark):
    s = stays.with_idle_days(bookings_df(spark, [ROW_A, ROW_B]))
    plan = validation.valid_bookings(s)._jdf.queryExecution().executedPlan().toString()
    assert "Anti" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_normalize_bookings(spark):
    row = booking(1, "2016-01-01", "2016-01-02", 9, orig_destination_distance=None)
    out = stays.normalize_bookings(stays.with_idle_days(bookings_df(spark, [row]))).first()
    assert out["orig_destination_distance"] == 0.0
    assert out["hotel_id"] == 9.0
    assert out["idle_days"] == 1
    types = dict(stays.normalize_bookings(stays.with_idle_days(bookings_df(spark, [row]))).dtypes)
    assert types["hotel_id"] == "double" and types["idle_days"] == "bigint"


def test_strict_dates_clamp_to_month_end(spark):
    df = spark.createDataFrame([("2017-02-30", "2017-03-01"), ("2016-02-31", "2016-03-01")],
                               "srch_ci string, srch_co string")
    assert [r[0] for r in df.select(dates.idle_days_strict()).collect()] == [1, 1]


@pytest.mark.parametrize("bad", ["2016-1-5", "2016-03-08 10:00:00", "2016-03-08\n", None, "2016-13-01", "junk"])
def test_strict_dates_fail_the_query(spark, bad):
    rows = [booking(1, "2016-01-01", "2016-01-02", 9), booking(2, bad, "2016-01-03", 9)]
    df = stays.idle_days_strict_report(bookings_df(spark, rows))
    with pytest.raises(Exception, match="unreadable date"):
        df.count()
    with pytest.raises(Exception, match="unreadable date"):
        df.collect()


def test_strict_ignores_rows_without_checkout(spark):
    rows = [booking(1, "2016-01-01", "2016-01-02", 9), booking(2, "junk", None, 9)]
    assert stays.idle_days_strict_report(bookings_df(spark, rows)).count() == 1


def test_checkin_year_and_bucket(spark):
    rows = [booking(1, "2016-12-31", "2017-01-01", 9), booking(2, "2017-3-1", "x", 9),
            booking(3, "2018-01-01", "x", 9), booking(4, "n/a", "x", 9), booking(5, "2116-05-05", "x", 9)]
    out = {r["id"]: (r["year"], r["year_bucket"]) for r in stays.year_buckets(bookings_df(spark, rows)).collect()}
    assert out == {1: (2016, 0), 2: (2017, 1), 3: (2018, 2), 4: (None, 2), 5: (2116, 2)}


def test_quarantine_booking_dates(spark):
    rows = [booking(1, "2016-01-01", None, 9), booking(2, "bad", "2016-01-02", 9),
            booking(3, "2016-01-01", "TBD", 9), booking(4, None, " ", 9),
            booking(5, "2016-01-01", "2016-01-02", 9)]
    out = {r["id"]: r["reason"] for r in stays.quarantine_booking_dates(bookings_df(spark, rows)).collect()}
    assert out == {1: "no_checkout", 2: "bad_checkin", 3: "bad_checkout", 4: "bad_both"}


def test_stay_columns_order(spark):
    df = stays.with_idle_days(bookings_df(spark, [ROW_A]))
    assert df.columns == STAY_COLUMNS
    assert dict(df.dtypes)["idle_days"] == "int"
    assert df.where(F.col("idle_days") == 1).count() == 1
