"""Dates of a booking and the length of a stay, as column expressions.

Two readings of a date string are offered.  The lenient one accepts what a
booking export commonly holds (unpadded months, a trailing time) and gives
null for anything else; the strict one accepts only ``yyyy-MM-dd`` and fails
the query otherwise.  Both are plain Spark expressions and stay inside whole
stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from innkeep.functions.columns import as_column

# Lenient date: after optional white space, a four-digit year, optionally '-'
# and a one- or two-digit month, optionally '-' and a one- or two-digit day,
# then a space or 'T' (followed by anything) or only white space to the end.
# Group 1 is the date part.  The pattern is searched, not matched whole, so it
# never scans the rest of a long value.
LENIENT_DATE_PATTERN = r"^\s*(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?)(?:[ T]|\s*$)"

# Strict date: exactly yyyy-MM-dd with month 01-12 and day 01-31.
STRICT_DATE_PATTERN = r"^(\d{4})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"

# Stays of at least MIN_DAYS and under MAX_DAYS days are the invalid ones.
MIN_DAYS = 2
MAX_DAYS = 30

# Check-in years that get a text-output bucket of their own, in bucket order;
# every other year, and an unreadable date, goes to the bucket after them.
BUCKET_YEARS = (2016, 2017)


def lenient_date(value) -> Column:
    """The date a string names, or null when it is not readable.

    A missing month or day counts as 1 and the date must exist, so
    ``2017-02-30`` and ``2016-13-01`` give null.  The calendar has no year
    zero, so year ``0000`` is unreadable too.
    """
    s = as_column(value)
    # Most values are exactly ten characters, yyyy-MM-dd; for those Spark's
    # own cast reads the same dates as the pattern and is far cheaper.
    plain = ((F.length(s) == 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")
             & (F.translate(s, "0123456789", "") == "--") & (F.substring(s, 1, 4) != "0000"))
    part = F.regexp_extract(s, LENIENT_DATE_PATTERN, 1)
    readable = (part != "") & ~part.startswith("0000")
    return F.when(plain, s.try_cast("date")).when(readable, part.try_cast("date"))


def idle_days(check_in="srch_ci", check_out="srch_co") -> Column:
    """Signed days from check-in to check-out, read leniently; null if unreadable."""
    return F.datediff(lenient_date(check_out), lenient_date(check_in))


def is_invalid_stay(days="idle_days", min_days: int = MIN_DAYS, max_days: int = MAX_DAYS) -> Column:
    """True for a stay of at least ``min_days`` and under ``max_days`` days.

    Null stays are never invalid, so the result is false (never null) for them.
    For whole days, ``min <= d < max`` is ``|2d - (min + max - 1)| <= max - min - 1``;
    written that way the stay length appears once, so when Spark pushes the
    test below the projection that computes the length, the dates are still
    read once per row.
    """
    d = as_column(days).cast("bigint")
    centre = min_days + max_days - 1
    within = F.abs(d * 2 - F.lit(centre)) <= F.lit(max_days - min_days - 1)
    return F.coalesce(within, F.lit(False))


def strict_date(value, error_message: str = "unreadable date") -> Column:
    """The date of an exact ``yyyy-MM-dd`` string; any other value fails the query.

    A day past the end of its month means the month's last day, so
    ``2017-02-30`` is 2017-02-28.  The check is part of the returned value, so
    it fires whenever the value is computed.
    """
    c = as_column(value)
    y = F.regexp_extract(c, STRICT_DATE_PATTERN, 1)
    m = F.regexp_extract(c, STRICT_DATE_PATTERN, 2)
    d = F.regexp_extract(c, STRICT_DATE_PATTERN, 3)
    first = F.make_date(y.cast("int"), m.cast("int"), F.lit(1))
    clamped = F.least(F.date_add(first, d.cast("int") - 1), F.last_day(first))
    bad = F.raise_error(F.concat(F.lit(error_message + ": "), F.coalesce(c, F.lit("null"))))
    return F.when(c.rlike(STRICT_DATE_PATTERN), clamped).otherwise(bad.cast("date"))


def strict_dates_guard(check_in="srch_ci", check_out="srch_co") -> Column:
    """True when both dates are exact ``yyyy-MM-dd``; otherwise the query fails.

    Used as a filter, it cannot be pruned away with an unused column, so the
    check fires however the rows are consumed, a count included.
    """
    ci, co = as_column(check_in), as_column(check_out)
    ok = ci.rlike(STRICT_DATE_PATTERN) & co.rlike(STRICT_DATE_PATTERN)
    bad = F.raise_error(F.concat(F.lit("unreadable date: check-in "), F.coalesce(ci, F.lit("null")),
                                 F.lit(", check-out "), F.coalesce(co, F.lit("null"))))
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(True)).otherwise(bad.cast("boolean"))


def idle_days_strict(check_in="srch_ci", check_out="srch_co") -> Column:
    """Signed days between two strict dates, as a 64-bit number."""
    return F.datediff(strict_date(check_out, "unreadable check-out"),
                      strict_date(check_in, "unreadable check-in")).cast("bigint")


def checkin_year(check_in="srch_ci") -> Column:
    """Year of the lenient check-in date, null when unreadable."""
    return F.year(lenient_date(check_in))


def year_bucket(year="year", bucket_years: Sequence[int] = BUCKET_YEARS) -> Column:
    """Bucket number of a year: its place in ``bucket_years``, else one past the last."""
    y = as_column(year)
    expr = None
    for i, bucket_year in enumerate(bucket_years):
        expr = (F.when(y == bucket_year, F.lit(i)) if expr is None
                else expr.when(y == bucket_year, F.lit(i)))
    rest = F.lit(len(bucket_years))
    return rest if expr is None else expr.otherwise(rest)
