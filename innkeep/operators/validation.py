"""Splitting stays into invalid and valid ones.

A stay of at least ``min_days`` and under ``max_days`` days is invalid; every
other stay, null length included, is valid.  The valid set is the complement
of the invalid one written as a predicate, so Spark scans the stays once and
never plans an anti-join of the table against a filtered copy of itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from innkeep.functions.dates import MAX_DAYS, MIN_DAYS, is_invalid_stay


def invalid_bookings(stays: DataFrame, min_days: int = MIN_DAYS, max_days: int = MAX_DAYS) -> DataFrame:
    """Stays with ``min_days <= idle_days < max_days``, repeats kept."""
    return stays.where(is_invalid_stay("idle_days", min_days, max_days))


def valid_bookings_all(stays: DataFrame, min_days: int = MIN_DAYS, max_days: int = MAX_DAYS) -> DataFrame:
    """Every stay that is not invalid, repeats kept as often as they occur."""
    return stays.where(~is_invalid_stay("idle_days", min_days, max_days))


def valid_bookings(stays: DataFrame, min_days: int = MIN_DAYS, max_days: int = MAX_DAYS) -> DataFrame:
    """Distinct valid stays, whole rows compared with nulls equal.

    The distinct is a hash aggregate on every column: map-side it collapses
    copies within each task, so a row delivered many times crosses the
    shuffle at most once per task, and rows spread over partitions by the
    hash of all columns, not by any one hot key.
    """
    return valid_bookings_all(stays, min_days, max_days).distinct()
