"""Reports that bring bookings and the hotel directory together.

Joins are inner equi-joins of ``booking.hotel_id`` with ``directory.id``; a
hotel published several times multiplies its bookings, as the directory
holds every publication.  The directory carries no broadcast hint: adaptive
execution measures it at run time and broadcasts it only under the
broadcast threshold.  Joins of whole booking rows split hotels with very
many bookings across tasks (``innkeep.operators.skew``).

Counting reports never join whole booking rows.  They count bookings per
hotel first (partial aggregation collapses a hot hotel inside each task),
count directory rows per hotel and attribute, join those two small tables
and add up the products.  That gives the same numbers as counting the
joined pairs, at the cost of two aggregates over far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.lines import report_line
from innkeep.operators.skew import ROWS_PER_TASK, salted_join
from innkeep.schemas import BOOKING_COLUMNS, HOTEL_FIELDS

# Columns of a booking-with-hotel report: the matched id, the hotel's seven
# fields, the booking's other 19 columns and the stay length.
REPORT_COLUMNS = (["hotel_id"] + HOTEL_FIELDS
                  + [c for c in BOOKING_COLUMNS if c != "hotel_id"] + ["idle_days"])


def _hotels_keyed(directory: DataFrame) -> DataFrame:
    return directory.select(F.col("id").alias("hotel_id"), *HOTEL_FIELDS)


def stays_with_hotels(stays: DataFrame, directory: DataFrame,
                      rows_per_task: int = ROWS_PER_TASK,
                      count_keys_on: DataFrame | None = None) -> DataFrame:
    """Every (stay, directory row) pair with equal hotel id, in report column order.

    Hotels with more than ``rows_per_task`` stays are split across tasks.
    ``count_keys_on`` (for example the raw bookings) lets the hot hotels be
    found from a one-column scan instead of recomputing the stays.
    """
    return salted_join(stays, _hotels_keyed(directory), "hotel_id", rows_per_task, REPORT_COLUMNS,
                       count_keys_on)


def invalid_with_hotels(invalid: DataFrame, directory: DataFrame,
                        rows_per_task: int = ROWS_PER_TASK,
                        count_keys_on: DataFrame | None = None) -> DataFrame:
    """Invalid stays with their hotel's details; a stay with no hotel is absent."""
    return stays_with_hotels(invalid, directory, rows_per_task, count_keys_on)


def valid_with_hotels(valid: DataFrame, directory: DataFrame,
                      rows_per_task: int = ROWS_PER_TASK,
                      count_keys_on: DataFrame | None = None) -> DataFrame:
    """Valid stays with their hotel's details; the basis of the count reports."""
    return stays_with_hotels(valid, directory, rows_per_task, count_keys_on)


def bookings_with_hotels(stays: DataFrame, directory: DataFrame,
                         rows_per_task: int = ROWS_PER_TASK,
                         count_keys_on: DataFrame | None = None) -> DataFrame:
    """All stays joined to hotels: hotel id, name, country, city and stay length."""
    return salted_join(stays,
                       _hotels_keyed(directory).select("hotel_id", "name", "country", "city"),
                       "hotel_id", rows_per_task, ["hotel_id", "name", "country", "city", "idle_days"],
                       count_keys_on)


def format_lines(pairs: DataFrame) -> DataFrame:
    """The labelled text line of each booking-with-hotel pair."""
    return pairs.select(report_line().alias("line"))


def rollup_through_directory(stays: DataFrame, directory: DataFrame,
                             stay_keys: Sequence[str], hotel_keys: Sequence[str],
                             sums: dict[str, Column] | None = None,
                             count_name: str | None = "bookings") -> DataFrame:
    """Aggregate the (stay, directory row) pairs by stay and hotel attributes.

    ``sums`` maps an output name to a per-stay value to add up over the
    pairs; ``count_name`` names the number of pairs.  The result equals a
    group-by over ``stays_with_hotels`` but shuffles only per-hotel partial
    results.
    """
    sums = dict(sums or {})
    partial = [F.count(F.lit(1)).alias("_n")]
    partial += [F.sum(v).alias(f"_s_{k}") for k, v in sums.items()]
    per_hotel = stays.groupBy("hotel_id", *stay_keys).agg(*partial)
    copies = (directory.groupBy(F.col("id").alias("hotel_id"), *hotel_keys)
              .agg(F.count(F.lit(1)).alias("_h")))
    joined = per_hotel.join(copies, "hotel_id", "inner")
    final = []
    if count_name:
        final.append(F.sum(F.col("_n") * F.col("_h")).alias(count_name))
    final += [F.sum(F.col(f"_s_{k}") * F.col("_h")).alias(k) for k in sums]
    return joined.groupBy(*stay_keys, *hotel_keys).agg(*final)


def count_by_country(valid: DataFrame, directory: DataFrame) -> DataFrame:
    """Valid stays per hotel country; a hotel published twice counts twice."""
    return rollup_through_directory(valid, directory, [], ["country"])


def count_by_city(valid: DataFrame, directory: DataFrame) -> DataFrame:
    """Valid stays per hotel city name, whatever the country."""
    return rollup_through_directory(valid, directory, [], ["city"])


def count_by_country_city(valid: DataFrame, directory: DataFrame) -> DataFrame:
    """Valid stays per hotel country and city."""
    return rollup_through_directory(valid, directory, [], ["country", "city"])


def invalid_count_by_country(invalid: DataFrame, directory: DataFrame) -> DataFrame:
    """Invalid stays per hotel country."""
    return rollup_through_directory(invalid, directory, [], ["country"], count_name="invalid")


def guest_counts_by_city(valid: DataFrame, directory: DataFrame) -> DataFrame:
    """Adults, children and rooms of valid stays per hotel country and city."""
    sums = {"adults": F.col("srch_adults_cnt").cast("bigint"),
            "children": F.col("srch_children_cnt").cast("bigint"),
            "rooms": F.col("srch_rm_cnt").cast("bigint")}
    return rollup_through_directory(valid, directory, [], ["country", "city"], sums, None)


def user_to_hotel_country_flows(valid: DataFrame, directory: DataFrame) -> DataFrame:
    """Valid stays per (user country code, hotel country)."""
    return rollup_through_directory(valid, directory, ["user_location_country"], ["country"])


def valid_count_by_year_country(valid_with_year: DataFrame, directory: DataFrame) -> DataFrame:
    """Valid stays per check-in year and hotel country."""
    return rollup_through_directory(valid_with_year, directory, ["year"], ["country"])


def distance_stats_by_country(valid: DataFrame, directory: DataFrame) -> DataFrame:
    """Per hotel country: pairs with a distance, and the mean, smallest and largest distance."""
    d = F.col("orig_destination_distance")
    per_hotel = (valid.groupBy("hotel_id")
                 .agg(F.count(d).alias("_c"), F.sum(d).alias("_s"),
                      F.min(d).alias("_lo"), F.max(d).alias("_hi")))
    copies = (directory.groupBy(F.col("id").alias("hotel_id"), "country")
              .agg(F.count(F.lit(1)).alias("_h")))
    out = (per_hotel.join(copies, "hotel_id", "inner").groupBy("country")
           .agg(F.sum(F.col("_c") * F.col("_h")).alias("with_distance"),
                F.sum(F.col("_s") * F.col("_h")).alias("_total"),
                F.min("_lo").alias("min"), F.max("_hi").alias("max")))
    mean = F.when(F.col("with_distance") > 0, F.col("_total") / F.col("with_distance"))
    return out.select("country", "with_distance", mean.alias("mean"), "min", "max")


def stay_quantiles_by_country(pairs_days: DataFrame, directory: DataFrame,
                              quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                              names: Sequence[str] = ("p50", "p90", "p99")) -> DataFrame:
    """Nearest-rank quantiles of stay length per hotel country, computed exactly.

    Stays are reduced to a histogram of (country, idle_days, count) through
    the directory, so the window that accumulates counts sees one row per
    distinct stay length of a country, however many bookings there are.  The
    q-quantile is the smallest length whose cumulative count reaches q * n.
    """
    hist = rollup_through_directory(pairs_days.where(F.col("idle_days").isNotNull()),
                                    directory, ["idle_days"], ["country"], count_name="_w")
    w = Window.partitionBy("country").orderBy("idle_days")
    cum = (hist.withColumn("_cum", F.sum("_w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("_w").over(Window.partitionBy("country"))))
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col("idle_days"))).alias(name)
            for q, name in zip(quantiles, names)]
    return cum.groupBy("country").agg(*aggs)


def top_by(df: DataFrame, n: int, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows of ``order`` with their rank 1..n.

    ``orderBy().limit()`` plans a top-k: each task keeps its best ``n`` rows
    and only those are merged, so no full sort of the input takes place.
    """
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return top.select(rank, *columns)


def top_hotels_by_valid_bookings(valid: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` hotels with the most distinct valid stays (ties by smaller id)."""
    counts = valid.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings"))
    return top_by(counts, n, [F.col("bookings").desc(), F.col("hotel_id").asc()],
                  ["hotel_id", "bookings"])


def top_cities_by_invalid_bookings(invalid: DataFrame, directory: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (country, city) pairs with the most invalid stays."""
    counts = rollup_through_directory(invalid, directory, [], ["country", "city"],
                                      count_name="invalid")
    order = [F.col("invalid").desc(), F.col("country").asc_nulls_first(),
             F.col("city").asc_nulls_first()]
    return top_by(counts, n, order, ["country", "city", "invalid"])


def preview(report: DataFrame, n: int = 50, leading: Sequence[str] = ("hotel_id", "id")) -> DataFrame:
    """The first ``n`` rows of a report in a fixed total order, with rank.

    Rows are ordered by the ``leading`` columns, then every other column in
    report order, ascending with nulls first.
    """
    cols = list(leading) + [c for c in report.columns if c not in leading]
    order = [F.col(c).asc_nulls_first() for c in cols]
    return top_by(report, n, order, report.columns)


def members_by(pairs: DataFrame, key: str) -> DataFrame:
    """Each group's member pairs, one row per member, keyed by the group column.

    Grouping a whole country's bookings into one value does not fit a task
    at scale, so groups are listed as (key, member) rows that a reader can
    take group by group.
    """
    return pairs.select(F.col(key).alias("group"), F.struct(*pairs.columns).alias("member"))


class Validation:
    """The outputs of one validation: valid rows and the three reports, all lazy."""

    def __init__(self, valid: DataFrame, invalid_report: DataFrame, country_counts: DataFrame,
                 city_counts: DataFrame):
        self.valid = valid
        self.invalid_report = invalid_report
        self.country_counts = country_counts
        self.city_counts = city_counts


def validate(stays: DataFrame, directory: DataFrame, min_days: int | None = None,
             max_days: int | None = None, dedupe: bool = True) -> Validation:
    """Split stays into invalid and valid ones and build the three reports.

    ``dedupe`` keeps distinct valid rows (whole rows compared); without it
    repeats are kept.  The reports are the invalid stays with their hotels
    and the valid stays counted by hotel country and by city.
    """
    from innkeep.functions.dates import MAX_DAYS, MIN_DAYS
    from innkeep.operators import validation
    lo = MIN_DAYS if min_days is None else min_days
    hi = MAX_DAYS if max_days is None else max_days
    valid = (validation.valid_bookings(stays, lo, hi) if dedupe
             else validation.valid_bookings_all(stays, lo, hi))
    invalid = validation.invalid_bookings(stays, lo, hi)
    return Validation(valid, invalid_with_hotels(invalid, directory),
                      count_by_country(valid, directory), count_by_city(valid, directory))
