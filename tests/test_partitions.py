"""Tables grow in number of tasks, not in rows a task: the results stay those of one task."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from innkeep.operators import analytics, corrections, partitions, quality, stays
from innkeep.schemas import BOOKING_COLUMNS, DELIVERY_SCHEMA
from tests.rows import booking, bookings_df

# Made-up bookings: every tenth comes twice, and 0.0 and -0.0 are the same distance.
ROWS = [booking(i % 200, "2016-01-0" + str(1 + i % 3), "2016-01-0" + str(4 + i % 5), i % 7) for i in range(400)]
ROWS += ROWS[::10] + [booking(900, "2016-02-01", "2016-02-03", 8, orig_destination_distance=d) for d in (0.0, -0.0)]


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _parts(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_partitions_grow_with_the_rows():
    assert [partitions.partitions_for(n, 10) for n in (0, 10, 11, 1000)] == [1, 1, 2, 100]


def test_repeated_bookings_in_small_tasks(spark):
    bookings = bookings_df(spark, ROWS)
    copies = quality.duplicate_bookings(bookings, rows_per_task=20)
    expected = Counter({r: n for r, n in Counter(ROWS).items() if n > 1})
    assert Counter({tuple(r)[:-1]: r["copies"] for r in copies.collect()}) == expected
    assert _parts(copies) > 8
    assert (_rows(quality.conflicting_booking_ids(bookings, rows_per_task=20))
            == _rows(quality.conflicting_booking_ids(bookings)))


def test_corrections_in_small_tasks(spark):
    deliveries = spark.createDataFrame([(i % 3, i, *r) for i, r in enumerate(ROWS)], ["batch", "position", *BOOKING_COLUMNS])
    deliveries = deliveries.select(*[F.col(f.name).cast(f.dataType) for f in DELIVERY_SCHEMA])
    version = F.struct("batch", F.lit("a").alias("file"), F.col("position").alias("row")).alias("version")
    incoming = deliveries.select(*BOOKING_COLUMNS, version)
    merged = corrections.upsert_by_id(corrections.empty_current(spark), incoming, rows_per_task=20)
    latest = {r[0]: r for _, _, r in sorted((i % 3, i, r) for i, r in enumerate(ROWS))}
    assert _rows(merged.drop("version")) == Counter(latest.values())
    assert _rows(corrections.latest_deliveries(deliveries, rows_per_task=20)) == Counter(latest.values())
    assert _parts(merged) > 8


def test_hotel_nights_in_small_tasks(spark):
    rows = stays.with_idle_days(bookings_df(spark, ROWS))
    nights = analytics.hotel_night_occupancy(rows, rows_per_task=20)
    expected = Counter()
    for r in set(ROWS):
        hotel, first, after = r[BOOKING_COLUMNS.index("hotel_id")], r[BOOKING_COLUMNS.index("srch_ci")], r[BOOKING_COLUMNS.index("srch_co")]
        expected.update((hotel, f"{first[:8]}{day:02d}") for day in range(int(first[8:]), int(after[8:])))
    assert {(r["hotel_id"], str(r["night"])): r["stays"] for r in nights.collect()} == expected
    assert _parts(nights) > 1
    assert _rows(nights) == _rows(analytics.hotel_night_occupancy(rows))
