"""Queries without a SQL statement of their result, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from innkeep import queries, tables
from innkeep.functions import dates
from innkeep.operators import analytics, clusters, corrections, stays, validation
from innkeep.operators import directory as hotels
from tests.rows import booking, bookings_df, hotel_json, messages_df, record


def test_sample_by_year_rate_and_repeatability(spark, sf001):
    valid = queries.valid_bookings(spark, sf001).withColumn("year", dates.checkin_year())
    sizes = Counter(r["year"] for r in valid.select("year").collect())
    one = analytics.sample_by_year(valid, 0.05, seed=3)
    kept = one.collect()
    assert kept == analytics.sample_by_year(valid, 0.05, seed=3).collect()
    assert sorted(map(tuple, kept)) != sorted(map(tuple, analytics.sample_by_year(valid, 0.05, seed=4).collect()))
    per_year = Counter(r["year"] for r in kept)
    for year, n in sizes.items():
        bound = 4 * math.sqrt(n * 0.05 * 0.95) + 1
        assert abs(per_year.get(year, 0) - n * 0.05) <= bound
    assert len(set(map(tuple, kept))) == len(kept)
    assert valid.repartition(3).transform(lambda d: analytics.sample_by_year(d, 0.05, seed=3)).count() == len(kept)


def test_approx_distinct_users_within_error(spark, sf001):
    est = {r[0]: r[1] for r in queries.approx_distinct_users_by_country(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in tables.bookings(spark, sf001).groupBy("user_location_country")
             .agg(F.count_distinct("user_id")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 1)


def test_night_occupancy_brute_force(spark):
    rows = [booking(1, "2016-01-01", "2016-01-04", 7), booking(1, "2016-01-01", "2016-01-04", 7),
            booking(2, "2016-01-02", "2016-01-03", 7), booking(3, "2016-01-03", "2016-01-01", 7),
            booking(4, "2016-01-05", "2016-01-05", 8), booking(5, "junk", "2016-01-05", 8),
            booking(6, "2016-2-28", "2016-03-02", 8), booking(7, "2016-01-01", "2017-06-01", 9)]
    s = stays.with_idle_days(bookings_df(spark, rows))
    expected = Counter()
    for r in s.distinct().collect():
        d = r["idle_days"]
        if d is not None and 1 <= d <= 366:
            start = dates_of(r["srch_ci"])
            for k in range(d):
                expected[(r["hotel_id"], start + dt.timedelta(days=k))] += 1
    got = {(r["hotel_id"], r["night"]): r["stays"] for r in analytics.hotel_night_occupancy(s).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == sum(r["idle_days"] for r in s.distinct().collect()
                                    if r["idle_days"] is not None and 1 <= r["idle_days"] <= 366)


def dates_of(text):
    y, m, d = (int(x) for x in text.split("-"))
    return dt.date(y, m, d)


def _union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in ids}
    members = defaultdict(list)
    for i, c in comp.items():
        members[c].append(i)
    return {i: (min(members[c]), len(members[c])) for i, c in comp.items()}


def test_duplicate_clusters_against_union_find(spark):
    # Made-up hotels: a chain 1-2-3 through two names, case and spacing noise, a lone id.
    texts = [hotel_json("1", name="Hotel Sol", geohash="aaaa"),
             hotel_json("2", name="  hotel   SOL ", geohash="aaaa"),
             hotel_json("2", name="Casa Mar", geohash="bbbb"),
             hotel_json("3", name="casa mar", geohash="bbbb"),
             hotel_json("4", name="Hotel Sol", geohash="cccc"),
             hotel_json("5", name="Café", geohash="dddd"),
             hotel_json("6", name="Café", geohash="dddd"),
             hotel_json("7", name=None, geohash="dddd"),
             hotel_json("8", name="Hotel Sol", geohash=None)]
    d = hotels.hotel_directory(messages_df(spark, [record(t, offset=i) for i, t in enumerate(texts)]))
    got = {r["id"]: (r["cluster_id"], r["size"]) for r in clusters.hotel_duplicate_clusters(d).collect()}
    assert got == _union_find([(1, 2), (2, 3), (5, 6)], range(1, 9))


def test_connected_components_long_chain(spark):
    n = 40
    members = spark.createDataFrame([(i, f"g{i}") for i in range(n)] + [(i + 1, f"g{i}") for i in range(n)],
                                    "id long, grp string")
    comp = {r["id"]: r["component"] for r in clusters.connected_components(members).collect()}
    assert comp == {i: 0 for i in range(n + 1)}


def test_location_clusters_assign_nearest_centre(spark, sf001):
    out = queries.hotel_location_clusters(spark, sf001).collect()
    current = queries.latest_hotel_versions(spark, sf001).count()
    assert len(out) == current
    with_coords = [r for r in out if r["cluster"] is not None]
    assert len({r["cluster"] for r in with_coords}) <= 50
    centres = {r["cluster"]: (r["center_latitude"], r["center_longitude"]) for r in with_coords}

    def xyz(lat, lon):
        la, lo = math.radians(lat), math.radians(lon)
        return (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))
    for r in with_coords[:200]:
        p = xyz(r["latitude"], r["longitude"])
        dist = {c: sum((a - b) ** 2 for a, b in zip(p, xyz(*ll))) for c, ll in centres.items()}
        assert dist[r["cluster"]] <= min(dist.values()) + 1e-9


def test_upsert_keeps_latest_delivery(spark, scratch):
    first = [booking(1, "2016-01-01", "2016-01-02", 7), booking(2, "2016-01-01", "2016-01-05", 7),
             booking(1, "2016-01-01", "2016-01-03", 7)]
    second = [booking(2, "2016-01-01", "2016-01-04", 7), booking(3, "2016-02-01", "2016-02-02", 7)]
    bookings_df(spark, first).coalesce(1).write.parquet(f"{scratch}/d1")
    bookings_df(spark, second).coalesce(1).write.parquet(f"{scratch}/d2")
    current = corrections.upsert_by_id(corrections.empty_current(spark),
                                       corrections.read_delivery(spark, f"{scratch}/d1", 1))
    current = corrections.upsert_by_id(current, corrections.read_delivery(spark, f"{scratch}/d2", 2))
    got = {r["id"]: r["srch_co"] for r in current.collect()}
    assert got == {1: "2016-01-03", 2: "2016-01-04", 3: "2016-02-02"}


def test_validation_counts_add_up(spark, sf001):
    s = stays.with_idle_days(tables.bookings(spark, sf001))
    valid = validation.valid_bookings(s)
    d = hotels.hotel_directory(tables.hotel_messages(spark, sf001))
    pairs = queries.valid_with_hotels(spark, sf001).count()
    by_country = queries.count_by_country(spark, sf001).agg(F.sum("bookings")).first()[0]
    by_city = queries.count_by_city(spark, sf001).agg(F.sum("bookings")).first()[0]
    assert pairs == by_country == by_city
    assert valid.count() == valid.distinct().count()
    assert d.where(F.col("id").isNull()).count() == 0
