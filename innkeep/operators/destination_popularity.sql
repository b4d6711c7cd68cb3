-- destination_popularity: cross-check of the Spark query, written for DuckDB over the source tables.
SELECT srch_destination_id, count(DISTINCT id) AS bookings, count(DISTINCT hotel_id) AS hotels
FROM bookings GROUP BY srch_destination_id
