-- repeat_users: cross-check of the Spark query, written for DuckDB over the source tables.
SELECT user_id, count(DISTINCT id) AS bookings, min(date_time) AS first_search, max(date_time) AS last_search
FROM bookings GROUP BY user_id HAVING count(DISTINCT id) > 1
