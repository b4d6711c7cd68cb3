-- stream_hourly_searches: cross-check of the Spark query, written for DuckDB over the source tables.
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS bookings
FROM (SELECT try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS ts FROM bookings) t
WHERE ts IS NOT NULL GROUP BY 1, 2
