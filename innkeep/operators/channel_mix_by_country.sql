-- channel_mix_by_country: cross-check of the Spark query, written for DuckDB over the source tables.
SELECT user_location_country, count(*) AS bookings,
       avg(CASE WHEN is_mobile = 1 THEN 1.0 ELSE 0.0 END) AS mobile_share,
       avg(CASE WHEN is_package = 1 THEN 1.0 ELSE 0.0 END) AS package_share
FROM bookings GROUP BY user_location_country
