-- approx_stay_quantiles_by_country: cross-check of the Spark query, written for DuckDB over the source tables.
WITH parts AS (
  SELECT *, regexp_extract(srch_ci, '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T][\s\S]*)?\s*$', ['y', 'm', 'd']) AS ci_p, regexp_extract(srch_co, '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T][\s\S]*)?\s*$', ['y', 'm', 'd']) AS co_p
  FROM bookings
),
dated AS (
  SELECT * EXCLUDE (ci_p, co_p),
         CASE WHEN ci_p.y NOT IN ('', '0000') THEN CAST(try_strptime(ci_p.y || '-' || coalesce(nullif(ci_p.m, ''), '1') || '-' || coalesce(nullif(ci_p.d, ''), '1'), '%Y-%m-%d') AS DATE) END AS ci_date,
         CASE WHEN co_p.y NOT IN ('', '0000') THEN CAST(try_strptime(co_p.y || '-' || coalesce(nullif(co_p.m, ''), '1') || '-' || coalesce(nullif(co_p.d, ''), '1'), '%Y-%m-%d') AS DATE) END AS co_date
  FROM parts
),
stays AS (
  SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id, CAST(datediff('day', ci_date, co_date) AS INTEGER) AS idle_days, ci_date
  FROM dated
  WHERE srch_co IS NOT NULL
),
msgs AS (
  SELECT "partition", "offset", decode(value) AS txt
  FROM hotel_messages
  WHERE topic = 'hotel-directory' AND value IS NOT NULL
),
objs AS (
  SELECT "partition", "offset", txt,
         CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM msgs
),
parsed AS (
  SELECT "partition", "offset",
         CASE WHEN try_cast(json_extract_string(obj, '$.Id') AS DECIMAL(38,18)) = floor(try_cast(json_extract_string(obj, '$.Id') AS DECIMAL(38,18))) THEN try_cast(try_cast(json_extract_string(obj, '$.Id') AS DECIMAL(38,18)) AS BIGINT) END AS id,
         json_extract_string(obj, '$.Name') AS name,
         json_extract_string(obj, '$.Country') AS country,
         json_extract_string(obj, '$.City') AS city,
         json_extract_string(obj, '$.Address') AS address,
         json_extract_string(obj, '$.Latitude') AS latitude,
         json_extract_string(obj, '$.Longitude') AS longitude,
         json_extract_string(obj, '$.Geohash') AS geohash
  FROM objs
),
directory AS (
  SELECT id, name, country, city, address, latitude, longitude, geohash FROM parsed WHERE id IS NOT NULL
),
hist AS (
  SELECT d.country, s.idle_days, count(*) AS w
  FROM stays s JOIN directory d ON d.id = s.hotel_id
  WHERE s.idle_days IS NOT NULL
  GROUP BY d.country, s.idle_days
),
cum AS (
  SELECT country, idle_days,
         sum(w) OVER (PARTITION BY country ORDER BY idle_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         sum(w) OVER (PARTITION BY country) AS n
  FROM hist
)
SELECT country, min(idle_days) FILTER (WHERE c >= 0.5 * n) AS p50,
       min(idle_days) FILTER (WHERE c >= 0.9 * n) AS p90,
       min(idle_days) FILTER (WHERE c >= 0.99 * n) AS p99
FROM cum GROUP BY country
