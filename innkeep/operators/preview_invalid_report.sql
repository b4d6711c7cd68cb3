-- preview_invalid_report: cross-check of the Spark query, written for DuckDB over the source tables.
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
invalid AS (
  SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id, idle_days FROM stays WHERE coalesce(idle_days >= 2 AND idle_days < 30, false)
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
report AS (
SELECT d.id AS hotel_id, d.name, d.country, d.city, d.address, d.latitude, d.longitude, d.geohash,
       s.id, s.date_time, s.site_name, s.posa_continent, s.user_location_country, s.user_location_region, s.user_location_city, s.orig_destination_distance, s.user_id, s.is_mobile, s.is_package, s.channel, s.srch_ci, s.srch_co, s.srch_adults_cnt, s.srch_children_cnt, s.srch_rm_cnt, s.srch_destination_id, s.srch_destination_type_id, s.idle_days
FROM invalid s JOIN directory d ON d.id = s.hotel_id
)
SELECT CAST(row_number() OVER (ORDER BY hotel_id ASC NULLS FIRST, id ASC NULLS FIRST, name ASC NULLS FIRST, country ASC NULLS FIRST, city ASC NULLS FIRST, address ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, geohash ASC NULLS FIRST, date_time ASC NULLS FIRST, site_name ASC NULLS FIRST, posa_continent ASC NULLS FIRST, user_location_country ASC NULLS FIRST, user_location_region ASC NULLS FIRST, user_location_city ASC NULLS FIRST, orig_destination_distance ASC NULLS FIRST, user_id ASC NULLS FIRST, is_mobile ASC NULLS FIRST, is_package ASC NULLS FIRST, channel ASC NULLS FIRST, srch_ci ASC NULLS FIRST, srch_co ASC NULLS FIRST, srch_adults_cnt ASC NULLS FIRST, srch_children_cnt ASC NULLS FIRST, srch_rm_cnt ASC NULLS FIRST, srch_destination_id ASC NULLS FIRST, srch_destination_type_id ASC NULLS FIRST, idle_days ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM report ORDER BY hotel_id ASC NULLS FIRST, id ASC NULLS FIRST, name ASC NULLS FIRST, country ASC NULLS FIRST, city ASC NULLS FIRST, address ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, geohash ASC NULLS FIRST, date_time ASC NULLS FIRST, site_name ASC NULLS FIRST, posa_continent ASC NULLS FIRST, user_location_country ASC NULLS FIRST, user_location_region ASC NULLS FIRST, user_location_city ASC NULLS FIRST, orig_destination_distance ASC NULLS FIRST, user_id ASC NULLS FIRST, is_mobile ASC NULLS FIRST, is_package ASC NULLS FIRST, channel ASC NULLS FIRST, srch_ci ASC NULLS FIRST, srch_co ASC NULLS FIRST, srch_adults_cnt ASC NULLS FIRST, srch_children_cnt ASC NULLS FIRST, srch_rm_cnt ASC NULLS FIRST, srch_destination_id ASC NULLS FIRST, srch_destination_type_id ASC NULLS FIRST, idle_days ASC NULLS FIRST LIMIT 50
