-- hotel_details_at_search: cross-check of the Spark query, written for DuckDB over the source tables.
WITH msgs AS (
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
events AS (
  SELECT id, name, country, city, address, latitude, longitude, geohash, p."partition", p."offset", m."timestamp", false AS removed
  FROM parsed p JOIN hotel_messages m ON m.topic = 'hotel-directory' AND m."partition" = p."partition" AND m."offset" = p."offset"
  WHERE p.id IS NOT NULL
  UNION ALL
  SELECT CASE WHEN try_cast(decode(key) AS DECIMAL(38,18)) = floor(try_cast(decode(key) AS DECIMAL(38,18))) THEN try_cast(try_cast(decode(key) AS DECIMAL(38,18)) AS BIGINT) END AS id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, "partition", "offset", "timestamp", true
  FROM hotel_messages
  WHERE topic = 'hotel-directory' AND value IS NULL AND key IS NOT NULL
),
history AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS valid_to
  FROM events WHERE id IS NOT NULL
)
SELECT b.id, b.date_time, b.hotel_id, h.name, h.country, h.city, h."partition", h."offset"
FROM bookings b LEFT JOIN history h
  ON h.id = b.hotel_id AND NOT h.removed
 AND try_strptime(b.date_time, '%Y-%m-%d %H:%M:%S')::TIMESTAMP >= (h."timestamp" AT TIME ZONE 'UTC')
 AND (h.valid_to IS NULL OR try_strptime(b.date_time, '%Y-%m-%d %H:%M:%S')::TIMESTAMP < (h.valid_to AT TIME ZONE 'UTC'))
