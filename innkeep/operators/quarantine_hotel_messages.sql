-- quarantine_hotel_messages: cross-check of the Spark query, written for DuckDB over the source tables.
WITH msgs AS (
  SELECT "partition", "offset", decode(value) AS txt
  FROM hotel_messages
  WHERE topic = 'hotel-directory' AND value IS NOT NULL
),
objs AS (
  SELECT "partition", "offset", txt,
         CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM msgs
)
SELECT "partition", "offset", reason, txt AS value FROM (
  SELECT "partition", "offset", txt,
         CASE WHEN obj IS NULL THEN 'not_json'
              WHEN (CASE WHEN try_cast(json_extract_string(obj, '$.Id') AS DECIMAL(38,18)) = floor(try_cast(json_extract_string(obj, '$.Id') AS DECIMAL(38,18))) THEN try_cast(try_cast(json_extract_string(obj, '$.Id') AS DECIMAL(38,18)) AS BIGINT) END) IS NULL THEN 'bad_id'
              WHEN json_extract_string(obj, '$.Name') IS NULL OR json_extract_string(obj, '$.Country') IS NULL OR json_extract_string(obj, '$.City') IS NULL OR json_extract_string(obj, '$.Latitude') IS NULL OR json_extract_string(obj, '$.Longitude') IS NULL OR json_extract_string(obj, '$.Geohash') IS NULL THEN 'missing_key' END AS reason
  FROM objs) q
WHERE reason IS NOT NULL
