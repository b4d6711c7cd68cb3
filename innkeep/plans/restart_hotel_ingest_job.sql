-- restart_hotel_ingest_job: cross-check of the Spark query, written for DuckDB over the source tables.
WITH latest AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start
  FROM offset_commits
  WHERE group_id = 'hotel-loader' AND topic = 'hotel-directory'
  GROUP BY "partition"
),
recs AS (
  SELECT m.* FROM hotel_messages m LEFT JOIN latest l ON l."partition" = m."partition"
  WHERE m.topic = 'hotel-directory' AND (l.start IS NULL OR m."offset" >= l.start)
),
msgs AS (
  SELECT "partition", "offset", decode(value) AS txt
  FROM recs
  WHERE true AND value IS NOT NULL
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
)
SELECT p.* FROM parsed p JOIN objs o USING ("partition", "offset") WHERE o.obj IS NOT NULL
