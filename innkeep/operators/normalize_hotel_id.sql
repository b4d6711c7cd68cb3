-- normalize_hotel_id: cross-check of the Spark query, written for DuckDB over the source tables.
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
SELECT "partition", "offset", raw_id, CASE WHEN try_cast(raw_id AS DECIMAL(38,18)) = floor(try_cast(raw_id AS DECIMAL(38,18))) THEN try_cast(try_cast(raw_id AS DECIMAL(38,18)) AS BIGINT) END AS id, try_cast(raw_id AS DOUBLE) AS id_double
FROM (SELECT "partition", "offset", json_extract_string(obj, '$.Id') AS raw_id FROM objs WHERE obj IS NOT NULL) r
