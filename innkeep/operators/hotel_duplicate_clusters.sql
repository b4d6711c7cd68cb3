-- hotel_duplicate_clusters: cross-check of the Spark query, written for DuckDB over the source tables.
WITH RECURSIVE msgs AS (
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
keyed AS (
  SELECT DISTINCT id, lower(nfc_normalize(regexp_replace(trim(name, ' \t\n\r'), '\s+', ' ', 'g'))) AS nk, geohash FROM directory
),
edges AS (
  SELECT DISTINCT a.id AS src, b.id AS dst
  FROM keyed a JOIN keyed b ON a.nk = b.nk AND a.geohash = b.geohash
  WHERE a.nk IS NOT NULL AND a.geohash IS NOT NULL
),
reach(id, label) AS (
  SELECT id, id FROM (SELECT DISTINCT id FROM directory) n
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.id
),
comp AS (SELECT id, min(label) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM comp
