-- infer_hotel_schema: cross-check of the Spark query, written for DuckDB over the source tables.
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
kinds AS (
  SELECT k AS field, json_type(obj, '$."' || k || '"') AS t
  FROM (SELECT obj, unnest(json_keys(obj)) AS k FROM objs WHERE obj IS NOT NULL) e
),
per_field AS (
  SELECT field, list_distinct(list(t) FILTER (WHERE t <> 'NULL')) AS ts FROM kinds GROUP BY field
)
SELECT field,
       CASE WHEN len(ts) = 0 THEN 'string'
            WHEN list_has_all(['BIGINT', 'UBIGINT'], ts) THEN 'bigint'
            WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], ts) THEN 'double'
            WHEN ts = ['BOOLEAN'] THEN 'boolean'
            WHEN ts = ['OBJECT'] THEN 'struct'
            WHEN ts = ['ARRAY'] THEN 'array'
            ELSE 'string' END AS type
FROM per_field
UNION ALL
SELECT '_corrupt_record', 'string' FROM objs WHERE obj IS NULL GROUP BY ALL HAVING count(*) > 0
