-- read_offset_range: cross-check of the Spark query, written for DuckDB over the source tables.
SELECT "offset", decode(value) AS value FROM hotel_messages
WHERE topic = 'hotel-directory' AND "partition" = 0 AND "offset" >= 0 AND "offset" < 200000
