-- topic_offset_summary: cross-check of the Spark query, written for DuckDB over the source tables.
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE value IS NULL) AS tombstones, count(*) FILTER (WHERE key IS NULL) AS unkeyed,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM hotel_messages GROUP BY topic, "partition"
