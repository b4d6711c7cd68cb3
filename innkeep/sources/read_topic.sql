-- read_topic: cross-check of the Spark query, written for DuckDB over the source tables.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM hotel_messages WHERE topic = 'hotel-directory'
