-- consumer_lag: cross-check of the Spark query, written for DuckDB over the source tables.
WITH latest AS (
  SELECT group_id, topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM offset_commits)
  WHERE rn = 1
),
reads AS (
  SELECT group_id, topic, "partition" FROM latest
  UNION
  SELECT l.group_id, l.topic, m."partition" FROM latest l JOIN hotel_messages m ON m.topic = l.topic
)
SELECT r.group_id, r.topic, r."partition", l.committed_offset, count(m."offset") AS waiting, min(m."timestamp") AS oldest_waiting
FROM reads r
LEFT JOIN latest l ON l.group_id = r.group_id AND l.topic = r.topic AND l."partition" = r."partition"
LEFT JOIN hotel_messages m ON m.topic = r.topic AND m."partition" = r."partition"
  AND (l.committed_offset IS NULL OR m."offset" >= l.committed_offset)
GROUP BY ALL
