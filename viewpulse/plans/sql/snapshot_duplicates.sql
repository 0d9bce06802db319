-- Snapshot rows stored more than once (DuckDB).
SELECT video_id, fetch_timestamp, view_count, like_count, comment_count, count(*)::BIGINT AS copies
FROM snapshots GROUP BY ALL HAVING count(*) >= 2
