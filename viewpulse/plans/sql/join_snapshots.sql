-- Inner join of stored videos and snapshots on video_id (DuckDB).
SELECT v.*, s.fetch_timestamp, s.view_count, s.like_count, s.comment_count
FROM video_rows v JOIN snapshots s ON s.video_id = v.video_id
