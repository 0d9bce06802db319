-- The first master line of every video id (DuckDB).
WITH m AS (
  SELECT line_no, nullif(video_id, '') AS video_id, nullif(video_published_at, '') AS video_published_at,
         nullif(channel_id, '') AS channel_id, nullif(title, '') AS title, nullif(channel_title, '') AS channel_title,
         nullif(subscriber_count, '') AS subscriber_count, nullif(tags, '') AS tags, nullif(category_id, '') AS category_id,
         nullif(duration_seconds, '') AS duration_seconds
  FROM legacy_master
),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY line_no) AS rn FROM m WHERE video_id IS NOT NULL) WHERE rn = 1)
SELECT line_no, video_id, video_published_at, channel_id, title, channel_title, subscriber_count, tags, category_id, duration_seconds
FROM firsts
