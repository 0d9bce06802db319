-- Legacy master lines by column name, empty fields as null (DuckDB).
SELECT line_no, nullif(video_id, '') AS video_id, nullif(video_published_at, '') AS video_published_at,
       nullif(channel_id, '') AS channel_id, nullif(title, '') AS title, nullif(channel_title, '') AS channel_title,
       nullif(subscriber_count, '') AS subscriber_count, nullif(tags, '') AS tags, nullif(category_id, '') AS category_id,
       nullif(duration_seconds, '') AS duration_seconds
FROM legacy_master
