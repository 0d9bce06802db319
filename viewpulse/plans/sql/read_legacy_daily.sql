-- Legacy daily lines by column name, empty fields as null (DuckDB).
SELECT line_no, nullif(video_id, '') AS video_id, nullif(fetch_date, '') AS fetch_date, nullif(view_count, '') AS view_count,
       nullif(like_count, '') AS like_count, nullif(comment_count, '') AS comment_count
FROM legacy_daily
