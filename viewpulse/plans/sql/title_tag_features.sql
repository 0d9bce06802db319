-- Cleaned title length and cleaned tag word count per stored video (DuckDB).
SELECT video_id, length(replace(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' '))::BIGINT AS title_length,
       len(regexp_extract_all(replace(regexp_replace(lower(coalesce(tags, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' '), '[a-z0-9]+'))::BIGINT AS tag_count
FROM video_rows
