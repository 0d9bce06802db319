-- The five cleaned text columns per stored video (DuckDB).
SELECT video_id, replace(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' ') AS title, replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' ') AS description, replace(regexp_replace(lower(coalesce(tags, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' ') AS tags, replace(regexp_replace(lower(coalesce(channel_keywords, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' ') AS channel_keywords, replace(regexp_replace(lower(coalesce(topic_categories, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' ') AS topic_categories
FROM video_rows
