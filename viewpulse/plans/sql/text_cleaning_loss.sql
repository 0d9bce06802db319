-- Characters cleaning deletes from title and tags per stored video (DuckDB).
SELECT video_id, length(coalesce(title, ''))::BIGINT AS title_chars,
       (length(coalesce(title, '')) - length(replace(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' ')))::BIGINT AS title_deleted,
       (length(coalesce(tags, '')) - length(replace(regexp_replace(lower(coalesce(tags, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' ')))::BIGINT AS tags_deleted,
       regexp_matches(coalesce(title, ''), '[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AND NOT regexp_matches(replace(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9|\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '|', ' '), '[a-z0-9]') AS emptied
FROM video_rows
