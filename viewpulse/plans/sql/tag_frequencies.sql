-- Distinct stored videos per normalised tag (DuckDB).
WITH t AS (
  SELECT DISTINCT video_id, lower(regexp_replace(x, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS tag
  FROM (SELECT video_id, unnest(string_split(coalesce(tags, ''), '|')) AS x FROM video_rows WHERE video_id IS NOT NULL)
)
SELECT tag, count(*)::BIGINT AS videos FROM t WHERE tag <> '' GROUP BY tag
