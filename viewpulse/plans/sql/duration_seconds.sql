-- Seconds of the mixed-format duration text per stored video (DuckDB).
WITH parts AS (
  SELECT video_id, duration AS d,
         list_transform(regexp_extract_all(duration, '([0-9]+)([HMS])', 0),
                        lambda x: TRY_CAST(regexp_extract(x, '([0-9]+)', 1) AS BIGINT)
                             * CASE right(x, 1) WHEN 'H' THEN 3600 WHEN 'M' THEN 60 ELSE 1 END) AS secs
  FROM video_rows
)
SELECT video_id,
       coalesce(CASE WHEN starts_with(d, 'PT') THEN
                  CASE WHEN list_bool_or(list_transform(secs, lambda x: x IS NULL)) THEN NULL
                       ELSE TRY_CAST(coalesce(list_sum(secs), 0) AS BIGINT) END
                WHEN regexp_matches(d, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') THEN
                  CASE WHEN abs(TRY_CAST(trim(regexp_replace(d, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS DOUBLE)) < 9.2e18
                       THEN CAST(trunc(TRY_CAST(regexp_replace(d, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE)) AS BIGINT) END
                END, 0)::BIGINT AS duration_seconds
FROM parts
