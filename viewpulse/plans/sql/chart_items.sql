-- Chart pages as ranked entries (DuckDB).
WITH parts AS (
  SELECT raw, regexp_matches(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$') AS ok,
         regexp_extract(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z', 'sg', 'oh', 'om']) AS p
  FROM (SELECT DISTINCT * FROM (SELECT fetched_at FROM chart_pages)) AS t(raw)
  WHERE raw IS NOT NULL
),
nums AS (
  SELECT raw, ok, try_strptime(p.y || '-' || p.mo || '-' || p.d, '%Y-%m-%d') AS day,
         coalesce(TRY_CAST(nullif(p.h, '') AS INTEGER), 0) AS h,
         coalesce(TRY_CAST(nullif(p.mi, '') AS INTEGER), 0) AS mi,
         coalesce(TRY_CAST(nullif(p.s, '') AS INTEGER), 0) AS s,
         coalesce(TRY_CAST(nullif(rpad(p.f, 6, '0'), '000000') AS BIGINT), 0) AS us,
         CASE WHEN p.sg = '-' THEN -1 ELSE 1 END AS sg,
         coalesce(TRY_CAST(nullif(p.oh, '') AS INTEGER), 0) AS oh,
         coalesce(TRY_CAST(nullif(p.om, '') AS INTEGER), 0) AS om
  FROM parts
),
parsed AS (
  SELECT raw,
         CASE WHEN ok AND day IS NOT NULL AND h < 24 AND mi < 60 AND s < 60 AND oh < 24 AND om < 60
              THEN make_timestamp(epoch_us(day) + (h * 3600 + mi * 60 + s) * 1000000::BIGINT + us
                                  - sg * (oh * 60 + om) * 60000000::BIGINT)
         END AS ts
  FROM nums
),
r AS (
  SELECT DISTINCT ON (cycle_id, request_key, fetched_at) * FROM chart_pages WHERE error IS NULL
),
it AS (
  SELECT cycle_id, request_key, fetched_at, landed_at, unnest(generate_series(1, len(items)))::INTEGER AS position, items
  FROM r WHERE items IS NOT NULL AND len(items) > 0
),
items_x AS (SELECT cycle_id, request_key, fetched_at, landed_at, position, items[position] AS item FROM it),
ci AS (
  SELECT i.cycle_id, i.request_key AS region, p.ts AS fetched_at, i.position AS rank, i.item.id AS video_id
  FROM items_x i LEFT JOIN parsed p ON p.raw = i.fetched_at
),
top AS (SELECT * FROM ci WHERE region IN ('IN', 'US', 'GB', 'JP', 'BR') AND rank <= 50)
SELECT cycle_id, region, fetched_at, rank, video_id FROM ci
