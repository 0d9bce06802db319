-- The latest parsed snapshot of every id in the history (DuckDB).
WITH parts AS (
  SELECT raw, regexp_matches(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$') AS ok,
         regexp_extract(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z', 'sg', 'oh', 'om']) AS p
  FROM (SELECT DISTINCT * FROM (SELECT fetch_timestamp FROM snapshots)) AS t(raw)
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
ranked AS (
  SELECT s.video_id, p.ts AS fetch_timestamp, s.view_count, s.like_count, s.comment_count,
         row_number() OVER (PARTITION BY s.video_id ORDER BY p.ts DESC, view_count DESC NULLS LAST,
                            like_count DESC NULLS LAST, comment_count DESC NULLS LAST) AS rn
  FROM snapshots s JOIN parsed p ON p.raw = s.fetch_timestamp
  WHERE s.video_id IS NOT NULL AND p.ts IS NOT NULL
)
SELECT r.video_id, r.fetch_timestamp, r.view_count, r.like_count, r.comment_count,
       r.video_id IN (SELECT video_id FROM video_rows WHERE video_id IS NOT NULL) AS stored
FROM ranked r WHERE rn = 1
