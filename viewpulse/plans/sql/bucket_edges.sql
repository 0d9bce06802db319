-- Exact row-weighted quantile edges of peak views (DuckDB).
WITH parts AS (
  SELECT raw, regexp_matches(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$') AS ok,
         regexp_extract(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z', 'sg', 'oh', 'om']) AS p
  FROM (SELECT DISTINCT * FROM (SELECT published_at FROM video_rows UNION SELECT channel_published_at FROM video_rows UNION SELECT fetch_timestamp FROM snapshots)) AS t(raw)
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
valid AS (
  SELECT s.video_id, pv.ts AS published_at, ps.ts AS fetch_timestamp, pc.ts AS channel_published_at,
         s.view_count, s.like_count, s.comment_count
  FROM snapshots s
  JOIN video_rows v ON s.video_id = v.video_id
  JOIN parsed pv ON pv.raw = v.published_at
  JOIN parsed ps ON ps.raw = s.fetch_timestamp
  LEFT JOIN parsed pc ON pc.raw = v.channel_published_at
  WHERE pv.ts IS NOT NULL AND ps.ts IS NOT NULL
),
per_video AS (
  SELECT video_id, count(*) AS n_snapshots, max(view_count) AS peak_view_count
  FROM valid GROUP BY video_id
),
first_peak AS (
  SELECT p.video_id, min(v.fetch_timestamp) AS peak_fetch, any_value(v.published_at) AS published_at
  FROM per_video p JOIN valid v ON v.video_id = p.video_id AND v.view_count = p.peak_view_count
  GROUP BY p.video_id
),
edges AS (
  SELECT quantile_cont(p.peak_view_count, [0.0, 0.5, 0.75, 0.9, 1.0]) AS e
  FROM valid v JOIN per_video p ON p.video_id = v.video_id
  WHERE p.peak_view_count IS NOT NULL
),
labels AS (
  SELECT p.video_id, p.n_snapshots, p.peak_view_count, f.peak_fetch,
         CASE WHEN f.peak_fetch IS NULL THEN NULL ELSE greatest(0, CAST(floor((epoch_us(f.peak_fetch) - epoch_us(f.published_at)) / 86400000000.0) AS BIGINT)) END AS days_to_peak,
         CASE WHEN p.peak_view_count >= e.e[3] THEN 1 ELSE 0 END::BIGINT AS will_trend,
         CASE WHEN p.peak_view_count IS NULL THEN NULL
              WHEN p.peak_view_count <= e.e[2] THEN 'Standard'
              WHEN p.peak_view_count <= e.e[3] THEN 'Popular'
              WHEN p.peak_view_count <= e.e[4] THEN 'High-Performing'
              ELSE 'Viral' END AS performance_bucket
  FROM per_video p LEFT JOIN first_peak f ON f.video_id = p.video_id CROSS JOIN edges e
)
SELECT CAST(q AS DOUBLE) AS q, CAST(e.e[i] AS DOUBLE) AS edge
FROM edges e, (VALUES (1, 0.0), (2, 0.5), (3, 0.75), (4, 0.9), (5, 1.0)) AS qs(i, q)
