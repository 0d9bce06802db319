-- Stored videos with no valid snapshot, with the reason (DuckDB).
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
hist AS (
  SELECT s.video_id, count(*) AS rows, count(p.ts) AS parsed_rows
  FROM snapshots s LEFT JOIN parsed p ON p.raw = s.fetch_timestamp GROUP BY s.video_id
)
SELECT v.video_id,
       CASE WHEN coalesce(h.rows, 0) = 0 THEN 'no snapshots'
            WHEN pv.ts IS NULL THEN 'bad published_at'
            ELSE 'bad fetch_timestamp' END AS reason,
       coalesce(h.rows, 0)::BIGINT AS snapshot_rows
FROM video_rows v LEFT JOIN hist h ON h.video_id = v.video_id LEFT JOIN parsed pv ON pv.raw = v.published_at
WHERE coalesce(h.rows, 0) = 0 OR pv.ts IS NULL OR h.parsed_rows = 0
