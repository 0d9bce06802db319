-- Normalised plain lexicon sum per comment (DuckDB).
WITH parts AS (
  SELECT raw, regexp_matches(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$') AS ok,
         regexp_extract(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z', 'sg', 'oh', 'om']) AS p
  FROM (SELECT DISTINCT * FROM (SELECT fetched_at FROM comment_payloads)) AS t(raw)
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
r0 AS (SELECT DISTINCT ON (cycle_id, request_key, fetched_at) * FROM comment_payloads WHERE error IS NULL),
r AS (
  SELECT * FROM (
    SELECT r0.*, row_number() OVER (PARTITION BY request_key ORDER BY p.ts DESC NULLS LAST, cycle_id DESC) AS rn
    FROM r0 LEFT JOIN parsed p ON p.raw = r0.fetched_at) WHERE rn = 1
),
it AS (
  SELECT request_key, unnest(generate_series(1, len(items)))::INTEGER AS position, items
  FROM r WHERE items IS NOT NULL AND len(items) > 0
),
threads AS (
  SELECT request_key AS video_id, position, items[position].id AS thread_id,
         items[position].snippet.topLevelComment.snippet.textOriginal AS text,
         coalesce(items[position].snippet.totalReplyCount, 0)::BIGINT AS reply_count,
         items[position].snippet.topLevelComment IS NULL AS malformed
  FROM it
),
top AS (SELECT * FROM threads WHERE position <= 20),
toks AS (
  SELECT video_id, position, unnest(list_filter(regexp_split_to_array(coalesce(text, ''), '[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '')) AS tok
  FROM top WHERE NOT malformed
),
lex AS (SELECT lower(l.token) AS token, round(arg_min(valence, l.token) * 10000)::BIGINT AS units FROM lexicon l GROUP BY lower(l.token)),
tv AS (
  SELECT t.video_id, t.position, coalesce(a.units, b.units, 0) AS units
  FROM toks t
  LEFT JOIN lex a ON a.token = lower(t.tok)
  LEFT JOIN lex b ON b.token = regexp_replace(lower(t.tok), '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')
),
sums AS (
  SELECT tp.video_id, tp.position, coalesce(sum(tv.units), 0) / 10000.0 AS s
  FROM top tp LEFT JOIN tv ON tv.video_id = tp.video_id AND tv.position = tp.position
  WHERE NOT tp.malformed GROUP BY tp.video_id, tp.position
),
scores AS (
  SELECT video_id, position, round_even(greatest(-1.0, least(1.0, s / sqrt(s * s + 15.0))), 4) AS score FROM sums
)
SELECT video_id, position, score FROM scores
