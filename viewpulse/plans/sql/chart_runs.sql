-- Unbroken stays on a region's chart (DuckDB).
WITH pages AS (
  SELECT DISTINCT ON (cycle_id, request_key, fetched_at) request_key AS region, TRY_CAST(fetched_at AS TIMESTAMP) AS fetched_at, items
  FROM chart_pages WHERE error IS NULL AND request_key IN ('IN', 'US', 'GB', 'JP', 'BR')
),
listed AS (SELECT region, fetched_at, unnest(items).id AS video_id, generate_subscripts(items, 1)::INTEGER AS rank FROM pages),
top AS (SELECT * FROM listed WHERE rank <= 50 AND video_id IS NOT NULL AND fetched_at IS NOT NULL),
polls AS (SELECT region, fetched_at, row_number() OVER (PARTITION BY region ORDER BY fetched_at) AS page FROM (SELECT DISTINCT region, fetched_at FROM top)),
seen AS (SELECT region, video_id, fetched_at, page, min(rank) AS rank FROM top JOIN polls USING (region, fetched_at) GROUP BY ALL),
-- pages without a gap share the difference of their number and their place
series AS (SELECT *, page - row_number() OVER (PARTITION BY region, video_id ORDER BY page) AS run FROM seen),
runs AS (
  SELECT region, video_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS pages, min(rank) AS best_rank,
         (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 3600000000.0 AS hours,
         max(page) = (SELECT max(page) FROM polls p WHERE p.region = s.region) AS ongoing
  FROM series s GROUP BY region, video_id, run
)
SELECT * FROM runs
