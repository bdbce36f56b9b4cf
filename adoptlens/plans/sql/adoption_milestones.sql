WITH levels AS (
  SELECT 'downloads' AS signal, project AS entity, day, sum(n) OVER (PARTITION BY project ORDER BY day) AS level
  FROM (SELECT project, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS n FROM ({tracked}) GROUP BY ALL)
  UNION ALL SELECT 'pulls', image, day, total_pulls FROM ({dockerhub_daily_summary})
  UNION ALL SELECT 'stars', project, day, stars FROM ({github_daily_summary})
), known AS (
  SELECT *, min(day) OVER (PARTITION BY signal, entity) AS first_day FROM levels
  WHERE entity IS NOT NULL AND day IS NOT NULL AND level IS NOT NULL
), reached AS (
  SELECT signal, entity, milestone, min(day) AS day, any_value(first_day) AS first_day
  FROM known CROSS JOIN (SELECT CAST(10 ** power AS BIGINT) AS milestone FROM range(3, 19) powers(power))
  WHERE level >= milestone GROUP BY signal, entity, milestone
)
SELECT signal, entity, milestone, day FROM reached WHERE signal = 'downloads' OR day > first_day
