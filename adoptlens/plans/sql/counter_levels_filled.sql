WITH pulls_daily AS ({dockerhub_daily_summary}),
stars_daily AS ({github_daily_summary}),
lv AS (
  SELECT 'pulls' AS signal, image AS entity, day, total_pulls AS level FROM pulls_daily
  WHERE total_pulls IS NOT NULL AND day IS NOT NULL
  UNION ALL
  SELECT 'stars', project, day, stars FROM stars_daily WHERE stars IS NOT NULL AND day IS NOT NULL
), s AS (SELECT signal, entity, min(day) AS f, max(day) AS l FROM lv GROUP BY ALL),
c AS (SELECT signal, entity,
             CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT c.signal, c.entity, c.day,
       CAST((SELECT lv.level FROM lv WHERE lv.signal = c.signal
               AND lv.entity IS NOT DISTINCT FROM c.entity AND lv.day <= c.day
             ORDER BY lv.day DESC LIMIT 1) AS BIGINT) AS level,
       NOT EXISTS (SELECT 1 FROM lv WHERE lv.signal = c.signal
                   AND lv.entity IS NOT DISTINCT FROM c.entity AND lv.day = c.day) AS carried
FROM c
