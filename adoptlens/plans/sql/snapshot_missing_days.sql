WITH r AS (
  SELECT DISTINCT 'pulls' AS signal, image AS entity,
         CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM pull_snapshots WHERE image IS NOT NULL AND "timestamp" IS NOT NULL
  UNION
  SELECT DISTINCT 'stars', project, CAST(timezone('UTC', "timestamp") AS DATE)
  FROM star_snapshots WHERE project IS NOT NULL AND "timestamp" IS NOT NULL
), s AS (SELECT signal, entity, min(day) AS f, max(day) AS l FROM r GROUP BY ALL),
c AS (SELECT signal, entity, CAST(unnest(generate_series(f + INTERVAL 1 DAY, l - INTERVAL 1 DAY,
                                                         INTERVAL 1 DAY)) AS DATE) AS day
      FROM s WHERE l - f >= 2)
SELECT signal, entity, day FROM c
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.signal = c.signal AND r.entity = c.entity
                  AND r.day = c.day)
